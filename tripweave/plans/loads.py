"""Batch loads: raw trip files into the warehouse, month reloads, stored reports and summaries.

Each load reads every Parquet file directly inside a folder (or a given list
of files), tolerates layout drift between files, cleans the trips the way that
service's load always has, appends them to the service's fact table
partitioned by pickup year and month, and reports how many rows it wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators import reports as R
from tripweave.operators.cleaning import clean_trips
from tripweave.operators.relational import slice_rows
from tripweave.plans.replay import replay_order
from tripweave.plans.trips import ALL_TRIPS, LOAD_OPTIONS, raw_trips, trip_rows, typed
from tripweave.services import BY_FLAG, GREEN, HVFHS, LEGACY_YELLOW_TABLE, YELLOW, Service
from tripweave.session import path_exists, run_folder, table_path
from tripweave.sources.files import parquet_files, scan_trips
from tripweave.sources.warehouse import FACT_TABLES, REPORT_TABLES, Warehouse, WriteReport


def load_service(spark: SparkSession, service: Service, source: str | Sequence[str], warehouse: Warehouse,
                 load: str | None = None, layouts: Mapping[str, str] | None = None) -> WriteReport:
    """Load raw trips of ``service`` from a folder (or files) into its fact table; repeating a named ``load`` adds nothing."""
    if isinstance(source, str):
        source = parquet_files(spark, source)
    raw = scan_trips(spark, list(source), service.raw_schema, service.dropped, layouts)
    cleaned = clean_trips(raw, service, **LOAD_OPTIONS[service.flag])
    warehouse.declare(service)
    return warehouse.append_facts(cleaned, FACT_TABLES[service.flag], load)


def load_yellow(spark: SparkSession, source: str | Sequence[str], warehouse: Warehouse) -> WriteReport:
    """Yellow load: unlisted codes keep their integer text; missing text becomes '0'."""
    return load_service(spark, YELLOW, source, warehouse)


def load_green(spark: SparkSession, source: str | Sequence[str], warehouse: Warehouse) -> WriteReport:
    """Green load: unlisted codes become '0'; trip types are labelled."""
    return load_service(spark, GREEN, source, warehouse)


def load_hvfhs(spark: SparkSession, source: str | Sequence[str], warehouse: Warehouse) -> WriteReport:
    """High-volume load: licence, base, request and flag columns are dropped."""
    return load_service(spark, HVFHS, source, warehouse)


def yellow_sources(data_dir: str) -> list[str]:
    """The yellow files of a data folder: the current and the older layout."""
    return [table_path(data_dir, YELLOW.table), table_path(data_dir, LEGACY_YELLOW_TABLE)]


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, job))


def _loaded(spark: SparkSession, flag: str, sources: Sequence[str], job: str) -> DataFrame:
    wh = new_warehouse(spark, job)
    svc = BY_FLAG[flag]
    load_service(spark, svc, sources, wh)
    return wh.facts(FACT_TABLES[flag])


def load_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow files of ``data_dir`` (both layouts) into a new warehouse; return the fact rows."""
    return _loaded(spark, "y", yellow_sources(data_dir), "load_yellow_trips")


def load_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green file of ``data_dir`` into a new warehouse; return the fact rows."""
    return _loaded(spark, "g", [table_path(data_dir, GREEN.table)], "load_green_trips")


def load_hvfhs_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the high-volume file of ``data_dir`` into a new warehouse; return the fact rows."""
    return _loaded(spark, "other", [table_path(data_dir, HVFHS.table)], "load_hvfhs_trips")


def unify_yellow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read yellow files of drifting layouts as one raw table in the current layout."""
    return scan_trips(spark, yellow_sources(data_dir), YELLOW.raw_schema)


def replay_slice(spark: SparkSession, data_dir: str, skip: int = 1000, take: int = 500) -> DataFrame:
    """Raw yellow trips at positions skip+1 .. skip+take in the replay order, unchanged.

    Slices for skip = 0, take, 2*take, ... together return every row once. To
    read many slices, store the history once (``replay.History``).
    """
    return slice_rows(raw_trips(spark, data_dir, YELLOW), replay_order(YELLOW), skip, take)


def month_predicate(pickup: str, year: int, month: int) -> str:
    """Rows whose calendar (year, month) is the given one, as a range the Parquet scan can skip on."""
    if year == 0 and month == 0:
        return f"{C.q(pickup)} IS NULL"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return (f"{C.q(pickup)} >= TIMESTAMP_NTZ'{year:04d}-{month:02d}-01 00:00:00' AND "
            f"{C.q(pickup)} < TIMESTAMP_NTZ'{ny:04d}-{nm:02d}-01 00:00:00'")


def reload_month(spark: SparkSession, source: str | Sequence[str], warehouse: Warehouse, year: int, month: int,
                 service: Service = YELLOW) -> WriteReport:
    """Reload one pickup month of a service: the month's partition is replaced, never appended to."""
    if isinstance(source, str):
        source = parquet_files(spark, source)
    raw = scan_trips(spark, list(source), service.raw_schema).filter(month_predicate(service.pickup, year, month))
    cleaned = clean_trips(raw, service, **LOAD_OPTIONS[service.flag])
    return warehouse.replace_month(cleaned, FACT_TABLES[service.flag], year, month)


def reload_yellow_month(spark: SparkSession, data_dir: str, year: int = 2020, month: int = 1) -> DataFrame:
    """Load yellow trips, reload one month twice, and return that month's partition.

    Repeating the reload gives the same rows: the partition is replaced, and
    other months are untouched.
    """
    wh = new_warehouse(spark, "reload_yellow_month")
    source = [table_path(data_dir, YELLOW.table)]
    load_service(spark, YELLOW, source, wh)
    reload_month(spark, source, wh, year, month)
    reload_month(spark, source, wh, year, month)
    facts = wh.facts(FACT_TABLES["y"])
    return facts.filter(f"year = {int(year)} AND month = {int(month)}")


def build_reports(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, replace: bool = False) -> DataFrame:
    """Load the facts, store the four trip reports, and return the monthly fare comparison.

    Reports are snapshots of the facts at run time; storing one that exists
    fails unless ``replace`` is set.
    """
    wh = warehouse or new_warehouse(spark, "build_reports")
    if warehouse is None:
        load_service(spark, YELLOW, [table_path(data_dir, YELLOW.table)], wh)
        load_service(spark, GREEN, [table_path(data_dir, GREEN.table)], wh)
        load_service(spark, HVFHS, [table_path(data_dir, HVFHS.table)], wh)
    return R.monthly_fare_vs_overall(store_reports(wh, replace))


def store_reports(warehouse: Warehouse, replace: bool = False) -> dict[str, DataFrame]:
    """Store the four trip reports over all facts; returns the facts per service."""
    facts = {f: warehouse.facts(FACT_TABLES[f]) for f in ALL_TRIPS}
    reports = (R.trips_by_hour, R.trips_by_weekday, R.trips_by_zone_year, R.yearly_totals)
    for report, table in zip(reports, REPORT_TABLES):
        warehouse.store_report(report(facts), table, replace)
    return facts


# ---------------------------------------------------------------- daily zone summary

SUMMARY_KEYS = ("flag", "pickup_date", "PULocationID")


def summarize_increment(trips: DataFrame) -> DataFrame:
    """Per service, pickup date and zone: trips and fares of one increment of raw-shaped trips.

    ``trips`` has the shared trip columns (``flag``, ``pickup``, ``PULocationID``,
    ``fare``); rows the loads drop and rows without a pickup are left out.
    """
    kept = trips.filter(f"{C.fare_kept('fare')} AND pickup IS NOT NULL")
    return kept.selectExpr("flag", "to_date(pickup) AS pickup_date", "PULocationID", C.alias(C.zero_if_missing("fare"), "fare")) \
        .groupBy(*SUMMARY_KEYS).agg(
            F.count(F.lit(1)).alias("trips"), F.expr(C.cents_sum("fare")).alias("fare_cents"))


class DailyZoneSummary:
    """A daily per-zone trip summary kept current by merging increments exactly once.

    State lives under ``root``: each merge writes the whole new summary to a
    folder of its own under ``summary/``, and ``applied`` lists each applied
    increment id with its version number and that folder. A merge combines
    the newest summary with the increment's aggregate (a full outer join on
    the summary key, adding counts) and records the increment only after the
    new summary is written. An id already recorded is ignored, so repeating
    an increment never counts it twice; a merge that stops before recording
    leaves a folder nothing refers to, and nothing is ever overwritten.
    The summary is bounded by dates x zones x services, not by trips.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _applied(self) -> DataFrame | None:
        path = f"{self.root}/applied"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def version(self) -> int:
        applied = self._applied()
        if applied is None:
            return 0
        row = applied.agg(F.max("version").alias("v")).first()
        return int(row.v or 0)

    def is_applied(self, increment_id: str) -> bool:
        applied = self._applied()
        return applied is not None and not applied.filter(F.col("increment_id") == F.lit(increment_id)).isEmpty()

    def current(self) -> DataFrame:
        applied = self._applied()
        if applied is None:
            return self.spark.createDataFrame(
                [], "flag string, pickup_date date, PULocationID int, trips bigint, fare_cents bigint")
        latest = applied.orderBy(F.col("version").desc()).select("path").first().path
        return self.spark.read.parquet(latest)

    def merge(self, increment_id: str, trips: DataFrame) -> bool:
        """Merge one increment; returns False when it was already applied."""
        if self.is_applied(increment_id):
            return False
        v = self.version()
        inc = summarize_increment(trips)
        merged = self.current().alias("s").join(inc.alias("i"), list(SUMMARY_KEYS), "full_outer").selectExpr(
            *SUMMARY_KEYS,
            "coalesce(s.trips, 0L) + coalesce(i.trips, 0L) AS trips",
            "coalesce(s.fare_cents, 0L) + coalesce(i.fare_cents, 0L) AS fare_cents",
        )
        path = f"{self.root}/summary/{v + 1:08d}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(increment_id, v + 1, path)], "increment_id string, version int, path string") \
            .write.mode("append").parquet(f"{self.root}/applied")
        return True

    def result(self) -> DataFrame:
        out = self.current().selectExpr(*SUMMARY_KEYS, "trips", f"{C.from_cents('fare_cents')} AS fare_sum")
        return typed(out, "flag string, pickup_date date, PULocationID int, trips bigint, fare_sum double")


def upsert_daily_zone_summary(spark: SparkSession, data_dir: str, increments: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Merge each service's trips into a daily per-zone summary, one increment per table.

    With ``increments`` given (id -> trips with the shared columns), those are
    merged instead, in the given order.
    """
    summary = DailyZoneSummary(spark, run_folder(spark, "upsert_daily_zone_summary"))
    if increments is None:
        increments = {BY_FLAG[f].table: trip_rows(spark, data_dir, (f,), ["pickup", "PULocationID", "fare"])
                      for f in ALL_TRIPS}
    for inc_id, trips in increments.items():
        summary.merge(inc_id, trips)
    return summary.result()

