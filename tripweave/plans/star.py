"""The star schema: trips of all services in one fact table, with keys into date, zone, payment and rate dimensions.

Dashboards join the small dimensions to one table instead of knowing each
service's own columns. Keys are natural ones (the date as a number, the zone's
id, the cleaned code label), so facts are written without looking anything up
and a key never changes when dimensions are rebuilt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators.cleaning import clean_trips
from tripweave.operators.reports import align_measures
from tripweave.plans.trips import ALL_TRIPS, LOAD_OPTIONS, stack, typed, zones
from tripweave.plans.upkeep import load_new_files, trip_files
from tripweave.services import BY_FLAG, PAYMENT_LABELS, RATE_LABELS, Service
from tripweave.session import join, run_folder, shared_root
from tripweave.sources.files import scan_trips
from tripweave.sources.versions import Versions
from tripweave.sources.warehouse import STAR_FACTS, Warehouse, WriteReport

# For each reference from the facts to a dimension: the fact column and the dimension's table.
REFERENCES = {
    "pickup_date": ("date_key", "dates"),
    "pickup_zone": ("pickup_zone", "zones"),
    "dropoff_zone": ("dropoff_zone", "zones"),
    "payment_type": ("payment_type", "payments"),
    "rate_code": ("rate_code", "rates"),
}

# Columns of each dimension; the first is its key, ``member`` the name that reports show.
DIMENSIONS = {
    "dates": "date_key int, member string, year int, month int, day int, weekday string",
    "zones": "zone_id int, member string, borough string, zone_name string, service_zone string",
    "payments": "payment_type string, member string",
    "rates": "rate_code string, member string",
}


def star_rows(cleaned: DataFrame, service: Service) -> DataFrame:
    """Cleaned trips of one service as rows of the shared fact table."""
    codes = {"payment_type": ("payment_type", PAYMENT_LABELS), "rate_code": ("RatecodeID", RATE_LABELS)}
    keys = {
        "date_key": "year * 10000 + month * 100 + day",  # 0 without a pickup
        "pickup_zone": "PULocationID",
        "dropoff_zone": "DOLocationID",
        "pickup": C.q(service.pickup),
        "dropoff": C.q(service.dropoff),
        **{name: own if own in service.codes else C.lit(labels[0]) for name, (own, labels) in codes.items()},
    }
    keyed = cleaned.withColumns({f"_{name}": F.expr(sql) for name, sql in keys.items()})
    rows = align_measures(keyed, service.flag, ["year", "month", *(f"_{name}" for name in keys)])
    return rows.withColumnsRenamed({f"_{name}": name for name in keys})


def members(used: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """The dimension tables, each member once: those that facts refer to (``reference``, ``key``), and every zone of the lookup."""
    def keys(table: str, dtype: str) -> DataFrame:
        own = [name for name, (_, dimension) in REFERENCES.items() if dimension == table]
        return used.filter(F.col("reference").isin(own)).select(F.col("key").cast(dtype).alias("key")).distinct()

    date = "make_date(key DIV 10000, key DIV 100 % 100, key % 100)"
    dates = keys("dates", "int").selectExpr("key AS date_key", f"CASE WHEN key = 0 THEN 'unknown' ELSE CAST({date} AS STRING) END AS member",
                                            "key DIV 10000 AS year", "key DIV 100 % 100 AS month", "key % 100 AS day",
                                            f"CASE WHEN key > 0 THEN {C.weekday_name(date)} END AS weekday")
    # A zone listed twice is still one member.
    listed = lookup.selectExpr("CAST(location_id AS INT) AS key", f"coalesce(nullif({C.strip_space('borough')}, ''), 'Unknown') AS borough", "zone_name", "service_zone")
    known = listed.filter("key IS NOT NULL").groupBy("key").agg(F.expr("min(struct(borough, zone_name, service_zone)) AS zone"))
    places = keys("zones", "int").join(known, "key", "full_outer").selectExpr(
        "key AS zone_id", "CAST(key AS STRING) AS member", "coalesce(zone.borough, 'Unknown') AS borough", "zone.zone_name", "zone.service_zone")
    found = {"dates": dates, "zones": places, "payments": keys("payments", "string").selectExpr("key AS payment_type", "key AS member"),
             "rates": keys("rates", "string").selectExpr("key AS rate_code", "key AS member")}
    return {table: typed(rows, DIMENSIONS[table]) for table, rows in found.items()}


class StarSchema:
    """The shared fact table and its dimensions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        shared_root(spark)
        self.spark, self.root = spark, root
        self.warehouse = Warehouse(spark, root)

    def load(self, service: Service, files: Sequence[str]) -> int:
        """Add the trips of files that were not loaded before; returns how many files were new."""
        def add(new: Sequence[str], load: str, layouts: Mapping[str, str]) -> WriteReport:
            raw = scan_trips(self.spark, list(new), service.raw_schema, service.dropped, layouts)
            rows = star_rows(clean_trips(raw, service, **LOAD_OPTIONS[service.flag]), service)
            return self.warehouse.append_facts(rows, STAR_FACTS, f"{service.name}-{load}")

        return load_new_files(self.spark, files, join(self.root, "_files", service.name), add)

    def facts(self) -> DataFrame:
        return self.warehouse.facts(STAR_FACTS)

    def _dimension(self, table: str) -> Versions:
        return Versions(self.spark, join(self.root, table), DIMENSIONS[table])

    def dimension(self, table: str) -> DataFrame:
        """One of ``dates``, ``zones``, ``payments`` and ``rates``."""
        versions = self._dimension(table)
        return versions.read(versions.latest())

    def usage(self) -> DataFrame:
        """Trips and fares (in cents) for each ``reference`` to a dimension, ``key`` and ``flag``, from one pass over the facts."""
        refs = ", ".join(f"struct({C.lit(name)} AS reference, CAST({column} AS STRING) AS key)" for name, (column, _) in REFERENCES.items())
        return self.facts().selectExpr("flag", "fare_amount", f"inline(array({refs}))").groupBy("reference", "key", "flag").agg(
            F.count(F.lit(1)).alias("trips"), F.expr(C.cents_sum("fare_amount")).alias("fare_cents"))

    def store_dimensions(self, used: DataFrame, lookup: DataFrame) -> None:
        """Bring the dimensions up to date; one without a new or changed member is left alone."""
        for table, rows in members(used, lookup).items():
            versions = self._dimension(table)
            last = versions.latest()
            if last is None or not rows.exceptAll(versions.read(last)).isEmpty():
                versions.write(0 if last is None else last + 1, rows.coalesce(1))


def build_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all trip files into the star schema; trips and fares of every dimension's members, per service.

    Files that an earlier run on the same ``root`` has loaded are not loaded
    again, so repeating a run changes nothing.
    """
    star = StarSchema(spark, root or run_folder(spark, "build_star_schema"))
    for flag in ALL_TRIPS:
        star.load(BY_FLAG[flag], trip_files(data_dir, BY_FLAG[flag]))
    used = star.usage().checkpoint()
    star.store_dimensions(used, zones(spark, data_dir))
    named = stack(star.dimension(table).selectExpr(
        f"{C.lit(name)} AS reference", f"CAST({DIMENSIONS[table].split()[0]} AS STRING) AS key", "member",
        f"{'borough' if table == 'zones' else 'CAST(NULL AS STRING)'} AS borough") for name, (_, table) in REFERENCES.items())
    out = used.join(named, ["reference", "key"]).selectExpr("reference AS dimension", "member", "flag", "borough", "trips", f"{C.from_cents('fare_cents')} AS fare_sum")
    return typed(out, "dimension string, member string, flag string, borough string, trips bigint, fare_sum double")
