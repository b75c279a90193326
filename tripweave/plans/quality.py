"""Data-quality reports over the raw trip tables.

Each report scans a table once and computes all of its counts in a single
aggregate; the per-column or per-reason rows are then unpivoted from that
one result row per group, so no report rescans a table per column or reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.functions import columns as C
from tripweave.operators.relational import row_identity
from tripweave.plans.trips import ALL_TRIPS, raw_trips, stack, trip_rows, typed
from tripweave.services import BY_FLAG, LEGACY_YELLOW_TABLE
from tripweave.session import table_path

# The raw trip tables the quality reports cover, in report order.
RAW_TABLES = ("yellow_trips", "yellow_trips_legacy", "green_trips", "hvfhs_trips", "fhv_trips")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)


def _stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw table exactly as stored (column names and types from its files)."""
    return spark.read.parquet(table_path(data_dir, table))


def _pickup_dropoff(table: str) -> tuple[str, str]:
    if table == LEGACY_YELLOW_TABLE:
        svc = BY_FLAG["y"]
    else:
        svc = next(s for s in BY_FLAG.values() if s.table == table)
    return svc.pickup, svc.dropoff


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, NaN, zeros, negatives and blanks for every column of ``df``, in one pass."""
    aggs = ["count(1) AS `rows`"]
    names = []
    for i, f in enumerate(df.schema.fields):
        c = C.q(f.name)
        numeric = isinstance(f.dataType, _NUMERIC)
        floating = isinstance(f.dataType, _FLOATING)
        text = isinstance(f.dataType, T.StringType)
        aggs.append(f"count_if({c} IS NULL) AS n{i}")
        aggs.append(f"count_if(isnan({c})) AS nan{i}" if floating else f"0L AS nan{i}")
        if numeric:
            valid = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if floating else "")
            aggs.append(f"count_if({valid} AND {c} = 0) AS z{i}")
            aggs.append(f"count_if({valid} AND {c} < 0) AS neg{i}")
        else:
            aggs.append(f"0L AS z{i}")
            aggs.append(f"0L AS neg{i}")
        aggs.append(f"count_if({c} RLIKE '^\\\\s*$') AS b{i}" if text else f"0L AS b{i}")
        names.append(f.name)
    wide = df.selectExpr(*aggs)
    entries = ", ".join(f"{C.lit(n)}, n{i}, nan{i}, z{i}, neg{i}, b{i}" for i, n in enumerate(names))
    long = wide.selectExpr(
        f"{C.lit(table)} AS table_name", "`rows`",
        f"stack({len(names)}, {entries}) AS (column_name, nulls, nans, zeros, negatives, blanks)",
    )
    return long.selectExpr("table_name", "column_name", "`rows`", "nulls", "nans", "zeros", "negatives", "blanks")


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw trip tables: rows, nulls, NaN, zeros, negatives, blanks."""
    out = stack(column_profile(_stored(spark, data_dir, t), t) for t in RAW_TABLES)
    return typed(out, "table_name string, column_name string, rows bigint, nulls bigint, nans bigint, zeros bigint, "
                      "negatives bigint, blanks bigint")


def repeat_summary(df: DataFrame, table: str) -> DataFrame:
    """Exact repeats in one table: rows, distinct rows, repeated groups, extra copies, largest group.

    Rows are grouped by 128 bits of all their columns, in which null equals
    null and NaN equals NaN. Spark combines copies map-side before the shuffle,
    so one row with millions of copies travels as one partial count per task.
    """
    groups = df.selectExpr(f"{row_identity(df.columns)} AS row").groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.expr("count_if(copies > 1)").alias("repeated_groups"), F.max("copies").alias("max_copies"),
    ).selectExpr(
        f"{C.lit(table)} AS table_name", "coalesce(`rows`, 0L) AS `rows`", "distinct_rows", "repeated_groups",
        "coalesce(`rows`, 0L) - distinct_rows AS extra_copies", "coalesce(max_copies, 1L) AS max_copies",
    )


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exact repeated rows in each raw trip table, since trips carry no id."""
    out = stack(repeat_summary(_stored(spark, data_dir, t), t) for t in RAW_TABLES)
    return typed(out, "table_name string, rows bigint, distinct_rows bigint, repeated_groups bigint, extra_copies bigint, "
                      "max_copies bigint")


def clock_problems(df: DataFrame, table: str, pickup: str, dropoff: str,
                   start: str = "2019-01-01 00:00:00", end: str = "2024-01-01 00:00:00") -> DataFrame:
    p, d = C.q(pickup), C.q(dropoff)
    wide = df.selectExpr(
        f"count_if({p} IS NULL) AS null_pickup",
        f"count_if({p} < TIMESTAMP_NTZ'{start}') AS before_span",
        f"count_if({p} >= TIMESTAMP_NTZ'{end}') AS after_span",
        f"count_if({d} < {p}) AS dropoff_before_pickup",
    )
    return wide.selectExpr(
        f"{C.lit(table)} AS table_name",
        "stack(4, 'null_pickup', null_pickup, 'before_span', before_span, 'after_span', after_span, "
        "'dropoff_before_pickup', dropoff_before_pickup) AS (reason, trips)",
    ).filter("trips > 0")


def out_of_span_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a missing pickup, a pickup outside 2019-2023, or a dropoff before the pickup."""
    parts = []
    for t in RAW_TABLES:
        pickup, dropoff = _pickup_dropoff(t)
        times = T.StructType([T.StructField(pickup, T.TimestampNTZType()), T.StructField(dropoff, T.TimestampNTZType())])
        df = spark.read.schema(times).parquet(table_path(data_dir, t))
        parts.append(clock_problems(df, t, pickup, dropoff))
    return typed(stack(parts), "table_name string, reason string, trips bigint")


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose duration, distance or speed cannot be real, per service, year and reason."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "dropoff", "distance"]).filter(
        "pickup IS NOT NULL AND dropoff IS NOT NULL"
    )
    rows = trips.selectExpr(
        "flag", "year(pickup) AS year", C.alias(C.exact_seconds_between("pickup", "dropoff"), "d"),
        f"CASE WHEN {C.present('distance')} THEN {C.km_unrounded('distance')} END AS km",
    )
    wide = rows.groupBy("flag", "year").agg(
        F.expr("count_if(d <= 0)").alias("non_positive_duration"),
        F.expr("count_if(d > 86400)").alias("over_24_hours"),
        F.expr("count_if(km > 500)").alias("over_500_km"),
        F.expr("count_if(CASE WHEN d > 0 THEN km / (d / 3600D) END > 150)").alias("over_150_kmh"),
    )
    out = wide.selectExpr(
        "flag", "year",
        "stack(4, 'non_positive_duration', non_positive_duration, 'over_24_hours', over_24_hours, "
        "'over_500_km', over_500_km, 'over_150_kmh', over_150_kmh) AS (reason, trips)",
    ).filter("trips > 0")
    return typed(out, "flag string, year int, reason string, trips bigint")


def rejected_rows(spark: SparkSession, data_dir: str, flag: str) -> DataFrame:
    """The raw rows of one service that the load drops at the fare check, unchanged."""
    svc = BY_FLAG[flag]
    return raw_trips(spark, data_dir, svc).filter(f"NOT ({C.fare_kept(C.q(svc.fare))})")


def quarantine_rejected(spark: SparkSession, data_dir: str, target: str) -> dict[str, str]:
    """Write each service's rejected raw rows to its own quarantine table under ``target``."""
    written = {}
    for flag in ALL_TRIPS:
        path = f"{target.rstrip('/')}/rejected_{BY_FLAG[flag].table}"
        rejected_rows(spark, data_dir, flag).write.mode("errorifexists").parquet(path)
        written[flag] = path
    return written


def rejected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and pickup month, rows rejected at the fare check, their fares, and rows kept."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "fare"]).selectExpr(
        "flag", "coalesce(year(pickup), 0) AS year", "coalesce(month(pickup), 0) AS month",
        C.alias(C.zero_if_missing("fare"), "fare"),
    )
    out = trips.groupBy("flag", "year", "month").agg(
        F.expr("count_if(fare < 0)").alias("rejected"),
        F.expr(C.from_cents(f"sum(CASE WHEN fare < 0 THEN {C.cents('fare')} END)")).alias("fare_sum"),
        F.expr("count_if(fare >= 0)").alias("kept"),
    ).filter("rejected > 0")
    return typed(out, "flag string, year int, month int, rejected bigint, fare_sum double, kept bigint")


def rejected_trip_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Account for the raw trips the loads drop at the fare check, so nothing disappears unreported.

    The rejected raw rows are written to quarantine tables (under ``target``,
    or a new run folder in the shared work folder), and the per-month account
    is returned.
    """
    from tripweave.session import run_folder

    quarantine_rejected(spark, data_dir, target or run_folder(spark, "rejected_trip_rows"))
    return rejected_summary(spark, data_dir)
