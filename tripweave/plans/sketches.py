"""Approximate summaries and sampling over all trips.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna style ``percentile_approx``: both merge partial sketches
per task, so memory per group is fixed however many trips it holds.
Heavy-hitter zone pairs are counted exactly: the key space is bounded by the
zone lookup, and map-side aggregation makes an exact count as cheap as a
sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators.relational import top_per_group
from tripweave.plans.forhire import _waits
from tripweave.plans.trips import ALL_TRIPS, report_trips, trip_rows, typed

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup-dropoff zone pairs per service and month, with exact trip counts."""
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "PULocationID", "DOLocationID"])
    out = trips.selectExpr("flag", "year(pickup) AS year", "month(pickup) AS month", "PULocationID", "DOLocationID") \
        .groupBy("flag", "year", "month").agg(
            F.count(F.lit(1)).alias("trips"),
            F.expr(f"approx_count_distinct(struct(PULocationID, DOLocationID), {DISTINCT_RSD})").alias("distinct_pairs"),
        )
    return typed(out, "flag string, year int, month int, trips bigint, distinct_pairs double")


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fares per service and year."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "fare"], with_pickup=True)
    valid = trips.filter(f"{C.present('fare')} AND fare >= 0").selectExpr("flag", "year(pickup) AS year", "fare")
    out = valid.groupBy("flag", "year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr(f"percentile_approx(fare, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})").alias("q"),
    ).selectExpr("flag", "year", "trips", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    return typed(out, "flag string, year int, trips bigint, p50 double, p90 double, p99 double")


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rider wait per high-volume licensee and month."""
    out = _waits(spark, data_dir).groupBy("hvfhs_license_num", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr(f"percentile_approx(wait, array(0.5D, 0.9D), {QUANTILE_ACCURACY})").alias("q"),
    ).selectExpr("hvfhs_license_num", "year", "month", "trips", "q[0] AS p50_wait", "q[1] AS p90_wait")
    return typed(out, "hvfhs_license_num string, year int, month int, trips bigint, p50_wait bigint, p90_wait bigint")


def heavy_hitter_od_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent pickup-dropoff zone pairs per service over the whole history."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["PULocationID", "DOLocationID"], fare_checked=True)
    counts = trips.groupBy("flag", "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    top = top_per_group(counts, ["flag"], ["est_trips DESC", "PULocationID ASC", "DOLocationID ASC"], k)
    return typed(top, "flag string, PULocationID int, DOLocationID int, est_trips bigint")


def sample_trips_stratified(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of trips with a pickup time.

    Every candidate row (repeats included) is kept independently with
    probability ``fraction``, so each (service, year, month) stratum gets
    about ``fraction`` of its rows. The choice hashes the seed with the row's
    file and place in it, so the same seed over the same files gives the same
    sample however the files are split into tasks.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    chosen = f"shiftrightunsigned(xxhash64(_metadata.file_name, _metadata.row_index, {int(seed)}L), 11) < {int(fraction * (1 << 53))}L"
    sample = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "dropoff", "PULocationID", "DOLocationID", "distance", "fare"],
                       with_pickup=True, where=chosen)
    out = sample.selectExpr("flag", "pickup", "dropoff", "PULocationID", "DOLocationID", "distance AS distance_miles", "fare")
    return typed(out, "flag string, pickup timestamp_ntz, dropoff timestamp_ntz, PULocationID int, DOLocationID int, "
                      "distance_miles double, fare double")


def zone_pair_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical taxi travel time per pickup-dropoff zone pair and pickup hour, for travel-time estimates.

    Trips are yellow and green rows the loads keep, with pickup and dropoff
    and a positive duration. Per service, zone pair and hour: trips,
    and approximate median and 90th percentile duration in seconds (rank
    error at most trips / 10,000); the sketches merge per task, so a busy pair
    never gathers its trips in one place.
    """
    trips = report_trips(spark, data_dir, ("y", "g"), ["pickup", "dropoff", "PULocationID", "DOLocationID"])
    rows = trips.filter("dropoff IS NOT NULL").selectExpr(
        "flag", "PULocationID", "DOLocationID", "CAST(hour(pickup) AS INT) AS hour",
        C.alias(C.seconds_between("pickup", "dropoff"), "seconds"),
    ).filter("seconds > 0")
    out = rows.groupBy("flag", "PULocationID", "DOLocationID", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr(f"percentile_approx(seconds, array(0.5D, 0.9D), {QUANTILE_ACCURACY})").alias("q"),
    ).selectExpr("flag", "PULocationID", "DOLocationID", "hour", "trips", "q[0] AS p50_seconds", "q[1] AS p90_seconds")
    return typed(out, "flag string, PULocationID int, DOLocationID int, hour int, trips bigint, p50_seconds bigint, "
                      "p90_seconds bigint")
