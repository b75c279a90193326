"""Report queries over a data folder of raw trip tables.

Each function takes a session and the folder holding the raw tables, cleans
the trips the way the batch loads do (without storing them) and returns the
report. ``build_reports`` in ``tripweave.plans.loads`` stores the same
reports from the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators import reports as R
from tripweave.plans.trips import ALL_TRIPS, TAXI, cleaned_facts, report_trips


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips each vendor of each service makes in each hour of the day."""
    return R.trips_by_hour(cleaned_facts(spark, data_dir, ALL_TRIPS))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service and weekday, with the smallest vendor as the row's vendor."""
    return R.trips_by_weekday(cleaned_facts(spark, data_dir, ALL_TRIPS))


def trips_by_weekday_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service, vendor and weekday."""
    return R.trips_by_weekday(cleaned_facts(spark, data_dir, ALL_TRIPS), by_vendor=True)


def trips_by_zone_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service, vendor, pickup year and pickup zone."""
    return R.trips_by_zone_year(cleaned_facts(spark, data_dir, ALL_TRIPS))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten measures per service and year, summed exactly and rounded to whole numbers."""
    return R.yearly_totals(cleaned_facts(spark, data_dir, ALL_TRIPS))


def zone_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly totals per pickup zone as well."""
    return R.zone_year_totals(cleaned_facts(spark, data_dir, ALL_TRIPS))


def monthly_fare_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi fare per calendar month beside the service's overall mean fare."""
    return R.monthly_fare_vs_overall(cleaned_facts(spark, data_dir, TAXI))


def trip_time_series(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Trips, fare and kilometres per service and pickup time bucket (hour, day, month or year).

    Buckets are built from the pickup's calendar fields, so no time zone can
    shift them; each trip's kilometres are rounded before summing, as loaded.
    """
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "fare", "distance"])
    return (
        trips.selectExpr(
            "flag",
            C.alias(C.truncate_wall_clock("pickup", grain), "bucket"),
            C.alias(C.zero_if_missing("fare"), "fare"),
            C.alias(C.miles_to_km(C.zero_if_missing("distance")), "km"),
        )
        .groupBy("flag", "bucket")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.expr(C.exact_sum("fare")).alias("fare_sum"),
            F.expr(C.exact_sum("km")).alias("distance_km"),
        )
    )
