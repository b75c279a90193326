"""Revenue analytics: fares, tips, surcharges and payment methods.

Money sums are exact (cent-valued amounts summed as whole cents) so results do
not depend on partitioning; "null or NaN as 0" applies where a query sums a
column that may be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators.relational import bounded_broadcast, top_per_group, with_share
from tripweave.plans.trips import ALL_TRIPS, TAXI, raw_trips, report_trips, trip_rows, typed, zones
from tripweave.services import PAYMENT_LABELS, RATE_LABELS, YELLOW
from tripweave.session import table_path
from tripweave.sources.files import read_table



def with_borough(spark: SparkSession, data_dir: str, trips: DataFrame) -> DataFrame:
    """Add the trimmed borough of each trip's pickup zone, 'Unknown' when unmatched or null.

    The zone lookup is a fixed-size dimension; it is broadcast after a size
    check, so resolving boroughs adds no shuffle of trips.
    """
    lookup = bounded_broadcast(
        zones(spark, data_dir).selectExpr("CAST(location_id AS INT) AS zone_id", "borough AS zone_borough")
    )
    joined = trips.join(lookup, F.expr("PULocationID = zone_id"), "left")
    keep = [c for c in trips.columns]
    return joined.selectExpr(*[C.q(c) for c in keep], f"coalesce({C.strip_space('zone_borough')}, 'Unknown') AS borough")


def borough_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi trips, fares and total charges per pickup borough, service and month."""
    trips = report_trips(spark, data_dir, TAXI, ["pickup", "PULocationID", "fare", "total_amount"])
    rows = with_borough(spark, data_dir, trips).selectExpr(
        "borough", "flag", "year(pickup) AS year", "month(pickup) AS month",
        C.alias(C.zero_if_missing("fare"), "fare"), C.alias(C.zero_if_missing("total_amount"), "total"),
    )
    out = rows.groupBy("borough", "flag", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.exact_sum("fare")).alias("fare_sum"), F.expr(C.exact_sum("total")).alias("total_sum")
    )
    return typed(out, "borough string, flag string, year int, month int, trips bigint, fare_sum double, total_sum double")


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment method per taxi service and month, with each method's share of the month."""
    trips = report_trips(spark, data_dir, TAXI, ["pickup", "payment_type"])
    rows = trips.selectExpr(
        "flag", "year(pickup) AS year", "month(pickup) AS month",
        C.alias(C.code_label_or_undefined("payment_type", PAYMENT_LABELS), "payment"),
    )
    counts = rows.groupBy("flag", "year", "month", "payment").agg(F.count(F.lit(1)).alias("trips"))
    return typed(with_share(counts, "trips", ["flag", "year", "month"]),
                 "flag string, year int, month int, payment string, trips bigint, share double")


def tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip as a share of fare on card-paid taxi trips, per pickup zone and year."""
    trips = trip_rows(spark, data_dir, TAXI, ["pickup", "PULocationID", "payment_type", "fare", "tip"], with_pickup=True)
    paid = trips.filter(f"payment_type = 1 AND {C.present('fare')} AND fare > 0")
    rows = paid.selectExpr("flag", "PULocationID", "year(pickup) AS year", "fare", C.alias(C.zero_if_missing("tip"), "tip"))
    out = rows.groupBy("flag", "PULocationID", "year").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.exact_sum("tip")).alias("tip_sum"), F.expr(C.exact_sum("fare")).alias("fare_sum")
    ).selectExpr("*", "tip_sum / fare_sum AS tip_rate")
    return typed(out, "flag string, PULocationID int, year int, trips bigint, tip_sum double, fare_sum double, tip_rate double")


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly taxi revenue per service with the change from the previous calendar month.

    ``lag`` runs over the monthly rows of each service (a few dozen), and the
    previous row only counts when it is the immediately preceding month.
    """
    trips = report_trips(spark, data_dir, TAXI, ["pickup", "total_amount"])
    monthly = trips.selectExpr(
        "flag", "year(pickup) AS year", "month(pickup) AS month", C.alias(C.zero_if_missing("total_amount"), "total")
    ).groupBy("flag", "year", "month").agg(F.expr(C.cents_sum("total")).alias("revenue"))
    indexed = monthly.selectExpr("*", "year * 12 + month AS m_index")
    lagged = indexed.selectExpr(
        "flag", "year", "month", "revenue",
        "lag(revenue) OVER (PARTITION BY flag ORDER BY m_index) AS lag_revenue",
        "m_index - lag(m_index) OVER (PARTITION BY flag ORDER BY m_index) AS gap",
    )
    out = lagged.selectExpr(
        "flag", "year", "month", f"{C.from_cents('revenue')} AS revenue",
        f"CASE WHEN gap = 1 THEN {C.from_cents('lag_revenue')} END AS prev_revenue",
    ).selectExpr("*", "CASE WHEN prev_revenue <> 0 THEN (revenue - prev_revenue) / prev_revenue END AS growth")
    return typed(out, "flag string, year int, month int, revenue double, prev_revenue double, growth double")


def surcharge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion surcharge and airport fee totals per service and month."""
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "congestion_surcharge", "airport_fee"])
    rows = trips.selectExpr(
        "flag", "year(pickup) AS year", "month(pickup) AS month",
        C.alias(C.zero_if_missing("congestion_surcharge"), "congestion"), C.alias(C.zero_if_missing("airport_fee"), "airport"),
    )
    out = rows.groupBy("flag", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.exact_sum("congestion")).alias("congestion_sum"),
        F.expr(C.exact_sum("airport")).alias("airport_sum"), F.expr("count_if(congestion > 0)").alias("charged_congestion"),
    )
    return typed(out, "flag string, year int, month int, trips bigint, congestion_sum double, airport_sum double, charged_congestion bigint")


def fare_per_km_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per kilometre for each taxi rate code and year."""
    trips = trip_rows(spark, data_dir, TAXI, ["pickup", "RatecodeID", "fare", "distance"], with_pickup=True)
    ok = trips.filter(f"{C.present('fare')} AND fare > 0 AND {C.present('distance')} AND distance > 0")
    rows = ok.selectExpr(
        "flag", C.alias(C.code_label_or_undefined("RatecodeID", RATE_LABELS), "rate"), "year(pickup) AS year",
        "fare", C.alias(C.km_unrounded("distance"), "km"),
    )
    out = rows.groupBy("flag", "rate", "year").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.exact_sum("fare")).alias("fare_sum"), F.sum("km").alias("km")
    ).selectExpr("flag", "rate", "year", "trips", "fare_sum / km AS fare_per_km")
    return typed(out, "flag string, rate string, year int, trips bigint, fare_per_km double")


def vendor_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare revenue per taxi vendor (as stored; null is its own vendor) and month."""
    trips = report_trips(spark, data_dir, TAXI, ["pickup", "VendorID", "fare"])
    rows = trips.selectExpr("flag", "VendorID", "year(pickup) AS year", "month(pickup) AS month",
                            C.alias(C.zero_if_missing("fare"), "fare"))
    out = rows.groupBy("flag", "VendorID", "year", "month").agg(F.count(F.lit(1)).alias("trips"), F.expr(C.exact_sum("fare")).alias("fare_sum"))
    return typed(out, "flag string, VendorID int, year int, month int, trips bigint, fare_sum double")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares by year, service and pickup borough, with subtotals at every level above.

    ``level`` is 0 for (year, service, borough), 1 for (year, service), 2 for
    a year and 3 for all trips; rolled-up columns are null.
    """
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "PULocationID", "fare"])
    rows = with_borough(spark, data_dir, trips).selectExpr(
        "year(pickup) AS year", "flag", "borough", C.alias(C.zero_if_missing("fare"), "fare")
    )
    out = rows.rollup("year", "flag", "borough").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.exact_sum("fare")).alias("fare_sum"), F.expr("grouping_id()").alias("gid")
    ).selectExpr(
        "CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level", "year", "flag", "borough", "trips", "fare_sum"
    )
    return typed(out, "level int, year int, flag string, borough string, trips bigint, fare_sum double")


def green_trip_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-hail versus dispatched green trips per month."""
    trips = report_trips(spark, data_dir, ("g",), ["pickup", "trip_type"])
    out = trips.selectExpr("year(pickup) AS year", "month(pickup) AS month", "trip_type").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr("count_if(trip_type = 1)").alias("street_hail"),
        F.expr("count_if(trip_type = 2)").alias("dispatch"),
    ).selectExpr("*", "trips - street_hail - dispatch AS unknown", "CAST(dispatch AS DOUBLE) / trips AS dispatch_share")
    return typed(out, "year int, month int, trips bigint, street_hail bigint, dispatch bigint, unknown bigint, dispatch_share double")


def longest_trips(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` longest trips by recorded distance per service and year, for outlier review.

    Ties are broken by pickup, dropoff, zones and fare, so the ranking is total.
    Each task keeps only its own top ``k`` per group before the shuffle.
    """
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "dropoff", "PULocationID", "DOLocationID", "distance", "fare"],
                      with_pickup=True).filter(C.present("distance"))
    rows = trips.selectExpr("flag", "year(pickup) AS year", "pickup", "dropoff", "PULocationID", "DOLocationID",
                            "distance AS distance_miles", "fare")
    order = ["distance_miles DESC", "pickup ASC NULLS LAST", "dropoff ASC NULLS LAST", "PULocationID ASC NULLS LAST",
             "DOLocationID ASC NULLS LAST", "fare ASC NULLS LAST"]
    top = top_per_group(rows, ["flag", "year"], order, k, salts=64)
    return typed(top, "flag string, year int, rank int, pickup timestamp_ntz, dropoff timestamp_ntz, PULocationID int, "
                      "DOLocationID int, distance_miles double, fare double")


def net_of_reversals(rows: DataFrame) -> DataFrame:
    """Trips, voided trips and fares per pickup year and month of ``rows`` (yellow trips and reversals together).

    A reversal repeats a trip with the fare negated. Equal trips cannot be told
    apart, so matching is a matter of counts: of m reversals and n trips that
    agree, min(m, n) are voided. One aggregation does it, without a join.
    """
    fare = C.zero_if_missing("fare_amount")
    counted = rows.selectExpr(
        "VendorID", f"{C.q('tpep_pickup_datetime')} AS pickup", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance",
        f"abs({fare}) AS fare", f"{fare} < 0D AS reversal")
    keys = [c for c in counted.columns if c != "reversal"]
    groups = counted.groupBy(*keys).agg(F.expr("count_if(NOT reversal)").alias("trips"), F.expr("count_if(reversal)").alias("reversals"))
    matched = groups.selectExpr("*", "CASE WHEN pickup IS NULL THEN 0L ELSE least(trips, reversals) END AS voided", f"{C.cents('fare')} AS cents")
    return matched.groupBy(F.expr("coalesce(year(pickup), 0)").alias("year"), F.expr("coalesce(month(pickup), 0)").alias("month")).agg(
        F.sum("trips").alias("trips"), F.sum("voided").alias("voided"), F.expr("sum(reversals - voided)").alias("unmatched"),
        F.expr(C.from_cents("sum(cents * trips)")).alias("gross_fare"), F.expr(C.from_cents("sum(cents * (trips - voided))")).alias("net_fare"))


def net_voided_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow fare revenue without the trips that a later reversal voided, which the loads keep."""
    trips = raw_trips(spark, data_dir, YELLOW)
    reversals = read_table(spark, table_path(data_dir, "yellow_reversals"), YELLOW.raw_schema)
    return typed(net_of_reversals(trips.unionByName(reversals)),
                 "year int, month int, trips bigint, voided bigint, unmatched bigint, gross_fare double, net_fare double")
