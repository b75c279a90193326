"""Demand analytics: where and when trips happen, and how long and far they go.

All queries read the raw trip tables of a data folder. "Trips" are the rows
the loads keep (fare, null or NaN as 0, >= 0) with a pickup time unless a
query says otherwise; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators.relational import bounded_broadcast, top_per_group, with_share
from tripweave.plans.trips import ALL_SERVICES, ALL_TRIPS, TAXI, report_trips, trip_rows, typed, zones



def zone_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service, pickup zone, weekday and hour, for demand heat maps."""
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "PULocationID"])
    cells = trips.selectExpr(
        "flag", "PULocationID", C.alias(C.weekday_name("pickup"), "day_name"), "CAST(hour(pickup) AS INT) AS hour"
    )
    out = cells.groupBy("flag", "PULocationID", "day_name", "hour").agg(F.count(F.lit(1)).alias("trips"))
    return typed(out, "flag string, PULocationID int, day_name string, hour int, trips bigint")


def top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones per service and year, ties to the smaller zone id."""
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "PULocationID"])
    counts = trips.selectExpr("flag", "year(pickup) AS year", "PULocationID").groupBy(
        "flag", "year", "PULocationID"
    ).agg(F.count(F.lit(1)).alias("trips"))
    top = top_per_group(counts, ["flag", "year"], ["trips DESC", "PULocationID ASC"], k)
    return typed(top, "flag string, year int, rank int, PULocationID int, trips bigint")


def od_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix: trips per service, year, pickup zone and dropoff zone."""
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "PULocationID", "DOLocationID"])
    out = trips.selectExpr("flag", "year(pickup) AS year", "PULocationID", "DOLocationID").groupBy(
        "flag", "year", "PULocationID", "DOLocationID"
    ).agg(F.count(F.lit(1)).alias("trips"))
    return typed(out, "flag string, year int, PULocationID int, DOLocationID int, trips bigint")


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each service and day, the pickup hour with the most trips (earliest on ties).

    Hourly counts are reduced to the peak with a ``max`` over (count, -hour)
    structs: an aggregate, so no per-day sort is needed.
    """
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup"])
    hourly = trips.selectExpr("flag", "to_date(pickup) AS pickup_date", "hour(pickup) AS hour").groupBy(
        "flag", "pickup_date", "hour"
    ).agg(F.count(F.lit(1)).alias("trips"))
    daily = hourly.groupBy("flag", "pickup_date").agg(
        F.expr("max(struct(trips, -hour AS neg_hour))").alias("peak"), F.sum("trips").alias("day_trips")
    )
    out = daily.selectExpr("flag", "pickup_date", "-peak.neg_hour AS peak_hour", "peak.trips AS peak_trips", "day_trips")
    return typed(out, "flag string, pickup_date date, peak_hour int, peak_trips bigint, day_trips bigint")


def rolling_7day_trips(
    spark: SparkSession, data_dir: str, start: str = "2019-01-01", end: str = "2023-12-31"
) -> DataFrame:
    """Daily trips per service over a date span, zero-filled, with a trailing 7-day mean.

    Daily counts are joined to a calendar of the span (a few thousand rows per
    service), so the window runs over days, not trips. At the start of the
    span the mean covers the days available.
    """
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup"], fare_checked=True, with_pickup=True)
    daily = (
        trips.selectExpr("flag", "to_date(pickup) AS pickup_date")
        .filter(f"pickup_date BETWEEN DATE'{start}' AND DATE'{end}'")
        .groupBy("flag", "pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    flags = ", ".join(f"'{f}'" for f in ALL_TRIPS)
    calendar = spark.sql(
        f"SELECT flag, d AS pickup_date FROM (SELECT explode(array({flags})) AS flag) "
        f"LATERAL VIEW explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 DAY)) AS d"
    )
    filled = calendar.join(daily, ["flag", "pickup_date"], "left").selectExpr(
        "flag", "pickup_date", "coalesce(trips, 0L) AS trips"
    )
    out = filled.selectExpr(
        "flag", "pickup_date", "trips",
        "avg(trips) OVER (PARTITION BY flag ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d",
    )
    return typed(out, "flag string, pickup_date date, trips bigint, avg_7d double")


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's share of all recorded trips per month, across all four services."""
    trips = trip_rows(spark, data_dir, ALL_SERVICES, ["pickup"], with_pickup=True)
    monthly = trips.selectExpr("flag", "year(pickup) AS year", "month(pickup) AS month").groupBy(
        "flag", "year", "month"
    ).agg(F.count(F.lit(1)).alias("trips"))
    return typed(with_share(monthly, "trips", ["year", "month"]), "flag string, year int, month int, trips bigint, share double")


def weekday_hour_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare (null or NaN as 0) per service, weekday and pickup hour."""
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "fare"])
    cells = trips.selectExpr(
        "flag", C.alias(C.weekday_name("pickup"), "day_name"), "hour(pickup) AS hour",
        C.alias(C.zero_if_missing("fare"), "fare"),
    )
    out = cells.groupBy("flag", "day_name", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.cents_sum("fare")).alias("fare_cents")
    )
    out = out.selectExpr("flag", "day_name", "hour", "trips", f"{C.from_cents('fare_cents')} / trips AS avg_fare")
    return typed(out, "flag string, day_name string, hour int, trips bigint, avg_fare double")


def avg_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed in km/h per service and pickup hour: total km over total hours."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "dropoff", "distance"])
    moving = trips.filter(
        f"pickup IS NOT NULL AND dropoff IS NOT NULL AND dropoff > pickup AND {C.present('distance')} AND distance > 0"
    )
    rows = moving.selectExpr(
        "flag", "hour(pickup) AS hour", C.alias(C.km_unrounded("distance"), "km"),
        C.alias(C.exact_seconds_between("pickup", "dropoff"), "seconds"),
    )
    out = rows.groupBy("flag", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("km").alias("km"), F.sum("seconds").alias("seconds")
    ).selectExpr("flag", "hour", "trips", "km / (seconds / 3600D) AS avg_kmh")
    return typed(out, "flag string, hour int, trips bigint, avg_kmh double")


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip duration statistics per service and pickup month, negative durations included."""
    trips = trip_rows(spark, data_dir, ALL_SERVICES, ["pickup", "dropoff"])
    rows = trips.filter("pickup IS NOT NULL AND dropoff IS NOT NULL").selectExpr(
        "flag", "year(pickup) AS year", "month(pickup) AS month", C.alias(C.seconds_between("pickup", "dropoff"), "d")
    )
    out = rows.groupBy("flag", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.min("d").alias("min_seconds"), F.max("d").alias("max_seconds"),
        F.expr("CAST(sum(d) AS DOUBLE) / count(1)").alias("mean_seconds"),
        F.expr("count_if(d < 0)").alias("negative"),
    )
    return typed(
        out,
        "flag string, year int, month int, trips bigint, min_seconds bigint, max_seconds bigint, "
        "mean_seconds double, negative bigint",
    )


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per whole kilometre of distance (0-49, 50 for 50 and more, -1 below 0) per service."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["distance"]).filter(C.present("distance"))
    km = C.km_unrounded("distance")
    bucket = f"CASE WHEN {km} < 0 THEN -1 WHEN {km} >= 50 THEN 50 ELSE CAST(floor({km}) AS INT) END"
    out = trips.selectExpr("flag", C.alias(bucket, "bucket_km")).groupBy("flag", "bucket_km").agg(F.count(F.lit(1)).alias("trips"))
    return typed(out, "flag string, bucket_km int, trips bigint")


def zone_service_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each zone's pickups taken by street-hail taxis versus high-volume apps, per year."""
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "PULocationID"])
    out = trips.selectExpr("flag", "PULocationID", "year(pickup) AS year").groupBy("PULocationID", "year").agg(
        F.expr("count_if(flag = 'y')").alias("yellow"),
        F.expr("count_if(flag = 'g')").alias("green"),
        F.expr("count_if(flag = 'other')").alias("hvfhs"),
    )
    out = out.selectExpr("*", "CAST(yellow + green AS DOUBLE) / (yellow + green + hvfhs) AS taxi_share")
    return typed(out, "PULocationID int, year int, yellow bigint, green bigint, hvfhs bigint, taxi_share double")


def airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids whose service zone is 'Airports' (trimmed, any case)."""
    z = zones(spark, data_dir)
    return z.filter("lower(trim(service_zone)) = 'airports'").selectExpr("CAST(location_id AS INT) AS airport_id").distinct()


def airport_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips starting or ending at an airport zone, per service and month.

    The airport ids come from the zone lookup (a fixed-size dimension), size
    checked and broadcast, so the per-trip test is a map-side join.
    """
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "PULocationID", "DOLocationID"])
    airports = bounded_broadcast(airport_zones(spark, data_dir))
    pu = airports.selectExpr("airport_id AS pu_airport")
    do = airports.selectExpr("airport_id AS do_airport")
    tagged = (
        trips.join(pu, F.expr("PULocationID = pu_airport"), "left")
        .join(do, F.expr("DOLocationID = do_airport"), "left")
        .selectExpr(
            "flag", "year(pickup) AS year", "month(pickup) AS month",
            "(pu_airport IS NOT NULL OR do_airport IS NOT NULL) AS is_airport",
        )
    )
    out = tagged.groupBy("flag", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.expr("count_if(is_airport)").alias("airport_trips")
    ).selectExpr("*", "CAST(airport_trips AS DOUBLE) / trips AS share")
    return typed(out, "flag string, year int, month int, trips bigint, airport_trips bigint, share double")


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per recorded passenger count per taxi service and year, missing and implausible counts included."""
    trips = trip_rows(spark, data_dir, TAXI, ["pickup", "passenger_count"], with_pickup=True)
    rows = trips.selectExpr(
        "flag", "year(pickup) AS year",
        f"CASE WHEN {C.present('passenger_count')} THEN {C.truncate_to_int('passenger_count')} END AS passengers",
    )
    counts = rows.groupBy("flag", "year", "passengers").agg(F.count(F.lit(1)).alias("trips"))
    return typed(with_share(counts, "trips", ["flag", "year"]), "flag string, year int, passengers int, trips bigint, share double")


def daily_service_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per service and pickup date: trips, fare revenue, mean fare and mean kilometres.

    Trips are the rows the loads keep with a pickup time; fares and distances
    with null or NaN read as 0, distances converted and rounded as loaded.
    """
    trips = report_trips(spark, data_dir, ALL_TRIPS, ["pickup", "fare", "distance"])
    rows = trips.selectExpr("flag", "to_date(pickup) AS pickup_date", C.alias(C.zero_if_missing("fare"), "fare"),
                            C.alias(C.miles_to_km(C.zero_if_missing("distance")), "km"))
    out = rows.groupBy("flag", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.cents_sum("fare")).alias("fare_cents"),
        F.expr(C.cents_sum("km")).alias("km_cents"),
    ).selectExpr("flag", "pickup_date", "trips", f"{C.from_cents('fare_cents')} AS fare_sum",
                 f"{C.from_cents('fare_cents')} / trips AS mean_fare", f"{C.from_cents('km_cents')} / trips AS mean_km")
    return typed(out, "flag string, pickup_date date, trips bigint, fare_sum double, mean_fare double, mean_km double")


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and day, pickups, dropoffs and net inflow of vehicles across all services.

    Pickups count on the pickup date in the pickup zone, dropoffs on the
    dropoff date in the dropoff zone; net_inflow = dropoffs - pickups shows
    where vehicles pile up and where they must be sent.
    """
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "dropoff", "PULocationID", "DOLocationID"], fare_checked=True)
    ups = trips.filter("pickup IS NOT NULL AND PULocationID IS NOT NULL").selectExpr(
        "PULocationID AS location_id", "to_date(pickup) AS day", "1L AS pickups", "0L AS dropoffs")
    downs = trips.filter("dropoff IS NOT NULL AND DOLocationID IS NOT NULL").selectExpr(
        "DOLocationID AS location_id", "to_date(dropoff) AS day", "0L AS pickups", "1L AS dropoffs")
    out = ups.unionByName(downs).groupBy("location_id", "day").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    ).selectExpr("*", "dropoffs - pickups AS net_inflow")
    return typed(out, "location_id int, day date, pickups bigint, dropoffs bigint, net_inflow bigint")
