"""How many taxis are needed where: trips under way at once, taxis free when riders ask for a trip, and rides that could be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators.relational import row_identity
from tripweave.plans.trips import ALL_TRIPS, TAXI, raw_trips, stack, trip_rows, typed
from tripweave.services import BY_FLAG, HVFHS

UP_TO_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Zone ids that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)

MOST_ROWS_A_TASK = 500_000


def latest_before(events: DataFrame, keys: list[str]) -> DataFrame:
    """Requests with ``latest``, the latest supply time at or before each (null if there is none).

    ``events`` has the ``keys``, a time ``at`` and ``is_request``; other rows
    are supplies. Each key is cut into days. A small table of each day's last
    supply tells what every day starts with; that time joins the day as one
    more supply, so events are only ordered inside a key's day and no task
    holds a whole key.
    """
    own = ", ".join(keys)
    dated = events.filter("is_request OR at IS NOT NULL").withColumn("day", F.to_date("at"))
    days = dated.groupBy(*keys, "day").agg(F.expr("max(at) FILTER (WHERE NOT is_request)").alias("last"))
    carried = days.selectExpr(*keys, "day", f"max(last) OVER (PARTITION BY {own} ORDER BY day {BEFORE}) AS at", "false AS is_request")
    both = dated.unionByName(carried.filter("at IS NOT NULL AND day IS NOT NULL"), allowMissingColumns=True)
    latest = f"max(CASE WHEN NOT is_request THEN at END) OVER (PARTITION BY {own}, day ORDER BY at, is_request {UP_TO_HERE})"
    return both.selectExpr("*", f"{latest} AS latest").filter("is_request").drop("day", "is_request")


def taxi_supply_at_requests(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """How recently a taxi had become free in the zone of each app request, per request year and zone.

    A zone where most requests find a taxi that was free minutes ago is
    business that street-hail taxis could have had.
    """
    supply = trip_rows(spark, data_dir, TAXI, ["DOLocationID", "dropoff"]).selectExpr("DOLocationID AS zone", "dropoff AS at", "false AS is_request")
    asked = spark.read.schema(HVFHS.raw_schema).parquet(f"{data_dir.rstrip('/')}/{HVFHS.table}.parquet").selectExpr(
        "PULocationID AS zone", "request_datetime AS at", "true AS is_request")
    gap = "CAST(CAST((at) - (latest) AS INTERVAL SECOND) AS DECIMAL(18, 6))"
    rows = latest_before(supply.unionByName(asked), ["zone"]).selectExpr("year(at) AS year", "zone AS PULocationID", f"CAST({gap} * 1000000 AS BIGINT) AS gap")
    out = rows.groupBy("year", "PULocationID").agg(
        F.count(F.lit(1)).alias("requests"), F.count("gap").alias("with_taxi"), F.expr(f"count_if(gap <= {int(minutes)} * 60000000L)").alias("within_limit"),
        F.expr("sum(gap) / 1000000D / nullif(count(gap), 0)").alias("mean_gap_seconds"))
    return typed(out, "year int, PULocationID int, requests bigint, with_taxi bigint, within_limit bigint, mean_gap_seconds double")


def under_way(trips: DataFrame) -> DataFrame:
    """For every pickup time of each ``flag``: trips ``started`` then, and trips ``under_way`` (``flag``, ``pickup``, ``dropoff``).

    A sweep over starts and ends. Times are cut into hours; running totals over
    the hours tell how many trips each begins with, which joins the hour as one
    more change at its start. A trip that ends when another starts is over by then.
    """
    changes = trips.selectExpr("flag", "inline(array(struct(pickup AS at, 1L AS change, 1L AS started), struct(dropoff AS at, -1L AS change, 0L AS started)))")
    hour = C.truncate_wall_clock("at", "hour")
    moments = changes.groupBy("flag", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started")).selectExpr("*", f"{hour} AS hour")
    hours = moments.groupBy("flag", "hour").agg(F.sum("change").alias("change"))
    carried = hours.selectExpr("flag", "hour AS at", f"coalesce(sum(change) OVER (PARTITION BY flag ORDER BY hour {BEFORE}), 0L) AS change", "0L AS started", "hour")
    # Rows at equal times count together: the frame of RANGE takes them all.
    total = "sum(change) OVER (PARTITION BY flag, hour ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return moments.unionByName(carried).selectExpr("flag", "at", "started", f"{total} AS under_way").filter("started > 0")


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once per service and day, and when: the fleet that the day needed."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["pickup", "dropoff"], fare_checked=True, with_pickup=True).filter("dropoff > pickup")
    out = under_way(trips).groupBy("flag", F.to_date("at").alias("pickup_date")).agg(
        F.sum("started").alias("started"), F.max("under_way").alias("peak_trips"), F.expr("min_by(at, struct(-under_way, at))").alias("peak_at"))
    return typed(out, "flag string, pickup_date date, started bigint, peak_trips bigint, peak_at timestamp_ntz")


def tasks_for(spark: SparkSession, rows: int, most: int = MOST_ROWS_A_TASK) -> int:
    """In how many partitions to shuffle ``rows``: as many as the session is set to, or more if each would hold over ``most``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // most))


def runs(moments: DataFrame, keys: list[str], seconds: int, tasks: int | None = None) -> DataFrame:
    """Runs of ``moments`` (``keys``, a time ``at``, a count ``trips``) without a gap of over ``seconds``; returns each run's ``trips``.

    Times are ordered inside each key's day only. A run that comes within
    ``seconds`` of midnight may go on over it; only those runs are shuffled
    once more and joined, at most two for each key and day while the gap is
    short. Rows are shuffled into ``tasks`` partitions, or as many as the
    session is set to. Moments that have their ``day`` and already lie in such
    partitions by ``keys`` and ``day`` stay where they are.
    """
    own, number, gap = ", ".join(keys), [tasks] if tasks else [], f"make_dt_interval(0, 0, 0, {int(seconds)})"
    dated = moments if "day" in moments.columns else moments.withColumn("day", F.to_date("at"))

    def begun(rows: DataFrame, within: str, order: str, last: str) -> DataFrame:
        """Rows with ``run``, the start of the run each belongs to: the latest that follows a gap."""
        ordered = f"PARTITION BY {within} ORDER BY {order}"
        spaced = rows.selectExpr("*", f"lag({last}) OVER ({ordered}) AS previous")
        begins = spaced.selectExpr("*", f"CASE WHEN previous IS NULL OR {order} - previous > {gap} THEN {order} END AS begins")
        return begins.selectExpr("*", f"max(begins) OVER ({ordered} {UP_TO_HERE}) AS run")

    in_day = begun(dated.repartition(*number, *keys, "day"), f"day, {own}", "at", "at").groupBy(*keys, "day", "run").agg(
        F.sum("trips").alias("trips"), F.max("at").alias("ends"))
    to_midnight = "least(run - day, date_add(day, 1) - ends)"
    inside = in_day.filter(f"{to_midnight} > {gap} OR ends IS NULL").select(*keys, "run", "trips")
    near = in_day.filter(f"{to_midnight} <= {gap}").selectExpr(*keys, "run AS at", "ends", "trips").repartition(*number, *keys)
    return inside.unionByName(begun(near, own, "at", "ends").groupBy(*keys, "run").agg(F.sum("trips").alias("trips")))


def poolable_trips(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """How many rides could have been shared, per service and pickup zone: trips between the same zones that began within ``minutes``.

    Each trip shares with one other at most. In a run of trips that follow each
    other closely, neighbours pair up, so a run of n trips gives n / 2 pairs,
    rounded down, and no choice of pairs gives more. Rows equal in every column
    are one trip recorded twice.
    """
    parts, rows = [], 0
    for flag in ALL_TRIPS:
        svc = BY_FLAG[flag]
        raw = raw_trips(spark, data_dir, svc)
        rows += raw.count()
        kept = raw.filter(f"{C.fare_kept(svc.fare)} AND {svc.pickup} IS NOT NULL")
        parts.append(kept.selectExpr(f"'{flag}' AS flag", "PULocationID", "DOLocationID", f"to_date({svc.pickup}) AS day", f"{svc.pickup} AS at",
                                     f"{row_identity(svc.raw_columns)} AS row"))
    keys, tasks = ["flag", "PULocationID", "DOLocationID"], tasks_for(spark, rows)
    # Repeated rows and the runs of a day have the same zones and day, so one shuffle and one sort bring them together.
    dealt, own = stack(parts).repartition(tasks, *keys, "day"), f"PARTITION BY day, {', '.join(keys)} ORDER BY at, row"
    moments = dealt.selectExpr(*keys, "day", "at", f"CASE WHEN struct(at, row) = lag(struct(at, row)) OVER ({own}) THEN 0L ELSE 1L END AS trips")
    known = " AND ".join(f"{zone} NOT IN {UNKNOWN_ZONES}" for zone in keys[1:])
    out = runs(moments, keys, minutes * 60, tasks).groupBy("flag", "PULocationID").agg(
        F.expr("sum(trips)").alias("trips"), F.expr(f"sum(CASE WHEN {known} THEN trips DIV 2 ELSE 0L END)").alias("pooled_pairs"))
    return typed(out.selectExpr("*", "pooled_pairs / trips AS saved_share"),
                 "flag string, PULocationID int, trips bigint, pooled_pairs bigint, saved_share double")
