"""Stream queries over a data folder's captured trip messages (``trip_messages``).

Each query runs its Structured Streaming job over everything captured so far
(``availableNow``) into a new run folder under the shared work folder, then
returns what the job wrote. The same jobs take a Kafka subscription instead
of the captured folder (see ``tripweave.sources.messages``).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.functions import columns as C
from tripweave.functions.messages import encode_trips
from tripweave.plans.trips import TAXI, cleaned_trips, raw_trips, typed
from tripweave.services import BY_FLAG, FHV, GREEN, MESSAGES_TABLE, YELLOW, Service
from tripweave.session import folder_names, join, path_exists, run_folder
from tripweave.sources.messages import MESSAGE_ID, MESSAGE_SCHEMA, read_topic_batch, read_topic_stream, write_topic
from tripweave.sources.offsets import whole_runs
from tripweave.sources.versions import Versions
from tripweave.sources.warehouse import FACT_TABLES, LOAD_COLUMN, STREAMED, Warehouse
from tripweave.streaming import monitors
from tripweave.streaming.batches import ledger, start_batches
from tripweave.streaming.jobs import (
    StreamTarget, land_raw, read_batches, read_sorted, read_staged, run_to_completion, staged_trips, stream_fhv, stream_service,
)

CAPTURED = f"{MESSAGES_TABLE}.parquet"
KEYED = "keyed_messages.parquet"
MOST_REPLAYED_ROWS = 100_000
# Streams that share the replay of one service's history.
REPLAY_LANES = 6


def captured_stream(spark: SparkSession, data_dir: str, topics=None, max_files_per_trigger=None) -> DataFrame:
    return read_topic_stream(spark, topics, folder=data_dir, file_glob=CAPTURED, max_files_per_trigger=max_files_per_trigger)


def captured_batch(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    return read_topic_batch(spark, topics, folder=data_dir, file_glob=CAPTURED)


def target(root: str, name: str) -> StreamTarget:
    return StreamTarget(join(root, name), join(root, "_checkpoints", name))


def _stage(spark: SparkSession, data_dir: str, service: Service, job: str, on_corrupt: str) -> DataFrame:
    root = run_folder(spark, job)
    t = target(root, f"{service.name}_tab")
    run_to_completion([stream_service(captured_stream(spark, data_dir, [service.topic]), service, t, on_corrupt=on_corrupt)])
    return read_staged(spark, service, t.path)


def stream_yellow_trips(spark: SparkSession, data_dir: str, on_corrupt: str = "keep") -> DataFrame:
    """Stage cleaned yellow trips from the yellow topic; returns the staging table."""
    return _stage(spark, data_dir, YELLOW, "stream_yellow_trips", on_corrupt)


def stream_green_trips(spark: SparkSession, data_dir: str, on_corrupt: str = "keep") -> DataFrame:
    """Stage cleaned green trips from the green topic; returns the staging table."""
    return _stage(spark, data_dir, GREEN, "stream_green_trips", on_corrupt)


def stream_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage plain for-hire trips, parsed but not cleaned; returns the staging table."""
    root = run_folder(spark, "stream_fhv_trips")
    t = target(root, "forhire_vehicle_table")
    run_to_completion([stream_fhv(captured_stream(spark, data_dir, [FHV.topic]), t)])
    return read_batches(spark, FHV.raw_schema, t.path).select(*FHV.raw_columns)


def run_trip_streams(spark: SparkSession, data_dir: str, root: str | None = None, trigger: dict | None = None,
                     kafka_servers: str | None = None, on_corrupt: str = "keep") -> DataFrame:
    """Run the yellow and green streams side by side in one session; report what each staged.

    Each stream has its own checkpoint under ``root``; running again on the
    same root resumes both and changes neither count. If either stream fails,
    both stop and the failure is raised. By default the streams process what
    is available and end; with ``trigger={'processingTime': '10 seconds'}``
    (and ``kafka_servers`` for live topics) they run until stopped: an
    interrupt stops both after their last complete micro-batch, and the report
    shows what each has staged by then.
    """
    root = root or run_folder(spark, "run_trip_streams")
    topics = [YELLOW.topic, GREEN.topic]
    if kafka_servers:
        messages = read_topic_stream(spark, topics, kafka_servers=kafka_servers)
        arrived = read_topic_batch(spark, topics, kafka_servers=kafka_servers)
    else:
        messages = captured_stream(spark, data_dir, topics)
        arrived = captured_batch(spark, data_dir, topics)
    targets = {s.flag: target(root, f"{s.name}_tab") for s in (YELLOW, GREEN)}
    run_to_completion([stream_service(messages, s, targets[s.flag], trigger, on_corrupt) for s in (YELLOW, GREEN)])
    distinct = arrived.select(*MESSAGE_ID).distinct()
    counts = distinct.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    rows = []
    for s in (YELLOW, GREEN):
        staged = read_staged(spark, s, targets[s.flag].path).count()
        rows.append((s.flag, s.topic, staged))
    staged_df = spark.createDataFrame(rows, "flag string, topic string, staged bigint")
    out = staged_df.join(counts, "topic", "left").selectExpr("flag", "coalesce(messages, 0L) AS messages", "staged")
    return typed(out, "flag string, messages bigint, staged bigint")


def stage_valid(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = None) -> bool:
    """Stage valid taxi trips under ``root`` and quarantine the rest; False if the run was interrupted."""
    messages = captured_stream(spark, data_dir, [YELLOW.topic, GREEN.topic])
    return run_to_completion([stream_service(messages, s, target(root, f"{s.name}_tab"), trigger, "quarantine") for s in (YELLOW, GREEN)])


def message_account(spark: SparkSession, root: str) -> DataFrame:
    """What became of every message so far, per service and UTC arrival date."""
    day = "date_from_unix_date(CAST(floor(unix_micros(timestamp) / 86400000000D) AS INT))"
    rows = reduce(DataFrame.unionByName, [read_sorted(spark, s, join(root, f"{s.name}_tab")).selectExpr(
        f"'{s.flag}' AS flag", f"{day} AS arrival_date", "outcome") for s in (YELLOW, GREEN)])
    return rows.groupBy("flag", "arrival_date").agg(
        F.count(F.lit(1)).alias("messages"), *(F.expr(f"count_if(outcome = '{o}')").alias(o) for o in ("quarantined", "rejected", "staged")))


def stage_valid_trips(spark: SparkSession, data_dir: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Stage taxi trips with malformed payloads set aside, and account for every message.

    An interrupt stops both streams after their last complete micro-batch; the
    account then covers the messages up to there, and the next run on the same
    ``root`` goes on from there.
    """
    root = root or run_folder(spark, "stage_valid_trips")
    stage_valid(spark, data_dir, root, trigger)
    return message_account(spark, root)


def keyed_trips(spark: SparkSession, service: Service, path: str) -> DataFrame:
    """One message for every key of a staging table, and every message without a key.

    Of the copies that a sender sent again, the earliest counts. All valid
    copies lie in the staging table, and the choice is made over all of them, so
    it does not matter in which micro-batch, or in which order, they came.
    """
    valid = read_sorted(spark, service, path).filter("outcome <> 'quarantined'").select(
        "partition", "offset", "key", F.struct("timestamp", "partition", "offset").alias("sent"), "outcome", *service.clean_columns)
    # Only places are shuffled to choose a copy; the chosen ones pick up their trips afterwards.
    first = valid.filter("key IS NOT NULL").groupBy("key").agg(F.min("sent").alias("sent")).selectExpr("sent.partition", "sent.offset")
    keyed = valid.join(first, ["partition", "offset"], "left_semi")
    return keyed.unionByName(valid.filter("key IS NULL")).filter("outcome = 'staged'").drop("sent", "outcome")


def stage_keyed_trips(spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage taxi trips once each, even if the sender sent a message again under a new offset."""
    root = root or run_folder(spark, "stage_keyed_trips")
    messages = read_topic_stream(spark, [YELLOW.topic, GREEN.topic], folder=data_dir, file_glob=KEYED, max_files_per_trigger=max_files_per_trigger)
    run_to_completion([stream_service(messages, s, target(root, f"{s.name}_keyed"), on_corrupt="quarantine") for s in (YELLOW, GREEN)])
    parts = []
    for s in (YELLOW, GREEN):
        path = join(root, f"{s.name}_keyed")
        # The kept trips as a table of their own, one version for each micro-batch that changed it.
        kept = Versions(spark, join(path, "_kept"), keyed_trips(spark, s, path).schema)
        if (last := ledger(spark, path).latest()) is not None and not kept.is_complete(last):
            kept.write(last, keyed_trips(spark, s, path))
        parts.append(kept.read(kept.latest()).selectExpr(
            f"'{s.flag}' AS flag", "partition", "offset", "key", f"{s.pickup} AS pickup_datetime", f"{s.dropoff} AS dropoff_datetime", "PULocationID",
            "DOLocationID", "payment_type", "trip_distance", "fare_amount", "total_amount"))
    return reduce(DataFrame.unionByName, parts)


def stream_offset_ranges(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The offsets that arrived, as unbroken runs per topic and partition, with repeats and the gaps between runs."""
    t = target(root or run_folder(spark, "stream_offset_ranges"), "offsets")
    run_to_completion([start_batches(captured_stream(spark, data_dir), t, lambda batch, number: None, "offsets")])
    arrived = ledger(spark, t.path)
    return whole_runs(arrived.read(arrived.latest()))


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every distinct captured message unparsed; returns the raw table."""
    root = run_folder(spark, "land_raw_messages")
    t = target(root, "raw_messages")
    run_to_completion([land_raw(captured_stream(spark, data_dir), t)])
    landed = MESSAGE_SCHEMA.fieldNames()
    landed.remove("key")
    return read_batches(spark, T.StructType([MESSAGE_SCHEMA[c] for c in landed]), t.path).select(*landed)


def _monitor(spark: SparkSession, data_dir: str, job: str, monitor: monitors.Monitor, topics=None) -> DataFrame:
    t = target(run_folder(spark, job), "result")
    run_to_completion([monitor.start(captured_stream(spark, data_dir, topics), t, job)])
    return monitor.current(spark, t.path)


def stream_bad_message_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of arriving and malformed messages per topic and UTC arrival hour."""
    out = _monitor(spark, data_dir, "stream_bad_message_monitor", monitors.BAD_MESSAGES)
    return out.selectExpr("*", "CAST(malformed AS DOUBLE) / messages AS malformed_share")


def stream_trips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming taxi trips and fares per service in 15-minute pickup windows."""
    return _monitor(spark, data_dir, "stream_trips_per_window", monitors.TRIP_WINDOWS, [YELLOW.topic, GREEN.topic])


def stream_zone_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of streamed taxi trips per service and pickup zone."""
    return _monitor(spark, data_dir, "stream_zone_running_counts", monitors.ZONE_COUNTS, [YELLOW.topic, GREEN.topic])


# ---------------------------------------------------------------- replay of stored history

def publish(spark: SparkSession, data_dir: str, folder: str, max_records_per_file: int | None = None) -> None:
    """Export raw yellow and green trips, one JSON message per trip, to each service's topic folder."""
    for s in (YELLOW, GREEN):
        write_topic(encode_trips(raw_trips(spark, data_dir, s), s), s.topic, folder=folder,
                    max_records_per_file=max_records_per_file)


def publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw yellow and green trips as messages; returns (topic, value) of what was sent."""
    folder = run_folder(spark, "publish_trips")
    publish(spark, data_dir, folder)
    return spark.read.parquet(folder).select("topic", "value")


def backfill(spark: SparkSession, data_dir: str, root: str, max_rows: int = MOST_REPLAYED_ROWS) -> dict[str, list[str]]:
    """Replay stored yellow and green trips through the streams, at most ``max_rows`` per increment; each service's staging tables.

    Each service's history is published once, into message files of at most
    ``max_rows`` records in a folder of its own. The files are dealt to up to
    ``REPLAY_LANES`` streams that run side by side, as consumers share a
    topic's partitions; each takes one file per micro-batch until none is left.
    An export that was cut short leaves no completion marker and starts over in
    a new folder; the checkpoints let a stopped replay resume without resending
    or skipping rows.
    """
    tables, queries = {}, []
    for s in (YELLOW, GREEN):
        tries = join(root, "topics", s.name)
        attempt = 0
        while path_exists(spark, join(tries, str(attempt))) and not path_exists(spark, join(tries, str(attempt), "_SUCCESS")):
            attempt += 1
        topic = join(tries, str(attempt))
        if not path_exists(spark, topic):
            write_topic(encode_trips(raw_trips(spark, data_dir, s), s), s.topic, folder=topic, max_records_per_file=max_rows)
        files = [name for name in folder_names(spark, topic) if name.endswith(".parquet")]
        lanes = [files[k::REPLAY_LANES] for k in range(min(REPLAY_LANES, len(files)))]
        targets = [target(root, f"{s.name}_tab_{k}") for k in range(len(lanes))]
        for names, t in zip(lanes, targets):
            messages = read_topic_stream(spark, [s.topic], folder=topic, file_glob="{" + ",".join(names) + "}", max_files_per_trigger=1)
            queries.append(stream_service(messages, s, t))
        tables[s.flag] = [t.path for t in targets]
    run_to_completion(queries)
    return tables


def backfill_trip_stream(spark: SparkSession, data_dir: str, max_rows: int = MOST_REPLAYED_ROWS) -> DataFrame:
    """Replay the stored history in bounded increments; staged rows per service and pickup month."""
    tables = backfill(spark, data_dir, run_folder(spark, "backfill_trip_stream"), max_rows)
    parts = [read_staged(spark, BY_FLAG[f], p).selectExpr(f"'{f}' AS flag", "year", "month") for f, paths in tables.items() for p in paths]
    out = reduce(DataFrame.unionByName, parts).groupBy("flag", "year", "month").agg(F.count(F.lit(1)).alias("staged"))
    return typed(out, "flag string, year int, month int, staged bigint")


# ---------------------------------------------------------------- staging into the warehouse

PROMOTED = "flag string, batch_id bigint, year int, month int, staged bigint, promoted bigint"


def promotions(spark: SparkSession, checkpoints: str, flag: str) -> tuple[Versions, Versions]:
    """The plans and the log of a service's promotions; both have one version per promotion."""
    place = join(checkpoints, f"promote_{BY_FLAG[flag].name}")
    return Versions(spark, join(place, "plans"), "first_batch bigint, last_batch bigint"), Versions(spark, join(place, "log"), PROMOTED)


def promote_next(spark: SparkSession, flag: str, path: str, warehouse: Warehouse, checkpoints: str) -> int | None:
    """Promote what has been staged since the last promotion; returns the promotion's number, or None if there is nothing.

    The range of staged micro-batches is written down first, then the trips go
    into the fact table as a load named after the promotion, and last comes the
    log. A promotion that stopped in between is repeated with the same range
    and replaces its own rows.
    """
    service = BY_FLAG[flag]
    plans, log = promotions(spark, checkpoints, flag)
    number, done, staged = plans.latest(), log.latest(), ledger(spark, path).latest()
    if number is None or number == done:
        first = 0 if number is None else plans.read(number).first().last_batch + 1
        if staged is None or staged < first:
            return None
        number = 0 if number is None else number + 1
        plans.write(number, spark.createDataFrame([(first, staged)], plans.schema).coalesce(1))
    plan = plans.read(number).first()
    rows = read_sorted(spark, service, path).filter(f"outcome = 'staged' AND batch_id BETWEEN {plan.first_batch} AND {plan.last_batch}")
    load = f"{STREAMED}{uuid.uuid5(uuid.NAMESPACE_URL, plans.path).hex}-{number}"
    warehouse.declare(service)
    warehouse.append_facts(rows, FACT_TABLES[flag], load)
    months = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("staged"))
    found = warehouse.facts_by_load(FACT_TABLES[flag]).filter(F.col(LOAD_COLUMN) == load).groupBy("year", "month").agg(F.count(F.lit(1)).alias("promoted"))
    audit = months.join(found, ["year", "month"], "full").selectExpr(
        f"'{flag}' AS flag", f"{number}L AS batch_id", "year", "month", "coalesce(staged, 0L) AS staged", "coalesce(promoted, 0L) AS promoted")
    log.write(number, audit.coalesce(1))
    return number


def promote(spark: SparkSession, staging: dict[str, str], warehouse: Warehouse, checkpoints: str) -> DataFrame:
    """Append all staged trips that are new since the last run to the fact tables, exactly once.

    Staged rows are already cleaned, so they are only cast to the fact layout.
    Returns this run's promoted rows per service, year and month.
    """
    runs = [spark.createDataFrame([], PROMOTED)]
    for flag, path in staging.items():
        while (number := promote_next(spark, flag, path, warehouse, checkpoints)) is not None:
            runs.append(promotions(spark, checkpoints, flag)[1].read(number))
    rows = reduce(DataFrame.unionByName, runs).groupBy("flag", "year", "month").agg(F.sum("promoted").alias("promoted"))
    return typed(rows, "flag string, year int, month int, promoted bigint")


def promotion_log(spark: SparkSession, checkpoints: str) -> DataFrame:
    """All promotions so far: trips staged and promoted per service, promotion, year and month."""
    logs = [promotions(spark, checkpoints, flag)[1] for flag in TAXI]
    return reduce(DataFrame.unionByName, [log.read(n) for log in logs for n in log.complete()], spark.createDataFrame([], PROMOTED))


def _staged_and_promoted(spark: SparkSession, data_dir: str, root: str, on_corrupt: str) -> DataFrame:
    run_trip_streams(spark, data_dir, join(root, "staging"), on_corrupt=on_corrupt)
    staging = {s.flag: join(root, "staging", f"{s.name}_tab") for s in (YELLOW, GREEN)}
    return promote(spark, staging, Warehouse(spark, join(root, "warehouse")), join(root, "_checkpoints"))


def promote_staging(spark: SparkSession, data_dir: str, on_corrupt: str = "keep") -> DataFrame:
    """Stream the taxi topics into staging, then promote staged trips into the fact tables once."""
    return _staged_and_promoted(spark, data_dir, run_folder(spark, "promote_staging"), on_corrupt)


def stream_promotion_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The log of promotions: what each took from staging, and what of it the fact tables hold."""
    root = root or run_folder(spark, "stream_promotion_audit")
    _staged_and_promoted(spark, data_dir, root, "keep")
    return promotion_log(spark, join(root, "_checkpoints"))


def reconcile(batch: dict[str, DataFrame], stream: dict[str, DataFrame], pickup_columns: dict[str, str]) -> DataFrame:
    """Per service and pickup date, trips on the batch side against trips on the stream side."""
    def daily(frames: dict[str, DataFrame], name: str) -> DataFrame:
        parts = [df.filter(f"{C.q(pickup_columns[f])} IS NOT NULL").selectExpr(
            f"'{f}' AS flag", f"to_date({C.q(pickup_columns[f])}) AS pickup_date") for f, df in frames.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("flag", "pickup_date").agg(F.count(F.lit(1)).alias(name))

    joined = daily(batch, "batch_trips").join(daily(stream, "stream_trips"), ["flag", "pickup_date"], "full_outer")
    out = joined.selectExpr("flag", "pickup_date", "coalesce(batch_trips, 0L) AS batch_trips",
                            "coalesce(stream_trips, 0L) AS stream_trips")
    out = out.selectExpr("*", "stream_trips - batch_trips AS difference")
    return typed(out, "flag string, pickup_date date, batch_trips bigint, stream_trips bigint, difference bigint")


def reconcile_stream_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per service and pickup date the trips the stream path stages with those the batch loads keep.

    The stream side applies the staging streams' own transform to the
    captured topics.
    """
    batch = {f: cleaned_trips(spark, data_dir, f) for f in TAXI}
    messages = captured_batch(spark, data_dir, [YELLOW.topic, GREEN.topic])
    stream = {s.flag: staged_trips(messages, s) for s in (YELLOW, GREEN)}
    return reconcile(batch, stream, {f: BY_FLAG[f].pickup for f in TAXI})
