"""Structured Streaming jobs: trip topics into staging tables, and raw landing.

Each job subscribes to its topic from the earliest record, passes over
redelivered copies, parses the JSON once, cleans trips with the same transform
as the batch loads (stream options: unknown codes keep their integer text, text
stays null), and sorts every message by what becomes of it:

* ``staged``: a trip that the warehouse takes;
* ``rejected``: a trip whose fare is negative;
* ``quarantined``: a payload that is not one complete JSON object.

All three are written together, per micro-batch and exactly once (see
``batches``), so every message is accounted for at any moment, also when a
stream has just been stopped.

``run_to_completion`` drives jobs over everything currently available
(``availableNow``); in production the same queries run with a processing
time trigger until stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripweave.functions import columns as C
from tripweave.functions.messages import parse_trips
from tripweave.operators.cleaning import clean_columns, clean_trips
from tripweave.plans.trips import STREAM_OPTIONS
from tripweave.services import FHV, Service
from tripweave.sources.messages import MESSAGE_ID, MESSAGE_SCHEMA, distinct_messages
from tripweave.streaming.batches import BATCH, StreamTarget, append_batch, ledger, start_batches, unique_name

OUTCOME = "outcome"
STAGED, REJECTED, QUARANTINED = "staged", "rejected", "quarantined"


def staged_trips(messages: DataFrame, service: Service, on_corrupt: str = "keep") -> DataFrame:
    """Cleaned trips of ``service`` from its topic's messages (distinct messages only; ``on_corrupt`` as in ``parse_trips``)."""
    mine = messages.filter(f"topic = '{service.topic}'")
    raw = parse_trips(distinct_messages(mine), service, on_corrupt=on_corrupt)
    return clean_trips(raw, service, **STREAM_OPTIONS[service.flag])


def sorted_schema(service: Service) -> T.StructType:
    """Columns of a staging table: the message, its trip, and the partition columns."""
    parts = [T.StructField(OUTCOME, T.StringType()), T.StructField(BATCH, T.LongType())]
    return T.StructType([*MESSAGE_SCHEMA.fields, *service.clean_schema.fields, *parts])


def sorted_messages(messages: DataFrame, service: Service, on_corrupt: str = "keep") -> DataFrame:
    """Every message with its cleaned trip and its ``outcome``.

    A malformed payload is quarantined, unchanged and without a trip; with
    ``on_corrupt='keep'`` it is staged as a trip filled with zeros. Staged
    messages give up their payload, which the trip replaces.
    """
    own = [f.name for f in MESSAGE_SCHEMA.fields]
    parsed = parse_trips(messages, service, keep=tuple(own), valid="_valid")
    cleaned = parsed.selectExpr(*own, "_valid", *clean_columns(service, **STREAM_OPTIONS[service.flag]))
    quarantined = "NOT _valid" if on_corrupt == "quarantine" else "false"
    judged = cleaned.selectExpr("*", f"CASE WHEN {quarantined} THEN '{QUARANTINED}' WHEN {C.q(service.fare)} >= 0D THEN '{STAGED}' ELSE '{REJECTED}' END AS {OUTCOME}")
    trip = [C.alias(f"CASE WHEN {OUTCOME} <> '{QUARANTINED}' THEN {C.q(c)} END", c) for c in service.clean_columns]
    return judged.selectExpr(*own[:-1], f"CASE WHEN {OUTCOME} <> '{STAGED}' THEN value END AS value", *trip, OUTCOME)


def run_to_completion(queries: Sequence[StreamingQuery]) -> bool:
    """Wait until every query ends; if one fails, stop all of them and raise its error.

    An interrupt stops all of them too, each after its last complete
    micro-batch, and is no error: the result is then False.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(0.1):
                    pending.remove(q)
                    err = q.exception()
                    if err is not None:
                        raise RuntimeError(f"stream {q.name or q.id} failed: {err}")
        return True
    except KeyboardInterrupt:
        return False
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def stream_service(messages: DataFrame, service: Service, target: StreamTarget, trigger: dict | None = None,
                   on_corrupt: str = "keep") -> StreamingQuery:
    """Start the staging stream of ``service`` (yellow or green)."""
    mine = messages.filter(f"topic = '{service.topic}'")

    def write(batch: DataFrame, number: int) -> None:
        append_batch(sorted_messages(batch, service, on_corrupt), target.path, number, (OUTCOME,))

    return start_batches(mine, target, write, f"stage_{service.name}", trigger)


def stream_fhv(messages: DataFrame, target: StreamTarget, trigger: dict | None = None) -> StreamingQuery:
    """Start the plain for-hire staging stream: parsed, with no filling, trimming or filtering."""
    mine = messages.filter(f"topic = '{FHV.topic}'")
    return start_batches(mine, target, lambda batch, number: append_batch(parse_trips(batch, FHV), target.path, number), "stage_fhv", trigger)


def land_raw(messages: DataFrame, target: StreamTarget, trigger: dict | None = None) -> StreamingQuery:
    """Land every distinct message unparsed, byte for byte, before any parsing."""
    def write(batch: DataFrame, number: int) -> None:
        append_batch(batch.selectExpr(*MESSAGE_ID, "timestamp", "value"), target.path, number)

    return start_batches(messages, target, write, "land_raw", trigger)


def read_sorted(spark: SparkSession, service: Service, path: str) -> DataFrame:
    """All messages of a staging table with their trips and outcomes; none before the first micro-batch."""
    return read_batches(spark, sorted_schema(service), path)


def read_batches(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The rows of all complete micro-batches under ``path``."""
    last = ledger(spark, path).latest()
    if last is None:
        return spark.createDataFrame([], schema)
    if BATCH not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(path).filter(F.col(BATCH) <= last)


def read_staged(spark: SparkSession, service: Service, path: str) -> DataFrame:
    """The staged trips of a staging table, columns in the service's cleaned order."""
    return read_sorted(spark, service, path).filter(f"{OUTCOME} = '{STAGED}'").selectExpr(*[C.q(c) for c in service.clean_columns])


__all__ = [
    "StreamTarget", "unique_name", "staged_trips", "sorted_messages", "run_to_completion", "stream_service", "stream_fhv",
    "land_raw", "read_sorted", "read_batches", "read_staged",
]
