"""Batch reports over captured trip messages: bad payloads, redeliveries and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.functions.messages import END_FIELD, is_malformed, is_one_object, parsed_array
from tripweave.plans.streams import captured_batch
from tripweave.plans.trips import typed
from tripweave.services import BY_TOPIC
from tripweave.session import run_folder
from tripweave.sources.messages import MESSAGE_ID, distinct_messages

# Trip times in the messages are New York wall-clock times.
TRIP_TIME_ZONE = "America/New_York"


def quarantine_bad_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Sort distinct messages into two tables and return the quarantined ones.

    Payloads that are not one JSON object go to ``outcome=quarantined`` under
    the target folder, all others to ``outcome=passed``, in a single write.
    """
    root = target or run_folder(spark, "quarantine_bad_messages")
    sorted_out = distinct_messages(captured_batch(spark, data_dir)).selectExpr(
        *MESSAGE_ID, "timestamp", "value", f"IF({is_malformed('value')}, 'quarantined', 'passed') AS outcome")
    sorted_out.write.mode("errorifexists").partitionBy("outcome").parquet(root)
    written = spark.read.schema(sorted_out.schema).parquet(root)
    return written.filter("outcome = 'quarantined'").selectExpr(*MESSAGE_ID, "timestamp", "value")


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured, distinct and redelivered messages per topic and partition, with offset gaps."""
    per_offset = captured_batch(spark, data_dir).groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").alias("captured"), F.count(F.lit(1)).alias("distinct_messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
    ).selectExpr("topic", "partition", "captured", "distinct_messages", "captured - distinct_messages AS repeats",
                 "min_offset", "max_offset", "max_offset - min_offset + 1 - distinct_messages AS gaps")
    return typed(out, "topic string, partition int, captured bigint, distinct_messages bigint, repeats bigint, "
                      "min_offset bigint, max_offset bigint, gaps bigint")


def with_dropoff(messages: DataFrame) -> DataFrame:
    """Messages with the dropoff wall-clock time of their trip, read as the stream jobs read it.

    Each payload is parsed once, for all three services' dropoff fields; the
    topic picks the field. Only a payload that is exactly one JSON object
    yields a dropoff; 'NaT' and unparsable times are null.
    """
    fields = {topic: svc.dropoff for topic, svc in BY_TOPIC.items()}
    schema = ", ".join(f"`{f}`: STRING" for f in dict.fromkeys(fields.values())) + f", {END_FIELD}: STRING"
    parsed = messages.selectExpr(
        "*", f"{parsed_array('value', f'STRUCT<{schema}>')} AS parsed").selectExpr(
        "*", "get(parsed, 0) AS d", f"{is_one_object('parsed')} AS valid")
    pick = " ".join(f"WHEN '{topic}' THEN d.`{field}`" for topic, field in fields.items())
    valid = "valid"
    return parsed.selectExpr(*[C.q(c) for c in messages.columns],
                             f"CASE WHEN {valid} THEN try_cast(CASE topic {pick} END AS TIMESTAMP_NTZ) END AS dropoff")


def epoch_seconds_of_wall_clock(ntz: str) -> str:
    return C.exact_seconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", ntz)


def message_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the trip ended each topic's messages arrived, per UTC arrival date.

    The dropoff is a New York wall-clock time: in the autumn overlap the
    earlier instant applies and a spring-gap time moves forward an hour,
    which is how ``convert_timezone`` resolves local times.
    """
    msgs = with_dropoff(distinct_messages(captured_batch(spark, data_dir)))
    utc_dropoff = f"convert_timezone('{TRIP_TIME_ZONE}', 'UTC', dropoff)"
    rows = msgs.selectExpr(
        "topic", "date_from_unix_date(CAST(floor(unix_micros(timestamp) / 86400000000D) AS INT)) AS arrival_date",
        f"unix_micros(timestamp) / 1000000D - {epoch_seconds_of_wall_clock(utc_dropoff)} AS lag",
    )
    out = rows.groupBy("topic", "arrival_date").agg(
        F.count(F.lit(1)).alias("messages"), F.count("lag").alias("with_dropoff"),
        F.avg("lag").alias("mean_lag_seconds"), F.max("lag").alias("max_lag_seconds"),
        F.expr("count_if(lag > 3600)").alias("late"),
    )
    return typed(out, "topic string, arrival_date date, messages bigint, with_dropoff bigint, mean_lag_seconds double, "
                      "max_lag_seconds double, late bigint")
