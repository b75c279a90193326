"""Message sources and sinks for trip topics.

A topic is read from Kafka (``kafka_servers``) or from a folder of captured
messages: Parquet files with Kafka's record columns (``topic``, ``partition``,
``offset``, ``timestamp``, ``key``, ``value``). Both give the same streaming
DataFrame, so every job downstream is transport-agnostic.

A message is identified by (topic, partition, offset); a redelivered copy has
the same identity. Kafka delivers each offset once per checkpoint; streams
over captured folders drop copies by identity, with no limit on how late a
message or its copy may come. That needs one small state entry per message,
which belongs in the RocksDB state store on a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripweave.session import path_exists

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])
MESSAGE_ID = ("topic", "partition", "offset")



def _in_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    if not topics:
        return df
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in topics)
    return df.filter(f"topic IN ({listed})")


def read_topic_stream(
    spark: SparkSession,
    topics: Sequence[str] | None = None,
    *,
    folder: str | None = None,
    file_glob: str = "*.parquet",
    kafka_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to trip topics from their earliest record, as a stream."""
    if kafka_servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", ",".join(topics or [])).option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    if folder is None:
        raise ValueError("give either kafka_servers or a folder of captured messages")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _in_topics(reader.parquet(folder), topics)


def read_topic_batch(spark: SparkSession, topics: Sequence[str] | None = None, *, folder: str | None = None,
                     file_glob: str = "*.parquet", kafka_servers: str | None = None) -> DataFrame:
    """Everything currently in trip topics, as a batch DataFrame."""
    if kafka_servers:
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("subscribe", ",".join(topics or [])).option("startingOffsets", "earliest").load())
    reader = spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    return _in_topics(reader.parquet(folder), topics)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity; redelivered copies are dropped.

    There is no watermark: it would also drop new messages that arrive behind
    it, such as those of a lagging partition.
    """
    return messages.dropDuplicates(list(MESSAGE_ID))


def write_topic(messages: DataFrame, topic: str, *, folder: str | None = None, kafka_servers: str | None = None,
                max_records_per_file: int | None = None) -> None:
    """Send one keyless message per row (column ``value``) to ``topic``.

    With Kafka the broker assigns partitions and offsets. With a message
    folder, the partition is the writing task and the offset the row's
    position in it, counted on from the folder's last export, so every message
    gets a unique identity; files hold at
    most ``max_records_per_file`` messages, which bounds a replay increment.
    """
    if kafka_servers:
        (messages.selectExpr("CAST(NULL AS BINARY) AS key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give either kafka_servers or a message folder")
    last = 0
    if path_exists(messages.sparkSession, folder):
        sent = messages.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(folder).filter(f"topic = '{topic}'")
        last = sent.selectExpr("coalesce(max(offset) + 1, 0) AS next").first().next
    stamped = messages.selectExpr(
        f"'{topic}' AS topic", "CAST(spark_partition_id() AS INT) AS partition",
        f"monotonically_increasing_id() - (CAST(spark_partition_id() AS BIGINT) << 33) + {last} AS offset",
        "current_timestamp() AS timestamp", "CAST(NULL AS BINARY) AS key", "value",
    )
    writer = stamped.write.mode("append")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(folder)
