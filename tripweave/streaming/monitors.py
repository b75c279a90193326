"""Running figures over message streams: malformed messages, 15-minute trip windows, zone counts.

Each monitor is a small table with one row for each of its keys (topic and
arrival hour; service and pickup window; service and zone). A micro-batch adds
its own figures to the version before and writes the sum as a new version, so
readers always find a complete result and a repeated micro-batch writes the
same version again. No state is kept per message, and none is dropped for
being late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripweave.functions import columns as C
from tripweave.functions.messages import is_malformed
from tripweave.services import GREEN, YELLOW
from tripweave.session import join
from tripweave.sources.messages import distinct_messages
from tripweave.sources.versions import Versions
from tripweave.streaming.batches import StreamTarget, start_batches
from tripweave.streaming.jobs import staged_trips


@dataclass(frozen=True)
class Monitor:
    """``count`` gives a batch of messages' figures; ``sums`` says how two rows of a key add up (SQL aggregates)."""

    schema: str
    keys: tuple[str, ...]
    sums: Mapping[str, str]
    count: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, path: str) -> Versions:
        return Versions(spark, join(path, "figures"), self.schema)

    def start(self, messages: DataFrame, target: StreamTarget, name: str, trigger: dict | None = None) -> StreamingQuery:
        """Keep the figures of all messages so far."""
        figures = self.table(messages.sparkSession, target.path)

        def add(batch: DataFrame, number: int) -> None:
            before = figures.read(number - 1 if number else None)
            both = before.unionByName(self.count(batch).select(*before.columns))
            figures.write(number, both.groupBy(*self.keys).agg(*(F.expr(e).alias(c) for c, e in self.sums.items())))

        return start_batches(messages, target, add, name, trigger)

    def current(self, spark: SparkSession, path: str) -> DataFrame:
        figures = self.table(spark, path)
        return figures.read(figures.latest())


def bad_message_counts(messages: DataFrame) -> DataFrame:
    """Messages and malformed messages per topic and UTC arrival hour."""
    rows = distinct_messages(messages).selectExpr(
        "topic", "window(timestamp, '1 hour').start AS arrival_hour", C.alias(is_malformed("value"), "malformed")
    )
    return rows.groupBy("topic", "arrival_hour").agg(
        F.count(F.lit(1)).alias("messages"), F.expr("count_if(malformed)").alias("malformed")
    )


def taxi_trips(messages: DataFrame) -> DataFrame:
    """Cleaned yellow and green trips from their topics, with the service flag."""
    y = staged_trips(messages, YELLOW).selectExpr("'y' AS flag", "tpep_pickup_datetime AS pickup", "PULocationID", "fare_amount")
    g = staged_trips(messages, GREEN).selectExpr("'g' AS flag", "lpep_pickup_datetime AS pickup", "PULocationID", "fare_amount")
    return y.unionByName(g)


def trips_per_window(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Taxi trips and fares per service and pickup window, however late a message arrives."""
    rows = taxi_trips(messages).filter("pickup IS NOT NULL").selectExpr(
        "flag", C.alias(C.floor_minutes("pickup", minutes), "window_start"), "fare_amount"
    )
    return rows.groupBy("flag", "window_start").agg(
        F.count(F.lit(1)).alias("trips"), F.expr(C.exact_sum("fare_amount")).alias("fare_sum")
    )


def zone_running_counts(messages: DataFrame) -> DataFrame:
    """Running trips per service and pickup zone, with the latest pickup seen."""
    return taxi_trips(messages).groupBy("flag", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.max("pickup").alias("last_pickup")
    )


BAD_MESSAGES = Monitor("topic string, arrival_hour timestamp, messages bigint, malformed bigint", ("topic", "arrival_hour"),
                       {"messages": "sum(messages)", "malformed": "sum(malformed)"}, bad_message_counts)
TRIP_WINDOWS = Monitor("flag string, window_start timestamp_ntz, trips bigint, fare_sum double", ("flag", "window_start"),
                       {"trips": "sum(trips)", "fare_sum": C.exact_sum("fare_sum")}, trips_per_window)
ZONE_COUNTS = Monitor("flag string, PULocationID int, trips bigint, last_pickup timestamp_ntz", ("flag", "PULocationID"),
                      {"trips": "sum(trips)", "last_pickup": "max(last_pickup)"}, zone_running_counts)
