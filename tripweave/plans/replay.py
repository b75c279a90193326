"""Trip history stored once in replay order, so that a replay reads any part of it without sorting again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.operators.relational import positions
from tripweave.plans.trips import TAXI, raw_trips, typed
from tripweave.services import BY_FLAG, Service
from tripweave.session import join, path_exists, run_folder
from tripweave.sources.versions import COMPLETE

CHUNK_ROWS = 100_000


def replay_order(service: Service) -> list[str]:
    """Pickup first, then every other column in table order; ascending, nulls last (NaN sorts after numbers)."""
    rest = [c for c in service.raw_columns if c != service.pickup]
    return [f"{C.q(c)} ASC NULLS LAST" for c in [service.pickup, *rest]]


class History:
    """One service's raw trips in replay order, in numbered chunks of ``chunk_rows``."""

    def __init__(self, spark: SparkSession, root: str, service: Service, chunk_rows: int = CHUNK_ROWS):
        self.spark, self.service, self.chunk_rows = spark, service, int(chunk_rows)
        self.path = join(root, f"{service.name}-{self.chunk_rows}")

    def store(self, trips: DataFrame) -> None:
        """Sort and store ``trips`` once; a history that is already stored is left as it is."""
        if path_exists(self.spark, join(self.path, COMPLETE)):
            return
        placed = positions(trips, replay_order(self.service)).withColumn("chunk", F.expr(f"(position - 1) DIV {self.chunk_rows}"))
        placed.write.mode("overwrite").partitionBy("chunk").parquet(self.path)

    def rows(self) -> DataFrame:
        """All trips with their ``position`` (from 1) and ``chunk``."""
        schema = ", ".join(f"{C.q(f.name)} {f.dataType.simpleString()}" for f in self.service.raw_schema.fields)
        return self.spark.read.schema(f"{schema}, position bigint, chunk bigint").parquet(self.path)

    def slice(self, skip: int, take: int) -> DataFrame:
        """The trips at positions ``skip + 1`` to ``skip + take``, in order, read from their own chunks only."""
        if skip < 0 or take < 0:
            raise ValueError("skip and take must be >= 0")
        chunks = f"chunk BETWEEN {skip // self.chunk_rows} AND {max(skip, skip + take - 1) // self.chunk_rows}"
        rows = self.rows().filter(f"{chunks} AND position > {int(skip)} AND position <= {int(skip + take)}")
        return rows.orderBy("position").select(*self.service.raw_columns)


def store_replay_history(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS, root: str | None = None) -> DataFrame:
    """Store the yellow and green history in replay order; what each chunk holds."""
    root = root or run_folder(spark, "store_replay_history")
    parts = []
    for flag in TAXI:
        service = BY_FLAG[flag]
        history = History(spark, root, service, chunk_rows)
        history.store(raw_trips(spark, data_dir, service))
        pickup = C.q(service.pickup)
        parts.append(history.rows().groupBy("chunk").agg(
            F.lit(flag).alias("flag"), F.count(F.lit(1)).alias("rows"), F.expr(f"min_by({pickup}, position)").alias("first_pickup"),
            F.expr(f"max_by({pickup}, position)").alias("last_pickup"), F.expr(C.exact_sum(C.zero_if_missing(C.q(service.fare)))).alias("fare_sum")))
    return typed(reduce(DataFrame.unionByName, parts),
                 "flag string, chunk bigint, rows bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, fare_sum double")
