"""Numbered versions of a small table, such as a job's state.

A version is written once and then left alone; it counts when Spark has marked
it complete. A job that stops while it writes therefore leaves the version
before it in force, and writing the same number again replaces only the
unfinished attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.session import folder_names, join, path_exists

COMPLETE = "_SUCCESS"


class Versions:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def folder(self, number: int) -> str:
        return join(self.path, f"version={number:012d}")

    def is_complete(self, number: int) -> bool:
        return path_exists(self.spark, join(self.folder(number), COMPLETE))

    def complete(self) -> list[int]:
        """Numbers of all complete versions, in order."""
        return [n for n in (int(name.partition("=")[2]) for name in folder_names(self.spark, self.path) if name.startswith("version="))
                if self.is_complete(n)]

    def latest(self) -> int | None:
        """The highest complete version's number."""
        names = [name for name in folder_names(self.spark, self.path) if name.startswith("version=")]
        return next((n for n in (int(name.partition("=")[2]) for name in reversed(names)) if self.is_complete(n)), None)

    def read(self, number: int | None) -> DataFrame:
        """One version's rows; none for ``None``."""
        if number is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(number))

    def write(self, number: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.folder(number))
