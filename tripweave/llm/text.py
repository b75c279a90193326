"""What the training-data operators share: the word pattern and the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.session import table_path

# White space is the ASCII set: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def quoted(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))
