"""From raw documents to training tokens, in five stages.

Quality rules drop poor documents, near-duplicates are reduced to one of each
group, secrets are masked, sources are mixed to their target weights, and the
mix is encoded. Each stage takes all that the one before kept; its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.llm import bpe, quality_rules, secret_scan, simhash, source_mix
from tripweave.llm.text import documents
from tripweave.session import join, run_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with secrets masked."""
    return secret_scan.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their text."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secret scans", without_secrets),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last stage's table."""
    folder = run_folder(spark, "corpus")
    docs = documents(spark, data_dir)
    for k, (_, stage) in enumerate(STAGES):
        path = join(folder, str(k))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
