"""Mixing sources to target weights.

Every document gets a random key by hashing. Within its source, documents are
taken in key order until the source's word budget is spent; a budget above
the source's size repeats the source in further epochs. Where a budget ends
inside a document, only the part up to the budget counts, so each source gives
exactly its (rounded) target.

How it scales: keys are uniform, so the high bits of the key cut each source,
however large, into many slices of about equal size. One aggregation counts
words per source and slice; running totals over those few rows tell each slice
where it starts, and a window inside each slice places its documents. No task
ever holds a whole source. Only built-in DataFrame operations are used, and
the same input gives the same mix on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.text import WORD, documents, quoted

SLICE_BITS = 16
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Word budgets from source sizes.

    ``sizes`` has one row per source: ``source_key`` and ``source_size``.
    Sources in key order weigh ``weights``, repeating. Together they get
    ``share`` times all words, by weight, but none more than ``most_epochs``
    times its own size; what such a source cannot use is shared among the
    others by weight again. Adds ``target``.

    The repeated sharing ends at a common level: words per unit of weight.
    Sources are sorted by the level at which they are full; a source is full
    if the level left after filling all before it reaches its own.
    """
    table = ", ".join(f"{w}D" for w in weights)
    ranked = sizes.selectExpr(
        "*", f"{most_epochs} * CAST(source_size AS DOUBLE) AS _most",
        f"element_at(array({table}), CAST((row_number() OVER (ORDER BY source_key) - 1) % {len(weights)} AS INT) + 1) AS _weight")
    before = "OVER (ORDER BY _most / _weight, source_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    left = ranked.selectExpr(
        "*", f"{share} * sum(CAST(source_size AS DOUBLE)) OVER () - coalesce(sum(_most) {before}, 0D) AS _words_left",
        f"sum(_weight) OVER () - coalesce(sum(_weight) {before}, 0D) AS _weight_left")
    full = left.selectExpr("*", "_most / _weight <= _words_left / _weight_left AS _full")
    first = "min(CASE WHEN NOT _full THEN struct(_most / _weight AS a, source_key AS b, _words_left / _weight_left AS level) END) OVER ()"
    return full.selectExpr("source_key", "source_size", f"CASE WHEN _full THEN _most ELSE _weight * ({first}).level END AS target")


def mix(docs: DataFrame, size: str, seed: int = 42, source: str = "source", key: Sequence[str] = ("doc_id",), **budget) -> DataFrame:
    """How much of each row the mix takes.

    ``size`` is a SQL expression for a row's words; ``key`` names the columns
    that identify a row. Rows that repeat the same key are told apart by size
    and are otherwise interchangeable. Adds ``size``, ``source_size``,
    ``target`` (of the row's source), ``taken`` (words, repeats counted) and
    ``copies`` (whole copies nearest to that). Existing columns of these names
    are replaced. Rows without words are never taken.
    """
    own = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken", "copies")]
    names = ", ".join(f"`{k}`" for k in key)
    # Sources sort by code point with null last; the key is never null, so joins and windows share one partitioning.
    rows = docs.selectExpr("struct(" + ", ".join(f"`{c}`" for c in own) + ") AS row", f"CAST({size} AS BIGINT) AS size",
                           f"IF(`{source}` IS NULL, '1', concat('0', CAST(`{source}` AS STRING))) AS source_key",
                           f"xxhash64({names}, {seed}) AS random_key").selectExpr(
        "*", f"shiftright(random_key, {64 - SLICE_BITS}) AS slice")
    slices = rows.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))
    starts = slices.selectExpr("source_key", "slice", "coalesce(sum(slice_size) OVER (PARTITION BY source_key ORDER BY slice "
                               "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS slice_start")
    plan = starts.join(source_targets(sizes, **budget), "source_key")
    order = "random_key, size" + "".join(f", row.`{k}`" for k in key)
    placed = rows.join(plan, ["source_key", "slice"]).selectExpr(
        "*", f"slice_start + coalesce(sum(size) OVER (PARTITION BY source_key, slice ORDER BY {order} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start")
    budgeted = placed.selectExpr("*", "CAST(round(target) AS BIGINT) AS budget").selectExpr(
        "*", "CASE WHEN source_size = 0 THEN 0 ELSE budget DIV source_size END AS epochs",
        "CASE WHEN source_size = 0 THEN 0 ELSE budget % source_size END AS rest")
    return budgeted.selectExpr("row.*", "size", "source_size", "target",
                               "epochs * size + greatest(0, least(size, rest - start)) AS taken").selectExpr(
        "*", "CASE WHEN size = 0 THEN 0 ELSE CAST(round(taken / size) AS INT) END AS copies")


def word_count(text: str = "text") -> str:
    """SQL for the number of words in a column (null: 0)."""
    return f"coalesce(regexp_count(`{text}`, {quoted(WORD)}), 0)"


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    # Words are counted in the scan; no text is shuffled.
    docs = documents(spark, data_dir).selectExpr("doc_id", "source", f"{word_count()} AS n_words")
    return mix(docs, "n_words").select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: each as often as the mix takes it, with its own columns.

    Documents stay whole: one that a budget cuts is taken if at least half of
    it fits.
    """
    # Rows that share an id are told apart by their text's hash, so each keeps its place in every run.
    rows = docs.selectExpr("struct(*) AS doc", "doc_id", "source", "xxhash64(text) AS text_hash", f"{word_count()} AS n_words")
    taken = mix(rows, "n_words", key=("doc_id", "text_hash"))
    return taken.selectExpr("doc", "explode(array_repeat(0, copies)) AS copy").select("doc.*")
