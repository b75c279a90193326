"""MinHash fingerprints of documents, and near-duplicates found through them.

A text's shingles are its runs of five words. Universal hash functions reorder
all shingles; the fingerprint keeps the lowest byte of the first shingle under
each function. Two texts agree at a position with a probability equal to the
Jaccard similarity of their shingles, so the share of equal positions estimates
it, less the 256th of the others that agree by chance.

Near-duplicates share several bands of neighbouring positions with near
certainty. Bands are joined in Spark, each text with one text of its band,
chosen anew for every band, and the Jaccard similarity of every pair so found is
computed from the shingles themselves. Equal texts enter once, a band never
gives all its pairs, and frequent bands are spread over many tasks. A text that
only resembles others which no shared band chose can be missed; copies of one
original that each differ from it by a few words are connected through it.

Words are lower-cased (A-Z) and separated by ASCII white space. Texts of fewer
words have one shingle; null texts and those without words have none, a
fingerprint of zeros, and resemble each other only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.graph import connected_components
from tripweave.session import shared_root

SHINGLE_WORDS = 5
POSITIONS = 128
SIMILARITY = 0.8
# Texts of similarity 0.8 share one of 21 bands with probability 0.998.
BAND_BYTES = 6
SALTS = 16
STEP = 1 << 12  # shingles permuted at a time, so that very long texts need little memory

_random = np.random.Generator(np.random.PCG64(12))
FACTORS = _random.integers(0, 1 << 64, (POSITIONS, 1), np.uint64) | np.uint64(1)
SHIFTS = _random.integers(0, 1 << 64, (POSITIONS, 1), np.uint64)
_MIX, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def shingles(text: bytes) -> np.ndarray:
    """The hashes of a text's shingles, repeats included."""
    words = text.lower().split()  # bytes: changes A-Z and splits at ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for k in range(width):
        runs = (runs ^ (runs >> _HALF)) * _MIX + hashes[k:k + len(runs)]
    return (runs ^ (runs >> _HALF)) * _MIX


def fingerprint(text: bytes) -> bytes:
    found = shingles(text) >> _HALF
    if not found.size:
        return bytes(POSITIONS)
    least = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for k in range(0, len(found), STEP):
        least = np.minimum(least, (FACTORS * found[k:k + STEP] + SHIFTS).min(axis=1))
    return (least >> _HALF).astype(np.uint8).tobytes()


def jaccard(a: bytes, b: bytes) -> float:
    """The share of shingles that two texts have in common (1 if neither has any)."""
    a, b = np.unique(shingles(a)), np.unique(shingles(b))
    common = np.intersect1d(a, b, assume_unique=True).size
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t.as_py()) for t in texts], pa.binary())


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, POSITIONS) for c in (a, b))
    equal = np.equal(*pairs).mean(axis=1)
    return pa.array(np.maximum(0.0, (256 * equal - 1) / 255))


def _jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([jaccard(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def _bytes(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def fingerprints(text: Column) -> Column:
    """Fingerprints of a text column, ``POSITIONS`` bytes each."""
    return F.arrow_udf(_fingerprints, "binary")(_bytes(text))


def likeness(a: Column, b: Column) -> Column:
    """The similarity of two texts as their fingerprints show it, from 0 to 1."""
    return F.arrow_udf(_likeness, "double")(a, b)


def near_pairs(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``(a, b)`` of near-duplicates among distinct texts (``node``, ``text``, ``fingerprint``).

    Every text is compared with one text of each of its bands, not with all others there.
    """
    count = POSITIONS // BAND_BYTES
    cut = f"transform(sequence(0, {count - 1}), k -> xxhash64(k, substring(fingerprint, {BAND_BYTES} * k + 1, {BAND_BYTES})))"
    members = texts.selectExpr("node", f"pmod(xxhash64(node), {SALTS}) AS salt", f"explode({cut}) AS band")
    # The chosen node of a band, its first by hash, is found salt by salt and handed back to the salts, so a frequent band has no single task.
    salted = members.groupBy("band", "salt").agg(F.min(F.struct(F.xxhash64("node", "band"), "node")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = salted.groupBy("band").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
    firsts = firsts.filter("n > 1").selectExpr("band", "first.node AS first", "explode(salts) AS salt")
    pairs = members.join(firsts, ["band", "salt"]).filter("node <> first").selectExpr("least(first, node) AS a", "greatest(first, node) AS b").distinct()
    with_a = pairs.join(texts.selectExpr("node AS a", "text AS text_a"), "a")
    both = with_a.join(texts.selectExpr("node AS b", "text AS text_b"), "b")
    alike = F.arrow_udf(_jaccard, "double")(_bytes(F.col("text_a")), _bytes(F.col("text_b")))
    return both.select("a", "b", alike.alias("similarity")).filter(F.col("similarity") >= similarity)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``class_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the smallest id among all documents linked to the row's text, directly or through others.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rows = docs.selectExpr("doc_id", "coalesce(text, '') AS text", "md5(CAST(coalesce(text, '') AS BINARY)) AS node")
    prints = rows.select("doc_id", "node", fingerprints(F.col("text")).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("fingerprint").alias("fingerprint"))
    texts = rows.select("node", "text").dropDuplicates(["node"]).join(firsts, "node")
    links = near_pairs(texts, similarity).select("a", "b").checkpoint()
    linked = links.selectExpr("inline(array(struct(a AS node), struct(b AS node)))").distinct()
    groups = connected_components(spark, links, linked)
    smallest = firsts.join(groups, "node").groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = groups.join(smallest, "component").select("node", "class_id")
    each = firsts.join(named, "node", "left").selectExpr("node", "coalesce(class_id, first_id) AS class_id")
    return prints.join(each, "node").select("doc_id", "fingerprint", "class_id")
