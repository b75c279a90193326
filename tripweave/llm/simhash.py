"""SimHash near-duplicates: fingerprints, links between close ones, and their groups.

A document's fingerprint holds the majority of its shingles' 64-bit hashes,
bit by bit. Two fingerprints are linked if they differ in at most two bits.

Links are found with an inverted index over byte positions. Two differing bits
touch at most two of the eight bytes, so linked fingerprints share at least
six bytes in place. Postings of single bytes would hold a 256th of all
fingerprints each; instead a posting is keyed by six positions and their
bytes, so two fingerprints meet in a posting exactly when their tally of
shared bytes reaches that minimum, and the differing bits are then counted.

Copies do not multiply the work: equal fingerprints enter the index once, and
a posting holds at most 65,536 of them, the values of its two open bytes.
From each posting comes one link per fingerprint that belongs to a group
there, never all pairs.

Null and empty texts have fingerprint zero and are linked like any other.
Null ids are passed over when a group's smallest id is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.text import documents
from tripweave.operators.graph import connected_components
from tripweave.session import shared_root

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
# Shingles hashed at a time, so that very long texts need little memory.
STEP = 1 << 16

# For each byte value, its eight bits.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_PLACE = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit number; a bit is set if it is in over half the hashes."""
    words = text.lower().split()  # bytes: changes A-Z and splits at ASCII white space only
    if not words:
        return 0
    seen, total = np.zeros((8, 256), np.int64), max(1, len(words) - shingle + 1)
    for k in range(0, total, STEP):
        part = words[k:k + STEP + shingle - 1]
        runs = zip(*(part[j:] for j in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), "<u8")
        seen += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048).reshape(8, 256)
    bits = (2 * (seen @ _BITS) > total).ravel()
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))


def fingerprints(text: Column) -> Column:
    """Fingerprints of a text column, as signed 64-bit numbers with the same bits."""
    return F.arrow_udf(_fingerprints, "bigint")(F.coalesce(text.cast("binary"), F.lit(b"")))


def open_masks(most_bits: int = MOST_BITS) -> list[int]:
    """For each choice of byte positions that may differ, the bits of those bytes."""
    return [sum(0xFF << (8 * p) for p in places) for places in combinations(range(8), most_bits)]


def posting_links(prints: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Groups among the fingerprints of one posting: for each, the first one of its group.

    Small postings compare each with each; large ones look up every value
    within reach, so the work stays in proportion to their size.
    """
    n = len(prints)
    if n <= 64:
        near = np.bitwise_count(prints[:, None] ^ prints) <= most_bits
        partner = np.where(near, np.arange(n), np.arange(n)[:, None])
    else:
        spread = np.bitwise_or.reduce(prints ^ prints[0])
        single = [np.uint64(1 << b) for b in range(64) if int(spread) >> b & 1]
        flips = [np.bitwise_or.reduce(c) for r in range(1, most_bits + 1) for c in combinations(single, r)]
        order = np.argsort(prints)
        ranked = prints[order]
        partner = np.empty((n, len(flips)), np.int64)
        for k, flip in enumerate(flips):
            at = np.minimum(np.searchsorted(ranked, prints ^ flip), n - 1)
            partner[:, k] = np.where(ranked[at] == prints ^ flip, order[at], np.arange(n))
    group = np.arange(n)
    while True:
        nearer = np.minimum(group, group[partner].min(axis=1))
        nearer = nearer[nearer]
        if (nearer == group).all():
            return group
        group = nearer


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from postings that arrive sorted; a posting cut by a batch's end waits for the next batch."""
    held = None
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
        keys = keys if held is None else np.concatenate([held, keys], axis=1)
        last = np.flatnonzero((keys[:2] != keys[:2, -1:]).any(axis=0))
        cut = last[-1] + 1 if last.size else 0
        held = keys[:, cut:]
        yield from _posting_batch(keys[:, :cut])
    if held is not None:
        yield from _posting_batch(held)


def _posting_batch(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    new = np.flatnonzero(np.append(True, (keys[:2, 1:] != keys[:2, :-1]).any(axis=0))) if keys.shape[1] else np.empty(0, int)
    sizes = np.diff(np.append(new, keys.shape[1]))
    prints = keys[2].view(np.uint64) if keys.shape[1] else np.empty(0, np.uint64)
    two = new[sizes == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= MOST_BITS]
    a, b = [prints[two]], [prints[two + 1]]
    for at, size in zip(new[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        own = prints[at:at + size]
        group = posting_links(own)
        other = np.flatnonzero(group != np.arange(size))
        a.append(own[group[other]])
        b.append(own[other])
    a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
    if a.size:
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within two bits of each other.

    ``prints`` has one column ``fingerprint`` of distinct values.
    """
    keys = ", ".join(f"struct({k} AS places, fingerprint & {signed(~mask)}L AS shared)" for k, mask in enumerate(open_masks()))
    postings = prints.selectExpr("fingerprint", f"inline(array({keys}))").select("places", "shared", "fingerprint")
    return (postings.repartition("places", "shared").sortWithinPartitions("places", "shared")
            .mapInArrow(_links, "a bigint, b bigint").distinct())


def signed(bits: int) -> int:
    """A 64-bit pattern as the signed number Spark stores."""
    bits &= (1 << 64) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every row: ``doc_id``, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest id in the row's group, its own included.
    Groups are closed under links: members may be connected through others.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text)).alias("fingerprint")).checkpoint()
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = near_links(firsts.select("fingerprint")).checkpoint()
    linked = links.selectExpr("inline(array(struct(a AS node), struct(b AS node)))").distinct()
    groups = connected_components(spark, links, linked).withColumnRenamed("node", "fingerprint")
    smallest = firsts.join(groups, "fingerprint").groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = groups.join(smallest, "component").select("fingerprint", "group_id")
    each = firsts.join(named, "fingerprint", "left").selectExpr("fingerprint", "coalesce(group_id, first_id) AS component_id")
    return rows.join(each, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    return group_documents(documents(spark, data_dir)).selectExpr(
        "doc_id", "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its own columns: the one with the smallest id.

    Rows are told apart by id and text. Where several share the smallest id,
    the one whose text hashes lowest stays, and an exactly repeated row once.
    """
    keyed = docs.selectExpr("struct(*) AS doc", "struct(doc_id, xxhash64(text) AS text_hash) AS row_key", "text")
    groups = group_documents(keyed, "row_key").selectExpr("component_id AS row_key").distinct()
    kept = keyed.select("doc", "row_key").join(groups, "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select("doc.*")
