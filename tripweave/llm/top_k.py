"""Exact top-k search by inner product, with buckets of similar length.

Vectors are sorted by length and packed into buckets. A block of queries goes
through the buckets from the longest vectors down and keeps each query's best
scores so far. The lowest of them, divided by the lengths involved, is the
cosine that a bucket's vectors must reach for this query, and decides how the
bucket is pruned:

* above one, nothing in the bucket (or its shorter part) can enter: skipped;
* high, the query's largest coordinate confines that coordinate of any vector
  close enough: only vectors inside the interval are multiplied;
* low, the whole remaining part is multiplied at once.

Products of the vectors left are then computed exactly, so pruning never
changes a result. Blocks of queries meet blocks of vectors; single rows are
never paired, and each task returns at most k rows per query.

Vectors hold integers. Shorter vectors count as padded with zeros. Rows whose
vector is null or holds null or non-finite components, or without an id, take
no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.session import table_path

QUERIES_PER_BLOCK = 512
VECTORS_PER_BUCKET = 2048
BUCKETS_PER_PARTITION = 4
# Every partition of queries meets every partition of buckets in a task of its own, so each side gets at most this many.
MOST_PARTITIONS = 64
# From this cosine on, the coordinate interval excludes enough to be worth testing.
HIGH_COSINE = 0.7
# Sums of whole numbers below these are exact in single and in double precision.
EXACT = ((float(1 << 24), np.float32), (float(1 << 53), np.float64))

BLOCK = "longest double, width int, ids binary, data binary"


def pack(size: int):
    """A function that packs rows (id, vector) into blocks of ``size``, longest vectors first."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            for row in range(0, batch.num_rows, size):
                part = batch.slice(row, size)
                ids += part["id"].to_pylist()
                vectors += [np.asarray(v.values, np.int64) for v in part["vector"]]
                while len(ids) >= size:
                    yield block(ids[:size], vectors[:size])
                    ids, vectors = ids[size:], vectors[size:]
        if ids:
            yield block(ids, vectors)

    def block(ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        width = max(1, *(len(v) for v in vectors))
        data = np.zeros((len(ids), width), np.int64)
        for k, v in enumerate(vectors):
            data[k, :len(v)] = v
        lengths = np.linalg.norm(data.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        return pa.RecordBatch.from_pylist([{"longest": float(lengths.max()), "width": width, "ids": np.array(ids, np.int64)[order].tobytes(),
                                            "data": data[order].tobytes()}],
                                          pa.schema([("longest", pa.float64()), ("width", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())]))

    return packed


class Block:
    def __init__(self, width: int, ids: bytes, data: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.data = np.frombuffer(data, np.int64).reshape(-1, width)
        real = self.data.astype(np.float64)
        self.lengths = np.linalg.norm(real, axis=1)
        self.unit = real / np.maximum(self.lengths, 1)[:, None]
        self.most = np.abs(real).max()


class Search:
    """The best ``k`` of a block of queries, over the buckets seen so far.

    ``rows`` names the query of each score; scores are in order of their
    queries, highest first. What a bucket adds to all queries is merged at once.
    """

    def __init__(self, queries: Block, k: int):
        self.queries, self.k = queries, k
        self.rows, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(len(queries.ids), -np.inf)
        self.focus = np.abs(queries.unit).argmax(axis=1)

    def add(self, bucket: Block) -> None:
        q = self.queries
        width = min(q.data.shape[1], bucket.data.shape[1])
        largest = q.most * bucket.most * width
        kind = next((kind for limit, kind in EXACT if largest < limit), np.int64)
        a, b = (block.data[:, :width].astype(kind) for block in (q, bucket))
        # Lengths carry rounding errors; the slack keeps vectors on the edge.
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(self.least > 0, self.least / q.lengths * (1 - 1e-9), 0)
        reach = len(bucket.ids) - np.searchsorted(bucket.lengths[::-1], needed)
        cosine = np.where(needed > 0, needed / max(bucket.lengths[0], 1e-300), 0)
        alone = (cosine >= HIGH_COSINE) & (reach > 0)
        found = []
        for k in np.flatnonzero(alone):
            f, t = self.focus[k], min(cosine[k], 1.0)
            if f >= width:
                near = np.arange(reach[k])
            else:
                own = q.unit[k, f]
                slack = np.sqrt((1 - t * t) * max(0.0, 1 - own * own)) + 1e-6
                column = bucket.unit[:reach[k], f]
                # A cosine above t only narrows the interval towards the query's own coordinate.
                low = t * own - slack if own > 0 else -1.0
                high = t * own + slack if own < 0 else 1.0
                near = np.flatnonzero((column >= low) & (column <= high))
            found.append(self._entering(np.array([k]), (b[near] @ a[k])[None], bucket.ids[near]))
        together = np.flatnonzero(~alone & (reach > 0))
        if together.size:
            most = int(reach[together].max())
            found.append(self._entering(together, a[together] @ b[:most].T, bucket.ids[:most]))
        if any(len(rows) for rows, _, _ in found):
            self._merge(found)

    def _entering(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of all that may enter the lists of ``rows``; ``scores`` has a line for each of them."""
        least, own = self.least[rows], self.queries.ids[rows]
        good = scores >= (least if scores.dtype == np.int64 else least.astype(scores.dtype))[:, None]
        for k in np.flatnonzero(np.count_nonzero(good, axis=1) > 4 * self.k):
            others = scores[k, good[k] & (ids != own[k])]
            if len(others) > self.k:  # all that reach the k-th best here, ties included
                good[k] &= scores[k] >= np.partition(others, -self.k)[-self.k]
        place = np.flatnonzero(good)
        line, column = np.divmod(place, len(ids))
        other = ids[column] != own[line]
        return rows[line[other]], ids[column[other]], scores.ravel()[place[other]].astype(np.int64)

    def _merge(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        rows, ids, scores = map(np.concatenate, zip((self.rows, self.ids, self.scores), *found))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last, best = place == self.k - 1, place < self.k
        self.least[rows[last]] = scores[last]
        self.rows, self.ids, self.scores = rows[best], ids[best], scores[best]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.queries.ids[self.rows]), pa.array(self.ids), pa.array(self.scores)],
                                          names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``id`` (bigint) and ``vector`` (array<bigint>). A vector
    is not compared with the query of the same id; ties go to the smaller id.
    A query id that is repeated is answered once, for its smallest vector.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    length = "sqrt(aggregate(vector, 0D, (s, x) -> s + CAST(x AS DOUBLE) * x))"

    def parts(rows: int, size: int) -> int:
        return min(MOST_PARTITIONS, 1 + rows // size)

    # A cross join computes each side anew for every partition of the other, so blocks are packed before they are dealt out.
    n, asked_in = vectors.count(), parts(queries.count(), QUERIES_PER_BLOCK)
    buckets = (vectors.selectExpr("id", "vector", f"{length} AS length").repartitionByRange(F.desc("length"))
               .coalesce(1 + n // VECTORS_PER_BUCKET).sortWithinPartitions(F.desc("length")).select("id", "vector").mapInArrow(pack(VECTORS_PER_BUCKET), BLOCK)
               .repartition(parts(n, BUCKETS_PER_PARTITION * VECTORS_PER_BUCKET)))
    asked = queries.select("id", "vector").coalesce(asked_in).mapInArrow(pack(QUERIES_PER_BLOCK), BLOCK).repartition(asked_in)
    asked = asked.selectExpr("width AS q_width", "ids AS q_ids", "data AS q_data")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, key = None, None
        for batch in batches:
            # Longest vectors first, so that the best scores soon exclude the others.
            for row in pc.sort_indices(batch, [("q_ids", "ascending"), ("longest", "descending")]).to_pylist():
                own = batch["q_ids"][row].as_py()
                if own != key:
                    if now:
                        yield now.result()
                    now, key = Search(Block(batch["q_width"][row].as_py(), own, batch["q_data"][row].as_py()), k), own
                now.add(Block(*(batch[c][row].as_py() for c in ("width", "ids", "data"))))
        if now:
            yield now.result()

    # Blocks of the stated queries against buckets of all vectors; each query block meets its buckets in a row.
    pairs = asked.hint("shuffle_replicate_nl").crossJoin(buckets)
    best = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    ranked = best.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score")
    return ranked.filter(f"rank <= {k}")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product, in steps of 1/64."""
    sound = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).filter(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND {sound}").selectExpr(
        "CAST(vec_id AS BIGINT) AS id", "transform(embedding, x -> floor(64 * CAST(x AS DOUBLE))) AS vector")
    return nearest(vectors, vectors.filter("id % 20 = 0"))
