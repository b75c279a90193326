"""Hard negatives for contrastive training.

An anchor's positives are the vectors of its own label that score highest with
it. Each positive opens a window of scores, from ``low`` to ``high`` percent of
its own; the highest vectors of other labels inside it are its hard negatives.

The windows of one anchor overlap, so they are not searched one by one. Their
upper limits cut the scores into disjoint slots, and every task keeps the best
few vectors of each slot. A window holds all slots from its upper limit down,
so its best few are found by reading the slots in descending order from there:
one search answers all windows, however many there are.

Blocks of anchors meet blocks of vectors; single rows are never paired. Blocks
are packed by label, so the search for positives only touches blocks that share
a label, and a label that holds most of the rows is spread over many blocks.

Vectors hold whole numbers and count as padded with zeros; a hundred times a
score must fit 64 bits. Rows without id or label, or whose vector is null or holds a null, take
no part. Rows that repeat an id count once, with the smallest label and vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.session import shared_root

ANCHORS_PER_BLOCK = 512
VECTORS_PER_BLOCK = 2048
BLOCKS_PER_TASK = 16
NONE = -(1 << 62)  # below every score
EXACT = 1 << 53    # sums of whole numbers below this are exact in floating point
SORTABLE = 1 << 50  # scores below this leave room for a place within a block

BLOCK = "first_label bigint, last_label bigint, width int, ids binary, labels binary, data binary, limits binary"


def pack(size: int):
    """A function that packs rows (id, label, vector, limits), sorted by label, into blocks of ``size``."""

    def matrix(rows: list, width: int) -> np.ndarray:
        out = np.zeros((len(rows), width), np.int64)
        for k, row in enumerate(rows):
            out[k, :len(row)] = row
        return out

    def block(ids: list, labels: list, vectors: list, limits: list) -> dict:
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        width, most = max(1, *map(len, vectors)), max(map(len, limits))
        limits = [[*own, *own[-1:] * (most - len(own))] for own in limits]
        return {"first_label": min(labels), "last_label": max(labels), "width": width, "ids": np.array(ids, np.int64)[order].tobytes(),
                "labels": np.array(labels, np.int64)[order].tobytes(), "data": matrix(vectors, width)[order].tobytes(),
                "limits": matrix(limits, most)[order].tobytes()}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("first_label", pa.int64()), ("last_label", pa.int64()), ("width", pa.int32()),
                            *((name, pa.binary()) for name in ("ids", "labels", "data", "limits"))])
        held: list[list] = [[], [], [], []]
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                for own, column in zip(held, ("id", "label", "vector", "limits")):
                    own += part[column].to_pylist()
                while len(held[0]) >= size:
                    yield pa.RecordBatch.from_pylist([block(*(own[:size] for own in held))], schema)
                    held = [own[size:] for own in held]
        if held[0]:
            yield pa.RecordBatch.from_pylist([block(*held)], schema)

    return packed


class Block:
    def __init__(self, width: int, ids: bytes, labels: bytes, data: bytes, limits: bytes = b""):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.data = np.frombuffer(data, np.int64).reshape(-1, width)
        self.real = self.data.astype(np.float64)
        self.most = int(np.abs(self.real).max())
        self.limits = np.frombuffer(limits, np.int64).reshape(len(self.ids), -1)


class Slots:
    """For each anchor of a block and each slot of scores, the best ``k`` vectors so far.

    Slot ``s`` of an anchor takes scores up to its limit ``s`` and above its limit ``s + 1``.
    """

    def __init__(self, anchors: Block, k: int, same_label: bool):
        self.anchors, self.k, self.same = anchors, k, same_label
        shape = (anchors.limits.shape[1] - 1, len(anchors.ids), k)
        self.scores, self.ids = np.full(shape, NONE), np.full(shape, np.iinfo(np.int64).max)

    def add(self, block: Block) -> None:
        own = self.anchors
        width = min(own.data.shape[1], block.data.shape[1])
        reach = own.most * block.most * width
        if reach < EXACT:
            scores = (own.real[:, :width] @ block.real[:, :width].T).astype(np.int64)
        else:
            scores = own.data[:, :width] @ block.data[:, :width].T
        fits = ((own.labels[:, None] == block.labels) == self.same) & (own.ids[:, None] != block.ids)
        for slot in range(len(self.scores)):
            least = np.maximum(own.limits[:, slot + 1] + 1, self.scores[slot, :, -1])[:, None]
            inside = fits & (scores <= own.limits[:, slot][:, None]) & (scores >= least)
            rows = np.flatnonzero(inside.any(axis=1))
            if rows.size:
                self._merge(slot, rows, np.where(inside[rows], scores[rows], -SORTABLE if reach < SORTABLE else NONE), block.ids, reach < SORTABLE)

    def _merge(self, slot: int, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, sortable: bool) -> None:
        size = scores.shape[1]
        # Vectors are sorted by id, so among equal scores the earlier place wins.
        if sortable and size > self.k:
            best = np.argpartition(np.arange(size) - scores * size, self.k - 1, axis=1)[:, :self.k]
        else:
            best = np.argsort(-scores, axis=1, kind="stable")[:, :self.k]
        found = np.take_along_axis(scores, best, axis=1)
        found = np.where(found <= -SORTABLE, NONE, found) if sortable else found
        scores = np.concatenate([self.scores[slot, rows], found], axis=1)
        ids = np.concatenate([self.ids[slot, rows], ids[best]], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[slot, rows], self.ids[slot, rows] = (np.take_along_axis(a, order, axis=1) for a in (scores, ids))

    def rows(self) -> pa.RecordBatch:
        slot, row, place = np.nonzero(self.scores > NONE)
        return pa.RecordBatch.from_arrays([pa.array(self.anchors.ids[row]), pa.array(slot.astype(np.int32)), pa.array(self.ids[slot, row, place]),
                                           pa.array(self.scores[slot, row, place])], names=["anchor_id", "slot", "vec_id", "score"])


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, label, vector, limits) in blocks of similar labels, ``BLOCKS_PER_TASK`` or fewer to a partition."""
    tasks = 1 + rows.count() // (size * BLOCKS_PER_TASK)
    return (rows.select("id", "label", "vector", "limits").repartitionByRange("label", "id").coalesce(tasks)
            .sortWithinPartitions("label", "id").mapInArrow(pack(size), BLOCK))


def best_per_slot(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` vectors of every anchor's slots: ``anchor_id``, ``slot``, ``vec_id``, ``score``.

    ``anchors`` has ``limits``, the slots' bounds in descending order; ``vectors`` has blocks of all vectors.
    """
    own = ("width", "ids", "labels", "data", "limits")
    asked = blocks(anchors, ANCHORS_PER_BLOCK).selectExpr("first_label AS a_first", "last_label AS a_last", *(f"{c} AS a_{c}" for c in own))
    if same_label:
        useful = "a_first <= last_label AND first_label <= a_last"
    else:
        useful = "NOT (a_first = a_last AND first_label = last_label AND a_first = first_label)"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, key = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch["a_ids"][row].as_py()
                if ids != key:
                    if now:
                        yield now.rows()
                    now, key = Slots(Block(*(batch[f"a_{c}"][row].as_py() for c in own)), k, same_label), ids
                now.add(Block(*(batch[c][row].as_py() for c in own[:-1])))
        if now:
            yield now.rows()

    # Blocks of the stated anchors against blocks of all vectors; each anchor block meets its vectors in a row.
    pairs = asked.hint("shuffle_replicate_nl").crossJoin(vectors.drop("limits")).filter(useful)
    found = pairs.mapInArrow(search, "anchor_id bigint, slot int, vec_id bigint, score bigint")
    place = "row_number() OVER (PARTITION BY anchor_id, slot ORDER BY score DESC, vec_id)"
    return found.selectExpr("*", f"{place} AS place").filter(f"place <= {int(k)}").drop("place")


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for every anchor and positive.

    ``vectors`` has ``id``, ``label`` (whole numbers) and ``vector``
    (array<bigint>); ``anchors`` is a SQL condition on ``id`` that picks the
    anchors. Each has up to ``positives`` others of its label. For each of them
    come the first ``negatives`` vectors of other labels that score from
    ``low`` to ``high`` percent of it: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``. Higher
    scores come first, equal ones by smaller id. A positive with a score below
    zero has no window.
    """
    shared_root(vectors.sparkSession)
    sound = "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    rows = vectors.filter(sound).selectExpr("CAST(id AS BIGINT) AS id", "struct(CAST(label AS BIGINT) AS label, vector) AS row")
    once = rows.groupBy("id").agg(F.min("row").alias("row")).selectExpr("id", "row.*", f"array({-NONE}L, {NONE}L) AS limits").checkpoint()
    packed = blocks(once, VECTORS_PER_BLOCK).checkpoint()
    asked = once.filter(anchors)

    friends = best_per_slot(asked, packed, positives, same_label=True)
    windows = friends.filter("score >= 0").selectExpr(
        "anchor_id AS id", "vec_id AS positive_id", "score AS positive_score", f"({low} * score + 99) DIV 100 AS least", f"{high} * score DIV 100 AS most")
    windows = (windows.filter("least <= most").groupBy("id")
               .agg(F.collect_list(F.struct("positive_id", "positive_score", "least", "most")).alias("windows")).checkpoint())

    limits = "concat(sort_array(array_distinct(windows.most), false), array(array_min(windows.least) - 1))"
    rivals = best_per_slot(asked.drop("limits").join(windows.selectExpr("id", f"{limits} AS limits"), "id"), packed, negatives, same_label=False)
    # Sorted together, an anchor's slots follow each other in descending order; a window reads on from its upper limit.
    found = rivals.groupBy(F.col("anchor_id").alias("id")).agg(F.expr("array_sort(collect_list(struct(-score AS down, vec_id)))").alias("found"))
    each = windows.join(found, "id").selectExpr("id", "found", "explode(windows) AS w")
    best = each.selectExpr("id", "w", f"posexplode(slice(filter(found, n -> -n.down <= w.most), 1, {int(negatives)})) AS (place, n)")
    return best.filter("-n.down >= w.least").selectExpr(
        "id AS anchor_id", "w.positive_id", "place + 1 AS rank", "n.vec_id AS negative_id", "w.positive_score", "-n.down AS negative_score")
