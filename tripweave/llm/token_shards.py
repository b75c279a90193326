"""Training-order materialisation: token ids as fixed-stride binary shards.

All documents' ids form one long stream, cut into sequences of equal length.
A keyed permutation gives every sequence its place in training order: a
Feistel network over the next even number of bits, walked on while it lands
outside the range, so each sequence gets one slot and none is left empty.
Slots are dealt to shards in ranges; each task sorts its pieces, joins them to
whole sequences and writes one shard file, in which every sequence is followed
by a zero id and so starts at a multiple of ``stride`` bytes. A reader can
therefore start at any slot and read on in order.

Ids are written once in the order in which the documents are read, each with
its place within its task. Running totals over the tasks, one row each, then
place every document on the stream, so only the cut pieces are shuffled. Spark's
own writer stores the shards: on any file system that it can write, and once
each, also when a task runs twice. The same input read in the same splits gives
the same order.

Null and empty texts give one end mark. The last sequence is filled with end marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.bpe import Bpe
from tripweave.llm.text import documents
from tripweave.operators.relational import bounded_broadcast
from tripweave.session import join, run_folder

ROUNDS = 4
END_OF_TEXT = "<|endoftext|>"
ID_WIDTH = 2
SHARDS = "shards"  # the folder of shard files
# Pieces are compressed for the shuffle: its own codec gains little on token ids. Higher levels gain nothing more.
PACKING, PIECE_LEVEL, STAGED_LEVEL = "zstd", 5, 7


class Layout(NamedTuple):
    """How sequences are stored: ``length`` ids of ``width`` bytes each, ``per_shard`` sequences to a file.

    ``end`` is the packed end mark; by default a byte that UTF-8 text never holds, for ids that are plain bytes.
    """

    sequences: int
    length: int = 2048
    width: int = 1
    per_shard: int = 8192
    end: bytes = b"\xff"

    @property
    def stride(self) -> int:
        """Bytes from one sequence to the next: its ids and the zero id after it."""
        return (self.length + 1) * self.width

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.per_shard)


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each of ``0 .. size - 1`` at its own place in the same range, in an order that ``key`` fixes."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return left << half | right

    place = network(index.astype(np.uint64))
    while (outside := np.flatnonzero(place >= size)).size:
        place[outside] = network(place[outside])
    return place.astype(np.int64)


def stage_ids(docs: DataFrame, ids: str, folder: str, width: int) -> DataFrame:
    """Write every document's ids once, with its place: ``doc_id``, ``ids``, ``n_ids``, ``part`` and ``ahead``.

    ``part`` numbers the task that wrote the document, ``ahead`` counts the ids before it there.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sizes = pc.binary_length(batch["ids"]).to_numpy(zero_copy_only=False).astype(np.int64) // width
            ends = total + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(sizes), batch["part"], pa.array(ends - sizes)],
                                             names=["doc_id", "ids", "n_ids", "part", "ahead"])
            total = int(ends[-1]) if len(ends) else total

    rows = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{ids} AS ids", "spark_partition_id() AS part")
    placed = rows.mapInArrow(number, "doc_id bigint, ids binary, n_ids bigint, part int, ahead bigint")
    placed.write.options(**{"compression": PACKING, "parquet.compression.codec.zstd.level": STAGED_LEVEL}).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def on_stream(staged: DataFrame) -> DataFrame:
    """Add ``start``, the document's place in the stream of all ids: part follows part."""
    parts = staged.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    starts = parts.selectExpr("part", "coalesce(sum(part_ids) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part_start")
    return staged.join(bounded_broadcast(starts), "part").selectExpr("doc_id", "ids", "n_ids", "part_start + ahead AS start")


def pieces(staged: DataFrame, length: int, width: int = 0) -> DataFrame:
    """What every document adds to each sequence it touches: ids ``first_id`` and on, ``n_ids`` of them, from place ``at``.

    With the ``width`` of an id, ``piece`` holds the ids themselves.
    """
    first, size = f"greatest(s * {length} - start, 0)", f"least((s + 1) * {length}, start + total) - greatest(s * {length}, start)"
    fields = f"s AS sequence, {first} AS first_id, greatest(start - s * {length}, 0) AS at, {size} AS n_ids"
    if width:
        fields += f", substring(ids, CAST({first} * {width} + 1 AS INT), CAST(({size}) * {width} AS INT)) AS piece"
    # A document is cut into all its pieces at once; exploding first would copy it for every piece.
    cut = f"transform(sequence(start DIV {length}, (start + total - 1) DIV {length}), s -> struct({fields}))"
    return on_stream(staged).filter("n_ids > 0").withColumnRenamed("n_ids", "total").selectExpr("doc_id", f"inline({cut})")


def write_shards(docs: DataFrame, ids: str, folder: str, key: int = 42, **layout) -> tuple[DataFrame, Layout]:
    """Write all documents' ids as shards under ``folder``.

    ``ids`` is a SQL expression for a document's ids, packed little-endian and
    ended by an end mark. Returns where every piece of a document lies, one
    row each (``doc_id``, ``first_id``, ``n_ids``, ``slot``, ``at``, ``shard``),
    and the layout that readers need. The ids also stay under ``ids`` in
    document order, so another training order needs no second encoding.
    """
    width = layout.get("width", 1)
    staged = stage_ids(docs, ids, join(folder, "ids"), width)
    total = staged.agg(F.sum("n_ids").alias("n")).first().n or 0
    length = layout.get("length", Layout(0).length)
    shape = Layout(sequences=-(-total // length), **layout)

    def slots(sequence: pa.Array) -> pa.Array:
        return pa.array(permute(sequence.to_numpy(zero_copy_only=False), shape.sequences, key))

    def squeeze(parts: pa.Array) -> pa.Array:
        codec = pa.Codec(PACKING, PIECE_LEVEL)
        return pa.array([codec.compress(p.as_buffer(), asbytes=True) for p in parts], pa.binary())

    slot, shard = F.arrow_udf(slots, "bigint")("sequence").alias("slot"), f"CAST(slot DIV {shape.per_shard} AS INT) AS shard"
    packed = F.arrow_udf(squeeze, "binary")("piece").alias("packed")
    placed = pieces(staged, length, width).select("at", "n_ids", slot, packed).selectExpr("*", shard)
    ordered = placed.repartitionById(max(1, shape.shards), F.col("shard")).sortWithinPartitions("slot", "at")
    # A string column takes any bytes, and the text writer stores them as they are.
    whole = ordered.select("slot", "n_ids", "packed").mapInArrow(joined(shape), "ids binary").selectExpr("CAST(ids AS STRING) AS ids")
    whole.write.options(lineSep="\0" * width, compression="none").text(join(folder, SHARDS))
    return pieces(staged, length).select("doc_id", "first_id", "n_ids", slot, "at").selectExpr("*", shard), shape


def joined(shape: Layout):
    """Joins pieces that arrive in order to whole sequences; the stream's last one is filled with end marks."""

    def filled(sequence: bytearray) -> bytes:
        return bytes(sequence + shape.end * ((shape.length * shape.width - len(sequence)) // len(shape.end)))

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sequence = None, bytearray()
        for batch in batches:
            done = []
            for slot, size, piece in zip(batch["slot"].to_pylist(), batch["n_ids"].to_pylist(), batch["packed"]):
                if slot != now:
                    if now is not None:
                        done.append(filled(sequence))
                    now, sequence = slot, bytearray()
                sequence += pa.decompress(piece.as_buffer(), size * shape.width, codec=PACKING, asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], names=["ids"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([filled(sequence)], pa.binary())], names=["ids"])

    return join_pieces


def shard_files(store: fs.FileSystem, folder: str) -> dict[int, str]:
    """The path of every shard; the writer's file names begin with ``part-`` and the shard's number."""
    found = (f for f in store.get_file_info(fs.FileSelector(folder)) if f.base_name.startswith("part-"))
    return {int(f.base_name.split("-")[1].split(".")[0]): f.path for f in found}


def read_sequences(folder: str, shape: Layout, slot: int = 0, store: fs.FileSystem | None = None) -> Iterator[np.ndarray]:
    """Sequences in training order from ``slot`` on; a stopped run resumes by passing its next slot.

    Readers need no Spark. For storage that ``pyarrow`` does not know by its
    address, ``store`` is a file system for it and ``folder`` the path there.
    """
    if store is None:
        store, folder = fs.FileSystem.from_uri(folder)
    kind, files = np.dtype(f"<u{shape.width}"), shard_files(store, join(folder, SHARDS)) if shape.shards else {}
    for shard in range(slot // shape.per_shard, shape.shards):
        with store.open_input_file(files[shard]) as file:
            file.seek(max(0, slot - shard * shape.per_shard) * shape.stride)
            while data := file.read(shape.stride):
                yield np.frombuffer(data, kind)[:-1]


def encoded_shards(docs: DataFrame, folder: str, vocabulary: str | None = None, **layout) -> tuple[DataFrame, Layout]:
    """Encode column ``text`` and write its token ids as shards, 16 bits each, an end mark after every document."""
    bpe = Bpe(docs.sparkSession, vocabulary)
    end = bpe.special_id(END_OF_TEXT).to_bytes(ID_WIDTH, "little")
    tokens = docs.select("doc_id", bpe.packed(F.col("text"), ID_WIDTH).alias("tokens"))
    return write_shards(tokens, f"concat(tokens, X'{end.hex()}')", folder, width=ID_WIDTH, end=end, **layout)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids in training order; returns where each piece of a document lies."""
    return encoded_shards(documents(spark, data_dir), run_folder(spark, "shards"), per_shard=4096)[0]
