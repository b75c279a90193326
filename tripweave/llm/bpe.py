"""Byte-level BPE encoding and decoding with forced boundaries.

A byte pair that occurs inside no vocabulary token can never be joined by a
merge, so a token boundary is certain between its two bytes. Texts are cut at
such pairs, once in every stretch of ``FRAGMENT_BYTES``; each fragment is encoded
on its own and the ids are concatenated, so the encoder never sees more than a
small part of a long text.

The split pattern of these vocabularies looks ahead from white space to the next
character and treats some letters after an apostrophe apart. A cut therefore
never follows white space or an apostrophe, nor comes before an apostrophe.

Texts are processed whole. Null texts encode to an empty list, and an empty
list decodes to an empty text. Strings of special tokens inside a text become
the special token's id, as the tokenizers library does by default.
"""

from __future__ import annotations

import array
import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.text import documents

# The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What no cut may follow: an apostrophe, and all that Unicode counts as white space.
UNCUT = (b"'", *(chr(c).encode() for c in range(0x3001) if chr(c).isspace()))
FRAGMENT_BYTES = 1024
# Tokens decoded at a time, so that index arrays stay small.
DECODE_STEP = 1 << 18


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain}
    rest = (b for b in range(256) if b not in set(plain))
    return shown | {chr(256 + k): b for k, b in enumerate(rest)}


def certain_cuts(text: bytes, joined: set[bytes]) -> list[int]:
    """The first certain token boundary of every stretch of a text, given the byte pairs that tokens join."""
    cuts, at = [], FRAGMENT_BYTES
    while at < len(text):
        # A byte from 0x80 to 0xBF continues a character.
        if text[at - 1:at + 1] not in joined and text[at] & 0xC0 != 0x80 and text[at] != ord("'") and not text.endswith(UNCUT, max(0, at - 3), at):
            cuts.append(at)
            at += FRAGMENT_BYTES
        else:
            at += 1
    return cuts


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizers JSON file.

    Raises ``ValueError`` for files that use features outside byte-level BPE
    (a normalizer, a prefix space, merges out of id order).
    """

    def __init__(self, spec: bytes):
        tree = json.loads(spec)
        split = tree["pre_tokenizer"]
        if tree["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tree["added_tokens"]):
            raise ValueError("special tokens that take in surrounding text are not supported")
        letters = byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in tree["added_tokens"]}
        taken = set(self.special.values())
        ranks = {bytes(letters[c] for c in token): i for token, i in tree["model"]["vocab"].items() if i not in taken}
        merged = [ranks[bytes(letters[c] for c in "".join(pair))] for pair in tree["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("merges must be in the order of their ids")
        self.ranks, self.joined = ranks, {token[k:k + 2] for token in ranks for k in range(len(token) - 1)}
        self.cut_special = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + b")")
        tokens = {i: t for t, i in (*ranks.items(), *self.special.items())}
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)

    @cached_property
    def coder(self):
        """Built when the first text is encoded; workers that only decode never need it."""
        import tiktoken

        return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, packed as 32-bit numbers."""
        if any(s in text for s in self.special):
            return b"".join(array.array("I", [self.special[part]]).tobytes() if part in self.special else self.encode_plain(part)
                            for part in self.cut_special.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: bytes) -> bytes:
        cuts = certain_cuts(text, self.joined)
        fragments = (text[a:b].decode("utf-8", "replace") for a, b in zip([0, *cuts], [*cuts, len(text)]))
        return b"".join(array.array("I", self.coder.encode_ordinary(f)).tobytes() for f in fragments)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for; unknown ids stand for nothing."""
        ids = np.where((ids >= 0) & (ids < len(self.sizes)), ids, len(self.sizes))
        sizes = np.append(self.sizes, 0)[ids]
        shift = np.append(self.starts, 0)[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


_LOADED: dict[str, Vocabulary] = {}


def loaded(spec: bytes) -> Vocabulary:
    """The vocabulary of a file's content, built once in each Python worker."""
    key = hashlib.sha256(spec).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(spec)
    return _LOADED[key]


class Bpe:
    """Spark columns that encode and decode with one vocabulary file.

    The file (1 to 2 MB) is read where the job is planned and broadcast, so
    executors need no copy of their own.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | None = None):
        with open(vocabulary or default_vocabulary(), "rb") as file:
            spec = self._spec = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                yield encode_array(loaded(spec.value), batch)

        @F.arrow_udf("string")
        def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in ids:
                yield decode_array(loaded(spec.value), batch)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of a text column, as an array."""
        return self._encode(F.coalesce(text.cast("binary"), F.lit(b"")))

    def packed(self, text: Column, width: int) -> Column:
        """Token ids of a text column as little-endian numbers of ``width`` bytes; the vocabulary's ids must fit."""
        spec = self._spec

        @F.arrow_udf("binary")
        def pack(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                vocabulary = loaded(spec.value)
                if len(vocabulary.sizes) > 1 << 8 * width:
                    raise ValueError(f"{len(vocabulary.sizes)} token ids do not fit in {width} bytes")
                yield pa.array([np.frombuffer(vocabulary.encode(t.as_py()), "u4").astype(f"<u{width}").tobytes() for t in batch], pa.binary())

        return pack(F.coalesce(text.cast("binary"), F.lit(b"")))

    def special_id(self, token: str) -> int:
        """The id of a special token such as an end mark."""
        return loaded(self._spec.value).special[token.encode()]

    def decode(self, ids: Column) -> Column:
        """The text that an array of token ids stands for."""
        return self._decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_array(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    packed, ends = bytearray(), [0]  # one buffer for the whole batch, handed on without a copy
    for text in texts:
        packed += vocabulary.encode(text.as_py())
        ends.append(len(packed) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(packed)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def decode_array(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    texts = []
    for row in lists:
        ids = np.asarray(row.values.fill_null(-1))
        parts = [vocabulary.decode(ids[k:k + DECODE_STEP]).tobytes() for k in range(0, len(ids), DECODE_STEP)]
        texts.append(b"".join(parts).decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of column ``text`` in column ``tokens`` (replaced if it exists)."""
    return docs.withColumn(tokens, Bpe(docs.sparkSession, vocabulary).encode(docs[text]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids
    in decimal, joined by commas) and ``decoded_sha256`` (of the decoded text).
    """
    bpe = Bpe(spark)
    ids = documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded"))
    return both.selectExpr("doc_id", "CAST(size(ids) AS BIGINT) AS n_tokens",
                           "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
                           "sha2(decoded, 256) AS decoded_sha256")
