"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter trigrams by rank, learned
from labelled texts. A document's own most frequent trigrams are compared with
each profile: every trigram adds the difference of its two ranks, or the
profile's length if the profile lacks it. The language with the smallest sum
wins (ties: the first by name).

Trigrams are taken inside words, with a blank at each edge; case is ignored
and everything but letters separates words. Texts are read whole. Null texts
and texts without letters are ``und`` with score 0, as is every text while
nothing has been learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.text import documents

PROFILE_LENGTH = 400
MOST_LANGUAGES = 1000  # profiles are held by every task; more than this is an error, not cut off
UNKNOWN = "und"
# Characters expanded to numbers at a time, so that very long texts need little memory.
STEP = 1 << 20


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """Trigrams around every letter of a lower-case text but its first and last character, each packed into one number; blanks are zero."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes *= letters()[codes]
    middle = codes[1:-1]
    return (codes[:-2] << 42 | middle << 21 | codes[2:])[middle > 0]


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's different trigrams in ascending order, and how often each occurs."""
    text = f" {text} ".lower()
    grams, counts = np.unique(trigrams(text[:STEP + 2]), return_counts=True)
    for k in range(STEP, len(text) - 2, STEP):
        more, times = np.unique(trigrams(text[k:k + STEP + 2]), return_counts=True)
        grams, place = np.unique(np.concatenate([grams, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(grams)).astype(np.int64)
    return grams, counts


def ranked(text: str, length: int = PROFILE_LENGTH) -> np.ndarray:
    """A text's most frequent trigrams in order; equally frequent ones by their letters."""
    grams, counts = trigram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:length]]


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and trigram, summed within each stretch of about a million characters."""
    for batch in batches:
        held: dict[str, list[str]] = {}
        size = 0
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang.as_py(), []).append(text.as_py())
            size += len(held[lang.as_py()][-1])
            if size > 1 << 20:
                yield from _counted(held)
                held, size = {}, 0
        yield from _counted(held)


def _counted(texts: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    for lang, own in texts.items():
        grams, counts = trigram_counts(" ".join(own))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts, pa.int64())],
                                         names=["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """Profiles from all labelled texts (columns ``lang`` and ``text``; rows with a null are left out)."""
    counts = (labelled.select("lang", "text").dropna().mapInArrow(count_trigrams, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = counts.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS place").filter(f"place <= {length}")
    rows = top.limit(MOST_LANGUAGES * length + 1).collect()
    if len(rows) > MOST_LANGUAGES * length:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


class Profiles:
    """All profiles as one table: for each known trigram its rank in every language."""

    def __init__(self, profiles: dict[str, np.ndarray], length: int = PROFILE_LENGTH):
        self.names, self.length = sorted(profiles), length
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and one minus its distance as a share of the largest possible."""
        own = ranked(text or "", self.length)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[np.append(self.grams, -1)[at] != own] = len(self.grams)
        ranks = self.ranks[at]
        distance = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.names[best], 1 - float(distance[best]) / (self.length * len(own))


def identified(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Language and score of a text column, as a struct (lang, score)."""
    table = Profiles(profiles)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [table.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document.

    A quarter of the documents, chosen by a hash of their id, is held out:
    profiles are learned from the others only, so ``lang_pred`` on held-out
    rows can be compared with their own labels.
    """
    docs = documents(spark, data_dir).selectExpr("doc_id", "text", "lang", "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false) AS held_out")
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return docs.select("doc_id", "held_out", identified(F.col("text"), profiles).alias("found")).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score")
