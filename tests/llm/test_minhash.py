"""MinHash fingerprints and classes against plain Jaccard similarities; all texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripweave.llm import minhash


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain(a, b):
    a, b = runs(a), runs(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up_texts():
    random = np.random.default_rng(6)
    texts = [None, "", " \n ", "one", "ONE", "two words", "long" * 20_000]
    for _ in range(25):
        words = [f"w{k}" for k in random.integers(0, 5000, 200)]
        for changes in (0, 0, 1, 1, 2, 12, 60):  # copies, near copies and texts that are only related
            own = list(words)
            for k in random.integers(0, 200, changes):
                own[k] = "other"
            texts.append(" ".join(own))
    return texts


def test_likeness_estimates_the_similarity(spark):
    texts = made_up_texts()
    pairs = [(a, b) for a, b in zip(texts, texts[1:])] + [(texts[9], texts[9]), (None, ""), ("", "one")]
    table = spark.createDataFrame(pairs, "a string, b string")
    a, b = (minhash.fingerprints(F.col(c)) for c in "ab")
    got = [r[0] for r in table.select(minhash.likeness(a, b)).collect()]
    assert max(abs(g - plain(*p)) for g, p in zip(got, pairs)) < 0.2
    assert np.mean([abs(g - plain(*p)) for g, p in zip(got, pairs)]) < 0.03 and got[-3:-1] == [1, 1]


def test_classes_hold_all_texts_above_the_similarity(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id bigint, text string, node string")
    label = list(range(len(texts)))
    for k in range(len(texts)):
        for j in range(k):
            if plain(texts[k], texts[j]) >= 0.8 and label[k] != label[j]:
                low, high = sorted((label[k], label[j]))
                label = [low if x == high else x for x in label]
    rows = {r.doc_id: r.class_id for r in minhash.near_duplicates(table.repartition(3)).collect()}
    assert [rows[k] for k in range(len(texts))] == label
    assert minhash.near_duplicates(table.limit(0)).count() == 0


def test_long_texts_are_hashed_in_steps(monkeypatch):
    text = " ".join(f"w{k % 977} the" for k in range(9000)).encode()
    whole = minhash.fingerprint(text)
    monkeypatch.setattr(minhash, "STEP", 100)
    assert minhash.fingerprint(text) == whole
