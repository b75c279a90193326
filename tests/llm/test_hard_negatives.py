"""Hard negatives against a plain search; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tripweave.llm import hard_negatives

SCHEMA = "id bigint, label int, vector array<bigint>, score string"


def plain(rows, anchors, positives=5, negatives=3):
    rows = {i: (label, vector) for i, label, vector in rows}
    want = []
    for a in anchors:
        def score(j):
            return sum(x * y for x, y in zip(rows[a][1], rows[j][1]))
        others = sorted((j for j in rows if j != a), key=lambda j: (-score(j), j))
        for p in [j for j in others if rows[j][0] == rows[a][0]][:positives]:
            window = [j for j in others if rows[j][0] != rows[a][0] and 50 * score(p) <= 100 * score(j) <= 95 * score(p)]
            want += [(a, p, k, j, score(p), score(j)) for k, j in enumerate(window[:negatives], 1)]
    return sorted(want)


@pytest.mark.parametrize("scale", [20, 1 << 23, 1 << 25])
def test_negatives_match_a_plain_search(spark, monkeypatch, scale):
    """Small blocks, so that every anchor's slots are merged over many of them; large scales need exact whole-number products."""
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BLOCK", 16)
    random = np.random.default_rng(4)
    centres = random.normal(0, scale, (4, 6))
    # Most rows carry one label; neighbours often carry different ones; every tenth vector is a copy.
    rows = [(k, int(random.choice([0, 0, 0, 1, 2])), np.rint(centres[k % 4] + random.normal(0, scale / 3, 6)).astype(int).tolist()) for k in range(240)]
    rows = [(k, label, rows[3][2] if k % 10 == 5 else vector) for k, label, vector in rows]
    table = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)
    got = sorted(map(tuple, hard_negatives.mine(table.repartition(3), "id % 20 = 0").collect()))
    assert got == plain(rows, range(0, 240, 20)) and len(got) > 50


def test_odd_rows(spark):
    rows = [(0, 1, [4, 0]), (1, 1, [4]), (2, 2, [3, 9]), (3, 2, [2, 0]), (4, 2, [0, 0]), (5, 3, []), (6, 1, [-4, 0])]
    left_out = [(7, None, [3, 0]), (8, 2, None), (9, 2, [3, None]), (None, 2, [3, 0])]
    table = spark.createDataFrame([(*r, None) for r in [*rows, *rows, *left_out]], SCHEMA)
    got = sorted(map(tuple, hard_negatives.mine(table, "id = 0").collect()))
    assert got == [(0, 1, 1, 2, 16, 12), (0, 1, 2, 3, 16, 8)]
    assert hard_negatives.mine(table.limit(0), "id = 0").count() == 0
    assert hard_negatives.mine(table.filter("label = 1"), "id = 0").count() == 0
