"""Merkle manifests against a plain tree; all documents are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tripweave.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, size int, place string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


def document(i, source):
    return i, source, None if i % 5 else "en", i, None if i % 7 == 3 else f"é text {i}", 3, "mine"


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 17, None: 1, "é": 300, "b": 16}, {f"s{k:02d}": 1 + k % 3 for k in range(20)}])
def test_roots_match_a_plain_tree(spark, counts):
    rows = [document(i, source) for source, n in counts.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", f"{manifest.leaf()} AS leaf")
    proofs = manifest.manifest(leaves).selectExpr("*", f"{manifest.folded('leaf')} AS folded", f"{manifest.folded('sha2(leaf, 256)')} AS other").collect()
    subroots = {s: top([leaf(r) for r in rows if r[1] == s]) for s in counts}
    root = top([subroots[s] for s in sorted(counts, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(proofs) == len(rows) and {(r.doc_id, r.source, r.leaf) for r in proofs} == {(r[0], r[1], leaf(r)) for r in rows}
    assert all(r.subroot == subroots[r.source] and r.root == r.folded == root != r.other for r in proofs)
    assert all(r.place == "mine" and r.size == 3 for r in proofs)


def test_repeated_rows_and_ids_are_leaves_of_their_own(spark):
    rows = [document(1, "a"), document(1, "a"), (1, "a", None, None, "other", None, None), (None, "a", None, None, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "source", f"{manifest.leaf()} AS leaf")
    ordered = [leaf(rows[3]), *sorted(leaf(r) for r in rows[:3])]
    assert [r.subroot for r in manifest.manifest(table).collect()] == [digest(*ordered)] * 4
    assert manifest.manifest(table.limit(0)).count() == 0
