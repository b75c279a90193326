"""Chat formatting, URL filters, token shards and top-k search on small made-up tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripweave.llm import chat_format, token_shards, top_k, url_filter
from tripweave.llm.bpe import default_vocabulary

MARKS = chat_format.CHAT.marks()


@given(st.lists(st.sampled_from(["<", "\\", "|im_start|>", "/s>", "s>", "[", "INST]", "/INST]", "é", " "])).map("".join))
def test_escapes_are_reversible(text):
    safe = MARKS.sub(lambda m: m[0] + "\\", text)
    assert MARKS.sub(lambda m: m[0][1:], safe) == text
    assert not any(s in safe for s in ("<|im_start|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "yes\\ </s>"), (1, 2, "assistant", None), (2, None, None, "x"), (None, 0, "user", ""),
            (3, 1, "assistant", "second"), (3, 0, "system", "first")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(turns)
    assert {(r.conv_id, r.turn): r.in_order for r in formatted.collect()} == {
        (1, 0): True, (1, 1): True, (1, 2): False, (2, None): False, (None, 0): True, (3, 0): True, (3, 1): False}
    back = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert back[1].turns_sha256 == hashlib.sha256("user\nhi <|im_end|>\nassistant\nyes\\ </s>\nassistant\n\n".encode()).hexdigest()
    assert back[1].loss_sha256 == hashlib.sha256("yes\\ </s>".encode()).hexdigest() and back[1].loss_chars == 9
    assert {k: r.n_turns for k, r in back.items()} == {1: 3, 2: 1, None: 1, 3: 2}
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0))).count() == 0


def test_longest_rule_decides(spark):
    urls = ["https://Example.com/en/1", "http://www.example.com/en/2", "https://a.b.net/es/?q", "https://notcom/en/", "x.com/en/", None, "https://shop.com",
            "https://shop.com/#x", "https://example.com:80/en/"]
    table = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id int, url string, host string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    rows = url_filter.judge(table, none).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, "com/", None]
    assert (rows[0].host, rows[0].path, rows[2].path, rows[4].host, rows[5].path) == ("example.com", "/en/1", "/es/", "", "")
    assert [r.verdict for r in rows] == ["block", "allow", "block", *["allow"] * 6]


def test_classifier_generalises_to_new_hosts(spark):
    names = [("bets", 1), ("casino", 1), ("pills", 1), ("museum", 0), ("garden", 0), ("school", 0), ("history", 0)]
    known = [(f"{p}{n}.example.org", f"/{k}", "block" if bad else "allow") for n, bad in names for p in ("", "my-", "the-") for k in range(5)]
    labelled = spark.createDataFrame(known, "host string, path string, verdict string")
    urls = spark.createDataFrame([("https://best-casino.example.net/77",), ("https://town-museum.example.net/77",)], "url string")
    assert [r.verdict for r in url_filter.judge(urls, labelled, rules=()).orderBy("url").collect()] == ["block", "allow"]


def test_permutation_fills_every_slot():
    for size in (1, 2, 3, 64, 1000):
        assert sorted(token_shards.permute(np.arange(size), size, 9)) == list(range(size))
    assert (token_shards.permute(np.arange(1000), 1000, 9) != token_shards.permute(np.arange(1000), 1000, 10)).any()


def test_shards_hold_all_ids_in_training_order(spark, scratch):
    texts = [None, "", "é" * 50, "abc" * 400, "x", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ids = "concat(CAST(coalesce(text, '') AS BINARY), X'FF')"
    index, shape = token_shards.write_shards(docs, ids, scratch, length=16, per_shard=7)
    sequences = list(token_shards.read_sequences(scratch, shape))
    assert len(sequences) == shape.sequences and {len(s) for s in sequences} == {16}
    assert [s.tolist() for s in token_shards.read_sequences(scratch, shape, 30)] == [s.tolist() for s in sequences[30:]]
    pieces = {}
    for r in index.orderBy("doc_id", "first_id").collect():
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + sequences[r.slot][r.at:r.at + r.n_ids].tobytes()
    assert pieces == {k: (t or "").encode() + b"\xff" for k, t in enumerate(texts)}


def test_encoded_shards_decode_to_the_texts(spark, scratch):
    texts = [None, "", "two words", "é" * 50, "many more words than one sequence holds " * 40, "x", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    index, shape = token_shards.encoded_shards(docs, scratch, length=16, per_shard=7)
    sequences = list(token_shards.read_sequences(scratch, shape))
    coder = Tokenizer.from_file(default_vocabulary())
    ids = {}
    for r in index.orderBy("doc_id", "first_id").collect():
        ids[r.doc_id] = ids.get(r.doc_id, []) + sequences[r.slot][r.at:r.at + r.n_ids].tolist()
    assert ids == {k: coder.encode(t or "").ids + [coder.token_to_id("<|endoftext|>")] for k, t in enumerate(texts)}
    assert sorted(r.slot for r in index.select("slot").distinct().collect()) == list(range(shape.sequences))
    empty, shape = token_shards.encoded_shards(docs.limit(0), scratch + "/none")
    assert empty.count() == 0 and shape.sequences == 0


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(0, 40, (5, 8))
    vectors = [np.rint(centres[k % 5] * random.uniform(0.2, 3) + random.normal(0, 3, 8)).astype(int).tolist() for k in range(300)]
    vectors[7], vectors[8], vectors[9], vectors[10] = vectors[6], [], [0] * 8, [5]
    table = spark.createDataFrame(list(enumerate(vectors)), "id bigint, vector array<bigint>")
    full = np.array([v + [0] * (8 - len(v)) for v in vectors])
    want = []
    for q in range(0, 300, 20):
        scores = full @ full[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:6]
        want += [(q, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, top_k.nearest(table, table.filter("id % 20 = 0"), 6).collect())) == want
    again = table.filter("id % 20 = 0")
    assert sorted(map(tuple, top_k.nearest(table, again.unionAll(again), 6).collect())) == want
    assert top_k.nearest(table.limit(0), table.limit(0)).count() == 0


def test_top_k_is_exact_for_small_and_large_numbers():
    """In single, double and whole-number arithmetic, over several buckets, with repeated ids and equal scores."""
    random = np.random.default_rng(5)
    for scale in (1, 1 << 8, 1 << 20):
        vectors = np.rint(random.normal(0, 40, (5, 8))[np.arange(400) % 5] * random.uniform(0.2, 3, (400, 1)) + random.normal(0, 3, (400, 8))).astype(np.int64) * scale
        vectors[50:80], vectors[80:90], ids = vectors[50], 0, np.arange(400) // 2
        order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")

        def blocks(rows, size):
            table = pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(vectors[rows].tolist(), pa.list_(pa.int64()))], names=["id", "vector"])
            return [top_k.Block(r["width"], r["ids"], r["data"]) for b in top_k.pack(size)(iter([table])) for r in b.to_pylist()]

        asked = np.arange(0, 400, 20)
        search = top_k.Search(blocks(asked, 100)[0], 6)
        for bucket in blocks(order, 90):
            search.add(bucket)
        want = []
        for q in asked:
            scores = vectors @ vectors[q]
            want += [(ids[q], ids[j], scores[j]) for j in [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[q]][:6]]
        assert sorted(zip(*search.result().to_pydict().values())) == sorted(want)


def test_top_k_packs_each_vector_once(spark, monkeypatch):
    table = spark.range(100).selectExpr("id", "array(id % 7, id % 11, 1L) AS vector")
    queries = table.filter("id % 5 = 0")
    want = sorted(map(tuple, top_k.nearest(table, queries, 6).collect()))
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 6)
    monkeypatch.setattr(top_k, "VECTORS_PER_BUCKET", 9)
    found = top_k.nearest(table, queries, 6)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    packed = [k for k, line in enumerate(plan) if "MapInArrow packed" in line]
    # What lies below an exchange runs once, not for every partition of the other side.
    assert len(packed) == 2 and all("Exchange" in plan[k - 2] + plan[k - 1] for k in packed)
    assert sorted(map(tuple, found.collect())) == want and len(want) == 20 * 6
