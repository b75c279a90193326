"""Document operators against brute force, on small tables with odd rows. All texts and credentials here are made up."""

from __future__ import annotations

import collections
import hashlib
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripweave.llm import bpe, language_id, quality_rules, secret_scan, simhash, source_mix

VOCABULARY = bpe.Vocabulary(Path(bpe.default_vocabulary()).read_bytes())
REFERENCE = Tokenizer.from_file(bpe.default_vocabulary())
WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, _words string"
PROSE = "the cat and the dog went to a small house by the river and they saw that it was good for all of them "
ROWS = [
    (1, PROSE * 3, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, "word", "de", "b"), (5, "   \n\t ", None, "b"),
    (6, " ".join(f"the word{i} of" for i in range(90)), "en", "a"), (6, " ".join(f"the word{i} of" for i in range(90)), "en", "a"),
    (7, "### $$$ " * 40 + PROSE, "en", None), (None, "x y z " * 30, "fr", "é"), (8, "same line\n" * 60, "en", "b"),
    (9, "password = 'hunter2abc' and AKIA" + "Z" * 17 + " é " + "0a" * 20, "en", "a"),
    (10, "  a  b\n\n\nc 'tis they'll <|endoftext|> 日本語    x  y!!'s 123 " * 5, None, "c"),
    (11, "long" * 30_000, "en", "c"), (12, " ".join(f"w{i % 977} the" for i in range(30_000)), "en", "d"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns clash with names that the operators use.
    return spark.createDataFrame([(*r, len(r[1] or ""), "mine", "mine") for r in ROWS], COLUMNS)


def words(text):
    return WORD.findall(text or "")


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_measures_match_brute_force(docs):
    got = quality_rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    want = []
    for doc_id, text, *_ in ROWS:
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = collections.Counter(zip(own, own[1:], own[2:]))
        again = {k + j for k, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for j in range(3)}
        want.append((doc_id, len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again),
                     len(own) < 50 or 100 * len(again) > 50 * len(own)))
    assert ordered(got) == ordered(want)


def test_good_documents_keep_their_columns(docs):
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [6, 6]


def test_texts_of_unlisted_languages_are_kept(spark):
    # Made-up texts; the last has none of the function words of its own language.
    russian = " ".join(f"это{k} слово{k} и ещё{k} одно" for k in range(30))
    rows = [(1, russian, "ru"), (2, russian, None), (3, " ".join(f"word{k} other{k}" for k in range(90)), "en")]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_tokens_equal_the_tokenizers_library(spark, docs):
    coder = bpe.Bpe(spark)
    both = docs.select("text", coder.encode(docs["text"]).alias("ids")).select("text", "ids", coder.decode(F.col("ids")).alias("back"))
    for text, ids, back in both.collect():
        assert ids == REFERENCE.encode(text or "", add_special_tokens=False).ids
        assert back == REFERENCE.decode(ids, skip_special_tokens=False) == (text or "")


# Made-up texts of unusual white space: one token holds a no-break space followed by a blank, so that pair is no cut.
@given(st.lists(st.sampled_from(["a", "the", "1", "!", "'s", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\xa0 ", "\u2003", "\x85", "é", "日", "<|endoftext|>"])).map("".join))
def test_cuts_leave_the_ids_unchanged(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "FRAGMENT_BYTES", 1)
        ids = np.frombuffer(VOCABULARY.encode(text.encode()), "u4").tolist()
    assert ids == REFERENCE.encode(text, add_special_tokens=False).ids


def test_texts_are_cut_anywhere_without_changing_ids(monkeypatch):
    random = np.random.default_rng(8)
    letters = [*"etaoin'srl',.!#=1234", "é", "ß", "я", "ж", "日", "本", "語", "ก", "ั", "😀", "\u0301", "\u3000", "\xa0", "\u2009", "'re", "'s", " "]
    texts = ["".join(random.choice(letters, random.integers(2, 400))) for _ in range(3000)]
    for stretch in (1, 16, 100):
        monkeypatch.setattr(bpe, "FRAGMENT_BYTES", stretch)
        for text in texts:
            assert np.frombuffer(VOCABULARY.encode(text.encode()), "u4").tolist() == REFERENCE.encode(text, add_special_tokens=False).ids
    assert max(np.diff([0, *bpe.certain_cuts("日本語ก".encode() * 5000, VOCABULARY.joined)])) < 200


def plain_fingerprint(text):
    own = (text or "").encode().lower().split()
    runs = list(zip(own, own[1:], own[2:])) or ([own] if own else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force():
    assert all(simhash.fingerprint((t or "").encode()) == plain_fingerprint(t) for _, t, *_ in ROWS)


def test_groups_connect_all_close_fingerprints(spark):
    random = np.random.default_rng(5)
    prints = random.integers(0, 1 << 63, 40).astype(np.uint64)
    for _ in range(6):  # chains and clusters of close fingerprints, one large enough to be looked up instead of compared
        flips = np.uint64(1) << random.integers(0, 16, len(prints)).astype(np.uint64)
        prints = np.unique(np.concatenate([prints, prints[:200] ^ flips[:200]]))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    root = {int(p): int(p) for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    links = [(np.uint64(r.a % (1 << 64)), np.uint64(r.b % (1 << 64))) for r in simhash.near_links(table).collect()]
    for a, b in links:
        root[top(int(a))] = top(int(b))
    found = {int(p): top(int(p)) for p in prints}
    root = {int(p): int(p) for p in prints}
    for k, j in zip(*np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))):
        root[top(int(prints[k]))] = top(int(prints[j]))
    groups = collections.defaultdict(set)
    for p in found:
        groups[top(p)].add(found[p])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(found.values()))


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(6) == 1  # an exact repetition
    assert len({2, 3, 5} & set(ids)) == 1  # texts without words share fingerprint zero


def test_secrets_match_regular_expressions(docs):
    rules = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6, 2),
             ("access", re.compile("AKIA[A-Z0-9]+"), 20, 0), ("hex", re.compile("[0-9a-f]+"), 24, 0)]
    texts = [t or "" for _, t, *_ in ROWS] + [
        "token=token:abcdef", "TOKEN:= x secret==abcdefg", "a" * 5000 + "password:" + "b" * 9000, "passwd = \"é", "AKIAAKIA" + "0" * 12,
        "é" * 3000 + "api_key='0123456789abcdef01234567'"]
    for text, spans in zip(texts, secret_scan.scanner(secret_scan.RULES).scan([t.encode() for t in texts])):
        want = sorted((m.start(), k, m.end()) for k, (_, pattern, least, group) in enumerate(rules) for m in pattern.finditer(text)
                      if len(m[group]) >= least)
        assert [s for s in spans if s[0] in ("assign", "access", "hex")] == [(rules[k][0], a, b) for a, k, b in want]


def test_secrets_are_masked_and_other_texts_untouched(docs):
    rows = {r.doc_id: r for r in secret_scan.mask_secrets(docs).collect()}
    assert rows[9].text == "[secret]' and [secret] é [secret]" and rows[9].n_chars == len(rows[9].text)
    assert rows[1].text == ROWS[0][1] and rows[2].text is None


def test_sources_get_their_budgets(docs):
    rows = source_mix.mix(docs, source_mix.word_count()).select("source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == len(ROWS) and ordered(rows) == ordered(
        source_mix.mix(docs.repartition(5), source_mix.word_count()).select("source", "size", "source_size", "target", "taken").collect())
    taken = collections.Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 0.5 and r.target <= 2 * r.source_size


def test_excess_is_shared_again_by_weight(spark):
    sizes = spark.createDataFrame([("0a", 100), ("0b", 1000), ("0c", 10), ("1", 0)], "source_key string, source_size bigint")
    # 1,665 words: c is full at 20 and the null source at 0, then a at 200, which leaves 1,445 for b.
    assert {r.source_key: round(r.target, 6) for r in source_mix.source_targets(sizes).collect()} == {"0a": 200, "0b": 1445, "0c": 20, "1": 0}


def test_languages_are_told_apart(spark, sf001):
    docs = language_id.document_languages(spark, sf001)
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [(r.lang_pred, truth[r.doc_id]) for r in docs.filter("held_out").collect() if truth[r.doc_id]]
    assert len(held) > 100 and sum(a == b for a, b in held) / len(held) > 0.97


def test_texts_without_letters_have_no_language(docs):
    profiles = language_id.learn_profiles(docs)
    table = language_id.Profiles(profiles)
    assert [table.identify(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3
    assert table.identify(PROSE)[0] == "en" and language_id.Profiles({}).identify(PROSE) == ("und", 0.0)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (quality_rules.judge(none), simhash.group_documents(none), secret_scan.mask_secrets(none), source_mix.mixed_documents(none),
                   bpe.encode_documents(none)):
        assert result.count() == 0
    assert language_id.learn_profiles(none) == {}


def test_mixed_documents_are_whole(docs):
    rows = source_mix.mixed_documents(docs)
    assert rows.columns == docs.columns
    assert {r.text for r in rows.collect()} <= {t for _, t, *_ in ROWS}


def test_digests_of_tokens(spark, sf0001):
    row = bpe.document_tokens(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
