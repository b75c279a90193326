"""Trigram profiles against a plain count, for short texts and texts longer than one step."""

from __future__ import annotations

from collections import Counter

import pytest

from tripweave.llm import language_id


def plain_ranks(text, length):
    """The most frequent trigrams inside words, counted one by one."""
    low = f" {text} ".lower()
    clean = [c if c.isalpha() else "\0" for c in low]
    counts = Counter("".join(clean[i - 1:i + 2]) for i in range(1, len(clean) - 1) if clean[i] != "\0")
    return [gram for gram, _ in sorted(counts.items(), key=lambda g: (-g[1], g[0]))][:length]


def spelled(gram):
    return "".join(chr(gram >> shift & 0x1FFFFF) for shift in (42, 21, 0))


@pytest.mark.parametrize("text", ["", "a", "42 !", "Ab ab, AB.", "ΟΔΟΣ Σ İstanbul 语言 𐐀𐐨", "the cat sat on the mat with that hat " * 3])
@pytest.mark.parametrize("step", [1, 2, 7, 1 << 20])
def test_ranks_equal_a_plain_count(text, step, monkeypatch):
    monkeypatch.setattr(language_id, "STEP", step)
    assert [spelled(int(g)) for g in language_id.ranked(text, 50)] == plain_ranks(text, 50)


def distance(ranks, profile, length):
    return sum(abs(k - profile.index(g)) if g in profile else length for k, g in enumerate(ranks))


def test_nearest_language_equals_brute_force(spark):
    """Every language's distance is added up trigram by trigram; ties go to the first name."""
    texts = {"en": "the old house by the river was sold to the other brother", "de": "das alte haus an dem fluss wurde an den anderen bruder verkauft",
             "nl": "het oude huis aan de rivier werd aan de andere broer verkocht", "xx": "the old house by the river was sold to the other brother"}
    rows = [(lang, text) for lang, text in texts.items()] + [("en", None), (None, "nobody knows this one")]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "lang string, text string"), 60)
    table = language_id.Profiles(profiles, 60)
    plain = {lang: plain_ranks(text, 60) for lang, text in texts.items()}
    assert {lang: [spelled(int(g)) for g in grams] for lang, grams in profiles.items()} == plain
    for text in ["the river", "der fluss", "de rivier", "zzz", "andere", "Haus house huis " * 50]:
        own = plain_ranks(text, 60)
        far = {lang: distance(own, ranks, 60) for lang, ranks in plain.items()}
        best = min(sorted(far), key=far.get)
        assert table.identify(text) == (best, pytest.approx(1 - far[best] / (60 * len(own))))
    assert table.identify(None) == table.identify("12 !") == ("und", 0.0)
