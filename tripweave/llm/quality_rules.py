"""Document quality rules: a threshold table compiled into Spark projections.

Each rule names a measure and the range in which a document is kept. Measures
and rules are built-in Spark expressions over the document's own words and
lines, so the whole check runs inside the scan, without shuffles or user
functions, and each text is read whole.

Words are runs of characters other than ASCII white space. A null or empty
text has no words and fails the length rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripweave.llm.text import SPACE, documents, quoted


class Rule(NamedTuple):
    """Documents whose ``measure`` (a SQL expression over the measured columns) lies in [least, most] pass."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


SYMBOLS = "#*$%&|<>"
# Very frequent function words of the languages in STOP_LANGUAGES, in that order.
STOP_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = ("the of and to in is that with for on as it by at be this from or are an "
              "le la les de des du un une et en est que qui dans pour par sur au avec "
              "der die das und den von zu mit ist ein eine im dem nicht auf für sich als auch "
              "el los las y del se por con para su una no lo es").split()

BASE_RULES = (
    Rule("words", "n_words", least=50),
    Rule("repeated_words_percent", "100 * n_repeat_words / nullif(n_words, 0)", most=50),
)
STYLE_RULES = (
    Rule("mean_word_length", "word_chars / nullif(n_words, 0)", least=3, most=12),
    Rule("symbols_per_word", "n_symbols / nullif(n_words, 0)", most=0.25),
    # Texts of other or unknown languages are not judged by words that they cannot have.
    Rule("stop_words_per_word", f"IF(lang IN {STOP_LANGUAGES}, n_stop_words / nullif(n_words, 0), 1)", least=0.02),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Add the measures that rules refer to.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_stop_words`` and
    ``n_repeat_words`` (words inside a three-word window that occurs twice or
    more in the text). Columns of these names are replaced.
    """
    own = ", ".join(f"`{c}`" for c in docs.columns if c.lower() not in MEASURES)
    stops = ", ".join(map(quoted, stop_words))
    split = docs.selectExpr(f"struct({own}) AS _row", f"coalesce(CAST(`{text}` AS STRING), '') AS _text").selectExpr(
        "*", f"array_remove(split(_text, {quoted(f'[{SPACE}]+')}), '') AS _words",
        f"filter(split(_text, '\\n'), x -> x RLIKE {quoted(f'[^{SPACE}]')}) AS _lines")
    # Windows (three words and the first one's position) are sorted so that equal ones are neighbours.
    n = "greatest(size(_words) - 2, 0)"
    windows = split.selectExpr("*", f"""
        sort_array(arrays_zip(slice(_words, 1, {n}), slice(_words, 2, {n}), slice(_words, 3, {n}),
                              slice(sequence(0, size(_words)), 1, {n}))) AS _windows""")
    same = " AND ".join(f"x.`{k}` = get(_windows, i {{0}} 1).`{k}`" for k in (2, 1, 0))
    repeated = f"transform(filter(_windows, (x, i) -> ({same.format('-')}) OR ({same.format('+')})), x -> x.`3`)"
    without_symbols = "_text"
    for symbol in SYMBOLS:
        without_symbols = f"replace({without_symbols}, '{symbol}', '')"
    counts = {
        "n_words": "size(_words)",
        "word_chars": "length(array_join(_words, ''))",
        "n_symbols": f"length(_text) - length({without_symbols})",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_stop_words": f"size(filter(_words, w -> w IN ({stops})))",
        "n_repeat_words": "size(array_distinct(concat(_repeated, transform(_repeated, x -> x + 1), transform(_repeated, x -> x + 2))))",
    }
    # A generator keeps later filters from being pushed below it, which would measure every text again for the filter.
    row = ", ".join(f"CAST({count} AS BIGINT) AS {name}" for name, count in counts.items())
    return windows.selectExpr("*", f"{repeated} AS _repeated").selectExpr("_row", f"inline(array(struct({row})))").select("_row.*", *MEASURES)


def passes(rules: Sequence[Rule]) -> str:
    """One SQL condition that is true where every rule holds (a measure that is undefined fails)."""
    tests = [f"({r.measure}) {sign} {bound}" for r in rules for sign, bound in ((">=", r.least), ("<=", r.most)) if bound is not None]
    return "coalesce(" + " AND ".join(tests or ["true"]) + ", false)"


def judge(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, style: Sequence[Rule] = STYLE_RULES, text: str = "text") -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept`` (true where all rules hold).

    ``docs`` has a column ``lang``, which may be null.
    """
    return measure(docs, text).selectExpr("*", f"NOT {passes(base)} AS base_failed", f"{passes([*base, *style])} AS kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return judge(docs.selectExpr("struct(*) AS row", "text", "lang")).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document; one row each with its measures and verdict."""
    return judge(documents(spark, data_dir).select("doc_id", "text", "lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
