"""URL filters: owner's rules first, then a classifier on character n-grams.

Rules name a host and the start of a path (``example.com/en/``); a rule fits
the host and all its subdomains, and the longest fitting rule decides. URLs
that no rule covers are judged by a logistic regression on hashed character
n-grams of host and path, trained from a small labelled URL table.

Everything is built-in DataFrame operations and Spark ML, inside the scan.
Null URLs and those without ``://`` have an empty host and path; no rule fits
them, and the classifier judges them like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from tripweave.llm.text import quoted
from tripweave.session import run_folder, shared_root


class Rule(NamedTuple):
    verdict: str  # allow or block
    prefix: str   # host and path start


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)
GRAM_SIZES = (3, 4)
FEATURES = 1 << 14
# The classifier learns from at most this many labelled URLs, chosen by hash.
TRAINING_URLS = 10_000

# Columns that judging adds, finally or on the way.
ADDED = ("host", "path", "rule", "ruled", "verdict", "grams", "features", "rawprediction", "probability", "prediction")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_urls(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    own = [f"`{c}`" for c in urls.columns if c.lower() not in ("host", "path")]
    rest = f"IF(coalesce(instr(`{url}`, '://'), 0) = 0, '', substring(`{url}`, instr(`{url}`, '://') + 3))"
    return urls.selectExpr(*own, f"translate(regexp_extract({rest}, '^[^/?#]*', 0), '{_UPPER}', '{_LOWER}') AS host",
                           f"regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1) AS path")


def rule_choice(rules: Sequence[Rule], result: str) -> str:
    """SQL that gives the ``result`` field of the longest fitting rule, or null."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r.prefix), r.prefix)):
        host, slash, path = rule.prefix.partition("/")
        fits = f"(host = {quoted(host)} OR endswith(host, {quoted('.' + host)})) AND startswith(path, {quoted(slash + path)})"
        cases.append(f"WHEN {fits} THEN {quoted(getattr(rule, result))}")
    return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS STRING)"


def with_features(urls: DataFrame, sizes: Sequence[int] = GRAM_SIZES) -> DataFrame:
    """Add ``features``: hashed character n-grams of ``host`` and ``path``, told apart by a leading letter."""
    grams = []
    for part in ("host", "path"):
        letters = f"split(concat('^', {part}, '$'), '')"
        for n in sizes:
            inner = ", ".join(f"get(s, i + {k})" for k in range(1, n))
            grams.append(f"transform(array({letters}), s -> transform(slice(s, 1, greatest(size(s) - {n - 1}, 0)), "
                         f"(c, i) -> concat('{part[0]}', c, {inner})))[0]")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.selectExpr("*", f"concat({', '.join(grams)}) AS grams")).drop("grams")


def train(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit the classifier on ``host``, ``path`` and ``verdict``; None if there is nothing to tell apart.

    Of larger tables, ``TRAINING_URLS`` rows are used, those whose URL hashes lowest.
    """
    shared_root(labelled.sparkSession)
    small = labelled.selectExpr("host", "path", "CAST(verdict = 'block' AS DOUBLE) AS label", "xxhash64(host, path) AS place")
    small = small.orderBy("place", "host", "path", "label").limit(TRAINING_URLS).select("host", "path", "label")
    small = with_features(small.checkpoint())
    if small.select("label").distinct().count() < 2:
        return None
    # A newly fitted model holds on to the session and cannot always be sent to tasks; one that was stored and read again can.
    place = run_folder(labelled.sparkSession, "url-filter")
    LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50).fit(small).save(place)
    return LogisticRegressionModel.load(place)


def judge(urls: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that decided (or null) and the ``verdict``.

    ``labelled`` holds ``host``, ``path`` and ``verdict`` of known URLs. If it
    knows only one verdict or none, URLs without a rule are allowed. Other
    columns of ``urls`` named like one in ``ADDED`` are left out.
    """
    urls = urls.select([c for c in urls.columns if c == url or c.lower() not in ADDED])
    parts = split_urls(urls, url).selectExpr("*", f"{rule_choice(rules, 'prefix')} AS rule", f"{rule_choice(rules, 'verdict')} AS ruled")
    model = train(labelled)
    if model is None:
        return parts.selectExpr("* EXCEPT (ruled)", "coalesce(ruled, 'allow') AS verdict")
    scored = model.transform(with_features(parts))
    return scored.selectExpr("* EXCEPT (ruled, features, rawPrediction, probability, prediction)",
                             "coalesce(ruled, IF(prediction = 1, 'block', 'allow')) AS verdict")
