"""Secret scans: all rules in one pass over the bytes of a text.

The rules' expressions, read backwards, are compiled into a single minimal
automaton. Running it from the end of a text to its start marks every position
where a match of some rule begins. From there, in reading order, each rule's
own small automaton finds the longest match; matches of one rule do not
overlap, and those whose value is too short are dropped afterwards.

The pass itself is vectorised: the texts of a batch are laid end to end, cut
into lanes of equal length, and all lanes advance together by array lookups.
A lane's entry state is estimated from the bytes after it; lanes whose
estimate proves wrong are run again, so the result is that of one long pass.

Null texts count as empty and have no spans. Positions are code points, the
end exclusive.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.automaton import Automaton, Expression
from tripweave.llm.text import documents


class Rule(NamedTuple):
    """A secret is ``head`` followed by ``value``; it counts if the value has ``shortest`` characters or more."""

    kind: str
    head: str
    value: str
    shortest: int = 1
    ignore_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}"),
)
VENDOR_RULES = (
    Rule("github", "gh[opsur]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", r"[A-Za-z0-9+/=\x0A\x0D]+"),
)
RULES = (*BASE_RULES, *VENDOR_RULES)

BETWEEN = b"\xff"  # in no UTF-8 text and in no rule: ends every match
LANE = 2048
LEAD = 64
BATCH_BYTES = 8 << 20

Span = tuple[str, int, int]


class Scanner:
    """The compiled form of a rule table."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        whole = [Expression(r.head + r.value, r.ignore_case) for r in rules]
        self.ends = [Automaton([e]) for e in whole]
        self.heads = [Automaton([Expression(r.head, r.ignore_case)]) for r in rules]
        scan = Automaton([Expression(r.head + r.value, r.ignore_case) for r in rules], backwards=True, anywhere=True)
        width = scan.steps.shape[1]
        self.byte_class, self.found = scan.byte_class, scan.found
        self.width, self.start, self.first = width, scan.start * width, scan.first_found * width
        self.table = (scan.steps * width).astype(np.int32).ravel()  # states are kept as row offsets

    def run(self, rows: np.ndarray, state: np.ndarray, note) -> np.ndarray:
        """Advance all lanes from the last row to the first; ``note(row, lanes, states)`` gets what is found."""
        at = np.empty(len(state), np.int32)
        for k in range(len(rows) - 1, -1, -1):
            np.add(state, rows[k], out=at)
            state = self.table[at]
            if note and (lanes := np.flatnonzero(state >= self.first)).size:
                note(k, lanes, state[lanes])
        return state

    def starts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``data`` where matches begin, ascending, and the bit set of their rules."""
        lanes = max(1, -(-len(data) // LANE))
        grid = np.full(lanes * LANE, self.byte_class[BETWEEN[0]], np.uint8)
        grid[:len(data)] = self.byte_class[data]
        rows = np.ascontiguousarray(grid.reshape(lanes, LANE).T)
        entry = np.full(lanes, self.start, np.int32)
        entry[:-1] = self.run(rows[:LEAD, 1:], entry[:-1], None)
        left, todo, found = np.empty(lanes, np.int32), np.arange(lanes), {}
        while todo.size:
            places, states = [np.empty(0, np.int64)], [np.empty(0, np.int32)]

            def note(k, at, state, todo=todo, places=places, states=states):
                places.append(todo[at] * LANE + k)
                states.append(state)

            left[todo] = self.run(rows if todo.size == lanes else np.ascontiguousarray(rows[:, todo]), entry[todo], note)
            place, state = np.concatenate(places), np.concatenate(states)
            if todo.size == lanes:
                found = place, state
            else:  # these lanes ran before, from a wrong state
                keep = ~np.isin(found[0] // LANE, todo)
                found = np.concatenate([found[0][keep], place]), np.concatenate([found[1][keep], state])
            todo = np.flatnonzero(entry[:-1] != left[1:])
            entry[todo] = left[todo + 1]
        order = np.argsort(found[0])
        return found[0][order], self.found[found[1][order] // self.width]

    def spans(self, text: bytes, starts: np.ndarray, rules: np.ndarray) -> list[Span]:
        """Matches in one text, from the positions where they may begin."""
        found = []
        for k, rule in enumerate(self.rules):
            own = starts[(rules >> k) & 1 == 1].tolist()
            i = 0
            while i < len(own):
                end = self.ends[k].longest(text, own[i])
                if end - self.heads[k].longest(text, own[i]) >= rule.shortest:
                    found.append((own[i], k, end))
                i = bisect_left(own, end, i + 1)
        if not found:
            return []
        # Bytes to code points: continuation bytes do not count.
        edges = sorted({x for start, _, end in found for x in (start, end)})
        first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        counts = np.cumsum([np.count_nonzero(first[a:b]) for a, b in zip([0, *edges], edges)]).tolist()
        point = dict(zip(edges, counts))
        return [(self.rules[k].kind, point[start], point[end]) for start, k, end in sorted(found)]

    def scan(self, texts: Sequence[bytes]) -> Iterator[list[Span]]:
        """The spans of each text, by start, then in rule order."""
        k = 0
        while k < len(texts):
            size, last = 0, k
            while last < len(texts) and (last == k or size + len(texts[last]) < BATCH_BYTES):
                size += len(texts[last]) + 1
                last += 1
            edges = np.cumsum([0, *(len(t) + 1 for t in texts[k:last])])
            starts, rules = self.starts(np.frombuffer(BETWEEN.join(texts[k:last]), np.uint8))
            cuts = np.searchsorted(starts, edges)
            for j, text in enumerate(texts[k:last]):
                a, b = cuts[j], cuts[j + 1]
                yield self.spans(text, starts[a:b] - edges[j], rules[a:b]) if a < b else []
            k = last


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Compiled once in each Python worker."""
    return Scanner(rules)


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets in a text column: an array of (kind, start, end)."""
    rules = tuple(rules)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                         for spans in scanner(rules).scan(texts.to_pylist())], kind)

    return find(F.coalesce(text.cast("binary"), F.lit(b"")))


def masked(text: Column, rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask`` (overlapping ones by a single mask; null stays null)."""
    rules = tuple(rules)

    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        return pa.array([t if t is None or not spans else hidden(t.decode("utf-8", "replace"), spans, mask)
                         for t, spans in zip(rows, scanner(rules).scan([t or b"" for t in rows]))], pa.string())

    return hide(text.cast("binary"))


def hidden(text: str, spans: list[Span], mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars`` counted anew where the text changed."""
    own = docs.select(F.struct("*").alias("doc"), masked(F.col("text")).alias("text"))
    count = F.when(F.col("text").eqNullSafe(F.col("doc.text")), F.col("doc.n_chars")).otherwise(F.length("text"))
    changed = {"text": F.col("text"), "n_chars": count.cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return own.select(*(changed.get(c, F.col(f"doc.`{c}`")) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document; one row each with its spans, and counts and a digest of the base rules' spans."""
    found = documents(spark, data_dir).select("doc_id", secret_spans(F.col("text")).alias("found"))
    line = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    base = ", ".join(f"'{r.kind}'" for r in BASE_RULES)
    return found.selectExpr(
        "doc_id", *(f"CAST(size(filter(found, x -> x.kind = '{r.kind}')) AS BIGINT) AS n_{r.kind}" for r in BASE_RULES),
        f"sha2({line.format(f'filter(found, x -> x.kind IN ({base}))')}, 256) AS base_sha256", f"{line.format('found')} AS spans")
