"""Relational building blocks: size-checked lookups, ordered slices, shares and top-k.

Everything here is a composition of DataFrame operations; nothing collects
trips to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions import columns as C
from tripweave.session import shared_root

# A lookup broadcast to every task must stay far below executor memory.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the lookup's size.

    The check is one small count. Beyond ``max_rows`` the lookup is joined the
    ordinary way (shuffled), so an unexpectedly large table cannot exhaust
    executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def row_identity(columns: Sequence[str]) -> str:
    """128 bits that stand for a whole row, as expression text: equal for rows that are equal in every column.

    Null equals null and NaN equals NaN. Finding repeated rows by them shuffles
    16 bytes for each instead of all its columns.
    """
    # Hashes skip nulls, so each value comes with a note on whether it is there.
    values = ", ".join(f"{C.q(c)}, isnull({C.q(c)})" for c in columns)
    return f"struct(xxhash64({values}) AS high, xxhash64(1, {values}) AS low)"


def with_share(df: DataFrame, count: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Add ``count`` divided by its total within ``by``.

    Meant for already aggregated rows: the window then spans a few rows per
    group, never the underlying trips.
    """
    part = ", ".join(C.q(b) for b in by)
    over = f"OVER (PARTITION BY {part})" if by else "OVER ()"
    return df.selectExpr("*", f"CAST({C.q(count)} AS DOUBLE) / sum({C.q(count)}) {over} AS {C.q(name)}")


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str], k: int, rank: str = "rank",
                  salts: int = 1) -> DataFrame:
    """Rows ranked 1..k within each group of ``by`` under ``order`` (SQL order terms).

    ``row_number() <= k`` lets Spark place a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group instead of its
    whole share of a group. With many tasks and few groups even that is much
    for one final task; ``salts`` ranks each group in so many parts first.
    """
    part = ", ".join(C.q(b) for b in by)
    if salts > 1:
        own = ", ".join(C.q(c) for c in df.columns)
        df = df.selectExpr("*", f"row_number() OVER (PARTITION BY {part}, pmod(xxhash64({own}), {int(salts)}) ORDER BY {', '.join(order)}) AS _place")
        df = df.filter(f"_place <= {int(k)}").drop("_place")
    ranked = df.selectExpr("*", f"row_number() OVER (PARTITION BY {part} ORDER BY {', '.join(order)}) AS {C.q(rank)}")
    return ranked.filter(f"{C.q(rank)} <= {int(k)}")


def sort_columns(order: Sequence[str]) -> list:
    """Sort columns from terms like ``"fare DESC NULLS LAST"`` (direction and null placement optional)."""
    out = []
    for term in order:
        words = term.split()
        nulls = None
        if len(words) >= 2 and words[-2].upper() == "NULLS":
            nulls, words = words[-1].upper(), words[:-2]
        desc = False
        if words and words[-1].upper() in ("ASC", "DESC"):
            desc, words = words[-1].upper() == "DESC", words[:-1]
        c = F.expr(" ".join(words))
        if desc:
            c = c.desc_nulls_first() if nulls == "FIRST" else c.desc_nulls_last()
        else:
            c = c.asc_nulls_last() if nulls == "LAST" else c.asc_nulls_first()
        out.append(c)
    return out


def take_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (SQL order terms)."""
    return df.orderBy(*sort_columns(order)).limit(n)


def skip_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """All rows after the first ``n`` in ``order``."""
    return df.orderBy(*sort_columns(order)).offset(n)


def positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their ``position`` (from 1) in ``order`` (SQL order terms, a total order), sorted inside each partition.

    The sorted rows are dealt to tasks by range and written once; each task's
    row count, one number per task, tells where the next begins. No task ever
    holds more than its own range.
    """
    shared_root(df.sparkSession)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = df.orderBy(*sort_columns(order)).select("*", F.spark_partition_id().alias("_part"), local.alias("_place")).checkpoint()
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.selectExpr("_part", "sum(_rows) OVER (ORDER BY _part) - _rows AS _start")
    return dealt.join(F.broadcast(starts), "_part").withColumn("position", F.expr("_start + _place + 1")).drop("_part", "_place", "_start")


def slice_rows(df: DataFrame, order: Sequence[str], skip: int, take: int) -> DataFrame:
    """Rows at positions ``skip + 1`` .. ``skip + take`` in ``order`` (SQL order terms, a total order).

    For many slices of the same rows, store them with their positions instead.
    """
    if skip < 0 or take < 0:
        raise ValueError("skip and take must be >= 0")
    inside = positions(df, order).filter(f"position > {int(skip)} AND position <= {int(skip + take)}")
    return inside.orderBy("position").drop("position")
