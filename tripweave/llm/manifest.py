"""Merkle manifest of a document table: one digest for all of it, and a proof for every row.

Every row is a leaf. The leaves of a source, in order of document id, are
hashed together in runs of ``FAN_OUT`` until one digest is left, the source's
subroot; the subroots, in order of source, likewise give the root. A row can
then be checked against the root alone, with the digests beside its way up.

Levels are built by self-joins: the first node of every run computes the places
of its siblings, an equijoin fetches their digests, and the row so completed is
the run's parent. A source of any size is spread by place, so no task
holds a whole source, and each level is a ``FAN_OUT``-th of the one below.
Proofs are passed down the same way, from each run to its members.

Null ids come first and null sources before all others. Rows with equal source
and id are ordered by digest; exactly repeated rows are leaves of their own. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.session import shared_root

FAN_OUT = 16
DIGEST = 64  # hexadecimal digits
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(columns: Sequence[str] = FIELDS) -> str:
    """SQL for a row's digest: each value as its length in bytes, a colon and the value; null is ``-``."""
    parts = [f"coalesce(concat(octet_length(CAST({c} AS STRING)), ':', CAST({c} AS STRING)), '-')" for c in columns]
    return f"sha2(concat({', '.join(parts)}), 256)"


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's position in its tree (from 0), and ``size``, the tree's number of rows.

    Rows are dealt to tasks by ranges of the order. Each task numbers its own; running totals over the tasks, a few
    rows for each tree, tell where it starts.
    """
    keys = ", ".join(order)
    dealt = rows.repartitionByRange(tree, *order).selectExpr("*", "spark_partition_id() AS _part").checkpoint()
    parts = dealt.groupBy(tree, "_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = parts.selectExpr(f"{tree} AS _tree", "_part AS _own", f"sum(_n) OVER (PARTITION BY {tree} ORDER BY _part) - _n AS _start",
                              f"sum(_n) OVER (PARTITION BY {tree}) AS size")
    local = dealt.selectExpr("*", f"row_number() OVER (PARTITION BY {tree}, _part ORDER BY {keys}) - 1 AS _place")
    joined = local.join(starts, (F.col(tree).eqNullSafe(F.col("_tree"))) & (F.col("_part") == F.col("_own")))
    return joined.selectExpr("* EXCEPT (_part, _place, _tree, _own, _start)", "_start + _place AS place")


def runs_of(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes`` (``tree``, ``place``, ``size``, ``digest``): the same columns, and ``members``, the digests of the run."""
    last = f"least(place + {FAN_OUT - 1}, size - 1)"
    asked = nodes.filter(f"size > 1 AND place % {FAN_OUT} = 0").selectExpr("tree", f"place DIV {FAN_OUT} AS run", "size", f"explode(sequence(place, {last})) AS place")
    joined = asked.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    runs = joined.groupBy("tree", "run", "size").agg(F.expr("array_join(array_sort(collect_list(struct(place, digest))).digest, '')").alias("members"))
    return runs.selectExpr("tree", "run AS place", f"(size + {FAN_OUT - 1}) DIV {FAN_OUT} AS size", "sha2(members, 256) AS digest", "members")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``top``, the digest of a leaf's tree, and ``proof`` to ``leaves`` (``tree``, ``place``, ``size``, ``digest`` and others).

    ``proof`` lists what stands ``before`` and ``after`` the node on each level, from the leaf up.
    """
    levels, nodes = [], leaves.select("tree", "place", "size", "digest")
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = runs_of(nodes).checkpoint()
        levels.append(nodes)
        most = -(-most // FAN_OUT)

    # From the top down: a run hands its own proof to its members.
    none = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"
    above = None
    for level in [*reversed(levels), leaves]:
        if above is None:
            level = level.selectExpr("*", "digest AS top", f"{none} AS proof")
        else:
            own = f"CAST(place % {FAN_OUT} AS INT) * {DIGEST}"
            step = f"struct(substring(members_above, 1, {own}) AS before, substring(members_above, {own} + {DIGEST + 1}) AS after)"
            up = above.selectExpr("tree", "place AS run", "members AS members_above", "top AS top_above", "proof AS proof_above")
            joined = level.withColumn("run", F.expr(f"place DIV {FAN_OUT}")).join(up, ["tree", "run"], "left")
            level = joined.selectExpr("* EXCEPT (run, members_above, top_above, proof_above)", "coalesce(top_above, digest) AS top",
                                      f"IF(members_above IS NULL, {none}, concat(array({step}), proof_above)) AS proof")
        above = level
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """Proofs for all rows of ``leaves``: ``doc_id``, ``source``, ``leaf`` and any others, which are passed on.

    Adds ``subroot``, ``root`` and ``proof``. Columns of these names are replaced, as are those that numbering uses.
    """
    spark = leaves.sparkSession
    shared_root(spark)
    used = ("doc_id", "source", "leaf")
    others = [f"`{c}`" for c in leaves.columns if c.lower() not in (*used, "subroot", "root", "proof")]
    # A source's name becomes a key that is never null and sorts like the source itself, null first.
    rows = leaves.selectExpr("IF(source IS NULL, '0', concat('1', CAST(source AS STRING))) AS tree", "doc_id", "leaf AS digest", "source",
                             f"struct({', '.join(others) or 'NULL AS none'}) AS others")
    sources = with_proofs(numbered(rows, "tree", ["doc_id", "digest"]))
    tops = sources.filter("place = 0").selectExpr("'' AS tree", "tree AS name", "top AS digest")
    roots = with_proofs(numbered(tops, "tree", ["name"])).selectExpr("name AS tree", "top AS root", "proof AS source_proof")
    return sources.join(roots, "tree").selectExpr("doc_id", "source", "digest AS leaf", *(["others.*"] if others else []), "top AS subroot", "root",
                                                  "concat(proof, source_proof) AS proof")


def folded(leaf_digest: str, proof: str = "proof") -> str:
    """SQL for the root that a leaf digest leads to along a proof; it equals the true root only for the true leaf."""
    return f"aggregate({proof}, {leaf_digest}, (digest, step) -> sha2(concat(step.before, digest, step.after), 256))"


def proof_digest(proof: str = "proof") -> str:
    """SQL for one digest of all siblings in a proof, level by level from the leaf up."""
    return f"sha2(array_join(transform({proof}, step -> concat(step.before, step.after)), ''), 256)"
