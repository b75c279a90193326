"""Size-checked broadcast, take/skip slices and top-k per group on small frames built here."""

from __future__ import annotations

from tripweave.operators.relational import bounded_broadcast, skip_rows, take_rows, top_per_group, with_share


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(5)
    assert bounded_broadcast(small, max_rows=10) is not small
    assert bounded_broadcast(small, max_rows=4) is small


def test_take_and_skip_partition_the_ordered_rows(spark):
    df = spark.createDataFrame([(i % 3, float(i) if i != 4 else None) for i in range(10)], "g int, v double")
    order = ["v DESC NULLS LAST", "g ASC"]
    first = [tuple(r) for r in take_rows(df, order, 4).collect()]
    rest = [tuple(r) for r in skip_rows(df, order, 4).collect()]
    assert first == [(0, 9.0), (2, 8.0), (1, 7.0), (0, 6.0)]
    assert len(rest) == 6 and rest[-1] == (1, None)


def test_ranking_in_parts_first_changes_nothing(spark):
    df = spark.range(2000).selectExpr("id % 2 AS k", "id * 7919 % 501 AS n", "id")
    whole, parts = (top_per_group(df, ["k"], ["n DESC", "id ASC"], 30, salts=s) for s in (1, 8))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


def test_top_per_group_and_shares(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("a", 3, 7), ("b", 1, 1)], "k string, id int, n bigint")
    top = {(r.k, r.rank): r.id for r in top_per_group(df, ["k"], ["n DESC", "id ASC"], 2).collect()}
    assert top == {("a", 1): 2, ("a", 2): 3, ("b", 1): 1}
    shares = {(r.k, r.id): r.share for r in with_share(df, "n", ["k"]).collect()}
    assert abs(shares[("a", 1)] - 5 / 19) < 1e-12 and shares[("b", 1)] == 1.0
