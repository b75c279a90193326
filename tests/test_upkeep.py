"""Warehouse upkeep: repeated refreshes, compaction, reloads and undone loads; fleet figures on hand-made trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripweave.operators.cleaning import clean_trips
from tripweave.operators.relational import sort_columns
from tripweave.plans import fleet, replay, star
from tripweave.plans.trips import raw_trips
from tripweave.services import GREEN
from tripweave.session import folder_names, join


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def in_increments(spark, folder, warehouse, parts=4):
    cleaned = clean_trips(raw_trips(spark, folder, GREEN), GREEN)
    warehouse.declare(GREEN)
    for k in range(parts):
        warehouse.append_facts(cleaned.filter(f"pmod(xxhash64(*), {parts}) = {k}"), "green", f"part-{k}")
    return rows(cleaned)


def test_star_schema_is_built_once_and_refers_to_one_member_each(spark, odd, scratch):
    first = rows(star.build_star_schema(spark, odd, scratch))
    schema = star.StarSchema(spark, scratch)
    files = {t: folder_names(spark, join(scratch, t)) for t in star.DIMENSIONS}
    assert rows(star.build_star_schema(spark, odd, scratch)) == first
    assert {t: folder_names(spark, join(scratch, t)) for t in star.DIMENSIONS} == files
    facts = schema.facts()
    n = facts.count()
    for column, table in star.REFERENCES.values():
        dimension = schema.dimension(table)
        key = dimension.columns[0]
        assert dimension.count() == dimension.select(key).distinct().count() == dimension.select("member").distinct().count()
        assert facts.join(dimension.select(dimension[key].alias("_key")), facts[column].eqNullSafe(F.col("_key"))).count() == n


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2023, 1, day, hour, minute, second)


def test_latest_supply_over_gaps_of_several_days(spark):
    """Equal times count, other zones do not, and a supply counts however many days ago it was."""
    events = [(1, at(1, 5), False), (1, at(1, 5), True), (1, at(1, 4), True), (1, at(4, 0), True), (1, at(4, 9), False), (1, at(9, 1), True),
              (2, at(3, 1), True), (2, at(3, 2), False), (2, at(3, 2), False), (2, at(3, 3), True), (2, None, False)]
    table = spark.createDataFrame(events, "zone int, at timestamp_ntz, is_request boolean")
    want = [(z, t, max((s for y, s, asked in events if not asked and y == z and s is not None and s <= t), default=None)) for z, t, asked in events if asked]
    assert rows(fleet.latest_before(table, ["zone"])) == sorted(want, key=repr)


def test_trips_over_midnight_and_over_several_days(spark):
    trips = [(at(1, 23, 50), at(2, 0, 10)), (at(1, 10), at(4, 10)), (at(2, 0, 5), at(2, 0, 10)), (at(2, 0, 10), at(2, 1)), (at(2, 0, 10), at(2, 3)),
             (at(4, 9, 59, 59), at(4, 10)), (at(4, 10), at(4, 11)), (at(6), at(6, 1))]
    table = spark.createDataFrame([("y", *t) for t in trips], "flag string, pickup timestamp_ntz, dropoff timestamp_ntz")
    want = [("y", p, sum(q == p for q, _ in trips), sum(a <= p < b for a, b in trips)) for p in sorted({p for p, _ in trips})]
    assert rows(fleet.under_way(table)) == sorted(want, key=repr)


def most_pairs(times, seconds):
    """The most pairs of times at most ``seconds`` apart, by trying every partner of the first."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    shared = [1 + most_pairs(rest[:k] + rest[k + 1:], seconds) for k, t in enumerate(rest) if abs((t - first).total_seconds()) <= seconds]
    return max([most_pairs(rest, seconds), *shared])


def test_runs_give_the_most_pairs(spark):
    """Runs over midnight, over an empty day, with equal times and with gaps of exactly the limit."""
    found = {1: [at(1, 23, 50), at(1, 23, 55), at(1, 23, 59), at(2, 0, 4), at(2, 0, 9, 1), at(2, 0, 9, 1), at(2, 0, 14)],
             2: [at(1, 12), at(3, 12), at(3, 12, 5), at(3, 12, 10), at(3, 12, 15, 1)],
             3: [at(5, 23, 58), at(6, 0, 1)], 4: [at(7)] * 5}
    moments = spark.createDataFrame([(z, t, times.count(t)) for z, times in found.items() for t in sorted(set(times))], "zone int, at timestamp_ntz, trips long")
    pairs = dict.fromkeys(found, 0)
    for r in fleet.runs(moments, ["zone"], 300).collect():
        pairs[r.zone] += r.trips // 2
    assert pairs == {z: most_pairs(times, 300) for z, times in found.items()}


def test_runs_go_on_over_whole_days(spark):
    times = [at(1) + dt.timedelta(minutes=200 * k) for k in range(25)]
    moments = spark.createDataFrame([(1, t, 1) for t in times], "zone int, at timestamp_ntz, trips long")
    assert [r.trips for r in fleet.runs(moments, ["zone"], 200 * 60).collect()] == [25]
    assert [r.trips for r in fleet.runs(moments, ["zone"], 200 * 60 - 1).collect()] == [1] * 25


def test_runs_keep_missing_keys_and_times(spark):
    """Trips without a zone are a zone of their own, and those without a time one run of their zone."""
    times = [(None, at(1, 23, 58), 1), (None, at(2, 0, 3), 2), (None, at(2, 0, 9), 4), (1, None, 1), (1, None, 2), (1, at(1), 5), (1, at(1), 1)]
    for gap, want in ((300, [(None, 3), (None, 4), (1, 3), (1, 6)]), (86400 * 3, [(None, 7), (1, 3), (1, 6)])):
        found = fleet.runs(spark.createDataFrame(times, "zone int, at timestamp_ntz, trips long"), ["zone"], gap)
        assert rows(found.select("zone", "trips")) == sorted(want, key=repr)


def test_pooled_trips_are_shuffled_once(spark, sf0001):
    pooled = fleet.poolable_trips(spark, sf0001)
    pooled.collect()
    plan = pooled._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    by_day = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "day#" in line]
    assert sum("ReusedExchange" not in line for line in by_day) == 1


def test_stored_history_is_read_in_slices(spark, sf0001, scratch):
    raw = raw_trips(spark, sf0001, GREEN)
    history = replay.History(spark, scratch, GREEN, chunk_rows=60)
    history.store(raw.repartition(5))
    history.store(raw.limit(0))  # stored once
    n = raw.count()
    slices = [list(map(tuple, history.slice(k, 50).collect())) for k in range(0, n, 50)]
    order = replay.replay_order(GREEN)
    assert repr(sum(slices, [])) == repr(list(map(tuple, raw.orderBy(*sort_columns(order)).collect())))
    assert history.slice(n, 10).count() == 0


def test_shuffles_grow_with_the_trips(spark):
    assert fleet.tasks_for(spark, 1_000) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert fleet.tasks_for(spark, 200_000_000) == 200_000_000 // fleet.MOST_ROWS_A_TASK
    moments = spark.range(100).selectExpr("id % 7 AS zone", "TIMESTAMP_NTZ'2023-01-01 00:00:00' + make_dt_interval(id) AS at", "1L AS trips")
    assert fleet.runs(moments, ["zone"], 300, 23).count() == fleet.runs(moments, ["zone"], 300).count() == 100
