"""Approximate queries against exact answers computed directly."""

from __future__ import annotations

import math

from tests.compare import duckdb_rows
from tripweave.plans import sketches

KEPT = "COALESCE(CASE WHEN isnan(CAST(CAST({f} AS VARCHAR) AS DOUBLE)) THEN 0 ELSE {f} END, 0) >= 0"
TRIPS = f"""
    SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, PULocationID AS pu, DOLocationID AS dz, fare_amount AS fare
    FROM yellow_trips WHERE {KEPT.format(f='fare_amount')}
    UNION ALL SELECT 'g', lpep_pickup_datetime, PULocationID, DOLocationID, fare_amount
    FROM green_trips WHERE {KEPT.format(f='fare_amount')}
    UNION ALL SELECT 'other', pickup_datetime, PULocationID, DOLocationID, base_passenger_fare
    FROM hvfhs_trips WHERE {KEPT.format(f='base_passenger_fare')}
"""


def test_distinct_pairs_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, f"""SELECT flag, year(pickup), month(pickup), COUNT(*), COUNT(DISTINCT (pu, dz))
        FROM ({TRIPS}) WHERE pickup IS NOT NULL GROUP BY ALL""")
    want = {(f, y, m): (n, d) for f, y, m, n, d in exact}
    got = {(r.flag, r.year, r.month): (r.trips, r.distinct_pairs) for r in sketches.approx_distinct_od_pairs(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        assert got[k][0] == n and abs(got[k][1] - d) <= 0.05 * d


def test_fare_quantiles_rank_within_one_percent(spark, sf001):
    _, rows = duckdb_rows(sf001, f"""SELECT flag, year(pickup), list(fare ORDER BY fare) FROM ({TRIPS})
        WHERE pickup IS NOT NULL AND fare IS NOT NULL AND NOT isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) AND fare >= 0
        GROUP BY ALL""")
    got = {(r.flag, r.year): r for r in sketches.approx_fare_quantiles(spark, sf001).collect()}
    for flag, year, fares in rows:
        n = len(fares)
        r = got[(flag, year)]
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, f in enumerate(fares) if f == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_are_the_top_pairs(spark, sf001):
    _, rows = duckdb_rows(sf001, f"SELECT flag, pu, dz, COUNT(*) FROM ({TRIPS}) GROUP BY ALL")
    exact = {}
    for f, pu, dz, c in rows:
        exact.setdefault(f, {})[(pu, dz)] = c
    got = {}
    for r in sketches.heavy_hitter_od_pairs(spark, sf001).collect():
        got.setdefault(r.flag, {})[(r.PULocationID, r.DOLocationID)] = r.est_trips
    for f, counts in exact.items():
        n = sum(counts.values())
        c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
        assert len(got[f]) <= 20
        for pair, est in got[f].items():
            assert abs(est - counts[pair]) <= 0.001 * n and counts[pair] >= c20 - 0.002 * n
        for pair, c in counts.items():
            if c > c20 + 0.002 * n:
                assert pair in got[f]


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = sketches.sample_trips_stratified(spark, sf001, 0.1, 3)
    b = sketches.sample_trips_stratified(spark, sf001, 0.1, 3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    _, total = duckdb_rows(sf001, """SELECT (SELECT COUNT(*) FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL)
        + (SELECT COUNT(*) FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL)
        + (SELECT COUNT(*) FROM hvfhs_trips WHERE pickup_datetime IS NOT NULL)""")
    m = total[0][0]
    assert abs(n - 0.1 * m) <= 4 * math.sqrt(m * 0.1 * 0.9) + 1


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    a = sorted(map(str, sketches.sample_trips_stratified(spark, sf001, 0.05, 3).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sorted(map(str, sketches.sample_trips_stratified(spark, sf001, 0.05, 3).collect())) == a
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(str, sketches.sample_trips_stratified(spark, sf001, 0.05, 4).collect())) != a


def test_travel_time_quantiles_rank_within_bound(spark, sf0001):
    _, rows = duckdb_rows(sf0001, f"""WITH t AS (
        SELECT 'y' AS flag, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID AS pu,
               DOLocationID AS dz, fare_amount AS fare FROM yellow_trips
        UNION ALL SELECT 'g', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount FROM green_trips)
        SELECT flag, pu, dz, hour(pickup), list(s ORDER BY s) FROM (
            SELECT *, date_sub('second', pickup, dropoff) AS s FROM t
            WHERE {KEPT.format(f='fare')} AND pickup IS NOT NULL AND dropoff IS NOT NULL)
        WHERE s > 0 GROUP BY ALL""")
    got = {(r.flag, r.PULocationID, r.DOLocationID, r.hour): r for r in sketches.zone_pair_travel_times(spark, sf0001).collect()}
    assert len(got) == len(rows)
    for flag, pu, dz, hour, secs in rows:
        r = got[(flag, pu, dz, hour)]
        n = len(secs)
        assert r.trips == n
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(secs) if s == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.0001 * n)
