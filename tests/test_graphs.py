"""Zone graph queries against direct computations on the same edges."""

from __future__ import annotations

import numpy as np

from tests.compare import duckdb_rows
from tripweave.plans import graphs

ALL = """
    SELECT PULocationID AS pu, DOLocationID AS dz, fare_amount AS fare FROM yellow_trips
    UNION ALL SELECT PULocationID, DOLocationID, fare_amount FROM green_trips
    UNION ALL SELECT PULocationID, DOLocationID, base_passenger_fare FROM hvfhs_trips
"""


def test_pagerank_matches_power_iteration(spark, sf0001):
    _, edges = duckdb_rows(sf0001, f"""SELECT pu, dz, COUNT(*) FROM ({ALL})
        WHERE COALESCE(CASE WHEN isnan(CAST(CAST(fare AS VARCHAR) AS DOUBLE)) THEN 0 ELSE fare END, 0) >= 0 GROUP BY ALL""")
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        spread = np.where(out > 0, 0.0, r).sum() / n
        new = (1 - 0.85) / n + 0.85 * (spread + (r[out > 0] / out[out > 0]) @ w[out > 0])
        done = np.abs(new - r).max() <= 1e-12
        r = new
        if done:
            break
    got = {row.location_id: row.pagerank for row in graphs.zone_flow_pagerank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_components_match_union_find(spark, sf0001):
    _, pairs = duckdb_rows(sf0001, f"""SELECT least(pu, dz), greatest(pu, dz), COUNT(*) FROM ({ALL})
        WHERE pu IS NOT NULL AND dz IS NOT NULL GROUP BY ALL""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, c in pairs:
        find(a), find(b)
        if a != b and c >= 5:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    got = {r.location_id: r.component for r in graphs.zone_connected_components(spark, sf0001, min_trips=5).collect()}
    assert got == want
