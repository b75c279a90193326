"""Every query with reference SQL returns what the SQL states, on regular and odd data."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tripweave.plans import reference_sql
from tripweave.plans.registry import QUERIES

NAMES = [n for n in reference_sql.available() if n in QUERIES]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_matches_sql(QUERIES[name](spark, sf001), sf001, reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    assert_matches_sql(QUERIES[name](spark, odd), odd, reference_sql.load(name))


ZONE_SENSITIVE = ["trip_time_series", "busiest_hour_per_day", "trip_duration_stats", "weekday_hour_avg_fare",
                  "load_yellow_trips", "rolling_7day_trips"]
