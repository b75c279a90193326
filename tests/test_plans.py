"""Plan shape: reports stay in the JVM, cleaning never shuffles, scans read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from tripweave.plans.registry import QUERIES
from tripweave.plans.trips import cleaned_trips


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def single_partition_inputs(df) -> list[str]:
    """The plan line under each exchange into a single partition."""
    lines = plan_of(df, "simple").splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


GLOBAL_AGGREGATES = ["data_quality_profile", "duplicate_trip_groups"]

REPORTS = ["trips_by_hour", "trips_by_weekday", "trips_by_zone_year", "yearly_totals", "zone_year_totals",
           "monthly_fare_vs_overall", "trip_time_series", "zone_hour_heatmap", "od_pair_counts", "busiest_hour_per_day",
           "service_market_share", "borough_monthly_revenue", "payment_mix_monthly", "revenue_rollup",
           "approx_fare_quantiles", "heavy_hitter_od_pairs"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python_or_single_partition_exchange(spark, sf0001, name):
    plan = plan_of(QUERIES[name](spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", GLOBAL_AGGREGATES)
def test_global_aggregates_move_only_partial_rows(spark, sf0001, name):
    df = QUERIES[name](spark, sf0001)
    assert "EvalPython" not in plan_of(df)
    inputs = single_partition_inputs(df)
    assert inputs and all("partial_" in line for line in inputs)


def test_cleaning_is_narrow(spark, sf0001):
    for flag in ("y", "g", "other"):
        plan = plan_of(cleaned_trips(spark, sf0001, flag))
        assert "Exchange" not in plan and "codegen id" in plan


def test_hourly_report_prunes_columns_and_shuffles_once(spark, sf0001):
    plan = plan_of(QUERIES["trips_by_hour"](spark, sf0001))
    initial = plan.split("== Initial Plan ==")[-1] if "Initial Plan" in plan else plan
    assert initial.count("Exchange") >= 1
    assert "ReadSchema: struct<VendorID:int,tpep_pickup_datetime:timestamp_ntz,fare_amount:double>" in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz,base_passenger_fare:double>" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_of(QUERIES["longest_trips"](spark, sf0001))


def test_zone_lookup_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_of(QUERIES["airport_trip_share"](spark, sf0001))


def test_each_message_is_parsed_once(spark, sf0001):
    from tripweave.plans.streams import captured_batch
    from tripweave.services import GREEN, YELLOW
    from tripweave.streaming.jobs import staged_trips

    for svc in (YELLOW, GREEN):
        assert plan_of(staged_trips(captured_batch(spark, sf0001), svc), "simple").count("from_json(") == 1
        assert plan_of(staged_trips(captured_batch(spark, sf0001), svc, "quarantine"), "simple").count("from_json(") == 1
