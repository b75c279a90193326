"""Cleaning on hand-worked edge rows, under every pipeline's options."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from tripweave.operators.cleaning import clean_trips
from tripweave.services import GREEN, YELLOW

T = dt.datetime
NAN = float("nan")

# Made-up trips for the test.
# (name, pickup, VendorID, passenger_count, trip_distance, RatecodeID, payment_type, store_and_fwd_flag, fare_amount)
EDGE_ROWS = [
    ("plain", T(2021, 1, 1, 0, 30, 10), 1, 1.0, 2.1, 1.0, 1, "N", 8.0),
    ("nulls", T(2021, 1, 1, 0, 45, 0), 2, None, None, None, None, None, None),
    ("refund", T(2021, 1, 2, 10, 0, 0), 1, 1.0, 1.0, 1.0, 4, "N", -0.01),
    ("unlisted", T(2020, 2, 29, 23, 59, 59), 2, 1.9, 10.0, 99.0, 7, "Y", 2.5),
    ("dst_nan", T(2021, 3, 14, 2, 30, 0), 1, 2.0, -1.0, 2.0, 2, "N", NAN),
    ("tie", T(2020, 1, 6, 12, 0, 0), 1, 6.0, 1750.0, 6.0, 6, "N", 4.0),
]

# name -> passenger_count, trip_distance, RatecodeID, payment_type, store_and_fwd_flag, fare_amount, hour, day, month, year, day_name
YELLOW_BATCH = {
    "plain": (1, 3.38, "Standard rate", "Credit card", "N", 8.0, 0, 1, 1, 2021, "Friday"),
    "nulls": (0, 0.0, "Not defined", "Not defined", "0", 0.0, 0, 1, 1, 2021, "Friday"),
    "unlisted": (1, 16.09, "99", "7", "Y", 2.5, 23, 29, 2, 2020, "Saturday"),
    "dst_nan": (2, -1.61, "JFK", "Cash", "N", 0.0, 2, 14, 3, 2021, "Sunday"),
    "tie": (6, 2816.34, "Group ride", "Voided trip", "N", 4.0, 12, 6, 1, 2020, "Monday"),
}
COLS = ["passenger_count", "trip_distance", "RatecodeID", "payment_type", "store_and_fwd_flag", "fare_amount",
        "hour", "day", "month", "year", "day_name"]


def edge_frame(spark, service):
    rows = []
    for name, pickup, vendor, pc, dist, rate, pay, flag, fare in EDGE_ROWS:
        values = {c: None for c in service.raw_columns}
        values.update({service.pickup: pickup, "VendorID": vendor, "passenger_count": pc, "trip_distance": dist,
                       "RatecodeID": rate, "payment_type": pay, "store_and_fwd_flag": flag, "fare_amount": fare,
                       "PULocationID": 100 + len(rows)})
        rows.append(tuple(
            float(values[f.name]) if values[f.name] is not None and f.dataType.typeName() == "double" else values[f.name]
            for f in service.raw_schema.fields))
    return spark.createDataFrame(rows, service.raw_schema)


@pytest.fixture()
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def by_zone(rows):
    names = {100 + i: r[0] for i, r in enumerate(EDGE_ROWS)}
    return {names[r.PULocationID]: r for r in rows}


def test_yellow_batch_edge_rows(new_york):
    out = by_zone(clean_trips(edge_frame(new_york, YELLOW), YELLOW, "keep", True).collect())
    assert set(out) == set(YELLOW_BATCH), "the refund row is dropped, every other row stays"
    for name, want in YELLOW_BATCH.items():
        got = tuple(getattr(out[name], c) for c in COLS)
        assert got == want, name
    assert out["dst_nan"].tpep_pickup_datetime == T(2021, 3, 14, 2, 30, 0)


def test_green_batch_turns_unlisted_codes_into_zero(spark):
    out = by_zone(clean_trips(edge_frame(spark, GREEN), GREEN, "zero", True).collect())
    assert out["unlisted"].RatecodeID == "0" and out["unlisted"].payment_type == "0"
    assert out["plain"].RatecodeID == "Standard rate"
    assert out["nulls"].trip_type == "Not defined"


def test_stream_options_keep_missing_text_null(spark):
    out = by_zone(clean_trips(edge_frame(spark, YELLOW), YELLOW, "keep", False).collect())
    assert out["nulls"].store_and_fwd_flag is None
    assert out["unlisted"].RatecodeID == "99"


def test_null_pickup_keeps_row_with_zero_calendar(spark):
    row = tuple(None for _ in YELLOW.raw_columns)
    out = clean_trips(spark.createDataFrame([row], YELLOW.raw_schema), YELLOW, "keep", True).collect()
    assert len(out) == 1
    r = out[0]
    assert r.tpep_pickup_datetime is None and (r.hour, r.day, r.month, r.year, r.day_name) == (0, 0, 0, 0, "0")
    streamed = clean_trips(spark.createDataFrame([row], YELLOW.raw_schema), YELLOW, "keep", False).first()
    assert streamed.day_name is None


def test_cleaning_twice_is_refused(spark):
    once = clean_trips(edge_frame(spark, YELLOW), YELLOW)
    with pytest.raises(ValueError):
        clean_trips(once, YELLOW)


def test_standalone_fill_cast_and_fare_filter(spark):
    from tripweave.operators.cleaning import cast_codes, drop_negative_fares, fill_all, fill_numeric

    df = spark.createDataFrame([(None, float("nan"), None, 1.9), (2, -1.0, "x", None)], "a int, fare double, s string, code double")
    assert [tuple(r) for r in fill_numeric(df).collect()] == [(0, 0.0, None, 1.9), (2, -1.0, "x", 0.0)]
    assert fill_all(df).first().s == "0"
    assert [r.code for r in cast_codes(df, ["code"]).collect()] == [1, 0]
    assert drop_negative_fares(df, "fare").count() == 1
