"""Trip messages: parsing dirty payloads, the malformed test, and the encode/parse round trip."""

from __future__ import annotations

import datetime as dt
import os

from tripweave.functions.messages import encode_trips, is_malformed, parse_trips
from tripweave.operators.cleaning import clean_trips
from tripweave.plans.trips import raw_trips
from tripweave.services import GREEN, YELLOW

# Made-up payloads for the test, including deliberately broken ones.
PAYLOADS = [
    b'{"passenger_count": 1.0, "fare_amount": 5.0, "tpep_pickup_datetime": "2021-01-01 10:00:00"}',
    b'{"fare_amount": NaN, "tpep_pickup_datetime": "2021-01-01T10:00:00.123456"}',
    b'{"store_and_fwd_flag": NaN, "tpep_pickup_datetime": "NaT"}',
    b'{}',
    b'oops, not json',
    b'{"VendorID": 1, "fare',
    b'',
    b'{"vendorid": 2, "fare_amount": 1.0}',
    b'{"fare_amount": "\xff"}',
    b'{"fare_amount": 1.0} trailing',
]


def messages(spark):
    return spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "id int, value binary")


def test_parse_edge_payloads(spark):
    rows = {r.id: r for r in parse_trips(messages(spark), YELLOW, keep=("id",)).collect()}
    assert rows[0].passenger_count == 1.0 and rows[0].tpep_pickup_datetime == dt.datetime(2021, 1, 1, 10)
    assert rows[1].fare_amount is None and rows[1].tpep_pickup_datetime == dt.datetime(2021, 1, 1, 10, 0, 0, 123456)
    assert rows[2].store_and_fwd_flag is None and rows[2].tpep_pickup_datetime is None
    assert rows[7].VendorID is None, "keys are case-sensitive"
    for i in (4, 5, 6):
        assert all(v is None for k, v in rows[i].asDict().items() if k != "id")


def test_quarantined_payloads_give_no_trips(spark):
    rows = parse_trips(messages(spark), YELLOW, keep=("id",), on_corrupt="quarantine").collect()
    assert sorted(r.id for r in rows) == [0, 1, 2, 3, 7]


def test_cleaned_stream_rows_of_edge_payloads(spark):
    raw = parse_trips(messages(spark), YELLOW, keep=("id",))
    cleaned = clean_trips(raw.drop("id"), YELLOW, "keep", False)
    assert cleaned.count() == len(PAYLOADS), "no payload has a negative fare, so every one stays as a row"
    nat = parse_trips(messages(spark).filter("id = 2"), YELLOW)
    r = clean_trips(nat, YELLOW, "keep", False).first()
    assert (r.hour, r.day, r.month, r.year, r.day_name, r.passenger_count) == (0, 0, 0, 0, None, 0)


def test_malformed_payloads(spark):
    flags = {r.id: r.bad for r in messages(spark).selectExpr("id", f"{is_malformed('value')} AS bad").collect()}
    assert flags == {0: False, 1: False, 2: False, 3: False, 4: True, 5: True, 6: True, 7: False, 8: True, 9: True}


def test_publish_round_trip(spark, sf0001):
    for svc in (YELLOW, GREEN):
        raw = raw_trips(spark, sf0001, svc)
        back = parse_trips(encode_trips(raw, svc), svc)
        nan_as_null = raw.selectExpr(*[
            f"nanvl(`{f.name}`, CAST(NULL AS DOUBLE)) AS `{f.name}`" if f.dataType.typeName() == "double" else f"`{f.name}`"
            for f in svc.raw_schema.fields])
        assert back.count() == raw.count()
        assert back.exceptAll(nan_as_null).count() == 0 and nan_as_null.exceptAll(back).count() == 0


def test_quarantine_matches_python_json(spark, sf001):
    import json

    import pyarrow.parquet as pq

    from tripweave.plans.messaging import quarantine_bad_messages

    t = pq.read_table(os.path.join(sf001, "trip_messages.parquet")).to_pylist()
    seen, bad = set(), set()
    for m in t:
        key = (m["topic"], m["partition"], m["offset"])
        if key in seen:
            continue
        seen.add(key)
        try:
            ok = isinstance(json.loads(m["value"].decode("utf-8")), dict)
        except (UnicodeDecodeError, ValueError):
            ok = False
        if not ok:
            bad.add(key)
    got = {(r.topic, r.partition, r.offset) for r in quarantine_bad_messages(spark, sf001).collect()}
    assert got == bad


def test_payload_with_trailing_text_parses_to_nulls(spark):
    # Made-up payloads for the test.
    df = spark.createDataFrame([(1, b'{"fare_amount": 1.0} trailing'), (2, b'{"fare_amount": "7"}')], "id int, value binary")
    rows = {r.id: r for r in parse_trips(df, YELLOW, keep=("id",)).collect()}
    assert rows[1].fare_amount is None
    assert rows[2].fare_amount == 7.0


def test_exactly_one_object_is_accepted(spark):
    """Made-up payloads: only one complete object, with white space around it at most, is well formed."""
    from tripweave.functions.messages import is_malformed

    good = ['{"a":1}', '\n{"a":1}\r\n', '{}', '{"a":NaN}']
    bad = ['{"a":1}{"a":2}', '{"a":1} x}', '{"a":1}}', '{"a":1},{"a":2}', '{"a":1}]', "[1]", "null", "", "x", '{"a":1']
    rows = spark.createDataFrame([(p,) for p in good + bad], "p string").selectExpr("p", "CAST(p AS BINARY) AS value")
    assert {r.p for r in rows.filter(is_malformed("value")).collect()} == set(bad)
