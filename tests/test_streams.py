"""Streams and incremental jobs: restarts add nothing, and results match the batch path."""

from __future__ import annotations

from tripweave.functions.messages import is_malformed
from tripweave.plans import loads, streams
from tripweave.plans.replay import replay_order
from tripweave.plans.trips import raw_trips, trip_rows
from tripweave.services import GREEN, YELLOW
from tripweave.session import join
from tripweave.sources.messages import MESSAGE_ID
from tripweave.streaming.jobs import read_staged, run_to_completion, staged_trips, stream_service


def test_stream_restart_adds_no_rows_and_matches_batch_transform(spark, sf001, scratch):
    t = streams.target(scratch, "yellow_tab")
    run_to_completion([stream_service(streams.captured_stream(spark, sf001, [YELLOW.topic]), YELLOW, t)])
    first = read_staged(spark, YELLOW, t.path)
    n = first.count()
    run_to_completion([stream_service(streams.captured_stream(spark, sf001, [YELLOW.topic]), YELLOW, t)])
    again = read_staged(spark, YELLOW, t.path)
    assert again.count() == n > 0
    batch = staged_trips(streams.captured_batch(spark, sf001), YELLOW)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_run_trip_streams_counts_are_stable_on_restart(spark, sf001, scratch):
    first = {r.flag: (r.messages, r.staged) for r in streams.run_trip_streams(spark, sf001, scratch).collect()}
    again = {r.flag: (r.messages, r.staged) for r in streams.run_trip_streams(spark, sf001, scratch).collect()}
    assert first == again and set(first) == {"y", "g"}
    single = streams.stream_green_trips(spark, sf001).count()
    assert first["g"][1] == single


def test_live_topics_are_counted_where_they_are_read(spark, sf001, sf0001, scratch, monkeypatch):
    # The folder sf0001 stands in for live topics.
    for name in ("read_topic_stream", "read_topic_batch"):
        def read(spark, topics=None, *, kafka_servers=None, original=getattr(streams, name), **options):
            return original(spark, topics, **(options | {"folder": sf0001, "file_glob": streams.CAPTURED} if kafka_servers else options))
        monkeypatch.setattr(streams, name, read)
    live = streams.run_trip_streams(spark, sf001, scratch, kafka_servers="live:9092").collect()
    assert sorted(live) == sorted(streams.run_trip_streams(spark, sf0001).collect())


def test_streams_can_leave_malformed_messages_out(spark, sf0001):
    bad = streams.captured_batch(spark, sf0001, [YELLOW.topic]).filter(is_malformed()).select(*MESSAGE_ID).distinct().count()
    kept, left = (streams.stream_yellow_trips(spark, sf0001, on_corrupt=c).count() for c in ("keep", "quarantine"))
    assert bad > 0 and kept - left == bad


def test_land_raw_messages_once(spark, sf001, scratch):
    from tripweave.streaming.jobs import land_raw

    t = streams.target(scratch, "raw")
    for _ in range(2):
        run_to_completion([land_raw(streams.captured_stream(spark, sf001), t)])
    landed = spark.read.parquet(t.path)
    distinct = streams.captured_batch(spark, sf001).select("topic", "partition", "offset").distinct().count()
    assert landed.count() == distinct == landed.select("topic", "partition", "offset").distinct().count()


def test_messages_far_behind_are_kept(spark, scratch):
    """Four micro-batches, the last five days behind the others, with exact repeats in each."""
    from tripweave.streaming.jobs import land_raw

    folder = join(scratch, "messages")
    for k, day in enumerate((10, 11, 12, 5)):
        spark.sql(f"""SELECT topic, 0 AS partition, {100 * k} + id AS offset, TIMESTAMP'2023-01-{day:02d} 00:00:00' AS timestamp,
                      CAST(NULL AS BINARY) AS key, CAST('{{}}' AS BINARY) AS value
                      FROM range(10) LATERAL VIEW explode(array('{YELLOW.topic}', '{GREEN.topic}')) AS topic
                      LATERAL VIEW explode(array(1, 2)) AS copy""").drop("id", "copy").coalesce(1).write.mode("append").parquet(folder)
    t = streams.target(scratch, "raw")
    messages = streams.read_topic_stream(spark, folder=folder, max_files_per_trigger=1)
    run_to_completion([land_raw(messages, t)])
    assert spark.read.parquet(t.path).count() == 80


def test_second_export_has_new_identities(spark, scratch):
    rows = spark.sql("SELECT CAST(id AS STRING) AS t FROM range(8)").selectExpr("CAST(t AS BINARY) AS value")
    for _ in range(2):
        streams.write_topic(rows, "made_up_topic", folder=join(scratch, "topic"))
    sent = streams.read_topic_batch(spark, folder=join(scratch, "topic"))
    assert sent.select("topic", "partition", "offset").distinct().count() == 16


def test_summary_merge_is_order_and_repeat_invariant(spark, sf001, scratch):
    trips = trip_rows(spark, sf001, ("y", "g", "other"), ["pickup", "PULocationID", "fare"])
    # Split into increments by pickup minute parity and service, merged in a shuffled order with repeats.
    parts = {
        "a": trips.filter("flag = 'y' AND minute(pickup) % 2 = 0"),
        "b": trips.filter("flag = 'y' AND (minute(pickup) % 2 = 1 OR pickup IS NULL)"),
        "c": trips.filter("flag <> 'y'"),
    }
    whole = loads.DailyZoneSummary(spark, join(scratch, "whole"))
    whole.merge("all", trips)
    split = loads.DailyZoneSummary(spark, join(scratch, "split"))
    for inc in ("c", "a", "c", "b", "a"):
        split.merge(inc, parts[inc])
    assert split.is_applied("b") and not split.is_applied("all")
    assert split.result().exceptAll(whole.result()).count() == 0
    assert whole.result().exceptAll(split.result()).count() == 0


def test_replay_slices_cover_every_row_once(spark, sf0001):
    from tripweave.operators import relational
    from tripweave.plans.trips import raw_trips

    raw = raw_trips(spark, sf0001, YELLOW)
    order = replay_order(YELLOW)
    n = raw.count()
    take = 700
    pieces = [loads.replay_slice(spark, sf0001, skip, take) for skip in range(0, n, take)]
    whole = pieces[0]
    for p in pieces[1:]:
        whole = whole.unionByName(p)
    assert whole.count() == n and whole.exceptAll(raw).count() == 0
    dealt = relational.slice_rows(raw.repartition(5), order, 900, 400)
    direct = raw.orderBy(*relational.sort_columns(order)).offset(900).limit(400)
    assert dealt.exceptAll(direct).count() == 0 and direct.exceptAll(dealt).count() == 0
    plan = dealt._jdf.queryExecution().toString()
    assert "TakeOrdered" not in plan and "GlobalLimit" not in plan, "no single task gets the first rows of all others"


def test_stream_monitors_equal_batch_aggregates(spark, sf001):
    from tripweave.streaming import monitors

    batch = streams.captured_batch(spark, sf001)
    for name, build in (("stream_trips_per_window", monitors.trips_per_window),
                        ("stream_zone_running_counts", monitors.zone_running_counts),
                        ("stream_bad_message_monitor", monitors.bad_message_counts)):
        streamed = getattr(streams, name)(spark, sf001)
        direct = build(batch)
        cols = [c for c in streamed.columns if c in direct.columns]
        direct = direct.selectExpr(*[f"CAST({c} AS {dict(streamed.dtypes)[c]}) AS {c}" for c in cols])
        assert streamed.select(*cols).exceptAll(direct).count() == 0
        assert direct.exceptAll(streamed.select(*cols)).count() == 0


def test_message_lag_matches_python(spark, sf001):
    import datetime as dt
    import json
    import os
    from zoneinfo import ZoneInfo

    import pyarrow.parquet as pq

    from tripweave.plans.messaging import message_lag_report

    fields = {"yellow_taxi_topic": "tpep_dropoff_datetime", "green_taxi_topic": "lpep_dropoff_datetime",
              "forhire_vehicle_topic": "dropOff_datetime"}
    ny = ZoneInfo("America/New_York")
    seen, stats = set(), {}
    for m in pq.read_table(os.path.join(sf001, "trip_messages.parquet")).to_pylist():
        key = (m["topic"], m["partition"], m["offset"])
        if key in seen:
            continue
        seen.add(key)
        arrival = m["timestamp"]
        day = arrival.astimezone(dt.timezone.utc).date()
        lag = None
        try:
            text = json.loads(m["value"].decode("utf-8")).get(fields[m["topic"]])
            local = dt.datetime.fromisoformat(text.replace("T", " ")) if isinstance(text, str) and text != "NaT" else None
        except (UnicodeDecodeError, ValueError, AttributeError):
            local = None
        if local is not None:
            instant = local.replace(tzinfo=ny, fold=0)
            instant = instant.astimezone(dt.timezone.utc)
            if local.replace(tzinfo=ny).astimezone(dt.timezone.utc).astimezone(ny).replace(tzinfo=None) != local:
                instant = (local + dt.timedelta(hours=1)).replace(tzinfo=ny).astimezone(dt.timezone.utc)
            lag = (arrival - instant).total_seconds()
        s = stats.setdefault((m["topic"], day), [0, []])
        s[0] += 1
        if lag is not None:
            s[1].append(lag)
    got = {(r.topic, r.arrival_date): r for r in message_lag_report(spark, sf001).collect()}
    assert set(got) == set(stats)
    for k, (n, lags) in stats.items():
        r = got[k]
        assert r.messages == n and r.with_dropoff == len(lags) and r.late == sum(1 for x in lags if x > 3600)
        if lags:
            assert abs(r.max_lag_seconds - max(lags)) < 1e-6 and abs(r.mean_lag_seconds - sum(lags) / len(lags)) < 1e-6
