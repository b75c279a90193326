"""Exactly-once micro-batches: stops, repeats and late copies change no result."""

from __future__ import annotations

import datetime as dt

import pytest

from tripweave.plans import streams
from tripweave.services import  YELLOW
from tripweave.session import join
from tripweave.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def in_parts(spark, table, folder, parts, name):
    """The messages of ``table`` as files of their own, so that each is a micro-batch."""
    messages = spark.read.parquet(table)
    for k in range(parts):
        part = messages.filter(f"pmod(xxhash64(offset, partition, topic, timestamp), {parts}) = {k}").coalesce(1)
        part.write.parquet(join(folder, f"{name}-{k}"))
    return join(folder, f"{name}-*")


def test_earliest_copy_of_a_key_counts(spark, scratch, monkeypatch):
    """Made-up messages: a truncated first copy, a copy that arrives before an earlier one, a rejected first copy, and no key."""
    def message(offset, minute, key, fare, whole=True):
        text = f'{{"VendorID": 1, "fare_amount": {fare}}}'
        return YELLOW.topic, 0, offset, dt.datetime(2023, 1, 1, 0, minute), key, (text if whole else text[:-4]).encode()

    sent = [[message(1, 1, b"a", 10, whole=False), message(2, 9, b"a", 12), message(3, 3, None, 5), message(4, 3, None, 5)],
            [message(5, 5, b"a", 11), message(6, 1, b"b", -3), message(7, 2, b"b", 3)]]
    for k, part in enumerate(sent):
        spark.createDataFrame(part, jobs.MESSAGE_SCHEMA).coalesce(1).write.parquet(join(scratch, f"keyed-{k}"))
    monkeypatch.setattr(streams, "KEYED", "*.parquet")
    kept = streams.stage_keyed_trips(spark, join(scratch, "keyed-*"), join(scratch, "run"), max_files_per_trigger=1)
    assert sorted((r.offset, r.fare_amount) for r in kept.collect()) == [(3, 5), (4, 5), (5, 11)]


class Interrupted:
    """A stream whose run is interrupted once it has written a micro-batch."""

    def __init__(self, query, seen):
        self.query, self.seen = query, seen

    def awaitTermination(self, timeout):
        if self.seen.latest() is not None:
            raise KeyboardInterrupt
        return self.query.awaitTermination(timeout)

    def __getattr__(self, name):
        return getattr(self.query, name)
