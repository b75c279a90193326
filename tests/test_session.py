"""Run folders live under the shared checkpoint folder and never collide."""

from __future__ import annotations

from tripweave.session import join, run_folder, shared_root, table_path


def test_run_folders_are_unique_and_shared(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_paths_keep_their_scheme():
    assert join("s3a://bucket/base/", "x", "/y/") == "s3a://bucket/base/x/y"
    assert table_path("hdfs:///data", "yellow_trips") == "hdfs:///data/yellow_trips.parquet"
