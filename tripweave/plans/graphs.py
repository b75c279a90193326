"""Zone graph queries: importance in the trip flow, and groups of linked zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.graph import connected_components, pagerank
from tripweave.plans.trips import ALL_TRIPS, trip_rows, typed
from tripweave.session import shared_root


def zone_flow_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of zones over pickup-to-dropoff trips (edge weight = trips, self-loops kept)."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["PULocationID", "DOLocationID"], fare_checked=True)
    edges = (trips.filter("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
             .groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("weight"))
             .selectExpr("PULocationID AS src", "DOLocationID AS dst", "weight"))
    shared_root(spark)
    edges = edges.checkpoint()  # one row per zone pair; every later step reads these, not the trips
    ranks = pagerank(spark, edges, damping, tol)
    return typed(ranks.selectExpr("node AS location_id", "rank AS pagerank"), "location_id int, pagerank double")


def zone_connected_components(spark: SparkSession, data_dir: str, min_trips: int = 50) -> DataFrame:
    """Connected components of zones linked by at least ``min_trips`` trips in either direction."""
    trips = trip_rows(spark, data_dir, ALL_TRIPS, ["PULocationID", "DOLocationID"]).filter(
        "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    pairs = trips.selectExpr("least(PULocationID, DOLocationID) AS a", "greatest(PULocationID, DOLocationID) AS b") \
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("trips"))
    shared_root(spark)
    pairs = pairs.checkpoint()  # one row per zone pair; nodes and links both come from these
    links = pairs.filter(f"a <> b AND trips >= {int(min_trips)}").select("a", "b")
    nodes = pairs.selectExpr("a AS node").union(pairs.selectExpr("b AS node")).distinct()
    comps = connected_components(spark, links, nodes)
    return typed(comps.selectExpr("node AS location_id", "component"), "location_id int, component int")
