"""Every query the library offers, by name, as a function of (spark, data folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripweave.plans import (
    demand, fleet, graphs, loads, messaging, quality, replay, reports, revenue, sketches, star, streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "trips_by_hour": reports.trips_by_hour,
    "trips_by_weekday": reports.trips_by_weekday,
    "trips_by_weekday_vendor": reports.trips_by_weekday_vendor,
    "trips_by_zone_year": reports.trips_by_zone_year,
    "yearly_totals": reports.yearly_totals,
    "zone_year_totals": reports.zone_year_totals,
    "monthly_fare_vs_overall": reports.monthly_fare_vs_overall,
    "trip_time_series": reports.trip_time_series,
    "zone_hour_heatmap": demand.zone_hour_heatmap,
    "top_pickup_zones": demand.top_pickup_zones,
    "od_pair_counts": demand.od_pair_counts,
    "busiest_hour_per_day": demand.busiest_hour_per_day,
    "rolling_7day_trips": demand.rolling_7day_trips,
    "service_market_share": demand.service_market_share,
    "weekday_hour_avg_fare": demand.weekday_hour_avg_fare,
    "avg_speed_by_hour": demand.avg_speed_by_hour,
    "trip_duration_stats": demand.trip_duration_stats,
    "trip_distance_histogram": demand.trip_distance_histogram,
    "zone_service_competition": demand.zone_service_competition,
    "airport_trip_share": demand.airport_trip_share,
    "passenger_count_distribution": demand.passenger_count_distribution,
    "daily_service_kpis": demand.daily_service_kpis,
    "zone_net_flow": demand.zone_net_flow,
    "borough_monthly_revenue": revenue.borough_monthly_revenue,
    "payment_mix_monthly": revenue.payment_mix_monthly,
    "tip_rate_by_zone": revenue.tip_rate_by_zone,
    "monthly_revenue_growth": revenue.monthly_revenue_growth,
    "surcharge_monthly": revenue.surcharge_monthly,
    "fare_per_km_by_ratecode": revenue.fare_per_km_by_ratecode,
    "vendor_monthly_trips": revenue.vendor_monthly_trips,
    "revenue_rollup": revenue.revenue_rollup,
    "green_trip_type_share": revenue.green_trip_type_share,
    "longest_trips": revenue.longest_trips,
    "data_quality_profile": quality.data_quality_profile,
    "duplicate_trip_groups": quality.duplicate_trip_groups,
    "out_of_span_trips": quality.out_of_span_trips,
    "implausible_trips": quality.implausible_trips,
    "rejected_trip_rows": quality.rejected_trip_rows,
    "load_yellow_trips": loads.load_yellow_trips,
    "load_green_trips": loads.load_green_trips,
    "load_hvfhs_trips": loads.load_hvfhs_trips,
    "unify_yellow_files": loads.unify_yellow_files,
    "replay_slice": loads.replay_slice,
    "reload_yellow_month": loads.reload_yellow_month,
    "build_reports": loads.build_reports,
    "upsert_daily_zone_summary": loads.upsert_daily_zone_summary,
    "stream_yellow_trips": streams.stream_yellow_trips,
    "stream_green_trips": streams.stream_green_trips,
    "stream_fhv_trips": streams.stream_fhv_trips,
    "run_trip_streams": streams.run_trip_streams,
    "land_raw_messages": streams.land_raw_messages,
    "backfill_trip_stream": streams.backfill_trip_stream,
    "publish_trips": streams.publish_trips,
    "promote_staging": streams.promote_staging,
    "reconcile_stream_batch": streams.reconcile_stream_batch,
    "stream_bad_message_monitor": streams.stream_bad_message_monitor,
    "stream_trips_per_window": streams.stream_trips_per_window,
    "stream_zone_running_counts": streams.stream_zone_running_counts,
    "stage_valid_trips": streams.stage_valid_trips,
    "stage_keyed_trips": streams.stage_keyed_trips,
    "stream_offset_ranges": streams.stream_offset_ranges,
    "stream_promotion_audit": streams.stream_promotion_audit,
    "build_star_schema": star.build_star_schema,
    "taxi_supply_at_requests": fleet.taxi_supply_at_requests,
    "peak_trips_under_way": fleet.peak_trips_under_way,
    "poolable_trips": fleet.poolable_trips,
    "net_voided_fares": revenue.net_voided_fares,
    "store_replay_history": replay.store_replay_history,
    "quarantine_bad_messages": messaging.quarantine_bad_messages,
    "duplicate_message_report": messaging.duplicate_message_report,
    "message_lag_report": messaging.message_lag_report,
    "approx_distinct_od_pairs": sketches.approx_distinct_od_pairs,
    "approx_fare_quantiles": sketches.approx_fare_quantiles,
    "approx_wait_quantiles": sketches.approx_wait_quantiles,
    "heavy_hitter_od_pairs": sketches.heavy_hitter_od_pairs,
    "sample_trips_stratified": sketches.sample_trips_stratified,
    "zone_pair_travel_times": sketches.zone_pair_travel_times,
    "zone_flow_pagerank": graphs.zone_flow_pagerank,
    "zone_connected_components": graphs.zone_connected_components,
}
