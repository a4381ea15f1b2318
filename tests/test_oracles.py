"""Each job's result equals its DuckDB statement on the sf0.01 tables."""

import pytest

from taxilake.plans import job_sql as sql
from taxilake.plans import jobs
from taxilake.sources import feeds
from tests.compare import mismatches

CASES = [
    (jobs.monthly_trip_etl, sql.MONTHLY_TRIP_ETL_SQL),
    (jobs.stage_backfill, sql.STAGE_ROWS_SQL),
    (jobs.arrival_triggered_ingest, sql.ARRIVAL_TRIGGERED_INGEST_SQL),
    (jobs.stage_history_merge, sql.MERGED_STAGE_SQL),
    (jobs.arrival_worklist, sql.ARRIVAL_WORKLIST_SQL),
    (jobs.run_row_counts, sql.RUN_ROW_COUNTS_SQL),
    (jobs.all_feeds_conformed, feeds.ALL_FEEDS_CONFORMED_SQL),
    (jobs.profile_shape, sql.PROFILE_SHAPE_SQL),
    (jobs.preview_rows, sql.PREVIEW_ROWS_SQL),
    (jobs.distinct_boroughs, sql.DISTINCT_BOROUGHS_SQL),
    (jobs.trip_time_range, sql.TRIP_TIME_RANGE_SQL),
    (jobs.describe_columns, sql.DESCRIBE_COLUMNS_SQL),
    (jobs.null_profile, sql.NULL_PROFILE_SQL),
    (jobs.check_size, sql.CHECK_SIZE_SQL),
    (jobs.check_min, sql.CHECK_MIN_SQL),
    (jobs.check_complete, sql.CHECK_COMPLETE_SQL),
    (jobs.check_unique, sql.CHECK_UNIQUE_SQL),
    (jobs.check_uniqueness, sql.CHECK_UNIQUENESS_SQL),
    (jobs.check_contained_in, sql.CHECK_CONTAINED_IN_SQL),
    (jobs.check_non_negative, sql.CHECK_NON_NEGATIVE_SQL),
    (jobs.avg_distance_by_pickup_borough, sql.AVG_DISTANCE_BY_PICKUP_BOROUGH_HISTORY_SQL),
    (jobs.avg_duration_by_dropoff_borough, sql.AVG_DURATION_BY_DROPOFF_BOROUGH_HISTORY_SQL),
    (jobs.trips_by_borough_and_month, sql.TRIPS_BY_BOROUGH_AND_MONTH_HISTORY_SQL),
    (jobs.revenue_per_trip_by_route, sql.REVENUE_PER_TRIP_BY_ROUTE_HISTORY_SQL),
    (jobs.trips_by_borough_and_month_merged, sql.TRIPS_BY_BOROUGH_AND_MONTH_MERGED_SQL),
    (jobs.revenue_per_trip_by_route_merged, sql.REVENUE_PER_TRIP_BY_ROUTE_MERGED_SQL),
    (jobs.avg_distance_by_pickup_borough_raw_months, sql.AVG_DISTANCE_BY_PICKUP_BOROUGH_RAW_MONTHS_SQL),
    (jobs.avg_duration_by_dropoff_borough_raw_months, sql.AVG_DURATION_BY_DROPOFF_BOROUGH_RAW_MONTHS_SQL),
    (jobs.conform_yellow_trips, feeds.CONFORM_YELLOW_TRIPS_SQL),
    (jobs.conform_green_trips, feeds.CONFORM_GREEN_TRIPS_SQL),
    (jobs.conform_fhv_trips, feeds.CONFORM_FHV_TRIPS_SQL),
    (jobs.conform_fhvhv_trips, feeds.CONFORM_FHVHV_TRIPS_SQL),
    (jobs.zone_lookup_typed, sql.ZONE_LOOKUP_TYPED_SQL),
    (jobs.raw_file_partitions, sql.RAW_FILE_PARTITIONS_SQL),
    (jobs.stage_table_scan, sql.STAGE_TABLE_SCAN_SQL),
    (jobs.arrival_key_parse, sql.ARRIVAL_KEY_PARSE_SQL),
    (jobs.arrivals_dedup_stream, sql.ARRIVALS_DEDUP_STREAM_SQL),
    (jobs.stage_stream_aggregate, sql.STAGE_STREAM_AGGREGATE_SQL),
    (jobs.late_rows_matrix, sql.LATE_ROWS_MATRIX_SQL),
    (jobs.register_stage_partitions, sql.REGISTER_STAGE_PARTITIONS_SQL),
    (jobs.trips_in_period, sql.TRIPS_IN_PERIOD_SQL),
    (jobs.trips_located, sql.TRIPS_LOCATED_SQL),
    (jobs.trip_durations, sql.TRIP_DURATIONS_SQL),
    (jobs.pickup_borough_join, sql.PICKUP_BOROUGH_JOIN_SQL),
    (jobs.dropoff_borough_join, sql.DROPOFF_BOROUGH_JOIN_SQL),
    (jobs.enriched_trips, sql.ENRICHED_TRIPS_SQL),
    (jobs.duplicate_trip_keys, sql.DUPLICATE_TRIP_KEYS_SQL),
    (jobs.unmatched_location_ids, sql.UNMATCHED_LOCATION_IDS_SQL),
    (jobs.misfiled_trip_rows, sql.MISFILED_TRIP_ROWS_SQL),
    (jobs.borough_pair_summary_job, sql.STAGE_ROWS_SQL),
    (jobs.zone_coverage_by_month, sql.ZONE_COVERAGE_BY_MONTH_SQL),
    (jobs.trips_month_over_month, sql.TRIPS_MONTH_OVER_MONTH_MERGED_SQL),
    (jobs.stage_month_compare, sql.STAGE_MONTH_COMPARE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_statement(spark, sf001, duck001, job, statement):
    assert mismatches(job(spark, sf001), duck001, statement) == []
