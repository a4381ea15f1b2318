"""Key jobs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from taxilake.plans import job_sql as sql
from taxilake.plans import jobs
from tests.compare import duck, mismatches

CASES = [
    (jobs.stage_backfill, sql.STAGE_ROWS_SQL),
    (jobs.enriched_trips, sql.ENRICHED_TRIPS_SQL),
    (jobs.run_row_counts, sql.RUN_ROW_COUNTS_SQL),
    (jobs.avg_distance_by_pickup_borough, sql.AVG_DISTANCE_BY_PICKUP_BOROUGH_HISTORY_SQL),
    (jobs.revenue_per_trip_by_route_merged, sql.REVENUE_PER_TRIP_BY_ROUTE_MERGED_SQL),
    (jobs.check_uniqueness, sql.CHECK_UNIQUENESS_SQL),
    (jobs.check_unique, sql.CHECK_UNIQUE_SQL),
    (jobs.describe_columns, sql.DESCRIBE_COLUMNS_SQL),
    (jobs.null_profile, sql.NULL_PROFILE_SQL),
    (jobs.arrival_worklist, sql.ARRIVAL_WORKLIST_SQL),
    (jobs.arrivals_dedup_stream, sql.ARRIVALS_DEDUP_STREAM_SQL),
    (jobs.zone_lookup_typed, sql.ZONE_LOOKUP_TYPED_SQL),
    (jobs.duplicate_trip_keys, sql.DUPLICATE_TRIP_KEYS_SQL),
    (jobs.unmatched_location_ids, sql.UNMATCHED_LOCATION_IDS_SQL),
    (jobs.zone_coverage_by_month, sql.ZONE_COVERAGE_BY_MONTH_SQL),
    (jobs.trips_month_over_month, sql.TRIPS_MONTH_OVER_MONTH_MERGED_SQL),
    (jobs.stage_month_compare, sql.STAGE_MONTH_COMPARE_SQL),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_statement_on_odd_tables(spark, odd, job, statement):
    assert mismatches(job(spark, odd), duck(odd), statement) == []
