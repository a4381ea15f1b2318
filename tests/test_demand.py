"""Demand, revenue and monitoring jobs equal their statements, on plain and on odd tables."""

import os

import pytest

from taxilake.plans import demand_sql as sql
from taxilake.plans import jobs
from tests.compare import duck, mismatches

CASES = [
    (jobs.busiest_zone_routes, sql.BUSIEST_ZONE_ROUTES_SQL),
    (jobs.hourly_demand, sql.HOURLY_DEMAND_SQL),
    (jobs.peak_trips_under_way, sql.PEAK_TRIPS_UNDER_WAY_SQL),
    (jobs.typical_route_measures, sql.TYPICAL_ROUTE_MEASURES_SQL),
    (jobs.high_volume_revenue_by_route, sql.HIGH_VOLUME_REVENUE_BY_ROUTE_SQL),
    (jobs.refunds_netted, sql.REFUNDS_NETTED_SQL),
    (jobs.checks_from_previous_month, sql.CHECKS_FROM_PREVIOUS_MONTH_SQL),
    (jobs.poolable_trips, sql.POOLABLE_TRIPS_SQL),
    (jobs.releasable_trip_counts, sql.RELEASABLE_TRIP_COUNTS_SQL),
    (jobs.lake_reconciliation, sql.LAKE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_statement(spark, job, statement, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert mismatches(job(spark, tables), duck(tables), statement) == []
