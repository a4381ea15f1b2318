"""Jobs over mixed layouts, file totals, refunds and months equal their statements, on plain and on odd tables."""

import os

import pytest

from taxilake.plans import history_sql as sql
from taxilake.plans import jobs
from tests.compare import duck, mismatches

CASES = [
    (jobs.yellow_mixed_layout_load, sql.YELLOW_MIXED_LAYOUT_LOAD_SQL),
    (jobs.stage_totals_per_file, sql.STAGE_TOTALS_PER_FILE_SQL),
    (jobs.open_refunds_traced, sql.OPEN_REFUNDS_TRACED_SQL),
    (jobs.monthly_value_shift, sql.MONTHLY_VALUE_SHIFT_SQL),
    (jobs.feed_silences, sql.FEED_SILENCES_SQL),
    (jobs.trip_store_by_zone_and_time, sql.TRIP_STORE_BY_ZONE_AND_TIME_SQL),
    (jobs.trip_subtotals, sql.TRIP_SUBTOTALS_MERGED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_statement(spark, job, statement, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert mismatches(job(spark, tables), duck(tables), statement) == []
