"""DuckDB statements of the jobs over mixed layouts, file totals, refunds and months; test oracles."""

from __future__ import annotations

from taxilake.operators.reports import TRIP_SUBTOTALS_SQL
from taxilake.operators.shift import MONTHLY_SHIFT_SQL
from taxilake.operators.summary import borough_pair_summary_sql
from taxilake.operators.trips import enriched_trips_sql
from taxilake.plans.job_sql import ARRIVALS_DEDUP_STREAM_SQL, ENRICHED_TRIPS_SQL, FEEDS_WITH_KEY_SQL, MERGED_STAGE_SQL
from taxilake.sources.feeds import ALL_FEEDS_CONFORMED_SQL, CONFORM_YELLOW_TRIPS_SQL
from taxilake.sources.trip_store import ZONE_WEEKS_SQL

# Both layouts of the yellow feed; passenger counts keep their fractions.
_BOTH_LAYOUTS = " UNION ALL ".join(
    CONFORM_YELLOW_TRIPS_SQL.replace("CAST(passenger_count AS BIGINT)", "CAST(passenger_count AS DOUBLE)").replace("FROM yellow_trips", f"FROM {name}")
    for name in ("yellow_trips", "yellow_trips_alt"))

YELLOW_MIXED_LAYOUT_LOAD_SQL = borough_pair_summary_sql(enriched_trips_sql(_BOTH_LAYOUTS))


def _total(name: str) -> str:
    return (f"CAST(sum(CAST({name} AS DECIMAL(18, 2))) AS DOUBLE) AS {name}_sum, count({name}) AS {name}_count")


STAGE_TOTALS_PER_FILE_SQL = f"""
SELECT object_key, PUBorough, DOBorough, count(*) AS kept_rows, count(VendorID) AS total_trips,
       CAST(sum(round(trip_duration * 60)) AS BIGINT) AS duration_seconds,
       {', '.join(_total(c) for c in ('trip_distance', 'passenger_count', 'fare_amount', 'extra', 'tip_amount', 'total_amount'))}
FROM ({enriched_trips_sql(FEEDS_WITH_KEY_SQL)}) GROUP BY object_key, PUBorough, DOBorough
"""

TRIP_SUBTOTALS_MERGED_SQL = TRIP_SUBTOTALS_SQL.format(stage=f"({MERGED_STAGE_SQL})")

MONTHLY_VALUE_SHIFT_SQL = MONTHLY_SHIFT_SQL.format(enriched=f"({ENRICHED_TRIPS_SQL})")

TRIP_STORE_BY_ZONE_AND_TIME_SQL = ZONE_WEEKS_SQL.format(trips=f"({ALL_FEEDS_CONFORMED_SQL})")

OPEN_REFUNDS_TRACED_SQL = """
WITH t AS (SELECT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID, DOLocationID, total_amount FROM yellow_trips
           UNION ALL SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount FROM yellow_trips_alt),
n AS (SELECT *, abs(total_amount) AS amount,
             row_number() OVER (PARTITION BY VendorID, p, d, PULocationID, DOLocationID, abs(total_amount), total_amount > 0) AS i,
             count(*) FILTER (total_amount > 0) OVER g AS charges, count(*) FILTER (total_amount < 0) OVER g AS refunds
      FROM t WHERE total_amount <> 0 WINDOW g AS (PARTITION BY VendorID, p, d, PULocationID, DOLocationID, abs(total_amount))),
o AS (SELECT *, row_number() OVER () AS id FROM n WHERE i > least(charges, refunds)),
c AS (SELECT r.id, arg_max((c.p, c.amount), (c.p, -c.amount)) AS best
      FROM o r JOIN o c ON r.total_amount < 0 AND c.total_amount > 0 AND c.VendorID = r.VendorID AND c.PULocationID = r.PULocationID
       AND c.DOLocationID = r.DOLocationID AND c.p < r.p AND c.amount >= r.amount GROUP BY r.id)
SELECT VendorID, PULocationID, DOLocationID, p AS refund_pickup, amount AS refund_amount, best[1] AS charge_pickup, best[2] AS charge_amount
FROM o LEFT JOIN c USING (id) WHERE total_amount < 0
"""

FEED_SILENCES_SQL = rf"""
WITH u AS (SELECT string_split(object_key, '/')[2] AS trip_type, first_event_time AS t FROM ({ARRIVALS_DEDUP_STREAM_SQL})
           WHERE regexp_matches(object_key, 'year=\d{{4}}/month=\d{{2}}') AND NOT ends_with(object_key, '/')),
s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY trip_type ORDER BY t) >= INTERVAL 168 HOUR, true) AS starts FROM u),
b AS (SELECT *, sum(starts::INT) OVER (PARTITION BY trip_type ORDER BY t RANGE UNBOUNDED PRECEDING) AS burst FROM s),
g AS (SELECT trip_type, min(t) AS burst_start, max(t) AS burst_end, count(*) AS uploads FROM b GROUP BY trip_type, burst),
n AS (SELECT *, lead(burst_start) OVER (PARTITION BY trip_type ORDER BY burst_start) AS later FROM g),
d AS (SELECT *, (epoch_us(coalesce(later, (SELECT max(event_time) FROM trip_arrivals))) - epoch_us(burst_end)) / 86400e6 AS silent_days FROM n)
SELECT trip_type, burst_start, burst_end, uploads, silent_days, later IS NOT NULL AS resumed, silent_days > 35 AS overdue FROM d
"""
