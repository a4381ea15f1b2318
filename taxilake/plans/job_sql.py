"""DuckDB statements of what each job returns, over views named after the input tables.

They state the jobs' results independently of Spark and serve as test
oracles. Jobs whose output includes free-form message text or approximate
values have none.
"""

from __future__ import annotations

from taxilake.operators.reports import (
    AVG_DISTANCE_BY_PICKUP_BOROUGH_SQL,
    AVG_DURATION_BY_DROPOFF_BOROUGH_SQL,
    REVENUE_PER_TRIP_BY_ROUTE_SQL,
    TRIPS_BY_BOROUGH_AND_MONTH_SQL,
    TRIPS_MONTH_OVER_MONTH_SQL,
)
from taxilake.operators.summary import borough_pair_summary_sql
from taxilake.operators.trips import ZONE_LOOKUP_SQL, enriched_trips_sql
from taxilake.schemas import FEEDS, STAGE_COLUMNS, ZONE_TEXT_SCHEMA
from taxilake.sources.feeds import ALL_FEEDS_CONFORMED_SQL, CONFORM_YELLOW_TRIPS_SQL

_STAGE = ", ".join(STAGE_COLUMNS)
_BOROUGHS = "('EWR', 'Queens', 'Bronx', 'Manhattan', 'Staten Island', 'Brooklyn')"

ZONE_LOOKUP_TYPED_SQL = """
SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS LocationID, Borough, Zone, service_zone
FROM taxi_zones
"""

TRIPS_IN_PERIOD_SQL = f"""
SELECT * FROM ({CONFORM_YELLOW_TRIPS_SQL})
WHERE year = '2024' AND month = '01'
  AND year(pickup_datetime) = 2024 AND month(dropoff_datetime) = 1
"""

TRIPS_LOCATED_SQL = f"""
SELECT * FROM ({CONFORM_YELLOW_TRIPS_SQL})
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
"""

_KEPT_JANUARY = f"""
SELECT *, (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60.0 AS trip_duration
FROM ({TRIPS_IN_PERIOD_SQL}) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
"""

TRIP_DURATIONS_SQL = _KEPT_JANUARY

PICKUP_BOROUGH_JOIN_SQL = f"""
WITH k AS ({_KEPT_JANUARY}), z AS ({ZONE_LOOKUP_SQL})
SELECT k.*, pz.Borough AS PUBorough FROM k LEFT JOIN z pz ON k.PULocationID = pz.id
"""

DROPOFF_BOROUGH_JOIN_SQL = f"""
WITH k AS ({_KEPT_JANUARY}), z AS ({ZONE_LOOKUP_SQL})
SELECT k.*, pz.Borough AS PUBorough, dz.Borough AS DOBorough
FROM k LEFT JOIN z pz ON k.PULocationID = pz.id LEFT JOIN z dz ON k.DOLocationID = dz.id
"""

ENRICHED_TRIPS_SQL = enriched_trips_sql(ALL_FEEDS_CONFORMED_SQL)

STAGE_ROWS_SQL = borough_pair_summary_sql(ENRICHED_TRIPS_SQL)

MONTHLY_TRIP_ETL_SQL = f"""
SELECT * FROM ({STAGE_ROWS_SQL})
WHERE trip_type = 'yellow-trip-data' AND year = '2024' AND month = '01'
"""

STAGE_STREAM_AGGREGATE_SQL = f"""
SELECT * FROM ({STAGE_ROWS_SQL}) WHERE trip_type = 'yellow-trip-data'
"""

STAGE_TABLE_SCAN_SQL = f"SELECT {_STAGE} FROM trip_summaries"

MERGED_STAGE_SQL = f"""
WITH fresh AS ({STAGE_ROWS_SQL}),
     rebuilt AS (SELECT DISTINCT trip_type, year, month FROM ({ALL_FEEDS_CONFORMED_SQL}))
SELECT {_STAGE} FROM trip_summaries h
WHERE NOT EXISTS (SELECT 1 FROM rebuilt r WHERE r.trip_type = h.trip_type
                  AND r.year = h.year AND r.month = h.month)
UNION ALL SELECT {_STAGE} FROM fresh
"""

REGISTER_STAGE_PARTITIONS_SQL = f"""
SELECT trip_type, year, month, CAST(count(*) AS BIGINT) AS rows
FROM ({MERGED_STAGE_SQL}) GROUP BY trip_type, year, month
"""

_ARRIVALS_PARSED = r"""
SELECT *, replace(object_key, '%3D', '=') AS k FROM trip_arrivals
"""

ARRIVAL_KEY_PARSE_SQL = rf"""
SELECT message_id, event_time, k AS object_key_decoded,
       CASE WHEN len(string_split(k, '/')) >= 2 THEN string_split(k, '/')[2] END AS trip_type,
       nullif(regexp_extract(k, 'year=(\d{{4}})/month=(\d{{2}})', 1), '') AS year,
       nullif(regexp_extract(k, 'year=(\d{{4}})/month=(\d{{2}})', 2), '') AS month,
       string_split(k, '/')[-1] AS file_name,
       regexp_matches(k, 'year=\d{{4}}/month=\d{{2}}') AS valid
FROM ({_ARRIVALS_PARSED})
"""

ARRIVAL_WORKLIST_SQL = f"""
SELECT p.trip_type, p.year, p.month,
       CAST(count(DISTINCT CASE WHEN p.file_name <> '' THEN a.bucket || chr(31) || p.object_key_decoded END)
            AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS notices, max(p.event_time) AS last_event_time
FROM ({ARRIVAL_KEY_PARSE_SQL}) p JOIN trip_arrivals a USING (message_id)
WHERE p.valid GROUP BY p.trip_type, p.year, p.month
"""

_FEED_NAMES = "(" + ", ".join(f"'{f.name}'" for f in FEEDS) + ")"

ARRIVAL_TRIGGERED_INGEST_SQL = f"""
WITH named AS (SELECT DISTINCT trip_type, year, month FROM ({ARRIVAL_KEY_PARSE_SQL})
               WHERE valid AND trip_type IN {_FEED_NAMES})
SELECT s.* FROM ({STAGE_ROWS_SQL}) s JOIN named n
  ON s.trip_type = n.trip_type AND s.year = n.year AND s.month = n.month
"""

ARRIVALS_DEDUP_STREAM_SQL = f"""
SELECT bucket, k AS object_key, sequencer,
       min(event_time) AS first_event_time,
       arg_min(message_id, (event_time, message_id)) AS first_message_id,
       CAST(count(*) AS BIGINT) AS deliveries
FROM ({_ARRIVALS_PARSED}) GROUP BY bucket, k, sequencer
"""

RAW_FILE_PARTITIONS_SQL = r"""
WITH k AS (SELECT object_key FROM yellow_trips UNION ALL SELECT object_key FROM green_trips
           UNION ALL SELECT object_key FROM fhv_trips UNION ALL SELECT object_key FROM fhvhv_trips)
SELECT object_key, string_split(object_key, '/')[2] AS trip_type,
       regexp_extract(object_key, 'year=(\d{4})/month=(\d{2})', 1) AS year,
       regexp_extract(object_key, 'year=(\d{4})/month=(\d{2})', 2) AS month,
       string_split(object_key, '/')[-1] AS file_name, CAST(count(*) AS BIGINT) AS rows
FROM k GROUP BY object_key
"""

TRIP_TIME_RANGE_SQL = f"""
SELECT trip_type, min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup,
       min(dropoff_datetime) AS min_dropoff, max(dropoff_datetime) AS max_dropoff
FROM ({ALL_FEEDS_CONFORMED_SQL}) GROUP BY trip_type
"""

LATE_ROWS_MATRIX_SQL = f"""
SELECT trip_type, year, month, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
       CAST(count(*) AS BIGINT) AS rows
FROM ({ALL_FEEDS_CONFORMED_SQL}) GROUP BY ALL
"""

DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT trip_type, year, month, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       CAST(count(*) AS BIGINT) AS copies
FROM ({ALL_FEEDS_CONFORMED_SQL})
WHERE NOT (pickup_datetime IS NULL AND dropoff_datetime IS NULL AND PULocationID IS NULL
           AND DOLocationID IS NULL)
GROUP BY ALL HAVING count(*) > 1
"""

UNMATCHED_LOCATION_IDS_SQL = f"""
WITH c AS ({ALL_FEEDS_CONFORMED_SQL}), z AS ({ZONE_LOOKUP_SQL}),
     s AS (SELECT trip_type, 'pickup' AS side, PULocationID AS location_id FROM c
           UNION ALL SELECT trip_type, 'dropoff', DOLocationID FROM c)
SELECT trip_type, side, location_id, CAST(count(*) AS BIGINT) AS trips
FROM s WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM z)
GROUP BY ALL
"""

def _with_key(sql: str) -> str:
    head, _, tail = sql.rpartition("FROM ")
    return f"{head.rstrip()}, object_key FROM {tail}"


FEEDS_WITH_KEY_SQL = " UNION ALL ".join(
    f"({_with_key(q)})" for q in ALL_FEEDS_CONFORMED_SQL.split(" UNION ALL ")
)

MISFILED_TRIP_ROWS_SQL = f"""
WITH c AS ({FEEDS_WITH_KEY_SQL}),
     f AS (SELECT *, pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AS t,
                  coalesce(year(pickup_datetime) = CAST(year AS INTEGER)
                           AND month(dropoff_datetime) = CAST(month AS INTEGER), false) AS p,
                  PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AS l
           FROM c)
SELECT object_key, trip_type, year, month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT t) AS BIGINT) AS null_time,
       CAST(count(*) FILTER (WHERE t AND NOT p) AS BIGINT) AS off_period,
       CAST(count(*) FILTER (WHERE t AND p AND NOT l) AS BIGINT) AS no_zone,
       CAST(count(*) FILTER (WHERE t AND p AND l) AS BIGINT) AS kept
FROM f GROUP BY object_key, trip_type, year, month
"""

RUN_ROW_COUNTS_SQL = f"""
WITH c AS ({ALL_FEEDS_CONFORMED_SQL}),
     f AS (SELECT *, coalesce(year(pickup_datetime) = CAST(year AS INTEGER)
                              AND month(dropoff_datetime) = CAST(month AS INTEGER), false) AS p,
                  PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AS l
           FROM c WHERE year IS NOT NULL),
     e AS ({ENRICHED_TRIPS_SQL})
SELECT f.trip_type, f.year, f.month, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE p) AS BIGINT) AS period_rows,
       CAST(count(*) FILTER (WHERE p AND l) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE p AND l) AS BIGINT) AS joined_rows,
       CAST(count(*) FILTER (WHERE p AND l AND VendorID IS NOT NULL) AS BIGINT) AS vendor_rows,
       CAST(coalesce(max(s.n), 0) AS BIGINT) AS stage_rows,
       CAST((SELECT count(*) FROM taxi_zones) AS BIGINT) AS zone_rows
FROM f LEFT JOIN (SELECT trip_type, year, month,
                         count(DISTINCT (coalesce(PUBorough, chr(0)), coalesce(DOBorough, chr(0)))) AS n
                  FROM e GROUP BY ALL) s
  ON f.trip_type = s.trip_type AND f.year = s.year AND f.month = s.month
GROUP BY f.trip_type, f.year, f.month
"""

PROFILE_SHAPE_SQL = " UNION ALL ".join(
    [f"SELECT 'taxi_zones' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
     f"CAST({len(ZONE_TEXT_SCHEMA.fields)} AS INTEGER) AS column_count FROM taxi_zones"]
    + [f"SELECT '{f.table}', CAST(count(*) AS BIGINT), CAST({len(f.schema.fields)} AS INTEGER) "
       f"FROM {f.table}" for f in FEEDS]
)

PREVIEW_ROWS_SQL = (
    "SELECT * FROM yellow_trips ORDER BY "
    + ", ".join(f"{f.name} ASC NULLS FIRST" for f in FEEDS[0].schema.fields)
    + " LIMIT 2"
)

DISTINCT_BOROUGHS_SQL = "SELECT DISTINCT Borough FROM taxi_zones"


def _null_counts(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls FROM {table}"
        for c in columns
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    [_null_counts("taxi_zones", ZONE_TEXT_SCHEMA.fieldNames())]
    + [_null_counts(f.table, f.schema.fieldNames()) for f in FEEDS]
)

_DESCRIBED = (
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
)
_DESCRIBED_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

DESCRIBE_COLUMNS_SQL = "WITH v AS (" + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, false AS is_time FROM yellow_trips"
     for c in _DESCRIBED]
    + [f"SELECT '{c}', CAST(epoch_us({c}) AS DOUBLE), true FROM yellow_trips" for c in _DESCRIBED_TIMES]
) + """)
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN NOT bool_or(is_time) THEN stddev_samp(value) END AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM v GROUP BY column_name
"""


def _status(metric: str) -> str:
    return f"CASE WHEN coalesce({metric}, false) THEN 'Success' ELSE 'Failure' END"


CHECK_SIZE_SQL = f"""
SELECT trip_type, year, month, CAST(count(*) AS DOUBLE) AS metric,
       {_status('count(*) >= 3')} AS constraint_status
FROM ({ALL_FEEDS_CONFORMED_SQL}) GROUP BY trip_type, year, month
"""

CHECK_MIN_SQL = f"""
SELECT trip_type, year, month, CAST(min(passenger_count) AS DOUBLE) AS metric,
       {_status('min(passenger_count) = 0')} AS constraint_status
FROM ({ALL_FEEDS_CONFORMED_SQL}) GROUP BY trip_type, year, month
"""


def _per_column(source: str, columns: list[str], passing: str) -> str:
    return " UNION ALL ".join(
        f"SELECT trip_type, year, month, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {passing.format(c=c)}) AS DOUBLE) / count(*) AS metric, "
        f"{_status(f'count(*) FILTER (WHERE {passing.format(c=c)}) = count(*)')} AS constraint_status "
        f"FROM ({source}) GROUP BY trip_type, year, month"
        for c in columns
    )


CHECK_COMPLETE_SQL = _per_column(
    ALL_FEEDS_CONFORMED_SQL,
    ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "VendorID"],
    "{c} IS NOT NULL",
)

CHECK_NON_NEGATIVE_SQL = _per_column(
    ALL_FEEDS_CONFORMED_SQL, ["trip_distance", "fare_amount", "tip_amount", "total_amount"],
    "{c} IS NULL OR {c} >= 0",
)

CHECK_CONTAINED_IN_SQL = _per_column(
    ENRICHED_TRIPS_SQL, ["PUBorough", "DOBorough"], "{c} IS NULL OR {c} IN " + _BOROUGHS,
)

CHECK_UNIQUENESS_SQL = f"""
WITH k AS (SELECT trip_type, year, month, count(*) AS n
           FROM ({ALL_FEEDS_CONFORMED_SQL})
           WHERE NOT (pickup_datetime IS NULL AND dropoff_datetime IS NULL
                      AND PULocationID IS NULL AND DOLocationID IS NULL)
           GROUP BY trip_type, year, month, pickup_datetime, dropoff_datetime,
                    PULocationID, DOLocationID),
     m AS (SELECT trip_type, year, month,
                  CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / sum(n) AS metric
           FROM k GROUP BY trip_type, year, month),
     g AS (SELECT DISTINCT trip_type, year, month FROM ({ALL_FEEDS_CONFORMED_SQL}))
SELECT g.trip_type, g.year, g.month, m.metric, {_status('m.metric = 1')} AS constraint_status
FROM g LEFT JOIN m ON g.trip_type = m.trip_type AND g.year IS NOT DISTINCT FROM m.year
                  AND g.month IS NOT DISTINCT FROM m.month
"""


def _unique(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / sum(n) AS metric, "
            f"{_status('count(*) FILTER (WHERE n = 1) = sum(n)')} AS constraint_status "
            f"FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})")


CHECK_UNIQUE_SQL = " UNION ALL ".join([
    _unique("taxi_zones", "LocationID"),
    _unique("trip_arrivals", "message_id"),
    _unique("trip_arrivals", "sequencer"),
])

STAGE_HISTORY = "trip_summaries"
_FRESH = f"({STAGE_ROWS_SQL})"
_MERGED = f"({MERGED_STAGE_SQL})"

AVG_DISTANCE_BY_PICKUP_BOROUGH_HISTORY_SQL = AVG_DISTANCE_BY_PICKUP_BOROUGH_SQL.format(stage=STAGE_HISTORY)
AVG_DURATION_BY_DROPOFF_BOROUGH_HISTORY_SQL = AVG_DURATION_BY_DROPOFF_BOROUGH_SQL.format(stage=STAGE_HISTORY)
TRIPS_BY_BOROUGH_AND_MONTH_HISTORY_SQL = TRIPS_BY_BOROUGH_AND_MONTH_SQL.format(stage=STAGE_HISTORY)
REVENUE_PER_TRIP_BY_ROUTE_HISTORY_SQL = REVENUE_PER_TRIP_BY_ROUTE_SQL.format(stage=STAGE_HISTORY)
TRIPS_BY_BOROUGH_AND_MONTH_MERGED_SQL = TRIPS_BY_BOROUGH_AND_MONTH_SQL.format(stage=_MERGED)
REVENUE_PER_TRIP_BY_ROUTE_MERGED_SQL = REVENUE_PER_TRIP_BY_ROUTE_SQL.format(stage=_MERGED)
AVG_DISTANCE_BY_PICKUP_BOROUGH_RAW_MONTHS_SQL = AVG_DISTANCE_BY_PICKUP_BOROUGH_SQL.format(stage=_FRESH)
AVG_DURATION_BY_DROPOFF_BOROUGH_RAW_MONTHS_SQL = AVG_DURATION_BY_DROPOFF_BOROUGH_SQL.format(stage=_FRESH)
TRIPS_MONTH_OVER_MONTH_MERGED_SQL = TRIPS_MONTH_OVER_MONTH_SQL.format(stage=_MERGED)

ZONE_COVERAGE_BY_MONTH_SQL = f"""
SELECT trip_type, year, month, CAST(count(*) AS BIGINT) AS kept_rows,
       CAST(count(PUBorough) AS BIGINT) AS pickup_matched,
       CAST(count(DOBorough) AS BIGINT) AS dropoff_matched,
       count(PUBorough) / count(*) AS pickup_share, count(DOBorough) / count(*) AS dropoff_share
FROM ({ENRICHED_TRIPS_SQL}) GROUP BY trip_type, year, month
"""

STAGE_MONTH_COMPARE_SQL = f"""
WITH fresh AS ({STAGE_ROWS_SQL}),
     rebuilt AS (SELECT DISTINCT trip_type, year, month FROM ({ALL_FEEDS_CONFORMED_SQL})),
     old AS (SELECT h.* FROM trip_summaries h JOIN rebuilt r
             ON h.trip_type = r.trip_type AND h.year = r.year AND h.month = r.month)
SELECT coalesce(n.trip_type, o.trip_type) AS trip_type, coalesce(n.year, o.year) AS year,
       coalesce(n.month, o.month) AS month,
       CASE WHEN n.trip_type IS NOT NULL THEN n.PUBorough ELSE o.PUBorough END AS PUBorough,
       CASE WHEN n.trip_type IS NOT NULL THEN n.DOBorough ELSE o.DOBorough END AS DOBorough,
       o.total_trips AS history_trips, n.total_trips AS fresh_trips,
       o.avg_total_amount AS history_avg_total_amount, n.avg_total_amount AS fresh_avg_total_amount,
       CASE WHEN o.trip_type IS NULL THEN 'new' WHEN n.trip_type IS NULL THEN 'dropped'
            WHEN (o.total_trips, o.avg_trip_distance, o.avg_trip_duration, o.avg_passenger_count,
                  o.avg_total_amount, o.avg_tip_amount, o.avg_fare_amount, o.avg_extra,
                  o.total_trip_distance, o.total_trip_duration)
                 IS DISTINCT FROM
                 (n.total_trips, n.avg_trip_distance, n.avg_trip_duration, n.avg_passenger_count,
                  n.avg_total_amount, n.avg_tip_amount, n.avg_fare_amount, n.avg_extra,
                  n.total_trip_distance, n.total_trip_duration) THEN 'changed'
            ELSE 'same' END AS change
FROM old o FULL OUTER JOIN fresh n
  ON o.trip_type = n.trip_type AND o.year = n.year AND o.month = n.month
 AND o.PUBorough IS NOT DISTINCT FROM n.PUBorough AND o.DOBorough IS NOT DISTINCT FROM n.DOBorough
"""
