"""DuckDB statements of the demand, revenue and monitoring jobs; test oracles like those of ``job_sql``."""

from __future__ import annotations

from taxilake.operators.pooling import POOLABLE_SQL
from taxilake.operators.release import RELEASABLE_SQL
from taxilake.plans.job_sql import ENRICHED_TRIPS_SQL
from taxilake.sources.feeds import ALL_FEEDS_CONFORMED_SQL


def _mean(total: str, count: str) -> str:
    """``total / count`` of whole numbers, rounded half away from zero to 2 places."""
    return (f"CASE WHEN {count} > 0 THEN CAST(sign({total}) * ((200 * abs({total}) + {count}) // (2 * {count})) "
            "AS DOUBLE) / 100 END")


BUSIEST_ZONE_ROUTES_SQL = f"""
WITH e AS ({ENRICHED_TRIPS_SQL}),
r AS (SELECT trip_type, PUBorough, PULocationID, DOLocationID, count(*) AS trips FROM e GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY trip_type, PUBorough ORDER BY trips DESC, PULocationID, DOLocationID) AS route_rank,
             trips / sum(trips) OVER (PARTITION BY trip_type, PUBorough) AS share FROM r),
z AS (SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS id, min(Zone) AS Zone FROM taxi_zones GROUP BY 1)
SELECT trip_type, PUBorough, route_rank, PULocationID, DOLocationID, p.Zone AS PUZone, d.Zone AS DOZone, trips, share
FROM k LEFT JOIN z p ON PULocationID = p.id LEFT JOIN z d ON DOLocationID = d.id WHERE route_rank <= 10
"""

HOURLY_DEMAND_SQL = f"""
WITH e AS (SELECT trip_type, PUBorough, date_trunc('hour', pickup_datetime) AS hour FROM ({ENRICHED_TRIPS_SQL})),
c AS (SELECT trip_type, coalesce(PUBorough, '?') AS b, hour, count(*) AS trips FROM e GROUP BY ALL),
s AS (SELECT trip_type, min(hour) AS first, max(hour) AS last FROM e GROUP BY 1),
g AS (SELECT b.trip_type, b.b, first, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour
      FROM (SELECT DISTINCT trip_type, b FROM c) b JOIN s USING (trip_type))
SELECT g.trip_type, nullif(g.b, '?') AS PUBorough, g.hour, coalesce(c.trips, 0) AS trips,
       CASE WHEN g.hour - INTERVAL 168 HOUR >= first THEN coalesce(w.trips, 0) END AS trips_week_before
FROM g LEFT JOIN c ON c.trip_type = g.trip_type AND c.b = g.b AND c.hour = g.hour
LEFT JOIN c w ON w.trip_type = g.trip_type AND w.b = g.b AND w.hour = g.hour - INTERVAL 168 HOUR
"""

# Every instant at which the count can peak is a pickup or the day's midnight.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH e AS (SELECT trip_type, coalesce(PUBorough, '?') AS b, pickup_datetime AS p, dropoff_datetime AS d
           FROM ({ENRICHED_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime),
i AS (SELECT trip_type, b, p AS moment FROM e UNION SELECT trip_type, b, CAST(CAST(p AS DATE) AS TIMESTAMP) FROM e),
up AS (SELECT DISTINCT trip_type, b, p AS moment, count(*) OVER (PARTITION BY trip_type, b ORDER BY p) AS n FROM e),
down AS (SELECT DISTINCT trip_type, b, d AS moment, count(*) OVER (PARTITION BY trip_type, b ORDER BY d) AS n FROM e),
n AS (SELECT i.trip_type, i.b, i.moment, coalesce(up.n, 0) - coalesce(down.n, 0) AS under_way FROM i
      ASOF LEFT JOIN up ON i.trip_type = up.trip_type AND i.b = up.b AND i.moment >= up.moment
      ASOF LEFT JOIN down ON i.trip_type = down.trip_type AND i.b = down.b AND i.moment >= down.moment),
k AS (SELECT *, row_number() OVER (PARTITION BY trip_type, b, CAST(moment AS DATE) ORDER BY under_way DESC, moment) AS place FROM n),
t AS (SELECT trip_type, b, CAST(p AS DATE) AS day, count(*) AS started FROM e GROUP BY ALL)
SELECT t.trip_type, nullif(t.b, '?') AS PUBorough, t.day, started AS trips_started, CAST(under_way AS BIGINT) AS peak_trips, moment AS peak_time
FROM t JOIN k ON k.trip_type = t.trip_type AND k.b = t.b AND CAST(k.moment AS DATE) = t.day AND place = 1
"""


def _trimmed(value: str, name: str) -> str:
    return f"""SELECT trip_type, a, b, sum({name}) AS total, count(*) AS kept FROM (
  SELECT trip_type, a, b, {value} AS {name}, row_number() OVER w AS place, count(*) OVER (PARTITION BY trip_type, a, b) AS n
  FROM e WHERE {value} IS NOT NULL WINDOW w AS (PARTITION BY trip_type, a, b ORDER BY {value}))
WHERE place > n // 100 AND place <= n - n // 100 GROUP BY ALL"""


TYPICAL_ROUTE_MEASURES_SQL = f"""
WITH e AS (SELECT *, coalesce(PUBorough, '?') AS a, coalesce(DOBorough, '?') AS b FROM ({ENRICHED_TRIPS_SQL})),
far AS ({_trimmed("CAST(round(trip_distance * 100) AS BIGINT)", "hundredths")}),
long AS ({_trimmed("CAST(round(trip_duration * 60) AS BIGINT)", "seconds")}),
g AS (SELECT trip_type, a, b, count(*) AS trips FROM e GROUP BY ALL)
SELECT trip_type, nullif(a, '?') AS PUBorough, nullif(b, '?') AS DOBorough, trips,
       {_mean("far.total", "(far.kept * 100)")} AS typical_distance, {_mean("long.total", "(long.kept * 60)")} AS typical_duration
FROM g LEFT JOIN far USING (trip_type, a, b) LEFT JOIN long USING (trip_type, a, b)
"""

HIGH_VOLUME_REVENUE_BY_ROUTE_SQL = f"""
WITH z AS (SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS id, min(Borough) AS Borough FROM taxi_zones GROUP BY 1),
t AS (SELECT *, regexp_extract(object_key, 'year=([0-9]{{4}})/month=([0-9]{{2}})', 1) AS year,
             regexp_extract(object_key, 'year=([0-9]{{4}})/month=([0-9]{{2}})', 2) AS month FROM fhvhv_trips),
v AS (SELECT t.year, t.month, hvfhs_license_num, p.Borough AS PUBorough, d.Borough AS DOBorough,
             CAST(round(100 * (base_passenger_fare + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
               + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0))) AS BIGINT) AS revenue,
             CAST(round(driver_pay * 100) AS BIGINT) AS pay,
             CAST(floor(epoch(pickup_datetime)) - floor(epoch(request_datetime)) AS BIGINT) AS wait
      FROM t LEFT JOIN z p ON PULocationID = p.id LEFT JOIN z d ON DOLocationID = d.id
      WHERE t.year <> '' AND year(pickup_datetime) = CAST(nullif(t.year, '') AS INTEGER)
        AND month(dropoff_datetime) = CAST(nullif(t.month, '') AS INTEGER)
        AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
SELECT year, month, hvfhs_license_num, PUBorough, DOBorough, count(*) AS trips,
       {_mean("sum(revenue)", "(count(revenue) * 100)")} AS avg_revenue_per_trip,
       {_mean("sum(pay)", "(count(pay) * 100)")} AS avg_driver_pay, {_mean("sum(wait)", "(count(wait) * 60)")} AS avg_wait_minutes
FROM v GROUP BY ALL
"""

# Charges and refunds are numbered among their equals; equal numbers cancel.
REFUNDS_NETTED_SQL = """
WITH y AS (
  SELECT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS a, DOLocationID AS b, total_amount AS t FROM yellow_trips
  UNION ALL SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount FROM yellow_trips_alt),
n AS (SELECT *, t > 0 AS charge, row_number() OVER (PARTITION BY VendorID, p, d, a, b, t) AS i,
             count(*) FILTER (t < 0) OVER (PARTITION BY VendorID, p, d, a, b, abs(t)) AS refunds,
             count(*) FILTER (t > 0) OVER (PARTITION BY VendorID, p, d, a, b, abs(t)) AS charges FROM y WHERE t <> 0)
SELECT strftime(p, '%Y-%m') AS pickup_month, CAST(VendorID AS BIGINT) AS VendorID,
       count(*) FILTER (charge) AS charges, count(*) FILTER (NOT charge) AS refunds,
       count(*) FILTER (charge AND i <= refunds) AS pairs, count(*) FILTER (NOT charge AND i > charges) AS open_refunds,
       count(*) FILTER (charge AND i > refunds) AS net_trips,
       coalesce(CAST(sum(CAST(round(t * 100) AS BIGINT)) FILTER (charge AND i > refunds) AS DOUBLE) / 100, 0) AS net_revenue
FROM n GROUP BY 1, 2
"""

_COMPLETE = ("pickup_datetime", "dropoff_datetime", "VendorID", "PULocationID", "DOLocationID", "passenger_count",
             "trip_distance", "fare_amount", "extra", "tip_amount", "total_amount")
_AMOUNTS = ("passenger_count", "trip_distance", "fare_amount", "extra", "tip_amount", "total_amount")
_CODES = ("VendorID", "PULocationID", "DOLocationID")


def _previous_month_checks() -> str:
    def part(column: str, constraint: str, met: str, derived: str) -> str:
        return f"""SELECT trip_type, year, month, '{column}' AS column_name, '{constraint}' AS "constraint",
  (SELECT count(*) FILTER ({met}) / count(*) FROM c WHERE c.trip_type = m.trip_type AND c.moment = m.moment) AS metric
FROM m WHERE (SELECT {derived} FROM c WHERE c.trip_type = m.trip_type AND c.moment = m.moment - 1)"""

    parts = [part(c, "Completeness", f"{c} IS NOT NULL", f"count(*) > 0 AND count({c}) = count(*)") for c in _COMPLETE]
    parts += [part(c, "NonNegative", f"{c} IS NULL OR {c} >= 0", f"min({c}) >= 0") for c in _AMOUNTS]
    for c in _CODES:
        parts.append(f"""SELECT trip_type, year, month, '{c}', 'ContainedIn', count(*) FILTER ({c} IS NULL OR known) / count(*)
FROM (SELECT c.*, (c.trip_type, c.moment - 1, {c}) IN (SELECT (trip_type, moment, {c}) FROM c WHERE {c} IS NOT NULL) AS known FROM c)
WHERE (trip_type, moment - 1) IN (SELECT (trip_type, moment) FROM c WHERE {c} IS NOT NULL) GROUP BY 1, 2, 3""")
    return " UNION ALL ".join(parts)


CHECKS_FROM_PREVIOUS_MONTH_SQL = f"""
WITH c AS (SELECT *, CAST(year AS INTEGER) * 12 + CAST(month AS INTEGER) AS moment FROM ({ALL_FEEDS_CONFORMED_SQL}) WHERE year IS NOT NULL),
m AS (SELECT DISTINCT trip_type, year, month, moment FROM c)
SELECT *, CASE WHEN metric = 1 THEN 'Success' ELSE 'Failure' END AS constraint_status FROM ({_previous_month_checks()})
"""

LAKE_RECONCILIATION_SQL = """
WITH n AS (SELECT DISTINCT replace(object_key, '%3D', '=') AS k FROM trip_arrivals WHERE object_key NOT LIKE '%/'),
r AS (SELECT object_key AS k, count(*) AS rows FROM (
  SELECT object_key FROM yellow_trips UNION ALL SELECT object_key FROM yellow_trips_alt UNION ALL SELECT object_key FROM green_trips
  UNION ALL SELECT object_key FROM fhv_trips UNION ALL SELECT object_key FROM fhvhv_trips) GROUP BY 1),
f AS (SELECT coalesce(n.k, r.k) AS k, n.k IS NOT NULL AS told, r.k IS NOT NULL AS came, coalesce(rows, 0) AS rows FROM n FULL JOIN r ON n.k = r.k),
p AS (SELECT split_part(k, '/', 2) AS trip_type, regexp_extract(k, 'year=([0-9]{4})/month=([0-9]{2})', 1) AS year,
             regexp_extract(k, 'year=([0-9]{4})/month=([0-9]{2})', 2) AS month, told, came, rows, 0 AS stage FROM f
      UNION ALL SELECT trip_type, year, month, false, false, 0, 1 FROM trip_summaries),
d AS (SELECT *, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS moment FROM p WHERE year <> '' AND month BETWEEN '01' AND '12'),
g AS (SELECT trip_type, CAST(unnest(generate_series(min(moment), max(moment), INTERVAL 1 MONTH)) AS DATE) AS moment FROM d GROUP BY 1)
SELECT g.trip_type, strftime(g.moment, '%Y') AS year, strftime(g.moment, '%m') AS month,
       count(*) FILTER (told) AS announced_files, count(*) FILTER (came) AS arrived_files,
       count(*) FILTER (told AND NOT came) AS missing_files, count(*) FILTER (came AND NOT told) AS unannounced_files,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS raw_rows, CAST(coalesce(sum(stage), 0) AS BIGINT) AS stage_rows
FROM g LEFT JOIN d ON d.trip_type = g.trip_type AND d.moment = g.moment GROUP BY ALL
"""

POOLABLE_TRIPS_SQL = POOLABLE_SQL.format(enriched=f"({ENRICHED_TRIPS_SQL})")

RELEASABLE_TRIP_COUNTS_SQL = RELEASABLE_SQL.format(enriched=f"({ENRICHED_TRIPS_SQL})")
