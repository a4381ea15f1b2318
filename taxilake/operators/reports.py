"""The four stage reports: distance, duration, monthly volume and revenue per trip.

Reports read the stage table, never raw trips: they combine the stored,
already rounded per-group totals and means. The DuckDB SQL constants below
state the same results over a ``trip_summaries`` view and are used as test
oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.exact import hundredths, rounded_ratio

# Trips a route needs, strictly more than, to appear in the revenue report.
MIN_ROUTE_TRIPS = 100


def avg_distance_by_pickup_borough(stage: DataFrame) -> DataFrame:
    """Mean trip distance per pickup borough: stored distance totals over trip counts.

    The counts skip trips without a vendor while the distance totals do not,
    so the value can exceed the true mean; it is the figure the stage design
    defines. A zero or null trip count gives null.
    """
    return (
        stage.groupBy(F.col("PUBorough").alias("pickup_borough"))
        .agg(rounded_ratio(F.sum(hundredths(F.col("total_trip_distance"))),
                           F.sum("total_trips") * 100).alias("avg_trip_distance"))
        .orderBy(F.desc_nulls_last("avg_trip_distance"), F.asc_nulls_last("pickup_borough"))
    )


def avg_duration_by_dropoff_borough(stage: DataFrame) -> DataFrame:
    """Mean trip duration in minutes per dropoff borough, from the stored totals."""
    return (
        stage.groupBy(F.col("DOBorough").alias("dropoff_borough"))
        .agg(rounded_ratio(F.sum(hundredths(F.col("total_trip_duration"))),
                           F.sum("total_trips") * 100).alias("avg_trip_duration"))
        .orderBy(F.desc_nulls_last("avg_trip_duration"), F.asc_nulls_last("dropoff_borough"))
    )


def trips_by_borough_and_month(stage: DataFrame) -> DataFrame:
    """Trips per pickup borough and ``YYYY-MM`` month, all feeds together."""
    return (
        stage.groupBy("PUBorough", "year", "month")
        .agg(F.sum("total_trips").alias("total_trips"))
        .orderBy("year", "month", F.desc("total_trips"), F.asc_nulls_last("PUBorough"))
        .select(
            F.col("PUBorough").alias("pickup_borough"),
            F.concat_ws("-", "year", "month").alias("year_month"),
            "total_trips",
        )
    )


def revenue_per_trip_by_route(stage: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Trip-weighted mean revenue per feed and borough pair, for routes with over ``min_trips`` trips.

    Each stage row's stored (rounded) mean total amount is weighted by its
    trip count. Rows without a mean are skipped in the numerator only, so a
    for-hire feed, which has no amounts, gives null. Every qualifying route is
    returned; there is no limit.
    """
    return (
        stage.groupBy(
            F.col("trip_type").alias("vehicle_type"),
            F.col("PUBorough").alias("pickup_borough"),
            F.col("DOBorough").alias("dropoff_borough"),
        )
        .agg(
            F.sum(hundredths(F.col("avg_total_amount")) * F.col("total_trips")).alias("_revenue"),
            F.sum("total_trips").alias("_trips"),
        )
        .where(F.col("_trips") > min_trips)
        .select(
            "vehicle_type", "pickup_borough", "dropoff_borough",
            rounded_ratio(F.col("_revenue"), F.col("_trips") * 100).alias("avg_revenue_per_trip"),
        )
        .orderBy(F.desc_nulls_last("avg_revenue_per_trip"), F.asc_nulls_last("vehicle_type"),
                 F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("dropoff_borough"))
    )


# DuckDB statements of the same reports over a stage relation ``{stage}``
# (a view name or a parenthesised query); test oracles. The exact rounding is
# written with integers: for a sum S of hundredths and a divisor N,
# sign(S) * ((2|S| + N) // 2N) / 100.
AVG_DISTANCE_BY_PICKUP_BOROUGH_SQL = """
WITH g AS (
  SELECT PUBorough AS pickup_borough,
         sum(CAST(round(total_trip_distance * 100) AS BIGINT)) AS s,
         sum(total_trips) AS n
  FROM {stage} GROUP BY PUBorough)
SELECT pickup_borough,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END
         AS avg_trip_distance
FROM g ORDER BY avg_trip_distance DESC NULLS LAST, pickup_borough
"""

AVG_DURATION_BY_DROPOFF_BOROUGH_SQL = """
WITH g AS (
  SELECT DOBorough AS dropoff_borough,
         sum(CAST(round(total_trip_duration * 100) AS BIGINT)) AS s,
         sum(total_trips) AS n
  FROM {stage} GROUP BY DOBorough)
SELECT dropoff_borough,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END
         AS avg_trip_duration
FROM g ORDER BY avg_trip_duration DESC NULLS LAST, dropoff_borough
"""

TRIPS_BY_BOROUGH_AND_MONTH_SQL = """
SELECT PUBorough AS pickup_borough, year || '-' || month AS year_month,
       CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM {stage} GROUP BY PUBorough, year, month
ORDER BY year, month, total_trips DESC, pickup_borough
"""

REVENUE_PER_TRIP_BY_ROUTE_SQL = """
WITH g AS (
  SELECT trip_type AS vehicle_type, PUBorough AS pickup_borough, DOBorough AS dropoff_borough,
         sum(CAST(round(avg_total_amount * 100) AS BIGINT) * total_trips) AS s,
         sum(total_trips) AS n
  FROM {stage} GROUP BY trip_type, PUBorough, DOBorough)
SELECT vehicle_type, pickup_borough, dropoff_borough,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END
         AS avg_revenue_per_trip
FROM g WHERE n > 100
ORDER BY avg_revenue_per_trip DESC NULLS LAST, vehicle_type, pickup_borough, dropoff_borough
"""


def trips_month_over_month(stage: DataFrame) -> DataFrame:
    """Trips per feed and month with the previous month's trips and the change.

    The stage rows are first summed per feed-month (a few rows per month), so
    the ordered window per feed runs over one row per month, however many
    trips a feed has. ``previous_trips`` is null for a feed's first month and
    when the previous stored month is not the calendar month before.
    """
    monthly = stage.groupBy("trip_type", "year", "month").agg(
        F.sum("total_trips").alias("total_trips"))
    order = Window.partitionBy("trip_type").orderBy("year", "month")
    index = F.col("year").cast("int") * 12 + F.col("month").cast("int")
    prev_index = F.lag(index).over(order)
    prev_trips = F.lag("total_trips").over(order)
    with_prev = monthly.select(
        "trip_type", "year", "month", "total_trips",
        F.when(prev_index == index - 1, prev_trips).alias("previous_trips"),
    )
    return with_prev.select(
        "*", (F.col("total_trips") - F.col("previous_trips")).alias("change"),
    ).orderBy("trip_type", "year", "month")


def trip_subtotals(stage: DataFrame) -> DataFrame:
    """Trips, distance and duration for every combination of feed, month and pickup borough.

    ``per_feed``, ``per_month`` and ``per_borough`` tell which columns a row is for, so
    a null borough of trips without one differs from the subtotal of all boroughs.
    Sums are those of the stored values, and null where all of these are.
    """
    levels = {"per_feed": "trip_type", "per_month": "year_month", "per_borough": "pickup_borough"}
    rows = stage.select("trip_type", F.concat_ws("-", "year", "month").alias("year_month"), F.col("PUBorough").alias("pickup_borough"),
                        "total_trips", *[hundredths(F.col(c)).alias(c) for c in ("total_trip_distance", "total_trip_duration")])
    return rows.cube(*levels.values()).agg(
        *[(F.grouping(c) == 0).alias(name) for name, c in levels.items()], F.sum("total_trips").alias("total_trips"),
        (F.sum("total_trip_distance") / 100).alias("total_trip_distance"), (F.sum("total_trip_duration") / 100).alias("total_trip_duration"),
    ).select(*levels, *levels.values(), "total_trips", "total_trip_distance", "total_trip_duration")


# DuckDB statement of :func:`trip_subtotals` over a stage relation ``{stage}``.
TRIP_SUBTOTALS_SQL = """
SELECT grouping(trip_type) = 0 AS per_feed, grouping(year_month) = 0 AS per_month, grouping(PUBorough) = 0 AS per_borough,
       trip_type, year_month, PUBorough AS pickup_borough, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       CAST(sum(CAST(total_trip_distance AS DECIMAL(18, 2))) AS DOUBLE) AS total_trip_distance,
       CAST(sum(CAST(total_trip_duration AS DECIMAL(18, 2))) AS DOUBLE) AS total_trip_duration
FROM (SELECT *, year || '-' || month AS year_month FROM {stage}) GROUP BY CUBE (trip_type, year_month, PUBorough)
"""


# DuckDB statement of :func:`trips_month_over_month` over a stage relation ``{stage}``.
TRIPS_MONTH_OVER_MONTH_SQL = """
WITH m AS (SELECT trip_type, year, month, CAST(sum(total_trips) AS BIGINT) AS total_trips
           FROM {stage} GROUP BY trip_type, year, month),
     w AS (SELECT *, lag(CAST(year AS INTEGER) * 12 + CAST(month AS INTEGER))
                       OVER (PARTITION BY trip_type ORDER BY year, month) AS prev_index,
                  lag(total_trips) OVER (PARTITION BY trip_type ORDER BY year, month) AS prev_trips
           FROM m)
SELECT trip_type, year, month, total_trips,
       CASE WHEN prev_index = CAST(year AS INTEGER) * 12 + CAST(month AS INTEGER) - 1
            THEN prev_trips END AS previous_trips,
       total_trips - CASE WHEN prev_index = CAST(year AS INTEGER) * 12 + CAST(month AS INTEGER) - 1
                          THEN prev_trips END AS change
FROM w ORDER BY trip_type, year, month
"""
