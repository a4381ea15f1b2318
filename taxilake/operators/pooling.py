"""Trips that could have shared a cab."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.operators.trips import with_boroughs

# Two parties can share a cab if they are picked up within five minutes.
WAIT_MICROS = 5 * 60 * 1_000_000
HOUR_MICROS = 3_600_000_000
# About how many trips one task sorts.
TASK_TRIPS = 1 << 18

_ROUTE = ("trip_type", "PULocationID", "DOLocationID")
_PICKUP = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', pickup_datetime)"


def _runs(spans: DataFrame, *within: str) -> DataFrame:
    """Join ``spans`` (first, last, trips) of a route that follow each other within the wait."""
    order = Window.partitionBy(*_ROUTE, *within).orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) > WAIT_MICROS, F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    return numbered.groupBy(*_ROUTE, *within, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")).drop("run")


def poolable_trips(trips: DataFrame, lookup: DataFrame, at_most: int | None = None) -> DataFrame:
    """How many trips each feed and borough pair would save if two parties shared a cab.

    Two trips can share if they have the same feed and zones and are picked up at
    most five minutes apart; each shares with one other at most. Rows with equal
    feed, times and zones are one trip. ``trips`` are located trips with a pickup time, ``lookup``
    has one borough per zone id. ``at_most`` bounds the number of trips, which are
    counted if it is not given.

    In a run of n trips, each within the wait of the one before, pairing
    neighbours saves n // 2, and no two runs can share. Runs are found within
    each hour first and joined across hours after, so a busy route is spread
    over as many tasks as it has hours. The number of tasks follows that of the
    trips, so none needs more memory when there are more trips.
    """
    tasks = (trips.count() if at_most is None else at_most) // TASK_TRIPS + 1
    spread = trips.select(*_ROUTE, F.expr(_PICKUP).alias("first"), "dropoff_datetime").withColumn(
        "hour", F.expr(f"first div {HOUR_MICROS}")).repartition(tasks, *_ROUTE, "hour")
    # Equal trips follow each other; only the first of them counts.
    order = Window.partitionBy(*_ROUTE, "hour").orderBy("first", "dropoff_datetime")
    repeats = F.struct("first", "dropoff_datetime").eqNullSafe(F.lag(F.struct("first", "dropoff_datetime")).over(order))
    counted = spread.select(*_ROUTE, "hour", "first", F.col("first").alias("last"), (~repeats).cast("long").alias("trips"))
    hours = _runs(counted, "hour").drop("hour").repartition(tasks, *_ROUTE)
    routes = _runs(hours).groupBy(*_ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("saved"))
    return with_boroughs(routes, lookup).groupBy("trip_type", "PUBorough", "DOBorough").agg(
        F.sum("trips").alias("trips"), F.sum("saved").alias("saved_trips"), (F.sum("saved") / F.sum("trips")).alias("saved_share"))


# DuckDB statement over enriched trips named ``enriched``; a test oracle for :func:`poolable_trips`.
POOLABLE_SQL = """
WITH t AS (SELECT DISTINCT trip_type, PULocationID, DOLocationID, PUBorough, DOBorough, pickup_datetime AS p, dropoff_datetime FROM {enriched}),
g AS (SELECT *, coalesce(p - lag(p) OVER w > INTERVAL 5 MINUTE, true) AS apart FROM t
      WINDOW w AS (PARTITION BY trip_type, PULocationID, DOLocationID ORDER BY p)),
r AS (SELECT *, sum(apart::INT) OVER (PARTITION BY trip_type, PULocationID, DOLocationID ORDER BY p) AS run FROM g),
n AS (SELECT trip_type, PUBorough, DOBorough, count(*) AS trips FROM r GROUP BY trip_type, PUBorough, DOBorough, PULocationID, DOLocationID, run)
SELECT trip_type, PUBorough, DOBorough, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS saved_trips,
       sum(trips // 2) / sum(trips) AS saved_share
FROM n GROUP BY trip_type, PUBorough, DOBorough
"""
