"""Trip counts that can be published without pointing at single passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.operators.trips import with_boroughs
from taxilake.schemas import PARTITION_KEYS

LEAST_TRIPS = 10


def releasable_counts(trips: DataFrame, lookup: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """Monthly trip counts, each as fine as ``least`` trips behind every number allow.

    Trips are counted per zone pair (level ``zones``). Those of pairs with fewer
    than ``least`` trips are counted again per pickup zone and dropoff borough
    (``pickup_zone``), what is still too few per borough pair (``boroughs``), and
    the rest is not published. No trip counts twice, and rows with equal feed,
    month, times and zones are one trip. An unknown borough is a value like others.

    ``trips`` are located trips, ``lookup`` has one borough per zone id. All levels
    work on the counts per zone pair.
    """
    times = ("pickup_datetime", "dropoff_datetime")
    pair = (*PARTITION_KEYS, "PULocationID", "DOLocationID")
    counts = with_boroughs(trips.select(*pair, *times).distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("trips")), lookup)

    def left_over(*group: str):
        return F.sum(F.when(F.col("level").isNull(), F.col("trips"))).over(Window.partitionBy(*PARTITION_KEYS, *group))

    levels = counts.withColumn("level", F.when(F.col("trips") >= least, "zones"))
    for level, group in (("pickup_zone", ("PULocationID", "DOBorough")), ("boroughs", ("PUBorough", "DOBorough"))):
        levels = levels.withColumn("group_trips", left_over(*group)).withColumn(
            "level", F.coalesce("level", F.when(F.col("group_trips") >= least, level)))
    return levels.where("level IS NOT NULL").groupBy(
        *PARTITION_KEYS, "level", F.expr("CASE WHEN level <> 'boroughs' THEN PULocationID END").alias("PULocationID"),
        F.expr("CASE WHEN level = 'zones' THEN DOLocationID END").alias("DOLocationID"), "PUBorough", "DOBorough",
    ).agg(F.sum("trips").alias("trips"))


# DuckDB statement over enriched trips named ``enriched``; a test oracle for :func:`releasable_counts`.
RELEASABLE_SQL = """
WITH t AS (SELECT DISTINCT trip_type, year, month, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, PUBorough, DOBorough FROM {enriched}),
a AS (SELECT *, count(*) OVER (PARTITION BY trip_type, year, month, PULocationID, DOLocationID) AS n FROM t),
b AS (SELECT *, count(*) OVER (PARTITION BY trip_type, year, month, PULocationID, DOBorough) AS m FROM a WHERE n < 10),
c AS (SELECT *, count(*) OVER (PARTITION BY trip_type, year, month, PUBorough, DOBorough) AS k FROM b WHERE m < 10)
SELECT trip_type, year, month, 'zones' AS level, PULocationID, DOLocationID, PUBorough, DOBorough, count(*) AS trips FROM a WHERE n >= 10 GROUP BY ALL
UNION ALL
SELECT trip_type, year, month, 'pickup_zone', PULocationID, NULL, PUBorough, DOBorough, count(*) FROM b WHERE m >= 10 GROUP BY ALL
UNION ALL
SELECT trip_type, year, month, 'boroughs', NULL, NULL, PUBorough, DOBorough, count(*) FROM c WHERE k >= 10 GROUP BY ALL
"""
