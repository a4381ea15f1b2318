"""Raw trips stored for reading by pickup zone and pickup time.

Layout: ``<path>/trips-<id>/trip_type=<feed>/part-*.parquet``, one ``trips-<id>`` folder
per finished or broken write, and ``<path>/versions``, which names the finished ones.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.exact import hundredths
from taxilake.schemas import CONFORMED_COLUMNS, CONFORMED_SCHEMA

# About 100 MB of trips.
ROWS_PER_FILE = 4_000_000
# Rows of the smallest unit that a reader can skip.
ROWS_PER_PAGE = 2_048

_VERSIONS = "number int, folder string"
_KEY_BITS = 16


def _interleaved(first: Column, second: Column) -> Column:
    """The lowest bits of two whole numbers in turn, so that rows close in both lie close together."""
    bits = [F.shiftleft(F.shiftright(value, bit).bitwiseAND(1), 2 * bit + place)
            for bit in range(_KEY_BITS) for place, value in enumerate((first.cast("long"), second.cast("long")))]
    return sum(bits[1:], bits[0])


def pickup_week(pickup: Column) -> Column:
    """The Monday on or before the day of ``pickup``."""
    return F.date_sub(F.next_day(pickup.cast("date"), "Mon"), 7)


def _versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_VERSIONS).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _VERSIONS)


def write_trip_store(trips: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Store conformed trips in place of those that ``path`` held, and return their folder.

    Rows are range-partitioned by feed and by pickup zone and week with their bits
    interleaved, so a file covers few zones and few weeks. A zone and week with more trips
    than a file holds is split by pickup time, and equal times by place in the input.
    Values that don't fit the key, or are null, only affect where a row lies.

    Readers see the old trips until all new ones are written. Replaced folders stay until
    someone removes them, so running reads can end.
    """
    spark = trips.sparkSession
    last = _versions(spark, path).agg(F.max("number")).first()[0] or 0
    files = max(1, ceil(trips.count() / rows_per_file))
    week = F.floor(F.datediff(pickup_week(F.col("pickup_datetime")), F.lit("1970-01-05").cast("date")) / 7)
    largest = 2 ** _KEY_BITS - 1
    near = [F.least(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)), F.lit(largest)) for value in (F.col("PULocationID"), week)]
    order = ["trip_type", "_near", "PULocationID", "pickup_datetime"]
    folder = f"trips-{uuid.uuid4().hex[:12]}"
    trips.select(*CONFORMED_COLUMNS, _interleaved(*near).alias("_near"), F.monotonically_increasing_id().alias("_place")).repartitionByRange(
        files, *order, "_place").sortWithinPartitions(*order).drop("_near", "_place").write.partitionBy("trip_type").option(
        "parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(f"{path}/{folder}")
    spark.createDataFrame([(last + 1, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{folder}"


def read_trip_store(spark: SparkSession, path: str) -> DataFrame:
    """The conformed trips of the last finished write."""
    last = _versions(spark, path).agg(F.max_by("folder", "number")).first()[0]
    if last is None:
        raise FileNotFoundError(f"no trips have been stored in {path}")
    return spark.read.schema(CONFORMED_SCHEMA).parquet(f"{path}/{last}").select(*CONFORMED_COLUMNS)


def zone_weeks(trips: DataFrame) -> DataFrame:
    """Trips, first and last pickup and exact revenue per feed, pickup zone and week."""
    return trips.groupBy("trip_type", "PULocationID", pickup_week(F.col("pickup_datetime")).alias("week")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup"),
        (F.sum(hundredths(F.col("total_amount"))) / 100).alias("revenue"))


# DuckDB statement over conformed trips named ``trips``; a test oracle for :func:`zone_weeks`.
ZONE_WEEKS_SQL = """
SELECT trip_type, PULocationID, CAST(date_trunc('week', pickup_datetime) AS DATE) AS week, count(*) AS trips,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM {trips} GROUP BY ALL
"""
