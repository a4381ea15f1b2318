"""Trip steps of the monthly load: period filter, location filter, duration, boroughs.

Every step takes and returns a conformed trip DataFrame (see
:data:`taxilake.schemas.CONFORMED_COLUMNS`), so a month, a whole feed or all
feeds at once flow through the same plan; the file month travels with each
row in ``year`` and ``month``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.time import duration_minutes, in_file_period
from taxilake.operators.joins import broadcast_if_small
from taxilake.schemas import CONFORMED_COLUMNS, ENRICHED_COLUMNS, PARTITION_KEYS


def period_rule() -> Column:
    """The row-level period rule against the row's own file month."""
    return in_file_period(F.col("pickup_datetime"), F.col("dropoff_datetime"),
                          F.col("year"), F.col("month"))


def located_rule() -> Column:
    """Both zone ids present."""
    return F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()


def filter_period(trips: DataFrame) -> DataFrame:
    """Keep trips whose pickup year and dropoff month equal the file's year and month.

    A null timestamp drops the row. Trips that start in one month and end in
    the next are dropped from both, exactly as the monthly load always has.
    """
    return trips.where(period_rule())


def filter_located(trips: DataFrame) -> DataFrame:
    """Drop trips without a pickup or a dropoff zone id (unknown ids are kept)."""
    return trips.where(located_rule())


def select_month(trips: DataFrame, trip_type: str, year: str, month: str) -> DataFrame:
    """Rows of one feed-month, with predicates the Parquet scan can use.

    Besides the equality on the file month, the pickup year becomes a
    half-open timestamp range, which is pushed into the scan and lets row
    groups be skipped; ``year(pickup) = y`` alone would push only a null check.
    """
    y = int(year)
    start = F.lit(date(y, 1, 1).isoformat()).cast("timestamp_ntz")
    end = F.lit(date(y + 1, 1, 1).isoformat()).cast("timestamp_ntz")
    return trips.where(
        (F.col("trip_type") == trip_type)
        & (F.col("year") == year)
        & (F.col("month") == month)
    ).where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end))


def with_trip_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration`` in minutes from whole-second wall-clock times."""
    return trips.withColumn(
        "trip_duration", duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )


def _side(lookup: DataFrame, prefix: str) -> DataFrame:
    return lookup.select(
        F.col("LocationID").alias(f"_{prefix}_zone"), F.col("Borough").alias(f"{prefix}Borough")
    )


def with_pickup_borough(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``PUBorough`` by a left join of ``PULocationID`` to the lookup.

    ``lookup`` has one row per integer ``LocationID`` (see
    :func:`taxilake.sources.zones.borough_lookup`), so every trip appears
    once; an unmatched id gives a null borough.
    """
    side = broadcast_if_small(_side(lookup, "PU"))
    return trips.join(side, trips["PULocationID"] == side["_PU_zone"], "left").drop("_PU_zone")


def with_dropoff_borough(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``DOBorough`` by a left join of ``DOLocationID`` to the same lookup."""
    side = broadcast_if_small(_side(lookup, "DO"))
    return trips.join(side, trips["DOLocationID"] == side["_DO_zone"], "left").drop("_DO_zone")


def with_boroughs(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add both boroughs. The lookup is size-checked once and broadcast to both joins."""
    small = broadcast_if_small(lookup)
    pu, do = _side(small, "PU"), _side(small, "DO")
    return (
        trips.join(pu, trips["PULocationID"] == pu["_PU_zone"], "left")
        .join(do, F.col("DOLocationID") == do["_DO_zone"], "left")
        .drop("_PU_zone", "_DO_zone")
    )


def enrich(conformed: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Kept trips with duration and boroughs: the rows the checks and the stage use.

    Columns named by ``keep`` come along after the common ones.
    """
    kept = filter_located(filter_period(conformed.select(*CONFORMED_COLUMNS, *keep)))
    return with_boroughs(with_trip_duration(kept), lookup).select(*ENRICHED_COLUMNS, *keep)


def feed_months(conformed: DataFrame) -> DataFrame:
    """Distinct (trip_type, year, month) named by the rows' object keys."""
    return conformed.select(*PARTITION_KEYS).where(F.col("year").isNotNull()).distinct()


# DuckDB statement of the enriched trips over the feed views and a
# ``taxi_zones`` view; a test oracle for :func:`enrich`.
ZONE_LOOKUP_SQL = """
SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS id, min(Borough) AS Borough
FROM taxi_zones WHERE TRY_CAST(trim(LocationID) AS INTEGER) IS NOT NULL GROUP BY 1
"""


def enriched_trips_sql(conformed_sql: str) -> str:
    """Enriched-trip SQL over any statement yielding conformed trips."""
    return f"""
WITH c AS ({conformed_sql}), z AS ({ZONE_LOOKUP_SQL})
SELECT c.*,
       (floor(epoch(c.dropoff_datetime)) - floor(epoch(c.pickup_datetime))) / 60.0 AS trip_duration,
       pz.Borough AS PUBorough, dz.Borough AS DOBorough
FROM c LEFT JOIN z pz ON c.PULocationID = pz.id LEFT JOIN z dz ON c.DOLocationID = dz.id
WHERE year(c.pickup_datetime) = CAST(c.year AS INTEGER)
  AND month(c.dropoff_datetime) = CAST(c.month AS INTEGER)
  AND c.PULocationID IS NOT NULL AND c.DOLocationID IS NOT NULL
"""
