"""The stage aggregate: one row per feed-month and pickup/dropoff borough pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.exact import hundredths, rounded_ratio
from taxilake.schemas import PARTITION_KEYS, STAGE_COLUMNS

GROUP_KEYS: tuple[str, ...] = PARTITION_KEYS + ("PUBorough", "DOBorough")

# Measures of at most two decimals averaged in the stage row, in stored order.
_MEAN_MEASURES = ("trip_distance", "passenger_count", "total_amount", "tip_amount",
                  "fare_amount", "extra")


def _seconds(trip_duration: Column) -> Column:
    return F.round(trip_duration * 60).cast("long")


def stage_partials(enriched: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Exact, mergeable partial sums per group: whole hundredths, seconds and counts.

    These are what a streaming aggregation keeps as state, and what
    :func:`finish_stage_rows` turns into the rounded stage measures.
    """
    return enriched.groupBy(*keys).agg(*stage_aggregates())


def stage_aggregates() -> list[Column]:
    """The aggregate expressions of :func:`stage_partials`."""
    aggs = [F.count("VendorID").alias("total_trips")]
    for name in _MEAN_MEASURES:
        aggs += [F.sum(hundredths(F.col(name))).alias(f"s_{name}"), F.count(name).alias(f"n_{name}")]
    secs = _seconds(F.col("trip_duration"))
    aggs += [F.sum(secs).alias("s_trip_duration"), F.count(secs).alias("n_trip_duration")]
    return aggs


def finish_stage_rows(partials: DataFrame) -> DataFrame:
    """Rounded stage measures from :func:`stage_partials`.

    Means divide the exact sum by the non-null count; sums are the exact sum.
    Each is rounded half away from zero to 2 places, null when the group has
    no non-null value.
    """

    def mean(name: str, unit: int) -> Column:
        return rounded_ratio(F.col(f"s_{name}"), F.col(f"n_{name}") * unit)

    def total(name: str, unit: int) -> Column:
        return rounded_ratio(F.col(f"s_{name}"), F.lit(unit))

    return partials.select(
        *PARTITION_KEYS,
        "PUBorough",
        "DOBorough",
        "total_trips",
        mean("trip_distance", 100).alias("avg_trip_distance"),
        mean("trip_duration", 60).alias("avg_trip_duration"),
        mean("passenger_count", 100).alias("avg_passenger_count"),
        mean("total_amount", 100).alias("avg_total_amount"),
        mean("tip_amount", 100).alias("avg_tip_amount"),
        mean("fare_amount", 100).alias("avg_fare_amount"),
        mean("extra", 100).alias("avg_extra"),
        total("trip_distance", 100).alias("total_trip_distance"),
        total("trip_duration", 60).alias("total_trip_duration"),
    ).select(*STAGE_COLUMNS)


def borough_pair_summary(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched trips by feed-month and borough pair into the ten stage measures.

    ``total_trips`` counts trips with a vendor (vendor 0 counts); a null
    borough forms its own group. Partial aggregation runs before the shuffle,
    so a borough holding most trips costs one partial row per task.
    """
    return finish_stage_rows(stage_partials(enriched))


def _rounded_sql(num: str, den: str) -> str:
    return (f"CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * ((200 * abs({num}) + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) / 100 END")


def borough_pair_summary_sql(enriched_sql: str) -> str:
    """DuckDB statement of :func:`borough_pair_summary` over enriched-trip SQL (a test oracle)."""
    h = "CAST(round({} * 100) AS BIGINT)"
    secs = "CAST(round(trip_duration * 60) AS BIGINT)"

    def mean(expr: str, col: str, unit: int) -> str:
        return _rounded_sql(f"sum({expr})", f"{unit} * count({col})")

    return f"""
WITH e AS ({enriched_sql})
SELECT trip_type, year, month, PUBorough, DOBorough,
       CAST(count(VendorID) AS BIGINT) AS total_trips,
       {mean(h.format('trip_distance'), 'trip_distance', 100)} AS avg_trip_distance,
       {mean(secs, 'trip_duration', 60)} AS avg_trip_duration,
       {mean(h.format('passenger_count'), 'passenger_count', 100)} AS avg_passenger_count,
       {mean(h.format('total_amount'), 'total_amount', 100)} AS avg_total_amount,
       {mean(h.format('tip_amount'), 'tip_amount', 100)} AS avg_tip_amount,
       {mean(h.format('fare_amount'), 'fare_amount', 100)} AS avg_fare_amount,
       {mean(h.format('extra'), 'extra', 100)} AS avg_extra,
       {_rounded_sql(f"sum({h.format('trip_distance')})", '100')} AS total_trip_distance,
       {_rounded_sql(f"sum({secs})", '60')} AS total_trip_duration
FROM e GROUP BY trip_type, year, month, PUBorough, DOBorough
"""
