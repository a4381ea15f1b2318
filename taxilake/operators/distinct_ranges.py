"""Different trips and routes over any range of months, from one small summary per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.schemas import PARTITION_KEYS, TRIP_KEY

# Sketches of 2^14 registers estimate within about 0.8%, one standard deviation.
REGISTERS_LOG2 = 14
ROUTE = ("PULocationID", "DOLocationID")


def _identity(columns: Sequence[str]) -> Column:
    # A hash skips nulls, so each column also says whether it is one.
    return F.xxhash64(*[c for name in columns for c in (F.col(name), F.col(name).isNull())])


def month_summaries(trips: DataFrame) -> DataFrame:
    """Per feed and month: its rows, and sketches of its different trips and routes.

    Null is a value like any other. Sketches of several months can be united, and
    what occurs in more than one of them then counts once.
    """
    return trips.where("year IS NOT NULL").groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.hll_sketch_agg(_identity(TRIP_KEY), REGISTERS_LOG2).alias("trips"),
        F.hll_sketch_agg(_identity(ROUTE), REGISTERS_LOG2).alias("routes"))


def distinct_by_range(summaries: DataFrame) -> DataFrame:
    """Rows, different trips and different routes for every range of a feed's months.

    ``summaries`` are those of :func:`month_summaries`; no trip is read. A range has
    a month as its start and ends with a later one or itself.
    """
    months = summaries.select("trip_type", F.concat_ws("-", "year", "month").alias("to_month"), "raw_rows", "trips", "routes")
    starts = months.select("trip_type", F.col("to_month").alias("from_month"))
    upto = Window.partitionBy("trip_type", "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(starts, "trip_type").where("from_month <= to_month").select(
        "trip_type", "from_month", "to_month", F.sum("raw_rows").over(upto).alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("trips").over(upto)).cast("double").alias("distinct_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(upto)).cast("double").alias("distinct_routes"))
