"""How far the values of a measure have moved from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.exact import hundredths
from taxilake.functions.time import duration_seconds
from taxilake.schemas import PARTITION_KEYS

MEASURES = ("trip_distance", "passenger_count", "fare_amount", "extra", "tip_amount", "total_amount")
# Neighbouring values summed up together before running counts are taken.
RANGE_VALUES = 4096

_EXACT = "decimal(38,0)"


def monthly_shift(enriched: DataFrame) -> DataFrame:
    """The largest gap between the value distributions of each month and the month before.

    For every feed, month and measure, ``gap`` is the largest difference between the
    two months' shares of values up to any x (the two-sample Kolmogorov-Smirnov
    distance), and ``gap_value`` the lowest x that reaches it. Null values are left
    out, and so are months where either side has no value.

    Trips are first counted per distinct value. Running counts add up ranges of
    values, then the values of each range, so no task holds all values of a measure.
    Gaps are compared as whole numbers, so ties are exact.
    """
    seconds = duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    cells = F.array(F.struct(F.lit("trip_duration").alias("column_name"), seconds.alias("value")), *[
        F.struct(F.lit(name).alias("column_name"), hundredths(F.col(name)).alias("value")) for name in MEASURES])
    counts = enriched.select(*PARTITION_KEYS, F.inline(cells)).where("value IS NOT NULL").groupBy(*PARTITION_KEYS, "column_name", "value").count()

    # Each month's counts serve twice: for itself, and as the month before of the next.
    at = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    sides = F.array(F.struct(at.alias("at"), F.lit(0).alias("before"), F.col("count").alias("now")),
                    F.struct(F.add_months(at, 1).alias("at"), F.col("count").alias("before"), F.lit(0).alias("now")))
    key = ["trip_type", "column_name", "at"]
    values = counts.select("trip_type", "column_name", "value", F.inline(sides)).groupBy(*key, "value").agg(
        F.sum("before").alias("before"), F.sum("now").alias("now")).withColumn("part", F.floor(F.col("value") / RANGE_VALUES))

    def up_to(column: str, order: str, *within: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*key, *within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    whole = Window.partitionBy(*key)
    parts = values.groupBy(*key, "part").agg(F.sum("before").alias("b"), F.sum("now").alias("n")).select(
        *key, "part", (up_to("b", "part") - F.col("b")).alias("b_below"), (up_to("n", "part") - F.col("n")).alias("n_below"),
        F.sum("b").over(whole).alias("values_before"), F.sum("n").over(whole).alias("values_now")).where("values_before > 0 AND values_now > 0")
    running = values.join(parts, [*key, "part"]).select(
        *key, "value", "values_before", "values_now", (F.col("b_below") + up_to("before", "value", "part")).cast(_EXACT).alias("b"),
        (F.col("n_below") + up_to("now", "value", "part")).cast(_EXACT).alias("n"))
    difference = F.abs(F.col("b") * F.col("values_now") - F.col("n") * F.col("values_before"))
    largest = F.max(F.struct(difference.alias("gap"), (-F.col("value")).alias("value")))
    found = running.groupBy(*key, "values_before", "values_now").agg(largest.alias("top"))
    unit = F.when(F.col("column_name") == "trip_duration", 60).otherwise(100)
    return found.select(
        "trip_type", F.date_format("at", "yyyy").alias("year"), F.date_format("at", "MM").alias("month"), "column_name",
        "values_before", "values_now",
        (F.col("top.gap").cast("double") / F.col("values_before") / F.col("values_now")).alias("gap"), (-F.col("top.value") / unit).alias("gap_value"))


# DuckDB statement over enriched trips named ``enriched``; a test oracle for :func:`monthly_shift`.
MONTHLY_SHIFT_SQL = """
WITH v AS (
  SELECT trip_type, year, month, column_name, value FROM (
    SELECT trip_type, year, month, round(trip_duration * 60) AS trip_duration, round(trip_distance * 100) AS trip_distance,
           CAST(passenger_count AS DOUBLE) * 100 AS passenger_count, round(fare_amount * 100) AS fare_amount, round(extra * 100) AS extra,
           round(tip_amount * 100) AS tip_amount, round(total_amount * 100) AS total_amount FROM {enriched})
  UNPIVOT (value FOR column_name IN (trip_duration, trip_distance, passenger_count, fare_amount, extra, tip_amount, total_amount))),
d AS (SELECT *, CAST(year AS INTEGER) * 12 + CAST(month AS INTEGER) AS ordinal_month FROM v),
n AS (SELECT trip_type, column_name, ordinal_month, year, month, count(*) AS n FROM d GROUP BY ALL),
p AS (SELECT now.trip_type, now.column_name, now.ordinal_month, now.year, now.month, was.n AS values_before, now.n AS values_now
      FROM n now JOIN n was ON was.trip_type = now.trip_type AND was.column_name = now.column_name AND was.ordinal_month = now.ordinal_month - 1),
s AS (SELECT p.*, d.value, count(*) FILTER (d.ordinal_month = p.ordinal_month) AS c_now, count(*) FILTER (d.ordinal_month = p.ordinal_month - 1) AS c_before
      FROM p JOIN d ON d.trip_type = p.trip_type AND d.column_name = p.column_name AND d.ordinal_month IN (p.ordinal_month, p.ordinal_month - 1) GROUP BY ALL),
r AS (SELECT *, abs(CAST(sum(c_before) OVER w AS HUGEINT) * values_now - CAST(sum(c_now) OVER w AS HUGEINT) * values_before) AS gap
      FROM s WINDOW w AS (PARTITION BY trip_type, column_name, ordinal_month ORDER BY value))
SELECT trip_type, year, month, column_name, values_before, values_now, CAST(max(gap) AS DOUBLE) / values_before / values_now AS gap,
       arg_max(value, (gap, -value)) / CASE WHEN column_name = 'trip_duration' THEN 60 ELSE 100 END AS gap_value
FROM r GROUP BY trip_type, year, month, column_name, values_before, values_now
"""
