"""Table profiling: shape, preview, distinct values, time ranges, column summaries.

Every profile is one or two aggregations over the whole table, run on the
executors; only the (small) profile comes back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from taxilake.operators.quantiles import quantile_summary

# Sketch accuracy for approximate quantiles: rank error at most n / 10,000.
APPROX_ACCURACY = 10_000
# Relative standard deviation for approximate distinct counts (about 1%).
DISTINCT_RSD = 0.01

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and stored column counts, one row per named table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ])


def preview(df: DataFrame, n: int = 2, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order: all columns ascending, nulls first.

    Spark plans this as a per-task top-n followed by one merge of ``n`` rows
    per task, never a full sort.
    """
    cols = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; a null forms one row."""
    return df.select(column).distinct()


def time_range(trips: DataFrame, by: str = "trip_type") -> DataFrame:
    """Earliest and latest pickup and dropoff per feed, misfiled and absurd clocks included."""
    return trips.groupBy(by).agg(
        F.min("pickup_datetime").alias("min_pickup"),
        F.max("pickup_datetime").alias("max_pickup"),
        F.min("dropoff_datetime").alias("min_dropoff"),
        F.max("dropoff_datetime").alias("max_dropoff"),
    )


def _as_number(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, TimestampNTZType):
        return F.expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)"
        ).cast("double")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(column)).cast("double")
    return F.col(column).cast("double")


def _is_time(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (TimestampNTZType, TimestampType))


def column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long format ``(column_name, value, is_time)``: each cell of ``columns`` as a double.

    Times become epoch microseconds of their wall-clock value.
    """
    cells = [
        F.struct(F.lit(c).alias("column_name"), _as_number(df, c).alias("value"),
                 F.lit(_is_time(df, c)).alias("is_time"))
        for c in columns
    ]
    return df.select(F.inline(F.array(*cells)))


def _every_column(found: DataFrame, columns: Sequence[str], count: str) -> DataFrame:
    """``found`` with a row for each of ``columns``; one without values has ``count`` 0 and nulls."""
    names = found.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(found, "column_name", "left").withColumn(count, F.coalesce(count, F.lit(0))).select(*found.columns)


_SUMMARY = ("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, exact interpolated quartiles and max per column.

    Quartiles are the values at position q(n-1) of the sorted non-null values,
    linearly interpolated (1, 2, 3, 4 gives 1.75 for p25), found by
    distributed ranking (:mod:`taxilake.operators.quantiles`). The standard
    deviation is null for time columns and for fewer than two values. A column
    of an empty table has count 0 and nulls.
    """
    values = column_values(df, columns)
    moments = [
        F.avg("value").alias("mean"),
        F.when(~F.first("is_time"), F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    summary = quantile_summary(values, ["column_name"], QUARTILES, QUARTILE_NAMES, moments)
    return _every_column(summary.withColumnRenamed("_n", "count").select(*_SUMMARY), columns, "count")


def describe_columns_approx(df: DataFrame, columns: Sequence[str],
                            accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """:func:`describe_columns` with sketch quartiles, in one aggregation pass.

    Each quartile's rank is within ``count / accuracy`` of the exact rank.
    """
    values = column_values(df, columns)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    stats = values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.when(~F.first("is_time"), F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        q.alias("_q"),
    )
    return _every_column(stats.select(
        *_SUMMARY[:5],
        *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILE_NAMES)],
        "max",
    ), columns, "count")


def approx_distinct_per_column(tables: Mapping[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of every column (HyperLogLog++).

    Cells are unpivoted to ``(column_name, hash)`` and sketched per column: a
    few small buffers per task instead of one very wide buffer row, which
    aggregates many times faster. The 64-bit hash keeps text compared
    exactly; nulls are not hashed, so they are not a value.
    """
    frames = []
    for name, df in tables.items():
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("_h"))
            for c in df.columns
        ])
        found = df.select(F.inline(cells)).groupBy("column_name").agg(
            F.approx_count_distinct("_h", rsd).cast("double").alias("distinct_values"))
        frames.append(_every_column(found, df.columns, "distinct_values").select(
            F.lit(name).alias("table_name"), "column_name", "distinct_values"))
    return _union(frames)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and null counts of every column, one aggregation pass per table.

    Only SQL nulls count: empty text, a single space and NaN are values.
    """
    frames = []
    for name, df in tables.items():
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"c{i}")
                        for i, c in enumerate(df.columns)])
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("nulls"))
                 for i, c in enumerate(df.columns)]
        frames.append(wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                  F.inline(F.array(*cells))))
    return _union(frames).select("table_name", "column_name", "rows", "nulls")


def duration_quantiles(enriched: DataFrame, by: Sequence[str] = ("trip_type", "PUBorough"),
                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Trips and sketch median and 90th percentile trip duration per group (negatives included).

    A sketch per group is merged across tasks, so a borough holding most
    trips never gathers its durations in one place.
    """
    return enriched.groupBy(*by).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_duration", [0.5, 0.9], accuracy).alias("_q"),
    ).select(*by, "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
