"""Exact quantiles by distributed ranking.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which does not scale to a column of billions of timestamps.
Here the values are counted first, so a value that fills most of a column is one
row from then on. The counts are range-partitioned in value order and stored
once. The sizes of the ranges tell which of them holds each requested rank, and
only those ranges are put in order, each on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.session import shared_folder


def _ranked_values(values: DataFrame, keys: list[str], qs: Sequence[float]) -> DataFrame:
    """Per key, the values at the ranks around each quantile.

    Quantile i has ``_t`` 2i at rank floor(q(n-1)) and 2i+1 at the next rank.
    """
    shared_folder(values.sparkSession)
    counts = values.where("value is not null").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    placed = counts.repartitionByRange(*keys, "value").withColumn("_range", F.spark_partition_id()).checkpoint()
    key = Window.partitionBy(*keys)
    ranges = placed.groupBy(*keys, "_range").agg(F.sum("_c").alias("_rows")).select(
        *keys, "_range", "_rows", F.sum("_rows").over(key).alias("_n"),
        (F.sum("_rows").over(key.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")).alias("_before"))
    ranks = []
    for i, q in enumerate(qs):
        low = F.floor(F.lit(float(q)) * (F.col("_n") - 1)).cast("long")
        ranks.append(F.struct(F.lit(2 * i).alias("_t"), low.alias("_r")))
        ranks.append(F.struct(F.lit(2 * i + 1).alias("_t"), F.least(low + 1, F.col("_n") - 1).alias("_r")))
    targets = ranges.select(*keys, "_range", "_rows", "_before", F.inline(F.array(*ranks))).where(
        (F.col("_r") >= F.col("_before")) & (F.col("_r") < F.col("_before") + F.col("_rows")))
    holding = placed.join(targets.select(*keys, "_range", "_before").distinct(), [*keys, "_range"])
    order = Window.partitionBy(*keys, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = holding.select(*keys, "_range", "value", "_c", (F.col("_before") + F.sum("_c").over(order)).alias("_upto"))
    return running.join(targets.select(*keys, "_range", "_t", "_r"), [*keys, "_range"]).where(
        (F.col("_r") >= F.col("_upto") - F.col("_c")) & (F.col("_r") < F.col("_upto"))).select(*keys, "_t", "value")


def quantile_summary(values: DataFrame, keys: Sequence[str], qs: Sequence[float],
                     names: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Exact interpolated quantiles per key, plus the ``extra`` aggregates of its rows.

    ``values`` has the ``keys`` columns and a numeric ``value`` column; nulls
    are ignored. Quantile q is the value at position q(n-1) of the sorted
    values, linearly interpolated (for 1, 2, 3, 4 the 0.25 quantile is 1.75);
    null for a key without values. Returns the keys, ``_n`` (non-null
    count), the ``extra`` columns and one column per name.
    """
    keys = list(keys)
    v = values.withColumn("value", F.col("value").cast("double"))
    summary = v.groupBy(*keys).agg(F.count("value").alias("_n"), *extra)
    wide = _ranked_values(v, keys, qs).groupBy(*keys).pivot("_t", list(range(2 * len(qs)))).agg(F.first("value"))
    cols = []
    for i, (q, name) in enumerate(zip(qs, names)):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        low, high = F.col(str(2 * i)), F.col(str(2 * i + 1))
        cols.append((low + frac * (high - low)).alias(name))
    return summary.join(wide, keys, "left").select(*summary.columns, *cols)


def exact_quantiles(values: DataFrame, keys: Sequence[str], qs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Exact interpolated quantiles per key (see :func:`quantile_summary`)."""
    return quantile_summary(values, keys, qs, names).drop("_n")
