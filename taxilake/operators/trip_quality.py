"""The monthly load's trip checks, computed from the stage aggregate's partial counts.

Completeness and borough containment only need counts per feed-month, and
every enriched row falls in exactly one (feed-month, pickup borough, dropoff
borough) group of the stage aggregate. So the same partial aggregation that
feeds the stage rows also carries, per group, the row count and the non-null
counts of the key columns; containment is a property of the group's own
borough values. Only the duplicates check needs a second pass over the trips,
grouped by the trip key. The results equal
:func:`taxilake.operators.quality.verify` with
:func:`taxilake.operators.quality.trip_checks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.operators.quality import (
    NYC_BOROUGHS,
    constraint_metrics,
    results_from_metrics,
    trip_checks,
)
from taxilake.operators.summary import GROUP_KEYS, stage_aggregates
from taxilake.schemas import PARTITION_KEYS, TRIP_KEY


def trip_partials(enriched: DataFrame) -> DataFrame:
    """Stage partial sums plus the counts the row-level trip checks need, per borough pair."""
    return enriched.groupBy(*GROUP_KEYS).agg(
        *stage_aggregates(),
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"_has_{c}") for c in TRIP_KEY],
    )


def _share(passing: Column) -> Column:
    return F.try_divide(F.sum(passing), F.sum("_rows")).cast("double")


def trip_check_results(partials: DataFrame, enriched: DataFrame, groups: DataFrame) -> DataFrame:
    """Result rows of the three trip checks for every feed-month in ``groups``.

    ``partials`` is :func:`trip_partials` of ``enriched``. A feed-month
    without enriched rows gets null metrics, which fail.
    """
    checks = trip_checks()
    allowed = [F.col(side).isNull() | F.col(side).isin(*NYC_BOROUGHS)
               for side in ("PUBorough", "DOBorough")]
    per_month = partials.groupBy(*PARTITION_KEYS).agg(
        *[_share(F.col(f"_has_{c}")).alias(f"m{i}") for i, c in enumerate(TRIP_KEY)],
        *[_share(F.when(ok, F.col("_rows")).otherwise(0)).alias(f"m{4 + i}")
          for i, ok in enumerate(allowed)],
    )
    duplicates = checks[2].constraints
    unique = constraint_metrics(enriched, duplicates, PARTITION_KEYS).withColumnRenamed("m0", "m6")
    wide = (groups.select(*PARTITION_KEYS)
            .join(per_month, list(PARTITION_KEYS), "left")
            .join(unique, list(PARTITION_KEYS), "left"))
    return results_from_metrics(wide, checks, PARTITION_KEYS)
