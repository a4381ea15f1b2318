"""Declarative data-quality constraints computed as Spark aggregates.

A :class:`Check` is a description, a level (``Error`` or ``Warning``) and a
list of :class:`Constraint` values. :func:`verify` evaluates several checks on
one table, optionally per group (such as per feed-month), and returns one row
per constraint: the metric, whether its assertion holds, and the status of its
check (its level when any of its constraints fails).

All row-level metrics of a run share a single aggregation. Each uniqueness
constraint adds one aggregation on its key columns, with partial counting
before the shuffle, so one very frequent key costs one partial row per task.
Assertions are functions from the metric ``Column`` to a boolean ``Column``,
so they run inside the plan; a null metric (say, a ratio over no rows) fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.schemas import PARTITION_KEYS, RESULT_COLUMNS

Assertion = Callable[[Column], Column]

ERROR = "Error"
WARNING = "Warning"
SUCCESS = "Success"
FAILURE = "Failure"

# The six borough names a trip's pickup and dropoff borough may take.
NYC_BOROUGHS: tuple[str, ...] = ("EWR", "Queens", "Bronx", "Manhattan", "Staten Island", "Brooklyn")


def _is_one(metric: Column) -> Column:
    return metric == 1


@dataclass(frozen=True)
class Constraint:
    """One metric over a table and the assertion it must satisfy.

    ``kind`` is one of ``size``, ``min``, ``completeness``, ``uniqueness``,
    ``contained_in`` and ``non_negative``. ``label`` is what result rows show
    in their ``constraint`` column; ``requirement`` is the assertion in words,
    used in failure messages.
    """

    kind: str
    columns: tuple[str, ...]
    label: str
    assertion: Assertion = field(default=_is_one, compare=False)
    requirement: str = "is 1"
    values: tuple[str, ...] = ()

    def row_metric(self) -> Column | None:
        """The metric as an aggregate over the table's rows (None for uniqueness)."""
        rows = F.count(F.lit(1))
        if self.kind == "size":
            return rows.cast("double")
        if self.kind == "min":
            return F.min(self.columns[0]).cast("double")
        if self.kind == "completeness":
            return F.try_divide(F.count(self.columns[0]), rows).cast("double")
        if self.kind == "contained_in":
            c = F.col(self.columns[0])
            passing = F.count_if(c.isNull() | c.isin(*self.values))
            return F.try_divide(passing, rows).cast("double")
        if self.kind == "non_negative":
            c = F.col(self.columns[0])
            return F.try_divide(F.count_if(c.isNull() | (c >= 0)), rows).cast("double")
        if self.kind == "uniqueness":
            return None
        raise ValueError(f"unknown constraint kind {self.kind!r}")


def size(assertion: Assertion, requirement: str, label: str = "Size") -> Constraint:
    """Row count, as a double, must satisfy ``assertion``."""
    return Constraint("size", (), label, assertion, requirement)


def has_min(column: str, assertion: Assertion, requirement: str) -> Constraint:
    """Least non-null value must satisfy ``assertion`` (null when there is none)."""
    return Constraint("min", (column,), f"Minimum({column})", assertion, requirement)


def completeness(column: str) -> Constraint:
    """Share of rows where ``column`` is not null must be 1."""
    return Constraint("completeness", (column,), f"Completeness({column})")


def uniqueness(columns: Sequence[str], assertion: Assertion = _is_one,
               requirement: str = "is 1") -> Constraint:
    """Share of rows whose key occurs exactly once.

    Nulls compare equal; rows whose key columns are all null are left out,
    so keys ``a, a, b`` give 1/3 (not the distinct ratio 2/3).
    """
    cols = tuple(columns)
    return Constraint("uniqueness", cols, f"Uniqueness({','.join(cols)})", assertion, requirement)


def unique(column: str) -> Constraint:
    """:func:`uniqueness` of one column, required to be 1."""
    return uniqueness((column,))


def contained_in(column: str, values: Sequence[str]) -> Constraint:
    """Share of rows whose value is null or one of ``values`` (exact text) must be 1."""
    return Constraint("contained_in", (column,), f"ContainedIn({column})", values=tuple(values))


def non_negative(column: str) -> Constraint:
    """Share of rows whose value is null or at least 0 must be 1."""
    return Constraint("non_negative", (column,), f"NonNegative({column})")


@dataclass(frozen=True)
class Check:
    """A named group of constraints with a level."""

    description: str
    level: str
    constraints: tuple[Constraint, ...]


def trip_checks(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> tuple[Check, ...]:
    """The three checks the monthly load runs on enriched trips."""
    key = (pickup, dropoff, "PULocationID", "DOLocationID")
    return (
        Check("Data Validation - Nullity Checks", ERROR,
              tuple(completeness(c) for c in key)),
        Check("Data Validation - NYC Borough Boundaries", WARNING,
              (contained_in("PUBorough", NYC_BOROUGHS), contained_in("DOBorough", NYC_BOROUGHS))),
        Check("Data Validation - Duplicates", WARNING, (uniqueness(key),)),
    )


_ALL = "_all"


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def constraint_metrics(df: DataFrame, constraints: Sequence[Constraint], by: Sequence[str] = (),
                       groups: DataFrame | None = None) -> DataFrame:
    """A wide frame: one row per group with one ``m<i>`` metric column per constraint.

    ``groups``, when given, lists the groups to report (by its ``by``
    columns), including groups without any row, whose metrics are then null.
    """
    keys = list(by) or [_ALL]
    src = df if by else df.withColumn(_ALL, F.lit(0))
    simple = [(i, c.row_metric()) for i, c in enumerate(constraints) if c.kind != "uniqueness"]
    wide = src.groupBy(*keys).agg(*[m.alias(f"m{i}") for i, m in simple]) if simple else None
    for i, c in enumerate(constraints):
        if c.kind != "uniqueness":
            continue
        # Every group appears in the key counts, so no separate pass lists the
        # groups; keys whose columns are all null are left out of the share.
        counts = src.groupBy(*keys, *c.columns).agg(F.count(F.lit(1)).alias("_n"))
        has_key = ~reduce(lambda a, b: a & b, [F.col(k).isNull() for k in c.columns])
        share = counts.groupBy(*keys).agg(
            F.try_divide(F.count_if((F.col("_n") == 1) & has_key),
                         F.sum(F.when(has_key, F.col("_n")))).cast("double").alias(f"m{i}")
        )
        wide = share if wide is None else _join_on(wide, share, keys, "left")
    if groups is not None:
        base = groups.select(*keys) if by else groups.withColumn(_ALL, F.lit(0)).select(_ALL)
        wide = _join_on(base, wide, keys, "left")
    elif not by:
        # A table without rows still has one row of metrics: size 0, the others null.
        wide = _join_on(df.sparkSession.range(1).select(F.lit(0).alias(_ALL)), wide, keys, "left")
        wide = wide.withColumns({f"m{i}": F.coalesce(f"m{i}", F.lit(0.0))
                                 for i, c in enumerate(constraints) if c.kind == "size"})
    return wide


def _status(c: Constraint, metric: Column) -> Column:
    return F.when(F.coalesce(c.assertion(metric), F.lit(False)), F.lit(SUCCESS)).otherwise(FAILURE)


def _message(c: Constraint, metric: Column) -> Column:
    return (
        F.when(F.coalesce(c.assertion(metric), F.lit(False)), F.lit(None).cast("string"))
        .when(metric.isNull(), F.lit(f"{c.label}: no rows to measure"))
        .otherwise(F.format_string(f"{c.label}: value %s, required {c.requirement}",
                                   metric.cast("string")))
    )


def verify(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = (),
           groups: DataFrame | None = None) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return one row per (group, check, constraint).

    Columns: the ``by`` columns, then ``check``, ``check_level``,
    ``check_status``, ``constraint``, ``constraint_status``,
    ``constraint_message`` and ``metric``. A check's status is ``Success``
    when all of its constraints succeed, else its level.
    """
    flat = [c for check in checks for c in check.constraints]
    return results_from_metrics(constraint_metrics(df, flat, by, groups), checks, by)


def results_from_metrics(wide: DataFrame, checks: Sequence[Check],
                         by: Sequence[str] = ()) -> DataFrame:
    """Result rows from a wide metrics frame (``m<i>`` per constraint, in check order)."""
    rows = []
    position = 0
    for check in checks:
        statuses = []
        parts = []
        for c in check.constraints:
            metric = F.col(f"m{position}")
            status = _status(c, metric)
            statuses.append(status == SUCCESS)
            parts.append((c, metric, status))
            position += 1
        all_ok = reduce(lambda a, b: a & b, statuses)
        check_status = F.when(all_ok, F.lit(SUCCESS)).otherwise(F.lit(check.level))
        for c, metric, status in parts:
            rows.append(F.struct(
                F.lit(check.description).alias("check"),
                F.lit(check.level).alias("check_level"),
                check_status.alias("check_status"),
                F.lit(c.label).alias("constraint"),
                status.alias("constraint_status"),
                _message(c, metric).alias("constraint_message"),
                metric.alias("metric"),
                F.lit(",".join(c.columns)).alias("column_name"),
            ))
    exploded = wide.select(*(by or []), F.inline(F.array(*rows)))
    return exploded.select(*(by or []), *RESULT_COLUMNS)


def constraint_rows(df: DataFrame, constraints: Sequence[Constraint], by: Sequence[str] = (),
                    groups: DataFrame | None = None) -> DataFrame:
    """One row per (group, constraint): ``by``, ``column_name``, ``metric``, ``constraint_status``."""
    wide = constraint_metrics(df, constraints, by, groups)
    rows = [
        F.struct(
            F.lit(",".join(c.columns)).alias("column_name"),
            F.col(f"m{i}").alias("metric"),
            _status(c, F.col(f"m{i}")).alias("constraint_status"),
        )
        for i, c in enumerate(constraints)
    ]
    return wide.select(*(by or []), F.inline(F.array(*rows)))


_SEVERITY = {SUCCESS: 0, WARNING: 1, ERROR: 2}


def verification_status(results: DataFrame, by: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """The worst check status per group (Success < Warning < Error); ``passed`` only on Success.

    The status is reported to the caller; it never blocks a stage write.
    """
    severity = F.create_map(*[F.lit(x) for kv in _SEVERITY.items() for x in kv])
    names = F.create_map(*[F.lit(x) for kv in _SEVERITY.items() for x in reversed(kv)])
    worst = results.groupBy(*by).agg(F.max(severity[F.col("check_status")]).alias("_worst"))
    return worst.select(
        *by,
        names[F.col("_worst")].alias("status"),
        (F.col("_worst") == 0).alias("passed"),
    )
