"""Columns whose values follow from those of one or two others."""

from __future__ import annotations

from collections.abc import Callable, Collection
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Percent of the rows that must agree with a rule.
LEAST_KEPT_PERCENT = 99
# A left side with more combinations than one for so many rows is nearly a key.
ROWS_PER_COMBINATION = 10
# The combinations of every left side are dealt into so many parts.
PARTS = 1024
# One pass counts about so many values for each row, or so many in all if that is more.
VALUES_PER_ROW = 48
VALUES_AT_ONCE = 4_000_000

_SCHEMA = "left_1 string, left_2 string, column_name string, kept_share double"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Places of two left columns and a right one.
Rule = tuple[int, int, int]


class Tally(NamedTuple):
    """Combinations of a left side, the rows lost in them, and the rows of the largest one."""

    combinations: int = 0
    lost: int = 0
    largest: int = 0


def column_dependencies(table: DataFrame) -> DataFrame:
    """The smallest sets of up to two columns that determine another column.

    ``kept_share`` is the part of all rows left when each combination of the left
    side's values keeps only its most frequent value of ``column_name``. A rule needs
    :data:`LEAST_KEPT_PERCENT` of the rows. Both left columns are null for a nearly
    constant column. Null counts as a value, and left sides that are nearly keys say
    nothing and are left out. An empty table has no rules.

    The search goes from no left column to two and tests no set whose part already
    determines the column. Each pass counts some of the combinations with all of their
    rows, fewer the more rules are open. A rule that has lost too many rows in them is
    broken whatever the others hold, so most rules end after a small part of the table,
    and what one pass shuffles is bounded by the table's size. Values are compared by
    64-bit hashes. Only one row per tested rule reaches the driver.
    """
    columns = sorted(table.columns)
    # Place 0 holds the same value in every row and stands for "no column".
    hashes = [F.xxhash64(F.col(f"`{name.replace('`', '``')}`")) for name in columns]
    rows = table.select(F.array(F.lit(0).cast("long"), *hashes).alias("values"))
    total = rows.count()
    places = range(1, len(columns) + 1)

    def holds(lost: int) -> bool:
        return 100 * (total - lost) >= LEAST_KEPT_PERCENT * total

    def repeats(tally: Tally) -> bool:
        return tally.combinations * ROWS_PER_COMBINATION <= total

    def determined(rules: Collection[Rule]) -> dict[Rule, int]:
        """Rows lost by each rule that holds and whose left side is no near key."""
        return {rule: tally.lost for rule, tally in _count(rows, total, rules, lambda t: holds(t.lost) and repeats(t)).items()}

    if total == 0:
        return table.sparkSession.createDataFrame([], _SCHEMA)
    # All but one value of a nearly constant column lie in the rows that it may lose.
    sizes = _count(rows, total, [(0, a, 0) for a in places], lambda t: repeats(t) or holds(t.combinations - 1))
    found = {(0, 0, a): total - tally.largest for (_, a, _), tally in sizes.items() if holds(total - tally.largest)}
    open_columns = [c for c in places if (0, 0, c) not in found]
    sides = [a for (_, a, _), tally in sizes.items() if repeats(tally)]
    found |= determined([(0, a, c) for a in sides for c in open_columns if a != c])
    found |= determined([(a, b, c) for a, b in combinations(sides, 2) for c in open_columns
                         if c not in (a, b) and (0, a, c) not in found and (0, b, c) not in found])

    names = [None, *columns]
    return table.sparkSession.createDataFrame(
        [(names[a or b], names[b] if a else None, names[c], (total - lost) / total) for (a, b, c), lost in found.items()], _SCHEMA)


def _count(rows: DataFrame, total: int, rules: Collection[Rule], keep: Callable[[Tally], bool]) -> dict[Rule, Tally]:
    """The tallies of the rules that ``keep`` accepts to the end; the others leave at the first pass that breaks them."""
    tallies, start = dict.fromkeys(rules, Tally()), 0
    while tallies and start < PARTS:
        stop = start + max(1, PARTS * max(VALUES_PER_ROW * total, VALUES_AT_ONCE) // (total * len(tallies)))
        for rule, more in _tally(rows, tallies, start, min(stop, PARTS)).items():
            old = tallies[rule]
            tallies[rule] = Tally(old.combinations + more.combinations, old.lost + more.lost, max(old.largest, more.largest))
        tallies = {rule: tally for rule, tally in tallies.items() if keep(tally)}
        start = stop
    return tallies


def _tally(rows: DataFrame, rules: Collection[Rule], start: int, stop: int) -> dict[Rule, Tally]:
    """Tallies of ``rules`` over the combinations in the parts from ``start`` to before ``stop``."""
    spark = rows.sparkSession
    rights: dict[tuple[int, int], list[int]] = {}
    for a, b, c in rules:
        rights.setdefault((a, b), []).append(c)
    lefts = list(rights)

    def of_left(values: list) -> Column:
        return F.get(F.expr(f"array({', '.join(map(str, values))})"), F.col("left"))

    left_1, left_2 = [F.get("values", of_left([left[i] for left in lefts])) for i in (0, 1)]
    sides = rows.select("values", F.explode(F.expr(f"sequence(0, {len(lefts) - 1})")).alias("left")).select(
        "values", "left", F.xxhash64(left_1, left_2).alias("side")).where(F.pmod("side", F.lit(PARTS)).between(start, stop - 1))
    counts = sides.select("values", "left", "side", F.explode(of_left([f"array({', '.join(map(str, c))})" for c in rights.values()])).alias("right")).groupBy(
        "left", "right", "side", F.get("values", F.col("right")).alias("value")).count()
    groups = counts.groupBy("left", "right", "side").agg(F.sum("count").alias("rows"), F.max("count").alias("most"))
    found = groups.groupBy("left", "right").agg(F.count(F.lit(1)), F.sum(F.col("rows") - F.col("most")), F.max("rows"))
    # Nothing reads a pass's shuffled rows again, so they needn't stay on disk until the next.
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        return {(*lefts[left], right): Tally(*tally) for left, right, *tally in found.collect()}
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
