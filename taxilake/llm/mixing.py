"""Mix sources to target weights with pivotal dependent rounding.

Every document gets the fractional number of copies that its source's target
asks for. The whole part is taken at once. The rest, a probability, is rounded
by the pivotal method: two documents of a source meet, and mass moves at random
from one to the other until one of them is taken or left. The move keeps the
expected words of both and the sum of their words, so a source misses its target
by less than one document.

Documents meet in groups of bounded size. Each group leaves at most one document
undecided; those meet in groups of the same size again, a reduction tree whose
depth grows with the logarithm of the input. All draws are hashes of document
ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.shared import WORD_CLASS, free_names, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP_ROWS = 4096

_ROUNDED = "row long, doc_id long, source_no int, size long, copies int, part double"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Target words per source: all words shared by weight, none above ``most`` times its size.

    Sources take the weights in turn, ordered by code point with null last. What
    a full source can't take is shared among the others by weight, until none is
    above its limit.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), list(names)
    while open_names:
        share = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if share * weight[n] >= most * sizes[n]]
        if not full:
            return targets | {n: share * weight[n] for n in open_names}
        for n in full:
            targets[n] = float(most * sizes[n])
            left -= targets[n]
        open_names = [n for n in open_names if n not in targets]
        left = max(left, 0.0)
    return targets


def _round_group(size: np.ndarray, part: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, int]:
    """Round ``part`` (probabilities strictly between 0 and 1); the index still open, or -1.

    ``size`` weighs the mass: what one document gains in words the other loses.
    """
    out, a = part.copy(), -1
    for b in range(len(out)):
        if a < 0:
            a = b
            continue
        up = min((1 - out[a]) * size[a], out[b] * size[b])
        down = min(out[a] * size[a], (1 - out[b]) * size[b])
        words = up if draw[b] * (up + down) < down else -down
        out[a] += words / size[a]
        out[b] -= words / size[b]
        closed_a, closed_b = (min(x, 1 - x) < 1e-9 for x in (out[a], out[b]))
        if closed_a:
            out[a] = round(out[a])
        if closed_b:
            out[b] = round(out[b])
        a = -1 if closed_a and closed_b else b if closed_a else a
    return out, a


def _round_sorted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Round the groups of a partition sorted by source_no and group."""
    held = None

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        out, a = _round_group(rows["size"].to_numpy(float), rows["part"].to_numpy(), rows["draw"].to_numpy())
        rows = rows.assign(copies=rows["copies"] + (out == 1.0), part=np.where(np.arange(len(out)) == a, out, 0.0))
        return rows[["row", "doc_id", "source_no", "size", "copies", "part"]]

    for frame in frames:
        rows = frame if held is None else pd.concat([held, frame])
        last = rows.iloc[-1] if len(rows) else None
        if last is None:
            continue
        still = ((rows["source_no"] == last["source_no"]) & (rows["group"] == last["group"])).to_numpy()
        held, rows = rows[still], rows[~still]
        if len(rows):
            yield pd.concat([rounded(g) for _, g in rows.groupby(["source_no", "group"])])
    if held is not None and len(held):
        yield rounded(held)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text).

    A text's size is its number of words (runs without white space); null has
    none. Returns one row per row of ``docs``: doc_id, source, size,
    source_size, target (words its source should give), copies (0 to ``most``)
    and taken (size times copies). Documents without words are never taken. A
    null source is a source of its own; repeated rows are rounded each by
    itself; an empty table gives an empty result.

    The driver holds one number per source.
    """
    spark = docs.sparkSession
    size = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_CLASS + "+"), F.lit(0)))
    # Draws depend on what a row holds, and only equal rows are numbered, so the mix
    # is the same however the table is stored and whatever cluster reads it.
    content = ["doc_id", "source", "size", "digest"]
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.cast("long").alias("size"), F.xxhash64("text").alias("digest")).groupBy(
        *content).agg(F.count(F.lit(1)).alias("times"))
    numbered = counted.withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    identity = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (*content, "time")])
    sized = stored(numbered.select(identity.alias("row"), "doc_id", "source", "size"), "mix-sizes")
    sources = {r[0]: (r[1], r[2]) for r in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()}
    targets = source_targets({name: s[0] for name, s in sources.items()}, weights, most)
    plan = [(no, name, sources[name][0], t, min(float(most), t / sources[name][0]) if sources[name][0] else 0.0,
             -(-sources[name][1] // group_rows)) for no, (name, t) in enumerate(targets.items())]
    plan_rows = spark.createDataFrame(plan, "source_no int, of_source string, source_size long, target double, rate double, groups long")
    # One row per source, already held by the driver.
    rows = sized.join(F.broadcast(plan_rows), F.col("source").eqNullSafe(F.col("of_source")))
    whole = F.floor(F.col("rate") + 1e-9).cast("int")
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    rows = rows.select(
        "row", "doc_id", "source_no", "size", F.when(F.col("size") > 0, whole).otherwise(0).alias("copies"),
        F.when((F.col("size") > 0) & (part > 1e-9), part).otherwise(0.0).alias("part"),
        F.pmod(F.xxhash64(F.lit("group"), "doc_id", "row"), "groups").alias("group"))
    closed = [rows.where("part = 0").select("row", "doc_id", "source_no", "size", "copies", "part")]
    undecided, level, most_groups = rows.where("part > 0"), 0, max((p[5] for p in plan), default=1)
    while True:
        draw = F.pmod(F.xxhash64(F.lit(level), "doc_id", "row"), F.lit(1 << 52)) / float(1 << 52)
        # Large documents meet first, so that the one left open tends to be small.
        grouped = undecided.withColumn("draw", draw).repartition("source_no", "group").sortWithinPartitions(
            "source_no", "group", F.desc("size"), "draw", "row")
        rounded = stored(grouped.mapInPandas(_round_sorted, _ROUNDED), "mix-rounded")
        closed.append(rounded.where("part = 0"))
        undecided = rounded.where("part > 0")
        if most_groups <= 1:
            break
        level, most_groups = level + 1, -(-most_groups // group_rows)
        undecided = undecided.withColumn("group", F.pmod(F.xxhash64(F.lit("group"), F.lit(level), "row"), F.lit(most_groups)))
    # One document a source is left: it is taken with the probability it has.
    last = F.pmod(F.xxhash64(F.lit("last"), "doc_id", "row"), F.lit(1 << 52)) / float(1 << 52)
    closed.append(undecided.withColumn("copies", F.col("copies") + (last < F.col("part")).cast("int")))
    result = closed[0]
    for rows in closed[1:]:
        result = result.unionByName(rows)
    return result.join(F.broadcast(plan_rows), "source_no").select(
        "doc_id", F.col("of_source").alias("source"), "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with all columns of ``docs``.

    Expects a doc_id per row. Rows that share a doc_id and source are taken as
    often as the first of them.
    """
    of, source, taken, copy = free_names(docs, "of", "of_source", "taken", "copy")
    copies = mix_sources(docs, weights, most).where("copies > 0").groupBy(
        F.col("doc_id").alias(of), F.col("source").alias(source)).agg(F.min("copies").alias(taken))
    same = docs["doc_id"].eqNullSafe(F.col(of)) & docs["source"].eqNullSafe(F.col(source))
    return docs.join(copies, same).withColumn(copy, F.explode(F.sequence(F.lit(1), taken))).select(*docs.columns)
