"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every vector is stored with summaries of its segments: each segment's mean, and its
deviation, the length of what remains without the mean. Two segments' inner product
is the product of their means, plus or minus at most the product of their deviations.
A search first bounds all scores with one segment a vector, then with four and with
sixteen for those still in question, and computes exact scores only for the rest.

A small even part of the rows is searched first. Its k-th best scores are floors
that the search of all rows has to reach, so each task returns few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.shared import stored

SEGMENTS = (1, 4, 16)
# One row in so many is searched first.
FIRST_LOOK = 64
# Anchors sent to the tasks at once, anchors compared at once, and rows compared at once.
BLOCK_ANCHORS = 8192
ANCHORS_AT_ONCE = 512
ROWS_AT_ONCE = 4096
# Above this, sums of products are no longer exact in doubles.
EXACT = 1 << 53

_ROWS = "vec_id long, label long, asks boolean, vector array<double>, summary array<double>"
_FOUND = "anchor long, part int, found long, score long"
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass(frozen=True)
class Anchors:
    """Anchors of one dimension, and the scores that each of them looks for.

    ``low`` and ``high`` (anchor, part) bound the wanted scores; ``same`` tells
    whether rows of the anchor's own label are wanted, or those of all others.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


def _cuts(size: int) -> list[np.ndarray]:
    """First components of the segments of a vector, level by level."""
    return [np.unique(np.arange(count) * size // count) for count in SEGMENTS]


def summarise(vectors: np.ndarray) -> np.ndarray:
    """Means (times the root of the segment's length) and deviations of all segments, level by level."""
    parts = []
    for cuts in _cuts(vectors.shape[1]):
        length = np.diff(np.append(cuts, vectors.shape[1]))
        means = np.add.reduceat(vectors, cuts, axis=1) / length
        rest = vectors - np.repeat(means, length, axis=1)
        parts += [means * np.sqrt(length), np.sqrt(np.add.reduceat(rest * rest, cuts, axis=1))]
    return np.concatenate(parts, axis=1)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor of ``vectors`` (vec_id, embedding, label).

    Components are scaled and cut down to whole numbers, so scores (inner products)
    are exact. An anchor's positives are the best-scoring other rows of its label. For
    each positive, the negatives are the best-scoring rows of other labels whose
    score lies between ``least_percent`` and ``most_percent`` of the positive's.
    Equal scores go by the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without id or label, and vectors that are null, empty or hold
    a null or non-finite component take no part; vectors meet only those of their own
    dimension. Ids are taken to be unique: a repeated anchor asks once, other repeated
    rows each count. Scores have to fit in 63 bits.

    Anchors go to the tasks in blocks of bounded size, each searched against all rows.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(~bad)
    plain = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = stored(plain.mapInPandas(partial(_summarised, scale=scale), _ROWS), "summarised-vectors")
    out = [spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")]
    for block in _blocks(rows.where("asks").dropDuplicates(["vec_id"])):
        own = [_anchors(part) for part in block]
        pairs = _best(rows, own, positives).select("anchor", "rank", "found", "score").collect()
        scores = {(r.anchor, r["rank"]): r.score for r in pairs}
        wanted = [replace(
            a, same=False,
            low=np.array([[-(-least_percent * scores[i, p] // 100) if (i, p) in scores else _HIGHEST for p in range(1, positives + 1)] for i in a.ids.tolist()]),
            high=np.array([[most_percent * scores[i, p] // 100 if (i, p) in scores else _LOWEST for p in range(1, positives + 1)] for i in a.ids.tolist()]),
        ) for a in own]
        known = spark.createDataFrame([(r.anchor, r["rank"] - 1, r.found, r.score) for r in pairs],
                                      "anchor long, part int, positive_id long, positive_score long")
        out.append(_best(rows, wanted, negatives).join(F.broadcast(known), ["anchor", "part"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, out)


def _summarised(frames: Iterator[pd.DataFrame], scale: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, rows in frame.groupby(frame["vector"].map(len)):
            vectors = np.floor(np.stack(rows["vector"].to_list()) * scale)
            yield rows.assign(vector=list(vectors), summary=list(summarise(vectors)))


def _blocks(anchors: DataFrame) -> Iterator[list[list]]:
    """Anchor rows in blocks, each cut into parts of one dimension."""
    held = []
    for row in anchors.toLocalIterator():
        held.append(row)
        if len(held) == BLOCK_ANCHORS:
            yield _by_size(held)
            held = []
    if held:
        yield _by_size(held)


def _by_size(rows: list) -> list[list]:
    sizes = {}
    for row in rows:
        sizes.setdefault(len(row.vector), []).append(row)
    return [own[at : at + ANCHORS_AT_ONCE] for own in sizes.values() for at in range(0, len(own), ANCHORS_AT_ONCE)]


def _anchors(rows: list) -> Anchors:
    """Anchors that look for rows of their own label with any score."""
    return Anchors(np.array([r.vec_id for r in rows]), np.array([r.label for r in rows]), np.array([r.vector for r in rows]),
                   np.array([r.summary for r in rows]), np.full((len(rows), 1), _LOWEST), np.full((len(rows), 1), _HIGHEST), True)


def _best(rows: DataFrame, anchors: list[Anchors], k: int) -> DataFrame:
    """The k best rows for every anchor and part, with their rank."""
    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "found")

    def ranked(some: DataFrame, own: list[Anchors]) -> DataFrame:
        found = some.select("vec_id", "label", "vector", "summary").mapInPandas(partial(_search, anchors=own, k=k), _FOUND)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    sample = rows.where(F.pmod(F.xxhash64(F.lit("first look"), "vec_id"), F.lit(FIRST_LOOK)) == 0)
    floors = {(r.anchor, r.part): r.score for r in ranked(sample, anchors).where(F.col("rank") == k).collect()}
    raised = [replace(a, low=np.array([[max(low, floors.get((i, part), _LOWEST)) for part, low in enumerate(lows)]
                                       for i, lows in zip(a.ids.tolist(), a.low.tolist())])) for a in anchors]
    return ranked(rows, raised)


def _search(frames: Iterator[pd.DataFrame], anchors: list[Anchors], k: int) -> Iterator[pd.DataFrame]:
    """The k best of this task's rows for every anchor and part; floors rise as rows are seen."""
    anchors = [replace(a, low=a.low.copy()) for a in anchors]
    held = [pd.DataFrame({"anchor": [], "part": [], "found": [], "score": []}, dtype="int64")]
    for frame in frames:
        for size, own in frame.groupby(frame["vector"].map(len)):
            for at in range(0, len(own), ROWS_AT_ONCE):
                part = own.iloc[at : at + ROWS_AT_ONCE]
                arrays = part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vector"].to_list()), np.stack(part["summary"].to_list())
                held += [found for a in anchors if a.vectors.shape[1] == size for found in _reaching(*arrays, a, k)]
        held = [pd.concat(held).sort_values(["anchor", "part", "score", "found"], ascending=[True, True, False, True]).groupby(["anchor", "part"]).head(k)]
    yield held[0]


def _reaching(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summary: np.ndarray, anchors: Anchors, k: int) -> Iterator[pd.DataFrame]:
    """Rows whose exact score lies in an anchor's bounds, after the summaries have ruled out most."""
    rows, asks = np.arange(len(ids)), np.arange(len(anchors.ids))
    open_ = ((labels[:, None] == anchors.labels) == anchors.same) & (ids[:, None] != anchors.ids)
    low, high, at = anchors.low.min(axis=1), anchors.high.max(axis=1), 0
    largest = np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(anchors.vectors, axis=1).max()
    for cuts in _cuts(vectors.shape[1]):
        means, spreads = slice(at, at + len(cuts)), slice(at + len(cuts), at + 2 * len(cuts))
        at = spreads.stop
        left, right = summary[rows], anchors.summaries[asks]
        middle = left[:, means] @ right[:, means].T
        # Room for rounding: bounds are floating, scores are whole.
        spread = left[:, spreads] @ right[:, spreads].T + 0.5 + 1e-9 * largest
        open_ &= (middle + spread >= low[asks]) & (middle - spread <= high[asks])
        some, others = open_.any(axis=1), open_.any(axis=0)
        rows, asks, open_ = rows[some], asks[others], open_[np.ix_(some, others)]
        if not len(rows):
            return
    left, right = vectors[rows], anchors.vectors[asks]
    # Products of doubles are exact up to a size; beyond it whole numbers are multiplied.
    scores = (left @ right.T).astype(np.int64) if largest < EXACT else left.astype(np.int64) @ right.astype(np.int64).T
    for part in range(anchors.low.shape[1]):
        fits = open_ & (scores >= anchors.low[asks, part]) & (scores <= anchors.high[asks, part])
        if len(rows) > k:
            floor = np.partition(np.where(fits, scores, _LOWEST), -k, axis=0)[-k]
            anchors.low[asks, part] = np.maximum(anchors.low[asks, part], floor)
            fits &= scores >= floor
        row, ask = np.nonzero(fits)
        yield pd.DataFrame({"anchor": anchors.ids[asks[ask]], "part": part, "found": ids[rows[row]], "score": scores[row, ask]})
