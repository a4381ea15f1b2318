"""Nearest neighbours along shifted space-filling curves.

Vectors are scaled to length one, projected at random to a few dimensions and put
in the order of a Hilbert curve; every curve has its own projection and shift, so
neighbours that one curve separates meet on another. Spark range-partitions each
order. A query is compared with the vectors in the key windows around its place,
on original vectors in double precision, and the windows of all curves merge.

That gives each query a score to beat. The first curve is then cut into blocks with
a centre and an angle that holds all their vectors, and the query meets every block
that may hold a vector as near. So no neighbour is lost at any table size: vectors in
clusters leave few blocks to visit, vectors without any structure leave all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.shared import ROW_BITS, stored

CURVES = 2
DIMENSIONS = 8
KEY_BITS = 7
WINDOW_ROWS = 1024
# Blocks of so many times the root of the row count: their size and their number both grow slowly.
BLOCK_ROOTS = 8
# Cosines compared at once, and room for the rounding of angles.
CELLS = 1 << 22
ANGLE_SLACK = 1e-6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with ``bits``-bit coordinates (row, dimension).

    Coordinates are turned into the transposed key by undoing rotations and
    reflections from the highest bit down; their bits are then interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip, q = np.zeros(x.shape[1], np.int64), top
    while q > 1:
        flip ^= np.where(x[dims - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def _curve_keys(vectors: np.ndarray, curves: int, dims: int, bits: int) -> np.ndarray:
    """Hilbert keys (row, curve) of unit vectors under each curve's projection and shift."""
    draw, keys = np.random.default_rng(vectors.shape[1]), []
    for _ in range(curves):
        turn, _ = np.linalg.qr(draw.normal(size=(vectors.shape[1], max(1, min(dims, vectors.shape[1])))))
        # Projections of unit vectors spread by one over the root of their dimension.
        place = vectors @ turn * np.sqrt(vectors.shape[1]) / 6 + 0.5 + draw.uniform(-0.1, 0.1, turn.shape[1])
        keys.append(hilbert_keys((place.clip(0, 1 - 1e-9) * (1 << bits)).astype(np.int64), bits))
    return np.stack(keys, axis=1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, curves: int = CURVES, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """The ``k`` nearest rows of each query among all rows of ``vectors`` (vec_id, embedding).

    ``is_query`` marks the rows that ask. Nearness is the cosine of the original
    vectors in double precision; ties go to the smaller vec_id. Rows without an
    id, and vectors that are null, empty, zero or hold a null or non-finite
    component take no part; a query meets only vectors of its own dimension.
    Repeated rows count once. Returns query_id, rank (from 1), vec_id and score,
    fewer than ``k`` rows where there are fewer candidates.

    Equal vectors are one point of the curves with the k + 1 smallest ids, so a
    vector copied any number of times fills no window.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    good = (F.size("embedding") > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(good).select(
        F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    # Spark trims each task's rows to the first k + 1 before they are shuffled.
    copies = Window.partitionBy("vector", "asks").orderBy("vec_id")
    askers = rows.where("asks").dropDuplicates(["vec_id"])
    first = rows.withColumn("asks", F.lit(False)).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    points = first.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    both = points.select("vector", "ids", F.lit(None).cast("long").alias("query_id")).unionByName(
        askers.select("vector", F.lit(None).cast("array<long>").alias("ids"), F.col("vec_id").alias("query_id")))

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["vector"].map(len)
            for size in sizes.unique():
                part = frame[sizes == size]
                keys = _curve_keys(_unit(part["vector"]), curves, DIMENSIONS, KEY_BITS)
                for curve in range(curves):
                    yield part.assign(curve=np.int32(curve), size=np.int32(size), key=keys[:, curve])[["size", "curve", "key", "vector", "ids", "query_id"]]

    order = ["size", "curve", "key", "vector"]
    placed = both.mapInPandas(keyed, "size int, curve int, key long, vector array<double>, ids array<long>, query_id long")
    placed = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "curve-order")
    # Rows before each partition of the sort; one row per partition.
    counts = sorted(placed.groupBy(F.shiftright("at", ROW_BITS).alias("part")).count().collect())
    before = np.cumsum([0] + [r[1] for r in counts]).tolist()
    offsets = F.broadcast(vectors.sparkSession.createDataFrame([(int(r[0]), b) for r, b in zip(counts, before)], "part long, before long"))
    ranked = placed.withColumn("part", F.shiftright("at", ROW_BITS)).join(offsets, "part").withColumn(
        "place", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    block = F.floor(F.col("place") / window_rows)
    # A query visits the window that holds it and the ones on either side.
    visits = F.when(F.col("query_id").isNull(), F.array(block)).otherwise(F.array(block - 1, block, block + 1))
    nearest = partial(_compare, k=k)
    first_look = _meet(ranked.withColumn("block", F.explode(visits)).withColumn("floor", F.lit(-2.0)), nearest)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = first_look.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))

    block_rows = max(window_rows, int(BLOCK_ROOTS * (before[-1] / curves) ** 0.5))
    blocks = ranked.where("curve = 0").withColumn("block", F.floor(F.col("place") / block_rows))
    points = blocks.where("query_id IS NULL")
    outlines = [(r.size, r.block, r.centre, r.angle) for r in points.select("size", "block", "vector").groupBy("size", "block").applyInPandas(
        _outline, "size int, block long, centre array<double>, angle double").collect()]
    askers = blocks.where("query_id IS NOT NULL").drop("block").join(floors, "query_id", "left").select(
        "size", "curve", "vector", "ids", "query_id", F.coalesce("floor", F.lit(-2.0)).alias("floor"))
    askers = askers.mapInPandas(partial(_visits, outlines=outlines), "block long, size int, curve int, vector array<double>, ids array<long>, query_id long, floor double")
    found = _meet(points.withColumn("floor", F.lit(-2.0)).select(askers.columns).unionByName(askers), nearest)
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _unit(vectors: pd.Series) -> np.ndarray:
    data = np.stack(vectors.to_list())
    data = data / np.abs(data).max(axis=1, keepdims=True)
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def _outline(rows: pd.DataFrame) -> pd.DataFrame:
    """Centre of a block's directions, and the largest angle between it and any of them."""
    data = _unit(rows["vector"])
    centre = data.mean(axis=0)
    centre = centre / np.linalg.norm(centre) if np.linalg.norm(centre) > 1e-9 else data[0]
    angle = np.arccos((data @ centre).clip(-1, 1)).max()
    return pd.DataFrame({"size": rows["size"].iloc[:1], "block": rows["block"].iloc[:1], "centre": [centre], "angle": [angle]})


def _visits(frames: Iterator[pd.DataFrame], outlines: list[tuple]) -> Iterator[pd.DataFrame]:
    """Each asker once for every block that may hold a vector as near as its floor."""
    columns = ["block", "size", "curve", "vector", "ids", "query_id", "floor"]
    for frame in frames:
        for size, askers in frame.groupby("size"):
            own = [o for o in outlines if o[0] == size]
            if not own:
                continue
            centres, angles = np.array([o[2] for o in own]), np.array([o[3] for o in own])
            least = np.arccos((_unit(askers["vector"]) @ centres.T).clip(-1, 1)) - angles - ANGLE_SLACK
            may = np.cos(least.clip(0, np.pi)) >= askers["floor"].to_numpy()[:, None]
            for at, outline in enumerate(own):
                if may[:, at].any():
                    yield askers[may[:, at]].assign(block=outline[1])[columns]


def _meet(rows: DataFrame, nearest: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
    """The nearest points of each asker within the block, curve and dimension that it shares with them."""
    order = ["block", "curve", "size", F.col("query_id").asc_nulls_first()]
    return rows.select("block", "curve", "size", "vector", "ids", "query_id", "floor").repartition("block").sortWithinPartitions(*order).mapInPandas(
        nearest, "query_id long, vec_id long, score double")


def _compare(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Holds the points of one block, which come first, and takes its askers as they come."""
    held, points = None, []
    for frame in frames:
        for key, rows in frame.groupby(["block", "curve", "size"], sort=True):
            if key != held:
                held, points = key, []
            asks = rows["query_id"].notna()
            if not asks.all():
                points.append(rows[~asks])
            if asks.any() and points:
                points = [pd.concat(points)]
                askers, some = rows[asks], max(1, CELLS // len(points[0]))
                right = np.stack(points[0]["vector"].to_list())
                for start in range(0, len(askers), some):
                    yield _nearest(askers[start : start + some], right, points[0]["ids"].to_list(), k)


def _nearest(askers: pd.DataFrame, right: np.ndarray, ids: list[np.ndarray], k: int) -> pd.DataFrame:
    """The k nearest ids of each asker among the points of one block, as far as they reach its floor."""
    left = np.stack(askers["vector"].to_list())
    left_size, right_size = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    near = (left @ right.T) / left_size[:, None] / right_size
    # Every point whose rounded cosine may reach the k-th place is kept for the exact order.
    count = min(k + 1, near.shape[1])
    edge = np.maximum(np.partition(near, -count, axis=1)[:, -count], askers["floor"].to_numpy()) - 1e-12
    out = []
    for i, query in enumerate(askers["query_id"].astype("int64")):
        close = np.flatnonzero(near[i] >= edge[i])
        scores = (right[close] * left[i]).sum(axis=1) / (left_size[i] * right_size[close])
        own = [(-s, int(v), s) for s, j in zip(scores.tolist(), close) for v in ids[j] if v != query]
        out += [(query, v, s) for _, v, s in sorted(own)[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
