"""Exact similarity join of texts by the Jaccard distance of their word n-grams.

The Jaccard distance is a metric, and the join works by pivots and the triangle
inequality, on two levels.

Across the corpus the pivots are single n-grams, rare ones first: unrelated texts
are all at distance one from each other, so whole texts would tell nothing apart.
N-grams are dealt by their hash into parts, more of them for larger texts. Over all
parts together two linked texts are within the radius, so they are within it in at
least one part. There they differ in few n-grams, and a text is filed under one pivot
more than it may lack; every link then lies inside some region. A region compares the
parts' sizes and parity sketches, which never overstate a distance, and passes on what
may be linked. As parts are small, one number is sketch enough for texts of any length.

Such groups, texts close to each other, are then joined exactly on whole sets:
texts of the group serve as pivots, each text goes to the region of its nearest
pivot and to those no more than twice the radius further, and regions are split
again until they are small or stop shrinking.

Texts with equal sets are one text for all of this.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.llm.shared import stored
from taxilake.llm.shingles import mixed, shingle_set

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90
SAMPLE_DOCS = 2000
# Least n-grams in a part of a text, on average; at most twice as many.
PART_SHINGLES = 32
# Texts whose pivots are sent on at once.
TEXTS_AT_ONCE = 1000
# Different texts that a task remembers, to file copies once.
HELD_TEXTS = 1 << 18
# Texts and n-grams of a group that are compared as one block.
GROUP_TEXTS = 4000
GROUP_SHINGLES = 1 << 22
# N-grams looked up at once when a text meets others.
SHINGLES_AT_ONCE = 1 << 20
SIZE_BAND_STEPS = 4
ID_SLOTS = 1 << 23
SMALL_REGION = 48


def _least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Fewest n-grams that a text of this size shares with any text linked to it."""
    return -(-size * percent // 100)


def _linked(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size + sizes - shared)


def _sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Parity of the number of n-grams in each of ``64 * words`` classes, as ``words`` numbers."""
    odd = np.bincount((mixed(shingles ^ np.uint64(77)) & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _name(shingles: np.ndarray) -> int:
    """One number for a set of n-grams."""
    return int(mixed(shingles ^ np.uint64(99)).sum(dtype=np.uint64).view(np.int64))


def text_pivots(shingles: np.ndarray, seen: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where to file a text: regions, and the size and sketch of its part in each.

    ``seen`` tells how frequent each n-gram is. Linked texts have to be cut alike, so a
    text is also cut as the largest text is that it may be linked to.
    """
    size, mix = len(shingles), mixed(shingles ^ np.uint64(77))
    least, most = (max(n // PART_SHINGLES, 1).bit_length() - 1 for n in (size, size * 100 // percent))
    found = []
    for level in range(least, most + 1):
        parts = 1 << level
        part = (mix >> np.uint64(6)).astype(np.int64) & (parts - 1)
        sizes = np.bincount(part, minlength=parts)
        odd = np.bincount(part * 64 + (mix & np.uint64(63)).astype(np.int64), minlength=64 * parts) & 1
        sketches = np.packbits(odd.astype(np.uint8)).view(np.int64)
        order = np.lexsort((mix, seen, part))
        part = part[order]
        place = np.arange(size) - (np.cumsum(sizes) - sizes)[part]
        chosen = place <= (sizes - _least_overlap(sizes, percent))[part]
        part = part[chosen]
        found.append((mixed(shingles[order[chosen]] + np.uint64(level)).view(np.int64), sizes[part], sketches[part]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _common_shingles(docs: DataFrame, width: int, sample_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that several of about ``sample_docs`` texts share, with their counts.

    They only order the pivots: any order gives the same links.
    """
    total = docs.count()
    draw = F.pmod(F.xxhash64(F.lit("shingles"), "doc_id"), F.lit(1_000_000)) / 1_000_000

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(shingle_set(text, width).view(np.int64).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], names=["shingle", "n"])

    sample = docs.where(draw < (sample_docs / total if total else 0)).select("text")
    common = sample.mapInArrow(shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 2").toPandas()
    common = common.sort_values("shingle")
    return common["shingle"].to_numpy(np.int64), common["n"].to_numpy(np.int64)


def _forest(size: int, neighbours: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """Component labels of ``size`` items, given for some items the earlier ones they link to."""
    label = np.arange(size)
    for i, near in neighbours:
        if len(near):
            joined = np.unique(np.append(label[near], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def _region_links(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs (id, id) that join the texts of one large region which may be linked.

    ``sizes`` ascend.
    """

    def near() -> Iterator[tuple[int, np.ndarray]]:
        for i in range(1, len(ids)):
            low = np.searchsorted(sizes, _least_overlap(sizes[i], percent))
            yield i, low + np.flatnonzero(_close(sketches[low:i], sketches[i], sizes[low:i], sizes[i], percent))

    label = _forest(len(ids), near())
    return np.stack([ids, ids[label]], axis=1)[label != np.arange(len(ids))]


def _close(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, percent: int) -> np.ndarray:
    """False where sizes or sketches prove that two texts are too far apart."""
    both = left_size + right_size
    shared = -(-percent * both // (100 + percent))
    differ = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int64)
    return (differ <= both - 2 * shared) & (shared <= np.minimum(left_size, right_size))


def exact_links(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """Component labels of the sets under exact links, by recursive pivot regions."""
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    label, radius = np.arange(len(sets)), 1 - percent / 100 + 1e-9
    mark = np.zeros(flat.max() + 1, np.int8)
    # Long enough that the n-grams of a large text don't cancel out.
    words = 1 << int(np.clip(np.ceil(np.log2(sizes.max() / 16)), 2, 8))
    sketches = np.stack([_sketch(s, words) for s in sets])

    def shared_with(i: int, others: np.ndarray) -> np.ndarray:
        own = flat[starts[i] : starts[i + 1]]
        mark[own] = 1
        shared, parts = [], np.cumsum(sizes[others]) // SHINGLES_AT_ONCE
        for some in np.split(others, np.flatnonzero(np.diff(parts)) + 1):
            lengths = sizes[some]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(starts[some] - (ends - lengths), lengths)
            shared.append(np.add.reduceat(mark[flat[places]], ends - lengths, dtype=np.int64))
        mark[own] = 0
        return np.concatenate(shared)

    def meet(i: int, others: np.ndarray) -> np.ndarray:
        """Join ``i`` with those of ``others`` linked to it; their distances."""
        shared = shared_with(i, others)
        joined = np.unique(np.append(label[others[_linked(shared, sizes[i], sizes[others], percent)]], label[i]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
        return 1 - shared / (sizes[i] + sizes[others] - shared)

    regions = [np.arange(len(sets))]
    while regions:
        region = regions.pop()
        if len(np.unique(label[region])) == 1:
            continue
        parts = [region]
        if len(region) > SMALL_REGION:
            pivots = region[np.linspace(0, len(region) - 1, 8).astype(int)]
            far = np.stack([meet(p, region) for p in pivots])
            home = far.min(axis=0)
            parts = [region[far[k] <= home + 2 * radius] for k in range(len(pivots))]
            # Split only where boundaries are thin; else copies outgrow the gain.
            if sum(map(len, parts)) < 1.3 * len(region) and max(map(len, parts)) < 0.8 * len(region):
                regions += [p for p in parts if len(p) > 1]
                continue
        # Small, or all texts about as far from every pivot: compare them one by
        # one, leaving out those already in one component.
        for at, i in enumerate(region[:-1]):
            later = region[at + 1 :]
            later = later[label[later] != label[i]]
            later = later[_close(sketches[later], sketches[i], sizes[later], sizes[i], percent)]
            if len(later):
                meet(i, later)
    return label


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Link the rows of ``docs`` (doc_id, text) whose n-gram sets are alike.

    Two texts are linked when their shared distinct ``width``-word shingles are at
    least ``percent`` of all theirs (see :func:`shingle_set`). Returns one row per
    row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id
    reached by links, itself included. Null texts and texts without words have no
    shingle and link with nothing. Rows that share a doc_id are one document for
    links; a row without a doc_id has no component.
    """
    common, counts = _common_shingles(docs, width, sample_docs)
    shipped = docs.sparkSession.sparkContext.broadcast((common, counts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(text.as_py(), width) for text in batch.column("text"))
            sizes, names = zip(*[(len(own), _name(own)) for own in sets]) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())],
                                             names=["doc_id", "n_shingles", "text"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shipped.value
        held = set()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = [np.empty((0, 4), np.int64)]
                for text in batch.column("text").slice(start, TEXTS_AT_ONCE):
                    own = shingle_set(text.as_py(), width)
                    name = _name(own)
                    if not len(own) or name in held:
                        continue
                    if len(held) >= HELD_TEXTS:
                        held.clear()
                    held.add(name)
                    at = np.searchsorted(common, own.view(np.int64)).clip(max=max(len(common) - 1, 0))
                    seen = np.where(common[at] == own.view(np.int64), counts[at], 0) if len(common) else np.zeros(len(own), np.int64)
                    pivots, sizes, sketches = text_pivots(own, seen, percent)
                    rows.append(np.stack([pivots, np.full(len(pivots), name), sizes, sketches], axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows).T], names=["pivot", "text", "n", "sketch"])

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(whole.mapInArrow(describe, "doc_id long, n_shingles long, text long"), "shingle-sets")
    # Equal sets are one text, named by its smallest doc_id.
    texts = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy("text", "n_shingles").agg(
        F.min("doc_id").alias("text_id")), "texts")
    regions = whole.select("text").mapInArrow(file, "pivot long, text long, n long, sketch long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            if len(rows):
                last = np.searchsorted(rows[:, 0], rows[-1, 0])
                held, rows = rows[last:], rows[:last]
                yield pairs(rows)
        if held is not None:
            yield pairs(held)

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        # Copies filed by several tasks follow each other.
        rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))] if len(rows) else rows
        edges = np.flatnonzero(np.diff(rows[:, 0])) + 1
        starts, ends = np.concatenate([[0], edges]).astype(int), np.concatenate([edges, [len(rows)]]).astype(int)
        found = [np.empty((0, 2), np.int64)]
        small = np.repeat(ends - starts <= 8, ends - starts)
        for lag in range(1, 8):
            left = np.flatnonzero((rows[:-lag, 0] == rows[lag:, 0]) & small[:-lag]) if len(rows) > lag else edges[:0]
            left = left[_close(rows[left, 3:], rows[left + lag, 3:], rows[left, 2], rows[left + lag, 2], percent)]
            found.append(np.stack([rows[left, 1], rows[left + lag, 1]], axis=1))
        for a, b in zip(starts, ends):
            if b - a > 8:
                found.append(_region_links(rows[a:b, 1], rows[a:b, 2], rows[a:b, 3:], percent))
        links = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    candidates = regions.repartition("pivot").sortWithinPartitions("pivot", "n", "text").mapInArrow(compare, "a long, b long")
    groups = connected_components(candidates).withColumnRenamed("node", "text")
    # Linked texts are close in size, so a group is cut into bands of size; a text
    # also goes to the next band where it may have links there.
    step = SIZE_BAND_STEPS * math.log(100 / percent)
    band = F.floor(F.log("n_shingles") / step)
    sized = groups.join(texts.hint("merge"), "text").withColumn(
        "band", F.explode(F.array_distinct(F.array(band, F.floor((F.log("n_shingles") + math.log(100 / percent) + 1e-9) / step)))))
    sized = stored(sized, "near-bands")
    sizes = stored(sized.groupBy("component", "band").agg(
        F.ceil(F.greatest(F.count("*") / GROUP_TEXTS, F.sum("n_shingles") / GROUP_SHINGLES)).alias("blocks")).where("blocks > 1"), "near-blocks")
    # A very large band is cut into blocks, and each pair of blocks is a task.
    sized = sized.join(sizes.hint("merge"), ["component", "band"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own_block = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    members = sized.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.col("text_id").alias("doc_id"), "component", "band", F.least(own_block, "other").alias("left"), F.greatest(own_block, "other").alias("right"))
    members = stored(members, "near-members")
    # A bit for each slot of the ids asked for, ID_SLOTS in all, keeps other texts out of the shuffle.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    bits = members.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    asked = whole.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket").where(F.getbit(byte, (place % 8).cast("int")) == 1)
    grouped = asked.select("doc_id", "text").join(members.hint("merge"), "doc_id")

    task = ["component", "band", "left", "right"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            label = exact_links(sets, percent) if len(sets) > 1 else np.zeros(1, np.int64)
            names = np.array(ids)
            return pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[label])], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in task))
            # Texts become Python objects one at a time.
            for own, doc_id, text in zip(keys, batch.column("doc_id").to_pylist(), batch.column("text")):
                if own != key and ids:
                    yield links()
                    ids, sets = [], []
                key = own
                shingles = shingle_set(text.as_py(), width)
                if len(shingles):
                    ids.append(doc_id)
                    sets.append(shingles)
        if ids:
            yield links()

    links = grouped.repartition(*task).sortWithinPartitions(*task, "doc_id").mapInArrow(verify, "a long, b long")
    found = stored(connected_components(links), "near-components").withColumnRenamed("node", "text_id")
    named = texts.join(found.hint("merge"), "text_id", "left").select("text", F.coalesce("component", "text_id").alias("component_id"))
    return described.join(named.hint("merge"), "text", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the document of smallest doc_id of each group of linked texts, all columns kept.

    Documents without a doc_id stay.
    """
    dropped = near_duplicates(docs, width, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
