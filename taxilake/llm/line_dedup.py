"""Near-duplicate lines by a segment-partition edit join.

A line within ``t`` edits of another shares at least one of the other's t + 1
segments, shifted by no more than the edits before and after it allow. Each line
files its segments under its length, and looks up the substrings that a slightly
shorter line's segments could match. What meets is verified by a bit-parallel
edit distance.

Template lines that differ in a number share their other segments. Pairs of such a
crowd are never listed: blocks of its lines meet with their texts, and a line's
search ends at the first earlier line near it, since one is enough for it to go.

Lines go by a 64-bit hash until they are verified; copies of a line count once.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.shared import WORD_CLASS, free_names, stored

LEAST_CHARS = 20
CHARS_PER_EDIT = 20
MOST_EDITS = 2
LINE_SLOTS = 1 << 20
# A segment with more rows is crowded: its lines are compared in blocks of four times as many.
CROWD_ROWS = 2048


def allowed_edits(chars: int, most: int = MOST_EDITS) -> int:
    """Edits that a line of this many characters may lie from a shorter or equal one's copy."""
    return min(most, chars // CHARS_PER_EDIT)


def _segments(chars: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the edits + 1 segments of a line, as even as possible."""
    short, longer = divmod(chars, edits + 1)
    sizes = [short + (i > edits - longer) for i in range(edits + 1)]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def segment_keys(line: str, most: int = MOST_EDITS) -> tuple[list[int], list[int]]:
    """Keys under which a line is filed, and keys it looks up among lines up to as long."""
    size, data = len(line), xxhash.xxh3_64_intdigest

    def key(start: int, length: int, of: int, i: int) -> int:
        return data(line[start : start + length].encode("utf-8", "replace"), of * 8 + i)

    filed = [key(start, length, size, i) for i, (start, length) in enumerate(_segments(size, allowed_edits(size, most)))]
    sought = []
    for shorter in range(size, max(size - most, 1) - 1, -1):
        edits, longer = allowed_edits(shorter, most), size - shorter
        if longer > edits:
            continue
        for i, (start, length) in enumerate(_segments(shorter, edits)):
            for place in range(max(start - i, start + longer - (edits - i), 0), min(start + i, start + longer + edits - i) + 1):
                if place + length <= size:
                    sought.append(key(place, length, shorter, i))
    return filed, sought


def edits_between(left: str, right: str, most: int) -> int:
    """Edit distance of two lines, or ``most + 1`` if it is larger.

    Common ends are cut off; a column of the distance table is then kept as two
    bit vectors, and the scan stops once the rest can't bring it back in range.
    """
    same = len(os.path.commonprefix([left, right]))
    left, right = left[same:], right[same:]
    same = len(os.path.commonprefix([left[::-1], right[::-1]]))
    left, right = left[: len(left) - same], right[: len(right) - same]
    if abs(len(left) - len(right)) > most:
        return most + 1
    if not left or not right:
        return len(left) + len(right)
    places: dict[str, int] = {}
    for i, char in enumerate(left):
        places[char] = places.get(char, 0) | 1 << i
    full, top, score = (1 << len(left)) - 1, 1 << len(left) - 1, len(left)
    up, down = full, 0
    for at, char in enumerate(right, 1):
        match = places.get(char, 0)
        across = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & top) - bool(less & top)
        if score - (len(right) - at) > most:
            return most + 1
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(match | down | more)) & full, more & (match | down) & full
    return min(score, most + 1)


def _outline(line: str) -> int:
    """Parity of the letter pairs of a line in 64 classes; an edit changes at most four."""
    data = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32)
    odd = np.bincount((data[1:] * 31 + data[:-1]) * np.uint32(2654435761) >> 26, minlength=64) & 1
    return int(np.packbits(odd.astype(np.uint8)).view(np.int64)[0])


def _file_lines(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The index and lookup rows of the distinct lines of a partition."""
    seen: set[int] = set()
    for batch in batches:
        keys, lines, filed, outlines = [], [], [], []
        for name, line in zip(batch.column("line_key").to_pylist(), batch.column("line").to_pylist()):
            if name in seen:
                continue
            seen.add(name)
            own, sought = segment_keys(line, most)
            keys += own + sought
            count = len(own) + len(sought)
            lines += [name] * count
            filed += [True] * len(own) + [False] * len(sought)
            outlines += [_outline(line)] * count
        yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(lines, pa.int64()), pa.array(filed, pa.bool_()),
                                          pa.array(outlines, pa.int64())], names=["segment", "line_key", "filed", "outline"])


def _meet(batches: Iterator[pa.RecordBatch], most: int, crowd_rows: int = CROWD_ROWS) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of a filed and a seeking line from rows sorted by segment.

    Rows of crowded segments pass on as they are: the segment as a, the line as b, and whether it is filed.
    """
    held, crowded = np.empty((0, 4), np.int64), None
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.cast(pa.int64()).to_numpy() for c in batch.columns], axis=1)])
        if len(rows):
            last = np.searchsorted(rows[:, 0], rows[-1, 0])
            held, rows = rows[last:], rows[:last]
            yield from _parted(rows, most, crowd_rows, crowded)
            if len(held) > crowd_rows or held[0, 0] == crowded:
                crowded = held[0, 0]
                yield from _parted(held, most, crowd_rows, crowded)
                held = held[:0]
    yield from _parted(held, most, crowd_rows, crowded)


def _parted(rows: np.ndarray, most: int, crowd_rows: int, crowded: int | None) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    sizes = np.diff(np.flatnonzero(np.concatenate([[True], rows[1:, 0] != rows[:-1, 0], [True]])))
    many = np.repeat(sizes > crowd_rows, sizes)
    if crowded is not None:
        many |= rows[:, 0] == crowded
    pairs, crowd = _pairs(rows[~many], most), rows[many]
    yield pairs.append_column("filed", pa.nulls(len(pairs), pa.bool_()))
    yield pa.RecordBatch.from_arrays([pa.array(crowd[:, 0]), pa.array(crowd[:, 1]), pa.array(crowd[:, 2] == 1)], names=["a", "b", "filed"])


def _repeats(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Lines of two blocks, one filed and one seeking, that have an earlier near line in the other block."""
    places = rows[["named", "doc_id", "at"]].to_numpy(np.int64)
    _, rank = np.unique(places, axis=0, return_inverse=True)
    rows = rows.assign(rank=rank.ravel()).sort_values("rank")
    gone: set[int] = set()
    sides = [(side["line_key"].to_list(), side["line"].to_list(), side["rank"].to_numpy(), np.array([_outline(x) for x in side["line"]], np.int64))
             for side in (rows[rows["filed"]], rows[~rows["filed"]])]
    for own, other in (sides, sides[::-1]):
        for key, line, place, outline in zip(*own):
            earlier = np.searchsorted(other[2], place)
            if key in gone or not earlier:
                continue
            for i in np.flatnonzero(np.bitwise_count((other[3][:earlier] ^ outline).view(np.uint64)) <= 4 * most):
                edits = allowed_edits(min(len(line), len(other[1][i])), most)
                if edits_between(line, other[1][i], edits) <= edits:
                    gone.add(key)
                    break
    return pd.DataFrame({"line_key": np.array(sorted(gone), np.int64)})


def _crowd_repeats(crowd: DataFrame, texts: DataFrame, first: DataFrame, most: int, crowd_rows: int) -> DataFrame:
    """Keys of the lines in crowded segments (segment, line_key, filed) that have an earlier near line there."""
    parts = crowd.groupBy("segment").agg(F.ceil(F.count("*") / (4 * crowd_rows)).cast("int").alias("parts"))
    own, every = F.pmod(F.xxhash64("line_key"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    # Each filed block meets each seeking block in a task of its own.
    cells = crowd.join(F.broadcast(parts), "segment").join(texts, "line_key").join(first, "line_key").select(
        "segment", "line_key", "line", "filed", F.col("first.doc_id").isNotNull().cast("int").alias("named"), F.coalesce("first.doc_id", F.lit(0)).alias("doc_id"),
        F.col("first.at").alias("at"), own.alias("own"), F.explode(every).alias("other"))
    cells = cells.withColumn("filed_part", F.when(F.col("filed"), F.col("own")).otherwise(F.col("other"))).withColumn(
        "seeking_part", F.when(F.col("filed"), F.col("other")).otherwise(F.col("own")))
    return cells.groupBy("segment", "filed_part", "seeking_part").applyInPandas(lambda rows: _repeats(rows, most), "line_key long").distinct()


def _pairs(rows: np.ndarray, most: int) -> pa.RecordBatch:
    found = [np.empty((0, 2), np.int64)]
    # Rows of one segment that are filed come first: each seeker meets them all.
    rows = rows[np.lexsort((-rows[:, 2], rows[:, 0]))] if len(rows) else rows
    edges = np.flatnonzero(np.diff(rows[:, 0])) + 1
    starts, ends = np.concatenate([[0], edges]).astype(int), np.concatenate([edges, [len(rows)]]).astype(int)
    sizes = ends - starts
    small = np.repeat(sizes <= 8, sizes)
    for lag in range(1, 8):
        if len(rows) > lag:
            left = np.flatnonzero((rows[:-lag, 0] == rows[lag:, 0]) & small[:-lag] & (rows[:-lag, 2] == 1) & (rows[lag:, 2] == 0))
            left = left[np.bitwise_count((rows[left, 3] ^ rows[left + lag, 3]).view(np.uint64)) <= 4 * most]
            found.append(np.stack([rows[left, 1], rows[left + lag, 1]], axis=1))
    for a, b in zip(starts[sizes > 8], ends[sizes > 8]):
        filed = a + int(rows[a:b, 2].sum())
        own = np.unique(rows[a:filed, 1:], axis=0)
        for seeker in np.unique(rows[filed:b, 1:], axis=0):
            near = own[np.bitwise_count((own[:, 2] ^ seeker[2]).view(np.uint64)) <= 4 * most, 0]
            found.append(np.stack([near, np.full(len(near), seeker[0])], axis=1))
    pairs = np.concatenate(found)
    pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def deduplicate_lines(docs: DataFrame, most_edits: int = MOST_EDITS, least_chars: int = LEAST_CHARS, crowd_rows: int = CROWD_ROWS) -> DataFrame:
    """Find the lines of ``docs`` (doc_id, text) that repeat an earlier line of the corpus.

    Lines end at line feeds; spaces at their ends don't count, and blank lines are
    left alone. Lines under ``least_chars`` characters repeat only equal lines. A longer line repeats another that
    lies at most one edit away per 20 characters of the shorter line, and no more
    than ``most_edits``. Lines are ordered by where they occur first (doc_id, line
    number; no doc_id first); a line goes if an equal or near line comes earlier.
    Returns one row per doc_id: doc_id, n_lines, n_dropped and dropped (line
    numbers from 0, ascending). A null text has no line. Rows that share a doc_id
    are one document, whose lines share their numbers.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).select("doc_id", "at", F.trim("line").alias("line"))
    lines = lines.where(F.col("line").rlike(WORD_CLASS)).withColumn("line_key", F.xxhash64("line"))
    # Shorter lines repeat only equal ones, which their keys show.
    long_lines = lines.where(F.length("line") >= least_chars)
    filed = long_lines.select("line_key", "line").mapInArrow(
        lambda batches: _file_lines(batches, most_edits), "segment long, line_key long, filed boolean, outline long")
    met = stored(filed.repartition("segment").sortWithinPartitions("segment").mapInArrow(
        lambda batches: _meet(batches, most_edits, crowd_rows), "a long, b long, filed boolean").distinct(), "line-pairs")
    pairs = met.where("filed IS NULL").select("a", "b")
    crowd = met.where("filed IS NOT NULL").select(F.col("a").alias("segment"), F.col("b").alias("line_key"), "filed")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).unionByName(crowd.select("line_key")).distinct()
    # Slots of the wanted keys, at most LINE_SLOTS rows, keep most other lines out of the shuffle.
    slot = F.pmod("line_key", F.lit(LINE_SLOTS))
    slots = F.broadcast(wanted.select(slot.alias("slot")).distinct())
    near_lines = long_lines.select("line_key", "line").withColumn("slot", slot).join(slots, "slot", "left_semi").drop("slot")
    known = stored(near_lines.join(wanted, "line_key", "left_semi").dropDuplicates(["line_key"]), "line-texts")
    one, other = (known.select(F.col("line_key").alias(x), F.col("line").alias(f"{x}_line")) for x in "ab")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("a_line").to_pylist(), batch.column("b_line").to_pylist()):
                edits = allowed_edits(min(len(a), len(b)), most_edits)
                near.append(edits_between(a, b, edits) <= edits)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    links = pairs.join(one, "a").join(other, "b").select("a", "b", "a_line", "b_line").mapInArrow(verify, "a long, b long")
    # First places, and the first place of any near line.
    place = F.struct("doc_id", "at")
    places = stored(lines.select("doc_id", "at", "line_key"), "line-places")
    first = stored(places.groupBy("line_key").agg(F.min(place).alias("first"), F.count("*").alias("uses")), "line-firsts")
    links = stored(links, "line-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(first.select(F.col("line_key").alias("b"), F.col("first").alias("near_first")), "b").groupBy(
        F.col("a").alias("line_key")).agg(F.min("near_first").alias("near_first"))
    repeats = _crowd_repeats(crowd, known, first, most_edits, crowd_rows).withColumn("repeats", F.lit(True))
    # Only lines that occur again or have a near line can lose a place.
    fates = stored(first.join(near, "line_key", "left").join(repeats, "line_key", "left").where("uses > 1 or near_first < first or repeats").select(
        "line_key", "first", F.coalesce("repeats", F.col("near_first") < F.col("first"), F.lit(False)).alias("gone")), "line-fates")
    dropped = places.join(fates, "line_key").where(F.col("gone") | ~place.eqNullSafe(F.col("first"))).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("at")).alias("dropped"))
    counts = texts.groupBy("doc_id").agg(F.coalesce(F.max(F.size(F.split("text", "\n"))), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return counts.join(dropped.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.size(F.coalesce("dropped", none)).alias("n_dropped"),
        F.coalesce("dropped", none).alias("dropped"))


def without_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the lines that :func:`deduplicate_lines` found taken out of ``text``."""
    of, dropped = free_names(docs, "of", "dropped")
    gone = found.where("n_dropped > 0").select(F.col("doc_id").alias(of), F.col("dropped").alias(dropped))
    kept = F.expr(f"array_join(filter(split(text, '\n'), (line, i) -> not array_contains({dropped}, i)), '\n')")
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col(of)), "left").withColumn(
        "text", F.when(F.col(dropped).isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)
