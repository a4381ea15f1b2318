"""Exact de-duplication by deterministic block naming.

Each text is cut into blocks of a fixed size. All blocks of the corpus are
sorted, and a block's name is the position of the first equal block in that
order, an integer. Adjacent names of a text are then paired and the pairs named
the same way, until one name is left. Two texts are equal exactly when they end
at the same level with the same name: no fingerprint can collide.

The sort is a range partitioning by block and row, so a text copied into a third
of the corpus is spread over many tasks. What the driver sees is one row of
integers per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.shared import ROW_BITS, SPACE_CLASS, free_names, stored

BLOCK_CHARS = 8192

_NAMED = "row long, at long, name long, part int, edge string, edge_last boolean, doc_id long, sha string"


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each row of a sorted partition by where its run of equal values starts.

    The partition's first and last values follow as rows of their own, to find
    runs that go on in the next partition.
    """
    part = TaskContext.get().partitionId()
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.int64(), pa.string()]
    names = ["row", "at", "name", "part", "edge", "edge_last", "doc_id", "sha"]

    def edge(value: str, name: int, last: bool) -> pa.RecordBatch:
        row = [None, None, name, part, value, last, None, None]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    seen, start, last = 0, part << ROW_BITS, None
    for batch in batches:
        count = batch.num_rows
        if not count:
            continue
        values = batch.column("value")
        if last is None:
            yield edge(values[0].as_py(), start, False)
        fresh = np.empty(count, dtype=bool)
        fresh[0] = last is None or values[0].as_py() != last
        fresh[1:] = pc.not_equal(values.slice(1), values.slice(0, count - 1)).to_numpy(zero_copy_only=False)
        places = (part << ROW_BITS) + seen + np.arange(count)
        starts = np.maximum.accumulate(np.where(fresh, places, start))
        seen, start, last = seen + count, int(starts[-1]), values[count - 1].as_py()
        own = [batch.column("row"), batch.column("at"), pa.array(starts), pa.array(np.full(count, part, np.int32)),
               pa.nulls(count, pa.string()), pa.nulls(count, pa.bool_()), batch.column("doc_id"), batch.column("sha")]
        yield pa.RecordBatch.from_arrays(own, names=names)
    if last is not None:
        yield edge(last, start, True)


def _named(blocks: DataFrame) -> DataFrame:
    """``blocks`` (row, at, value, doc_id, sha) with ``name`` in place of ``value``."""
    # The order goes by a start and a hash of the block before the block itself, so
    # that the keys Spark samples to find the ranges are short.
    keys = [F.substring("value", 1, 16), F.xxhash64("value")]
    ordered = blocks.repartitionByRange(*keys, "row", "at").sortWithinPartitions(*keys, "value", "row", "at")
    runs = stored(ordered.mapInArrow(_name_runs, _NAMED), "block-names")
    edges = runs.where("edge is not null")
    firsts = edges.where("not edge_last").select("part", "edge", F.col("name").alias("first_name"))
    lasts = edges.where("edge_last").select("part", F.col("edge").alias("last_edge"), F.col("name").alias("last_name"))
    # Partitions may be empty, so each is compared with the one before it that has rows.
    parts = sorted(r[0] for r in firsts.select("part").collect())
    before = blocks.sparkSession.createDataFrame(
        list(zip(parts[1:], parts[:-1])), "part int, before int")
    carried = firsts.join(before, "part").join(
        lasts.select(F.col("part").alias("before"), "last_edge"), "before").where("edge = last_edge").select("part")
    carried = {r[0] for r in carried.collect()}
    last_names = {r[0]: r[1] for r in lasts.select("part", "last_name").collect()}
    # A run that started in an earlier partition keeps the name it got there.
    moved, previous = [], None
    for part in parts:
        first = part << ROW_BITS
        if part in carried:
            moved.append((first, previous))
            if last_names[part] == first:
                continue
        previous = last_names[part]
    rows = runs.where("edge is null").drop("part", "edge", "edge_last")
    if not moved:
        return rows
    # At most one row per partition of the sort.
    moves = F.broadcast(blocks.sparkSession.createDataFrame(moved, "name long, moved long"))
    return rows.join(moves, "name", "left").withColumn("name", F.coalesce("moved", "name")).drop("moved")


def text_names(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, sha, level and name.

    ``level`` and ``name`` together are the identity of the text after each run
    of white space became one space; a null text counts as empty. ``sha`` is the
    SHA-256 of that text in UTF-8.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_CLASS + "+", " ")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    # One regular expression pass, linear even for a very long text.
    cut = F.posexplode_outer(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = texts.select("row", "doc_id", F.sha2("text", 256).alias("sha"), cut.alias("at", "value")).select(
        "row", F.coalesce("at", F.lit(0)).cast("long").alias("at"), F.coalesce("value", F.lit("")).alias("value"),
        "doc_id", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("sha")).alias("sha"))
    level, done = 0, None
    while True:
        names = _named(blocks)
        longer = names.where("at > 0").select("row").distinct()
        whole = names.join(longer, "row", "left_anti") if level or not longer.isEmpty() else names
        whole = whole.select("doc_id", "sha", F.lit(level).alias("level"), "name")
        done = whole if done is None else done.unionByName(whole)
        if longer.isEmpty():
            return done
        pairs = names.join(longer, "row", "left_semi").groupBy("row", F.expr("at div 2").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right"),
            F.max("doc_id").alias("doc_id"), F.max("sha").alias("sha"))
        blocks = pairs.select("row", "at", F.format_string("%d,%s", "left", F.coalesce(F.col("right").cast("string"), F.lit(""))).alias("value"), "doc_id", "sha")
        level += 1


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) carry a text that another row has too.

    Texts are compared after each run of white space became one space; null
    counts as empty. Of equal texts the smallest doc_id stays; a row without a
    doc_id stays only where no equal text has one. Rows repeated with the same
    doc_id and text are one document for ``kept`` and count each in
    ``group_size``. Returns one row per row of ``docs``: doc_id, keep_id,
    group_size, kept, text_sha256. An empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """
    names = stored(text_names(docs, block_chars), "text-names")
    # Stored, so that both sides of the join are plain exchanges, whose hot
    # keys adaptive execution splits.
    groups = stored(names.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    return names.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text (white-space runs equal), all columns kept."""
    of, kept_sha, sha = free_names(docs, "of", "kept_sha", "sha")
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias(of), F.col("text_sha256").alias(kept_sha)).distinct()
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_CLASS + "+", " ")
    rows = docs.withColumn(sha, F.sha2(text, 256))
    same = rows["doc_id"].eqNullSafe(F.col(of)) & (F.col(sha) == F.col(kept_sha))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", sha]).drop(sha)
