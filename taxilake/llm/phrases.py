"""Phrases of a benchmark inside a corpus, found with a stored positional index.

The corpus is cut into segments of a few megabytes. Each segment files, for every
word it holds, the sorted places where the word stands. Its lists stay with its
texts, so building the index shuffles nothing, and a phrase is looked up in every
segment by itself.

A lookup takes the shortest list among the phrase's words, shifts it to where the
phrase would start, and keeps the starts that the lists of the other words confirm,
rarest word first. Most phrases hold a word that a segment lacks, and end there.
With ``slack`` the other words may each stand a few places off, which finds
phrases with words added or moved.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from taxilake.llm.shared import stored
from taxilake.llm.shingles import mixed

WINDOW_WORDS = 10
SEGMENT_BYTES = 1 << 22
# Bytes hashed at once, so that long texts need no more memory than short ones.
HASH_BYTES = 1 << 18
# Benchmark words sent to the tasks at once: 2 MB.
BLOCK_WORDS = 1 << 18

# Letters and digits, and every byte of a character beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_POSTINGS = "segment long, sizes array<int>, terms binary, ends binary, places binary"
_FOUND = "segment long, at int, hits array<int>, items array<string>, near_items array<string>"


def word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and 64-bit hash of every word in texts laid end to end.

    ``begins`` are the texts' first bytes. Words are runs of ASCII letters and
    digits and of characters beyond ASCII, with A-Z in lower case.
    """
    data = _LOWER[data]
    inside = _IN_WORD[data]
    first = inside & ~np.concatenate([[False], inside[:-1]]) if len(data) else inside
    begins = begins[begins < len(data)]
    first[begins] = inside[begins]
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = at + HASH_BYTES
        # A word is never cut: the part runs on to the next byte outside of words.
        while end < len(data) and inside[end]:
            outside = np.flatnonzero(~inside[end : end + HASH_BYTES])
            end += int(outside[0]) if len(outside) else HASH_BYTES
        own = np.flatnonzero(first[at:end])
        if len(own):
            count = np.cumsum(first[at:end]) - 1
            place = np.arange(len(count)) - own[count]
            coded = mixed(place.astype(np.uint64) * np.uint64(256) + data[at:end])
            starts.append(own + at)
            hashes.append(mixed(np.add.reduceat(coded * inside[at:end], own)))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and ends[-1] > ends[0] else np.empty(0, np.uint8)
    return data, ends - ends[0]


def _parts(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, words and words per text of the texts, as many at a time as ``most_bytes`` hold."""
    for batch in batches:
        data, ends = _text_bytes(batch.column("text"))
        row = 0
        while row < batch.num_rows:
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1)
            starts, hashes = word_hashes(data[ends[row] : ends[last]], ends[row:last] - ends[row])
            before = np.searchsorted(starts, ends[row : last + 1] - ends[row])
            yield batch.column("id").slice(row, last - row), hashes, np.diff(before)
            row = last


def index_texts(docs: DataFrame) -> DataFrame:
    """The stored positional index of ``docs`` (doc_id, text): one row per segment.

    Null and empty texts have no words but stay in the index. It serves any number
    of benchmarks. Words count as equal when their 64-bit hashes are.
    """
    ids = StructField("ids", ArrayType(docs.schema["doc_id"].dataType), True)
    schema = StructType([ids, *StructType.fromDDL(_POSTINGS).fields])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, hashes, sizes in _parts(batches, SEGMENT_BYTES):
            # The sort is stable, so the places of each word ascend.
            order = np.argsort(hashes, kind="stable")
            changes = np.flatnonzero(np.diff(hashes[order])) + 1
            ends = np.append(changes, len(order)) if len(order) else changes
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), pa.array([uuid.uuid4().int >> 65]),
                pa.array([sizes.astype(np.int32)], pa.list_(pa.int32())),
                *[pa.array([a.tobytes()], pa.binary()) for a in (hashes[order][ends - 1], ends.astype(np.int32), order.astype(np.int32))]],
                names=schema.fieldNames())

    return stored(docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(post, schema), "phrase-index")


def find_windows(terms: np.ndarray, ends: np.ndarray, filed: np.ndarray, sizes: np.ndarray, windows: np.ndarray,
                 slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Every window (row of word hashes) and where in the segment it starts.

    ``terms`` and ``ends`` are the words with lists and the lists' ends in ``filed``,
    whose entries hold the list's number above 32 bits of place; ``sizes`` are the
    words per text. The rarest word of a window stands in its exact place; the
    others may be up to ``slack`` places off, within the same text.
    """
    if not len(terms) or not len(windows):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words, index = np.unique(windows, return_inverse=True)
    term = np.searchsorted(terms, words).clip(max=len(terms) - 1)
    length = np.where(terms[term] == words, np.diff(ends, prepend=0)[term], 0)
    term, length = term[index.reshape(windows.shape)], length[index.reshape(windows.shape)]
    window = np.flatnonzero(length.min(axis=1) > 0)
    rarity = np.argsort(length[window], axis=1, kind="stable")

    first = rarity[:, 0]
    count, lists = length[window, first], term[window, first]
    row = np.repeat(np.arange(len(window)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = (filed[ends[lists][row] - count[row] + within] & 0xFFFFFFFF) - first[row]
    # A window lies within one text.
    text_ends = np.cumsum(sizes)
    text = np.searchsorted(text_ends, start + first[row], "right")
    low, high = text_ends[text] - sizes[text], text_ends[text]
    held = (start >= low) & (start + windows.shape[1] <= high)
    for step in range(1, windows.shape[1]):
        row, start, low, high = (a[held] for a in (row, start, low, high))
        other = rarity[row, step]
        list_key = term[window[row], other] << 32
        least = np.maximum(start + other - slack, low)
        at = np.searchsorted(filed, list_key | least).clip(max=len(filed) - 1)
        held = (filed[at] >= list_key | least) & (filed[at] <= list_key | np.minimum(start + other + slack, high - 1))
    return window[row[held]], start[held]


def find_phrases(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slack: int = 2) -> DataFrame:
    """What each indexed text shares with ``items`` (item_id, text).

    Every ``window_words`` consecutive words of an item are a phrase, and all words
    of a shorter item. Returns one row per text: doc_id, n_words, hits (places of
    its words inside a phrase, from 0), items (ids, as text, of items with a phrase
    there) and near_items (the same with words up to ``slack`` places off). Items
    without words are never found; an item without an id is found, but not named.
    Texts and items that repeat each count by themselves.

    Items go to the tasks in blocks of bounded size, one pass over the index each.
    """
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("at", "text")).select(
        "segment", "at", F.col("text.ids").alias("doc_id"), F.col("text.sizes").cast("long").alias("n_words"))
    for name, kind in [f.split() for f in _FOUND.split(", ")[2:]]:
        rows = rows.withColumn(name, F.lit(None).cast(kind))
    lists = index.select("segment", "sizes", "terms", "ends", "places")
    for names, words, sizes in _item_blocks(items):
        look = partial(_look_up, names=names, words=words, sizes=sizes, window_words=window_words, slack=slack)
        rows = rows.unionByName(lists.mapInArrow(look, _FOUND), allowMissingColumns=True)
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
    return rows.groupBy("segment", "at").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), *merged).drop("segment", "at")


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Names, words and words per item, in blocks of about ``BLOCK_WORDS`` words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words, sizes in _parts(batches, BLOCK_WORDS):
            parts = np.split(words, np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays([names, pa.array([p.tobytes() for p in parts], pa.binary())], names=["id", "words"])

    rows = items.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    block, held = [], 0
    for row in rows.mapInArrow(cut, "id string, words binary").where("length(words) > 0").toLocalIterator():
        block.append((row.id, np.frombuffer(row.words, np.uint64)))
        held += len(block[-1][1])
        if held >= BLOCK_WORDS:
            yield _packed(block)
            block, held = [], 0
    if block:
        yield _packed(block)


def _packed(block: list[tuple]) -> tuple[list, np.ndarray, np.ndarray]:
    return [b[0] for b in block], np.concatenate([b[1] for b in block]), np.array([len(b[1]) for b in block])


def _look_up(batches: Iterator[pa.RecordBatch], names: list, words: np.ndarray, sizes: np.ndarray, window_words: int, slack: int) -> Iterator[pa.RecordBatch]:
    """The hits and items of every text that shares a phrase, segment by segment."""
    # Windows of equal length together: the full ones, and each length of shorter items.
    item_begins, sets = np.cumsum(sizes) - sizes, []
    for length in np.unique(np.minimum(sizes, window_words)):
        own = np.flatnonzero(np.minimum(sizes, window_words) == length)
        count = sizes[own] - length + 1
        item = np.repeat(own, count)
        start = item_begins[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        sets.append((item, words[start[:, None] + np.arange(length)]))
    for batch in batches:
        for row in range(batch.num_rows):
            segment, texts = batch.column("segment")[row].as_py(), batch.column("sizes")[row].values.to_numpy()
            terms, ends, places = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in (
                ("terms", np.uint64), ("ends", np.int32), ("places", np.int32)))
            filed = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(ends, prepend=0)) << 32 | places
            text_ends, edges, pairs = np.cumsum(texts), np.zeros(len(places) + 1, np.int64), {0: [], slack: []}
            for item, windows in sets:
                for off, found in pairs.items():
                    window, start = find_windows(terms, ends, filed, texts, windows, off)
                    found.append(np.stack([np.searchsorted(text_ends, start, "right"), item[window]], axis=1))
                    if not off:
                        edges += np.bincount(start, minlength=len(edges)) - np.bincount(start + windows.shape[1], minlength=len(edges))
            exact, near = (np.unique(np.concatenate(pairs[off]), axis=0) for off in (0, slack))
            own = np.unique(near[:, 0])
            if len(own):
                hits = np.flatnonzero(np.cumsum(edges) > 0)
                begins = text_ends[own] - texts[own]
                inside = [hits[slice(*np.searchsorted(hits, (low, high)))] - low for low, high in zip(begins, text_ends[own])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment] * len(own)), pa.array(own, pa.int32()), pa.array(inside, pa.list_(pa.int32())),
                    _names_of(own, exact, names), _names_of(own, near, names)], names=["segment", "at", "hits", "items", "near_items"])


def _names_of(texts: np.ndarray, pairs: np.ndarray, names: list) -> pa.Array:
    """The named items of each text, from sorted (text, item) pairs."""
    ends = [slice(*np.searchsorted(pairs[:, 0], (t, t + 1))) for t in texts]
    return pa.array([[names[i] for i in pairs[own, 1] if names[i] is not None] for own in ends], pa.list_(pa.string()))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each text repeats the benchmark: one row per document.

    Returns doc_id, n_words, n_hit (words inside a repeated phrase), n_items (items
    with a phrase there), items_sha256 (of their ids, sorted as text and joined by
    commas), contaminated, and n_near_items (items found with words a little off).
    """
    found = find_phrases(index_texts(docs), benchmark, window_words)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
