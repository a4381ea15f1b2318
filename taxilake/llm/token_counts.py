"""Token counts of whole texts with a two-tier lookup on the map side.

Texts fall apart at spaces and line feeds, where no token of the supported
tokenizers crosses. The lengths, in tokens, of the most frequent pieces are
broadcast as one compact table. Other pieces are encoded by the tokenizer
library in the worker, which remembers them up to a fixed number. No piece is
ever shuffled, and a count never depends on what either tier holds.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TABLE_PIECES = 1 << 16
CACHE_PIECES = 1 << 18
SAMPLE_DOCS = 2000
TOKEN_LIMIT = 2048
_OPENED: dict[str, tuple] = {}


def _tokenizer(text: str):
    """The tokenizer of a file's content and its worker-wide cache of piece lengths."""
    if text not in _OPENED:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _OPENED.clear()
        _OPENED[text] = tokenizer, {}, [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return _OPENED[text]


def _pieces(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def _lengths(tokenizer, pieces: list[str]) -> list[int]:
    """Tokens of each piece, counted by the calling thread alone.

    The tasks of a worker machine fill its cores already. More threads for each short
    list of pieces would mostly wait for each other, and take processor time for it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def _frequent_pieces(docs: DataFrame, sample_docs: int, pieces: int) -> list[str]:
    """The most frequent pieces of about ``sample_docs`` texts, counted in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(_pieces(text))
        top = [(p, n) for p, n in seen.most_common(pieces) if n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])

    total = docs.count()
    rate = min(1.0, sample_docs / total) if total else 0.0
    draw = F.pmod(F.xxhash64(F.lit("pieces"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = docs.where(F.col("text").isNotNull() & (draw < rate)).select("text")
    seen: Counter[str] = Counter()
    for row in sample.mapInArrow(count, "piece string, n long").toLocalIterator():
        seen[row[0]] += row[1]
    return [p for p, _ in seen.most_common(pieces)]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Count the tokens of every text of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a file of the tokenizers library, read on the driver,
    whose pre-tokenizer splits at white space. Counts are those of the library
    without added begin or end tokens; special strings inside a text count as
    the library's default has it. A null text counts as empty. Returns one row
    per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    ``sample_docs`` bounds the rows that fill the broadcast table, which only
    saves work.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    tokenizer, _, _ = _tokenizer(content)
    frequent = _frequent_pieces(docs, sample_docs, TABLE_PIECES)
    lengths = [len(e.ids) for e in tokenizer.encode_batch_fast(frequent, add_special_tokens=False)]
    shipped = docs.sparkSession.sparkContext.broadcast((content, dict(zip(frequent, lengths))))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_of, table = shipped.value
        tokenizer, cache, special = _tokenizer(text_of)

        def length(text: str) -> int:
            if any(s in text for s in special):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            pieces = _pieces(text)
            found = list(map(table.get, pieces))
            if None not in found:
                return sum(found)
            missed = [p for p, n in zip(pieces, found) if n is None]
            new = list(set(missed).difference(cache))
            if new:
                if len(cache) > CACHE_PIECES:
                    cache.clear()
                    new = list(set(missed))
                cache.update(zip(new, _lengths(tokenizer, new)))
            return sum(filter(None, found)) + sum(map(cache.__getitem__, missed))

        for frame in frames:
            texts = frame["text"].fillna("")
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": [len(t.encode()) for t in texts],
                                "n_tokens": [length(t) for t in texts]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
