"""Prepare the documents table for training: filter, de-duplicate, mix and encode.

Each stage takes (session, documents, folder of tables) and returns a DataFrame,
which is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from taxilake.llm.exact_dedup import drop_exact_duplicates
from taxilake.llm.language_id import accepted_documents
from taxilake.llm.mixing import mixed_documents
from taxilake.llm.ngram_join import drop_near_duplicates
from taxilake.llm.pieces import encode_pieces
from taxilake.llm.shared import stored


# Whole texts are long, so tasks exchange fewer of them at once with Python than Spark's default.
TEXTS_AT_ONCE = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let the session send at most ``TEXTS_AT_ONCE`` rows to a Python worker at once; a lower setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, TEXTS_AT_ONCE)


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels; what has no letters or no clear language goes."""
    bound_batches(spark)
    return accepted_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    bound_batches(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by at least 80% common five-word shingles."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the numbers that bring each source to its target share."""
    bound_batches(spark)
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    bound_batches(spark)
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language ID", identify),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
