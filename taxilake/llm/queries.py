"""One job per corpus operator, over whole tables: (session, folder of tables) to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.exact_dedup import exact_duplicates
from taxilake.llm.language_id import identify_language
from taxilake.llm.line_dedup import deduplicate_lines
from taxilake.llm.mixing import mix_sources
from taxilake.llm.neighbours import nearest_neighbours
from taxilake.llm.ngram_join import near_duplicates
from taxilake.llm.phrases import contamination
from taxilake.llm.shared import in_training_fold
from taxilake.llm.token_counts import token_counts
from taxilake.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score.

    The network learns from the two thirds of the rows that are not held out.
    """
    docs = _table(spark, tables, "documents")
    found = identify_language(docs, docs.where(in_training_fold(F.col("doc_id"))))
    return found.select("doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def exact_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_duplicates(_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, passages.

    Labels are learned only from documents that are not held out.
    """
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").where(in_training_fold(F.col("doc_id"))).select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", "predicted", "passages")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    return mix_sources(_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the 49k word-level vocabulary."""
    return token_counts(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by at least 90% common three-word shingles."""
    return near_duplicates(_table(spark, tables, "documents"))


def duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without lines that an earlier line of the corpus nearly equals."""
    return deduplicate_lines(_table(spark, tables, "documents"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth id."""
    return nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats ten words of a benchmark item."""
    return contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
