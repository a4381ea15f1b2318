"""Language identification with a bidirectional recurrent network over bytes.

The network labels every letter position of a text with a probability for each
language it has learned. Its state starts anew at each run of letters, so a word
that occurs again needs no second pass: workers remember the evidence of the
words they have met, up to a fixed number. A document's probabilities pool those
of all its positions, each word counting once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.byte_gru import ByteGru
from taxilake.llm.shared import balanced_sample, free_names

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 600
SAMPLE_CHARS = 1500
MOST_BYTES = 32
CACHE_WORDS = 200_000
# Positions of random letters agree on no language; those of a text in one language mostly do.
ACCEPTED_SUPPORT = 0.25
# Letters with their accents and vowel signs; number signs such as ½ are none.
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_CACHES: dict[int, tuple[dict[str, int], list[np.ndarray]]] = {}


def _byte_runs(word: str) -> list[bytes]:
    """The bytes of a run of letters in parts of bounded length."""
    data = word.encode("utf-8", "replace")
    return [data[i : i + MOST_BYTES] for i in range(0, len(data), MOST_BYTES)]


def train_language_network(texts: list[str], languages: list[str], steps: int = 500, rows: int = 384, seed: int = 7) -> tuple[ByteGru, list[str]]:
    """Fit the network to the letter runs of labelled texts; returns it with its languages in class order."""
    names = sorted(set(languages))
    pairs = [(run, names.index(lang)) for text, lang in zip(texts, languages)
             for word in _LETTERS.findall(text.lower()) for run in _byte_runs(word)]
    network, draw = ByteGru(len(names), seed=seed), np.random.default_rng(seed)
    if not pairs:
        return network, names
    lengths = np.array([len(run) for run, _ in pairs])
    labels = np.array([label for _, label in pairs])
    # Each language weighs the same, and a batch holds one length.
    weight = (1 / np.bincount(labels, minlength=len(names))[labels]) * lengths
    by_length = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    chances = np.array([weight[found].sum() for found in by_length.values()])
    arrays = {n: np.frombuffer(b"".join(pairs[i][0] for i in found), np.uint8).reshape(-1, n) for n, found in by_length.items()}
    cumulative = {n: np.cumsum(weight[found]) for n, found in by_length.items()}
    for step in range(steps):
        n = list(by_length)[draw.choice(len(by_length), p=chances / chances.sum())]
        picked = np.searchsorted(cumulative[n], draw.random(rows) * cumulative[n][-1]).clip(max=len(by_length[n]) - 1)
        network.learn(arrays[n][picked], labels[by_length[n][picked]], 0.02 * (1 - step / steps) + 0.001)
    return network, names


def word_evidence(network: ByteGru, words: list[str]) -> np.ndarray:
    """For each word the mean log probability of its positions, one column per language."""
    runs = [(i, run) for i, word in enumerate(words) for run in _byte_runs(word)]
    total, count = np.zeros((len(words), network.w["bias"].size)), np.zeros(len(words))
    lengths = np.array([len(run) for _, run in runs])
    owners = np.array([i for i, _ in runs])
    for n in np.unique(lengths):
        found = np.flatnonzero(lengths == n)
        for part in np.array_split(found, -(-len(found) // 4096)):
            data = np.frombuffer(b"".join(runs[i][1] for i in part), np.uint8).reshape(-1, n)
            np.add.at(total, owners[part], network.log_probabilities(data).sum(axis=0))
            np.add.at(count, owners[part], n)
    return total / count[:, None]


def _word_rows(network: ByteGru, words: list[str]) -> np.ndarray:
    """What each word adds to a text: its evidence, its bytes split by the probability of each language, and its bytes."""
    evidence = word_evidence(network, words)
    chances = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    sizes = np.array([[len(word.encode("utf-8", "replace"))] for word in words])
    return np.concatenate([evidence, chances / chances.sum(axis=1, keepdims=True) * sizes, sizes], axis=1)


def _document_scores(network: ByteGru, token: int, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pooled probabilities of each text, all zero for a text without a letter, and its support for each language."""
    languages = network.w["bias"].size
    if token not in _CACHES:
        _CACHES.clear()
        _CACHES[token] = {}, [np.zeros((0, 2 * languages + 1))]
    places, (table,) = _CACHES[token]
    words = [_LETTERS.findall(text.lower()) for text in texts]
    distinct = set().union(*words)
    if len(places) + len(distinct) > CACHE_WORDS:
        places.clear()
        table = table[:0]
    new = sorted(distinct.difference(places))
    if new:
        places.update(zip(new, range(len(places), len(places) + len(new))))
        table = np.concatenate([table, _word_rows(network, new)])
    _CACHES[token][1][0] = table
    out, support = np.zeros((2, len(texts), languages))
    for i, own in enumerate(words):
        if own:
            total = table[np.fromiter(map(places.__getitem__, own), np.int64, len(own))].sum(axis=0)
            pooled = np.exp(total[:languages] - total[:languages].max())
            out[i] = pooled / pooled.sum()
            share = total[languages:-1] / total[-1]
            above_chance = (share * languages - 1) / (languages - 1) if languages > 1 else share
            # Few words prove little: their share could as well be higher.
            support[i] = (above_chance + len(own) ** -0.5).clip(0, 1)
    return out, support


def identify_language(docs: DataFrame, labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text) from its whole text.

    The network learns from ``labelled`` (doc_id, text, lang): from at most about
    ``docs_per_language`` rows of each language, and from a window of
    ``sample_chars`` characters at a hashed place of each. Returns one row per
    row of ``docs``: doc_id, lang_pred, score (its probability) and support. The
    score nears 1 with every word that speaks for a language, even in a text of
    random letters. Support is the largest share of the text that speaks for one
    language, from 0 for a share that chance gives to 1 for the whole text, plus a
    margin of one over the root of its number of words. A text that is null or has no letter
    gets ``und``, score and support 0, as do all texts when there is nothing to
    learn from. Ties go to the language first in code-point order.
    """
    spark = docs.sparkSession
    room = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.lit("window"), "doc_id"), room) + 1).cast("int")
    sample = balanced_sample(labelled.where("text is not null"), "lang", "doc_id", docs_per_language)
    rows = sorted(sample.select("doc_id", "lang", F.substring("text", start, F.lit(sample_chars))).collect())
    if not rows:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("support"))
    network, names = train_language_network([r[2] for r in rows], [r[1] for r in rows])
    shipped = spark.sparkContext.broadcast((network, names))
    token = hash((network.w["out"].tobytes(), tuple(names)))

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, names = shipped.value
        for frame in frames:
            scores, support = _document_scores(network, token, frame["text"].fillna("").tolist())
            known = scores.any(axis=1)
            best = np.where(known, scores.argmax(axis=1), len(names))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": pd.Series([[*names, UNKNOWN][i] for i in best], dtype=object),
                                "score": scores.max(axis=1), "support": support.max(axis=1)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, support double")


def accepted_documents(docs: DataFrame, least_support: float = ACCEPTED_SUPPORT) -> DataFrame:
    """``docs`` (doc_id, text, lang) that are in a language, by a support of at least ``least_support``.

    Texts of random letters go, unless they are too short to tell. All columns are kept. The network learns from the labelled rows of ``docs``;
    without any, all documents with a letter stay. Rows that share a doc_id stay
    where one of them is accepted.
    """
    found = identify_language(docs, docs)
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    (of,) = free_names(docs, "of")
    rejected = found.groupBy("doc_id").agg(F.max(F.when(F.col("lang_pred") == UNKNOWN, F.lit(-1.0)).otherwise(F.col("support"))).alias("best")).where(
        F.col("best") < least_support).select(F.col("doc_id").alias(of))
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col(of)), "left_anti")
