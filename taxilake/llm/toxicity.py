"""Toxic passages by maximum-scoring segment search.

Each token weighs the log odds of its use in toxic and clean texts. Counts are
smoothed by Dirichlet priors: a token's prior is the rate of its stem (its first
letters), whose own prior is the rate of all tokens, so an unseen form of a known
stem still counts. Most tokens weigh slightly less than nothing, and a passage
whose weights add up to more than chance explains stands out.

One linear scan finds all disjoint segments of maximal score. The best score of a
text without toxic passages follows an extreme-value distribution whose location
grows with the logarithm of the text's length; scores are measured against it and
turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.shared import balanced_sample, stored

DOCS_PER_LABEL = 4000
TOXIC_SCORE = 0.7
STEM_CHARS = 4
MOST_WEIGHT = 6.0
# Odds of one to e**10 against chance; more evidence changes nothing.
SURE_EXCESS = 10.0
CACHE_WORDS = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")
_CACHES: dict[int, dict[str, float]] = {}


class ToxicityModel(NamedTuple):
    """Token weights, the chance distribution of segment scores, and the fit to probabilities."""

    tokens: dict[str, float]
    stems: dict[str, float]
    other: float
    decay: float
    slope: float = 1.0
    offset: float = 0.0

    def weight(self, token: str) -> float:
        found = self.tokens.get(token)
        return self.stems.get(token[:STEM_CHARS], self.other) if found is None else found

    def excess(self, scores: list[float], tokens: int) -> float:
        """How far segment scores lie above what chance gives in a text of this length.

        The excesses of all segments that beat chance add up; where none does, the best counts.
        """
        each = [self.decay * s - math.log(tokens + 1) for s in scores] or [-math.log(tokens + 1)]
        return min(sum(e for e in each if e > 0) or max(each), SURE_EXCESS)

    def probability(self, excess: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.slope * excess + self.offset))))


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in linear time.

    They are disjoint; each has a positive score that no part or extension of it
    beats. Zero or negative sequences have none.
    """
    total = np.concatenate([[0.0], np.cumsum(weights)])
    # Start, end, total before, total after, and the nearest earlier segment with a lower total before.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(weights > 0):
        start, end, before, after = int(at), int(at) + 1, total[at], total[at + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, before, after, j))
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def _decay(weights: np.ndarray, chances: np.ndarray) -> float:
    """The positive root of E[exp(decay * weight)] = 1, by bisection."""
    low, high = 0.0, 1.0
    while high < 64 and chances @ np.exp(high * weights) < 1:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chances @ np.exp(middle * weights) < 1 else (low, middle)
    return max(low, 0.05)


def _share(bad: np.ndarray, good: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    """Share of uses in toxic texts, smoothed by a Dirichlet prior worth one document."""
    return (bad + prior) / (bad + good + 1)


def _firm_odds(bad: np.ndarray, good: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log odds of a smoothed share, drawn towards zero by three standard errors."""
    odds = np.log(share / (1 - share))
    doubt = np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
    return np.sign(odds) * np.maximum(np.abs(odds) - 3 * np.minimum(doubt, np.sqrt(1 / (bad + good + 0.5)) + 0.5), 0)


def _fit_weights(rows: DataFrame) -> ToxicityModel:
    """Weights from ``rows`` (doc_id, text, toxic), a bounded sample."""
    words = rows.select("toxic", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0)).alias("words"))
    pairs = words.select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("token"), F.expr("slice(words, 2, greatest(size(words), 1))").alias("after"))).alias("pair"))
    # A use is a token with its next one: copied passages count once.
    uses = pairs.groupBy("pair.token", "pair.after").agg(F.max("toxic").cast("long").alias("bad"), (1 - F.min("toxic")).cast("long").alias("good"))
    counts = uses.groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad + good > 1").toPandas()
    bad, good = counts["bad"].to_numpy(float), counts["good"].to_numpy(float)
    if not bad.sum() or not good.sum():
        return ToxicityModel({}, {}, -0.5, 1.0)
    stem = counts["token"].str[:STEM_CHARS]
    by_stem = pd.DataFrame({"stem": stem, "bad": bad, "good": good}).groupby("stem").sum()
    ratio = good.sum() / bad.sum()
    stem_share = _share(by_stem["bad"].to_numpy() * ratio, by_stem["good"].to_numpy(), 0.5)
    share = pd.Series(stem_share, by_stem.index).reindex(stem).to_numpy()
    firm = _firm_odds(bad, good, _share(bad * ratio, good, share))
    other = -0.5
    # Only tokens surely more than e times as likely in toxic texts add to a passage.
    weights = np.where(firm > 1, np.minimum(firm, MOST_WEIGHT), other)
    stem_odds = _firm_odds(by_stem["bad"].to_numpy(), by_stem["good"].to_numpy(), stem_share)
    stems = {s: min(float(w), MOST_WEIGHT / 2) for s, w in zip(by_stem.index, stem_odds) if len(s) == STEM_CHARS and w > 1}
    known = dict(zip(counts["token"][weights != other], weights[weights != other].tolist()))
    # Tokens with a history of their own must not fall back to their stem.
    own = (weights == other) & (good > 0)
    known |= {t: other for t, s in zip(counts["token"][own], stem[own]) if s in stems}
    uses = good / good.sum() if good.sum() else np.full(len(good), 1 / len(good))
    decay = _decay(np.append(weights, 1.0), np.append(uses * 0.999, 0.001))
    return ToxicityModel(known, stems, other, min(decay, 3.0))


def _score_texts(model: ToxicityModel, cache: dict[str, float], texts: list[str]) -> list[tuple[float, list[tuple[int, int, float]], list[str]]]:
    """For each text: its excess over chance, all maximal segments and the tokens."""
    out = []
    for text in texts:
        tokens = _LETTERS.findall(text.lower())
        weights = list(map(cache.get, tokens))
        if None in weights:
            if len(cache) > CACHE_WORDS:
                cache.clear()
            cache.update((t, model.weight(t)) for t in set(tokens).difference(cache))
            weights = list(map(cache.__getitem__, tokens))
        segments = maximal_segments(np.array(weights)) if weights and max(weights) > 0 else []
        out.append((model.excess([s[2] for s in segments], len(tokens)), segments, tokens))
    return out


def _fit_probability(model: ToxicityModel, rows: list[tuple[int, float]]) -> ToxicityModel:
    """Logistic fit of labels to excess scores, with softened labels so that it stays finite."""
    labels = np.array([r[0] for r in rows], float)
    excess = np.array([r[1] for r in rows])
    bad, good = labels.sum(), (1 - labels).sum()
    if not bad or not good:
        return model
    wanted = np.where(labels == 1, (bad + 1) / (bad + 2), 1 / (good + 2))
    weight = np.where(labels == 1, 0.5 / bad, 0.5 / good)
    middle, spread = excess.mean(), excess.std() + 1e-6
    design, fit = np.stack([(excess - middle) / spread, np.ones_like(excess)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fit @ design, -50, 50)))
        bend = (design * (weight * np.maximum(p * (1 - p), 1e-6))) @ design.T + np.diag([1e-4, 1e-6])
        fit = fit + np.clip(np.linalg.solve(bend, design @ (weight * (wanted - p)) - np.array([1e-4, 1e-6]) * fit), -2, 2)
    slope = max(float(fit[0] / spread), 0.01)
    return model._replace(slope=slope, offset=float(fit[1]) - slope * float(middle))


def train_toxicity(docs: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most about ``docs_per_label`` documents of each label are used. They are
    drawn from the labels alone, so only this bounded list is sent to the texts,
    which stay where they are. Weights come from three quarters of the sample, the
    fit to probabilities from the rest. Null texts and labels are left out.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    drawn = balanced_sample(marked, "toxic", "doc_id", docs_per_label)
    sample = stored(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "toxicity-sample")
    sample = sample.withColumn("fit", F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(4)) == 0)
    model = _fit_weights(sample.where("not fit"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, float] = {}
        for frame in frames:
            scored = _score_texts(shipped.value, cache, frame["text"].tolist())
            yield pd.DataFrame({"toxic": frame["toxic"], "excess": [s[0] for s in scored]})

    rows = sample.where("fit").select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(score, "toxic int, excess double").collect()
    return _fit_probability(model, sorted(tuple(r) for r in rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE) -> DataFrame:
    """Toxicity of every whole text of ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id, score (0 to 1), predicted (1
    from ``threshold`` on) and passages, the segments that beat chance as text
    and score. Null, empty and letterless texts
    have no passage and the lowest score.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    token = hash((model.other, model.decay, model.slope, len(model.tokens), tuple(sorted(model.tokens))[:50]))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shipped.value
        if token not in _CACHES:
            _CACHES.clear()
            _CACHES[token] = {}
        for frame in frames:
            scored = _score_texts(model, _CACHES[token], frame["text"].fillna("").tolist())
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "score": [model.probability(excess) for excess, _, _ in scored],
                "passages": [[{"text": " ".join(tokens[a:b]), "score": s} for a, b, s in segments if model.excess([s], len(tokens)) > 0]
                             for _, segments, tokens in scored]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        score, "doc_id long, score double, passages array<struct<text string, score double>>").select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
