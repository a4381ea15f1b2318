"""Spelling variants: every word of a corpus with the frequent word that it is probably a form of.

Words are cut into grams of variable length. Starting at each letter, a gram grows
until few words hold it, so the lists of words per gram stay short. A single edit
touches only the grams that cover it; the others stay whole in both spellings. The
most grams that one edit can touch is known for each word, so filing a word under
one more than that, rarest first, is enough to make near words meet.

On one side of the edit, everything up to the word's end is untouched as well. A
gram's list is therefore kept apart by what precedes the gram, and again by what
follows it, and only words that agree there are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.shared import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A gram that more words hold than this grows by a letter.
FEW_WORDS = 64
# Frequent grams sent to the tasks; beyond so many, FEW_WORDS rises.
MOST_GRAMS = 1 << 18
# Different words counted in a task before their counts are sent on.
HELD_WORDS = 1 << 18

# Runs of letters in Latin-1, whose bytes are the code points up to 255.
_RUN = re.compile(rb"[a-z\xc0-\xff]+")


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs`` (text): word, n.

    Words are runs of the letters A-Z and U+00C0 to U+00FF, with A-Z in lower case.
    Tasks count before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(_RUN.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(seen) >= HELD_WORDS:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter) -> pa.RecordBatch:
    words = pa.array([w.decode("latin-1") for w in seen], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], names=["word", "n"])


def cut_grams(word: str, frequent: dict[str, int], most: int) -> list[tuple[int, int]]:
    """First and last place of the gram that starts at each letter of ``word``.

    A gram has at least two letters, and grows while it is ``frequent``, shorter than
    ``most`` letters and inside the word. So it depends on its own letters alone.
    """
    grams = []
    for start in range(len(word) - 1):
        end = start + 2
        while end < len(word) and end - start < most and word[start:end] in frequent:
            end += 1
        grams.append((start, end))
    return grams


def filing_keys(word: str, frequent: dict[str, int], most: int) -> set[str]:
    """Where to file a word so that it shares a key with every word one edit away.

    ``^`` and ``$`` mark the word's ends. A key is the word up to the end of a gram,
    for edits that follow it, or from its start on, for edits that precede it.
    """
    word = f"^{word}$"
    grams = cut_grams(word, frequent, most)
    edges = [0] * (len(word) + 1)
    for start, end in grams:
        edges[start] += 1
        edges[end] -= 1
    touched = covering = 0
    for edge in edges:
        covering += edge
        touched = max(touched, covering)
    # Both words sort the grams that they share alike: by frequency, letters and place.
    rarest = sorted(grams, key=lambda g: (frequent.get(word[g[0] : g[1]], 0), word[g[0] : g[1]], g[0]))[: touched + 1]
    return {word[:end] for _, end in rarest if end < len(word)} | {word[start:] for start, _ in rarest if start}


def frequent_grams(words: DataFrame, most: int) -> dict[str, int]:
    """Grams of 2 to ``most`` letters that more than a few words hold, with their counts.

    What counts as few rises with the vocabulary, so that the dictionary stays small.
    """
    grams = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("w")).select("w", F.explode(F.sequence(F.lit(1), F.length("w") - 1)).alias("at"))
    cut = F.array(*[F.substring("w", F.col("at"), F.lit(size)) for size in range(2, most + 1)])
    total = grams.count() * (most - 1)
    counts = grams.select(F.explode(F.array_distinct(cut)).alias("gram")).groupBy("gram").count()
    return {r.gram: r["count"] for r in counts.where(F.col("count") > max(FEW_WORDS, total // MOST_GRAMS)).toLocalIterator()}


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """All pairs of ``words`` (word, n) one inserted, deleted or replaced letter apart.

    Each pair comes once, as word, n, other and other_n. Words have to be different
    and have at least ``least_letters`` letters, which is also the longest gram: an
    edit then always leaves a gram whole.
    """
    frequent = frequent_grams(words, least_letters)

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(key=[list(filing_keys(w, frequent, least_letters)) for w in frame["word"]])

    filed = words.select("word", "n").mapInPandas(file, "word string, n long, key array<string>").withColumn("key", F.explode("key"))
    others = filed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    # A small file of words has many keys, which would fill the driver if they were broadcast.
    return filed.join(others.hint("merge"), "key").where(near).select("word", "n", "other", "other_n").distinct()


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, least_ratio: int = 2) -> DataFrame:
    """Words of ``docs`` (text) and the more frequent word that each is a form of.

    Only words of at least ``least_letters`` letters and ``least_count`` occurrences
    take part. A word's form is the most frequent word one edit away (of equals, the
    first in code-point order), if it occurs at least ``least_ratio`` times as often.
    Returns word, form, root (the last form when each form's own form is followed;
    the word itself without one), n, n_near (words one edit away) and form_n. Null
    and empty texts have no words; repeated texts count again.
    """
    words = stored(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    pairs = near_words(words, least_letters)
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    all_words = words.withColumns({"other": F.lit(None).cast("string"), "other_n": F.lit(None).cast("long")})
    best = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("rank"), "other")))
    judged = both.unionByName(all_words).groupBy("word").agg(F.max("n").alias("n"), F.count("other").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= least_ratio * F.col("n")
    found = stored(judged.select("word", "n", "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _followed(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(steps: DataFrame) -> DataFrame:
    """Each word with the last of its forms; every pass doubles the length of the steps.

    Counts at least double from form to form, so a few passes do.
    """
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("after"))
        joined = stored(steps.join(after.hint("merge"), "root", "left").select("word", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved")), "followed")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps
