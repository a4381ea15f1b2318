"""Benchmark phrases, hard negatives and spelling variants against brute force; all rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from taxilake.llm import phrases
from taxilake.llm.hard_negatives import hard_negatives
from taxilake.llm.phrases import contamination, find_phrases, index_texts
from taxilake.llm.spelling import near_words, spelling_variants

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def windows_of(words, length=10):
    size = min(length, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_contamination_equals_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    pool = ["the", "A", "b2", "naïve", "Ünï", "cat", "of", "日本", "x", "dog's"]
    items = [(i, " ".join(draw.choices(pool, k=draw.choice([0, 1, 3, 9, 10, 11, 30])))) for i in range(30)]
    items += [(7, "the cat of the"), (None, "nameless words here"), (90, None), (91, " .,- ")]
    texts = []
    for _ in range(120):
        parts = [" ".join(draw.choices(pool, k=draw.randrange(40)))]
        if draw.random() < 0.5:
            parts.append((draw.choice(items)[1] or "").upper() if draw.random() < 0.3 else draw.choice(items)[1] or "")
        texts.append(", ".join(parts))
    texts += ["", None, " \t", "the " * 30_000, "x" * 700_000 + " cat", texts[0], "nameless-words!here"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    wanted = {}
    for i, text in enumerate(texts):
        words, hit, ids = words_of(text), set(), set()
        for item, body in items:
            for window in windows_of(words_of(body)):
                size = len(window)
                # Long repeated texts need no search at each place.
                found = [at for at in range(len(words) - size + 1) if words[at] == window[0] and tuple(words[at : at + size]) == window]
                hit.update(p for at in found for p in range(at, at + size))
                if found and item is not None:
                    ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        wanted[i] = (len(words), len(hit), len(ids), digest, bool(hit))
    for block_words in (phrases.BLOCK_WORDS, 40):
        monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
        monkeypatch.setattr(phrases, "SEGMENT_BYTES", 1 << 22 if block_words > 40 else 2000)
        found = contamination(docs, bench).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == wanted


def test_near_phrases_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [item.replace("six ", ""), item.replace("six", "six more"), item.replace("five six", "six five"), item[::-1], item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([("q", item)], "item_id string, text string")
    index = index_texts(docs)
    found = {r.doc_id: (len(r["items"]), len(r.near_items)) for r in find_phrases(index, bench).collect()}
    assert found == {0: (0, 0), 1: (0, 1), 2: (0, 1), 3: (0, 0), 4: (1, 1)}
    assert {r.n_hit for r in contamination(docs, bench.limit(0)).collect()} == {0}
    assert contamination(docs.limit(0), bench).isEmpty()


def brute_negatives(rows, anchors):
    vectors = {i: (np.floor(np.array(v) * 256).astype(int), label) for i, v, label in rows}
    out = set()
    for a in anchors:
        own, label = vectors[a]
        scored = sorted((-int(own @ v), i, other) for i, (v, other) in vectors.items() if i != a and len(v) == len(own))
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and -30 * s <= -100 * n <= -90 * s][:10]
            out |= {(a, p, rank + 1, i, -s, -n) for rank, (n, i) in enumerate(fits)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(6, 24)) / 5
    rows = [(i, (centres[i % 6] + draw.normal(size=24) * 0.1).tolist(), int(draw.integers(0, 4))) for i in range(900)]
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(40)] + [(2000 + i, [0.5, float(i)], i % 2) for i in range(30)]
    rows += [(3000, [1e7] * 24, 1), (3100, [-3e7] * 24, 2)]
    odd = [(4000, None, 1), (4100, [], 1), (4200, [float("nan")] * 24, 1), (4300, [1.0] * 24, None), (None, [1.0] * 24, 1), (4400, [None] * 24, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)
    found = hard_negatives(table, F.col("vec_id") % 100 == 0)
    assert found.dtypes == [(c, "int" if c == "rank" else "bigint") for c in found.columns]
    assert {tuple(r) for r in found.collect()} == brute_negatives(rows, [r[0] for r in rows if r[0] % 100 == 0])
    assert hard_negatives(table.limit(0), F.lit(True)).isEmpty()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_brute_force(spark, monkeypatch):
    draw = random.Random(8)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(900)} | {"a" * n for n in range(5, 90)})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    wanted = {(a, b) for a in words for b in words if a < b and one_edit(a, b)}
    for few in (64, 4):
        monkeypatch.setattr("taxilake.llm.spelling.FEW_WORDS", few)
        found = [(r.word, r.other) for r in near_words(table).collect()]
        assert len(found) == len(set(found)) and set(found) == wanted


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(9)
    base = ["garçon", "letters", "station", "stations", "nation", "ration"]
    texts = []
    for _ in range(400):
        word = draw.choices(base, [9, 30, 40, 12, 6, 3])[0]
        at = draw.randrange(len(word))
        texts.append(f"{word.upper() if draw.random() < 0.2 else word}, {word[:at] + word[at + 1:]}-{word} ÿ× 漢字")
    texts += [None, "", "a" * 50_000, "GARÇON garçon " * 3, texts[0], texts[0]]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in counts.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {tuple(r) for r in spelling_variants(docs).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.get(f) for f in form.values() if f)
    assert spelling_variants(docs.limit(0)).isEmpty()


def test_filed_words_are_not_broadcast(spark):
    words = spark.createDataFrame([("letter", 9), ("leter", 3), ("other", 4)], "word string, n long")
    pairs = near_words(words)
    assert "Broadcast" not in pairs._jdf.queryExecution().toString()
    assert [tuple(r) for r in pairs.collect()] == [("leter", 3, "letter", 9)]
