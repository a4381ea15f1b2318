"""Corpus operators over texts, against brute force, the libraries or held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taxilake.llm.byte_gru import ByteGru
from taxilake.llm.components import connected_components
from taxilake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from taxilake.llm.language_id import accepted_documents, identify_language
from taxilake.llm.line_dedup import _meet, deduplicate_lines, edits_between, without_lines
from taxilake.llm.mixing import mix_sources, mixed_documents, source_targets
from taxilake.llm.ngram_join import _close, exact_links, near_duplicates, text_pivots
from taxilake.llm.shingles import shingle_set
from taxilake.llm.token_counts import _lengths, token_counts
from taxilake.llm.toxicity import maximal_segments, score_toxicity, train_toxicity

DOCS = "doc_id long, text string, lang string, source string, text_sha256 string"
ODD = ["", None, " \t\n", "a b c", "a  b c", "a b c", "x" * 20_000, "word " * 9_000, "Σ é 😀 ▁ <|endoftext|>", "a\x1cb\x85c"]


def odd_docs(spark):
    rows = [(i, text, None, None, "own") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], (None, "a b c", None, "s", "own")], DOCS)


def test_equal_texts_share_one_identity(spark):
    docs = odd_docs(spark)
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", row.text or ""), []).append(row.doc_id)
    wanted = sorted((str(i), min(j for j in ids if j is not None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                    for text, ids in groups.items() for i in ids)
    for block_chars in (4096, 8192):
        found = exact_duplicates(docs, block_chars).collect()
        assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in found) == wanted
    assert drop_exact_duplicates(docs).count() == len(groups)
    assert exact_duplicates(docs.limit(0)).isEmpty()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(400)}" for _ in range(60)] for _ in range(6)]
    texts = [" ".join(w if draw.random() > 0.015 else "new" for w in draw.choice(base)) for _ in range(80)] + ODD
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [set(shingle_set(t, 3).tolist()) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_exact_links_of_a_large_group():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 62, 200).astype(np.uint64)
    sets = [np.unique(np.where(draw.random(200) < 0.03, draw.integers(0, 1 << 62, 200).astype(np.uint64), base)) for _ in range(120)]
    label, plain = exact_links(sets), list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b])):
                low, high = sorted((plain[a], plain[b]))
                plain = [low if c == high else c for c in plain]
    assert label.tolist() == plain


def test_long_texts_meet_only_if_they_may_be_linked():
    draw = np.random.default_rng(4)
    one, two = (np.unique(draw.integers(0, 1 << 62, 3000).astype(np.uint64)) for _ in range(2))
    related = np.unique(np.concatenate([one[:2900], two[:50]]))
    unrelated = np.unique(np.concatenate([one[:300], two[300:]]))

    def met(left, right):
        """Regions that hold both sets, and how many of them can't tell the sets apart."""
        (a, n, s), (b, m, t) = (text_pivots(x, np.zeros(len(x), np.int64), 90) for x in (left, right))
        _, i, j = np.intersect1d(a, b, return_indices=True)
        return len(i), _close(s[i, None], t[j, None], n[i], m[j], 90).sum()

    assert met(one, related)[1] > 0
    assert met(one, unrelated)[0] > 0 and met(one, unrelated)[1] == 0


def test_components_are_not_broadcast(spark):
    found = connected_components(spark.createDataFrame([(1, 2), (2, 3), (5, 6), (3, 9), (9, 8)], "a long, b long"))
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    assert {(r.node, r.component) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (9, 1), (8, 1), (5, 5), (6, 5)}


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 30), None, draw.choice("abc") if i % 9 else None, "") for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs, group_rows=64).collect()
    assert len(found) == 900 and all(0 <= r.taken <= 3 * r.size for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 90
    assert sorted(map(str, mix_sources(docs, group_rows=64).collect())) == sorted(map(str, found))
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(odd_docs(spark)).count() == len(ODD) + 2
    assert mix_sources(docs.limit(0)).isEmpty()
    assert source_targets({"a": 1, "b": 100, None: 99}) == {"a": 3.0, "b": pytest.approx(197 * 2 / 3), None: pytest.approx(197 / 3)}


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts(odd_docs(spark), path).collect():
        if r.doc_id is not None:
            text = ODD[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_tasks_count_tokens_in_one_thread(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wall, cpu = time.perf_counter(), time.process_time()
    assert all(n > 0 for i in range(500) for n in _lengths(tokenizer, [f"word{i}x{j}" for j in range(60)]))
    assert time.process_time() - cpu < 1.3 * (time.perf_counter() - wall)


def test_lines_within_two_edits_repeat(spark):
    line = "the quick brown fox jumps over the lazy dog"
    docs = spark.createDataFrame([(1, line + "\nshort"), (2, "short\n" + line.replace("quick", "quack")), (3, line + " again"), (4, line), (5, None)], "doc_id long, text string")
    found = deduplicate_lines(docs)
    assert {r.doc_id: r.dropped for r in found.collect()} == {1: [], 2: [0, 1], 3: [], 4: [0], 5: []}
    texts = {r.doc_id: r.text for r in without_lines(docs, found).collect()}
    assert texts[1] == line + "\nshort" and texts[2] == "" and texts[3] == line + " again"
    assert edits_between("kitten", "sitting", 3) == 3 and edits_between("kitten", "sitting", 2) == 3


def test_equal_short_lines_repeat_and_blank_lines_stay(spark):
    docs = spark.createDataFrame([(1, "Menu\n\nHome\n\r\nMenu "), (2, "menu\n\n\r\n \t\nHome\nHomes")], "doc_id long, text string")
    found = deduplicate_lines(docs)
    assert {r.doc_id: r.dropped for r in found.collect()} == {1: [4], 2: [4]}
    assert {r.doc_id: r.text for r in without_lines(docs, found).collect()}[2] == "menu\n\n\r\n \t\nHomes"


def test_crowded_segment_lists_no_pairs():
    count = 3000
    rows = pa.RecordBatch.from_pydict({"segment": pa.array([7] * 2 * count, pa.int64()), "line_key": pa.array([*range(count)] * 2, pa.int64()),
                                       "filed": [True] * count + [False] * count, "outline": pa.array([0] * 2 * count, pa.int64())})
    assert sum(len(b) for b in _meet(iter([rows.slice(0, 2500), rows.slice(2500)]), 2)) <= 2 * count


def test_template_lines_repeat_the_first_near_one(spark):
    draw = random.Random(4)
    lines = [f"Order number {draw.randrange(10**6)} was sent to you today{'.' * draw.randrange(2)}" for _ in range(300)]
    docs = spark.createDataFrame([(i or None, line) for i, line in enumerate(lines)], "doc_id long, text string")
    wanted = {i or None for i, line in enumerate(lines) if any(edits_between(line, other, 2) <= 2 for other in lines[:i])}
    for crowd_rows in (10, 2048):
        found = deduplicate_lines(docs, crowd_rows=crowd_rows).collect()
        assert {r.doc_id for r in found if r.n_dropped} == wanted and 0 < len(wanted) < 300


def test_gradient_of_the_byte_network():
    network = ByteGru(3, 4)
    network.w = {k: v.astype(float) for k, v in network.w.items()}
    data, labels = np.arange(97, 127, dtype=np.uint8).reshape(5, 6), np.array([0, 1, 2, 0, 1])
    _, slopes = network.gradients(data, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        network.w[name][at] += 1e-4
        up = network.gradients(data, labels)[0]
        network.w[name][at] -= 2e-4
        down = network.gradients(data, labels)[0]
        network.w[name][at] += 1e-4
        assert slope[at] == pytest.approx((up - down) / 2e-4, rel=0.02)


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    sounds = {"xa": ["ka", "to", "ri", "mu"], "yb": ["schl", "ent", "ung", "ver"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(12)), lang, None, "") for i in range(200) for lang in [draw.choice(["xa", "yb"])]]
    docs = spark.createDataFrame([*rows, (900, "123 $$", None, None, ""), (901, None, "xa", None, "")], DOCS)
    found = {r.doc_id: r for r in identify_language(docs, docs.where("doc_id < 100")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _, _ in rows if i >= 100)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert accepted_documents(docs).count() == 200


def test_random_letters_are_rejected(spark):
    draw = random.Random(6)
    sounds = {"xa": ["ka", "to", "ri", "mu"], "yb": ["schl", "ent", "ung", "ver"], "zc": ["eau", "que", "ille", "oi"], "wd": ["th", "ing", "ow", "sh"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(80)), lang) for i in range(200) for lang in [draw.choice(list(sounds))]]
    noise = [(1000 + i, " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(2, 11))) for _ in range(400)), None) for i in range(20)]
    short = [(2000, "kato", None), (2001, "schlent 12 %", None)]
    kept = {r.doc_id for r in accepted_documents(spark.createDataFrame(rows + noise + short, "doc_id long, text string, lang string")).collect()}
    assert kept == {*range(200), 2000, 2001}


def test_toxic_segments(spark):
    assert maximal_segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    draw = random.Random(4)
    plain = [f"w{chr(97 + k)}{chr(98 + k)}" for k in range(20)]
    rows = []
    for i in range(400):
        words = draw.choices(plain, k=40)
        for bad in ["badword", "vileword"] * (i % 4 == 0):
            words.insert(draw.randrange(len(words)), bad)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, train_toxicity(docs, docs.where("doc_id < 300"))).collect()}
    assert found == {i: toxic or 0 for i, _, toxic in [*rows, (900, None, None), (901, "", None)]}


def test_segments_equal_brute_force_and_take_linear_time():
    draw = np.random.default_rng(4)

    def best(weights, low, high):
        """Maximal segments by their definition: the best part, the shortest first, then both sides of it."""
        total = np.concatenate([[0], np.cumsum(weights)])
        ways = [(total[b] - total[a], a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        top = max(ways, default=(0,), key=lambda w: (w[0], w[1]))
        return best(weights, low, top[2]) + [top[2:]] + best(weights, top[3], high) if top[0] > 0 else []

    for _ in range(150):
        # Whole random weights with fractions of their own never tie.
        weights = draw.integers(-6, 6, 14) + draw.random(14) / 7
        assert [s[:2] for s in maximal_segments(weights)] == best(weights, 0, len(weights))
    # Each toxic word after five plain ones starts lower than the last: the case that walks back furthest.
    weights = np.tile([-1.0] * 5 + [3.0], 100_000)
    start = time.perf_counter()
    assert len(maximal_segments(weights)) == 100_000
    assert len(maximal_segments(-np.abs(weights))) == 0 and time.perf_counter() - start < 20


def test_mix_does_not_depend_on_files_or_order(spark):
    draw = random.Random(12)
    rows = [(i // 2 if i % 50 == 0 else i, "w " * draw.randint(0, 40), None, draw.choice(["a", "b", None]), "") for i in range(1500)]
    rows += rows[:40]
    results = []
    for parts in (1, 7):
        draw.shuffle(rows)
        docs = spark.createDataFrame(rows, DOCS).repartition(parts)
        results.append(sorted(map(str, mix_sources(docs, group_rows=64).collect())))
    assert results[0] == results[1] and len(results[0]) == len(rows)


def test_number_signs_are_no_letters(spark):
    texts = [(i, "das ist ein deutscher Satz" if i % 2 else "this is an English sentence", "de" if i % 2 else "en") for i in range(40)]
    texts += [(100, "½ ² ①", None), (101, "½ Satz", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, docs).collect()}
    assert found[100] == "und" and found[101] == "de"


def test_columns_with_clashing_names_are_kept(spark):
    rows = [(1, "a b", "s", "x", 1, "k"), (2, "a  b", "s", "x", 2, "k"), (3, "c", None, "x", 3, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, sha string, taken int, of string")
    assert drop_exact_duplicates(docs).columns == docs.columns and drop_exact_duplicates(docs).count() == 2
    assert mixed_documents(docs).columns == docs.columns
    assert without_lines(docs, deduplicate_lines(docs)).columns == docs.columns
    assert accepted_documents(docs.withColumn("lang", F.lit("en"))).columns == [*docs.columns, "lang"]
