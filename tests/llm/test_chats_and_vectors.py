"""Chat formatting round trips and neighbour search recall; all rows are made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilake.llm.chat_format import format_conversations, formatted_digests, marked_turns, read_marked_turns, render_turns
from taxilake.llm.neighbours import hilbert_keys, nearest_neighbours

TURNS = "conv_id long, turn long, role string, text string"


def test_marked_turns_read_back(spark):
    turns = [("user\n", "####</turn>\\"), ("assistant", "### x\n</turn>\n"), ("", "")]
    assert read_marked_turns(marked_turns(turns)) == turns
    rows = [(1, i, "assistant" if i % 2 else "user", f"</turn> {i}") for i in range(80)] + [(2, None, None, None), (None, 1, "user", "x")]
    for context, parts in ((None, 1), (2, 3), (0, 3)):
        found = format_conversations(spark.createDataFrame(rows, TURNS), context_turns=context).orderBy("conv_id", "part").collect()
        whole = [r.formatted for r in found if r.conv_id == 1]
        assert "".join(whole) == marked_turns([r[2:] for r in rows[:80]]) and len(whole) == parts
        assert not any(r.rewritten for r in found) and {r.conv_id for r in found} == {1, 2}


def test_templates_see_every_earlier_turn(spark):
    turns = [("assistant" if i % 2 else "user", f"said {i}") for i in range(50)]
    table = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], TURNS)

    def numbered(turns):
        return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns, 1))

    (row,) = format_conversations(table, numbered).collect()
    assert row.formatted == numbered(turns) and row.rewritten == []
    assert [row.formatted[t.text_start : t.text_end] for t in row.turns] == [text for _, text in turns]
    assert row.formatted[row.turns[39].start : row.turns[39].end] == "40. assistant: said 39\n"

    def forgetful(turns):
        # From turn 41 on, the first turn's text is left out.
        return numbered(turns if len(turns) <= 40 else [(turns[0][0], "..."), *turns[1:]])

    assert format_conversations(table, forgetful).first().rewritten == [40]
    with pytest.raises(ValueError, match="context_turns"):
        format_conversations(table, numbered, context_turns=33)


def test_digests_equal_plain_python(spark):
    marks = "\\### Assistant: </turn> ok\n"
    talks = {
        1: [("assistant" if i % 3 else "user", f"{marks}{i} \u00e9\U0001f600") for i in range(70)],
        2: [("assistant", ""), ("assistant", marks), ("assistant", marks)],
        3: [("user", "x")],
        -4: [("", "no role"), ("system\n", "###"), ("assistant", "\\")],
    }
    rows = [(conv, i, role or None, text or None) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    found = formatted_digests(spark.createDataFrame(rows[::-1], TURNS).repartition(5)).collect()
    wanted = set()
    for conv, turns in talks.items():
        said = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        wanted.add((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest(), len(marked_turns(turns))))
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert formatted_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_template_that_rewrites_history_is_found():
    _, _, rewritten = render_turns(lambda turns: f"{len(turns)} turns\n" + marked_turns(turns), [("user", "a"), ("assistant", "b")])
    assert rewritten == [1]


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    ordered = cells[np.argsort(hilbert_keys(cells, 2))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force_within_one_window(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(200, 8))
    vectors[50:90] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    sizes = np.linalg.norm(vectors, axis=1)
    for query in range(0, 200, 50):
        near = (vectors * vectors[query]).sum(axis=1) / sizes / sizes[query]
        wanted = sorted((-round(s, 12), i) for i, s in enumerate(near) if i != query)[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == [i for _, i in wanted]


def test_no_neighbour_is_lost_outside_the_windows(spark):
    draw = np.random.default_rng(2)
    loose, centres = draw.normal(size=(3000, 32)), draw.normal(size=(20, 32))
    vectors = np.concatenate([loose, centres.repeat(50, axis=0) + 0.05 * draw.normal(size=(1000, 32))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, window_rows=64).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(80), np.arange(80) * 50] = -2
    wanted = {(50 * i, int(j)) for i, row in enumerate(near) for j in np.argsort(-row)[:5]}
    assert {(r.query_id, r.vec_id) for r in found} == wanted
