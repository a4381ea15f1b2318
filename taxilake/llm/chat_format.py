"""Chat formatting by incremental black-box rendering.

A template is any function from a list of (role, text) turns to one string. The
formatter renders successive prefixes of a conversation and compares consecutive
outputs: what a turn adds is its span, and a template whose output for earlier
turns changes is found out. Two probe texts show which part of the span is the
turn's own text, which the loss mask covers for the trained role.

A template may look back at every earlier turn, so each turn is rendered after the
whole conversation before it. Where a template is known to look back only a few
turns, long conversations are rendered in parts of bounded length, each after the
last turns of the part before it, and no task holds a whole one.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

PART_TURNS = 32
# marked_turns writes each turn by itself; two turns before a part still show whether it leaves them alone.
MARKED_CONTEXT = 2
_PART = ("conv_id long, part long, formatted string, "
         "turns array<struct<role string, start int, end int, text_start int, text_end int, in_loss boolean>>, rewritten array<int>")


def marked_turns(turns: list[Turn]) -> str:
    """A template that marks each turn: ``### role``, its text, ``</turn>``.

    A backslash goes before every backslash and before each place inside a role
    or text where a mark would begin, so :func:`read_marked_turns` gets back
    exactly what went in.
    """
    return "".join(f"### {_escaped(role, True)}\n{_escaped(text)}</turn>\n" for role, text in turns)


def _escaped(text: str, one_line: bool = False) -> str:
    return re.sub(r"[\\\n]|#(?=##)|<(?=/turn>)" if one_line else r"\\|#(?=##)|<(?=/turn>)", r"\\\g<0>", text)


def unescaped(text: str) -> str:
    """The text that :func:`marked_turns` was given for an escaped one."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


_MARKED = re.compile(r"### ((?:[^\\\n]|\\.)*+)\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns of a string made by :func:`marked_turns`."""
    turns, at = [], 0
    while at < len(formatted):
        found = _MARKED.match(formatted, at)
        if not found:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescaped(found[1]), unescaped(found[2])))
        at = found.end()
    return turns


def render_turns(template: Template, turns: list[Turn], context: int = 0, trained: str = "assistant") -> tuple[str, list[dict], list[int]]:
    """Format ``turns`` and locate each; the first ``context`` turns only lead in.

    Returns the string after the context, a record per turn (role, start, end,
    text_start, text_end, in_loss) and the indexes of turns at which the template
    changed its output for earlier ones. Spans hold for a template without such
    turns.
    """
    before = template(turns[:context]) if context else ""
    first, spans, rewritten = len(before), [], []
    for i in range(context, len(turns)):
        role, text = turns[i]
        now = template(turns[: i + 1])
        if not now.startswith(before):
            rewritten.append(i - context)
        one, other = (template([*turns[:i], (role, probe)]) for probe in ("0", "1"))
        head = len(os.path.commonprefix([one, other]))
        tail = len(os.path.commonprefix([one[head + 1 :][::-1], other[head + 1 :][::-1]]))
        start = min(len(before), len(now))
        spans.append({"role": role, "start": start - first, "end": len(now) - first, "text_start": head - first,
                      "text_end": max(head, len(now) - tail) - first, "in_loss": role == trained})
        before = now
    return before[first:], spans, rewritten


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    """Lists of consecutive rows that agree in ``keys``."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and any(held[0][k] != row[k] for k in keys):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained: str = "assistant",
                         context_turns: int | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) for training.

    Turns go by ``turn``; rows of the same turn by role and text, repeated rows
    one after the other. A null role or text counts as empty. Rows without a
    conv_id belong to no conversation and are left out.

    Any template gets whole conversations, each in one task, which renders all
    its prefixes. For a template that looks back at most ``context_turns`` turns,
    name their number: conversations are then split into parts of ``part_turns``
    turns (at least ``context_turns``), so that very long ones spread over tasks.

    Returns one row per conversation or part: conv_id, part (from 0), formatted,
    turns (role, span, span of its text, in_loss) and rewritten, the turns of the
    part at which the template changed its earlier output (empty for a sound
    template). The parts of a conversation, one after the other, are its whole output.
    """
    if context_turns is not None and not 0 <= context_turns <= part_turns:
        raise ValueError(f"context_turns must lie between 0 and part_turns ({part_turns}), not {context_turns}")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("conv_id", "role", "text", (F.row_number().over(order) - 1).cast("long").alias("place"))
    if context_turns is None:
        rows = rows.withColumn("part", F.lit(0).cast("long"))
    else:
        part = F.floor(F.col("place") / part_turns)
        # The last turns of a part also lead in the next one.
        leads = F.col("place") % part_turns >= part_turns - context_turns
        rows = rows.withColumn("part", F.explode(F.when(leads, F.array(part, part + 1)).otherwise(F.array(part))))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "conv_id", "part"):
            conv, number = group[0]["conv_id"], group[0]["part"]
            context = sum(r["place"] < number * part_turns for r in group)
            if context == len(group):
                continue
            text, spans, rewritten = render_turns(template, [(r["role"], r["text"]) for r in group], context, trained)
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv, "part": number, "formatted": text, "turns": spans, "rewritten": rewritten}], schema=_SCHEMA)

    return rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place").mapInArrow(render, _PART)


_SPAN = pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text_start", pa.int32()), ("text_end", pa.int32()), ("in_loss", pa.bool_())])
_SCHEMA = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(_SPAN)), ("rewritten", pa.list_(pa.int32()))])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what :func:`format_conversations` wrote with :func:`marked_turns`.

    Everything is read back from the formatted strings. Returns per conversation:
    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (all text under the loss mask, unescaped)
    and formatted_chars. Parts stream through a running hash, one at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if conv != row["conv_id"]:
                    if state:
                        done.append(finished(conv, state))
                    conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, said in read_marked_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for turn in row["turns"]:
                    if turn["in_loss"]:
                        said = unescaped(text[turn["text_start"] : turn["text_end"]])
                        state[2] += len(said)
                        state[3].update(said.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema=_DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finished(conv, state)))], schema=_DIGESTS)

    def finished(conv: int, state: list) -> tuple:
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` with :func:`marked_turns` and return the digests read back."""
    return conversation_digests(format_conversations(turns, context_turns=MARKED_CONTEXT))
