"""Conversations as training text, with a mask of what a model learns to write.

Each conversation is rendered by a compiled template as a stream, turn by
turn, so one with very many turns needs no more memory than one turn. The
text comes out in consecutive parts. Control strings inside a message are
escaped reversibly, and :func:`read_back` recovers every turn and the learnt
text from the parts alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.templates import compile_template

HEAD, MIDDLE, END = "### ", ": ", " </turn>\n"
TEMPLATE = (
    "{% for m in messages %}{{ '### ' + (m.role | escape) + ': ' }}"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}{{ ' </turn>\n' }}{% endfor %}"
)
_CONTROL = re.compile(r"\\|#(?=##)|:(?= )|<(?=/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]++|\\.|:(?! ))*+): ((?:[^\\ ]++|\\.| (?!</turn>\n))*+) </turn>\n", re.S)
_PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """A backslash before every backslash and every start of a control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns))


def format_conversations(df: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``(conv_id, part, text, spans)``: each conversation's training text in
    consecutive parts, cut between messages; ``spans`` are the start and end
    offsets within the part of what a model learns to write.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Rows go by turn, those
    without one first, and equal turns by role and text; repeated rows are
    turns of their own. A null role or text counts as empty. Rows with a null
    ``conv_id`` form one conversation.
    """
    render = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal render
        render = render or compile_template(template, {"escape": escape})
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            part, size, texts, spans = 0, 0, [], []
            turns_done = [0]

            def messages() -> Iterator[dict[str, str]]:
                for _, _, role, text in rows:
                    yield {"role": role or "", "text": text or ""}
                    turns_done[0] += 1

            def flush() -> pa.RecordBatch:
                columns = [[conv_id], [part], ["".join(texts)], [spans]]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))
                return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "part", "text", "spans"])

            before = 0
            for text, learnt in render(messages()):
                if turns_done[0] != before and size > _PART_CHARS:
                    yield flush()
                    part, size, texts, spans = part + 1, 0, [], []
                before = turns_done[0]
                if learnt:
                    spans += [size, size + len(text)]
                texts.append(text)
                size += len(text)
            yield flush()

    turns = df.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.mapInArrow(run, "conv_id long, part long, text string, spans array<long>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text of each conversation, read
    from its formatted parts alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, parts in groupby(_rows(batches), key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, _, text, spans in parts:
                at = 0
                while at < len(text):
                    turn = _TURN.match(text, at)
                    if not turn:
                        raise ValueError(f"conversation {conv_id}: no turn at character {at}")
                    turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                    n_turns, at = n_turns + 1, turn.end()
                for start, end in zip(spans[::2], spans[1::2]):
                    learnt = unescape(text[start:end])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                chars += len(text)
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if found:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return dealt.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
