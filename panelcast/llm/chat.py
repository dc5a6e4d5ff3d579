"""Conversations as training text, with marks on what a model should learn to write.

A template decides what a conversation looks like (see ``chat_template``). Its control
strings tell turns apart, so a text that contains one could pretend to be another
turn. The ``escape`` filter therefore puts a backslash behind the first character of
every control string in a text, and one more where there are backslashes already.
That can be undone exactly, and ``read_turns`` gives back the turns that went in.

Turns are brought together and sorted by Spark and then read one after the other. A
conversation of any length passes through a task without being held there: its text
comes out in pieces of about ``PIECE`` characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.chat_template import compile_template

#: Strings with a meaning in the template or to tokenizers of such chats.
CONTROL = ("[INST]", "[/INST]", "[TURN]", "[TEXT]", "[/TURN]", "<s>", "</s>")

TEMPLATE = """
{%- for m in messages -%}
    {%- if m.role == 'user' -%}
        {{ '[INST] ' ~ (m.text | escape) ~ ' [/INST]' }}
    {%- elif m.role == 'assistant' -%}
        {% generation %}{{ m.text | escape }}{% endgeneration %}</s>
    {%- else -%}
        [TURN]{{ m.role | escape }}[TEXT]{{ m.text | escape }}[/TURN]
    {%- endif -%}
{%- endfor -%}
"""

#: One turn as the template writes it. No text holds a control string, so the first end is the right one.
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[TURN\](.*?)\[TEXT\](.*?)\[/TURN\]|(.*?)</s>", re.S)

#: Characters of a piece of formatted text, and of the rows that are handed on together.
PIECE = 1 << 20
ROWS_TOGETHER = 1000

_CONTROL = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))


def escape(text: str | None) -> str:
    """``text`` without control strings; none is empty."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text or "")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:], text)


def _with_id(df: DataFrame, fields: str) -> StructType:
    """The conversation column of ``df`` followed by ``fields``."""
    return StructType([df.schema["conv_id"], *StructType.fromDDL(fields)])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: Any = lambda row: 0) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length and size."""
    kept, weight = [], 0
    for row in rows:
        kept.append(row)
        weight += size(row)
        if len(kept) == ROWS_TOGETHER or weight >= PIECE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept, weight = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def _formatted_pieces(written: Iterator[tuple[str, bool]]) -> Iterator[tuple[str, list[dict[str, int]]]]:
    """Join what a template writes to pieces, each with the spans of generated text in it."""
    texts, spans, length = [], [], 0
    for text, generated in written:
        if generated and text:
            if spans and spans[-1]["end"] == length:
                spans[-1]["end"] += len(text)
            else:
                spans.append({"start": length, "end": length + len(text)})
        texts.append(text)
        length += len(text)
        if length >= PIECE:
            yield "".join(texts), spans
            texts, spans, length = [], [], 0
    if length:
        yield "".join(texts), spans


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``piece`` (from 0), ``text`` and ``loss``, the spans of the
    piece in code points that a model is to learn; the text of a conversation is that
    of its pieces, which follow each other in order. Turns are ordered by ``turn``,
    equal ones by role and text, nulls first. Repeated rows are turns of their own. A
    null role or text is empty. Rows without a conversation form one together. Other
    columns are ignored.
    """
    schema = _with_id(turns, "piece int, text string, loss array<struct<start: long, end: long>>")
    arrow = to_arrow_schema(schema)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})

        def pieces() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                messages = ({"role": role or "", "text": text or ""} for _, role, text in rows)
                for i, (text, spans) in enumerate(_formatted_pieces(write({"messages": messages}))):
                    yield conv_id, i, text, spans

        yield from _batches(pieces(), arrow, lambda row: len(row[2]))

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(render, schema)


def turns_in(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in the pieces of one conversation that ``TEMPLATE`` wrote."""
    rest = ""
    for piece in pieces:
        rest, at = rest + piece, 0
        while at < len(rest) and (m := _TURN.match(rest, at)):
            user, role, text, assistant = m.groups()
            if user is not None:
                yield "user", unescape(user)
            elif role is not None:
                yield unescape(role), unescape(text)
            else:
                yield "assistant", unescape(assistant)
            at = m.end()
        rest = rest[at:]
    if rest:
        raise ValueError(f"a turn has no end: {rest[:80]!r}")


def read_turns(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` (from 0), ``role`` and ``text`` from conversations that ``TEMPLATE`` formatted."""
    schema = _with_id(formatted, "turn long, role string, text string")
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, i, *turn) for conv_id, rows in groupby(_rows(batches), itemgetter(0))
                 for i, turn in enumerate(turns_in(text for _, text in rows)))
        yield from _batches(found, arrow, lambda row: len(row[3]))

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "text")
    return ordered.mapInArrow(read, schema)


def _digests(pieces: Iterator[tuple]) -> tuple:
    """Numbers and digests of one conversation, read from its pieces."""
    turns, learned = hashlib.sha256(), hashlib.sha256()
    counts = {"turns": 0, "learned": 0, "formatted": 0}

    def texts() -> Iterator[str]:
        for _, _, text, spans in pieces:
            counts["formatted"] += len(text)
            for span in spans:
                plain = unescape(text[span["start"]:span["end"]])
                learned.update(plain.encode())
                counts["learned"] += len(plain)
            yield text

    for role, text in turns_in(texts()):
        turns.update(f"{role}\n{text}\n".encode())
        counts["turns"] += 1
    return counts["turns"], turns.hexdigest(), counts["learned"], learned.hexdigest(), counts["formatted"]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """For each conversation what can be read back from its formatted text.

    Takes the result of ``format_conversations`` as it is, with the pieces of a
    conversation next to each other. Returns ``conv_id``, ``n_turns``, ``turns_sha256``
    (role and text of every turn, each followed by a line end), ``loss_chars`` and
    ``loss_sha256`` (all text to learn, without escapes) and ``formatted_chars``.
    """
    schema = _with_id(formatted, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long")
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *_digests(rows)) for conv_id, rows in groupby(_rows(batches), itemgetter(0)))
        yield from _batches(found, arrow)

    return formatted.mapInArrow(read, schema)
