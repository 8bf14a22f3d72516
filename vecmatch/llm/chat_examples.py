"""Conversations as training examples: one for each assistant turn, with all turns before it as context.

Only that turn's reply is trainable. A template marks the turns; where a text itself holds a string that
would be taken for a mark, a backslash is put into it, and taken out again when the text is read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.encoding import CHARS_AT_ONCE


class Template(NamedTuple):
    """Marks around each turn: ``start``, role, line feed, text, ``end``.

    ``control`` names all strings that texts must not hold as they are, here those of common chat
    formats; ``start`` and ``end`` count among them.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    control: tuple[str, ...] = ("<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    assistant: str = "assistant"

    def pattern(self) -> re.Pattern[str]:
        """The start of a control string: its first character, and any backslashes between that and the rest."""
        strings = sorted({self.start, self.end, *self.control})
        if any(len(s) < 2 or "\\" in s for s in strings):
            raise ValueError("a control string needs two characters or more and no backslash")
        rests = {first: "|".join(re.escape(s[1:]) for s in strings if s[0] == first) for first in {s[0] for s in strings}}
        return re.compile("|".join(rf"{re.escape(first)}\\*(?={rest})" for first, rest in sorted(rests.items())))


class Turn(NamedTuple):
    role: str
    text: str


class Formatter:
    """Writes turns by a template and reads them back."""

    def __init__(self, template: Template):
        self.template, self._control = template, template.pattern()

    def escape(self, text: str) -> str:
        return self._control.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._control.sub(lambda m: m[0][:-1], text)

    def head(self, role: str) -> str:
        """What comes before a turn's text. A role stays on one line."""
        return self.template.start + self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"

    def turn(self, turn: Turn) -> str:
        return self.head(turn.role) + self.escape(turn.text) + self.template.end

    def turns(self, formatted: str) -> list[Turn]:
        """The turns of a formatted text."""
        found = []
        for part in formatted.split(self.template.end)[:-1]:
            role, _, text = part.removeprefix(self.template.start).partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))
            found.append(Turn(role, self.unescape(text)))
        return found


_EXAMPLES = pa.schema([
    ("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())
])


def chat_examples(
    turns: DataFrame,
    template: Template = Template(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One example per assistant turn: ``conv_id, example`` (from 0), ``text, loss_start, loss_end``.

    ``text`` holds all turns up to the reply; its characters from ``loss_start`` up to ``loss_end`` are
    the reply, the only trainable part. Turns after the last reply end in an example of their own
    without a trainable part, so that no turn is lost. Turns go by ``turn_col``, those without a number
    last, ties by role and text; repeated rows are turns like all others. Null texts and roles count as
    empty, and rows without an id as one conversation. The examples of a conversation lie together, in
    order, in one partition; a task holds one conversation's text so far, as its last example does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = Formatter(template)
        rows, size = [], 0
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, said in groupby(each, key=lambda row: row[0]):
            context, example, rest = "", 0, False
            for _, role, text in said:
                before = len(context) + len(form.head(role))
                context += form.turn(Turn(role, text))
                rest = role != template.assistant
                if not rest:
                    rows.append((conv_id, example, context, before, len(context) - len(template.end)))
                    example, size = example + 1, size + len(context)
                if size >= CHARS_AT_ONCE:
                    yield _batch(rows)
                    rows, size = [], 0
            if rest:
                rows.append((conv_id, example, context, len(context), len(context)))
                size += len(context)
        if rows:
            yield _batch(rows)

    def text(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    said = turns.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")
    )
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.drop("turn").mapInArrow(run, "conv_id long, example long, text string, loss_start long, loss_end long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _EXAMPLES)], schema=_EXAMPLES)


def read_back(examples: DataFrame, template: Template = Template()) -> DataFrame:
    """What the examples of each conversation say, read from their formatted texts.

    ``conv_id, turns`` (structs of role and text), ``replies`` (the text under each example's loss mask,
    in order) and ``formatted_chars`` (characters of all its examples). Takes the result of
    :func:`chat_examples` with its partitions as they are.
    """
    kind = pa.schema([
        ("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("replies", pa.list_(pa.string())), ("formatted_chars", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = Formatter(template)
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, of_one in groupby(each, key=lambda row: row[0]):
            replies, chars, last = [], 0, ""
            for _, _, last, start, end in of_one:
                chars += len(last)
                if end < len(last):  # the mark after a reply is not trainable
                    replies.append(form.unescape(last[start:end]))
            turns = [turn._asdict() for turn in form.turns(last)]
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, "turns": turns, "replies": replies, "formatted_chars": chars}], schema=kind
            )

    return examples.mapInArrow(run, "conv_id long, turns array<struct<role:string,text:string>>, replies array<string>, formatted_chars long")
