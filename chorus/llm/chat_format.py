"""Formats conversations for chat training so that the text can be read back.

A turn is written as its role and text between marks:

    ### user
    What is a turn?</turn>

Text that holds marks of its own would be misread.  So every turn is first written
as it is, parsed again and compared with its source; while they differ, more of
its content is escaped with a backslash.  Turns are parsed without regard to
their neighbours, so what holds for each turn holds for the whole conversation.

Turns follow `turn`, then role and formatted text; nulls come first and repeated
rows stay.  A null text or role is written as an empty one.  All rows without a
conv_id form one conversation.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE, TURN_END = "### ", "\n", "</turn>", "\n"
LEARNED_ROLE = "assistant"

_ESCAPED = re.compile(r"\\([\\#<\n])")
_MARKS = {ROLE_END: re.compile(r"\n"), CLOSE: re.compile(r"### |</turn>")}
# What a parser has to look at in a role and in a text: escapes, and marks without one.
_TOKENS = {end: re.compile(rf"\\[\\#<\n]|{marks.pattern}") for end, marks in _MARKS.items()}


class Malformed(ValueError):
    """Text that is not a sequence of turns."""


def _field_end(text: str, at: int, end: str) -> int:
    """Where the field that starts at `at` meets its end mark."""
    for token in _TOKENS[end].finditer(text, at):
        if token.group() == end:
            return token.start()
        if not token.group().startswith("\\"):
            break
    raise Malformed(f"no {end!r} closes the field at {at}")


def parse(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn of a formatted text; start and end bound its written text."""
    at = 0
    while at < len(text):
        if not text.startswith(OPEN, at):
            raise Malformed(f"no turn starts at {at}")
        start = _field_end(text, at + len(OPEN), ROLE_END) + len(ROLE_END)
        end = _field_end(text, start, CLOSE)
        role = text[at + len(OPEN):start - len(ROLE_END)]
        yield _ESCAPED.sub(r"\1", role), _ESCAPED.sub(r"\1", text[start:end]), start, end
        at = end + len(CLOSE)
        if not text.startswith(TURN_END, at):
            raise Malformed(f"no line ends at {at}")
        at += len(TURN_END)


def _escapes(content: str, end: str) -> Iterator[str]:
    """The content with more and more of it escaped; the last form is always read back as it was."""
    yield content
    yield _MARKS[end].sub(r"\\\g<0>", content)
    yield _MARKS[end].sub(r"\\\g<0>", content.replace("\\", "\\\\"))


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The written turn, and where its text starts and ends in it."""
    for written_role in _escapes(role, ROLE_END):
        for written_text in _escapes(text, CLOSE):
            formatted = f"{OPEN}{written_role}{ROLE_END}{written_text}{CLOSE}{TURN_END}"
            try:
                turns = list(parse(formatted))
            except Malformed:
                continue
            if [turn[:2] for turn in turns] == [(role, text)]:
                return formatted, *turns[0][2:]
    raise AssertionError("a fully escaped turn is always read back")


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [format_turn(role or "", text or "") for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
        formatted, starts, ends = zip(*turns) if turns else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), batch.column("role"), pa.array(formatted, pa.string()),
                                          pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["conv_id", "turn", "role", "formatted", "start", "end"])


def formatted_turns(conversations: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """conv_id, turn, role, formatted, loss_start, loss_end: every turn as it is
    written in its conversation, and the part of it that a model learns to write
    (in characters; null for turns of other roles)."""
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    turns = rows.mapInArrow(_format, "conv_id long, turn long, role string, formatted string, start long, end long")
    learned = F.col("role") == learned_role
    return turns.select("conv_id", "turn", "role", "formatted", F.when(learned, F.col("start")).alias("loss_start"), F.when(learned, F.col("end")).alias("loss_end"))


def conversation_texts(turns: DataFrame) -> DataFrame:
    """conv_id, text, loss (array of {start, end}): each conversation as one text."""
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "formatted")
    before = F.coalesce(F.sum(F.char_length("formatted")).over(by_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = turns.withColumn("at", F.row_number().over(by_turn)).withColumn("before", before)
    pieces = F.array_sort(F.collect_list(F.struct("at", "formatted", (F.col("before") + F.col("loss_start")).alias("start"), (F.col("before") + F.col("loss_end")).alias("end"))))
    return placed.groupBy("conv_id").agg(pieces.alias("pieces")).select(
        "conv_id", F.array_join("pieces.formatted", "").alias("text"),
        F.transform(F.filter("pieces", lambda p: p["start"].isNotNull()), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("loss"))


READ_BACK = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads the sorted turns as they stream past: no conversation is ever held whole."""
    current, state = None, None
    done: list[tuple] = []

    def close() -> None:
        if state is not None:
            n_turns, turns, loss_chars, loss, chars = state
            done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    for batch in batches:
        for conv_id, formatted, loss_start, loss_end in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]):
            if state is None or conv_id != current:
                close()
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            if loss_start is not None:
                learned = _ESCAPED.sub(r"\1", formatted[loss_start:loss_end])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), READ_BACK.types)], schema=READ_BACK)
            done.clear()
    close()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), READ_BACK.types)], schema=READ_BACK)


def read_back(turns: DataFrame) -> DataFrame:
    """What the formatted turns say, per conversation: n_turns, a digest of all
    roles and texts, the learned text's characters and digest, formatted_chars."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
