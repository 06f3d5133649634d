"""Conversations as training texts that fit a token budget, with the parts to learn from marked.

Prefix sums of the turns' token counts choose the spans: each text holds as many
whole turns as fit.  A later text of the same conversation repeats the opening
system turn and the turns just before it, so that it can be understood, and
leaves them out of the loss, so that every answer is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.byte_bpe import tokenizer_json, worker_encoder
from ledgerscope.operators.skew import salted_join

BUDGET = 2048
# Earlier turns that a text may repeat, at most: their number, and their tokens as a part of the budget.
HISTORY_TURNS, HISTORY_PART = 4, 4
# Long conversations are formatted in stretches of so many turn numbers, by different tasks.
STRETCH_TURNS = 256
# Turns held in memory before the finished texts are passed on.
HELD_TURNS = 512

# How the turns of each role begin and end; other roles are named inside theirs.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER, NAMED, OTHER_END = "[ROLE]", "[SAYS]", "[/ROLE]"
LEARNED = "assistant"
# A control string, perhaps with backslashes behind its opening bracket.
CONTROL = re.compile(r"(<<|<|\[)(\\*)(/?SYS>>|/?s>|/?INST\]|/?ROLE\]|SAYS\])")
ESCAPED = re.compile(CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))
TURN = re.compile(r"<<SYS>>(.*?)<</SYS>>|\[INST\](.*?)\[/INST\]|<s>(.*?)</s>|\[ROLE\](.*?)\[SAYS\](.*?)\[/ROLE\]", re.DOTALL)


def escape(text: str) -> str:
    """Part every control string in a text with one more backslash, so that it is none."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its own text starts and ends in it."""
    start, end = MARKS.get(role, (OTHER + escape(role) + NAMED, OTHER_END))
    written = start + escape(text) + end
    return written, len(start), len(written) - len(end)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and the place of the escaped text, of every turn of a formatted text."""
    for found in TURN.finditer(formatted):
        which = found.lastindex
        role = unescape(found[4]) if which == 5 else tuple(MARKS)[which - 1]
        yield role, unescape(found[which]), *found.span(which)


def spans(sizes: np.ndarray, start: int, opening: int, budget: int) -> Iterator[tuple[int, int, int]]:
    """First repeated turn, first new turn and end of every text, from the turns' token counts.

    Turns before ``start`` may only be repeated; ``opening`` tokens are kept
    free for the system turn.  A turn that is too long alone gets its own text.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    while start < len(sizes):
        first = max(np.searchsorted(before, before[start] - budget // HISTORY_PART), start - HISTORY_TURNS, 0)
        for repeated in (first, start):
            end = np.searchsorted(before, before[repeated] + budget - opening, side="right") - 1
            if end > start:
                break
        else:
            end = start + 1
        yield int(repeated), start, int(end)
        start = int(end)


@dataclass
class Stretch:
    """Turns of one stretch of a conversation that are still needed: (text as written, its place, tokens, learned)."""

    key: tuple
    opening: tuple | None = None  # the system turn, once it is behind the turns held
    turns: list[tuple] = field(default_factory=list)
    starts_conversation: bool = True
    new: int = 0  # the first turn held that no text has as its own yet
    made: int = 0


class Formatter:
    """Turns in order become texts; holds a bounded number of turns."""

    def __init__(self, description: str, budget: int):
        self.encoder, self.budget = worker_encoder(description), budget
        self.now: Stretch | None = None

    def add(self, key: tuple, carried: int, role: str, text: str) -> Iterator[tuple]:
        if self.now is None or self.now.key != key:
            yield from self.finish()
            self.now = Stretch(key)
        now = self.now
        written, start, end = render(role, text)
        turn = (written, start, end, len(self.encoder.encode(written)) // 4, role)
        if carried == 0:  # the system turn of an earlier stretch
            now.opening, now.starts_conversation = turn, False
            return
        now.turns.append(turn)
        if carried == 1:  # only to be repeated
            now.new, now.starts_conversation = len(now.turns), False
        elif len(now.turns) >= HELD_TURNS:
            yield from self.texts(last=False)

    def finish(self) -> Iterator[tuple]:
        if self.now is not None:
            yield from self.texts(last=True)
            self.now = None

    def texts(self, last: bool) -> Iterator[tuple]:
        now = self.now
        begins = now.starts_conversation and now.turns[0][4] == "system"
        opening = now.opening or (now.turns[0] if begins else None)
        found = list(spans(np.array([t[3] for t in now.turns]), now.new, opening[3] if opening else 0, self.budget))
        if not last:
            found.pop()  # more turns may fit into the last one
        for repeated, new, end in found:
            again = now.turns[repeated:new]
            if opening and (now.opening or repeated > 0):
                again = [opening, *again]
            yield self.text(again, now.turns[new:end])
            now.new = end
        if not last:
            done = max(0, now.new - HISTORY_TURNS)
            if done and begins:
                now.opening = opening
            if done:
                now.turns, now.new, now.starts_conversation = now.turns[done:], now.new - done, False

    def text(self, again: list[tuple], own: list[tuple]) -> tuple:
        """One output row: key, stretch, number, text, repeated turns and the spans to learn from."""
        at, learned = sum(len(t[0]) for t in again), []
        for written, start, end, _, role in own:
            if role == LEARNED:
                learned.append({"start": at + start, "end": at + end})
            at += len(written)
        self.now.made += 1
        return (*self.now.key, self.now.made, "".join(t[0] for t in [*again, *own]), len(again), learned)


def _in_stretches(turns: DataFrame) -> DataFrame:
    """Turns with their stretch, and for each stretch the earlier turns that its texts may repeat.

    ``carried`` is 0 for the system turn, 1 for other earlier turns, 2 for the stretch's own.
    """
    own = turns.withColumn("stretch", F.floor(F.col("turn") / STRETCH_TURNS))
    late = F.pmod("turn", F.lit(STRETCH_TURNS)) >= STRETCH_TURNS - HISTORY_TURNS
    before = own.where(late).withColumn("stretch", F.col("stretch") + 1)
    # few conversations have several stretches
    parts = own.select("key", "stretch").distinct()
    several = parts.groupBy("key").agg(F.min("stretch").alias("first"), F.max("stretch").alias("last")).where("first < last")
    systems = own.where("role = 'system'").join(several, "key").where("stretch = first")
    opening = systems.groupBy("key").agg(F.min(F.struct("turn", "role", "text")).alias("opening"), F.min("first").alias("first"))
    later = salted_join(parts, opening, "key", "stretch").where("stretch > first").select("key", "opening.*", "stretch")
    rows = [df.withColumn("carried", F.lit(i)) for i, df in enumerate((later, before, own))]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def format_chats(
    turns: DataFrame, rank_file: str, budget: int = BUDGET, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Texts of at most ``budget`` tokens from all turns: (key, stretch, number, formatted, repeated, learned).

    ``stretch`` and ``number`` order the texts of a conversation, ``repeated``
    counts the leading turns that an earlier text holds as its own, and
    ``learned`` lists the spans of characters under the loss: the texts of
    assistant turns, each in one text only.  No turn is cut; one that exceeds
    the budget stands alone.  Control strings inside texts are escaped.

    Null texts and roles count as empty.  Turns follow their number, nulls
    first, equal numbers by role and text; repeated rows are repeated turns.
    Turns with a null key form one conversation.  Further columns do not matter.
    """
    description = tokenizer_json(rank_file)
    rows = turns.select(
        turns[key].alias("key"), turns[turn].cast("bigint").alias("turn"),
        F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"),
    )
    order = ["key", "stretch", "carried", "turn", "role", "text"]
    rows = _in_stretches(rows).repartition("key", "stretch").sortWithinPartitions(*order).select("key", "stretch", "carried", "role", "text")
    names = ["key", "stretch", "number", "formatted", "repeated", "learned"]
    kind = rows.schema["key"].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter = Formatter(description, budget)

        def packed(made: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.string(), pa.int32(), spans_type]
            columns = list(zip(*made)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        key_type = None
        for part in batches:
            key_type = part.schema.field("key").type
            made = []
            for k, stretch, carried, r, t in zip(*(c.to_pylist() for c in part.columns)):
                made.extend(formatter.add((k, stretch), carried, r, t))
            yield packed(made, key_type)
        if key_type is not None:
            yield packed(list(formatter.finish()), key_type)

    schema = f"key {kind}, stretch bigint, number bigint, formatted string, repeated int, learned array<struct<start: int, end: int>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def read_back(texts: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the formatted texts of each conversation hold: (key, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).

    Repeated turns are left out.  ``turns_sha256`` covers role and text of
    every turn, each followed by a line feed; ``loss_sha256`` all text under the
    loss.  Both run over a conversation as its texts arrive in order, so memory
    does not grow with it.
    """
    order = ["key", "stretch", "number"]
    rows = texts.withColumnRenamed(key, "key").repartition("key").sortWithinPartitions(*order).select("key", "formatted", "repeated", "learned")
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, key_type = None, None

        def packed(done: list[list]) -> pa.RecordBatch:
            columns = list(zip(*((k, n, a.hexdigest(), c, b.hexdigest(), f) for k, n, a, c, b, f in done))) or [()] * len(names)
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for part in batches:
            key_type, done = part.schema.field("key").type, []
            for k, formatted, repeated, learned in zip(*(c.to_pylist() for c in part.columns)):
                if now is None or now[0] != k:
                    if now is not None:
                        done.append(now)
                    now = [k, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in list(parse(formatted))[repeated:]:
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                for span in learned:
                    text = unescape(formatted[span["start"] : span["end"]])
                    now[3] += len(text)
                    now[4].update(text.encode())
                now[5] += len(formatted)
            yield packed(done)
        if now is not None:
            yield packed([now])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
