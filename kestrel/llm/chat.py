"""Chat conversations as training windows of bounded length with a loss mask.

A turn is written as ``### role: text </turn>`` on lines of its own. Control
strings inside roles and texts get a backslash, as do backslashes themselves,
so every text can be restored exactly and none can pose as a turn.

A window starts with the conversation's system turn and the latest turns that
fit the history budget, then takes new turns while the running token sum stays
within the window's budget; windows begin and end with whole turns. A turn's
tokens are those of a public vocabulary for its text as written, marks included,
so the sum is the window's true length. Only
assistant texts that are new in a window carry loss, so each is learnt once.

Conversations are dealt out by id and read in turn order as a stream: a task
holds one window at a time, however long the conversation.

Defined results: null roles and texts are empty; turns with a null number come
first; ties go by role, then text; repeated rows are turns of their own; a turn
longer than the budget has a window to itself; null ids form one conversation;
an empty table gives no windows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tokens import Encoder, shared_encoder, text_groups

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 128
_END = " </turn>\n"
_CONTROL = re.compile(r"\\|#(?=##)|</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_WINDOW_SCHEMA = "conv_id long, window long, n_repeated int, text string, loss array<struct<start:int,end:int>>"
_DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long, n_windows long")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Turn:
    """A turn as written: its opening mark, its text and the tokens of both with the closing mark."""

    role: str
    head: str
    body: str
    tokens: int = 0


@dataclass
class Window:
    """The turns of the window being filled and the running sums that bound it."""

    budget: int
    history: int
    number: int = 0
    system: Turn | None = None
    turns: list[Turn] = field(default_factory=list)
    repeated: int = 0
    tokens: int = 0

    def add(self, turn: Turn) -> dict | None:
        """Take a turn; returns the window that it closed, if any."""
        closed = None
        if self.tokens + turn.tokens > self.budget and len(self.turns) > self.repeated:
            closed = self.close()
            self._repeat(self.budget - turn.tokens)
        if turn.role == "system" and self.system is None:
            self.system = turn
        self.turns.append(turn)
        self.tokens += turn.tokens
        return closed

    def _repeat(self, room: int) -> None:
        """Begin the next window with the system turn and what fits of the latest turns."""
        kept, sums = [], 0
        head = [self.system] if self.system and self.system.tokens <= room else []
        room = min(self.history, room - sum(t.tokens for t in head))
        for turn in reversed(self.turns):
            sums += turn.tokens
            if sums > room or turn is self.system:
                break
            kept.append(turn)
        self.turns = head + kept[::-1]
        self.repeated, self.tokens, self.number = len(self.turns), sum(t.tokens for t in self.turns), self.number + 1

    def close(self) -> dict:
        text, loss, at = [], [], 0
        for i, turn in enumerate(self.turns):
            start = at + len(turn.head)
            at = start + len(turn.body)
            if turn.role == "assistant" and i >= self.repeated:
                loss.append({"start": start, "end": at})
            text += [turn.head, turn.body, _END]
            at += len(_END)
        return {"window": self.number, "n_repeated": self.repeated, "text": "".join(text), "loss": loss}


def _turns(batches: Iterable[pa.RecordBatch], encoder: Encoder) -> Iterator[tuple[int | None, Turn]]:
    """Conversation id and turn of each (id, turn, role, text) row, encoded in groups of bounded size."""
    parts = (batch.slice(start, 512) for batch in batches for start in range(0, batch.num_rows, 512))
    for rows, texts in text_groups(parts, text_at=3):
        turns = [Turn(role, "### " + escape(role).replace(":", "\\:") + ": ", escape(text))
                 for role, text in zip(rows.column(2).to_pylist(), texts)]
        for id_, turn, ids in zip(rows.column(0).to_pylist(), turns, encoder.encode([t.head + t.body + _END for t in turns])):
            turn.tokens = len(ids)
            yield id_, turn


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from batch.slice(start, 512).to_pylist()


def _emit(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 512:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, vocabulary: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS,
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per window: conv_id, window, n_repeated, text, loss (spans of code points).

    ``vocabulary`` is the content of the vocabulary file whose tokens the budgets count.
    """
    sent = turns.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int32()),
                        ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        window, current = None, None
        for id_, turn in _turns(batches, shared_encoder(sent.value)):
            if window is None or id_ != current:
                if window:
                    yield {"conv_id": current, **window.close()}
                window, current = Window(budget, history), id_
            if closed := window.add(turn):
                yield {"conv_id": current, **closed}
        if window:
            yield {"conv_id": current, **window.close()}

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    return turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), *text) \
        .repartition("id").sortWithinPartitions("id", "turn", "role", "text") \
        .mapInArrow(lambda batches: _emit(windows(batches), schema), _WINDOW_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a window; fails on anything that isn't a turn."""
    turns, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2][:-1])))
        at = turn.end()
    return turns


def read_conversations(windows: DataFrame) -> DataFrame:
    """Digests of each conversation as its windows hold it.

    turns_sha256 covers role, line break, text, line break of every turn once;
    loss_sha256 all text under the loss mask.
    """
    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in _DIGEST_SCHEMA.split(", "))])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        found, said, learnt = None, None, None
        for row in _rows(batches):
            if found is None or row["conv_id"] != found["conv_id"]:
                if found:
                    yield found | {"turns_sha256": said.hexdigest(), "loss_sha256": learnt.hexdigest()}
                found = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_windows": 0}
                said, learnt = hashlib.sha256(), hashlib.sha256()
            for role, text in parse_turns(row["text"])[row["n_repeated"]:]:
                said.update(f"{role}\n{text}\n".encode())
                found["n_turns"] += 1
            for span in row["loss"]:
                text = unescape(row["text"][span["start"]:span["end"]])
                learnt.update(text.encode())
                found["loss_chars"] += len(text)
            found["formatted_chars"] += len(row["text"])
            found["n_windows"] += 1
        if found:
            yield found | {"turns_sha256": said.hexdigest(), "loss_sha256": learnt.hexdigest()}

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window") \
        .mapInArrow(lambda batches: _emit(digests(batches), schema), _DIGEST_SCHEMA)
