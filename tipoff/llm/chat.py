"""Formatting of conversations into training windows with a loss mask.

The turns of a conversation are laid out in windows of a token budget.  Running sums
of turn lengths choose where a window ends, always between turns.  Each window starts
with the conversation's system turn and repeats a limited stretch of the history, so
that answers keep their context; repeated turns are masked, so every assistant text is
a target exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.bpe import TreeCodec, load_codec

#: Tokens in a window, and of repeated history in it.
BUDGET = 2048
HISTORY = 512
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of common chat formats, each with any number of backslashes after its first
#: character: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"
PLAIN = re.compile(r"([<\[])(\\*)" + CONTROL)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL)
READ_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)
WINDOW = "conv_id long, window long, text string, fresh array<boolean>, loss array<struct<first:long,last:long>>"
SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """Text without control strings: each gets one more backslash after its first character."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class WindowWriter:
    """Lays out the turns of one conversation; holds no more than the open window."""

    def __init__(self, conv_id: int | None, budget: int, history: int, codec: TreeCodec):
        self.conv_id, self._budget, self._history, self._encode = conv_id, budget, history, codec.encode
        self._system: tuple | None = None
        self._turns: list[tuple] = []  # (role, text, tokens, fresh)
        self._sums = [0]
        self._number = 0

    def add(self, role: str, text: str) -> Iterator[tuple]:
        """Take the next turn; gives the window that it closes, if any."""
        # The three marks of a turn are one token each.
        turn = (role, text, len(self._encode(escape(role))) + len(self._encode(escape(text))) + 3, True)
        if self._sums[-1] + turn[2] > self._budget and any(t[3] for t in self._turns):
            yield self.close()
            self._open(turn[2])
        self._append(turn)
        if role == "system" and self._system is None:
            self._system = turn

    def close(self) -> tuple:
        """The open window as a row of ``WINDOW``."""
        text, fresh, loss, at = [], [], [], 0
        for role, said, _, new in self._turns:
            head, body = TURN + escape(role) + BODY, escape(said)
            if new and role == "assistant":
                loss.append({"first": at + len(head), "last": at + len(head) + len(body)})
            text += [head, body, END]
            fresh.append(new)
            at += len(head) + len(body) + len(END)
        self._number += 1
        return self.conv_id, self._number - 1, "".join(text), fresh, loss

    def _append(self, turn: tuple) -> None:
        self._turns.append(turn)
        self._sums.append(self._sums[-1] + turn[2])

    def _open(self, coming: int) -> None:
        """Start a window with the system turn and the latest turns that fit the history."""
        turns, sums, system = self._turns, self._sums, self._system
        room = min(self._history, self._budget - coming - (system[2] if system else 0))
        first = next((i for i in range(len(turns)) if sums[-1] - sums[i] <= room), len(turns))
        history = [t for t in turns[first:] if not system or t[:2] != system[:2]]
        self._turns, self._sums = [], [0]
        for role, text, tokens, _ in ([system] if system else []) + history:
            self._append((role, text, tokens, False))


def format_chats(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Training windows of every conversation, measured in byte-level BPE tokens (ranks as in ``bpe.load_codec``).

    Returns one row per window: ``conv_id``, ``window`` (from 0), ``text``, ``fresh`` (for
    each turn in it, whether it appears for the first time) and ``loss`` (character spans
    to learn).  Turns go by ``turn``, then role and text; repeated rows stay.  Null turns
    come first, null roles and texts count as empty, and rows with a null ``conv_id`` form
    one conversation.  A turn that does not fit beside the system turn gets a
    window of its own with it.  A conversation is read as a sorted stream, so its length is no limit.
    """
    def windows(batches):
        writer, rows, codec = None, [], load_codec(tokenizer_dir)
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if writer is None or writer.conv_id != conv_id:
                    rows += [writer.close()] if writer else []
                    writer = WindowWriter(conv_id, budget, history, codec)
                rows += writer.add(role, text)
            if rows:
                yield as_batch(rows)
                rows = []
        if writer:
            yield as_batch([writer.close()])

    turns = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(windows, WINDOW))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.bool_()), pa.list_(span)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["conv_id", "window", "text", "fresh", "loss"])


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows say, from their text and mask alone; one row per conversation.

    ``turns_sha256`` digests role, newline, text, newline of every turn that is not a
    repetition, ``loss_sha256`` all text under the mask; both are unescaped.
    """
    def summaries(batches):
        own = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if own is None or own[0] != row["conv_id"]:
                    rows += [finished(own)] if own else []
                    own = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for (role, text), fresh in zip(READ_TURN.findall(row["text"]), row["fresh"]):
                    if fresh:
                        own[1] += 1
                        own[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in row["loss"]:
                    learned = unescape(row["text"][span["first"]:span["last"]])
                    own[3] += len(learned)
                    own[4].update(learned.encode())
                own[5] += len(row["text"])
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
        if own:
            yield pa.RecordBatch.from_pylist([finished(own)])

    def finished(own: list) -> dict:
        return {"conv_id": own[0], "n_turns": own[1], "turns_sha256": own[2].hexdigest(), "loss_chars": own[3],
                "loss_sha256": own[4].hexdigest(), "formatted_chars": own[5]}

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(summaries, SUMMARY)
