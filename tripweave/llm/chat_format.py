"""Chat formatting from a declarative template.

A template names the strings that mark turns, the roles whose text counts for
the loss, and which role may follow which. A finite-state machine walks each
conversation's turns in order, reports turns that break the order, and emits
text segments with a loss flag each.

Control strings inside roles and texts are escaped with a backslash after
their first character and can be restored exactly, so no text can pass for a
turn mark. Every turn is formatted, those out of order too.

Conversations are gathered by id, sorted by turn, and streamed: only one turn
is held at a time, however long a conversation is. Null roles and texts count
as empty; turns of equal number are ordered by role and text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class Template(NamedTuple):
    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    # The roles that may follow each role; "" stands for the start of a conversation.
    order: dict[str, tuple[str, ...]] = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    # Further strings that models treat as control marks.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def marks(self) -> re.Pattern:
        """Control strings, with any number of backslashes after the first character."""
        strings = (self.start, self.middle, self.end, *self.reserved)
        if any(s[0] in t[1:] or "\\" in s for s in strings for t in strings):
            raise ValueError("a control string may not hold a backslash or, after its start, another's first character")
        return re.compile("|".join(f"(?<={re.escape(s[0])})\\\\*(?={re.escape(s[1:])})" for s in strings))


CHAT = Template()
SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn, in order: ``conv_id``, ``turn``, ``in_order`` and ``segments`` (text, loss).

    The conversation's formatted text is all its segments joined. ``in_order``
    is false where the template's order does not allow the turn's role.
    """
    marks = template.marks()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), ""
        for batch in batches:
            allowed, segments = [], []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, state = conv_id, ""
                allowed.append(role in template.order.get(state, ()))
                state = role
                safe_role, safe_text = (marks.sub(lambda m: m[0] + "\\", t) for t in (role, text))
                segments.append([{"text": template.start + safe_role + template.middle, "loss": False},
                                 {"text": safe_text, "loss": role in template.learned}, {"text": template.end, "loss": False}])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], pa.array(allowed, pa.bool_()), pa.array(segments, SEGMENTS)],
                                             names=["conv_id", "turn", "in_order", "segments"])

    rows = conversations.selectExpr("CAST(conv_id AS BIGINT) AS conv_id", "CAST(turn AS BIGINT) AS turn",
                                    "coalesce(role, '') AS role", "coalesce(text, '') AS text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(walk, "conv_id bigint, turn bigint, in_order boolean, segments array<struct<text:string,loss:boolean>>")


class Digest:
    """What is read back from one conversation's formatted text."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.learned.hexdigest(), "formatted_chars": self.formatted_chars}


def read_back(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Parse formatted conversations and digest what they say, one row per conversation.

    Takes the rows of ``format_conversations`` as they come: turns of a
    conversation follow each other within a partition. ``turns_sha256`` covers
    role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss flags.
    """
    marks = template.marks()
    turn = re.compile(f"{re.escape(template.start)}(.*?){re.escape(template.middle)}(.*?){re.escape(template.end)}", re.S)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def plain(text: str) -> str:
        return marks.sub(lambda m: m[0][1:], text)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, segments in zip(batch["conv_id"].to_pylist(), batch["segments"].to_pylist()):
                if now is None or conv_id != now.conv_id:
                    done += [now.row()] if now else []
                    now = Digest(conv_id)
                text = "".join(s["text"] for s in segments)
                now.formatted_chars += len(text)
                for role, said in turn.findall(text):
                    now.turns += 1
                    now.all.update(f"{plain(role)}\n{plain(said)}\n".encode())
                for learned in (plain(s["text"]) for s in segments if s["loss"]):
                    now.loss_chars += len(learned)
                    now.learned.update(learned.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    return formatted.select("conv_id", "segments").mapInArrow(
        parse, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
