"""Chat formatting: rebuild final messages from an event log and render them.

A chat service logs events, not messages: streamed deltas, edits and
regenerated answers.  The log is partitioned by conversation and sorted by
message and sequence; one pass then folds the events of each message into its
final text and renders it, holding one message at a time however long the
conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

#: Events that discard what the message held before.
RESETS = ("edit", "regenerate")

MESSAGES_SCHEMA = (
    "conv_id bigint, position bigint, role string, text string, "
    "formatted string, loss_start int, loss_end int"
)
TURNS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
    "loss_sha256 string, formatted_chars bigint"
)
_FLUSH_CHARS = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is marked, and which strings a text must not smuggle in.

    A control string inside a text gets a backslash after its first character,
    one more than it had before, so that removing one restores the text.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    foreign: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    @cached_property
    def _control(self) -> re.Pattern:
        strings = (self.turn_start, self.turn_end, *self.foreign)
        if any(len(s) < 2 or s[0] in s[1:] or "\\" in s for s in strings):
            raise ValueError("a control string needs two characters or more, its first only once")
        rests: dict[str, list[str]] = {}
        for s in strings:
            rests.setdefault(s[0], []).append(re.escape(s[1:]))
        return re.compile("|".join(rf"{re.escape(first)}\\*(?={'|'.join(rest)})" for first, rest in rests.items()))

    def escape(self, text: str) -> str:
        return self._control.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._control.sub(lambda m: m[0][:-1] if len(m[0]) > 1 else m[0], text)

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """The marked turn, and where its text starts and ends in it."""
        name = self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{self.turn_start}{name}\n", self.escape(text)
        return f"{head}{body}{self.turn_end}\n", len(head), len(head) + len(body)

    def parse(self, formatted: str) -> tuple[str, str]:
        """Role and text of one rendered turn."""
        name, _, rest = formatted.removeprefix(self.turn_start).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(name))
        return role, self.unescape(rest.removesuffix(f"{self.turn_end}\n"))


def format_conversations(events: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One rendered row per final message, in order within each conversation.

    ``events`` has conv_id, position (order of the message), message (its id,
    which tells messages at one position apart), sequence, event (``delta``
    appends; ``edit`` and ``regenerate`` start the text anew), role and text.
    Other columns are ignored.  A null role or text is empty, null keys are
    keys of their own and sort first, and events that tie in sequence apply by
    event name and text.  The rows of a conversation stay in one partition, in
    order; their ``formatted`` joined is the training text, and ``loss_start``
    to ``loss_end`` the characters to train on (null for other roles).
    """
    keys = ["conv_id", "position", "message", "sequence", "event"]
    ordered = (
        events.select(*keys, "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions(*keys, "text")
    )

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out, held = [], 0
        for key, role, text in _messages(rows):
            formatted, start, end = template.render(role, text)
            trained = role in template.trained_roles
            out.append((*key[:2], role, text, formatted, start if trained else None, end if trained else None))
            held += len(formatted)
            if held > _FLUSH_CHARS:
                yield _batch(out, MESSAGES_ARROW)
                out, held = [], 0
        if out:
            yield _batch(out, MESSAGES_ARROW)

    return ordered.mapInArrow(fold, MESSAGES_SCHEMA)


def _messages(rows: Iterable[tuple]) -> Iterator[tuple[tuple, str, str]]:
    """(key, role, final text) of each message of a sorted event log."""
    key, role, parts = None, None, []
    for conv, position, message, _, event, by, text in rows:
        if (conv, position, message) != key:
            if key is not None:
                yield key, role or "", "".join(parts)
            key, role, parts = (conv, position, message), None, []
        if event in RESETS:
            parts = []
        role = by if role is None else role
        parts.append(text or "")
    if key is not None:
        yield key, role or "", "".join(parts)


MESSAGES_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
])
TURNS_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def conversation_digests(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of each conversation, read back from its rendered messages.

    ``messages`` is what :func:`format_conversations` returns, not shuffled
    since.  Only ``formatted`` and the loss span are read; roles and texts are
    parsed out of them, so equal digests prove that the format loses nothing.
    """

    def read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, loss, counts, out = (), None, None, [0, 0, 0], []

        def row() -> tuple:
            return (*now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])

        for batch in batches:
            for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv,) != now:
                    if now:
                        out.append(row())
                    now, turns, loss, counts = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text = template.parse(formatted)
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
                counts[2] += len(formatted)
                if start is not None:
                    trained = template.unescape(formatted[start:end])
                    loss.update(trained.encode())
                    counts[1] += len(trained)
            if out:
                yield _batch(out, TURNS_ARROW)
                out = []
        if now:
            yield _batch([row()], TURNS_ARROW)

    return messages.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read_back, TURNS_SCHEMA)
