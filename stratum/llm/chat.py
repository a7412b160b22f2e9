"""Format conversations as training text that can be read back exactly.

A turn is written as ``<turn ROLE>``, its text and ``</turn>``, each on lines of its
own.  A deterministic parser reads the text again; where it would recover anything
but the source, control strings inside the text get one more backslash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from stratum.llm.common import by_batch

_CONTROL = re.compile(r"(\\*)(<turn |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:<turn |</turn>))")
_HEAD = re.compile(r"<turn ([^>]*)>\n")
_TAIL = "\n</turn>\n"
_MARK = re.compile(r"(?<!\\)(?:<turn |</turn>)")
LEARNT_ROLE = "assistant"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """Role, source text, and start and end of the written text for every turn."""
    turns, at = [], 0
    while at < len(text):
        head = _HEAD.match(text, at)
        mark = head and _MARK.search(text, head.end())
        if not mark or text[mark.start() - 1 : mark.end() + 1] != _TAIL or mark.start() == head.end():
            raise ValueError(f"no turn at character {at}")
        end = mark.start() - 1
        turns.append((unquote(head[1]), unescape(text[head.end() : end]), head.end(), end))
        at = mark.end() + 1
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn; its text is escaped only if it would not be read back as it is."""
    for written in (text, escape(text)):
        turn = f"<turn {quote(role, safe=' ')}>\n{written}{_TAIL}"
        try:
            if [t[:2] for t in parse(turn)] == [(role, text)]:
                return turn
        except ValueError:
            pass
    raise AssertionError("an escaped turn reads back as its source")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, text, loss``: every conversation as one training text, its rows in order of ``turn``.

    ``loss`` is the loss mask: first and last character (the latter not included) of each
    stretch of ``text`` to learn, which are the texts of the assistant's turns.

    Null texts and null roles are empty.  A null turn comes first; rows of equal turn are
    ordered by role and text, and repeated rows are repeated turns.  Rows without conv_id
    form one conversation.  Other columns are ignored.
    """
    kind = dict(turns.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted; only the text of the current conversation is held.
        current, parts, spans, length = None, [], [], 0
        done: tuple[list, list, list] = [], [], []

        def flush() -> pa.RecordBatch:
            types = id_type, pa.string(), pa.list_(pa.int64())
            batch = pa.RecordBatch.from_arrays([pa.array(d, t) for d, t in zip(done, types, strict=True)], ["conv_id", "text", "loss"])
            for column in done:
                column.clear()
            return batch

        for batch in batches:
            id_type = batch.schema.field(0).type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                if parts and conv != current:
                    for column, value in zip(done, (current, "".join(parts), spans), strict=True):
                        column.append(value)
                    parts, spans, length = [], [], 0
                current = conv
                parts.append(turn := render_turn(role or "", text or ""))
                if role == LEARNT_ROLE:
                    spans += [length + turn.index("\n") + 1, length + len(turn) - len(_TAIL)]
                length += len(turn)
            if done[0]:
                yield flush()
        if parts:
            for column, value in zip(done, (current, "".join(parts), spans), strict=True):
                column.append(value)
            yield flush()

    return (
        turns.select("conv_id", "role", "text", "turn")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, f"conv_id {kind}, text string, loss array<long>")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: counts and digests of the turns and of the text to learn.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the text under the loss mask, without escapes.
    """

    def digests(texts: list[str], masks: list[list[int]]) -> dict:
        parsed = [parse(t) for t in texts]
        learnt = [
            "".join(unescape(t[a:b]) for a, b in zip(mask[::2], mask[1::2], strict=True)) for t, mask in zip(texts, masks, strict=True)
        ]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        return {
            "n_turns": [len(turns) for turns in parsed],
            "turns_sha256": [sha("".join(f"{t[0]}\n{t[1]}\n" for t in turns)) for turns in parsed],
            "loss_chars": [len(s) for s in learnt],
            "loss_sha256": [sha(s) for s in learnt],
            "formatted_chars": [len(t) for t in texts],
        }

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return by_batch(formatted, digests, schema, ["text", "loss"], ["conv_id"])
