"""Chat conversations as one training text that reads back to exactly the same turns.

A turn is written as ``### Role: text</turn>`` and a line break. A text may hold such marks itself.
Every rendered turn is therefore parsed again; where the parser does not recover the source, the
marks inside the text are escaped with backslashes, and the turn is parsed once more.

The grammar: a header, the text, an end mark. Backslashes right before a mark escape: an even number
stands for half as many and a real mark, an odd one for half as many (rounded down) and a mark that is
plain text. Backslashes anywhere else stand for themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
END = "</turn>"
# A longer conversation continues in a further part, so that no row grows without bound.
PART_CHARS = 1 << 22

_HEADER = r"### [A-Za-z0-9_.~%-]*: "
_START = re.compile(_HEADER)
# Looking behind keeps a long run of backslashes from being tried at each of its places.
_MARK = re.compile(rf"(?<!\\)(\\*)({_HEADER}|{END})")
_ESCAPES = re.compile(rf"(?<!\\)\\+(?={_HEADER}|{END}|\Z)")


class Turn(NamedTuple):
    """A parsed turn, and where its text lies in the formatted text."""

    role: str
    text: str
    start: int
    end: int


def _name(role: str) -> str:
    """A role as it stands in a header: ``user`` as ``User``, anything unusual percent-coded."""
    if role[:1].isascii() and role[:1].isupper():
        return f"%{ord(role[0]):02X}{quote(role[1:], safe='')}"
    name = quote(role, safe="")
    return name[:1].upper() + name[1:]


def _role(name: str) -> str:
    return unquote(name[:1].lower() + name[1:])


def unescape(text: str) -> str:
    """The source of a formatted turn's text."""
    return _ESCAPES.sub(lambda m: "\\" * (len(m[0]) // 2), text)


def escape(text: str) -> str:
    """The text with its marks, and the backslashes before them or at its end, escaped."""
    text = _MARK.sub(r"\1\1\\\2", text)
    return text + "\\" * (len(text) - len(text.rstrip("\\")))


def parse(formatted: str) -> Iterator[Turn]:
    """Read the turns of a formatted text; ValueError where it does not follow the grammar."""
    at = 0
    while at < len(formatted):
        head = _START.match(formatted, at)
        if not head:
            raise ValueError(f"no header at {at}")
        mark = next((m for m in _MARK.finditer(formatted, head.end()) if len(m[1]) % 2 == 0), None)
        if not mark or mark[2] != END or formatted[mark.end():mark.end() + 1] != "\n":
            raise ValueError(f"the turn at {at} has no end")
        role = _role(formatted[at + 4:head.end() - 2])
        yield Turn(role, unescape(formatted[head.end():mark.start(2)]), head.end(), mark.start(2))
        at = mark.end() + 1


def render(role: str, text: str) -> str:
    """One turn, escaped only if its plain form does not read back to the source."""
    for written in (text, escape(text)):
        turn = f"### {_name(role)}: {written}{END}\n"
        try:
            if [(t.role, t.text) for t in parse(turn)] == [(role, text)]:
                return turn
        except ValueError:
            pass
    raise ValueError(f"a turn of {role!r} cannot be written so that it reads back")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss_spans", _SPANS)])


def _render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted turns of a partition to conversations."""
    part = TaskContext.get().partitionId() << 33
    conv, turns, spans, size = None, [], [], 0

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"conv_id": conv, "part": part, "text": "".join(turns), "loss_spans": spans}], schema=_PARTS)

    for batch in batches:
        for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv_id != conv or size >= PART_CHARS):
                yield finished()
                part, turns, spans, size = part + 1, [], [], 0
            conv = conv_id
            turn = render(role, text)
            if role == ASSISTANT:
                spans.append({"start": size + turn.index(": ") + 2, "end": size + len(turn) - len(END) - 1})
            turns.append(turn)
            size += len(turn)
    if turns:
        yield finished()


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write conversations (``conv_id``, ``turn``, ``role``, ``text``) as training text.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: where the assistant's texts lie, as
    (start, end) code points. Most conversations are one row; a long one has further parts, whole turns
    each, in the order of ``part``. Sorted turns are dealt over tasks by range, so a conversation that
    holds a third of all rows is formatted by many.

    Null roles and texts count as empty. Turns without a number come last; turns with the same number
    are ordered by role and text, and repeated rows are turns of their own. Rows without a ``conv_id``
    make one conversation. Other columns are left out; an empty table gives an empty table.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn",
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role"]
    # The beginning of a text sorts like the text, and keeps the sampled range bounds small.
    dealt = rows.repartitionByRange(*order, F.substring("text", 1, 50))
    return dealt.sortWithinPartitions(*order, "text").mapInArrow(
        _render_parts, "conv_id long, part long, text string, loss_spans array<struct<start:long,end:long>>")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the sorted parts of each conversation, one part in memory at a time."""
    row: dict | None = None
    turns = loss = None

    def finished() -> pa.RecordBatch:
        digests = {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
        return pa.RecordBatch.from_pylist([row | digests], schema=_DIGESTS)

    for batch in batches:
        for part in batch.to_pylist():
            if row is None or part["conv_id"] != row["conv_id"]:
                if row:
                    yield finished()
                row = {"conv_id": part["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            text = part["text"]
            for turn in parse(text):
                row["n_turns"] += 1
                turns.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in part["loss_spans"]:
                learned = unescape(text[span["start"]:span["end"]])
                row["loss_chars"] += len(learned)
                loss.update(learned.encode())
            row["formatted_chars"] += len(text)
    if row:
        yield finished()


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: a row for each ``conv_id``.

    Returns ``n_turns``, ``turns_sha256`` (role, line break, text, line break of each turn), ``loss_chars``
    and ``loss_sha256`` (the assistant's texts, unescaped, one after another) and ``formatted_chars``.
    An empty table gives an empty table.
    """
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long")
