r"""Conversations as training text, assembled column by column.

A turn is written as ``### role: text</turn>`` and a line end.  Control strings inside
roles and texts get a backslash in front, as does a backslash, so that no text can
fake a turn and everything can be read back.

Whole Arrow batches are assembled at once: numpy computes the length of every
segment, cumulative offsets give each its place in one preallocated buffer, and
headers and contents are scattered into it.  No Python code runs per turn.

Turns are ordered by turn number, then role, then text, NULL first.  A NULL role or
text is empty.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

HEAD, BETWEEN, END = b"### ", b": ", b"</turn>\n"
_CONTROL = (b"\\", b"###", b"</turn>")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*+): ((?:\\.|[^\\<]|<(?!/turn>))*+)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


class _Texts:
    """Bytes of a string column with the places that need a backslash in front."""

    def __init__(self, column: pa.Array, control: tuple[bytes, ...]):
        column = column.fill_null("").cast(pa.large_string())
        _, places, data = column.buffers()
        places = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]]
        self.places = places - places[0]
        marks = np.zeros(len(self.data), bool)
        for word in control:
            starts = len(self.data) - len(word) + 1
            if starts > 0:
                marks[:starts] |= np.logical_and.reduce(
                    [self.data[k:starts + k] == byte for k, byte in enumerate(word)])
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum(marks)))
        self.lengths = np.diff(self.places) + np.diff(self.before[self.places])

    def scatter(self, buffer: np.ndarray, starts: np.ndarray) -> None:
        """Write each text, backslashes included, from its start in ``buffer`` on."""
        shift = np.repeat(starts - self.places[:-1] - self.before[self.places[:-1]], np.diff(self.places))
        at = np.arange(len(self.data)) + shift + self.before[1:]
        buffer[at] = self.data
        buffer[at[self.marks] - 1] = ord("\\")


def assemble(turns: pa.RecordBatch, learned: str = "assistant") -> pa.RecordBatch:
    """One row per conversation from turns ordered by conversation: id, text and spans of the learned turns.

    Spans are ``[start, end)`` in code points of the text.
    """
    ids = turns["id"]
    new = np.ones(len(turns), bool)
    if len(turns) > 1:
        a, b = ids.slice(0, len(ids) - 1), ids.slice(1)
        same = pc.or_kleene(pc.equal(a, b).fill_null(False),
                                    pc.and_(a.is_null(), b.is_null()))
        new[1:] = ~same.to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    role, text = _Texts(turns["role"], (*_CONTROL, b":")), _Texts(turns["text"], _CONTROL)
    lengths = len(HEAD) + role.lengths + len(BETWEEN) + text.lengths + len(END)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    buffer = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    text_starts = starts + len(HEAD) + role.lengths + len(BETWEEN)
    for word, at in ((HEAD, starts), (BETWEEN, text_starts - len(BETWEEN)), (END, ends - len(END))):
        buffer[at[:, None] + np.arange(len(word))] = np.frombuffer(word, np.uint8)
    role.scatter(buffer, starts + len(HEAD))
    text.scatter(buffer, text_starts)
    points = np.concatenate(([0], np.cumsum((buffer & 0xC0) != 0x80)))
    learn = np.flatnonzero(pc.equal(turns["role"], learned).fill_null(False).to_numpy(zero_copy_only=False))
    origin = points[starts[first[np.searchsorted(first, learn, "right") - 1]]] if len(learn) else np.zeros(0, int)
    spans = np.stack((points[text_starts[learn]] - origin, points[text_starts[learn] + text.lengths[learn]] - origin), 1)
    bounds = np.append(starts[first], len(buffer)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)),
         pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(buffer)).cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(learn, np.append(first, len(turns))).astype(np.int32)),
                                  pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(learn) + 1, 2, dtype=np.int32)),
                                                           pa.array(spans.ravel().astype(np.int64))))],
        ["id", "formatted", "loss_spans"])


def format_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned: str = "assistant") -> DataFrame:
    """``(id, formatted, loss_spans)``: one training text per conversation; the loss covers the learned role."""
    rows = turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text"))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # a conversation may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            last = batch["id"][len(batch) - 1].as_py()
            cut = len(batch) - 1
            while cut and batch["id"][cut - 1].as_py() == last:
                cut -= 1
            held = batch.slice(cut)
            if cut:
                yield assemble(batch.slice(0, cut), learned)
        if held is not None:
            yield assemble(held, learned)
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, formatted string, loss_spans array<array<bigint>>")
            .withColumnRenamed("id", id))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(r), unescape(t)) for r, t in _TURN.findall(formatted)]


@F.pandas_udf(StructType([StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                          StructField("loss_chars", LongType()), StructField("loss_sha256", StringType())]))
def _digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, learn in zip(formatted, spans):
        turns = read_turns(text)
        under = "".join(unescape(text[a:b]) for a, b in learn)
        out.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(under), hashlib.sha256(under.encode()).hexdigest()))
    return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])


def digests(formatted: Column, loss_spans: Column) -> Column:
    """What reading a formatted conversation back gives: turns and learned text, as counts and checksums."""
    return _digest(formatted, loss_spans)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return the checksums of what was read."""
    found = format_conversations(turns)
    return (found.withColumn("read", digests(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars")))
