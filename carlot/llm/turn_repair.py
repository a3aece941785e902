"""Conversations with damaged structure, repaired by the fewest and cheapest edits.

A repaired conversation may begin with a system turn; then user and assistant take turns, and the
assistant has the last word.  Each turn is kept, given the other role or deleted, and empty turns
may be inserted; blank turns and repetitions must go.  The cheapest way is a shortest path through
the turns and four states, found from the end backwards (Viterbi).

One conversation may hold a large part of all rows, so turns are sorted over all tasks and cut into
chunks that are solved at the same time.  A chunk starts from a guessed vector of costs at its end, one
cost for each state.  Then each chunk gets the vector found by its successor, and those for which it is
news run again.  Only differences between the costs matter: as soon as the new vector and the old one
differ by a constant, the rest of the chunk stands.  That happens after a few turns, so a few rounds
settle all chunks.  The costs then lead the way forwards through all chunks, whose first states are
guessed and settled alike.  Of equally cheap repairs the one whose edits spell the least text is taken.

Turns are in order of turn number, NULL first, then role, then the beginning of the text.  NULL roles
and texts are empty; a role other than system, user and assistant (by initial) is never kept.  Equal rows
are counted, not repeated, until the result.  A text may be of any length.  An empty table gives empty
results.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from carlot.llm.storage import stored

WHITE = " \t\n\x0b\x0c\r"
#: Costs of edits; a truncated turn that stays costs CUT more.
RENAME, DELETE, INSERT, CUT = 3, 4, 3, 3
#: Turns in a chunk at most.
CHUNK = 4096

# A turn's code: its role, plus whether it is truncated and whether it must go.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
TRUNCATED, DOOMED = 4, 8
# What stands so far: nothing, a system turn, an open question, an answer.
NOTHING, OPENED, ASKED, ANSWERED = range(4)
#: The role that is due in each state, and the state it leads to.
DUE = {NOTHING: (USER, ASKED), OPENED: (USER, ASKED), ASKED: (ASSISTANT, ANSWERED), ANSWERED: (USER, ASKED)}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of ending in each state.
END = bytes([0, 2 * INSERT, INSERT, 0])
LEGAL = np.zeros((4, 4), bool)
LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True


def edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """``(letter, cost, next state)`` of what can be done with a turn."""
    role, cut = code & 3, CUT if code & TRUNCATED else 0
    found = [("D", DELETE, state)]
    if not code & DOOMED:
        due, after = DUE[state]
        if role == due:
            found.append(("K", cut, after))
        elif role == SYSTEM and state == NOTHING:
            found.append(("K", cut, OPENED))
        found.append(("R", RENAME + cut, after))
    return found


@functools.lru_cache(maxsize=None)
def _costs(code: int, after: bytes) -> list[int]:
    """Least costs from each state before a turn, given those after it."""
    best = [min(cost + after[to] for _, cost, to in edits(code, state)) for state in range(4)]
    for _ in range(3):
        best = [min(best[state], INSERT + best[DUE[state][1]]) for state in range(4)]
    return best


@functools.lru_cache(maxsize=None)
def costs_before(code: int, after: bytes) -> bytes:
    """The costs before a turn, less the constant that all have in common."""
    best = _costs(code, after)
    return bytes(x - min(best) for x in best)


@functools.lru_cache(maxsize=None)
def choice(code: int, after: bytes, state: int) -> tuple[str, int]:
    """The first letter of the best edits from ``state`` on, and the state it leads to."""
    best, step = _costs(code, after), DUE[state][1]
    found = [(letter, to) for letter, cost, to in edits(code, state) if cost + after[to] == best[state]]
    return min(found + [("I", step)] * (INSERT + best[step] == best[state]))


def redo_costs(codes: bytes, after: bytes, old_after: bytes | None, old_before: bytes | None) -> bytes:
    """The costs before a chunk.  The run ends where it meets the old one."""
    for code in reversed(codes):
        if after == old_after:
            return old_before
        after, old_after = costs_before(code, after), old_after and costs_before(code, old_after)
    return after


def trace(codes: bytes, after: bytes, state: int) -> tuple[list[str], int]:
    """For each turn the letters of its edits, insertions before it included, and the state at the end."""
    ahead = [after]
    for code in reversed(codes):
        ahead.append(costs_before(code, ahead[-1]))
    ahead.pop()
    letters = []
    for code in codes:
        after, word = ahead.pop(), ""
        while not word or word[-1] == "I":
            letter, state = choice(code, after, state)
            word += letter
        letters.append(word)
    return letters, state


def turn_marks(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns with ``copies``, whether they are ``blank``, ``seen`` before or ``cut`` short, without their texts."""
    text, role = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    rest = F.rtrim(text, F.lit(WHITE))
    rows = turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), role.alias("role"),
                        F.substring(text, 1, 40).alias("head"), F.md5(text).alias("digest"),
                        (rest == "").alias("blank"), (~F.right(rest, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    first = rows.groupBy("id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    return (rows.join(first, ["id", "role", "digest"])
            .withColumn("seen", ~F.col("turn").eqNullSafe(F.col("first.turn"))).drop("first"))


def cut_chunks(marks: DataFrame) -> DataFrame:
    """Chunks of neighbouring turns of a conversation, numbered in order, with the numbers of their neighbours.

    ``codes`` has a byte for each turn, ``roles``, ``digests`` and ``copies`` an entry; ``illegal`` counts
    neighbouring turns whose roles don't follow each other.
    """
    initial = F.left("role", F.lit(1))
    code = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
            + F.when(F.col("cut"), TRUNCATED).otherwise(0) + F.when(F.col("blank") | F.col("seen"), DOOMED).otherwise(0))
    order = ["id", "turn", "role", "head", "digest"]
    rows = marks.select(*order, "copies", code.cast("byte").alias("code")).repartitionByRange(*order)
    rows = rows.sortWithinPartitions(*order).select("id", "role", "digest", "copies", "code",
                                                    F.spark_partition_id().cast("long").alias("task"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            ids = batch["id"].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            code, copies = batch["code"].to_numpy().astype(np.uint8), batch["copies"].to_numpy()
            new = np.append(True, ids[1:] != ids[:-1])
            new[::CHUNK] = True
            first = np.flatnonzero(new)
            starts = pa.array(np.append(first, len(batch)).astype(np.int32))
            role = code & 3
            wrong = copies - 1 + np.append(0, ~LEGAL[role[:-1], role[1:]] & ~new[1:])
            number = (batch["task"][0].as_py() << 32) + done + np.arange(len(first))
            done += len(first)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(first)), pa.array(number),
                 pa.Array.from_buffers(pa.binary(), len(first), [None, starts.buffers()[1], pa.py_buffer(code)]),
                 *[pa.ListArray.from_arrays(starts, batch[c]) for c in ("role", "digest", "copies")],
                 pa.array(np.add.reduceat(wrong, first).astype(np.int64)),
                 pa.array(role[first].astype(np.int32)), pa.array(role[np.append(first[1:], len(batch)) - 1].astype(np.int32))],
                ["id", "chunk", "codes", "roles", "digests", "copies", "illegal", "opens", "closes"])
    kind = rows.schema["id"].dataType.simpleString()
    chunks = stored(rows.mapInArrow(
        run, f"id {kind}, chunk bigint, codes binary, roles array<string>, digests array<string>, copies array<bigint>, "
             "illegal bigint, opens int, closes int"))
    along = Window.partitionBy("id").orderBy("chunk")
    near = chunks.select("id", "chunk", "opens", "closes").select(
        "chunk", F.lag("chunk").over(along).alias("previous"), F.lead("chunk").over(along).alias("next"),
        (4 * F.col("closes") + F.lead("opens").over(along)).alias("seam")).where("previous is not null or next is not null")
    near = near.withColumn("wrong", (~F.col("seam").isin(np.flatnonzero(LEGAL).tolist())).cast("int"))
    return chunks.drop("opens", "closes").join(near.drop("seam"), "chunk", "left").withColumn(
        "illegal", F.col("illegal") + F.coalesce("wrong", F.lit(0))).drop("wrong")


@F.pandas_udf(BinaryType())
def _redo_costs(codes: pd.Series, after: pd.Series, old_after: pd.Series, old_before: pd.Series) -> pd.Series:
    return pd.Series([redo_costs(*x) for x in zip(codes, after, old_after, old_before)], dtype=object)


@F.pandas_udf(BinaryType())
def _last_state(codes: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([bytes([trace(c, a, s[0])[1]]) for c, a, s in zip(codes, after, state)], dtype=object)


def relay(chunks: DataFrame, source: str, given: str, made: str, redo: Column) -> DataFrame:
    """Give each chunk what the chunk ``source`` has ``made``, until it was ``given`` that already everywhere.

    ``redo`` computes ``made`` anew from the column ``news``.
    """
    while True:
        news = chunks.select(F.col("chunk").alias(source), F.col(made).alias("news"))
        late = chunks.join(news, source).where(F.col("news") != F.col(given)).select(
            "chunk", F.col("news").alias("new_given"), redo.alias("new_made"))
        late = stored(late)
        if late.isEmpty():
            return chunks
        chunks = stored(chunks.join(late, "chunk", "left").withColumns(
            {given: F.coalesce("new_given", given), made: F.coalesce("new_made", made)}).drop("new_given", "new_made"))


def settle(chunks: DataFrame) -> DataFrame:
    """``(chunk, after, state)``: costs at the end and state at the start of chunks that have neighbours."""
    none = F.lit(None).cast("binary")
    long = chunks.where("previous is not null or next is not null").select("chunk", "previous", "next", "codes")
    long = stored(long.withColumn("after", F.lit(END)).withColumn(
        "before", _redo_costs("codes", "after", none, none)))
    long = relay(long, "next", "after", "before", _redo_costs("codes", "news", "after", "before"))
    start = F.when(F.col("previous").isNull(), F.lit(bytes([NOTHING]))).otherwise(F.lit(bytes([ANSWERED])))
    long = stored(long.withColumn("state", start).withColumn("last", _last_state("codes", "after", "state")))
    long = relay(long, "previous", "state", "last", _last_state("codes", "after", "news"))
    return long.select("chunk", "after", "state")


def edit_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks with their ``audit`` (letters of all edits), ``cost``, and what is left: ``places`` and new ``names``.

    A place is the number of a turn in the chunk, or -1 for an inserted one; a kept role has no new name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            audits, costs, places, names, ends = [], [], [], [], [0]
            for codes, copies, after, state, is_last in zip(*[batch[c].to_pylist() for c in (
                    "codes", "copies", "after", "state", "is_last")]):
                state = state[0]
                letters, last = trace(codes, after, state)
                cost = DELETE * (sum(copies) - len(copies))
                if is_last:
                    letters.append({ASKED: "I", OPENED: "II"}.get(last, ""))
                    codes += b"\0"
                for place, (code, word) in enumerate(zip(codes, letters)):
                    for letter in word:
                        if letter == "D":
                            cost += DELETE
                            continue
                        due, after_it = DUE[state]
                        keeps = letter == "K"
                        cost += (0 if keeps else INSERT if letter == "I" else RENAME) + (
                            CUT if letter != "I" and code & TRUNCATED else 0)
                        state = OPENED if keeps and code & 3 == SYSTEM else after_it
                        places.append(-1 if letter == "I" else place)
                        names.append(None if keeps else NAMES[due])
                audits.append("".join(w + "D" * (n - 1) for w, n in zip(letters, [*copies, 1])))
                costs.append(cost)
                ends.append(len(places))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"], pa.array(audits, pa.string()), pa.array(costs, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(names, pa.string()))], ["chunk", "audit", "cost", "places", "names"])
    ready = chunks.join(settle(chunks), "chunk", "left").select(
        "chunk", "codes", "copies", F.coalesce("after", F.lit(END)).alias("after"),
        F.coalesce("state", F.lit(bytes([NOTHING]))).alias("state"), F.col("next").isNull().alias("is_last"))
    found = ready.mapInArrow(run, "chunk bigint, audit string, cost bigint, places array<int>, names array<string>")
    return chunks.select("id", "chunk", "roles", "digests", "illegal").join(found, "chunk")


def repair(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repaired turns ``(id, chunk, place, role, text)``, in order of chunk and place, and a report per conversation.

    The report has the id, ``gaps`` in the turn numbers, numbers of ``blank``, ``duplicate`` and ``truncated``
    turns (each counts for the first that holds) and of ``illegal`` neighbours, the ``cost`` of the repair and
    its ``audit``: the initials of keep, rename, delete and insert in order.
    """
    marks = stored(turn_marks(turns, id, turn, role, text))
    edited = stored(edit_chunks(cut_chunks(marks)))

    again = F.when(F.col("seen"), F.col("copies")).otherwise(F.col("copies") - 1)
    faults = marks.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), again).otherwise(0)).alias("duplicate"),
        F.count_if(F.col("cut") & ~F.col("blank") & ~F.col("seen")).alias("truncated"))
    parts = F.array_sort(F.collect_list(F.struct("chunk", "audit")))
    audits = edited.groupBy("id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                      F.array_join(F.transform(parts, lambda x: x["audit"]), "").alias("audit"))
    report = faults.withColumnRenamed("id", "own").join(audits, F.col("own").eqNullSafe(F.col("id"))).select(
        F.col("own").alias(id), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = F.transform("places", lambda x, k: F.struct(
        F.get("roles", x).alias("role"), F.get("digests", x).alias("digest"), F.get("names", k).alias("name")))
    left = edited.select("id", "chunk", F.posexplode(left).alias("place", "t")).select("id", "chunk", "place", "t.*")
    texts = turns.select(F.col(id).alias("own"), F.coalesce(role, F.lit("")).alias("own_role"),
                         F.coalesce(text, F.lit("")).alias("text")).withColumn("own_digest", F.md5("text"))
    texts = texts.groupBy("own", "own_role", "own_digest").agg(F.first("text").alias("text"))
    same = (F.col("own").eqNullSafe(F.col("id")) & (F.col("own_role") == F.col("role")) & (F.col("own_digest") == F.col("digest")))
    repaired = left.join(texts, same, "left").select(
        F.col("id").alias(id), "chunk", "place", F.coalesce("name", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return repaired, report


def conversation_hashes(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """``(id, sha256)`` of every conversation's ``role:text`` lines in order of chunk and place.

    A conversation streams through one task, since its hash can only be computed in order.
    """
    rows = turns.repartition(id).sortWithinPartitions(id, "chunk", "place").select(
        F.col(id).alias("id"), F.concat("role", F.lit(":"), "text").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, current = [], [], None
        for batch in batches:
            for key, line in zip(batch["id"].to_pylist(), batch["line"].to_pylist()):
                if current is None or key != ids[-1]:
                    if current is not None:
                        found.append(current.hexdigest())
                    ids.append(key)
                    current = hashlib.sha256(line.encode())
                else:
                    current.update(b"\n" + line.encode())
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], kind), pa.array(found)], ["id", "sha256"])
                ids, found = ids[-1:], []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array([current.hexdigest()])], ["id", "sha256"])
    from pyspark.sql.pandas.types import to_arrow_type
    kind = to_arrow_type(rows.schema["id"].dataType)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, sha256 string").withColumnRenamed("id", id)


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The report of every conversation in ``ids (conv_id)`` with the hash of its repaired lines; zeros if it has no turns."""
    repaired, report = repair(turns)
    found = report.join(conversation_hashes(repaired), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
