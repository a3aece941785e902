"""Training sequences of several context sizes, packed with next to no padding.

Documents become token ids, ended by a separator, and are dealt by a hash of their id to
packing groups, as many as the number of documents and the length of the texts ask for.
Each group is packed on its own:

* a document longer than the largest context first fills whole windows of that size;
* the rest, or a short document, opens a window of the smallest context size that
  holds it, longest first;
* the gap that it leaves is filled from the other end, with the shortest documents,
  which are cut where the window is full;
* windows are put in order of size and dealt to steps of equal token budget, so that
  a step handles windows of (nearly always) one size.

Only the last window of a group can end short of its context size.

A NULL text is an empty document: just the separator.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.encoder import default_tokenizer, encoder, text_slices
from carlot.sources.tables import read_table

CONTEXTS = (128, 256, 512, 1024)
STEP_TOKENS = 16_384
DOCS_PER_GROUP = 2048
CHARS_PER_GROUP = 1 << 23


def tokenize(docs: DataFrame, id: str, text: str, tokenizer: str, separator: int = 0) -> DataFrame:
    """``(id, ids)``: token ids with the separator at the end, 16 bits each where the vocabulary allows."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition), np.array([separator], "<u4").tobytes()
        width = "<u2" if encode.vocabulary <= 1 << 16 else "<u4"
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids = encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([np.frombuffer(x + end, "<u4").astype(width).tobytes() for x in ids],
                                          pa.binary()), pa.array([len(x) // 4 + 1 for x in ids], pa.int64())],
                    ["id", "ids", "n"])
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, n bigint")


def plan_windows(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[list[tuple[int, int, int]]]:
    """Windows of one group, as lists of pieces ``(document, start, length)``."""
    largest = contexts[-1]
    windows, rests = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % largest
        windows += [[(doc, start, largest)] for start in range(0, whole, largest)]
        if n > whole:
            rests.append((n - whole, doc, whole))
    rests.sort(key=lambda x: (-x[0], x[1]))
    head, tail = 0, len(rests) - 1
    while head <= tail:
        n, doc, start = rests[head]
        head += 1
        window, gap = [(doc, start, n)], next(c for c in contexts if c >= n) - n
        while gap and head <= tail:
            n, doc, start = rests[tail]
            used = min(n, gap)
            window.append((doc, start, used))
            gap -= used
            if used < n:
                rests[tail] = (n - used, doc, start + used)
            else:
                tail -= 1
        windows.append(window)
    return windows


def pack(docs: DataFrame, id: str, text: str, tokenizer: str, *, contexts: tuple[int, ...] = CONTEXTS,
         step_tokens: int = STEP_TOKENS, docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Pieces of packed sequences: which ids of which document stand where.

    Columns: id, ``start`` and ``length`` in the document, ``ids`` (32 bits each,
    little-endian), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``context`` (the window's size) and ``step_id``.
    """
    size = docs.agg(F.count("*").alias("docs"), F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("chars")).first()
    groups = max(1, -(-size.docs // docs_per_group), -(-size.chars // CHARS_PER_GROUP))
    tokens = tokenize(docs, id, text, tokenizer).withColumn("bin", F.pmod(F.xxhash64("id"), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("n", "ascending")])
        lengths, group = table["n"].to_pylist(), table["bin"][0].as_py() if len(table) else 0
        ids = [np.frombuffer(x.as_buffer(), f"<u{len(x.as_buffer()) // n}") for x, n in zip(table["ids"], lengths)]
        windows = [(next(c for c in contexts if c >= (n := sum(p[2] for p in w))), n, w)
                   for w in plan_windows(lengths, contexts)]
        windows.sort(key=lambda w: (-w[0], -w[1]))
        out, filled = [], 0
        for number, (context, _, window) in enumerate(windows):
            offset = 0
            for doc, start, n in window:
                out.append((doc, start, n, ids[doc][start:start + n].astype("<u4").tobytes(), lengths[doc],
                            (group << 32) + number, offset, context, (group << 32) + filled // step_tokens))
                offset += n
            filled += context
        doc, *rest = zip(*out)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        return pa.Table.from_arrays([table["id"].take(pa.array(doc)), *[pa.array(x, k) for x, k in zip(rest, kinds)]],
                                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                                     "context", "step_id"])
    kind = tokens.schema["id"].dataType.simpleString()
    return tokens.groupBy("bin").applyInArrow(
        run, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, context int, step_id bigint").withColumnRenamed("id", id)


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of every document stands in the packed sequences, with checksums of the ids."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    pieces = pack(docs, "doc_id", "text", tokenizer or default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
