"""Token ids in binary files of fixed-width bits.

Documents are encoded, ended with an end id, and written in ascending order of their ids.
Every id takes as few bits as the largest id of the vocabulary needs: 16 for 50,257 ids, 15
for 32,000.  A file starts with little-endian 64-bit integers:

* mark of the format, bits per id, number of documents, number of ids;
* the documents' ids;
* for every document the ids before it in this file, then the number of ids;
* for every block of ``BLOCK`` ids its first byte in the file, then the end of the last.

The blocks follow.  A block holds its ids without gaps, lowest bit first, and begins at a whole
byte, so numpy unpacks blocks at once and any range of ids is read from few of them.  A line
feed ends the file.  Each file is made by one task and appears only when the write succeeds.

NULL and empty texts have only the end id.  A NULL document id sorts first.  Rows with equal ids
are ordered by their texts.  A text is encoded as a whole, however long, and never split between
files; its ids must fit in 2 GB.  An empty table gives no file with documents and an empty result
when read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.encoder import default_tokenizer, encoder, text_slices
from carlot.llm.storage import sized
from carlot.session import scratch_path
from carlot.sources.tables import read_table

MARK = 0x31_53_44_49_54_49_42_0A
HEAD = 4
BLOCK = 4096
#: Ids in a file, unless a single document has more.
FILE_IDS = 1 << 24
#: Stands for a NULL document id.
NO_ID = -(1 << 63)
#: Ids that are packed or unpacked in one numpy operation.
STEP = 64 * BLOCK


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids in ``bits`` bits each."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    out = []
    for k in range(0, len(ids), STEP):
        part = np.ascontiguousarray(ids[k:k + STEP], "<u4").view(np.uint8).reshape(-1, 4)
        out.append(np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes())
    return b"".join(out)


def unpack_ids(data: np.ndarray, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed bytes."""
    if bits == 16:
        return np.frombuffer(data[:2 * n].tobytes(), "<u2").astype("<u4")
    out = np.empty(n, "<u4")
    for k in range(0, n, STEP):
        m = min(STEP, n - k)
        wide = np.zeros((m, 32), np.uint8)
        start = k * bits // 8
        wide[:, :bits] = np.unpackbits(data[start:start + -(-m * bits // 8)], count=m * bits,
                                       bitorder="little").reshape(m, bits)
        out[k:k + m] = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    return out


def file_bytes(docs: list[int], texts: list[bytes], bits: int) -> bytes:
    """A whole file from the documents' ids and their little-endian 32-bit token ids."""
    starts = np.concatenate(([0], np.cumsum([len(x) // 4 for x in texts]))).astype(np.int64)
    n = int(starts[-1])
    blocks = np.append(np.arange(0, n, BLOCK) * bits // 8, -(-n * bits // 8))
    size = 8 * (HEAD + len(docs) + len(starts) + len(blocks))
    head = np.concatenate(([MARK, bits, len(docs), n], docs, starts, blocks + size)).astype("<i8")
    return head.tobytes() + pack_ids(np.frombuffer(b"".join(texts), "<u4"), bits)


class TokenFile:
    """Random access to the ids of one file, given as bytes or as a memory-mapped array."""

    def __init__(self, data: bytes | np.ndarray):
        self.data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        mark, self.bits, docs, self.n = self._numbers(0, HEAD).tolist()
        if mark != MARK:
            raise ValueError("not a file of packed token ids")
        self.docs = self._numbers(HEAD, docs)
        self.starts = self._numbers(HEAD + docs, docs + 1)
        self.blocks = self._numbers(HEAD + 2 * docs + 1, -(-self.n // BLOCK) + 1)

    def _numbers(self, first: int, n: int) -> np.ndarray:
        return np.frombuffer(self.data[8 * first:8 * (first + n)].tobytes(), "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop - 1`` of the file, from the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        data = self.data[self.blocks[first]:self.blocks[last + 1]]
        return unpack_ids(data, self.bits, stop - first * BLOCK)[start - first * BLOCK:]

    def document(self, place: int) -> np.ndarray:
        """Ids of the file's document number ``place``."""
        return self.ids(int(self.starts[place]), int(self.starts[place + 1]))


def write_token_files(docs: DataFrame, path: str, id: str, text: str, tokenizer: str, *, end: int,
                      file_ids: int = FILE_IDS) -> None:
    """Write the token ids of all documents, each followed by ``end``, to the new folder ``path``."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(definition), np.array([end], "<u4").tobytes()
        bits = (max(encode.vocabulary, end + 1) - 1).bit_length()
        ids, texts, n = [], [], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_bytes(ids, texts, bits)], pa.binary())], ["content"])
        for batch in batches:
            for part, raw in text_slices(batch, "text"):
                for key, found in zip(part["id"].to_pylist(), encode(raw)):
                    if ids and n + len(found) // 4 + 1 > file_ids:
                        yield made()
                        ids, texts, n = [], [], 0
                    ids.append(NO_ID if key is None else key)
                    texts.append(found + last)
                    n += len(found) // 4 + 1
        if ids:
            yield made()
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, "content binary")
    # The text writer stores the bytes of a value as they are, and here each value in a file of its own.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids)`` of every document: ids before it in all files, and its own as 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
                first = 0
                while first < len(file.docs):
                    stop = max(first + 1, int(np.searchsorted(file.starts, file.starts[first] + STEP, "right")) - 1)
                    starts = file.starts[first:stop + 1]
                    ids = file.ids(int(starts[0]), int(starts[-1]))
                    keys = file.docs[first:stop]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(keys)), pa.array(keys, mask=keys == NO_ID), pa.array(starts[:-1]),
                         pa.array(np.diff(starts)),
                         pa.Array.from_buffers(pa.binary(), len(keys), [
                             None, pa.py_buffer((4 * (starts - starts[0])).astype(np.int32)), pa.py_buffer(ids)])],
                        ["path", "id", "place", "n_tokens", "ids"])
                    first = stop
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = np.array([np.frombuffer(x, "<i8") for x in batch["head"].to_pylist()]).reshape(-1, HEAD + 1)
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(heads[:, HEAD]), pa.array(heads[:, HEAD - 1])],
                                             ["path", "first", "n"])
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 8 * (HEAD + 1))
    found = files.select("path", "content").mapInArrow(
        run, "path string, id bigint, place bigint, n_tokens bigint, ids binary")
    # One small row for each file: how many ids the files before it hold.
    before = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (files.select("path", F.substring("content", 1, 8 * (HEAD + 1)).alias("head"))
             .mapInArrow(total, "path string, first bigint, n bigint")
             .select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return found.join(sized(sizes), "path").select("id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary files, read them back, and return places and checksums."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents", ["doc_id", "text"]), path, "doc_id", "text",
                      tokenizer or default_tokenizer(), end=2)
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))
