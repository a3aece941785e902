"""Exact de-duplication in which only possibly repeated rows are shuffled.

Two passes over the texts:

1. Every text's 64-bit hash marks two cells of a Bloom filter that keeps the cells
   marked at least twice: a text that occurs twice has marked both of its cells
   twice.
2. Rows with an unrepeated cell are unique and pass straight through.  The others
   are grouped by the SHA-256 digest of the text, which decides.

The filter has a fixed number of bits.  When texts far outnumber them, more unique
rows take the grouped way; the result is the same.  Everything is Spark SQL
functions.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as
empty.  Of equal texts the row with the largest id stays, so repeated rows of one
id stay together.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm import bloom
from carlot.llm.columns import ascii_lower, free_names
from carlot.llm.storage import stored
from carlot.sources.tables import read_table


def duplicate_groups(rows: DataFrame, id: str, digest: str, cells: int = bloom.CELLS) -> DataFrame:
    """``(id, digest)`` rows with ``keep_id``, ``group_size`` and ``kept``; one output row per input row."""
    rows = rows.select(F.col(id).alias("id"), F.col(digest).alias("digest"), F.xxhash64(digest).alias("key"))
    marked = bloom.mark(rows, F.col("key"), bloom.build(rows, "key", 2, cells), "suspect", cells)
    unique = marked.where("NOT suspect").select("id", "digest", F.col("id").alias("keep_id"),
                                                F.lit(1).cast("long").alias("group_size"))
    suspects = marked.where("suspect").select("id", "digest")
    groups = suspects.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (unique.unionByName(suspects.join(groups, "digest"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id"))))


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", cells: int = bloom.CELLS) -> DataFrame:
    """``docs`` with one row per distinct text, that of the largest id, and all columns.

    Rows whose text is surely unique never leave their partition.  Rows that
    share both id and text are kept together.
    """
    suspect, digest, keep, won = free_names(docs, "text_suspect", "text_digest", "keep_id", "kept_digest")
    key = F.xxhash64(ascii_lower(F.col(text)))
    marked = bloom.mark(docs, key, bloom.build(docs.select(key.alias("key")), "key", 2, cells), suspect, cells)
    suspects = marked.where(F.col(suspect)).withColumn(digest, F.sha2(ascii_lower(F.col(text)), 256))
    winners = suspects.groupBy(F.col(digest).alias(won)).agg(F.max(id).alias(keep))
    kept = suspects.join(winners, (F.col(digest) == F.col(won)) & F.col(id).eqNullSafe(F.col(keep)), "left_semi")
    return marked.where(~F.col(suspect)).drop(suspect).unionByName(kept.drop(digest, suspect))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the copy that stays, the number of equal texts and the text's SHA-256 digest."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    digests = stored(docs.select("doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("digest")))
    return duplicate_groups(digests, "doc_id", "digest").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
