"""Mix of several sources with given weights, by weighted fair queueing.

The documents of each source wait in a shuffled queue.  A document's virtual
finish time is the number of words its source has sent up to and including it,
divided by the source's target.  Ordering all documents by that time serves the
sources side by side in proportion to their targets; when the clock reaches 1,
the total budget is spent and the mix ends.  A source whose target exceeds its
size sends its queue a second time.

Running totals are taken in cells of a source's queue, so no task holds a source.
The document being served at time 1 goes in if at least half of it fits, which
keeps every source within half a document of its target.

A NULL text has no words and is never taken; a NULL source is a source of its own;
an empty table gives an empty mix.  The shuffle depends on ids and texts only, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.columns import WORD_GAP, free_names
from carlot.llm.storage import stored
from carlot.sources.tables import read_table

WEIGHTS = (5, 2, 1)
CELLS = 1024


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size", *, weights=WEIGHTS,
                   budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)``: words each source shall send.

    Sources in code point order, NULL last, take the ``weights`` in turn and share
    ``budget`` times all words.  No target exceeds ``most`` times the source's
    words; the excess goes to the others by weight.  The common level is found by
    filling the sources in the order in which they reach their limit.
    """
    totals = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))).cast("int"))
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = (totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
              .withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumn("level", (budget * F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))))
    # The level stops rising with the first source that does not reach its limit.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return filled.select("source", "source_size",
                         F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def queue_mix(sizes: DataFrame, targets: DataFrame, id: str = "doc_id", source: str = "source", size: str = "size",
              *, seed: int = 0, most: int = 2) -> DataFrame:
    """The mix in serving order: one row ``(id, size, round, finish)`` for each time a document is served."""
    rows = (sizes.where(F.col(size) > 0)
            .select(F.col(id).alias("id"), F.col(source).alias("source"), F.col(size).alias("size"))
            .withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
            .withColumn("cell", F.shiftrightunsigned("draw", 64 - (CELLS.bit_length() - 1))))
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("cell_start", F.coalesce(F.sum("cell_size").over(before), F.lit(0))).alias("c")
              .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
              .select("c.source", "cell", "cell_start", "source_size", "target"))
    queue = Window.partitionBy("source", "cell").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    sent = rows.withColumn("in_cell", F.sum("size").over(queue)).alias("r").join(
        starts.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.cell") == F.col("s.cell")))
    served = sent.select("id", "size", "target", "source_size", (F.col("cell_start") + F.col("in_cell")).alias("sent"),
                         F.explode(F.array(*[F.lit(k) for k in range(most)])).alias("round"))
    finish = (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("target")
    return (served.withColumn("finish", finish).where(F.col("finish") - F.col("size") / 2 / F.col("target") <= 1)
            .select(F.col("id").alias(id), F.col("size").alias(size), "round", "finish")
            .orderBy("finish", id, "round"))


def document_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``size``, its number of words."""
    kept = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"^{WORD_GAP}|{WORD_GAP}$", "")
    size = F.when(F.length(kept) == 0, 0).otherwise(F.size(F.split(kept, WORD_GAP))).cast("long")
    return docs.withColumn("size", size).drop(text)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words that the mix takes of it."""
    docs = stored(document_sizes(read_table(spark, folder, "documents", ["doc_id", "source", "text"])))
    targets = stored(source_targets(docs))
    taken = queue_mix(docs, targets).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    out = docs.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    return (out.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix with all their columns, in serving order; one served twice appears twice.

    Ids must tell the documents apart.
    """
    sizes = stored(document_sizes(docs.select(id, source, F.col(text).alias("mixed_text")), "mixed_text"))
    served = queue_mix(sizes, stored(source_targets(sizes, source)), id, source)
    key, finish, round_ = free_names(docs, "served_id", "served_finish", "served_round")
    served = served.select(F.col(id).alias(key), F.col("finish").alias(finish), F.col("round").alias(round_))
    return docs.join(served, F.col(id) == F.col(key)).orderBy(finish, key, round_).drop(key, finish, round_)
