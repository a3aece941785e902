"""How document filters interact, in every order in which they can be applied.

The order of filters decides what each of them removes: a document that fails several goes
at the first.  A document is described by its mask, the set of filters that it fails, and
all documents with the same mask share their fate, so the audit needs only counts per mask.

The orders of n filters are ranked lexicographically (Lehmer code).  Orders that begin alike
are neighbours: those that begin with k filters form an interval of (n - k)! ranks.  A mask is
removed at step k by filter f in all orders that begin with k - 1 filters it passes, followed
by f, which it fails.  So its count is added at the start of each such interval and taken away
at the end, and a running sum over the ranks gives what every step removes in every order.

NULL texts are empty and fail filters like other empty texts; documents without labels count as
neither good nor toxic; a NULL part is the part ``''``.  Repeated rows count each time.  An empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.columns import let, words
from carlot.llm.storage import stored
from carlot.sources.tables import read_table

#: What is counted for every mask.
COUNTS = ("docs", "good", "toxic")


def removal_intervals(n: int) -> list[tuple[int, int, int, int, int]]:
    """``(mask, step, filter, first, end)``: in the orders ranked ``first`` to ``end - 1``, the step's filter removes the mask.

    Masks are numbers whose bit i stands for filter i; steps count from 1.
    """
    found = []
    for k in range(1, n + 1):
        width = math.factorial(n - k)
        for number, start in enumerate(permutations(range(n), k)):
            passed, last = sum(1 << i for i in start[:-1]), start[-1]
            found += [(mask, k, last, number * width, (number + 1) * width)
                      for mask in range(1 << n) if mask >> last & 1 and not mask & passed]
    return found


def audit_orders(masks: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order, from ``(part, mask, docs, good, toxic)``.

    ``filters`` names them with one letter each, in the order of their bits and of the alphabet.  Rows of
    ``masks`` with the same part and mask are added up.
    """
    spark, n = masks.sparkSession, len(filters)
    masks = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])
    fails = [F.col("mask").bitwiseAND(1 << i) != 0 for i in range(n)]
    totals = masks.groupBy("part").agg(
        F.sum("docs").alias("total"),
        F.array(*[F.sum(F.when(f, F.col("docs")).otherwise(0)) for f in fails]).alias("failing"),
        F.array(*[F.sum(F.when(F.col("mask") == 1 << i, F.col("docs")).otherwise(0)) for i in range(n)]).alias("only"))

    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, filter int, first int, end int")
    # Differences: counts enter where an interval of orders begins and leave where it ends.
    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    steps = (masks.join(F.broadcast(intervals), "mask").select("part", "step", ends.alias("e"), *COUNTS)
             .groupBy("part", "step", "e.rank").agg(*[F.sum(F.col(c) * F.col("e.sign")).alias(c) for c in COUNTS]))
    orders = spark.createDataFrame(
        [("".join(filters[i] for i in order), rank, k + 1, order[k]) for rank, order in enumerate(permutations(range(n)))
         for k in range(n)], "filter_order string, rank int, step int, filter int")
    along = Window.partitionBy("part", "step").orderBy("rank")
    ranks = F.explode(F.sequence(F.lit(0), F.lit(math.factorial(n) - 1))).alias("rank")
    removed = (totals.select("*", ranks).join(F.broadcast(orders), "rank").join(steps, ["part", "step", "rank"], "left")
               .withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(along) for c in COUNTS}))

    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return removed.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"), (F.get("failing", "filter") - F.col("docs")).alias("redundant"),
        F.get("only", "filter").alias("unique_fails"), F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"))


def mask_of(fails: Sequence[Column]) -> Column:
    """The filters that a document fails, as a number with one bit each."""
    return sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def text_filters(text: Column) -> Column:
    """Mask of filters on a single text: few words, repetitive words, many capitals, symbols of code or tables."""
    text = F.coalesce(text, F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return let(words(text), lambda w: mask_of([
        F.size(w) < 200, 100 * F.size(F.array_distinct(w)) < 50 * F.size(w), 100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]")]))


def copies_masked(docs: DataFrame, bit: int) -> DataFrame:
    """``(part, mask, docs, good, toxic)`` from ``(id, part, mask, digest, good, toxic)``, with ``bit`` set for copies.

    All rows with a digest are copies but the one with the smallest id.  Groups are counted before they are
    shuffled, and the first row of each moves from the copies to the others, so large groups need no join.
    """
    kinds = docs.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    first = kinds.groupBy("digest").agg(F.min(F.struct("id", "part", "mask", "good", "toxic")).alias("r")).select("r.*")
    moved = first.select("part", F.explode(F.array(F.struct("mask", F.lit(1).alias("n")), F.struct(
        F.col("mask").bitwiseOR(bit).alias("mask"), F.lit(-1).alias("n")))).alias("m"), "good", "toxic")
    parts = (kinds.select("part", F.col("mask").bitwiseOR(bit).alias("mask"), "n", "good", "toxic")
             .unionByName(moved.select("part", "m.mask", "m.n", "good", "toxic")))
    return parts.groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Audit five filters on the documents of each language: short, repetitive, capitals, symbols, copies."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"]).where("quality = 1 or toxic = 1")
    docs = read_table(spark, folder, "documents", ["doc_id", "lang", "text"]).select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), text_filters(F.col("text")).alias("mask"),
        F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    docs = docs.join(labels.withColumnRenamed("doc_id", "id"), "id", "left").select(
        "id", "part", "mask", "digest", *[F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)).alias(name)
                                          for c, name in (("quality", "good"), ("toxic", "toxic"))])
    return audit_orders(copies_masked(stored(docs), 1 << 4), "ABCDE")
