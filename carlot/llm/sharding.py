"""Shards of near-equal size through fixed virtual slots.

A record's id decides its virtual slot, one of some thousands, for good.  A small
versioned map says which shard holds each slot.  Balancing needs only the bytes
per slot: the first map deals slots, largest first, to the emptiest shard, and a
later version moves as few slots as it takes to level the shards again.  Records
of the other slots stay where they are.

The map has one row per slot, whatever the input size, so it may be broadcast and
edited on the driver.  Everything else is Spark SQL functions.

NULL texts have no bytes, NULL ids share a slot, equal ids share a slot, and an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.columns import free_names
from carlot.session import scratch_path
from carlot.sources.tables import read_table

VIRTUAL_SLOTS = 8192


def slot_bytes(records: DataFrame, slot: str, size: str, slots: int = VIRTUAL_SLOTS) -> list[int]:
    """Bytes in every virtual slot, in slot order."""
    sums = dict(records.groupBy(slot).agg(F.sum(size)).collect())
    return [sums.get(k) or 0 for k in range(slots)]


def first_map(sizes: list[int], shards: int) -> list[int]:
    """Shard of each slot: the largest slots first, each to the shard with the fewest bytes."""
    loads = [(0, 0, shard) for shard in range(shards)]
    owner = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        total, n, shard = loads[0]
        heapq.heapreplace(loads, (total + sizes[slot], n + 1, shard))
        owner[slot] = shard
    return owner


def rebalance(owner: list[int], sizes: list[int], shards: int) -> list[int]:
    """A map for ``shards`` shards that moves slots only out of shards above the mean size.

    Slots of shards that no longer exist are moved too.
    """
    owner, mean = list(owner), sum(sizes) / shards
    loads = [0] * shards
    homeless = [k for k, shard in enumerate(owner) if shard >= shards]
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(owner):
        if shard < shards:
            loads[shard] += sizes[slot]
            held[shard].append(slot)
    for shard in range(shards):
        for slot in sorted(held[shard], key=lambda k: (-sizes[k], k)):
            if sizes[slot] and loads[shard] - sizes[slot] >= mean:
                loads[shard] -= sizes[slot]
                homeless.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(homeless, key=lambda k: (-sizes[k], k)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[slot], shard))
        owner[slot] = shard
    return owner


def save_map(spark: SparkSession, owner: list[int], path: str, version: int) -> None:
    """Write one version of the map; a version that exists is never overwritten."""
    shards = F.split(F.lit(",".join(map(str, owner))), ",").cast("array<int>")
    (spark.range(1).select(F.posexplode(shards).alias("virtual_slot", "shard"))
     .coalesce(1).write.mode("error").parquet(f"{path}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``(virtual_slot, shard)`` of a version, the newest by default."""
    versions = spark.read.parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("virtual_slot", "shard")


def assign(records: DataFrame, slot_map: DataFrame, slot: str, order: str) -> DataFrame:
    """Add ``shard`` and ``place``, the record's gapless position in its shard.

    A place is the number of records in earlier slots of the shard plus the rank
    in the slot, so no task sorts more than one virtual slot.
    """
    counts = slot_map.join(records.groupBy(F.col(slot).alias("virtual_slot")).agg(F.count("*").alias("n")),
                           "virtual_slot", "left")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts, = free_names(records, "slot_start")
    offsets = counts.select(F.col("virtual_slot").alias(slot), "shard",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias(starts))
    rank = F.row_number().over(Window.partitionBy(slot).orderBy(order))
    return records.join(F.broadcast(offsets), slot).withColumn("place", F.col(starts) + rank - 1).drop(starts)


def shard_documents(spark: SparkSession, folder: str, shards: int = 40, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Every document with its size, checksum, shard and place in the shard; shard sizes are near equal."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"]).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    docs = docs.withColumn("size", F.col("bytes") + 16).withColumn(
        "virtual_slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
    path = scratch_path(spark, "slot-map")
    save_map(spark, first_map(slot_bytes(docs, "virtual_slot", "size", slots), shards), path, 1)
    return assign(docs, load_map(spark, path), "virtual_slot", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
