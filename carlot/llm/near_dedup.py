"""Near-duplicate texts by DartMinHash signatures and a banded join.

A text is a weighted set: its five-word shingles, each with its number of
occurrences as weight.  Darts are thrown at the regions of its shingles; where they
land follows from hashes of the shingle alone, so that equal regions of two texts
catch the same darts.  Every dart belongs to one coordinate of the signature and the
earliest dart of each coordinate is kept.  Two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity.  The work is proportional to
the shingles plus the darts, not to their product.

Bands of coordinates put similar texts in common buckets.  Buckets are split by text
size, since similar texts have similar sizes.  Each bucket has a hub, and a text is compared
with the first hub of its buckets, not with all other members; the exact similarity decides.  Linked texts form
a class.  If there are large groups, buckets whose members are still in several classes
get other hubs for as long as that joins many classes.  An exact join then settles the
buckets that are left: two similar texts have one of their rarest shingles in common, so
all pairs of different classes that do are compared.  Those of a large group are found by
their differences from a common hub instead.  Texts that agree word for word are one text
for all this, so copies cost nothing.

NULL and empty texts have no shingles; they are equal to each other and near no other
text.  A text of fewer than five words is a single shingle.  An empty table gives an
empty result.  Ids must tell the rows apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm import bloom
from carlot.llm.columns import free_names
from carlot.llm.shingles import chunks, mix, shingles, text_digests, word_hashes
from carlot.llm.storage import stored
from carlot.sources.tables import read_table

BANDS, ROWS = 20, 4
SIMILAR = 0.8
HUBS = 2
#: A hub with more links than this belongs to a large group, whose other members may need another hub.
LARGE = 100
#: Cells in which shingles are counted to tell rare ones from frequent ones.
CELLS = 1 << 18
#: Texts with a rare shingle in common that are paired in one piece; more are cut into blocks.
BLOCK = 500


def weigh(elements: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of every set with their numbers of occurrences: (set, element, weight)."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.argsort(elements + mix(owner.astype(np.uint64)))
    owner, elements = owner[order], elements[order]
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (elements[1:] != elements[:-1]))))
    return owner[new], elements[new], np.diff(np.append(new, len(order))).astype(float)


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int,
                    size: int) -> np.ndarray:
    """Signatures of ``sets`` weighted sets: for each coordinate the hash of its earliest dart.

    The region of an element reaches from 0 to its weight and is cut into strips
    [0, 1), [1, 2), [2, 4), ...  Darts hit a strip at times whose gaps are
    exponential with the strip's width as rate, so a set sees time pass faster the
    larger it is.  All darts up to the time that should fill every coordinate are
    thrown; sets with a gap left throw on for twice as long.  Sets without elements
    keep zeros.
    """
    best = np.full(sets * size, np.inf)
    signature = np.zeros(sets * size, np.uint64)
    strips = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    at = np.repeat(np.arange(len(elements)), strips)
    low = np.where(strip > 0, 2.0 ** (strip - 1), 0)
    width = np.where(strip > 0, low, 1)
    total = np.bincount(owner, weights, sets)
    until = size * (np.log(size) + 2) / np.maximum(total, 1e-300)
    seed = mix(elements[at] + mix(strip.astype(np.uint64)))
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[owner[at]])
        key, time, throw = seed[live], np.zeros(len(live)), 0
        while len(live):
            block = np.arange(1, 2 + throw // 4, dtype=np.uint64) + np.uint64(throw)
            throw += len(block)
            draw = mix(key[:, None] + block * np.uint64(0x9E3779B97F4A7C15))
            gaps = -np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width[live, None]
            times = time[:, None] + np.cumsum(gaps, axis=1)
            early = times <= until[owner[at[live]]][:, None]
            strip_of, dart, when = live[np.nonzero(early)[0]], mix(draw[early]), times[early]
            height = low[strip_of] + width[strip_of] * ((dart >> np.uint64(11)) * 2.0**-53)
            hit = height < weights[at[strip_of]]
            dart, when = mix(dart[hit]), when[hit]
            place = owner[at[strip_of[hit]]] * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, place, when)
            first = when == best[place]
            signature[place[first]] = dart[first]
            on = early[:, -1]
            live, key, time = live[on], key[on], times[on, -1]
        todo = todo & np.isinf(best.reshape(sets, size)).any(axis=1)
        until = until * 2
    return signature.reshape(sets, size)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates."""
    parts = signature.reshape(len(signature), bands, rows)
    key = np.broadcast_to(mix(np.arange(bands, dtype=np.uint64)), parts.shape[:2])
    for k in range(rows):
        key = mix(key + parts[:, :, k])
    return key.view(np.int64)


def sign(docs: DataFrame, id: str, text: str, bands: int, rows: int) -> DataFrame:
    """``(id, digest, n, bands)``: what tells word-for-word copies, number of shingles, and buckets of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 19):
                hashes, starts = word_hashes(part["text"])
                found, places = shingles(hashes, starts)
                owner, elements, weights = weigh(found, places)
                keys = band_keys(dart_signatures(owner, elements, weights, len(part), bands * rows), bands, rows)
                n = np.where(np.diff(starts) > 0, bands, 0)
                ends = np.concatenate(([0], np.cumsum(n))).astype(np.int32)
                digest = text_digests(hashes, starts)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                     pa.array(np.diff(places)), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[n > 0].ravel()))],
                    ["id", "digest", "digest2", "n", "bands"])
    rows_in = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows_in.schema["id"].dataType.simpleString()
    return (rows_in.mapInArrow(run, f"id {kind}, digest bigint, digest2 bigint, n bigint, bands array<bigint>")
            .select("id", F.struct("digest", "digest2").alias("digest"), "n", "bands"))


def occurrences(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """32 bits for every element of every set, telling repeated elements of a set apart.

    Two sets share as many of these as their elements have occurrences in common.
    """
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    key = elements + mix(owner.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))
    nth = np.empty(len(order), np.uint64)
    nth[order] = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return (mix(elements + mix(nth)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingle_sets(rows: DataFrame) -> DataFrame:
    """``(id, shingles)`` from ``(id, text)``, for exact comparison."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 19):
                found, starts = shingles(*word_hashes(part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)),
                                                          pa.array(occurrences(found, starts)))], ["id", "shingles"])
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, shingles array<int>")


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two texts from their ``shingles``."""
    common = F.size(F.array_intersect(a, b))
    return common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1))


def components(links: DataFrame) -> DataFrame:
    """``(id, class)`` for every id in ``links (a, b)``: the smallest id that it is connected to."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    state = stored(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                        .select("id", F.least("id", "b").alias("class")))
    while True:
        near = (edges.join(state, edges.b == state.id).groupBy(F.col("a").alias("id"))
                .agg(F.min("class").alias("near")))
        step = state.join(near, "id").select("id", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        up = state.select(F.col("id").alias("class"), F.col("class").alias("above"))
        state = stored(step.join(up, "class", "left").select("id", "old", F.least("class", "above").alias("class")))
        if state.where("old <> class").isEmpty():
            return state.select("id", "class")


def size_levels(n: Column, similar: float) -> Column:
    """Two levels for a set of ``n`` elements; sets that can be ``similar`` have a level in common."""
    level = F.floor(F.log(n) / (max(-math.log(similar), 1e-9) * (1 + 1e-9)))
    return F.array(level, level + 1)


def hub_pairs(members: DataFrame, orders: list[Column], similar: float) -> DataFrame:
    """``(id, hub)``: each text with the first hub by each order, of those in its buckets of another class and similar size.

    The hub of a ``bucket`` is its first text by that order.  A text has no more pairs
    than there are orders, however many buckets it shares with a large group.
    """
    names = [f"hub{k}" for k in range(len(orders))]
    hubs = (members.groupBy("bucket")
            .agg(F.min("class").alias("low"), F.max("class").alias("high"),
                 *[F.min(F.struct(o.alias("order"), "id", "class", "n")).alias(name) for name, o in zip(names, orders)])
            .where("low <> high").drop("low", "high"))
    n = F.col("n")

    def fitting(hub: Column) -> Column:
        return F.when((hub["class"] != F.col("class"))
                      & (F.least(n, hub["n"]) >= F.greatest(n, hub["n"]) * similar - 1e-6), hub)
    first = (members.join(hubs, "bucket").groupBy("id")
             .agg(*[F.min(fitting(F.col(name))).alias(name) for name in names]))
    return (first.select("id", F.explode(F.array_distinct(F.array(*[F.col(name)["id"] for name in names]))).alias("hub"))
            .where("hub IS NOT NULL"))


def compare(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """``pairs (id, hub)`` with ``linked``: whether the exact similarity is high enough."""
    of_hub = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    # A fixed number of partitions: the pairs are small, but comparing them is not.
    pairs = pairs.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id", "hub")
    return stored(pairs.join(sets, "id").join(of_hub, "hub").select(
        "id", "hub", (similarity(F.col("shingles"), F.col("hub_shingles")) >= similar).alias("linked")))


def mixed_buckets(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the classes that ``links`` make, without the buckets that hold a single class."""
    classes = components(links.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    members = members.drop("class").join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    mixed = (members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"))
             .where("low <> high").select("bucket"))
    return stored(members.join(mixed, "bucket"))


def _cells(elements: pa.Array) -> np.ndarray:
    return elements.to_numpy(zero_copy_only=False) & (CELLS - 1)


def element_counts(texts: DataFrame) -> np.ndarray:
    """How many ``shingles`` of all texts fall in each of ``CELLS`` cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            total += np.bincount(_cells(batch["shingles"].flatten()), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])
    found = (texts.select("shingles").mapInArrow(run, "cell bigint, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """A row with ``element``, ``place`` and ``size`` for each of a set's ``shingles``, from the rarest on up to place ``most``.

    The other columns stay.  All sets follow one order, so what two sets have in common
    starts at the place of their first common element in both.  Rare ones make few pairs.
    """
    counts = element_counts(sets)
    names = [c for c in sets.columns if c not in ("shingles", "most")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = batch["shingles"].flatten()
            n = batch["shingles"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            values = elements.to_numpy(zero_copy_only=False)
            order = np.lexsort((values, counts[_cells(elements)], owner))
            take = np.flatnonzero(place <= batch["most"].to_numpy(zero_copy_only=False)[owner] + 1e-6)
            of = pa.array(owner[take])
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].take(of) for c in names], pa.array(values[order][take]), pa.array(place[take]),
                 pa.array(n[owner[take]])], [*names, "element", "place", "size"])
    kinds = [f"{c} {sets.schema[c].dataType.simpleString()}" for c in names]
    return sets.mapInArrow(run, ", ".join([*kinds, "element int", "place bigint", "size bigint"]))


def group_hubs(members: DataFrame, least: int = LARGE) -> DataFrame:
    """``(id, hub)`` for texts of large groups: of all texts in their buckets, the one with the most company."""
    hubs = members.groupBy("bucket").agg(F.min(F.struct((-F.col("mates")).alias("order"), "id")).alias("hub"))
    found = stored(members.join(hubs, "bucket").groupBy("id").agg(F.min("hub")["id"].alias("hub")))
    large = found.groupBy("hub").count().where(F.col("count") > least).select("hub")
    return stored(found.join(large, "hub").select("id", "hub"))


def differences(texts: DataFrame, hubs: DataFrame) -> DataFrame:
    """``texts`` with their ``hub``, its class and size, and as ``shingles`` those that only one of both has."""
    of_hub = texts.select(F.col("id").alias("hub"), F.col("class").alias("hub_class"), F.col("shingles").alias("theirs"))
    return stored(texts.join(hubs, "id").join(of_hub, "hub").select(
        "id", "class", "hub", "hub_class", F.size("shingles").alias("n"), F.size("theirs").alias("hub_n"),
        F.concat(F.array_except("shingles", "theirs"), F.array_except("theirs", "shingles")).alias("shingles")))


def possible_pairs(texts: DataFrame, similar: float, block: int = BLOCK, hubs: DataFrame | None = None) -> DataFrame:
    """``(id, hub)``: pairs of ``texts (id, class, shingles)`` of different classes that link all that are ``similar``.

    Similar texts have one of their rarest shingles in common.  In a large group nearly
    all texts do, so there ``hubs (id, hub)`` may name a text to measure them by.  Texts
    with the same hub are similar only if they share enough of their differences from it,
    or have so few that both are similar to the hub, whose pairs then link them.

    Texts on the same ``side`` need no pair.  Those on an element's largest side are paired
    with all others only, in blocks, so that no element is the work of one task.
    """
    if hubs is None:
        hubs = texts.select("id", F.col("id").alias("hub")).where("false")
    # Similar texts differ in at most this share of the shingles of both.
    share = (1 - similar) / (1 + similar)
    n = F.size("shingles")
    changes = differences(texts, hubs)
    whole = texts.join(hubs, "id", "left").select(
        "id", "class", n.alias("n"), F.lit(0).cast("long").alias("group"),
        F.when(F.col("hub").isNull(), F.xxhash64("class")).otherwise(F.xxhash64("hub", F.lit("hub"))).alias("side"),
        (n * (1 - similar)).alias("most"), "shingles")
    within = changes.select("id", "class", "n", F.xxhash64("hub").alias("group"), F.xxhash64("class").alias("side"),
                            ((n + F.col("n") * (1 / max(similar, 1e-9) - 1)) / 2).alias("most"), "shingles")
    # Each by its own order: what is frequent in the texts may be rare among the differences.
    rare = stored(rarest_shingles(stored(whole)).union(rarest_shingles(within)))
    key = ["group", "element"]
    sides = rare.groupBy(*key, "side").count().groupBy(*key).agg(
        F.max_by("side", "count").alias("main"), F.max("count").alias("most"), F.sum("count").alias("all"))
    shared = sides.where(F.col("all") > F.col("most")).select(
        *key, "main", F.ceil((F.col("all") - F.col("most")) / block).alias("rows"), F.ceil(F.col("all") / block).alias("columns"))
    rare = stored(rare.join(shared, key))

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    values = ["id", "class", "side", "n", "size", "place"]
    one = rare.where("side <> main").select(*key, own("rows").alias("row"), every("columns").alias("column"), *values)
    two = rare.select(*key, every("rows").alias("row"), own("columns").alias("column"), (F.col("side") == F.col("main")).alias("large"),
                      *[F.col(c).alias(f"hub_{c}") for c in values if c != "id"], F.col("id").alias("hub"))
    # From the first common element on, both must hold all that they need to have in common.
    left = F.least(F.col("size") - F.col("place"), F.col("hub_size") - F.col("hub_place"))
    excess = F.col("size") + F.col("hub_size") - (F.col("n") + F.col("hub_n")) * share
    pairs = (one.join(two, [*key, "row", "column"])
             .where((F.col("large") | (F.col("id") < F.col("hub"))) & (F.col("side") != F.col("hub_side"))
                    & (F.col("class") != F.col("hub_class")) & (excess > -1e-6) & (left * 2 >= excess - 1e-6)))
    to_hub = changes.where((F.col("class") != F.col("hub_class")) & (n <= (F.col("n") + F.col("hub_n")) * share + 1e-6))
    return (pairs.select("id", "hub").union(to_hub.select("id", "hub"))
            .select(F.least("id", "hub").alias("id"), F.greatest("id", "hub").alias("hub")).distinct())


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", *, similar: float = SIMILAR,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, class_id)`` for every row: rows with the same class are near duplicates.

    The class is named by its smallest id.  Similar texts that share a bucket are
    always in one class.  With the default bands a pair of similarity 0.8 shares no
    bucket with a probability of 3 in 100,000.
    """
    signed = stored(sign(docs, id, text, bands, rows))
    texts = stored(signed.groupBy("digest").agg(F.min(F.struct("id", "n", "bands")).alias("r"))
                         .select("digest", "r.id", "r.n", "r.bands"))
    placed = texts.select("id", "n", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("mates")).where("mates > 1")
    placed = stored(placed.join(shared, "band"))
    company = stored(placed.groupBy("id").agg(F.sum("mates").alias("mates")))
    sets = stored(shingle_sets(_rows_of(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), company)))

    members = placed.drop("mates").join(company, "id").withColumn("level", F.explode(size_levels(F.col("n"), similar)))
    members = members.select("id", "n", "mates", F.col("id").alias("class"), F.xxhash64("band", "level").alias("bucket"))
    # The text with the most company is often what the others were copied from.
    links = found = compare(hub_pairs(members, [-F.col("mates")], similar), sets, similar).where("linked")
    members = mixed_buckets(members, links)
    turn, before, left = 0, math.inf, 0
    # The exact join finds all that is left, but is slow for large groups of similar texts.
    while left < 0.9 * before and not found.groupBy("hub").count().where(F.col("count") > LARGE).isEmpty():
        # Every class has the same chance to give the hub, however large it is.
        orders = [F.struct(F.xxhash64("class", F.lit(turn + k)), F.xxhash64("id", F.lit(turn + k))) for k in range(HUBS)]
        before = members.select("class").distinct().count()
        found = compare(hub_pairs(members, orders, similar), sets, similar).where("linked")
        links = links.union(found)
        members = mixed_buckets(members, links)
        turn, left = turn + HUBS, members.select("class").distinct().count()
    rest = stored(members.select("id", "class").distinct().join(sets, "id"))
    links = links.union(compare(possible_pairs(rest, similar, hubs=group_hubs(members)), sets, similar).where("linked"))
    classes = components(links.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    named = texts.select("digest", F.col("id").alias("text_id"))
    return (signed.select("id", "digest").join(named, "digest")
            .join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
            .select(F.col("id").alias(id), F.coalesce("class", "text_id").alias("class_id")))


def _rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``ids``; most others are left out before the shuffle."""
    marks = bloom.build(ids.select(F.xxhash64("id").alias("key")), "key")
    maybe = bloom.mark(rows, F.xxhash64("id"), marks, "maybe")
    return maybe.where("maybe").drop("maybe").join(ids.select("id"), "id", "left_semi")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the class of near duplicates that it belongs to; the class's smallest id stays."""
    classes = near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row per class of near duplicates, with all columns."""
    gone, flag, key = free_names(docs, "gone_id", "maybe_gone", "gone_key")
    classes = near_duplicates(docs, id, text)
    lost = stored(classes.where(F.col(id) != F.col("class_id")).select(F.col(id).alias(gone)))
    marked = bloom.mark(docs, F.xxhash64(id), bloom.build(lost.select(F.xxhash64(gone).alias(key)), key), flag)
    sure = marked.where(~F.col(flag)).drop(flag)
    return sure.unionByName(marked.where(F.col(flag)).drop(flag).join(lost, F.col(id) == F.col(gone), "left_anti"))
