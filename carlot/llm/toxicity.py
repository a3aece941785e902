"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct character n-grams in it, hashed to a fixed number
of buckets.  Each is scaled by its naive Bayes log-count ratio: how much more often
toxic than other labelled texts contain it.  Logistic regression weighs the scaled
features.  Only buckets whose ratio is clearly not chance take part, which keeps the
model small and long texts from drowning in noise.

The model has at most ``FEATURES`` weights and is learned from a bounded number of
labelled texts.  Scoring covers whole texts, in numpy, batch by batch.

NULL texts count as empty; a text without known n-grams gets the model's base score;
NULL labels are not used; without both labels every score is the share of toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from carlot.llm.shingles import chunks
from carlot.llm.storage import stored
from carlot.sources.tables import read_table

SIZES = (3, 4, 5, 6)
BUCKET_BITS = 20
FEATURES = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[*range(0x09, 0x0E)]] = 0x20


def gram_buckets(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of the n-grams of all texts; only buckets where ``wanted`` is true, if given."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if places[0] == places[-1]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = _LOWER[np.frombuffer(data, np.uint8)[places[0]:places[-1]]].astype(np.uint64)
    ends = places[1:] - places[0]
    gram, found = data, []
    for size in range(2, max(SIZES) + 1):
        gram = (gram[:-1] << np.uint64(8)) | data[size - 1:]
        if size not in SIZES or not len(gram):
            continue
        bucket = ((gram + np.uint64(size << 56)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
        at = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted[bucket])
        text = np.searchsorted(ends, at, "right")
        inside = at + size <= ends[text]
        found.append((text[inside] << BUCKET_BITS) | bucket[at[inside]].astype(np.int64))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    """Base score and the weight of each bucket that matters."""

    base: float
    buckets: np.ndarray
    weights: np.ndarray

    def score(self, text: pa.Array) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights
        owner, bucket = gram_buckets(text, table != 0)
        return 1 / (1 + np.exp(-self.base - np.bincount(owner, table[bucket], len(text))))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", *, penalty: float = 0.01,
        smoothing: float = 1.0) -> ToxicityModel:
    """Learn from ``labelled``, a bounded set of texts with labels 0 and 1."""
    rows = stored(labelled.where(F.col(label).isin(0, 1))
                       .select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")).repartition(12))
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = seen.get(1.0, 0), seen.get(0.0, 0)
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2)
        return ToxicityModel(float(np.log(share / (1 - share))), np.zeros(0, int), np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS))
        for batch in batches:
            for part in chunks(batch, "text", 1 << 18):
                owner, bucket = gram_buckets(part["text"])
                label = part["label"].to_numpy()[owner]
                for k in (0, 1):
                    totals[k] += np.bincount(bucket[label == k], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])],
                                         ["bucket", "clean", "toxic"])
    counts = (rows.mapInArrow(count, "bucket bigint, clean double, toxic double").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    p, q = F.col("toxic") + smoothing, F.col("clean") + smoothing
    ratio = F.log(p / (toxic + 2 * smoothing)) - F.log(q / (clean + 2 * smoothing))
    kept = (counts.select("bucket", ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / p + 1 / q)).alias("strength"))
            .where("strength > 2").orderBy(F.desc("strength"), "bucket").limit(FEATURES).toPandas())
    buckets, ratios = kept["bucket"].to_numpy(), kept["ratio"].to_numpy()
    place = np.full(1 << BUCKET_BITS, -1)
    place[buckets] = np.arange(len(buckets))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 18):
                owner, bucket = gram_buckets(part["text"], place >= 0)
                order = np.lexsort((place[bucket], owner))
                ends = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["label"], pa.ListArray.from_arrays(pa.array(ends), pa.array(place[bucket][order]))],
                    ["label", "places"])
    vector = F.udf(lambda places: SparseVector(len(ratios), places, ratios[places]), VectorUDT())
    points = stored(rows.mapInArrow(scaled, "label double, places array<bigint>")
                         .select("label", vector("places").alias("features")).coalesce(4))
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=60).fit(points)
    return ToxicityModel(float(model.intercept), buckets, model.coefficients.toArray() * ratios)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of each text, from 0 to 1."""
    @F.pandas_udf(DoubleType())
    def run(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
        return pd.Series(np.concatenate([model.score(part["text"]) for part in chunks(batch, "text", 1 << 18)]
                                        or [np.zeros(0)]))
    return docs.withColumn(into, run(F.col(text)))


def score_toxicity(spark: SparkSession, folder: str, train_rows: int = 10_000) -> DataFrame:
    """Toxicity of every document.

    One document in five, by a checksum of its id, is held out; labels of the others
    train the model, at most ``train_rows`` of them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = (read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    model = fit(docs.join(F.broadcast(labels), "doc_id"))
    return (score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted")))
