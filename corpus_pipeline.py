"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  All but the last return documents
with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.llm import encoder, exact_dedup, mixing, near_dedup, packing, quality_rules
from carlot.session import scratch_path
from carlot.sources.tables import read_table

#: Labelled documents that the quality rules are learned from, at most.
TRAIN_ROWS = 10_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that learned quality rules reject."""
    return quality_rules.keep_good(docs, quality_rules.learn_rules(
        quality_rules.labelled_sample(spark, folder, TRAIN_ROWS)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from all sources in proportion to their weights; some are taken twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, "doc_id", "text", encoder.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
