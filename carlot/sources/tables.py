"""Scans of the listing tables stored as Parquet folders or files.

``read_table`` is the one place that opens a table.  It projects and filters
lazily, so Catalyst pushes both into the Parquet scan (``ReadSchema`` and
``PushedFilters`` in the plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

# Table names of a listing data folder.
LISTING_TABLES = (
    "raw_listings", "listing_links", "listing_pages", "cars", "image_files",
    "model_predictions", "prediction_samples", "training_runs", "ml_models", "scraping_logs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Projected, filtered scan of table ``name`` below ``root``."""
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def describe_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Column names and Spark types of a stored table, one row per column."""
    fields = spark.read.parquet(table_path(root, name)).schema.fields
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), f.nullable) for f in fields],
        "column_name string, data_type string, nullable boolean")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).cars``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str, columns: Sequence[str] | None = None,
             where: Column | str | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns, where)

    def __getattr__(self, name: str) -> DataFrame:
        if name in LISTING_TABLES:
            return self.read(name)
        raise AttributeError(name)
