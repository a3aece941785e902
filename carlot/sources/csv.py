"""Header CSV files of raw listings: read as strings, write in a fixed column order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carlot import vocab


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV of listings with quoted multi-line text; every column a string."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("inferSchema", False).option("encoding", "UTF-8").csv(path))


def export_order(columns: Sequence[str], priority: Sequence[str] = vocab.CSV_PRIORITY_COLUMNS) -> list[str]:
    """Priority columns that exist, in their order, then the rest alphabetically."""
    present = set(columns)
    first = [c for c in priority if c in present]
    rest = sorted(c for c in columns if c not in set(priority))
    return first + rest


def write_listings_csv(df: DataFrame, path: str) -> bool:
    """Write raw rows as header CSV in export order to a new folder; an empty input writes nothing.

    Returns whether there was anything to write.
    """
    if df.isEmpty():
        return False
    ordered = df.select(*[df[c].cast("string").alias(c) for c in export_order(df.columns)])
    ordered.write.option("header", True).option("escape", '"').option("quoteAll", True).csv(path)
    return True
