"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    Later steps start from the files: lost executors cost no recomputation, and
    plans do not grow from step to step.
    """
    path = scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, most: int = 1 << 24) -> DataFrame:
    """The stored ``table``, marked for broadcast if its rows take at most ``most`` characters as JSON."""
    table = stored(table)
    size = table.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= most else table
