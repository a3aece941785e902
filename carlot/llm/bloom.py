"""A Bloom filter of fixed size, built and tested with Spark SQL functions.

Each 64-bit key marks two cells, one in each half of the filter.  The filter is a
table of ``(word, bits)`` with 64 cells a row; its size has a fixed bound, so it
may be broadcast whatever the number of keys.  More keys than it is made for let
more rows through by mistake, but never keep out one that belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.llm.columns import free_names
from carlot.llm.storage import stored

#: Cells per half of the filter: 2 x 2^25 bits, 8 MB of bits.
CELLS = 1 << 25


def _cells(key: Column, cells: int) -> list[Column]:
    return [F.pmod(key, F.lit(cells)), F.pmod(F.shiftright(key, 32), F.lit(cells)) + cells]


def build(keys: DataFrame, key: str, least: int = 1, cells: int = CELLS) -> DataFrame:
    """Filter of the cells that at least ``least`` rows of ``keys`` mark."""
    marked = keys.select(F.explode(F.array(*_cells(F.col(key), cells))).alias("cell")).groupBy("cell").count()
    return stored(marked.where(F.col("count") >= least).groupBy(F.shiftright("cell", 6).alias("word"))
                       .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits")))


def mark(rows: DataFrame, key: Column, words: DataFrame, flag: str, cells: int = CELLS) -> DataFrame:
    """Add the boolean column ``flag``: both cells of the row's key are in the filter."""
    hashed, = free_names(rows, "filter_key")
    out, found, drop = rows.withColumn(hashed, key), F.lit(True), [hashed]
    for cell in _cells(F.col(hashed), cells):
        word, bits = free_names(out, "filter_word", "filter_bits")
        out = out.join(F.broadcast(words.select(F.col("word").alias(word), F.col("bits").alias(bits))),
                       F.shiftright(cell, 6) == F.col(word), "left")
        found = found & (F.getbit(F.coalesce(F.col(bits), F.lit(0)), cell.bitwiseAND(63).cast("int")) == 1)
        drop += [word, bits]
    return out.withColumn(flag, found).drop(*drop)
