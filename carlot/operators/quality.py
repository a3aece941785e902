"""Data-quality reports over the listing tables.

Each report is one aggregation pass (map-side partial aggregates, then a
small final merge), followed by an ``unpivot`` of the one-row result.
Exact quantiles order only the values around the ranks they need; no buffer holds them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL (or NaN) count and percentage per column, for columns with gaps."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(_is_missing(df, c)).alias(c) for c in columns])
    long = counts.unpivot(["__rows"], columns, "column_name", "null_count")
    return (long.where("null_count > 0")
            .select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                    F.bround(F.col("null_count") * 100.0 / F.col("__rows"), 2).alias("null_pct"))
            .orderBy(F.desc("null_count"), "column_name"))


def key_report(df: DataFrame, key: str = "external_id") -> DataFrame:
    """Rows, distinct non-NULL keys and rows repeating an earlier key (NULLs repeat each other)."""
    k = F.col(key)
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(k).alias("distinct_keys"),
                 F.max(k.isNull().cast("int")).alias("__has_null"))
    return agg.select(
        "rows", "distinct_keys",
        (F.col("rows") - F.col("distinct_keys") - F.coalesce(F.col("__has_null"), F.lit(0))).alias("duplicate_rows"))


def value_counts(df: DataFrame, columns: Sequence[str] = (
        "fuel_type", "transmission", "body_type", "drive_type", "color", "category")) -> DataFrame:
    """Row count per column and value (NULL is a value), with the column's cardinality."""
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One window row per distinct value of a column: bounded by cardinality.
    card = F.count("value").over(Window.partitionBy("column_name"))
    return counts.withColumn("cardinality", card)


def top_values(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values: rank, value, n (ties by value)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(column)).limit(k)
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(column)))
    return top.select(rank.alias("rank"), F.col(column), "n")


def integrity_report(cars: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Violations per integrity rule of the listing table; never fails."""
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    def outside(c, lo, hi):
        return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi) | F.isnan(F.col(c).cast("double")))

    rules = {
        "missing_brand": blank("brand"),
        "missing_model": blank("model"),
        "missing_price": F.col("price").isNull(),
        "negative_price": F.col("price") < 0,
        "bad_year": outside("year", 1900, as_of_year + 1),
        "bad_doors": outside("doors", 2, 5),
        "bad_seats": outside("seats", 2, 9),
        "bad_battery": outside("battery_capacity", 0, 200),
        "bad_acceleration": outside("acceleration", 0, 50),
    }
    agg = cars.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()],
                   (F.count(F.lit(1)) - F.count_distinct("url")
                    - F.coalesce(F.max(F.col("url").isNull().cast("int")), F.lit(0))).alias("duplicate_url"))
    return agg.unpivot([], [*rules, "duplicate_url"], "rule", "violations") \
        .select("rule", F.col("violations").cast("bigint"))


def table_summary(cars: DataFrame) -> DataFrame:
    """One row: size, ids, images, highest numeric id, brands, price and year ranges."""
    ext = F.col("external_id")
    numeric_id = F.when(ext.rlike("^[0-9]+$"), ext.try_cast("bigint"))
    return cars.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ext.isNotNull() & (ext != "")).alias("rows_with_id"),
        F.count_if(F.col("image_downloaded")).alias("rows_with_image"),
        F.max(numeric_id).alias("max_numeric_id"),
        F.count_distinct("brand").alias("brands"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value double) over non-NULL, non-NaN values of ``columns``."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_slice(value: Column) -> Column:
    """A whole number that never falls as the value rises, and grows with its logarithm."""
    return (F.signum(value) * F.floor(32 * F.log1p(F.abs(value)))).cast("int")


def exact_quantiles(long: DataFrame, group_cols: Sequence[str], probs: Sequence[float],
                    value: str = "value", prefix: str = "q", few_groups: bool = False) -> DataFrame:
    """Exact quantiles (linear interpolation between closest ranks) per group.

    No buffer grows with the rows.  A first pass counts the values in slices of the number line and so finds the
    slices that hold the ranks the quantiles need.  A second pass orders the distinct values of these slices only,
    with a running count.  NULL values count for nothing.  ``few_groups`` says that the number of groups has a
    fixed bound, such as the columns of a table; the wanted slices then come to the rows, not the rows to them.
    """
    groups = [f"__g{i}" for i in range(len(group_cols))]
    rows = long.where(F.col(value).isNotNull()).select(
        *[F.col(c).alias(g) for c, g in zip(group_cols, groups)], F.col(value).cast("double").alias("__v"),
        value_slice(F.col(value).cast("double")).alias("__slice"))

    so_far = Window.partitionBy(*groups).orderBy("__slice")
    slices = rows.groupBy(*groups, "__slice").agg(F.count("*").alias("__size")).withColumns({
        "__start": F.sum("__size").over(so_far) - F.col("__size"), "__total": F.sum("__size").over(Window.partitionBy(*groups))})
    places = [F.lit(float(p)) * (F.col("__total") - 1) for p in probs]
    wanted = F.lit(False)
    for rank in [f(x) for x in places for f in (F.floor, F.ceil)]:
        wanted = wanted | ((F.col("__start") <= rank) & (rank < F.col("__start") + F.col("__size")))
    keys = [*groups, "__slice"]
    slices = slices.where(wanted).drop("__size").withColumnsRenamed({k: f"{k}_" for k in keys})
    same = [rows[k].eqNullSafe(slices[f"{k}_"]) for k in keys]
    counted = rows.join(F.broadcast(slices) if few_groups else slices, same).groupBy(
        *keys, "__start", "__total", "__v").agg(F.count("*").alias("__n"))
    ranked = counted.withColumn("__end", F.col("__start") + F.sum("__n").over(Window.partitionBy(*keys).orderBy("__v")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__end") - F.col("__n") <= rank) & (rank < F.col("__end")), F.col("__v")))
    found = ranked.groupBy(*groups, "__total").agg(
        *[at(F.floor(x)).alias(f"__low{i}") for i, x in enumerate(places)],
        *[at(F.ceil(x)).alias(f"__high{i}") for i, x in enumerate(places)])
    return found.select(
        *[F.col(g).alias(c) for c, g in zip(group_cols, groups)],
        *[F.when(F.col(f"__low{i}") == F.col(f"__high{i}"), F.col(f"__low{i}")).otherwise(
            (F.ceil(x) - x) * F.col(f"__low{i}") + (x - F.floor(x)) * F.col(f"__high{i}")).alias(f"{prefix}{i}")
          for i, x in enumerate(places)])


DESCRIBE_COLUMNS = ("price", "new_price", "model_year", "year", "mileage", "horsepower", "torque_nm",
                    "weight", "acceleration", "top_speed", "battery_capacity", "range_km", "doors", "seats")


def describe_columns(df: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    long = long_values(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75], few_groups=True)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, __pos int")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def approx_quantiles(df: DataFrame, columns: Sequence[str] = ("price", "mileage", "horsepower"),
                     probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Quantile sketches per column (rank error about 1/accuracy of n) with exact n."""
    long = long_values(df, columns)
    q = F.percentile_approx("value", list(probs), accuracy)
    agg = long.groupBy("column_name").agg(F.count("value").alias("n"), q.alias("__q"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      *[F.col("__q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def approx_distinct(df: DataFrame, group: str = "crawl_id", key: str = "external_id",
                    rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct keys per group."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                 F.approx_count_distinct(key, rsd).alias("distinct_ids"))


def brand_frequency(cars: DataFrame, column: str = "brand") -> DataFrame:
    """Rows per non-NULL value of ``column`` over the whole table."""
    return cars.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


__all__ = [
    "approx_distinct", "approx_quantiles", "brand_frequency", "describe_columns", "exact_quantiles",
    "integrity_report", "key_report", "long_values", "missing_report", "table_summary", "top_values",
    "value_counts",
]
