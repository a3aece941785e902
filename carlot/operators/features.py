"""Feature engineering for price models.

Row-wise features are native column expressions.  Fitted statistics
(medians, target encodings, category levels, scaling constants) are small
aggregates computed on training rows only and kept in a
:class:`FeatureState`, which is stored with a saved model.  Encodings have a row
per brand and model and stay a stored table.  Applying the state is a projection
plus joins to that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot import vocab
from carlot.functions import text as tx
from carlot.operators.quality import exact_quantiles
from carlot.session import scratch_path

# ---------------------------------------------------------------- row filters

PROFILES = {
    # price bounds (exclusive), year bounds (inclusive), mileage upper bound (exclusive)
    "v3": {"price": (10000, 5000000), "year": (1990, 2026), "mileage": 800000},
    "study": {"price": (10000, 5000000), "year": (2000, None), "mileage": 500000},
}


def modelling_rows(cars: DataFrame, profile: str = "v3", as_of_year: int = 2026) -> DataFrame:
    """Listing rows fit for price modelling; ``year`` becomes coalesce(model_year, year).

    v3 keeps 10,000 < price < 5,000,000, a brand, year 1990-2026 and
    0 ≤ mileage < 800,000; the study profile keeps years 2000 to next year and
    mileage below 500,000.  v2 needs price, brand, model, year and mileage.
    """
    df = cars.withColumn("year", F.coalesce(F.col("model_year"), F.col("year")).cast("int"))
    if profile == "v2":
        return df.where(F.col("price").isNotNull() & ~F.isnan("price") & F.col("brand").isNotNull()
                        & F.col("model").isNotNull() & F.col("year").isNotNull() & F.col("mileage").isNotNull())
    p = PROFILES[profile]
    lo_y, hi_y = p["year"]
    hi_y = as_of_year + 1 if hi_y is None else hi_y
    return df.where(
        (F.col("price") > p["price"][0]) & (F.col("price") < p["price"][1]) & ~F.isnan("price")
        & F.col("brand").isNotNull()
        & F.col("year").between(lo_y, hi_y)
        & F.col("mileage").isNotNull() & (F.col("mileage") >= 0) & (F.col("mileage") < p["mileage"]))


def split_flag(key: str = "id", test_size: float = 0.2, seed: int = 42):
    """Hash-based hold-out flag: order- and partition-independent."""
    h = tx.md5_unit(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return h.cast("double") < F.lit(test_size * 4294967296.0)


def split_train_test(df: DataFrame, key: str = "id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return df.withColumn("is_test", split_flag(key, test_size, seed))


def fold_of(key: str = "id", folds: int = 5, seed: int = 42):
    """Cross-validation fold from the hash of ``seed:fold:key``."""
    return (tx.md5_unit(F.concat(F.lit(f"{seed}:fold:"), F.col(key).cast("string"))) % folds).cast("int")


# ------------------------------------------------------------ row-wise features

def _clip(c, lo=None, hi=None):
    """Clip that keeps NULL as NULL."""
    if lo is not None:
        c = F.when(c < lo, F.lit(lo)).otherwise(c)
    if hi is not None:
        c = F.when(c > hi, F.lit(hi)).otherwise(c)
    return c


def age_mileage_features(df: DataFrame, as_of_year: int = 2026) -> DataFrame:
    age = _clip(F.lit(as_of_year) - F.col("year"), 0, 50).cast("double")
    mileage = _clip(F.col("mileage").cast("double"), 0.0, 800000.0)
    return (df.withColumn("age", age)
            .withColumn("mileage", mileage)
            .withColumns({
                "age_squared": F.pow("age", 2),
                "age_cubed": F.pow("age", 3),
                "mileage_log": F.log1p("mileage"),
                "mileage_per_year": _clip(F.col("mileage") / (F.col("age") + 1), 0.0, 100000.0),
                "high_mileage": (F.col("mileage") > 150000).cast("int"),
                "low_mileage": (F.col("mileage") < 50000).cast("int"),
            }))


def fill_categories(df: DataFrame, defaults: dict = vocab.CATEGORY_DEFAULTS) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def category_flags(df: DataFrame, premium=vocab.PREMIUM_BRANDS, economy=vocab.ECONOMY_BRANDS,
                   colors=vocab.POPULAR_COLORS) -> DataFrame:
    """Brand-class, fuel, gearbox, body, drive and colour flags (after filling categories)."""
    df = fill_categories(df)
    fuel, body, drive = F.col("fuel_type"), F.col("body_type"), F.lower(F.col("drive_type"))

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("int")
    return df.withColumns({
        "is_premium": flag(F.col("brand").isin(*premium)),
        "is_economy": flag(F.col("brand").isin(*economy)),
        "is_electric": flag(fuel == "Electricity"),
        "is_diesel": flag(fuel == "Diesel"),
        "is_hybrid": flag(fuel.contains("Hybrid")),
        "is_plugin": flag(fuel.contains("Plug-in")),
        "is_automatic": flag(F.col("transmission") == "Automatic"),
        "is_suv": flag(body == "SUV"),
        "is_wagon": flag(body.isin("Station Wagon", "Van")),
        "is_hatchback": flag(body == "Hatchback"),
        "is_awd": flag(drive.contains("all-wheel") | drive.contains("awd") | drive.contains("4wd")),
        "is_popular_color": flag(F.col("color").isin(*colors)),
    })


def power_features(df: DataFrame, hp_median: float | None) -> DataFrame:
    """Median-filled, clipped horsepower, its log, power per year, power flags.

    Needs ``age`` (see :func:`age_mileage_features`).
    """
    hp = F.col("horsepower").cast("double")
    if hp_median is not None:
        hp = F.coalesce(hp, F.lit(float(hp_median)))
    hp = _clip(hp, 30.0, 1500.0)
    return (df.withColumn("horsepower", hp)
            .withColumns({
                "horsepower_log": F.log1p("horsepower"),
                "horsepower_per_year": F.col("horsepower") / (F.col("age") + 1),
                "low_power": F.coalesce((F.col("horsepower") < 100).cast("int"), F.lit(0)),
                "high_power": F.coalesce((F.col("horsepower") > 200).cast("int"), F.lit(0)),
                "very_high_power": F.coalesce((F.col("horsepower") > 300).cast("int"), F.lit(0)),
            }))


def interaction_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "age_mileage_interaction": F.col("age") * F.col("mileage_log"),
        "premium_age": F.col("is_premium") * F.col("age"),
        "premium_mileage": F.col("is_premium") * F.col("mileage_log"),
        "hp_age_ratio": F.col("horsepower") / (F.col("age") + 1),
    })


def depreciation(df: DataFrame) -> DataFrame:
    """``has_new_price`` and ``price/new_price`` (0.5 without a positive new price) in [0.01, 1.5]."""
    ratio = F.when(F.col("new_price") > 0, F.col("price") / F.col("new_price")).otherwise(F.lit(0.5))
    return df.withColumns({
        "has_new_price": F.col("new_price").isNotNull().cast("int"),
        "depreciation_ratio": F.least(F.greatest(ratio, F.lit(0.01)), F.lit(1.5)),
    })


def equipment_ev_features(df: DataFrame, sep: str = ";") -> DataFrame:
    items = F.split(F.coalesce(F.col("equipment"), F.lit("")), _regex_escape(sep))
    count = F.size(F.filter(items, lambda x: tx.utrim(x) != ""))
    return df.withColumns({
        "battery_capacity": F.coalesce(F.col("battery_capacity"), F.lit(0.0)).cast("double"),
        "range_km": F.coalesce(F.col("range_km"), F.lit(0)).cast("int"),
    }).withColumns({
        "has_ev_data": ((F.col("battery_capacity") > 0) | (F.col("range_km") > 0)).cast("int"),
        "equipment_count": count.cast("int"),
    })


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


IMPUTE_COLUMNS = ("torque_nm", "engine_size", "acceleration", "top_speed", "weight",
                  "fuel_consumption", "co2_emission", "periodic_tax")


def coerce_numeric(df: DataFrame, columns: Sequence[str] = IMPUTE_COLUMNS) -> DataFrame:
    """Numbers stay (NaN becomes NULL); text counts only as a whole plain decimal."""
    out = {}
    for c in columns:
        dt = df.schema[c].dataType.simpleString()
        v = F.col(c).cast("double") if dt in ("int", "bigint", "double", "float", "smallint") \
            else tx.plain_number(c)
        out[c] = F.when(F.isnan(v), F.lit(None)).otherwise(v)
    return df.withColumns(out)


def impute_features(df: DataFrame, medians: dict, columns: Sequence[str] = IMPUTE_COLUMNS) -> DataFrame:
    """Fill coerced columns with medians (0 when a column had no values), doors/seats defaults."""
    def finite(c):
        return F.when(F.abs(c) == float("inf"), F.lit(0.0)).otherwise(c)
    out = {c: finite(F.coalesce(F.col(c), F.lit(float(medians.get(c) if medians.get(c) is not None else 0.0))))
           for c in columns}
    out["doors"] = F.least(F.greatest(F.coalesce(F.col("doors").cast("double"), F.lit(4.0)), F.lit(2.0)), F.lit(5.0))
    out["seats"] = F.least(F.greatest(F.coalesce(F.col("seats").cast("double"), F.lit(5.0)), F.lit(2.0)), F.lit(9.0))
    return df.withColumns(out)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict:
    """Exact medians of ``columns`` (NULL and NaN ignored), computed in one job."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    rows = exact_quantiles(long, ["column_name"], [0.5], few_groups=True).collect()
    found = {r["column_name"]: r["q0"] for r in rows}
    return {c: found.get(c) for c in columns}


# ---------------------------------------------------------------- fitted state

NUMERIC_FEATURES = (
    "year", "mileage", "horsepower", "doors", "seats", "age", "age_squared", "age_cubed",
    "mileage_log", "mileage_per_year", "horsepower_log", "horsepower_per_year", "hp_age_ratio",
    "age_mileage_interaction", "premium_age", "premium_mileage", "new_price",
    "torque_nm", "engine_size", "acceleration", "top_speed", "weight", "fuel_consumption",
    "co2_emission", "battery_capacity", "range_km", "periodic_tax",
)
BINARY_FEATURES = (
    "is_premium", "is_economy", "is_electric", "is_diesel", "is_hybrid", "is_plugin", "is_automatic",
    "is_suv", "is_wagon", "is_hatchback", "is_awd", "is_popular_color", "high_mileage", "low_mileage",
    "low_power", "high_power", "very_high_power", "has_new_price", "has_ev_data",
)
TARGET_ENCODED = ("brand", "model")
ONE_HOT = ("fuel_type", "transmission", "body_type", "drive_type")


@dataclass
class FeatureState:
    """Everything fitted on training rows that feature preparation needs."""
    as_of_year: int = 2026
    hp_median: float | None = None
    impute_medians: dict = field(default_factory=dict)
    global_mean: float = 0.0
    smoothing: float = 20.0
    encodings: str = ""                                    # stored table (column_name, value, n, encoding)
    levels: dict = field(default_factory=dict)             # column -> kept one-hot levels
    fill_medians: dict = field(default_factory=dict)       # feature -> median for left-over NULLs
    center: dict = field(default_factory=dict)
    scale: dict = field(default_factory=dict)
    feature_names: list = field(default_factory=list)
    include_depreciation: bool = False


def engineer(df: DataFrame, as_of_year: int, hp_median, impute_medians: dict) -> DataFrame:
    """All row-wise features of the default profile."""
    df = age_mileage_features(df, as_of_year)
    df = category_flags(df)
    df = power_features(df, hp_median)
    df = interaction_features(df)
    df = depreciation(df)
    df = df.withColumn("new_price", F.coalesce(F.col("new_price"), F.lit(0.0)))
    df = equipment_ev_features(df)
    df = coerce_numeric(df)
    return impute_features(df, impute_medians)


def target_encoding_table(train: DataFrame, column: str, smoothing: float = 20.0,
                          global_mean: float | None = None) -> DataFrame:
    """(value, n, encoding) per value of ``column``; NULL is its own value."""
    stats = train.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"),
                                                           F.avg("price").alias("__m"))
    w = F.col("n") / (F.col("n") + smoothing)
    return stats.select("value", "n", (w * F.col("__m") + (1 - w) * F.lit(global_mean)).alias("encoding"))


def category_levels(train: DataFrame, columns: Sequence[str]) -> dict:
    """Sorted distinct values per column of the training rows (a small vocabulary)."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").where(F.col("value").isNotNull()).distinct()
    out = {c: [] for c in columns}
    for r in long.collect():
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}


def _lookup_join(df: DataFrame, table: DataFrame, column: str, out: str, default: float) -> DataFrame:
    """Null-safe left join of a fitted (value, encoding) table; Spark broadcasts it if it is small."""
    found = table.select(F.col("value").alias("__v"), F.col("encoding").alias(out))
    joined = df.join(found, df[column].cast("string").eqNullSafe(found["__v"]), "left").drop("__v")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))


def level_columns(levels: dict) -> dict:
    """Column name of each (column, level): ``column_level``, made safe and unique for Spark.

    Dots and backticks become underscores; a name that differs from an earlier
    one only in case gets a number.
    """
    names, taken = {}, set()
    for column in ONE_HOT:
        for level in levels[column]:
            name = base = f"{column}_{level}".replace(".", "_").replace("`", "_")
            number = 1
            while name.lower() in taken:
                number += 1
                name = f"{base}_{number}"
            taken.add(name.lower())
            names[column, level] = name
    return names


def fit_features(train: DataFrame, as_of_year: int = 2026, smoothing: float = 20.0,
                 include_depreciation: bool = False) -> FeatureState:
    """Fit the default-profile preparation on training rows.

    The training frames are persisted for the few small aggregates that the
    fit needs and released at the end.
    """
    base = coerce_numeric(train).persist()
    try:
        medians = column_medians(base, ["horsepower", *IMPUTE_COLUMNS])
        hp_median = medians.pop("horsepower")
        feats = engineer(train, as_of_year, hp_median, medians).persist()
        g = feats.agg(F.avg("price")).first()[0]
        encodings = scratch_path(train.sparkSession, "encodings")
        parts = [target_encoding_table(feats, c, smoothing, g).select(F.lit(c).alias("column_name"), "*")
                 for c in TARGET_ENCODED]
        reduce(DataFrame.unionByName, parts).write.parquet(encodings)
        levels = {c: v[1:] for c, v in category_levels(feats, ONE_HOT).items()}
        state = FeatureState(as_of_year=as_of_year, hp_median=hp_median, impute_medians=medians,
                             global_mean=g, smoothing=smoothing, encodings=encodings, levels=levels,
                             include_depreciation=include_depreciation)
        numeric = list(NUMERIC_FEATURES)
        if include_depreciation:
            numeric.insert(numeric.index("new_price"), "depreciation_ratio")
        names = numeric + list(BINARY_FEATURES) + [f"{c}_encoded" for c in TARGET_ENCODED] + \
            list(level_columns(levels).values())
        state.feature_names = names
        raw = _raw_matrix(feats, state).select(*names).persist()
        state.fill_medians = column_medians(raw, names)
        quart = _quartiles(_fill(raw, state), names)
        for c in names:
            q1, med, q3 = quart.get(c, (0.0, 0.0, 0.0))
            iqr = (q3 - q1) if q1 is not None else 0.0
            state.center[c] = med if med is not None else 0.0
            state.scale[c] = iqr if iqr else 1.0
        raw.unpersist()
        feats.unpersist()
        return state
    finally:
        base.unpersist()


def _quartiles(df: DataFrame, columns: Sequence[str]) -> dict:
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    rows = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75], few_groups=True).collect()
    return {r["column_name"]: (r["q0"], r["q1"], r["q2"]) for r in rows}


def _raw_matrix(feats: DataFrame, state: FeatureState) -> DataFrame:
    df = feats
    encodings = feats.sparkSession.read.parquet(state.encodings)
    for c in TARGET_ENCODED:
        df = _lookup_join(df, encodings.where(F.col("column_name") == c), c, f"{c}_encoded", state.global_mean)
    onehot = {name: (F.col(c) == F.lit(lvl)).cast("int") for (c, lvl), name in level_columns(state.levels).items()}
    if onehot:
        df = df.withColumns(onehot)
    return df.withColumns({n: F.col(n).cast("double") for n in state.feature_names})


def _fill(df: DataFrame, state: FeatureState) -> DataFrame:
    def fix(n):
        v = F.coalesce(F.col(n), F.lit(float(state.fill_medians.get(n) or 0.0)))
        return F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)
    return df.withColumns({n: fix(n) for n in state.feature_names})


def transform_features(df: DataFrame, state: FeatureState, scaled: bool = True,
                       vector_col: str | None = "features") -> DataFrame:
    """Apply fitted preparation: named feature columns (robust-scaled) and a vector."""
    feats = engineer(df, state.as_of_year, state.hp_median, state.impute_medians)
    out = _fill(_raw_matrix(feats, state), state)
    if scaled:
        out = out.withColumns({n: (F.col(n) - F.lit(float(state.center[n]))) / F.lit(float(state.scale[n]))
                               for n in state.feature_names})
    if vector_col:
        from pyspark.ml.feature import VectorAssembler
        out = VectorAssembler(inputCols=list(state.feature_names), outputCol=vector_col,
                              handleInvalid="keep").transform(out)
    return out


# ------------------------------------------------------------- fitted tables

def target_encode(train: DataFrame, columns: Sequence[str] = TARGET_ENCODED, smoothing: float = 20.0) -> DataFrame:
    """Long table (column_name, value, n, encoding, global_mean) fitted on ``train``."""
    g = train.agg(F.avg("price").alias("g"))
    parts = []
    for c in columns:
        stats = train.groupBy(F.col(c).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("price").alias("__m"))
        parts.append(stats.withColumn("column_name", F.lit(c)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    w = F.col("n") / (F.col("n") + smoothing)
    # The global mean is a one-row aggregate: joined by broadcast on a constant key.
    long = long.withColumn("__k", F.lit(1)).join(F.broadcast(g.withColumn("__k", F.lit(1))), "__k")
    return long.select("column_name", "value", "n",
                       (w * F.col("__m") + (1 - w) * F.col("g")).alias("encoding"),
                       F.col("g").alias("global_mean"))


def label_encode(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, code): 0-based position in binary string order."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").where(F.col("value").isNotNull()).distinct()
    # One window partition per column holds that column's distinct values only.
    code = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))) - 1
    return long.withColumn("code", code.cast("int"))


def one_hot_long(df: DataFrame, levels: dict, key: str = "id") -> DataFrame:
    """(key, feature, value) for every row and kept level; fan-out = number of levels."""
    entries = [F.struct(F.lit(f"{c}_{lvl}").alias("feature"),
                        F.coalesce((F.col(c) == F.lit(lvl)), F.lit(False)).cast("int").alias("value"))
               for c in levels for lvl in levels[c]]
    if not entries:
        return df.sparkSession.createDataFrame([], f"{key} string, feature string, value int")
    return df.select(key, F.explode(F.array(*entries)).alias("e")).select(key, "e.feature", "e.value")


def robust_scale_table(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = train.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = exact_quantiles(long, ["column_name"], [0.5, 0.25, 0.75], few_groups=True)
    iqr = F.col("q2") - F.col("q1")
    return q.select("column_name", F.col("q0").alias("center"), F.col("q1").alias("q1"), F.col("q2").alias("q3"),
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def standard_scale_table(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = train.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return agg.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))
