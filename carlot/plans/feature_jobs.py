"""Named feature jobs over the listing table, with their reference SQL.

The jobs read only the listing columns that feature preparation uses, and
each works on the modelling rows of the default profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators import features as fe
from carlot.plans import _sql as q
from carlot.sources.tables import read_table

AS_OF_YEAR = 2026
FEATURE_INPUT = (
    "id", "external_id", "price", "new_price", "brand", "model", "model_year", "year", "mileage",
    "fuel_type", "transmission", "body_type", "drive_type", "color", "horsepower", "torque_nm",
    "engine_size", "acceleration", "top_speed", "weight", "fuel_consumption", "co2_emission",
    "periodic_tax", "doors", "seats", "battery_capacity", "range_km", "equipment",
)


def modelling_rows(spark: SparkSession, root: str) -> DataFrame:
    cars = read_table(spark, root, "cars", list(FEATURE_INPUT))
    return fe.modelling_rows(cars, "v3", AS_OF_YEAR)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows fit for price modelling."""
    return modelling_rows(spark, root).select("id", "price", "brand", "model", "year", "mileage")


def age_mileage_features(spark: SparkSession, root: str) -> DataFrame:
    """Clipped age with powers, log mileage, mileage per year and mileage flags."""
    df = fe.age_mileage_features(modelling_rows(spark, root), AS_OF_YEAR)
    return df.select("id", "age", "age_squared", "age_cubed", "mileage_log", "mileage_per_year",
                     "high_mileage", "low_mileage")


def category_flags(spark: SparkSession, root: str) -> DataFrame:
    """Brand-class, fuel, gearbox, body, drive and colour flags."""
    df = fe.category_flags(modelling_rows(spark, root))
    return df.select("id", "is_premium", "is_economy", "is_electric", "is_diesel", "is_hybrid", "is_plugin",
                     "is_automatic", "is_suv", "is_wagon", "is_hatchback", "is_awd", "is_popular_color")


def _with_power(rows: DataFrame) -> DataFrame:
    m = fe.column_medians(rows, ["horsepower"])["horsepower"]
    return fe.power_features(fe.age_mileage_features(rows, AS_OF_YEAR), m)


def power_features(spark: SparkSession, root: str) -> DataFrame:
    """Median-filled, clipped horsepower and the features derived from it."""
    return _with_power(modelling_rows(spark, root)).select(
        "id", "horsepower", "horsepower_log", "horsepower_per_year", "low_power", "high_power", "very_high_power")


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Interactions of age, log mileage, premium brand and power."""
    df = fe.interaction_features(fe.category_flags(_with_power(modelling_rows(spark, root))))
    return df.select("id", "age_mileage_interaction", "premium_age", "premium_mileage", "hp_age_ratio")


def depreciation(spark: SparkSession, root: str) -> DataFrame:
    """New-price flag and clipped price/new-price ratio, a report value."""
    return fe.depreciation(modelling_rows(spark, root)).select("id", "has_new_price", "depreciation_ratio")


def equipment_ev_features(spark: SparkSession, root: str) -> DataFrame:
    """EV fields with zeros, EV-data flag and equipment count."""
    return fe.equipment_ev_features(modelling_rows(spark, root)).select(
        "id", "battery_capacity", "range_km", "has_ev_data", "equipment_count")


def _imputed(rows: DataFrame) -> DataFrame:
    coerced = fe.coerce_numeric(rows)
    medians = fe.column_medians(coerced, fe.IMPUTE_COLUMNS)
    return fe.impute_features(coerced, medians)


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    """Coerced and imputed specification columns."""
    return _imputed(modelling_rows(spark, root)).select("id", *fe.IMPUTE_COLUMNS, "doors", "seats")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Seeded hash hold-out flag per modelling row."""
    return fe.split_train_test(modelling_rows(spark, root)).select("id", "is_test")


def _train(spark: SparkSession, root: str) -> DataFrame:
    return fe.split_train_test(modelling_rows(spark, root)).where(~F.col("is_test"))


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed mean-price encodings of brand and model fitted on training rows."""
    return fe.target_encode(_train(spark, root), fe.TARGET_ENCODED, 20.0)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of training-row category levels (first level dropped), long form."""
    rows = fe.fill_categories(fe.split_train_test(modelling_rows(spark, root)))
    levels = fe.category_levels(rows.where(~F.col("is_test")), fe.ONE_HOT)
    return fe.one_hot_long(rows, {c: v[1:] for c, v in levels.items()})


LABEL_COLUMNS = ("brand", "model", "fuel_type", "transmission", "body_type", "drive_type", "color")


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based sorted codes of categorical values of training rows."""
    return fe.label_encode(_train(spark, root), LABEL_COLUMNS)


ROBUST_COLUMNS = ("age", "mileage_log", "mileage_per_year", "horsepower", "horsepower_log", *fe.IMPUTE_COLUMNS,
                  "doors", "seats")


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Median/IQR scaling constants of numeric features over training rows."""
    rows = fe.split_train_test(_imputed(modelling_rows(spark, root)))
    feats = _with_power(rows)
    return fe.robust_scale_table(feats.where(~F.col("is_test")), ROBUST_COLUMNS)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Mean/population-std scaling of price, year, mileage and horsepower over training rows."""
    feats = fe.split_train_test(_with_power(modelling_rows(spark, root)))
    train = feats.where(~F.col("is_test"))
    return fe.standard_scale_table(train, ["price", "year", "mileage", "horsepower"])


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Prepared, robust-scaled feature columns of every modelling row, fitted on training rows."""
    rows = fe.split_train_test(modelling_rows(spark, root))
    state = fe.fit_features(rows.where(~F.col("is_test")), AS_OF_YEAR)
    out = fe.transform_features(rows, state, scaled=True, vector_col=None)
    return out.select("id", "is_test", "price", *state.feature_names)


# Reference SQL (DuckDB) ----------------------------------------------------

TRAINING_SET_SQL = """SELECT id, price, brand, model, CAST(coalesce(model_year, year) AS INTEGER) AS year, mileage
FROM cars
WHERE price > 10000 AND price < 5000000 AND NOT isnan(price) AND brand IS NOT NULL
  AND coalesce(model_year, year) BETWEEN 1990 AND 2026
  AND mileage IS NOT NULL AND mileage >= 0 AND mileage < 800000"""

_TS = f"WITH ts AS ({TRAINING_SET_SQL.replace('SELECT id, price, brand, model,', 'SELECT *,', 1).replace('AS year, mileage', 'AS yr')})"

AGE_MILEAGE_FEATURES_SQL = f"""{_TS},
a AS (SELECT id, CAST(least(greatest(2026 - yr, 0), 50) AS DOUBLE) AS age,
             CAST(least(greatest(mileage, 0), 800000) AS DOUBLE) AS m FROM ts)
SELECT id, age, age * age AS age_squared, age * age * age AS age_cubed, ln(1 + m) AS mileage_log,
  least(greatest(m / (age + 1), 0), 100000) AS mileage_per_year,
  CAST(m > 150000 AS INTEGER) AS high_mileage, CAST(m < 50000 AS INTEGER) AS low_mileage
FROM a"""

_PREMIUM = ", ".join(f"'{b}'" for b in fe.vocab.PREMIUM_BRANDS)
_ECONOMY = ", ".join(f"'{b}'" for b in fe.vocab.ECONOMY_BRANDS)
_COLORS = ", ".join(f"'{b}'" for b in fe.vocab.POPULAR_COLORS)

CATEGORY_FLAGS_SQL = f"""{_TS},
c AS (SELECT id, brand, coalesce(fuel_type, 'Petrol') AS f, coalesce(transmission, 'Manual') AS t,
        coalesce(body_type, 'Sedan') AS b, lower(coalesce(drive_type, 'Front-Wheel Drive')) AS d,
        coalesce(color, 'Unknown') AS col FROM ts)
SELECT id,
  CAST(coalesce(brand IN ({_PREMIUM}), false) AS INTEGER) AS is_premium,
  CAST(coalesce(brand IN ({_ECONOMY}), false) AS INTEGER) AS is_economy,
  CAST(f = 'Electricity' AS INTEGER) AS is_electric, CAST(f = 'Diesel' AS INTEGER) AS is_diesel,
  CAST(contains(f, 'Hybrid') AS INTEGER) AS is_hybrid, CAST(contains(f, 'Plug-in') AS INTEGER) AS is_plugin,
  CAST(t = 'Automatic' AS INTEGER) AS is_automatic, CAST(b = 'SUV' AS INTEGER) AS is_suv,
  CAST(b IN ('Station Wagon', 'Van') AS INTEGER) AS is_wagon, CAST(b = 'Hatchback' AS INTEGER) AS is_hatchback,
  CAST(contains(d, 'all-wheel') OR contains(d, 'awd') OR contains(d, '4wd') AS INTEGER) AS is_awd,
  CAST(col IN ({_COLORS}) AS INTEGER) AS is_popular_color
FROM c"""

POWER_FEATURES_SQL = f"""{_TS},
m AS (SELECT quantile_cont(CAST(horsepower AS DOUBLE), 0.5) AS med FROM ts),
p AS (SELECT id, CAST(least(greatest(2026 - yr, 0), 50) AS DOUBLE) AS age,
        least(greatest(coalesce(CAST(horsepower AS DOUBLE), (SELECT med FROM m)), 30), 1500) AS hp FROM ts)
SELECT id, hp AS horsepower, ln(1 + hp) AS horsepower_log, hp / (age + 1) AS horsepower_per_year,
  coalesce(CAST(hp < 100 AS INTEGER), 0) AS low_power, coalesce(CAST(hp > 200 AS INTEGER), 0) AS high_power,
  coalesce(CAST(hp > 300 AS INTEGER), 0) AS very_high_power
FROM p"""

INTERACTION_FEATURES_SQL = f"""{_TS},
m AS (SELECT quantile_cont(CAST(horsepower AS DOUBLE), 0.5) AS med FROM ts),
p AS (SELECT id, CAST(least(greatest(2026 - yr, 0), 50) AS DOUBLE) AS age,
        ln(1 + CAST(least(greatest(mileage, 0), 800000) AS DOUBLE)) AS ml,
        CAST(coalesce(brand IN ({_PREMIUM}), false) AS INTEGER) AS prem,
        least(greatest(coalesce(CAST(horsepower AS DOUBLE), (SELECT med FROM m)), 30), 1500) AS hp FROM ts)
SELECT id, age * ml AS age_mileage_interaction, prem * age AS premium_age, prem * ml AS premium_mileage,
  hp / (age + 1) AS hp_age_ratio
FROM p"""

DEPRECIATION_SQL = f"""{_TS}
SELECT id, CAST(new_price IS NOT NULL AS INTEGER) AS has_new_price,
  least(greatest(CASE WHEN new_price > 0 THEN price / new_price ELSE 0.5 END, 0.01), 1.5) AS depreciation_ratio
FROM ts"""

EQUIPMENT_EV_FEATURES_SQL = rf"""{_TS}
SELECT id, coalesce(battery_capacity, 0.0) AS battery_capacity, CAST(coalesce(range_km, 0) AS INTEGER) AS range_km,
  CAST(coalesce(battery_capacity, 0) > 0 OR coalesce(range_km, 0) > 0 AS INTEGER) AS has_ev_data,
  CAST(len(list_filter(string_split(coalesce(equipment, ''), ';'), lambda x: {q.trim('x')} <> '')) AS INTEGER)
    AS equipment_count
FROM ts"""

SPLIT_TRAIN_TEST_SQL = f"""{_TS}
SELECT id, {q.md5_unit("'42:' || id")} < 858993459.2 AS is_test FROM ts"""


def _coerce_sql(c: str, numeric: bool) -> str:
    if numeric:
        return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"
    return q.to_decimal(q.trim(c))


_NUMERIC_COLS = {"torque_nm", "engine_size", "acceleration", "top_speed", "weight"}
_CO = ",\n  ".join(f"{_coerce_sql(c, c in _NUMERIC_COLS)} AS {c}" for c in fe.IMPUTE_COLUMNS)
_MED = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in fe.IMPUTE_COLUMNS)
_FILL = ",\n  ".join(
    f"CASE WHEN abs(coalesce({c}, coalesce((SELECT m_{c} FROM med), 0))) = 'infinity'::DOUBLE THEN 0.0 "
    f"ELSE coalesce({c}, coalesce((SELECT m_{c} FROM med), 0)) END AS {c}" for c in fe.IMPUTE_COLUMNS)

IMPUTE_FEATURES_SQL = f"""{_TS},
co AS (SELECT id, doors, seats,
  {_CO}
  FROM ts),
med AS (SELECT {_MED} FROM co)
SELECT id,
  {_FILL},
  least(greatest(coalesce(CAST(doors AS DOUBLE), 4), 2), 5) AS doors,
  least(greatest(coalesce(CAST(seats AS DOUBLE), 5), 2), 9) AS seats
FROM co"""

_TRAIN = f"""{_TS},
tr AS (SELECT * FROM ts WHERE NOT ({q.md5_unit("'42:' || id")} < 858993459.2))"""

TARGET_ENCODE_SQL = f"""{_TRAIN},
g AS (SELECT avg(price) AS g FROM tr),
s AS (SELECT 'brand' AS column_name, brand AS value, count(*) AS n, avg(price) AS m FROM tr GROUP BY brand
      UNION ALL SELECT 'model', model, count(*), avg(price) FROM tr GROUP BY model)
SELECT column_name, value, n, (n / (n + 20.0)) * m + (1 - n / (n + 20.0)) * (SELECT g FROM g) AS encoding,
  (SELECT g FROM g) AS global_mean
FROM s"""

LABEL_ENCODE_SQL = f"""{_TRAIN},
v AS (""" + " UNION ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM tr WHERE {c} IS NOT NULL" for c in LABEL_COLUMNS) + """)
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY encode(value)) - 1 AS INTEGER) AS code
FROM v"""

ONE_HOT_ENCODE_SQL = f"""{_TS},
r AS (SELECT id, {q.md5_unit("'42:' || id")} < 858993459.2 AS is_test,
        coalesce(fuel_type, 'Petrol') AS fuel_type, coalesce(transmission, 'Manual') AS transmission,
        coalesce(body_type, 'Sedan') AS body_type, coalesce(drive_type, 'Front-Wheel Drive') AS drive_type
      FROM ts),
l AS (SELECT column_name, value FROM (
        SELECT column_name, value,
               row_number() OVER (PARTITION BY column_name ORDER BY encode(value)) AS pos
        FROM (SELECT DISTINCT 'fuel_type' AS column_name, fuel_type AS value FROM r WHERE NOT is_test
              UNION SELECT 'transmission', transmission FROM r WHERE NOT is_test
              UNION SELECT 'body_type', body_type FROM r WHERE NOT is_test
              UNION SELECT 'drive_type', drive_type FROM r WHERE NOT is_test)) WHERE pos > 1),
long AS (SELECT id, 'fuel_type' AS column_name, fuel_type AS v FROM r
         UNION ALL SELECT id, 'transmission', transmission FROM r
         UNION ALL SELECT id, 'body_type', body_type FROM r
         UNION ALL SELECT id, 'drive_type', drive_type FROM r)
SELECT long.id, l.column_name || '_' || l.value AS feature, CAST(long.v = l.value AS INTEGER) AS value
FROM long JOIN l ON long.column_name = l.column_name"""

STANDARD_SCALE_SQL = f"""{_TRAIN},
m AS (SELECT quantile_cont(CAST(horsepower AS DOUBLE), 0.5) AS med FROM ts),
f AS (SELECT price, CAST(yr AS DOUBLE) AS year, CAST(mileage AS DOUBLE) AS mileage,
        least(greatest(coalesce(CAST(horsepower AS DOUBLE), (SELECT med FROM m)), 30), 1500) AS horsepower FROM tr)
SELECT column_name, avg(value) AS mean, stddev_pop(value) AS std,
  CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM (UNPIVOT f ON price, year, mileage, horsepower INTO NAME column_name VALUE value)
GROUP BY column_name"""
