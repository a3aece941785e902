"""Named data-quality reports over a table folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.operators import quality as qa
from carlot.schemas import CARS_COLUMNS, CARS_TYPES
from carlot.sources.tables import read_table


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per listing-table column, most missing first."""
    return qa.missing_report(read_table(spark, root, "cars"), CARS_COLUMNS)


def key_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids and repeated-id rows of the raw batch."""
    return qa.key_report(read_table(spark, root, "raw_listings", ["external_id"]))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each category value, NULL included."""
    cols = ["fuel_type", "transmission", "body_type", "drive_type", "color", "category"]
    return qa.value_counts(read_table(spark, root, "cars", cols), cols)


def top_fuel_types(spark: SparkSession, root: str) -> DataFrame:
    """The five most common fuel types, the loaders' post-load check."""
    return qa.top_values(read_table(spark, root, "cars", ["fuel_type"]), "fuel_type", 5)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Integrity violations per rule."""
    cols = ["brand", "model", "price", "year", "doors", "seats", "battery_capacity", "acceleration", "url"]
    return qa.integrity_report(read_table(spark, root, "cars", cols), 2026)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the listing table."""
    cols = ["external_id", "image_downloaded", "brand", "price", "year"]
    return qa.table_summary(read_table(spark, root, "cars", cols))


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of the numeric listing columns."""
    return qa.describe_columns(read_table(spark, root, "cars", list(qa.DESCRIBE_COLUMNS)))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles of price, mileage and horsepower."""
    return qa.approx_quantiles(read_table(spark, root, "cars", ["price", "mileage", "horsepower"]))


def approx_distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listing ids per crawl."""
    return qa.approx_distinct(read_table(spark, root, "raw_listings", ["crawl_id", "external_id"]))


def brand_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Listings per brand over the whole table."""
    return qa.brand_frequency(read_table(spark, root, "cars", ["brand"]))


# Reference SQL (DuckDB) ----------------------------------------------------

def _missing_arm(c: str) -> str:
    test = f"{c} IS NULL OR isnan({c})" if CARS_TYPES[c] == "double" else f"{c} IS NULL"
    return f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {test}) AS null_count, count(*) AS n FROM cars"


MISSING_REPORT_SQL = ("SELECT column_name, null_count, round_even(null_count * 100.0 / n, 2) AS null_pct FROM ("
                      + " UNION ALL ".join(_missing_arm(c) for c in CARS_COLUMNS)
                      + ") WHERE null_count > 0")

KEY_REPORT_SQL = """SELECT count(*) AS rows, count(DISTINCT external_id) AS distinct_keys,
  count(*) - count(DISTINCT external_id) - max(CASE WHEN external_id IS NULL THEN 1 ELSE 0 END) AS duplicate_rows
FROM raw_listings"""

VALUE_COUNTS_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM cars GROUP BY {c}"
    for c in ["fuel_type", "transmission", "body_type", "drive_type", "color", "category"]) + """)
SELECT column_name, value, n, count(value) OVER (PARTITION BY column_name) AS cardinality FROM c"""

TOP_FUEL_TYPES_SQL = """SELECT CAST(row_number() OVER (ORDER BY n DESC, fuel_type) AS INTEGER) AS rank, fuel_type, n
FROM (SELECT fuel_type, count(*) AS n FROM cars WHERE fuel_type IS NOT NULL GROUP BY fuel_type)
QUALIFY rank <= 5"""

INTEGRITY_REPORT_SQL = """WITH a AS (SELECT
  count(*) FILTER (WHERE brand IS NULL OR brand = '') AS missing_brand,
  count(*) FILTER (WHERE model IS NULL OR model = '') AS missing_model,
  count(*) FILTER (WHERE price IS NULL) AS missing_price,
  count(*) FILTER (WHERE price < 0) AS negative_price,
  count(*) FILTER (WHERE year < 1900 OR year > 2027) AS bad_year,
  count(*) FILTER (WHERE doors < 2 OR doors > 5) AS bad_doors,
  count(*) FILTER (WHERE seats < 2 OR seats > 9) AS bad_seats,
  count(*) FILTER (WHERE battery_capacity < 0 OR battery_capacity > 200 OR isnan(battery_capacity)) AS bad_battery,
  count(*) FILTER (WHERE acceleration < 0 OR acceleration > 50 OR isnan(acceleration)) AS bad_acceleration,
  count(*) - count(DISTINCT url) - max(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS duplicate_url
  FROM cars)
UNPIVOT a ON COLUMNS(*) INTO NAME rule VALUE violations"""

TABLE_SUMMARY_SQL = """SELECT count(*) AS rows,
  count(*) FILTER (WHERE external_id IS NOT NULL AND external_id <> '') AS rows_with_id,
  count(*) FILTER (WHERE image_downloaded) AS rows_with_image,
  max(CASE WHEN regexp_matches(external_id, '^[0-9]+$') THEN TRY_CAST(external_id AS BIGINT) END) AS max_numeric_id,
  count(DISTINCT brand) AS brands, min(price) AS min_price, max(price) AS max_price,
  min(year) AS min_year, max(year) AS max_year
FROM cars"""

DESCRIBE_FEATURES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM cars WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in qa.DESCRIBE_COLUMNS) + ")"

BRAND_FREQUENCY_SQL = "SELECT brand, count(*) AS n FROM cars WHERE brand IS NOT NULL GROUP BY brand"
