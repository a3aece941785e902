"""Named cleaning jobs over a table folder, with their reference SQL.

Each job reads only the raw columns it needs, so the Parquet scan prunes the
wide raw table to a few columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators import cleaning as cl
from carlot.plans import _sql as q
from carlot.sources.store import TableStore
from carlot.sources.tables import read_table


def _raw(spark: SparkSession, root: str, columns) -> DataFrame:
    return read_table(spark, root, "raw_listings", list(columns))


def normalize_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Yes/no texts of the brake and stability attributes as booleans."""
    return cl.normalize_booleans(_raw(spark, root, ["model_abs_brakes", "model_esp"]))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed free text with empty and 'nan' placeholders as NULL."""
    cols = ["brand", "model", "variant", "seller_name", "seller_city", "seller_zipcode", "details_color"]
    return cl.normalize_text(_raw(spark, root, cols), cols)


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date texts as UTC instants and years."""
    cols = ["listing_date", "last_updated", "registration_date", "details_first_registration"]
    return cl.normalize_dates(_raw(spark, root, cols), cols)


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    """Danish price texts as numbers."""
    return cl.normalize_prices(_raw(spark, root, ["price"]))


def normalize_integers(spark: SparkSession, root: str) -> DataFrame:
    """Measure texts with units as whole numbers."""
    return cl.normalize_integers(_raw(spark, root, list(cl.INTEGER_MEASURES)))


def normalize_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Battery capacity and acceleration texts as decimals."""
    cols = ["details_battery_capacity_kwh", "details_acceleration_0_100", "attr_acceleration_0_100"]
    return cl.normalize_decimals(_raw(spark, root, cols), cols)


def standardize_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Fuel texts mapped to seven classes."""
    return cl.standardize_fuel(_raw(spark, root, ["details_fuel_type"]))


def standardize_transmission(spark: SparkSession, root: str) -> DataFrame:
    """Gearbox texts mapped to Automatic or Manual, per fuel text."""
    return cl.standardize_transmission(_raw(spark, root, ["details_transmission_type", "details_fuel_type"]))


def standardize_body(spark: SparkSession, root: str) -> DataFrame:
    """Body-type texts mapped to standard classes."""
    return cl.standardize_body(_raw(spark, root, ["model_body_type"]))


def standardize_drive(spark: SparkSession, root: str) -> DataFrame:
    """Drive-type texts mapped to standard classes."""
    return cl.standardize_drive(_raw(spark, root, ["model_drive_type"]))


def extract_specs(spark: SparkSession, root: str) -> DataFrame:
    """Horsepower, torque, engine size and CO2 text from the power, variant and emission texts."""
    return cl.extract_specs(_raw(spark, root, ["details_power_hp_nm", "variant", "details_co2_emission"]))


def repair_ranges(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Repair doors, seats, battery capacity and acceleration of ``cars``; return them for every row."""
    store = store or TableStore(spark, source=root)
    return store.replace("cars", cl.repair_ranges(store.read("cars"))).select(
        "id", "doors", "seats", "battery_capacity", "acceleration")


def filter_valid_listings(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write valid raw rows to ``valid_listings`` and the others to ``rejected_listings``.

    Returns every raw row with the reason it is rejected for, NULL when valid.
    """
    store = store or TableStore(spark, source=root)
    marked = cl.with_validity(read_table(spark, root, "raw_listings"))
    valid = store.replace("valid_listings", marked.where("reason IS NULL").withColumnRenamed("reason", "_reason"))
    rejected = store.replace("rejected_listings", marked.where("reason IS NOT NULL"))
    columns = ["external_id", "crawl_id", "scraped_at"]
    return valid.select(*columns, F.col("_reason").alias("reason")).unionByName(rejected.select(*columns, "reason"))


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw rows in the typed 62-column listing schema."""
    valid, _ = cl.filter_valid(read_table(spark, root, "raw_listings"))
    return cl.clean_listings(valid)


# Reference SQL (DuckDB) ----------------------------------------------------

def _profile_sql(columns, value_expr) -> str:
    parts = [f"SELECT '{c}' AS column_name, {c} AS raw_value FROM raw_listings WHERE {c} IS NOT NULL"
             for c in columns]
    union = " UNION ".join(parts)
    return f"SELECT column_name, raw_value, {value_expr('raw_value')} AS value FROM ({union}) v"


NORMALIZE_BOOLEANS_SQL = _profile_sql(["model_abs_brakes", "model_esp"], q.parse_bool)
NORMALIZE_TEXT_SQL = _profile_sql(
    ["brand", "model", "variant", "seller_name", "seller_city", "seller_zipcode", "details_color"], q.clean_text)
NORMALIZE_DECIMALS_SQL = _profile_sql(
    ["details_battery_capacity_kwh", "details_acceleration_0_100", "attr_acceleration_0_100"], q.parse_decimal)
NORMALIZE_PRICES_SQL = f"SELECT price_text, {q.parse_price('price_text')} AS price " \
                       f"FROM (SELECT DISTINCT price AS price_text FROM raw_listings) v"


def _int_case(v: str) -> str:
    arms = []
    for c, (suffix, pre) in cl.INTEGER_MEASURES.items():
        arms.append(f"WHEN column_name = '{c}' THEN {q.parse_int(v, suffix, pre)}")
    return "(CASE " + " ".join(arms) + " END)"


NORMALIZE_INTEGERS_SQL = _profile_sql(list(cl.INTEGER_MEASURES), _int_case)

STANDARDIZE_FUEL_SQL = f"""SELECT fuel_text, {q.fuel_class('fuel_text')} AS fuel_type
FROM (SELECT DISTINCT details_fuel_type AS fuel_text FROM raw_listings WHERE details_fuel_type IS NOT NULL) v"""

_GEAR = f"lower({q.trim('transmission_text')})"
STANDARDIZE_TRANSMISSION_SQL = f"""SELECT transmission_text, fuel_text,
  CASE WHEN transmission_text IS NULL OR {_GEAR} = '' OR {_GEAR} = '-'
         THEN CASE WHEN {q.fuel_class('fuel_text')} = 'Electricity' THEN 'Automatic' END
       WHEN {_GEAR} IN ('automatgear','automatic','automatisk','auto','automat','a') THEN 'Automatic'
       WHEN {_GEAR} IN ('manuel','manual','manuell','manuelt','m') THEN 'Manual'
       ELSE 'Manual' END AS transmission
FROM (SELECT DISTINCT details_transmission_type AS transmission_text, details_fuel_type AS fuel_text
      FROM raw_listings) v"""


def _lookup_sql(text_col: str, out_col: str, source: str, mapping: dict) -> str:
    arms = " ".join(f"WHEN lower({q.trim(text_col)}) = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"""SELECT {text_col}, CASE WHEN {text_col} = '' THEN NULL {arms} ELSE {q.trim(text_col)} END AS {out_col}
FROM (SELECT DISTINCT {source} AS {text_col} FROM raw_listings WHERE {source} IS NOT NULL) v"""


def _vocab():
    from carlot import vocab
    return vocab


STANDARDIZE_BODY_SQL = _lookup_sql("body_text", "body_type", "model_body_type", _vocab().BODY_TYPES)
STANDARDIZE_DRIVE_SQL = _lookup_sql("drive_text", "drive_type", "model_drive_type", _vocab().DRIVE_TYPES)

EXTRACT_SPECS_SQL = r"""SELECT power_text, variant, co2_text,
  TRY_CAST(NULLIF(regexp_extract(power_text, '(?i)([0-9]+)\s*hk', 1), '') AS INTEGER) AS horsepower,
  TRY_CAST(NULLIF(regexp_extract(power_text, '(?i)([0-9]+)\s*nm', 1), '') AS INTEGER) AS torque_nm,
  COALESCE(TRY_CAST(replace(NULLIF(regexp_extract(power_text, '([0-9]+[.,][0-9]+)\s*[lL]', 1), ''), ',', '.') AS DOUBLE),
           TRY_CAST(replace(NULLIF(regexp_extract(variant, '[0-9][.,][0-9]', 0), ''), ',', '.') AS DOUBLE)) AS engine_size,
  CASE WHEN regexp_extract(co2_text, '([0-9]+)', 1) <> '' THEN regexp_extract(co2_text, '([0-9]+)', 1) || ' g/km'
       ELSE co2_text END AS co2_emission
FROM (SELECT DISTINCT details_power_hp_nm AS power_text, variant, details_co2_emission AS co2_text
      FROM raw_listings) v"""

REPAIR_RANGES_SQL = """SELECT id,
  CASE WHEN doors IS NOT NULL AND doors <> 0 AND (doors < 2 OR doors > 5) THEN 4 ELSE doors END AS doors,
  CASE WHEN seats < 2 OR seats > 9 THEN 5 ELSE seats END AS seats,
  CASE WHEN battery_capacity < 0 OR battery_capacity > 200 OR isnan(battery_capacity) THEN NULL
       ELSE battery_capacity END AS battery_capacity,
  CASE WHEN acceleration < 0 OR acceleration > 50 OR isnan(acceleration) THEN NULL
       ELSE acceleration END AS acceleration
FROM cars"""

FILTER_VALID_LISTINGS_SQL = f"""SELECT external_id, crawl_id, scraped_at,
  CASE WHEN {q.clean_text('url')} IS NULL THEN 'missing_url'
       WHEN {q.clean_text('brand')} IS NULL THEN 'missing_brand'
       WHEN {q.clean_text('model')} IS NULL THEN 'missing_model'
       WHEN {q.parse_price('price')} IS NULL OR NOT ({q.parse_price('price')} > 0) THEN 'bad_price' END AS reason
FROM raw_listings"""

_TS = r"""CASE
  WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
    THEN TRY_CAST(t AS TIMESTAMPTZ)
  WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t || 'T00:00:00Z' AS TIMESTAMPTZ)
  WHEN regexp_matches(t, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$')
    THEN TRY_CAST(try_strptime(t, '%d-%m-%Y %H:%M') AS TIMESTAMP) AT TIME ZONE 'UTC'
  END"""

NORMALIZE_DATES_SQL = f"""WITH v AS (
  SELECT DISTINCT column_name, raw_value FROM (
    SELECT 'listing_date' AS column_name, listing_date AS raw_value FROM raw_listings
    UNION ALL SELECT 'last_updated', last_updated FROM raw_listings
    UNION ALL SELECT 'registration_date', registration_date FROM raw_listings
    UNION ALL SELECT 'details_first_registration', details_first_registration FROM raw_listings)
  WHERE raw_value IS NOT NULL),
p AS (SELECT column_name, raw_value, {q.trim('raw_value')} AS t FROM v),
s AS (SELECT column_name, raw_value, t, ({_TS}) AS ts FROM p)
SELECT column_name, raw_value, ts,
  CASE WHEN column_name = 'details_first_registration'
       THEN TRY_CAST(NULLIF(regexp_extract(raw_value, '(^|[^0-9])([0-9]{{4}})([^0-9]|$)', 2), '') AS INTEGER)
       ELSE year(ts AT TIME ZONE 'UTC') END AS year
FROM s"""
