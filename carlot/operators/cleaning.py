"""Cleaning jobs: raw display text to typed listing columns.

All jobs are narrow projections over whole columns; the only shuffle is the
``distinct`` of the value-profile jobs, which Spark pre-aggregates on the map
side, so a value repeated by a hot listing costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions import categories as cat
from carlot.functions import text as tx
from carlot.schemas import CARS_COLUMNS, CARS_SCHEMA


def distinct_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, raw_value) for every distinct non-NULL value of ``columns``."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "raw_value")
    return long.where(F.col("raw_value").isNotNull()).distinct()


def profile_values(df: DataFrame, columns: Sequence[str], parse) -> DataFrame:
    """Distinct values of ``columns`` with ``parse(column_name, raw_value)`` as ``value``."""
    values = distinct_column_values(df, columns)
    return values.select("column_name", "raw_value",
                         parse(F.col("column_name"), F.col("raw_value")).alias("value"))


# Columns of the raw table parsed as whole-number measures, with their suffix
# and the unit texts removed before it.
INTEGER_MEASURES = {
    "details_mileage_km": (" km", ()),
    "details_top_speed": ("", ()),
    "details_number_of_gears": ("", ()),
    "details_energy_consumption": ("", ()),
    "details_range_km": ("", tx.RANGE_UNITS),
    "model_weight_kg": ("", ()),
    "model_width_cm": ("", ()),
    "model_length_cm": ("", ()),
    "model_height_cm": ("", ()),
    "model_load_capacity_kg": ("", ()),
    "model_airbags": ("", ()),
    "model_doors": ("", ()),
    "model_cylinders": ("", ()),
    "model_tankkapacitet": ("", tx.TANK_UNITS),
}


def normalize_integers(raw: DataFrame, measures: dict = INTEGER_MEASURES) -> DataFrame:
    """Whole-number value of each distinct measure text, per column."""
    def parse(name: Column, value: Column) -> Column:
        expr = F.lit(None).cast("int")
        for column, (suffix, pre) in measures.items():
            expr = F.when(name == column, tx.parse_int_measure(value, suffix, pre)).otherwise(expr)
        return expr
    return profile_values(raw, list(measures), parse)


def normalize_decimals(raw: DataFrame, columns: Sequence[str] = (
        "details_battery_capacity_kwh", "details_acceleration_0_100", "attr_acceleration_0_100")) -> DataFrame:
    return profile_values(raw, columns, lambda _n, v: tx.parse_decimal_measure(v))


def normalize_booleans(raw: DataFrame, columns: Sequence[str] = ("model_abs_brakes", "model_esp")) -> DataFrame:
    return profile_values(raw, columns, lambda _n, v: tx.parse_bool(v))


def normalize_text(raw: DataFrame, columns: Sequence[str] = (
        "brand", "model", "variant", "seller_name", "seller_city", "seller_zipcode",
        "details_color")) -> DataFrame:
    return profile_values(raw, columns, lambda _n, v: tx.clean_text(v))


def normalize_dates(raw: DataFrame, columns: Sequence[str] = (
        "listing_date", "last_updated", "registration_date", "details_first_registration"),
        registration_column: str = "details_first_registration") -> DataFrame:
    """UTC instant of each distinct date text, and its year.

    The registration column's year is its first four-digit run ('9/2024');
    other columns take the UTC year of the parsed instant.
    """
    values = distinct_column_values(raw, columns)
    ts = tx.parse_timestamp(F.col("raw_value"))
    year = F.when(F.col("column_name") == registration_column, tx.first_year(F.col("raw_value"))) \
        .otherwise(F.year(ts))
    return values.select("column_name", "raw_value", ts.alias("ts"), year.cast("int").alias("year"))


def normalize_prices(raw: DataFrame, column: str = "price") -> DataFrame:
    """Number of each distinct price text; NULL is kept as its own row."""
    return raw.select(F.col(column).alias("price_text")).distinct() \
        .select("price_text", tx.parse_price("price_text").alias("price"))


def standardize_fuel(raw: DataFrame, column: str = "details_fuel_type") -> DataFrame:
    return raw.select(F.col(column).alias("fuel_text")).where("fuel_text IS NOT NULL").distinct() \
        .select("fuel_text", cat.fuel_class("fuel_text").alias("fuel_type"))


def standardize_transmission(raw: DataFrame, column: str = "details_transmission_type",
                             fuel_column: str = "details_fuel_type") -> DataFrame:
    pairs = raw.select(F.col(column).alias("transmission_text"), F.col(fuel_column).alias("fuel_text")).distinct()
    return pairs.select("transmission_text", "fuel_text", cat.transmission_class(
        "transmission_text", cat.fuel_class("fuel_text")).alias("transmission"))


def standardize_body(raw: DataFrame, column: str = "model_body_type") -> DataFrame:
    return raw.select(F.col(column).alias("body_text")).where("body_text IS NOT NULL").distinct() \
        .select("body_text", cat.body_class("body_text").alias("body_type"))


def standardize_drive(raw: DataFrame, column: str = "model_drive_type") -> DataFrame:
    return raw.select(F.col(column).alias("drive_text")).where("drive_text IS NOT NULL").distinct() \
        .select("drive_text", cat.drive_class("drive_text").alias("drive_type"))


def extract_specs(raw: DataFrame, power: str = "details_power_hp_nm", variant: str = "variant",
                  co2: str = "details_co2_emission") -> DataFrame:
    """Horsepower, torque, engine size and CO2 text of each distinct triple."""
    triples = raw.select(F.col(power).alias("power_text"), F.col(variant).alias("variant"),
                         F.col(co2).alias("co2_text")).distinct()
    return triples.select(
        "power_text", "variant", "co2_text",
        tx.horsepower("power_text").alias("horsepower"),
        tx.torque("power_text").alias("torque_nm"),
        F.coalesce(tx.engine_size_from_power("power_text"),
                   tx.engine_size_from_variant("variant")).alias("engine_size"),
        tx.co2_text("co2_text").alias("co2_emission"))


def _outside(c: Column, lo, hi) -> Column:
    """True when a non-NULL value is outside [lo, hi]; NaN counts as outside."""
    return c.isNotNull() & ((c < lo) | (c > hi) | F.isnan(c))


def repair_ranges(cars: DataFrame) -> DataFrame:
    """Doors outside 2-5 (except 0) become 4, seats outside 2-9 become 5,
    battery outside 0-200 and acceleration outside 0-50 become NULL.

    Every other column is kept; applying the job twice equals applying it once.
    """
    doors, seats = F.col("doors"), F.col("seats")
    battery, accel = F.col("battery_capacity"), F.col("acceleration")
    return cars.withColumns({
        "doors": F.when(doors.isNotNull() & (doors != 0) & ((doors < 2) | (doors > 5)), F.lit(4))
                  .otherwise(doors).cast("int"),
        "seats": F.when(seats.isNotNull() & ((seats < 2) | (seats > 9)), F.lit(5)).otherwise(seats).cast("int"),
        "battery_capacity": F.when(_outside(battery, 0.0, 200.0), F.lit(None)).otherwise(battery).cast("double"),
        "acceleration": F.when(_outside(accel, 0.0, 50.0), F.lit(None)).otherwise(accel).cast("double"),
    })


def validity_reason(url: Column, brand: Column, model: Column, price: Column) -> Column:
    """First failing validity check of a cleaned row, NULL when valid."""
    return (F.when(url.isNull(), F.lit("missing_url"))
            .when(brand.isNull(), F.lit("missing_brand"))
            .when(model.isNull(), F.lit("missing_model"))
            .when(price.isNull() | ~(price > 0), F.lit("bad_price")))


def with_validity(raw: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column (NULL for valid rows)."""
    return raw.withColumn("reason", validity_reason(
        tx.clean_text("url"), tx.clean_text("brand"), tx.clean_text("model"), tx.parse_price("price")))


def filter_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid, rejected-with-reason); together they are the input."""
    marked = with_validity(raw)
    return marked.where("reason IS NULL").drop("reason"), marked.where("reason IS NOT NULL")


def _fallback(primary: str, secondary: str) -> Column:
    """Primary text unless it is NULL, '' or '-', then the secondary text."""
    return F.when(tx.is_blank_or_dash(primary), F.col(secondary)).otherwise(F.col(primary))


def _optional(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def uuid_from_key(key: Column, namespace: str = "carlot:cars") -> Column:
    """A UUID-formatted id derived from the key, so retries give the same id."""
    h = F.md5(F.concat(F.lit(namespace + ":"), key))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def listing_key(external_id: Column, url: Column) -> Column:
    """Trimmed external id, else the cleaned url."""
    return F.coalesce(tx.clean_text(external_id), tx.clean_text(url))


def clean_listings(raw: DataFrame, as_of: Column | None = None, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Raw listing rows to the 62-column typed listing schema (importer rules).

    Validity is not enforced here (see :func:`filter_valid`); every input row
    gives one output row.  ``created_at``/``updated_at`` are ``as_of`` or,
    without it, the row's arrival time, so reruns agree.  ``keep_raw`` names
    raw columns carried along after the typed ones.
    """
    def opt(name):
        return _optional(raw, name)

    stamp = as_of if as_of is not None else F.col("scraped_at")
    url = tx.clean_text("url")
    ext = tx.clean_text("external_id")
    fuel = cat.fuel_class("details_fuel_type")
    gearbox = F.when(tx.is_blank_or_dash("details_transmission_type"), opt("details_geartype")) \
        .otherwise(F.col("details_transmission_type"))
    hp = tx.horsepower("details_power_hp_nm")
    hp = F.when(hp.isNull() | (hp == 0), tx.parse_int_measure(opt("attr_power_hp"))).otherwise(hp)
    doors = tx.parse_int_measure("model_doors")
    doors = F.when(doors.isNotNull() & (doors != 0) & ((doors < 2) | (doors > 5)), F.lit(4)).otherwise(doors)
    tank_text = F.coalesce(opt("model_tankkapacitet"), opt("model_tank_capacity_l"))
    co2_raw = F.when(tx.is_blank_or_dash(opt("details_co2_udledning")), opt("details_co2_emission")) \
        .otherwise(opt("details_co2_udledning"))
    co2_clean = tx.clean_text(co2_raw)
    city, zipcode = tx.clean_text("seller_city"), tx.clean_text("seller_zipcode")
    image_file = tx.clean_text("image_filename")
    year = tx.parse_int_measure("details_model_year")
    values = {
        "id": uuid_from_key(F.coalesce(ext, url, F.lit(""))),
        "external_id": ext,
        "url": url,
        "brand": tx.clean_text("brand"),
        "model": tx.clean_text("model"),
        "variant": tx.clean_text("variant"),
        "title": tx.clean_text("title"),
        "description": tx.clean_text("description"),
        "price": tx.parse_price("price"),
        "new_price": tx.parse_price("model_new_price"),
        "model_year": year,
        "year": year,
        "mileage": tx.parse_int_measure("details_mileage_km", " km"),
        "first_registration": tx.clean_text("details_first_registration"),
        "production_date": tx.clean_text(opt("details_production_year")),
        "fuel_type": fuel,
        "transmission": cat.transmission_class(gearbox, fuel),
        "gear_count": tx.parse_int_measure("details_number_of_gears"),
        "body_type": cat.body_class("model_body_type"),
        "drive_type": cat.drive_class("model_drive_type"),
        "color": tx.clean_text(_fallback("details_color", "attr_color")),
        "category": tx.clean_text("model_category"),
        "horsepower": hp,
        "torque_nm": tx.torque("details_power_hp_nm"),
        "engine_size": F.coalesce(tx.engine_size_from_power("details_power_hp_nm"),
                                  tx.engine_size_from_variant("variant")),
        "cylinders": tx.parse_int_measure(opt("model_cylinders")),
        "acceleration": tx.parse_decimal_measure(_fallback("details_acceleration_0_100",
                                                           "attr_acceleration_0_100")),
        "top_speed": tx.parse_int_measure(_fallback("details_top_speed", "attr_top_speed_kmh")),
        "weight": tx.parse_int_measure(_fallback("model_weight_kg", "attr_weight_kg")),
        "width": tx.parse_int_measure("model_width_cm"),
        "length": tx.parse_int_measure("model_length_cm"),
        "height": tx.parse_int_measure("model_height_cm"),
        "trunk_size": tx.parse_int_measure("model_trunk_size"),
        "load_capacity": tx.parse_int_measure("model_load_capacity_kg"),
        "towing_capacity": tx.parse_int_measure(_fallback("details_towing_capacity",
                                                          "model_max_towing_with_brake")),
        "max_towing_weight": tx.parse_int_measure("model_max_towing_with_brake"),
        "airbags": tx.parse_int_measure("model_airbags"),
        "doors": doors,
        "seats": F.lit(5),
        "abs_brakes": tx.parse_bool("model_abs_brakes"),
        "esp": tx.parse_bool("model_esp"),
        "equipment": tx.clean_text("equipment"),
        "range_km": tx.parse_int_measure("details_range_km", "", tx.RANGE_UNITS),
        "battery_capacity": tx.parse_decimal_measure("details_battery_capacity_kwh"),
        "energy_consumption": tx.parse_int_measure("details_energy_consumption"),
        "home_charging_ac": tx.clean_text("details_home_charging_ac"),
        "fast_charging_dc": tx.clean_text("details_fast_charging_dc"),
        "charging_time_dc": tx.clean_text("details_charging_time_dc_10_80_pct"),
        "tank_capacity": tx.parse_int_measure(tank_text, "", tx.TANK_UNITS),
        "fuel_consumption": tx.clean_text("details_fuel_consumption"),
        "co2_emission": F.when(co2_clean.isNotNull(), tx.co2_text(co2_clean)),
        "euro_norm": tx.clean_text("details_euro_norm"),
        "periodic_tax": tx.clean_text("details_periodic_tax"),
        "tax": tx.parse_price("details_periodic_tax"),
        "image_path": F.when(image_file.isNotNull(), F.concat(F.lit("images/"), image_file)),
        "image_downloaded": F.lit(False),
        "source_url": url,
        "location": F.when(city.isNotNull() & zipcode.isNotNull(), F.concat_ws(", ", city, zipcode))
                     .when(city.isNotNull(), city),
        "dealer_name": tx.clean_text("seller_name"),
        "listing_date": tx.parse_timestamp("listing_date"),
        "created_at": stamp,
        "updated_at": stamp,
    }
    typed = [values[f.name].cast(f.dataType).alias(f.name) for f in CARS_SCHEMA.fields]
    return raw.select(*typed, *[F.col(c) for c in keep_raw])


def conform_to_cars(df: DataFrame) -> DataFrame:
    """Select the listing schema's columns in order, adding absent ones as NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in CARS_SCHEMA.fields])


__all__ = [
    "CARS_COLUMNS", "clean_listings", "conform_to_cars", "distinct_column_values", "extract_specs",
    "filter_valid", "normalize_booleans", "normalize_dates", "normalize_decimals", "normalize_integers",
    "normalize_prices", "normalize_text", "repair_ranges", "standardize_body", "standardize_drive",
    "standardize_fuel", "standardize_transmission", "uuid_from_key", "with_validity",
]
