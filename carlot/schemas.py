"""Declared schemas of the typed listing table and the run/registry tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The typed listing table, in stored column order (62 columns).
CARS_FIELDS = (
    ("id", "string"), ("external_id", "string"), ("url", "string"), ("brand", "string"),
    ("model", "string"), ("variant", "string"), ("title", "string"), ("description", "string"),
    ("price", "double"), ("new_price", "double"), ("model_year", "int"), ("year", "int"),
    ("mileage", "int"), ("first_registration", "string"), ("production_date", "string"),
    ("fuel_type", "string"), ("transmission", "string"), ("gear_count", "int"),
    ("body_type", "string"), ("drive_type", "string"), ("color", "string"), ("category", "string"),
    ("horsepower", "int"), ("torque_nm", "int"), ("engine_size", "double"), ("cylinders", "int"),
    ("acceleration", "double"), ("top_speed", "int"), ("weight", "int"), ("width", "int"),
    ("length", "int"), ("height", "int"), ("trunk_size", "int"), ("load_capacity", "int"),
    ("towing_capacity", "int"), ("max_towing_weight", "int"), ("airbags", "int"), ("doors", "int"),
    ("seats", "int"), ("abs_brakes", "boolean"), ("esp", "boolean"), ("equipment", "string"),
    ("range_km", "int"), ("battery_capacity", "double"), ("energy_consumption", "int"),
    ("home_charging_ac", "string"), ("fast_charging_dc", "string"), ("charging_time_dc", "string"),
    ("tank_capacity", "int"), ("fuel_consumption", "string"), ("co2_emission", "string"),
    ("euro_norm", "string"), ("periodic_tax", "string"), ("tax", "double"), ("image_path", "string"),
    ("image_downloaded", "boolean"), ("source_url", "string"), ("location", "string"),
    ("dealer_name", "string"), ("listing_date", "timestamp"), ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
)
CARS_COLUMNS = tuple(name for name, _ in CARS_FIELDS)
CARS_TYPES = dict(CARS_FIELDS)
_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
                "boolean": T.BooleanType(), "timestamp": T.TimestampType()}
CARS_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in CARS_FIELDS])

# Raw listing columns every loader reads (all strings).
RAW_CORE = ("external_id", "url", "brand", "model", "variant", "title", "price", "description", "equipment")

# Comparison metrics appended per model and training run.
COMPARISON_COLUMNS = (
    "id", "model_id", "training_run_id", "model_name", "mae", "rmse", "r2_score", "mape",
    "median_ae", "percentile_90_error", "mae_under_100k", "mae_100k_to_300k",
    "mae_300k_to_500k", "mae_over_500k",
)
