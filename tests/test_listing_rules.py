"""Rules of the listing jobs on rows with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from carlot.functions import text as tx
from carlot.operators import cleaning, features, merge, runs
from carlot.schemas import CARS_SCHEMA
from carlot.sources.tables import read_table

LINKS = "crawl_id string, cell_id int, page int, position int, external_id string"


def test_registry_clamp_keeps_missing_metrics(spark):
    rows = spark.createDataFrame([(1, None), (2, 250.0), (3, -250.0), (4, 0.5)], "id int, v double")
    assert {r.id: r.v for r in rows.select("id", runs._clamp(F.col("v")).alias("v")).collect()} == {
        1: None, 2: 99.9999, 3: -99.9999, 4: 0.5}


def test_day_first_dates_need_two_digits(spark):
    rows = spark.createDataFrame([("1-2-2024 9:05",), ("01-02-2024 09:05",)], "t string")
    parsed = [r[0] for r in rows.select(F.unix_timestamp(tx.parse_timestamp("t"))).collect()]
    assert parsed == [None, int(dt.datetime(2024, 2, 1, 9, 5, tzinfo=dt.timezone.utc).timestamp())]


def test_category_levels_with_dots_or_other_case_get_columns_of_their_own():
    levels = {c: [] for c in features.ONE_HOT} | {"body_type": ["SUV", "St. car", "suv"]}
    assert list(features.level_columns(levels).values()) == ["body_type_SUV", "body_type_St_ car", "body_type_suv_2"]


def test_import_knows_urls_stored_as_ids(spark, sf001):
    raw = read_table(spark, sf001, "raw_listings").where("external_id IS NOT NULL").limit(1)
    row = raw.withColumns({"external_id": F.lit(None).cast("string"), "url": F.lit("https://x.test/1"), "brand": F.lit("B"),
                           "model": F.lit("M"), "price": F.lit("1.000 kr.")})
    stored = cleaning.clean_listings(row).withColumns({"external_id": F.col("url"), "url": F.lit("other")})
    assert merge.import_listings(row, stored).inserted.count() == 0
    assert merge.import_listings(row, spark.createDataFrame([], CARS_SCHEMA)).inserted.count() == 1
