"""From stored pages to listing rows: whole jobs, each run twice."""

import pytest
from pyspark.sql import functions as F

from carlot.operators.merge import union_batches
from carlot.plans import ingest_jobs
from carlot.sources.store import TableStore
from carlot.sources.tables import read_table


@pytest.fixture
def store(spark, sf001, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), sf001)


def test_detail_pages_become_raw_rows_with_new_columns(spark, sf001, store):
    before = store.read("raw_listings")
    store.replace("raw_listings", before.drop("model_airbags"))
    kept = store.read("raw_listings").count()
    added = ingest_jobs.crawl_listing_details(spark, sf001, store)
    table = store.read("raw_listings")
    assert added.count() == added.select("external_id").distinct().count() > 0
    assert table.count() == kept + added.count()
    assert "model_airbags" in table.columns
    assert table.where("model_airbags IS NOT NULL").count() == added.where("model_airbags IS NOT NULL").count() > 0
    assert ingest_jobs.crawl_listing_details(spark, sf001, store).isEmpty()


def test_newest_first_run_inserts_new_listings_and_closes_its_log(spark, sf001, store):
    cars, logs = store.read("cars"), store.read("scraping_logs")
    new = ingest_jobs.incremental_ingest(spark, sf001, store)
    assert store.read("cars").count() == cars.count() + new.count()
    assert new.join(cars, "external_id").isEmpty() and new.where("price IS NULL OR brand IS NULL").isEmpty()
    closed = store.read("scraping_logs").where("completed_at IS NOT NULL").join(
        logs.where("completed_at IS NULL").select("id"), "id").collect()
    assert [r.cars_new for r in closed] == [new.count()] and new.count() > 0
    assert ingest_jobs.incremental_ingest(spark, sf001, store).isEmpty()


def test_bulk_load_inserts_and_updates_by_url(spark, sf001, store):
    before = store.read("cars")
    found = {r.action: r["count"] for r in ingest_jobs.bulk_load_listings(spark, sf001, store).groupBy("action").count().collect()}
    after = store.read("cars")
    assert after.count() == before.count() + found["insert"] and found["update"] > 0
    kept = after.join(before.select("id", F.col("created_at").alias("was"), F.col("image_path").alias("image")), "id")
    assert kept.count() == before.count()
    assert kept.where("NOT was <=> created_at OR NOT image <=> image_path").isEmpty()
    again = ingest_jobs.bulk_load_listings(spark, sf001, store)
    assert again.where("action <> 'keep'").isEmpty() and store.read("cars").exceptAll(after).isEmpty()


def test_batches_with_different_columns_become_one(spark):
    found = union_batches(spark.createDataFrame([(1, "a")], "id int, x string"), spark.createDataFrame([(2, 5)], "id int, y int"))
    assert sorted(map(tuple, found.collect())) == [(1, "a", None), (2, None, 5)]
