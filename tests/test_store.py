"""Versioned tables, and the jobs that write them: counts add up, other rows stay, repetition changes nothing."""

import pytest
from pyspark.sql import functions as F

from carlot.plans import cleaning_jobs, merge_jobs, run_jobs
from carlot.sources.store import TableStore
from carlot.sources.tables import read_table


@pytest.fixture
def store(spark, odd, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), odd)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def counts(store, table):
    return store.last(table).counts


def test_versions_do_not_disturb_readers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.createDataFrame([(1, "a", True), (2, "", False)], "id int, name string, _new boolean"))
    before = store.read("t")
    assert before.columns == ["id", "name"] and rows_of(before) == [(1, "a"), (2, None)]
    store.replace("t", before.where("id = 2"))
    store.append("t", spark.createDataFrame([("b", 3, 1.5)], "name string, id long, weight double"), widen=True)
    assert rows_of(before) == [(1, "a"), (2, None)] == rows_of(store.read("t", 1))
    assert rows_of(store.read("t").select("id", "name", "weight")) == [(2, None, None), (3, "b", 1.5)]
    store.append("t", spark.createDataFrame([(4, "c", "x")], "id int, name string, other string"))
    assert "other" not in store.read("t").columns
    with pytest.raises(LookupError):
        store.read("unknown")


def test_a_batch_is_written_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        assert rows_of(store.append("t", spark.range(3), batch="a")) == [(0,), (1,), (2,)]
    store.append("t", spark.range(1), batch="b")
    assert store.read("t").count() == 4 and store.last("t").version == 2


def test_import_adds_each_listing_once(spark, odd, store):
    before = store.read("cars")
    planned = rows_of(merge_jobs.import_listings(spark, odd, store, dry_run=True))
    assert store.log().isEmpty()
    assert planned and rows_of(merge_jobs.import_listings(spark, odd, store)) == planned
    assert store.read("cars").count() == before.count() + len(planned)
    assert store.read("cars").exceptAll(before).count() == len(planned)
    report, raw = store.read("import_counts").first(), read_table(spark, odd, "raw_listings")
    assert report.inserted == len(planned) and sum(report) == raw.count()
    assert store.read("rejected_listings").where("reason is not null").count() == report.invalid
    assert merge_jobs.import_listings(spark, odd, store).count() == 0


def test_upsert_keeps_ids_and_changes_nothing_the_second_time(spark, odd, store):
    before = store.read("cars")
    first = rows_of(merge_jobs.upsert_load_listings(spark, odd, store))
    after = store.read("cars")
    found = counts(store, "cars")
    assert after.count() == before.count() + found["insert"] and found["update"]
    kept = before.select("id", F.col("created_at").alias("was")).join(after, "id")
    assert kept.count() == before.count() and kept.where("was <> created_at").isEmpty()
    again = rows_of(merge_jobs.upsert_load_listings(spark, odd, store))
    assert counts(store, "cars")["insert"] == 0 and [r[:2] + r[3:] for r in again] == [r[:2] + r[3:] for r in first]
    assert store.read("batch_quality").where("measure = 'repeated ids' and rows > 0").count() == 2


@pytest.mark.parametrize("job, columns", [
    (merge_jobs.backfill_listings, merge_jobs.mg.BACKFILL_COLUMNS),
    (merge_jobs.update_matched_by_url, merge_jobs.mg.URL_UPDATE_COLUMNS),
    (merge_jobs.update_changed_by_url, merge_jobs.mg.URL_UPDATE_COLUMNS),
    (merge_jobs.reconcile_image_flags, ("image_downloaded", "image_path")),
    (cleaning_jobs.repair_ranges, ("doors", "seats", "battery_capacity", "acceleration"))])
def test_updates_write_their_columns_and_no_others(spark, odd, store, job, columns):
    before = store.read("cars")
    found = job(spark, odd, store)
    after = store.read("cars")
    assert after.columns == before.columns
    assert rows_of(after.drop(*columns)) == rows_of(before.drop(*columns))
    same = after.join(found.select("id"), "id", "left_anti")
    assert rows_of(same) == rows_of(before.join(found.select("id"), "id", "left_anti").select(same.columns))
    assert rows_of(found.select("id", *columns)) == rows_of(after.join(found.select("id"), "id").select("id", *columns))
    job(spark, odd, store)
    assert rows_of(store.read("cars")) == rows_of(after)


def test_valid_and_rejected_rows_are_the_input(spark, odd, store):
    cleaning_jobs.filter_valid_listings(spark, odd, store)
    raw = read_table(spark, odd, "raw_listings")
    both = store.read("valid_listings").unionByName(store.read("rejected_listings").drop("reason"))
    assert rows_of(both) == rows_of(raw)


def test_image_list_holds_what_has_no_file(spark, odd, store):
    found = merge_jobs.list_missing_images(spark, odd, store)
    assert store.read("images_to_fetch").count() == counts(store, "image_status")["fetch"] > 0
    assert sum(counts(store, "image_status")[k] for k in ("no_url", "exists", "fetch")) == found.count()


def test_run_records_are_written_in_place(spark, odd, store):
    runs = store.read("training_runs")
    closed = run_jobs.record_training_run(spark, odd, store).first()
    assert store.read("training_runs", 1).where("status = 'running'").count() >= runs.where("status = 'running'").count()
    assert store.read("training_runs").where(f"id = {closed.id} and status = 'completed'").count() == 1
    assert store.read("training_runs").where(f"id <> {closed.id}").exceptAll(runs).isEmpty()
    logs = store.read("scraping_logs")
    entry = run_jobs.update_scrape_log(spark, odd, store).first()
    assert store.read("scraping_logs").count() == logs.count()
    assert store.read("scraping_logs").exceptAll(logs).select("id").collect() == [(entry.id,)]
    for _ in range(2):
        metrics = run_jobs.append_comparison_metrics(spark, odd, store).count()
    assert store.read("model_comparison_metrics").select("id").distinct().count() == metrics
    before = store.read("ml_models")
    run_jobs.register_models(spark, odd, store)
    kept = store.read("ml_models").join(before.select("id", "name", "model_type", "algorithm", "created_at"),
                                        ["id", "name", "model_type", "algorithm", "created_at"])
    assert kept.count() == before.count()
