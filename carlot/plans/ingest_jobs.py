"""Named jobs that turn stored pages and raw batches into listing rows and keep the tables up to date.

All write to a :class:`~carlot.sources.store.TableStore`; a second call with the same store finds the work done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions import text as tx
from carlot.operators import cleaning as cl
from carlot.operators import crawl as cr
from carlot.operators import extract as ex
from carlot.operators import merge as mg
from carlot.operators import quality as qu
from carlot.operators import runs as rn
from carlot.session import scratch_path
from carlot.sources.store import TableStore
from carlot.sources.tables import read_table


def listing_rows_of_pages(spark: SparkSession, root: str, done: DataFrame) -> DataFrame:
    """Raw listing rows from stored detail pages, one per listing that ``done (external_id)`` lacks.

    Each comes from the listing's newest readable page.
    """
    pages = read_table(spark, root, "listing_pages", ["page_id", "url", "html", "crawl_id", "fetched_at"],
                       where="http_status = 200 AND cell_id IS NULL AND page IS NULL")
    found = ex.extract_listing_details(pages, keep=("page_id", "fetched_at")).select(
        tx.trimmed_or_null("external_id").alias("external_id"), "page_id", "fetched_at").where("external_id IS NOT NULL")
    newest = found.join(done, "external_id", "left_anti").groupBy("external_id").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("p")).select("p.page_id")
    path = scratch_path(spark, "detail-pages")  # the pages are read several times below
    pages.join(newest, "page_id", "left_semi").write.parquet(path)
    rows = ex.raw_listing_rows(spark.read.parquet(path), keep=("page_id", "crawl_id", "fetched_at"))
    return rows.withColumnRenamed("fetched_at", "scraped_at").withColumn("external_id", tx.trimmed_or_null("external_id")) \
        .drop("page_id")


def crawl_listing_details(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append the listings of stored detail pages that ``raw_listings`` lacks; return the new rows.

    The image comes from the listing's link.  Attributes that no earlier row had become new columns of the
    table, NULL in old rows.
    """
    store = store or TableStore(spark, source=root)
    links = read_table(spark, root, "listing_links", ["external_id", "image_url"]).withColumn(
        "external_id", tx.trimmed_or_null("external_id")).where("external_id IS NOT NULL")
    links = links.groupBy("external_id").agg(F.max("image_url").alias("image_url"))
    done = store.read("raw_listings").select(tx.trimmed_or_null("external_id").alias("external_id"))
    rows = listing_rows_of_pages(spark, root, done).join(links, "external_id", "left")
    return store.append("raw_listings", rows, widen=True)


def incremental_ingest(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Insert the listings of stored detail pages that ``cars`` lacks; return the new rows.

    ``open_links`` gets the ids that newest-first runs found before they caught up with ``cars``, and that still
    have no detail page.  Rejected rows go to ``rejected_listings`` with their reason, and the counts to the newest open
    entry of ``scraping_logs``.  A run that finds no new page leaves the log alone.
    """
    store = store or TableStore(spark, source=root)
    cars, links = store.read("cars"), read_table(spark, root, "listing_links")
    seen = [store.read(t) for t in ("rejected_listings",) if store.has(t)]
    done = mg.union_batches(cars.select("external_id"), *[t.select("external_id") for t in seen])
    # Attributes that none of these pages has are absent; the cleaning rules expect all of them.
    batch = mg.union_batches(listing_rows_of_pages(spark, root, done), read_table(spark, root, "raw_listings").limit(0))
    result = mg.import_listings(batch, cars)
    rejected = store.append("rejected_listings", result.rejected)
    new = store.append("cars", result.inserted)
    found = cr.new_until_caught_up(links, cars.select("external_id"))
    store.replace("open_links", found.join(store.read("cars"), "external_id", "left_anti"))
    newest = batch.agg(F.max("scraped_at")).first()[0]
    if newest is not None:
        stats = spark.createDataFrame([(new.count(), rejected.count(), 0, False)],
                                      "new bigint, skipped bigint, images_present bigint, failed boolean")
        logs = store.read("scraping_logs")
        store.replace("scraping_logs", rn.with_rows_replaced(logs, rn.update_scrape_log(logs, stats, F.lit(newest))))
    return new.select(*cl.CARS_COLUMNS)


def bulk_load_listings(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Load a raw batch into ``cars`` by url: append unseen urls, update known ones whose values differ.

    Returns id, url and action (insert, update or keep) of every row the batch has a url for.  The batch's
    violations of the table's rules go to ``integrity_report``; they do not stop the load.
    """
    store = store or TableStore(spark, source=root)
    valid, _ = cl.filter_valid(read_table(spark, root, "raw_listings"))
    newest = mg.pick_per_key(valid, [tx.clean_text("url")], ["scraped_at", "crawl_id", "price"], last=True)
    path = scratch_path(spark, "clean-batch")
    cl.clean_listings(newest).write.parquet(path)
    batch = spark.read.parquet(path)
    store.append("integrity_report", qu.integrity_report(batch))
    cars = store.replace("cars", mg.load_by_url(store.read("cars"), batch),
                         {k: F.col("_action") == k for k in ("insert", "update", "keep")})
    return cars.where("_action IS NOT NULL").select("id", "url", F.col("_action").alias("action"))
