"""Named de-duplication and merge jobs, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators import merge as mg
from carlot.operators import quality
from carlot.plans import _sql as q
from carlot.sources.store import TableStore
from carlot.sources.tables import read_table


def dedupe_links(spark: SparkSession, root: str) -> DataFrame:
    """First sighting of each listing link."""
    return mg.dedupe_links(read_table(spark, root, "listing_links"))


def pending_links(spark: SparkSession, root: str) -> DataFrame:
    """Discovered listing ids not yet in the listing table."""
    links = read_table(spark, root, "listing_links",
                       ["external_id", "uri", "found_at", "crawl_id", "cell_id", "page", "position"])
    return mg.pending_links(links, read_table(spark, root, "cars", ["external_id"]))


def import_listings(spark: SparkSession, root: str, store: TableStore | None = None, dry_run: bool = False) -> DataFrame:
    """Insert raw rows with a new listing key; return one row per inserted listing.

    New rows are appended to ``cars``, rejected ones with their reason to ``rejected_listings``, and the
    counts to ``import_counts``.  A dry run writes none of these.
    """
    store = store or TableStore(spark, source=root)
    found = mg.import_listings(read_table(spark, root, "raw_listings"), store.read("cars"))
    rows = found.inserted
    if not dry_run:
        store.append("rejected_listings", found.rejected)
        store.append("import_counts", found.counts)
        rows = store.append("cars", rows)
    return rows.select(F.col("_key").alias("listing_key"), F.col("_external_id").alias("external_id"), "url", "brand",
                       "model", "price", F.col("_scraped_at").alias("scraped_at"))


def upsert_load_listings(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Insert or replace ``cars`` rows by id from the raw batch; return what happened to each id: keep, update or insert.

    ``batch_quality`` gets the batch's missing values per column and ids that repeat an earlier one.
    """
    store = store or TableStore(spark, source=root)
    raw = read_table(spark, root, "raw_listings")
    cars = store.replace("cars", mg.upsert_listings(store.read("cars"), raw).table,
                         {k: F.col("_action") == k for k in ("keep", "update", "insert")})
    store.append("batch_quality", batch_quality(raw))
    return cars.where(F.col("external_id").isNotNull()).select(
        "external_id", "id", F.col("_action").alias("action"), "brand", "model", "price", "mileage")


def batch_quality(raw: DataFrame) -> DataFrame:
    """``(measure, rows)``: missing values of each column of a batch, and rows that repeat an earlier id."""
    missing = quality.missing_report(raw)
    keys = quality.key_report(raw)
    return missing.select(F.concat(F.lit("missing "), F.col("column_name")).alias("measure"),
                          F.col("null_count").cast("long").alias("rows")).unionByName(
        keys.select(F.lit("repeated ids").alias("measure"), F.col("duplicate_rows").cast("long").alias("rows")))


def backfill_listings(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Overwrite 22 columns of ``cars`` from the newest raw row of each id; return the updated rows."""
    store = store or TableStore(spark, source=root)
    found = mg.backfill_listings(store.read("cars"), read_table(spark, root, "raw_listings"))
    cars = store.replace("cars", found.table, {"updated": F.col("_updated")})
    return cars.where("_updated").select("id", "external_id", *mg.BACKFILL_COLUMNS)


def update_matched_by_url(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Overwrite ``cars`` rows from the newest raw row of the same url; return them."""
    store = store or TableStore(spark, source=root)
    found = mg.update_matched(store.read("cars"), read_table(spark, root, "raw_listings"))
    cars = store.replace("cars", found.table, {"updated": F.col("_updated")})
    return cars.where("_updated").select("id", "url", *mg.URL_UPDATE_COLUMNS)


def update_changed_by_url(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Overwrite only those matched ``cars`` rows whose values differ; return all matched rows and whether they did."""
    store = store or TableStore(spark, source=root)
    found = mg.update_changed(store.read("cars"), read_table(spark, root, "raw_listings"))
    cars = store.replace("cars", found.table, {"changed": F.col("_changed"), "unchanged": ~F.col("_changed")})
    return cars.where("_changed IS NOT NULL").select("id", "url", F.col("_changed").alias("changed"),
                                                     *mg.URL_UPDATE_COLUMNS)


def reconcile_image_flags(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Make image flags and paths of ``cars`` agree with the stored files; return them for every row."""
    store = store or TableStore(spark, source=root)
    found = mg.reconcile_image_flags(store.read("cars"), read_table(spark, root, "image_files", ["path"]))
    no_path = F.col("image_path").isNull()
    cars = store.replace("cars", found, {
        "fixed": F.col("_fixed_pass1") & no_path, "missing": F.col("_fixed_pass1") & ~no_path, "found": F.col("_found_pass2")})
    return cars.select("id", "image_downloaded", "image_path", F.col("_fixed_pass1").alias("fixed_pass1"),
                       F.col("_found_pass2").alias("found_pass2"))


def list_missing_images(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Image status of each listing id in the raw batch; ``images_to_fetch`` gets those without a file."""
    store = store or TableStore(spark, source=root)
    raw = read_table(spark, root, "raw_listings", ["external_id", "scraped_at", "crawl_id", "url", "image_url"])
    found = store.replace("image_status", mg.missing_images(raw, read_table(spark, root, "image_files", ["path"])),
                          {k: F.col("status") == k for k in ("no_url", "exists", "fetch")})
    store.replace("images_to_fetch", found.where("status = 'fetch'").select("external_id", "image_url"))
    return found


# Reference SQL (DuckDB) ----------------------------------------------------

DEDUPE_LINKS_SQL = """SELECT uri, image_url, external_id, crawl_id, cell_id, page, position, found_at FROM (
  SELECT *, row_number() OVER (PARTITION BY uri ORDER BY found_at, crawl_id, cell_id NULLS LAST, page, position,
                                                       image_url, external_id) AS rn
  FROM listing_links WHERE uri IS NOT NULL AND uri <> '') WHERE rn = 1"""

PENDING_LINKS_SQL = f"""WITH l AS (
  SELECT {q.trim('external_id')} AS eid, uri, found_at, crawl_id, cell_id, page, position FROM listing_links),
f AS (SELECT *, row_number() OVER (PARTITION BY eid ORDER BY found_at, crawl_id, cell_id NULLS LAST, page,
                                   position, uri) AS rn
      FROM l WHERE eid IS NOT NULL AND eid <> '')
SELECT eid AS external_id, uri, found_at FROM f
WHERE rn = 1 AND eid NOT IN (SELECT external_id FROM cars WHERE external_id IS NOT NULL)"""

_VALID = f"""v AS (
  SELECT *, {q.clean_text('external_id')} AS ext, coalesce({q.clean_text('external_id')}, {q.clean_text('url')}) AS k
  FROM raw_listings
  WHERE {q.clean_text('url')} IS NOT NULL AND {q.clean_text('brand')} IS NOT NULL
    AND {q.clean_text('model')} IS NOT NULL AND {q.parse_price('price')} > 0)"""

IMPORT_LISTINGS_SQL = f"""WITH {_VALID},
f AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY scraped_at, crawl_id, url, price NULLS FIRST) AS rn FROM v)
SELECT k AS listing_key, ext AS external_id, {q.clean_text('url')} AS url, {q.clean_text('brand')} AS brand,
  {q.clean_text('model')} AS model, {q.parse_price('price')} AS price, scraped_at
FROM f WHERE rn = 1
  AND NOT (ext IS NOT NULL AND ext IN (SELECT external_id FROM cars WHERE external_id IS NOT NULL))
  AND NOT (ext IS NULL AND k IN (SELECT url FROM cars WHERE url IS NOT NULL
                                 UNION ALL SELECT external_id FROM cars WHERE external_id IS NOT NULL))"""

_LAST_BY_ID = f"""b AS (
  SELECT * FROM (
    SELECT *, {q.trim('external_id')} AS eid,
      row_number() OVER (PARTITION BY {q.trim('external_id')} ORDER BY scraped_at DESC, crawl_id DESC, url DESC,
                                                          price DESC NULLS LAST) AS rn
    FROM raw_listings WHERE external_id IS NOT NULL AND {q.trim('external_id')} <> '') WHERE rn = 1)"""

UPSERT_LOAD_LISTINGS_SQL = f"""WITH {_LAST_BY_ID},
n AS (SELECT eid, {q.clean_text('brand')} AS brand, {q.clean_text('model')} AS model, {q.parse_price('price')} AS price,
        coalesce({q.parse_plain_int('mileage_km_numeric')}, {q.parse_int('details_mileage_km', ' km')}) AS mileage FROM b),
o AS (SELECT * FROM cars WHERE external_id IS NOT NULL)
SELECT coalesce(o.external_id, n.eid) AS external_id,
  CASE WHEN o.external_id IS NOT NULL THEN o.id ELSE
    (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
            || '-' || substr(h, 21, 12) FROM (SELECT md5('carlot:cars:external_id:' || n.eid) AS h)) END AS id,
  CASE WHEN o.external_id IS NOT NULL AND n.eid IS NOT NULL THEN 'update'
       WHEN o.external_id IS NOT NULL THEN 'keep' ELSE 'insert' END AS action,
  CASE WHEN n.eid IS NOT NULL THEN n.brand ELSE o.brand END AS brand,
  CASE WHEN n.eid IS NOT NULL THEN n.model ELSE o.model END AS model,
  CASE WHEN n.eid IS NOT NULL THEN n.price ELSE o.price END AS price,
  CASE WHEN n.eid IS NOT NULL THEN n.mileage ELSE o.mileage END AS mileage
FROM o FULL OUTER JOIN n ON o.external_id = n.eid"""

_URL_BATCH = f"""b AS (
  SELECT url, {q.clean_text('brand')} AS brand, {q.clean_text('model')} AS model, {q.parse_price('price')} AS price,
    {q.parse_int('details_mileage_km', ' km')} AS mileage
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, crawl_id DESC, price DESC NULLS LAST)
          AS rn FROM raw_listings WHERE url IS NOT NULL) WHERE rn = 1)"""

UPDATE_MATCHED_BY_URL_SQL = f"""WITH {_URL_BATCH}
SELECT c.id, c.url, b.brand, b.model, b.price, b.mileage FROM cars c JOIN b ON c.url = b.url"""

UPDATE_CHANGED_BY_URL_SQL = f"""WITH {_URL_BATCH},
j AS (SELECT c.id, c.url, c.brand AS cb, c.model AS cm, c.price AS cp, c.mileage AS ck,
        b.brand AS bb, b.model AS bm, b.price AS bp, b.mileage AS bk,
        (c.brand IS DISTINCT FROM b.brand OR c.model IS DISTINCT FROM b.model
         OR c.price IS DISTINCT FROM b.price OR c.mileage IS DISTINCT FROM b.mileage) AS changed
      FROM cars c JOIN b ON c.url = b.url)
SELECT id, url, changed,
  CASE WHEN changed THEN bb ELSE cb END AS brand, CASE WHEN changed THEN bm ELSE cm END AS model,
  CASE WHEN changed THEN bp ELSE cp END AS price, CASE WHEN changed THEN bk ELSE ck END AS mileage
FROM j"""

RECONCILE_IMAGE_FLAGS_SQL = """WITH names AS (
  SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM image_files WHERE contains(path, '/')),
p1 AS (SELECT c.id, c.external_id, c.image_downloaded AS flag0, c.image_path AS path0,
         coalesce(c.image_downloaded, false)
           AND (c.image_path IS NULL OR c.image_path = ''
                OR regexp_extract(c.image_path, '[^/]*$') NOT IN (SELECT name FROM names)) AS fixed_pass1
       FROM cars c),
p1b AS (SELECT *, CASE WHEN fixed_pass1 THEN false ELSE flag0 END AS flag1,
          CASE WHEN coalesce(flag0, false) AND (path0 IS NULL OR path0 = '') THEN NULL ELSE path0 END AS path1
        FROM p1),
p2 AS (SELECT *, NOT coalesce(flag1, false) AND external_id IS NOT NULL
                 AND (external_id || '.jpg') IN (SELECT name FROM names) AS found_pass2 FROM p1b)
SELECT id, CASE WHEN found_pass2 THEN true ELSE flag1 END AS image_downloaded,
  CASE WHEN found_pass2 THEN 'images/' || external_id || '.jpg' ELSE path1 END AS image_path,
  fixed_pass1, found_pass2
FROM p2"""

LIST_MISSING_IMAGES_SQL = f"""WITH {_LAST_BY_ID},
names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM image_files WHERE contains(path, '/')),
s AS (SELECT eid, {q.trim('image_url')} AS u FROM b)
SELECT eid AS external_id,
  CASE WHEN u IS NULL OR u = '' OR lower(u) = 'nan' THEN 'no_url'
       WHEN (eid || '.jpg') IN (SELECT name FROM names) THEN 'exists' ELSE 'fetch' END AS status,
  CASE WHEN u IS NULL OR u = '' OR lower(u) = 'nan' THEN NULL ELSE u END AS image_url
FROM s"""
