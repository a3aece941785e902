"""De-duplication, set differences and merges of listing batches into tables.

"First row per key" and "last row per key" are aggregates of a struct that
leads with the ordering columns: ``min``/``max`` of a struct is partially
aggregated on the map side, so a key that holds a large share of all rows
(a listing re-scraped in every crawl) costs one buffered row per task and
never gathers its rows in one place, unlike a ``row_number`` window.

Merges return new DataFrames and write nothing.  Columns whose names begin with ``_`` say what
a merge did with a row; :class:`carlot.sources.store.TableStore` keeps and hides them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions import text as tx
from carlot.operators import cleaning as cl


def pick_per_key(df: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str],
                 last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order``; the whole row breaks ties.

    ``key`` and ``order`` may be expressions; the output has ``df``'s columns.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in key]
    keyed = df.select(*[k.alias(f"__k{i}") for i, k in enumerate(key_cols)],
                      F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}")
                                 for i, o in enumerate(order)],
                               F.struct(*[F.col(c) for c in df.columns]).alias("row")).alias("__s"))
    agg = F.max("__s") if last else F.min("__s")
    return keyed.groupBy(*[f"__k{i}" for i in range(len(key_cols))]).agg(agg.alias("__s")).select("__s.row.*")


# ------------------------------------------------------------------ links

def dedupe_links(links: DataFrame) -> DataFrame:
    """First sighting of each non-empty uri by found_at, crawl, cell (NULL last), page, position."""
    rows = links.where(F.col("uri").isNotNull() & (F.col("uri") != ""))
    order = ["found_at", "crawl_id", F.col("cell_id").isNull(), "cell_id", "page", "position"]
    return pick_per_key(rows, ["uri"], order)


def pending_links(links: DataFrame, cars: DataFrame) -> DataFrame:
    """Link ids (trimmed) that no listing row has yet, with their first uri and time."""
    ids = links.withColumn("external_id", tx.trimmed_or_null("external_id")) \
        .where(F.col("external_id").isNotNull())
    order = ["found_at", "crawl_id", F.col("cell_id").isNull(), "cell_id", "page", "position"]
    first = pick_per_key(ids.select("external_id", "uri", "found_at", "crawl_id", "cell_id", "page", "position"),
                         ["external_id"], order)
    known = cars.select("external_id").where(F.col("external_id").isNotNull())
    return first.join(known, "external_id", "left_anti").select("external_id", "uri", "found_at")


# --------------------------------------------------------------- importer

@dataclass
class ImportResult:
    """Outcome of an importer run."""
    inserted: DataFrame        # new rows in the full listing schema, with _key, _external_id and _scraped_at
    rejected: DataFrame        # raw rows with a reason
    counts: DataFrame          # one row: inserted, repeated_in_batch, already_present, invalid


def import_listings(raw: DataFrame, cars: DataFrame, as_of: Column | None = None) -> ImportResult:
    """Insert-if-absent: clean a raw batch and keep keys that the table lacks.

    The key is the trimmed external id, else the url.  Among valid rows the
    first per key by arrival time (ties: crawl, url, price text) wins.
    """
    marked = cl.with_validity(raw)
    valid = marked.where(F.col("reason").isNull()).drop("reason")
    rejected = marked.where(F.col("reason").isNotNull())
    ext = tx.clean_text("external_id")
    keyed = valid.withColumns({"__ext": ext, "__key": F.coalesce(ext, tx.clean_text("url"))})
    first = pick_per_key(keyed, ["__key"], ["scraped_at", "crawl_id", "url", "price"])
    by_id = first.where(F.col("__ext").isNotNull()).join(
        cars.select(F.col("external_id").alias("__ext")).where(F.col("__ext").isNotNull()), "__ext", "left_anti")
    by_url = first.where(F.col("__ext").isNull()).join(
        cars.select(F.explode(F.array("url", "external_id")).alias("__key")).where(F.col("__key").isNotNull()),
        "__key", "left_anti")  # a table may hold the url as id where a listing has none
    new = by_id.unionByName(by_url)
    new = new.withColumnsRenamed({"__key": "_key", "__ext": "_external_id"}).withColumn("_scraped_at", F.col("scraped_at"))
    inserted = cl.clean_listings(new, as_of, keep_raw=["_key", "_external_id", "_scraped_at"])
    counts = _import_counts(marked, first, new)
    return ImportResult(inserted, rejected, counts)


def _import_counts(marked: DataFrame, first: DataFrame, new: DataFrame) -> DataFrame:
    """One row of counts; only keys are read for it."""
    rows = marked.agg(F.count_if(F.col("reason").isNull()).alias("valid"), F.count_if(F.col("reason").isNotNull()).alias("invalid"))
    keys = first.select("__key").join(new.select(F.col("_key").alias("__key"), F.lit(True).alias("new")), "__key", "left")
    keys = keys.agg(F.count("*").alias("candidates"), F.count("new").alias("inserted"))
    return rows.join(F.broadcast(keys), F.lit(True)).select(
        "inserted", (F.col("valid") - F.col("candidates")).alias("repeated_in_batch"),
        (F.col("candidates") - F.col("inserted")).alias("already_present"), "invalid")


# ----------------------------------------------------------------- upsert

def _last_per_trimmed_id(raw: DataFrame, ties: Sequence[str] = ("crawl_id", "url")) -> DataFrame:
    keyed = raw.withColumn("__ext", tx.utrim("external_id")).where(
        F.col("__ext").isNotNull() & (F.col("__ext") != ""))
    return pick_per_key(keyed, ["__ext"], ["scraped_at", *ties], last=True)


@dataclass
class MergeResult:
    """A merged table whose ``_`` columns tell what happened to each row, and counts."""
    table: DataFrame
    counts: DataFrame


def batch_mileage(df: DataFrame) -> Column:
    return F.coalesce(tx.parse_plain_int(cl._optional(df, "mileage_km_numeric")),
                      tx.parse_int_measure("details_mileage_km", " km"))


def upsert_listings(cars: DataFrame, raw: DataFrame, as_of: Column | None = None) -> MergeResult:
    """Insert or replace listing rows by external id; the last batch row of a key wins.

    Replaced rows keep ``id`` and ``created_at``; every other column comes
    from the batch, NULLs included.  New rows get an id derived from the key,
    so a retried run gives the same ids.  Rows without an id are rejected.
    """
    src = _last_per_trimmed_id(raw)
    src = src.withColumns({"external_id": F.col("__ext"), "__mileage": batch_mileage(src)})
    typed = cl.clean_listings(src, as_of, keep_raw=["__ext", "__mileage"])
    typed = typed.withColumns({
        "mileage": F.col("__mileage"),
        "id": cl.uuid_from_key(F.col("__ext"), "carlot:cars:external_id"),
    })
    old = cars.where(F.col("external_id").isNotNull())
    j = old.alias("o").join(typed.alias("n"), F.col("o.external_id") == F.col("n.__ext"), "full_outer")
    in_old, in_new = F.col("o.external_id").isNotNull(), F.col("n.__ext").isNotNull()
    action = F.when(in_old & in_new, "update").when(in_old, "keep").otherwise("insert")
    cols = []
    for name in cl.CARS_COLUMNS:
        if name in ("id", "created_at"):
            cols.append(F.when(in_old, F.col(f"o.{name}")).otherwise(F.col(f"n.{name}")).alias(name))
        elif name == "external_id":
            cols.append(F.coalesce(F.col("o.external_id"), F.col("n.__ext")).alias(name))
        else:
            cols.append(F.when(in_new, F.col(f"n.{name}")).otherwise(F.col(f"o.{name}")).alias(name))
    merged = j.select(*cols, action.alias("_action"))
    untouched = cars.where(F.col("external_id").isNull()).withColumn("_action", F.lit("keep"))
    return MergeResult(merged.unionByName(untouched), merged.groupBy("_action").count())


# --------------------------------------------------------------- backfill

BACKFILL_COLUMNS = (
    "torque_nm", "engine_size", "gear_count", "cylinders", "first_registration", "production_date",
    "energy_consumption", "home_charging_ac", "fast_charging_dc", "charging_time_dc", "fuel_consumption",
    "co2_emission", "euro_norm", "tank_capacity", "category", "periodic_tax", "airbags", "width", "length",
    "height", "load_capacity", "location",
)


def backfill_values(src: DataFrame) -> dict:
    """The 22 backfilled columns computed from the newest raw row of an id."""
    def opt(name):
        return cl._optional(src, name)
    city, zipcode = tx.clean_text("seller_city"), tx.clean_text("seller_zipcode")
    return {
        "torque_nm": tx.torque("details_power_hp_nm"),
        "engine_size": tx.engine_size_from_power("details_power_hp_nm"),
        "gear_count": tx.parse_int_measure("details_number_of_gears"),
        "cylinders": tx.parse_int_measure(opt("model_cylinders")),
        "first_registration": tx.clean_text("details_first_registration"),
        "production_date": tx.clean_text(opt("details_production_year")),
        "energy_consumption": tx.parse_int_measure("details_energy_consumption"),
        "home_charging_ac": tx.clean_text("details_home_charging_ac"),
        "fast_charging_dc": tx.clean_text("details_fast_charging_dc"),
        "charging_time_dc": tx.clean_text("details_charging_time_dc_10_80_pct"),
        "fuel_consumption": tx.clean_text("details_fuel_consumption"),
        "co2_emission": tx.clean_text(opt("details_co2_udledning")),
        "euro_norm": tx.clean_text("details_euro_norm"),
        "tank_capacity": tx.parse_int_measure(opt("model_tankkapacitet"), "", tx.TANK_UNITS),
        "category": tx.clean_text("model_category"),
        "periodic_tax": tx.clean_text("details_periodic_tax"),
        "airbags": tx.parse_int_measure("model_airbags"),
        "width": tx.parse_int_measure("model_width_cm"),
        "length": tx.parse_int_measure("model_length_cm"),
        "height": tx.parse_int_measure("model_height_cm"),
        "load_capacity": tx.parse_int_measure("model_load_capacity_kg"),
        "location": F.when(city.isNotNull() & zipcode.isNotNull(), F.concat_ws(", ", city, zipcode))
                     .when(city.isNotNull(), city),
    }


def backfill_listings(cars: DataFrame, raw: DataFrame, only_null: bool = False) -> MergeResult:
    """Overwrite 22 columns of existing rows from the newest raw row of the same id; never inserts."""
    src = _last_per_trimmed_id(raw)
    vals = backfill_values(src)
    batch = src.select(F.col("__ext").alias("__bk"),
                       *[v.cast(cl.CARS_SCHEMA[k].dataType).alias(f"__b_{k}") for k, v in vals.items()])
    j = cars.join(batch, cars["external_id"] == batch["__bk"], "left")
    hit = F.col("__bk").isNotNull()
    new_cols = {}
    for k in BACKFILL_COLUMNS:
        b = F.col(f"__b_{k}")
        new_cols[k] = F.when(hit, F.coalesce(F.col(k), b) if only_null else b).otherwise(F.col(k))
    table = j.withColumns(new_cols).withColumn("_updated", hit).select(*cl.CARS_COLUMNS, "_updated")
    found = batch.join(cars.select(F.col("external_id").alias("__bk")), "__bk", "left_semi")
    counts = batch.agg(F.count(F.lit(1)).alias("batch_ids")).withColumn("__k", F.lit(1)).join(
        found.agg(F.count(F.lit(1)).alias("found")).withColumn("__k", F.lit(1)), "__k").select(
        F.col("found").alias("updated_ids"), (F.col("batch_ids") - F.col("found")).alias("not_found"))
    return MergeResult(table, counts)


# ------------------------------------------------------ updates by url

def url_batch(raw: DataFrame) -> DataFrame:
    """Newest raw row per exact url with typed brand, model, price and mileage."""
    last = pick_per_key(raw.where(F.col("url").isNotNull()), ["url"], ["scraped_at", "crawl_id", "price"], last=True)
    return last.select("url", tx.clean_text("brand").alias("brand"), tx.clean_text("model").alias("model"),
                       tx.parse_price("price").alias("price"),
                       tx.parse_int_measure("details_mileage_km", " km").alias("mileage"))


URL_UPDATE_COLUMNS = ("brand", "model", "price", "mileage")


def update_matched(cars: DataFrame, raw: DataFrame) -> MergeResult:
    """Overwrite brand, model, price and mileage of rows whose url is in the batch."""
    b = url_batch(raw).select("url", *[F.col(c).alias(f"__b_{c}") for c in URL_UPDATE_COLUMNS],
                              F.lit(True).alias("__hit"))
    j = cars.join(b, "url", "left")
    hit = F.col("__hit").isNotNull()
    merged = j.withColumns({c: F.when(hit, F.col(f"__b_{c}")).otherwise(F.col(c)).cast(cl.CARS_SCHEMA[c].dataType)
                            for c in URL_UPDATE_COLUMNS})
    return MergeResult(merged.select(*cl.CARS_COLUMNS, hit.alias("_updated")),
                       merged.agg(F.count_if(hit).alias("updated")))


def update_changed(cars: DataFrame, raw: DataFrame) -> MergeResult:
    """Update only matched rows whose typed values differ null-safely.

    ``_changed`` is NULL where the batch has no row.
    """
    b = url_batch(raw).select("url", *[F.col(c).alias(f"__b_{c}") for c in URL_UPDATE_COLUMNS],
                              F.lit(True).alias("__hit"))
    j = cars.join(b, "url", "left")
    hit = F.col("__hit").isNotNull()
    differs = None
    for c in URL_UPDATE_COLUMNS:
        d = ~F.col(c).cast(cl.CARS_SCHEMA[c].dataType).eqNullSafe(F.col(f"__b_{c}").cast(cl.CARS_SCHEMA[c].dataType))
        differs = d if differs is None else (differs | d)
    merged = j.withColumn("_changed", F.when(hit, differs)).withColumns(
        {c: F.when(F.col("_changed"), F.col(f"__b_{c}")).otherwise(F.col(c)).cast(cl.CARS_SCHEMA[c].dataType)
         for c in URL_UPDATE_COLUMNS})
    return MergeResult(merged.select(*cl.CARS_COLUMNS, "_changed"), merged.agg(
        F.count_if("_changed").alias("changed"), F.count_if(~F.col("_changed")).alias("unchanged")))


#: What a table keeps about a listing when a batch changes it.
OWN_COLUMNS = ("id", "url", "external_id", "created_at", "updated_at", "image_path", "image_downloaded")


def load_by_url(cars: DataFrame, batch: DataFrame) -> DataFrame:
    """``cars`` with a cleaned batch of one row per url: new urls added, known ones updated where a value differs.

    Listings keep their ids, creation times and images.  ``_action`` is insert, update or keep, and NULL where
    the batch has no row.
    """
    columns = [c for c in cl.CARS_COLUMNS if c not in OWN_COLUMNS]
    new = batch.select(F.col("url").alias("__url"), F.struct(*columns).alias("__new"), F.struct("updated_at").alias("__at"))
    differs = ~F.forall(F.array(*[F.col(c).eqNullSafe(F.col(f"__new.{c}")) for c in columns]), lambda same: same)
    known = cars.join(new, F.col("url") == F.col("__url"), "left").withColumn(
        "_action", F.when(F.col("__url").isNotNull(), F.when(differs, "update").otherwise("keep")))
    changed = F.col("_action") == "update"
    known = known.select(*[
        F.when(changed, F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) if c in columns
        else F.when(changed, F.col("__at.updated_at")).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in cl.CARS_COLUMNS], "_action")
    added = batch.join(cars.select("url"), "url", "left_anti").withColumn("_action", F.lit("insert"))
    return known.unionByName(added)


def union_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows of all batches under the union of their columns, NULL where a batch lacks one."""
    for batch in others:
        first = first.unionByName(batch, allowMissingColumns=True)
    return first


# ----------------------------------------------------------------- images

def present_names(assets: DataFrame, path: str = "path") -> DataFrame:
    """Distinct file names (text after the last '/') of stored image paths."""
    p = F.col(path)
    return assets.where(p.contains("/")).select(F.substring_index(p, "/", -1).alias("__name")).distinct()


def reconcile_image_flags(cars: DataFrame, assets: DataFrame) -> DataFrame:
    """Two passes that make the image flag and path agree with the files present.

    Pass 1 (flag true): no path clears flag and path; a path whose file is
    absent clears the flag only.  Pass 2 (flag false or NULL after pass 1,
    external id present): a file ``<id>.jpg`` sets the flag and the path.
    Adds ``_fixed_pass1`` and ``_found_pass2``.
    """
    names = present_names(assets)
    base = F.substring_index(F.col("image_path"), "/", -1)
    p1 = cars.join(names.withColumnRenamed("__name", "__p1"), base == F.col("__p1"), "left")
    was_true = F.coalesce(F.col("image_downloaded"), F.lit(False))
    no_path = F.col("image_path").isNull() | (F.col("image_path") == "")
    fixed1 = was_true & (no_path | F.col("__p1").isNull())
    p1 = p1.withColumns({
        "_fixed_pass1": fixed1,
        "image_downloaded": F.when(fixed1, F.lit(False)).otherwise(F.col("image_downloaded")),
        "image_path": F.when(was_true & no_path, F.lit(None).cast("string")).otherwise(F.col("image_path")),
    }).drop("__p1")
    wanted = F.concat(F.col("external_id"), F.lit(".jpg"))
    p2 = p1.join(names.withColumnRenamed("__name", "__p2"), wanted == F.col("__p2"), "left")
    found2 = ~F.coalesce(F.col("image_downloaded"), F.lit(False)) & F.col("external_id").isNotNull() \
        & F.col("__p2").isNotNull()
    return p2.withColumns({
        "_found_pass2": found2,
        "image_downloaded": F.when(found2, F.lit(True)).otherwise(F.col("image_downloaded")),
        "image_path": F.when(found2, F.concat(F.lit("images/"), wanted)).otherwise(F.col("image_path")),
    }).drop("__p2")


def missing_images(raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Per listing id: 'no_url', 'exists' or 'fetch', from its newest raw row."""
    last = _last_per_trimmed_id(raw).select(F.col("__ext").alias("external_id"),
                                            tx.utrim("image_url").alias("image_url"))
    names = present_names(assets)
    j = last.join(names, F.concat(F.col("external_id"), F.lit(".jpg")) == F.col("__name"), "left")
    no_url = F.col("image_url").isNull() | (F.col("image_url") == "") | (F.lower("image_url") == "nan")
    status = F.when(no_url, "no_url").when(F.col("__name").isNotNull(), "exists").otherwise("fetch")
    return j.select("external_id", status.alias("status"),
                    F.when(no_url, F.lit(None).cast("string")).otherwise(F.col("image_url")).alias("image_url"))
