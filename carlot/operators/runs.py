"""Run records and the model registry: newest runs, leaderboards, log and
registry updates, and comparison metrics appended per training run.

These tables are small (one row per run or per model name), but the jobs
are written as joins and aggregates so they work unchanged on large logs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.operators import evaluation as ev
from carlot.operators.merge import pick_per_key


def latest_runs(runs: DataFrame, k: int = 3) -> DataFrame:
    """The newest ``k`` runs per status (run_date, then id, descending)."""
    # row_number <= k is planned as a group limit below the shuffle.
    rank = F.row_number().over(Window.partitionBy("status").orderBy(F.desc("run_date"), F.desc("id")))
    return runs.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("status", F.col("rank").cast("int"), "id", "run_date")


def model_leaderboard(registry: DataFrame) -> DataFrame:
    """Models ranked by test R² (NULL last), then creation time, then name."""
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("r2_score"), F.asc("created_at"), F.asc("name")))
    # The registry holds one row per model name.
    return registry.select(rank.cast("int").alias("rank"), "name", "r2_score", "mae")


def newest_row(df: DataFrame, where: Column, order: Sequence[str]) -> DataFrame:
    """The single newest row matching ``where`` (an aggregate, not a sort)."""
    picked = pick_per_key(df.where(where).withColumn("__one", F.lit(1)), ["__one"], list(order), last=True)
    return picked.drop("__one")


def update_scrape_log(logs: DataFrame, stats: DataFrame, completed_at: Column) -> DataFrame:
    """Counts of one crawl written into the newest open log entry; never inserts.

    ``stats`` is at most one :func:`carlot.operators.crawl.ingest_stats` row.
    """
    open_entry = newest_row(logs, F.col("completed_at").isNull(), ["started_at", "id"])
    s = stats.select(F.lit(1).alias("__k"), "new", "skipped", "images_present", "failed")
    j = open_entry.withColumn("__k", F.lit(1)).join(s, "__k", "left")
    return j.select(
        "id", "source_name",
        (~F.coalesce(F.col("failed"), F.lit(False))).alias("success"),
        "started_at", completed_at.cast("timestamp").alias("completed_at"),
        (F.coalesce("new", F.lit(0)) + F.coalesce("skipped", F.lit(0))).cast("int").alias("cars_scraped"),
        F.coalesce("new", F.lit(0)).cast("int").alias("cars_new"),
        F.lit(0).alias("cars_updated"),
        F.coalesce("images_present", F.lit(0)).cast("int").alias("images_downloaded"))


def with_rows_replaced(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` in place of those with the same id; columns that ``rows`` lack keep their values."""
    old = table.select("id", *[F.col(c).alias(f"__old_{c}") for c in table.columns if c not in rows.columns])
    extra = [c for c in rows.columns if c not in table.columns]
    new = rows.join(old, "id", "left").select(
        *[(F.col(c) if c in rows.columns else F.col(f"__old_{c}")).cast(table.schema[c].dataType).alias(c)
          for c in table.columns], *extra)
    return table.join(rows.select("id"), "id", "left_anti").unionByName(new, allowMissingColumns=True)


def record_training_run(runs: DataFrame, registry: DataFrame, dataset_size: int, train_size: int,
                        test_size: int, duration_seconds: float, models: Sequence[str], best_model: str | None,
                        finished_at: Column, failed: bool = False, note: str | None = None) -> DataFrame:
    """Close the newest pending run (or a new one) with sizes, models and the best model."""
    spark = runs.sparkSession
    pending = newest_row(runs, F.col("status") == "pending", ["run_date", "id"])
    next_id = runs.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("__next"))
    fresh = next_id.select(F.col("__next").alias("id"), finished_at.cast("timestamp").alias("run_date"),
                           F.lit(None).cast("string").alias("notes"))
    # Exactly one of the two is used: the pending run if there is one.
    has_pending = pending.select(F.lit(1).alias("__k")).limit(1)
    chosen = pending.select("id", "run_date", "notes").unionByName(
        fresh.withColumn("__k", F.lit(1)).join(has_pending, "__k", "left_anti").drop("__k"))
    best = registry.where(F.col("name") == F.lit(best_model)).select(F.col("id").alias("__best")).limit(1) \
        if best_model and not failed else spark.createDataFrame([], "__best string")
    out = chosen.withColumn("__k", F.lit(1)).join(best.withColumn("__k", F.lit(1)), "__k", "left")
    notes = F.col("notes") if note is None else F.concat_ws("\n", F.col("notes"), F.lit(note))
    return out.select(
        F.col("id").cast("bigint"), F.lit("failed" if failed else "completed").alias("status"),
        F.lit(dataset_size).cast("int").alias("dataset_size"), F.lit(train_size).cast("int").alias("train_size"),
        F.lit(test_size).cast("int").alias("test_size"),
        F.lit(float(duration_seconds)).alias("training_duration_seconds"),
        F.lit(json.dumps(list(models))).alias("models_trained"),
        F.col("__best").alias("best_model_id"), "run_date", notes.alias("notes"))


def mark_running(runs: DataFrame) -> DataFrame:
    """The newest pending run switched to 'running' (claimed before training starts)."""
    pending = newest_row(runs, F.col("status") == "pending", ["run_date", "id"])
    return pending.withColumn("status", F.lit("running"))


def _clamp(c: Column, bound: float = 99.9999) -> Column:
    """``c`` within ``bound`` of zero; NULL stays NULL."""
    return F.when(c > bound, F.lit(bound)).when(c < -bound, F.lit(-bound)).otherwise(c)


def register_models(registry: DataFrame, preds: DataFrame, run_id: Column | int | None = None,
                    run_time: Column | None = None) -> DataFrame:
    """Upsert the registry by model name with one run's test metrics.

    Updated names keep id, type, algorithm and created_at, and become active;
    new names get an id derived from the name.  R² and MAPE are clamped.
    """
    if run_id is None:
        chosen = preds.agg(F.max("run_id").alias("__run"))
    else:
        chosen = preds.sparkSession.createDataFrame([(int(run_id),)], "__run bigint")
    run_preds = preds.join(F.broadcast(chosen), preds["run_id"] == chosen["__run"]).drop("__run")
    m = ev.regression_metrics(run_preds).select(
        F.col("model_name").alias("name"), "mae", "rmse", _clamp(F.col("r2")).alias("r2_score"),
        _clamp(F.col("mape")).alias("mape"), "median_ae", F.col("p90_ae").alias("percentile_90_error"))
    when = run_time if run_time is not None else F.current_timestamp()
    m = m.withColumn("__in_m", F.lit(True))
    j = registry.alias("r").join(m.alias("m"), "name", "full_outer")
    in_r, in_m = F.col("r.id").isNotNull(), F.col("__in_m").isNotNull()
    action = F.when(in_r & in_m, "update").when(in_r, "keep").otherwise("insert")
    metric = ["mae", "rmse", "r2_score", "mape", "median_ae", "percentile_90_error"]
    h = F.md5(F.concat(F.lit("carlot:ml_models:"), F.col("name")))
    new_id = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                         F.substring(h, 17, 4), F.substring(h, 21, 12))
    cols = {
        "id": F.coalesce(F.col("r.id"), new_id),
        "action": action,
        **{c: F.when(in_m, F.col(f"m.{c}")).otherwise(F.col(f"r.{c}")) for c in metric},
        "is_active": F.when(in_m, F.lit(True)).otherwise(F.col("r.is_active")),
        "updated_at": F.when(in_m, when.cast("timestamp")).otherwise(F.col("r.updated_at")),
        "created_at": F.coalesce(F.col("r.created_at"), when.cast("timestamp")),
    }
    keep = [c for c in registry.columns if c not in cols and c != "name"]
    return j.select("name", *[F.col(f"r.{c}").alias(c) for c in keep], *[v.alias(k) for k, v in cols.items()])


def append_comparison_metrics(preds: DataFrame, runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Test metrics and price-band errors per model under the newest training run."""
    newest = newest_row(runs, F.lit(True), ["run_date", "id"]).select(F.col("id").alias("training_run_id"))
    run_preds = preds.join(F.broadcast(newest), preds["run_id"] == newest["training_run_id"])
    m = ev.regression_metrics(run_preds)
    s = ev.segment_mae(run_preds)
    ids = registry.select(F.col("name").alias("model_name"), F.col("id").alias("model_id"))
    out = m.join(s, ["run_id", "model_name"]).join(ids, "model_name", "left")
    return out.select("model_name", "model_id", F.col("run_id").alias("training_run_id"), "mae", "rmse",
                      F.col("r2").alias("r2_score"), "mape", "median_ae",
                      F.col("p90_ae").alias("percentile_90_error"), "mae_under_100k", "mae_100k_to_300k",
                      "mae_300k_to_500k", "mae_over_500k")


def with_comparison_ids(rows: DataFrame) -> DataFrame:
    """Adds a new id per appended comparison row, derived from run and model."""
    h = F.md5(F.concat_ws(":", F.lit("carlot:comparison"), F.col("training_run_id").cast("string"),
                          F.col("model_name")))
    return rows.withColumn("id", F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint"))
