"""Named run-record and registry jobs, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators import crawl as cr
from carlot.operators import features as fe
from carlot.operators import runs as rn
from carlot.sources.store import TableStore
from carlot.sources.tables import read_table


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """The newest three training runs of each status."""
    return rn.latest_runs(read_table(spark, root, "training_runs", ["status", "run_date", "id"]))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Registered models ranked by test R²."""
    return rn.model_leaderboard(read_table(spark, root, "ml_models", ["name", "r2_score", "mae", "created_at"]))


def append_comparison_metrics(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append test metrics and price-band errors of each model under the newest training run; return them.

    A run whose metrics ``model_comparison_metrics`` already has is not appended again.
    """
    store = store or TableStore(spark, source=root)
    runs = store.read("training_runs")
    newest = rn.newest_row(runs, F.lit(True), ["run_date", "id"]).first()
    rows = rn.append_comparison_metrics(read_table(spark, root, "model_predictions"), runs.select("id", "run_date"),
                                        store.read("ml_models").select("name", "id"))
    return store.append("model_comparison_metrics", rn.with_comparison_ids(rows),
                        batch=f"run {newest.id}" if newest else None).drop("id")


def register_models(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the newest run's metrics to the registry ``ml_models`` by model name; return its rows."""
    store = store or TableStore(spark, source=root)
    preds = read_table(spark, root, "model_predictions")
    run_time = preds.agg(F.max("run_id")).first()[0]
    runs = read_table(spark, root, "training_runs", ["id", "run_date"]).where(F.col("id") == F.lit(run_time))
    stamp = runs.agg(F.max("run_date")).first()[0]
    reg = rn.register_models(store.read("ml_models"), preds,
                             run_time=F.lit(stamp).cast("timestamp") if stamp is not None else None)
    reg = store.replace("ml_models", reg.withColumnRenamed("action", "_action"))
    return reg.select("name", F.col("_action").alias("action"), "mae", "rmse", "r2_score", "mape", "median_ae", "percentile_90_error",
                      "is_active")


def _newest_crawl(raw: DataFrame):
    row = raw.groupBy("crawl_id").agg(F.max("scraped_at").alias("t")).orderBy(F.desc("t"), F.desc("crawl_id")) \
        .first()
    return (row["crawl_id"], row["t"]) if row else (None, None)


def update_scrape_log(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Fill the newest open entry of ``scraping_logs`` with the newest crawl's counts; return it."""
    store = store or TableStore(spark, source=root)
    raw = read_table(spark, root, "raw_listings", ["crawl_id", "external_id", "url", "brand", "model", "price",
                                                    "scraped_at"])
    crawl_id, completed = _newest_crawl(raw)
    stats = cr.ingest_stats(raw, read_table(spark, root, "listing_pages", ["crawl_id", "html", "http_status"]),
                            read_table(spark, root, "cars", ["external_id"]),
                            read_table(spark, root, "image_files", ["path"])) \
        .where(F.col("crawl_id") == F.lit(crawl_id))
    logs = store.read("scraping_logs")
    closed = rn.update_scrape_log(logs, stats, F.lit(completed)).withColumn("_closed", F.lit(True))
    return store.replace("scraping_logs", rn.with_rows_replaced(logs, closed)).where("_closed").drop("_closed")


def record_training_run(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Claim the newest pending run of ``training_runs``, then close it with the sizes of the modelling data.

    Returns the closed run.
    """
    store = store or TableStore(spark, source=root)
    runs = store.read("training_runs")
    store.replace("training_runs", rn.with_rows_replaced(runs, rn.mark_running(runs)))
    cars = read_table(spark, root, "cars", ["id", "price", "brand", "model", "model_year", "year", "mileage"])
    rows = fe.split_train_test(fe.modelling_rows(cars))
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).first()
    registry = read_table(spark, root, "ml_models", ["id", "name", "r2_score", "created_at", "mae"])
    board = rn.model_leaderboard(registry).orderBy("rank").collect()
    names = [r["name"] for r in board]
    finished = registry.agg(F.max("created_at")).first()[0]
    closed = rn.record_training_run(runs, registry, sizes["n"], sizes["n"] - sizes["t"], sizes["t"], 0.0, names,
                                    names[0] if names else None, F.lit(finished),
                                    note=f"{sizes['n']} rows prepared, {len(names)} models compared")
    written = store.replace("training_runs", rn.with_rows_replaced(runs, closed.withColumn("_closed", F.lit(True))))
    return written.where("_closed").select(*[c for c in closed.columns if c != "notes"])


# Reference SQL (DuckDB) ----------------------------------------------------

LATEST_RUNS_SQL = """SELECT status, CAST(rank AS INTEGER) AS rank, id, run_date FROM (
  SELECT status, id, run_date, row_number() OVER (PARTITION BY status ORDER BY run_date DESC, id DESC) AS rank
  FROM training_runs) WHERE rank <= 3"""

MODEL_LEADERBOARD_SQL = """SELECT CAST(row_number() OVER (ORDER BY r2_score DESC NULLS LAST, created_at, name)
  AS INTEGER) AS rank, name, r2_score, mae FROM ml_models"""

APPEND_COMPARISON_METRICS_SQL = """WITH r AS (SELECT id FROM training_runs ORDER BY run_date DESC, id DESC LIMIT 1),
p AS (SELECT * FROM model_predictions WHERE run_id = (SELECT id FROM r)),
m AS (SELECT model_name, run_id, avg(abs(actual - predicted)) AS mae,
        sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
        CASE WHEN var_pop(actual) <> 0 THEN 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2_score,
        100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS mape,
        quantile_cont(abs(actual - predicted), 0.5) AS median_ae,
        quantile_cont(abs(actual - predicted), 0.9) AS percentile_90_error,
        coalesce(avg(CASE WHEN actual >= 0 AND actual < 100000 THEN abs(actual - predicted) END), avg(abs(actual - predicted))) AS mae_under_100k,
        coalesce(avg(CASE WHEN actual >= 100000 AND actual < 300000 THEN abs(actual - predicted) END), avg(abs(actual - predicted))) AS mae_100k_to_300k,
        coalesce(avg(CASE WHEN actual >= 300000 AND actual < 500000 THEN abs(actual - predicted) END), avg(abs(actual - predicted))) AS mae_300k_to_500k,
        coalesce(avg(CASE WHEN actual >= 500000 THEN abs(actual - predicted) END), avg(abs(actual - predicted))) AS mae_over_500k
      FROM p GROUP BY model_name, run_id)
SELECT m.model_name, g.id AS model_id, m.run_id AS training_run_id, m.mae, m.rmse, m.r2_score, m.mape,
  m.median_ae, m.percentile_90_error, m.mae_under_100k, m.mae_100k_to_300k, m.mae_300k_to_500k, m.mae_over_500k
FROM m LEFT JOIN ml_models g ON g.name = m.model_name"""
