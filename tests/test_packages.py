"""Stored price models predict what they predicted before."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from carlot.operators.packages import PriceModel, error_metrics, load_model, save_model
from carlot.plans import model_jobs as mj


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return mj.prepared(spark, sf001, vector=True)


def test_package_job_returns_equal_predictions(spark, sf001, prepared, tmp_path):
    rows = mj.save_model_package(spark, sf001, f"{tmp_path}/best").collect()
    data, _ = prepared
    assert sorted(r.id for r in rows) == sorted(r.id for r in data.where("is_test").select("id").collect())
    assert all(r.predicted == r.reloaded for r in rows)
    stored = load_model(spark, f"{tmp_path}/best")
    assert stored.metrics["r2"] > 0.75
    statistics = spark.read.parquet(f"{tmp_path}/best/statistics")
    assert {r.column_name for r in statistics.collect()} == set(stored.state.feature_names)


def test_tree_package(spark, sf001, prepared, tmp_path):
    data, state = prepared
    train = data.where("NOT is_test")
    tree = DecisionTreeRegressor(labelCol="price", maxDepth=4, seed=3).fit(train)
    model = PriceModel("Small tree", state, tree, {"depth": 4}, {"mae": 1.5})
    save_model(model, train, f"{tmp_path}/tree")
    loaded = load_model(spark, f"{tmp_path}/tree")
    assert (loaded.name, loaded.params, loaded.metrics) == ("Small tree", {"depth": 4}, {"mae": 1.5})
    listings = mj.modelling_rows(spark, sf001)
    want = dict(model.predict(data).select("id", "predicted").collect())
    assert dict(loaded.score(listings).select("id", "predicted").collect()) == want
    with pytest.raises(AnalysisException):
        save_model(model, train, f"{tmp_path}/tree")


def test_error_metrics_by_hand(spark):
    rows = spark.createDataFrame([(0.0, 1.0), (2.0, 2.0), (4.0, 1.0)], "actual double, predicted double")
    got = error_metrics(rows)
    assert got["r2"] == pytest.approx(1 - (10 / 3) / (8 / 3))
    assert got["mae"] == pytest.approx(4 / 3)
    assert got["mape"] == pytest.approx(37.5)
    assert error_metrics(rows.where(F.lit(False)))["r2"] is None


def test_scores_cover_all_listings(spark, sf001):
    scores = mj.score_listings(spark, sf001).collect()
    assert len(scores) == spark.read.parquet(f"{sf001}/cars.parquet").count()
    assert {r.model_version for r in scores} <= {f"v1.0.0-{n}" for n in ("ols", "ridge", "lasso", "elastic-net")}
    assert all(0 <= r.price_min <= r.price_max or r.price_max < 0 for r in scores)
    assert len({r.confidence for r in scores}) == 1
