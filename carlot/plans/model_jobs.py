"""Named model-fitting and scoring jobs on the listing table.

Every job prepares features the same way: modelling rows of the default
profile, a hashed train/test split, and feature preparation fitted on the
training rows only.  Test rows are never seen by any fitted step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions import text as tx
from carlot.operators import features as fe
from carlot.operators import models as md
from carlot.operators.packages import PriceModel, error_metrics, load_model, save_model
from carlot.plans.feature_jobs import AS_OF_YEAR, FEATURE_INPUT, modelling_rows
from carlot.session import scratch_path
from carlot.sources.tables import read_table

SEED = 42


def prepared(spark: SparkSession, root: str, vector: bool = False):
    """(rows with robust-scaled feature columns and ``is_test``, fitted state)."""
    rows = fe.split_train_test(modelling_rows(spark, root), "id", 0.2, SEED)
    state = fe.fit_features(rows.where(~F.col("is_test")), AS_OF_YEAR)
    out = fe.transform_features(rows, state, scaled=True, vector_col="features" if vector else None)
    cols = ["id", "is_test", "price", *state.feature_names] + (["features"] if vector else [])
    return out.select(*cols).cache(), state


def _folds(train: DataFrame, names, folds: int = 5):
    return md.fold_moments(train, names, "price", fe.fold_of("id", folds, SEED))


def _linear_output(data: DataFrame, names, fit: md.LinearFit, extra: dict) -> DataFrame:
    test = data.where(F.col("is_test"))
    return test.select("id", F.col("price").alias("actual"), fit.predict_column(names).alias("predicted"),
                       *[F.lit(v).alias(k) for k, v in extra.items()])


#: Linear models of a training run; each takes the moments of the training folds.
LINEAR_MODELS = {
    "OLS": lambda folds: md.solve_ridge(md._total(folds), 0.0),
    "Ridge": lambda folds: md.cv_search(folds, md.ridge_candidates(md.logspace(-2, 4, 50)), md.ridge_solver).fit,
    "Lasso": lambda folds: md.cv_elastic_net(folds, md.logspace(-1, 4, 50), [1.0]).fit,
    "Elastic Net": lambda folds: md.cv_elastic_net(folds, md.logspace(-1, 4, 30), [0.1, 0.3, 0.5, 0.7, 0.9]).fit,
}


def fit_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares price baseline; one row per test listing."""
    data, state = prepared(spark, root)
    names = state.feature_names
    m = md.fold_moments(data.where(~F.col("is_test")), names, "price")[0]
    return _linear_output(data, names, md.solve_ridge(m, 0.0), {})


def fit_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge with α chosen by 5-fold CV over 50 log-spaced values in [1e-2, 1e4]."""
    data, state = prepared(spark, root)
    names = state.feature_names
    fit = LINEAR_MODELS["Ridge"](_folds(data.where(~F.col("is_test")), names))
    return _linear_output(data, names, fit, {"alpha": float(fit.params["alpha"])})


def fit_lasso(spark: SparkSession, root: str) -> DataFrame:
    """Lasso with α chosen by 5-fold CV over 50 log-spaced values in [1e-1, 1e4]."""
    data, state = prepared(spark, root)
    names = state.feature_names
    fit = LINEAR_MODELS["Lasso"](_folds(data.where(~F.col("is_test")), names))
    nonzero = int(np.sum(np.abs(fit.coef) > 1e-4))
    return _linear_output(data, names, fit, {"alpha": float(fit.params["alpha"]), "nonzero": nonzero})


def fit_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic net with (α, L1 share) chosen by 5-fold CV over 30 × 5 candidates."""
    data, state = prepared(spark, root)
    names = state.feature_names
    fit = LINEAR_MODELS["Elastic Net"](_folds(data.where(~F.col("is_test")), names))
    return _linear_output(data, names, fit, {"alpha": float(fit.params["alpha"]),
                                             "l1_ratio": float(fit.params["l1_ratio"])})


CV_FEATURES = ("age", "mileage_log", "horsepower", "is_premium")


def cross_validate_r2(spark: SparkSession, root: str) -> DataFrame:
    """Held-out R² of a fixed least-squares model per fold of the training rows."""
    rows = fe.split_train_test(modelling_rows(spark, root), "id", 0.2, SEED)
    hp = fe.column_medians(rows, ["horsepower"])["horsepower"]
    feats = fe.category_flags(fe.power_features(fe.age_mileage_features(rows, AS_OF_YEAR), hp))
    train = feats.where(~F.col("is_test"))
    folds = _folds(train, CV_FEATURES)
    out = []
    for f in sorted(folds):
        rest = md._total({k: v for k, v in folds.items() if k != f})
        out.append((f, int(folds[f].n), md.r2_on(folds[f], md.solve_ridge(rest, 0.0))))
    r2s = np.array([r for _, _, r in out])
    mean, std = float(np.mean(r2s)), float(np.std(r2s))
    return spark.createDataFrame([(f, n, r, mean, std) for f, n, r in out],
                                 "fold int, rows bigint, r2 double, mean_r2 double, std_r2 double")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (300 trees, depth 15, leaf ≥ 2, split ≥ 5, √p features per split); one row per test listing."""
    data, state = prepared(spark, root)
    model = md.fit_random_forest(data.where(~F.col("is_test")), state.feature_names, seed=SEED)
    pred = model.transform(data.where(F.col("is_test")))
    return pred.select("id", F.col("price").alias("actual"), F.col("prediction").alias("predicted"))


def validation_rows(share: float = 0.1):
    """Hashed share of training rows used for early stopping."""
    h = tx.md5_unit(F.concat(F.lit(f"{SEED}:valid:"), F.col("id")))
    return h.cast("double") < F.lit(share * 4294967296.0)


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees with the default preset (500 rounds, rate 0.03, depth 8, 0.8 subsampling).

    Early stopping on a hashed tenth of the training rows is available with
    ``validation=validation_rows()``; it is off here because MLlib's stopping
    rule ends small-step boosting after a couple of rounds on small tables.
    """
    data, _ = prepared(spark, root, vector=True)
    model = md.fit_boosted_trees(data.where(~F.col("is_test")), "v3", validation=None, seed=SEED)
    pred = model.transform(data.where(F.col("is_test")))
    return pred.select("id", F.col("price").alias("actual"), F.col("prediction").alias("predicted"),
                       F.lit(int(model.getNumTrees)).alias("rounds"))


def train_best_model(data: DataFrame, state: fe.FeatureState) -> PriceModel:
    """The linear model with the highest R² on the test rows; all are fitted from one pass over the data."""
    names = state.feature_names
    held_out = -1
    fold = F.when(F.col("is_test"), F.lit(held_out)).otherwise(fe.fold_of("id", 5, SEED))
    folds = md.fold_moments(data, names, "price", fold)
    test = folds.pop(held_out)
    fits = {name: fit(folds) for name, fit in LINEAR_MODELS.items()}
    best = max(fits, key=lambda name: md.r2_on(test, fits[name]))
    model = PriceModel(best, state, fits[best], fits[best].params)
    model.metrics = error_metrics(model.predict(data.where("is_test").withColumnRenamed("price", "actual")))
    return model


def save_model_package(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the best model as a package, load it in a fresh session and score the test listings with both.

    The package goes to the new folder ``path``, or to the scratch space.
    """
    data, state = prepared(spark, root)
    model = train_best_model(data, state)
    path = path or scratch_path(spark, "price-model")
    save_model(model, data.where(~F.col("is_test")), path)
    tests = data.where("is_test").select("id")

    fresh = spark.newSession()
    fresh.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    loaded = load_model(fresh, path)
    if (loaded.state.feature_names, loaded.metrics) != (state.feature_names, model.metrics):
        raise ValueError(f"the package {path} differs from the model that was saved")
    scores = scratch_path(spark, "reloaded-scores")
    loaded.score(modelling_rows(fresh, root), "reloaded").select("id", "reloaded").write.parquet(scores)
    before = model.score(modelling_rows(spark, root)).select("id", "predicted")
    return tests.join(before, "id").join(spark.read.parquet(scores), "id")


# Defaults for inputs a listing lacks when it is scored.
SCORING_DEFAULTS = {"mileage": 50000, "horsepower": 150, "torque_nm": 200, "doors": 5, "weight": 1500,
                    "acceleration": 10.0, "top_speed": 180, "range_km": 0, "battery_capacity": 0.0,
                    **dict.fromkeys(("brand", "model", "fuel_type", "transmission", "body_type", "drive_type", "color"),
                                    "Unknown")}


def score_listings(spark: SparkSession, root: str) -> DataFrame:
    """Score every listing with the best linear model of a training run on the modelling rows.

    Confidence is 100 × test R² clipped to [70, 98]; the range is ± test MAE.
    """
    model = train_best_model(*prepared(spark, root))
    cars = read_table(spark, root, "cars", list(FEATURE_INPUT))
    cars = cars.withColumn("year", F.coalesce(F.col("model_year"), F.col("year")).cast("int")) \
        .withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(cars.schema[c].dataType)) for c, v in SCORING_DEFAULTS.items()})
    scored = model.score(cars, "__p")
    mae = model.metrics["mae"]
    conf = min(max(100 * (model.metrics["r2"] or 0.0), 70.0), 98.0)
    return scored.select(
        "id", F.bround("__p", 2).alias("predicted_price"), F.lit(conf).alias("confidence"),
        F.bround(F.greatest(F.col("__p") - mae, F.lit(0.0)), 2).alias("price_min"),
        F.bround(F.col("__p") + mae, 2).alias("price_max"),
        F.lit("v1.0.0-" + model.name.lower().replace(" ", "-")).alias("model_version"))
