"""Linear fits from Gram statistics against NumPy, on rows the test builds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carlot.operators import models as md


@pytest.fixture(scope="module")
def planted(spark):
    # Uneven scales and two correlated columns; only columns 1, 4 and 6 carry the target.
    rng = np.random.default_rng(8117)
    x = rng.uniform(-2, 2, (1400, 7)) * [1, 1.5, 1, 1, 0.8, 1, 1.2]
    x[:, 5] += 0.4 * x[:, 4]
    y = 7 - 1.7 * x[:, 1] + 4.2 * x[:, 4] + 0.6 * x[:, 6] + rng.laplace(0, 0.3, 1400)
    rows = [tuple(map(float, r)) + (float(t), i) for i, (r, t) in enumerate(zip(x, y))]
    cols = [f"x{i}" for i in range(7)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double, id long")
    return df.repartition(7), x, y, cols


def test_moments_match_numpy(planted):
    df, x, y, cols = planted
    m = md.fold_moments(df, cols, "y")[0]
    assert m.n == 1400
    np.testing.assert_allclose(m.xtx, x.T @ x, rtol=1e-10)
    np.testing.assert_allclose(m.xty, x.T @ y, rtol=1e-10)


def test_ols_and_ridge_match_closed_form(planted):
    df, x, y, cols = planted
    m = md.fold_moments(df, cols, "y")[0]
    ols = md.solve_ridge(m, 0.0)
    a = np.c_[np.ones(len(y)), x]
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    np.testing.assert_allclose(ols.intercept, want[0], rtol=1e-8)
    np.testing.assert_allclose(ols.coef, want[1:], rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(ols.coef[[1, 4, 6]], [-1.7, 4.2, 0.6], atol=0.1)
    alpha = 50.0
    xc, yc = x - x.mean(0), y - y.mean()
    ridge = md.solve_ridge(m, alpha)
    np.testing.assert_allclose(ridge.coef, np.linalg.solve(xc.T @ xc + alpha * np.eye(7), xc.T @ yc), rtol=1e-8)


def test_lasso_path_matches_coordinate_descent(planted):
    df, _, _, cols = planted
    m = md.fold_moments(df, cols, "y")[0]
    path = md.elastic_net_path(m, [0.01, 0.1, 1.0], 1.0, tol=1e-12, max_iter=100000)
    for fit, alpha in zip(path, [0.01, 0.1, 1.0]):
        cd = md.solve_elastic_net(m, alpha, 1.0, tol=1e-14)
        np.testing.assert_allclose(fit.coef, cd.coef, atol=1e-6)
    assert np.sum(np.abs(path[-1].coef) > 1e-4) < 7


def test_moments_do_not_depend_on_partitioning(planted):
    df, _, _, cols = planted
    fold = (F.col("id") % 5).cast("int")
    a = md.fold_moments(df.repartition(1), cols, "y", fold)
    b = md.fold_moments(df.repartition(13), cols, "y", fold)
    for f in range(5):
        np.testing.assert_allclose(a[f].xtx, b[f].xtx, rtol=1e-10)


def test_cv_prediction_column_equals_numpy(planted, spark):
    df, x, y, cols = planted
    folds = md.fold_moments(df, cols, "y", (F.col("id") % 5).cast("int"))
    res = md.cv_search(folds, md.ridge_candidates(md.logspace(-2, 4, 20)), md.ridge_solver)
    got = np.array([r[0] for r in df.orderBy("id").select(res.fit.predict_column(cols)).collect()])
    np.testing.assert_allclose(got, res.fit.intercept + x @ res.fit.coef, rtol=1e-9)


def test_unsolved_lasso_is_an_error(planted):
    df, _, _, cols = planted
    m = md.fold_moments(df, cols, "y")[0]
    with pytest.raises(ArithmeticError):
        md.elastic_net_path(m, [0.01], 1.0, max_iter=2)
