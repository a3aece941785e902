"""Random forests on rows the test builds, grown in one group per tree and from many."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carlot.operators import forest as fo

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.c_[rng.uniform(0, 10, (2500, 2)), rng.integers(0, 2, (2500, 2))]
    y = np.where(x[:, 0] > 4, 300, 100) + 20 * x[:, 1] * x[:, 2] + rng.normal(0, 5, 2500)
    data = [(str(i), *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "id string, a double, b double, c double, d double, y double").repartition(5).cache()


@pytest.mark.parametrize("most_rows", [1 << 17, 200])
def test_leaves_hold_the_means_of_the_rows_drawn(rows, most_rows):
    forest = fo.fit_forest(rows, FEATURES, "y", "id", 1, 15, 2, 5, 3, most_rows)
    assert (len(forest.tops[0]) > 1) == (most_rows == 200)
    said = forest.transform(rows).withColumn("key", F.xxhash64("id")).toPandas()
    assert sorted(said.id) == sorted(str(i) for i in range(2500))
    weight = fo.draws(said.key.to_numpy(), 0, 3)
    for _, leaf in said.assign(w=weight, wy=weight * said.y, n=weight > 0).groupby("prediction"):
        assert leaf.n.sum() >= 2
        np.testing.assert_allclose(leaf.wy.sum() / leaf.w.sum(), leaf.prediction.iloc[0], rtol=1e-9)


@pytest.mark.parametrize("most_rows", [1 << 17, 200])
def test_new_rows_are_predicted(rows, most_rows):
    known = F.col("id").cast("int") % 5 > 0
    forest = fo.fit_forest(rows.where(known), FEATURES, "y", "id", 30, 15, 2, 5, 3, most_rows)
    said = forest.transform(rows.where(~known)).toPandas()
    assert len(said) == 500 and np.corrcoef(said.y, said.prediction)[0, 1] ** 2 > 0.95
    low, high = rows.where(known).agg(F.min("y"), F.max("y")).first()
    assert said.prediction.between(low, high).all()


@pytest.mark.parametrize("n, nodes", [(4, 1), (5, 3)])
def test_few_rows_are_not_split(n, nodes):
    codes, y = np.arange(n, dtype=np.uint8)[:, None], np.array([1.0, 1, 9, 9, 9][:n])
    limits = fo.Limits(15, 2, 5, 1, 0)
    assert len(fo.grow(codes, np.ones(n), y, 0, np.random.default_rng(0), limits)) == nodes
