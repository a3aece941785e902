"""Exact quantiles against numpy, and sampled predictions against a calculation by hand."""

import random

import numpy as np
import pytest

from carlot.operators import sampling
from carlot.operators.quality import exact_quantiles


def test_quantiles_equal_numpy_with_ties_and_without(spark):
    draw = random.Random(41)
    groups = {"distinct": [draw.random() * 1e6 for _ in range(3000)], "ties": [float(draw.randrange(7)) for _ in range(3000)],
              "two": [1.0, 4.0], "one": [5.0], None: [float(draw.randrange(500)) for _ in range(999)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("empty", None)]
    draw.shuffle(rows)
    probs = [0.0, 0.025, 0.25, 0.5, 0.9, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, value double"), ["g"], probs).collect()
    assert {r.g: list(r)[1:] for r in found} == {g: pytest.approx(np.quantile(v, probs).tolist()) for g, v in groups.items()}


SAMPLER = ("model_name string, feature_names array<string>, feature_defaults array<double>, feature_means array<double>, "
           "feature_stds array<double>, hidden_weights array<double>, hidden_bias array<double>, output_weights array<double>, "
           "output_bias double, dropout double, target_mean double, target_std double")


def net(name, dropout):
    return (name, ["mileage", "year"], [100.0, 2010.0], [50.0, 2000.0], [50.0, 10.0], [1.0, 0.0, -1.0, 2.0], [0.5, 0.0],
            [2.0, 1.0], 1.0, dropout, 1000.0, 10.0)


def test_samples_without_dropout_equal_a_calculation_by_hand(spark):
    cars = spark.createDataFrame([("a", 150, 2020), ("b", None, None), ("c", 0, 2000)], "id string, mileage int, year int")
    found = sampling.score_samples(cars, spark.createDataFrame([net("plain", 0.0)], SAMPLER), samples=2).collect()
    # a: scaled inputs 2 and 2, hidden units 2.5 and 2, output 5 + 2 + 1 = 8.  b: 1 and 1, 1.5 and 1.  c: -1 and 0, 0 and 1.
    assert sorted((r.id, r.sample, r.prediction) for r in found) == [
        ("a", 0, 1080.0), ("a", 1, 1080.0), ("b", 0, 1050.0), ("b", 1, 1050.0), ("c", 0, 1020.0), ("c", 1, 1020.0)]


def test_samples_vary_but_reruns_agree(spark):
    cars = spark.range(400).selectExpr("cast(id as string) id", "150 mileage", "2020 year")
    nets = spark.createDataFrame([net("a", 0.25), net("b", 0.25)], SAMPLER)
    one, two = (sampling.score_samples(cars.repartition(n), nets, samples=10).collect() for n in (1, 5))
    assert sorted(one) == sorted(two) and len(one) == 400 * 2 * 10
    values = [r.prediction for r in one]
    assert len(set(values)) == 4 and abs(np.mean(values) - 1080) < 3
    assert {(r.id, r.sample): r.prediction for r in one if r.model_name == "a"} != {
        (r.id, r.sample): r.prediction for r in one if r.model_name == "b"}
