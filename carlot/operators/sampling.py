"""Price predictions of stochastic networks, drawn several times per listing.

A network has one hidden layer of rectified units, of which each draw leaves out a random share (dropout
that stays on while predicting).  Whether a unit takes part follows from a hash of the listing, the model,
the draw and the unit, so reruns and other partitions give the same samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Listings whose units are drawn in one numpy operation.
ROWS = 4096


def _uniform(key: np.ndarray, number: int) -> np.ndarray:
    """A number in [0, 1) for each 64-bit key and every unit: columns belong to units."""
    x = key[:, None] + np.arange(1, number + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def hidden_units(inputs: np.ndarray, model: dict) -> np.ndarray:
    """Outputs of all hidden units for rows of inputs; NaN takes the input's default."""
    inputs = np.where(np.isnan(inputs), model["feature_defaults"], inputs)
    scaled = (inputs - np.array(model["feature_means"])) / np.array(model["feature_stds"])
    weights = np.array(model["hidden_weights"]).reshape(len(model["hidden_bias"]), -1)
    return np.maximum(scaled @ weights.T + model["hidden_bias"], 0)


def score_samples(cars: DataFrame, samplers: DataFrame, id: str = "id", samples: int = 20, seed: int = 0) -> DataFrame:
    """``(id, model_name, sample, prediction)``: ``samples`` prices of each listing by each model in ``samplers``.

    ``samplers`` has a row per trained model with its input columns, scaling, weights and dropout, and comes to
    the driver; listings never do.  Missing inputs take the model's defaults.
    """
    models = [r.asDict() for r in samplers.orderBy("model_name").collect()]
    names = sorted({c for m in models for c in m["feature_names"]})
    rows = cars.select(F.col(id).alias("id"), F.xxhash64(id, F.lit(seed)).alias("key"), *[F.col(c).cast("double") for c in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, ROWS) for k in range(0, len(whole), ROWS)):
                columns = {c: batch[c].to_numpy(zero_copy_only=False).astype(float) for c in names}
                key = batch["key"].to_numpy().view(np.uint64)
                for model in models:
                    units = hidden_units(np.stack([columns[c] for c in model["feature_names"]], 1), model)
                    name = np.uint64(int.from_bytes(model["model_name"].encode()[-8:].rjust(8), "little"))
                    for sample in range(samples):
                        draw = _uniform(key ^ (name + np.uint64(sample) * np.uint64(0xD1342543DE82EF95)), units.shape[1])
                        kept = np.where(draw < model["dropout"], 0, units) / (1 - model["dropout"])
                        price = (kept @ np.array(model["output_weights"]) + model["output_bias"]) \
                            * model["target_std"] + model["target_mean"]
                        yield pa.RecordBatch.from_arrays(
                            [batch["id"], pa.array([model["model_name"]] * len(batch)),
                             pa.array(np.full(len(batch), sample, np.int32)), pa.array(price)],
                            ["id", "model_name", "sample", "prediction"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, model_name string, sample int, prediction double").withColumnRenamed("id", id)
