"""Price models stored together with all that scoring needs.

A package is a folder: ``encodings`` and ``statistics`` as tables, ``trees`` for a model of Spark ML, and
``metadata``, one JSON text with the fitted preparation, feature order, parameters and test metrics.  The
metadata is written last, so a package that was interrupted can't be loaded.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators import features as fe
from carlot.operators.models import LinearFit
from carlot.operators.quality import describe_columns


@dataclass
class PriceModel:
    """A fitted model with the preparation of its features."""
    name: str
    state: fe.FeatureState
    fit: LinearFit | Model
    params: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)

    def predict(self, features: DataFrame, column: str = "predicted") -> DataFrame:
        """Prepared rows with a predicted price.  Models of Spark ML read the vector column ``features``."""
        if isinstance(self.fit, LinearFit):
            return features.withColumn(column, self.fit.predict_column(self.state.feature_names))
        return self.fit.transform(features).withColumnRenamed("prediction", column)

    def score(self, listings: DataFrame, column: str = "predicted") -> DataFrame:
        """Listing rows with their features and a predicted price."""
        vector = None if isinstance(self.fit, LinearFit) else "features"
        return self.predict(fe.transform_features(listings, self.state, vector_col=vector), column)


def save_model(model: PriceModel, train: DataFrame, path: str) -> None:
    """Write a package to the new folder ``path``, with statistics of the features in the prepared rows ``train``."""
    spark = train.sparkSession
    spark.read.parquet(model.state.encodings).write.parquet(f"{path}/encodings")
    describe_columns(train, model.state.feature_names).write.parquet(f"{path}/statistics")
    linear = isinstance(model.fit, LinearFit)
    if not linear:
        PipelineModel([model.fit]).write().save(f"{path}/trees")
    metadata = {"name": model.name, "params": model.params, "metrics": model.metrics, "state": asdict(model.state),
                "linear": json.loads(model.fit.to_json()) if linear else None}
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> PriceModel:
    """The model of a package.  Its predictions equal those before saving to the last bit."""
    stored = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    linear = stored["linear"]
    if linear:
        fit = LinearFit(np.array(linear["coef"]), linear["intercept"], linear["params"])
    else:
        fit = PipelineModel.load(f"{path}/trees").stages[0]
    state = replace(fe.FeatureState(**stored["state"]), encodings=f"{path}/encodings")
    return PriceModel(stored["name"], state, fit, stored["params"], stored["metrics"])


def error_metrics(predictions: DataFrame) -> dict:
    """R², MAE, RMSE and MAPE of ``actual`` against ``predicted``; None where no row allows one."""
    error = F.col("actual") - F.col("predicted")
    mean_square = F.avg(error * error)
    return predictions.agg(
        F.when(F.var_pop("actual") > 0, 1 - mean_square / F.var_pop("actual")).alias("r2"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(mean_square).alias("rmse"),
        (100 * F.avg(F.abs(error) / F.nullif(F.abs("actual"), F.lit(0.0)))).alias("mape")).first().asDict()
