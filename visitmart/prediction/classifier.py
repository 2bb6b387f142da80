"""Logistic regression on a few coarse features, shared by the risk models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.frames import summarize, union_all
from visitmart.storage.scratch import materialize_with_metric

_HASH_BUCKETS = 1 << 14
# L2 regularization, expressed as the precision of a normal prior on each coefficient (standard deviation 0.35).
_PRIOR_PRECISION = 8.0
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def load_weights(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load a model saved by ``Classifier.fit``."""
    return LogisticRegressionModel.read().session(spark).load(path)


@dataclass(frozen=True)
class Classifier:
    """Binary classifier defined by a boolean label column and named SQL feature expressions.

    String features are categorical and double features are numeric. Features are hashed, so a
    null or unseen value has no effect on the score.
    """

    label: str
    features: Mapping[str, str]

    def fit(self, train_df: DataFrame, path: str) -> LogisticRegressionModel:
        """Fit on the labelled rows and save the model to ``path``, which must not exist yet.

        Rows with identical features and label are aggregated into one weighted row, so the data is
        read once and the optimizer iterates over far fewer rows.
        """
        labelled_df = train_df.filter(f"{self.label} IS NOT NULL").selectExpr(
            *self._feature_columns(), f"double({self.label}) AS label", "1D AS weight"
        )
        # A pseudo-count of 0.5 per class keeps the fit defined when the data is empty or has only one class.
        prior_df = train_df.sparkSession.sql(
            "SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight"
        )
        weighted_df = summarize(
            union_all([labelled_df, prior_df]),
            labelled_df.columns[:-1],
            "sum(weight) AS weight",
        )
        weighted_df, total_weight = materialize_with_metric(weighted_df, "sum(weight)")
        model = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(self._hashed(weighted_df))
        model.save(path)
        # Reload to drop the training summary, which would cause the session to be serialized with every task.
        return load_weights(train_df.sparkSession, path)

    def score(
        self, model: LogisticRegressionModel, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``."""
        scored_df = model.transform(
            self._hashed(df.selectExpr("*", *self._feature_columns()))
        )
        return scored_df.withColumn(
            output_col, vector_to_array(scored_df["probability"])[1]
        ).selectExpr(*df.columns, output_col)

    def _feature_columns(self) -> list[str]:
        return [f"{expr} AS feature_{name}" for name, expr in self.features.items()]

    def _hashed(self, df: DataFrame) -> DataFrame:
        input_cols = [f"feature_{name}" for name in self.features]
        return FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=_HASH_BUCKETS
        ).transform(df)
