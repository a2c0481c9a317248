"""Logistic regression classifier shared by the prediction jobs: train, save, load, score and evaluate."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallydock.runtime import materialize
from tallydock.sources.store import TableStore


@dataclass(frozen=True)
class Classifier:
    """Binary classifier where ``label`` names the boolean target column and ``probability`` the output column.

    String and boolean features are treated as categorical. They are hashed, so unseen categories and nulls
    contribute nothing to the score.
    """

    name: str
    features: Sequence[str]
    label: str
    probability: str

    def train(self, train_df: DataFrame, store: TableStore) -> str:
        """Fit the model, save it to a new directory in the store and return its path."""
        # Collapse duplicate examples into one weighted row. Add one row with null features per class so the fit
        # is well-defined when the training set is empty or has only one class.
        weighted = train_df.groupBy(
            *self.features, F.col(self.label).cast("double").alias("label")
        ).count()
        prior = store.spark.range(0, 2, 1, 1).selectExpr(
            "double(id) AS label", "1L AS count"
        )
        stages = [
            FeatureHasher(
                inputCols=list(self.features), outputCol="features", numFeatures=2**14
            ),
            LogisticRegression(weightCol="count", regParam=0.01, maxIter=50, tol=1e-4),
        ]
        training_data = materialize(
            weighted.unionByName(prior, allowMissingColumns=True), "examples"
        )
        model = Pipeline(stages=stages).fit(training_data)
        model_path = f"{store.root}/_models/{self.name}/{uuid.uuid4().hex}"
        model.save(model_path)
        return model_path

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Load a saved model and add its predicted probability as a column."""
        scored = PipelineModel.load(model_path).transform(df)
        return scored.select(
            *df.columns,
            vector_to_array(F.col("probability"))[1].alias(self.probability),
        )

    def train_and_score(
        self, train_df: DataFrame, holdout_df: DataFrame, store: TableStore
    ) -> DataFrame:
        """Train, score ``holdout_df`` with the saved model, publish the scores and report evaluation metrics."""
        model_path = self.train(train_df, store)
        scores = store.publish(
            f"{self.name}_scores",
            self.score(holdout_df, model_path).drop(*self.features),
        )
        store.report(
            self.name,
            {
                "model": model_path,
                **compute_roc_summary(scores, self.label, self.probability),
            },
        )
        return scores


def compute_roc_summary(
    scores: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the labelled row count and ROC AUC. The AUC is None unless both classes are present.

    Probabilities are rounded to four decimal places, so the curve has at most 10,001 points regardless of row count.
    """
    histogram = scores.groupBy(F.round(probability_col, 4).alias("threshold")).agg(
        F.count_if(label_col).cast("double").alias("hits"),
        F.count_if(~F.col(label_col)).cast("double").alias("misses"),
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy("threshold")) - F.col("misses") / 2
    )
    metrics = histogram.withColumn("outranked", negatives_below).selectExpr(
        "bigint(zeroifnull(sum(hits + misses))) AS labelled_rows",
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc",
    )
    return metrics.first().asDict()
