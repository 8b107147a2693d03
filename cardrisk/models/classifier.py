"""A fraud classifier trained on historical data and evaluated on an out-of-time holdout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cardrisk.analytics.evidence import get_latest_labels, with_alert_score, with_label
from cardrisk.folders import Folder
from cardrisk.models.convergence import fit_to_tolerance
from cardrisk.models.features import (
    MISSING_CATEGORY,
    context_features,
    row_features,
    with_context,
)
from cardrisk.schemas import DOUBLE, TEXT, build_schema
from cardrisk.sources.tables import values_to_dataframe
from cardrisk.workspace import materialize, transient_tables

PREDICTION = build_schema(transaction_id=TEXT, probability=DOUBLE)

HASHED_FEATURES = 2**16

# Training stops when the relative loss improvement or gradient norm falls below this value.
TOLERANCE = 1e-5

# Variance of the Gaussian prior on each weight. Regularization weakens as the training set grows.
_PRIOR_VARIANCE = 0.5


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression on hashed categorical features.

    Feature hashing keeps the model size fixed regardless of merchant cardinality and needs no
    vocabulary, so unseen values can be scored. Scoring supports batch and streaming DataFrames.
    """

    traits: Mapping[str, Column]
    fitted: LogisticRegressionModel

    @staticmethod
    def _vectors(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        )
        return hasher.transform(df)

    @classmethod
    def train(cls, examples: DataFrame, features: Mapping[str, Column]) -> FraudModel:
        """Fit a model on examples labelled with ``is_fraud``.

        Identical examples are aggregated into one weighted row and sorted, so the fit doesn't
        depend on input order or partitioning. One all-missing example per class is added as a
        prior, so a model can be fitted even before both classes have been observed.
        """
        label = col("is_fraud").cast("double").alias("label")
        prior_examples = values_to_dataframe(
            examples.sparkSession, "label", [0.0, 1.0]
        ).withColumns(dict.fromkeys(features, lit(MISSING_CATEGORY)))
        rows = (
            examples.withColumns(features)
            .select(label, *features)
            .unionByName(prior_examples)
        )
        weighted = (
            rows.groupBy(*rows.columns).count().sortWithinPartitions(*rows.columns)
        )
        with transient_tables():
            training_set = materialize(weighted)
            estimator = LogisticRegression(
                weightCol="count",
                regParam=1
                / (_PRIOR_VARIANCE * training_set.agg(F.sum("count")).first()[0]),
                standardization=False,
            )
            return cls(
                features,
                fit_to_tolerance(
                    estimator, cls._vectors(training_set, features), TOLERANCE
                ),
            )

    def save(self, folder: Folder) -> None:
        """Write the model to a new folder."""
        self.fitted.save(folder.path)

    @classmethod
    def load(cls, folder: Folder, features: Mapping[str, Column]) -> FraudModel:
        """Load a saved model. ``features`` must match those used for training."""
        return cls(features, LogisticRegressionModel.load(folder.path))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return the ``transaction_id`` and fraud ``probability`` for each row."""
        scored = self.fitted.transform(
            self._vectors(rows.withColumns(self.traits), self.traits)
        )
        fraud_probability = vector_to_array(col("probability"))[1]
        return scored.select("transaction_id", fraud_probability.alias("probability"))


def get_training_set_as_of(
    rows: DataFrame, verdicts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return a point-in-time training set, using only rows and verdicts from before ``cutoff``."""
    history = rows.filter(col("ingested_at") < lit(cutoff))
    return history.join(get_latest_labels(verdicts, before=cutoff), "transaction_id")


def filter_ingested_since(rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the holdout set: rows ingested at or after ``cutoff``."""
    return rows.filter(col("ingested_at") >= lit(cutoff))


def evaluate_holdout(
    transactions: DataFrame,
    alerts: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    model_folder: Folder,
) -> DataFrame:
    """Train on data from before ``cutoff``, save and reload the model, and score the holdout."""
    features = row_features() | context_features()
    rows = with_context(transactions, alerts).withColumns(features)
    rows = materialize(rows.select("transaction_id", "ingested_at", *features))
    feature_columns = {name: col(name) for name in features}
    FraudModel.train(
        get_training_set_as_of(rows, verdicts, cutoff), feature_columns
    ).save(model_folder)
    return FraudModel.load(model_folder, feature_columns).predict(
        filter_ingested_since(rows, cutoff)
    )


def held_out_quality(
    predictions: DataFrame, alerts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return a single row with the ROC AUC of the model and of the rule score.

    Both AUCs are null unless the labelled predictions contain both classes.
    """
    labelled = with_alert_score(with_label(predictions, verdicts, "inner"), alerts)
    labelled = materialize(labelled.withColumn("label", col("is_fraud").cast("double")))
    counts = labelled.agg(
        count("*").alias("examples"), count_if("is_fraud").alias("frauds")
    )
    example_count, fraud_count = counts.first()

    def compute_auc(score_column: str) -> Column:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_column)
        return lit(
            evaluator.evaluate(labelled) if 0 < fraud_count < example_count else None
        ).cast(DOUBLE)

    return counts.withColumns(
        {
            "model_auc": compute_auc("probability"),
            "rule_score_auc": compute_auc("score"),
        }
    )
