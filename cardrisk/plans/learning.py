"""Train models on historical transactions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardrisk.analytics.evidence import with_label
from cardrisk.models import classifier, rule_models, unsupervised
from cardrisk.plans import sql
from cardrisk.sources.tables import read_table, read_tables
from cardrisk.workspace import save_report, transient_tables, work_folder

# Models train on the data available at this cutoff and score later transactions.
TRAINING_CUT = datetime(2025, 9, 22, tzinfo=UTC)

_HISTORY = ("stored_transactions", "stored_alerts", "fraud_labels")


@transient_tables()
def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for the four rules from fraud labels and write them to a table."""
    weights = rule_models.learn_rule_weights(*read_tables(spark, data_dir, *_HISTORY))
    return save_report(weights, "rule_weights")


@transient_tables()
def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calibration table that maps rule scores to fraud probabilities."""
    calibration = rule_models.calibrate_scores(*read_tables(spark, data_dir, *_HISTORY))
    return save_report(calibration, "score_calibration")


# Isotonic regression: each fit is the max over lower bounds of the min pooled rate over upper bounds.
CALIBRATE_SCORES_SQL = f"""
    WITH levels AS (
        SELECT score, count(*) AS examples, count(*) FILTER (is_fraud) AS frauds
        FROM {sql.SCORED_AND_LABELLED} WHERE is_fraud IS NOT NULL GROUP BY score),
    pools AS (
        SELECT low.score AS low, high.score AS high,
            sum(high.frauds) OVER pool / sum(high.examples) OVER pool AS rate
        FROM levels low JOIN levels high ON high.score >= low.score
        WINDOW pool AS (PARTITION BY low.score ORDER BY high.score))
    SELECT score, examples, frauds, max(rate) AS probability
    FROM (
        SELECT score, examples, frauds, low, min(rate) AS rate
        FROM levels JOIN pools ON score BETWEEN low AND high GROUP BY ALL)
    GROUP BY ALL"""


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUT
) -> DataFrame:
    """Train and save a model with card history features, score the holdout, and report metrics."""
    stored, alerts, labels = read_tables(spark, data_dir, *_HISTORY)
    model_dir = work_folder(spark, "fraud_model")
    predictions = classifier.evaluate_holdout(stored, alerts, labels, cutoff, model_dir)
    with transient_tables():
        metrics = classifier.held_out_quality(predictions, alerts, labels)
        save_report(metrics, "fraud_model_quality")
    return predictions


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per stored transaction. Labels are joined for reference only."""
    stored, labels = read_tables(spark, data_dir, "stored_transactions", "fraud_labels")
    return with_label(unsupervised.anomaly_scores(stored), labels)


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five spending segments and report each segment's size and mean."""
    cards = unsupervised.card_segments(
        read_table(spark, data_dir, "stored_transactions")
    )
    save_report(unsupervised.segment_profiles(cards), "segment_profiles")
    return cards
