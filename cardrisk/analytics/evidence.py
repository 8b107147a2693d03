"""What is known about each transaction: the analysts' verdict and the alerts it raised.

Verdicts and alerts both repeat, so each is reduced to one row per id before any join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sort_array,
    try_divide,
    unix_micros,
)

from cardrisk.functions.values import is_finite


def get_latest_labels(verdicts: DataFrame, before: datetime | None = None) -> DataFrame:
    """Each id's latest verdict as ``is_fraud``; fraud wins a tie. ``before`` hides later ones."""
    if before is not None:
        verdicts = verdicts.filter(col("labelled_at") < lit(before))
    # One integer instead of a (time, verdict) struct keeps this a hash aggregate.
    recency = unix_micros("labelled_at") * 2 + col("is_fraud").cast("int")
    return verdicts.groupBy("transaction_id").agg(
        max_by("is_fraud", recency).alias("is_fraud")
    )


def with_label(rows: DataFrame, verdicts: DataFrame, how: str = "left") -> DataFrame:
    """Add ``is_fraud``, which is null without a verdict."""
    return rows.join(get_latest_labels(verdicts), "transaction_id", how)


def with_alert_flag(rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``is_alerted``: whether the transaction has any alert."""
    alerted = (
        alerts.select("transaction_id").distinct().withColumn("is_alerted", lit(True))
    )
    return rows.join(alerted, "transaction_id", "left").fillna({"is_alerted": False})


def with_alert_score(rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``score``: the greatest finite score among the transaction's alerts, or 0."""
    best = (
        alerts.filter(is_finite("score"))
        .groupBy("transaction_id")
        .agg(F.max("score").alias("score"))
    )
    return rows.join(best, "transaction_id", "left").fillna({"score": 0.0})


def explode_reasons(alerts: DataFrame) -> DataFrame:
    """One row per alert and non-null code in its reasons, as ``reason``."""
    return alerts.withColumn("reason", explode("reasons")).filter(
        col("reason").isNotNull()
    )


def collect_alert_codes(alerts: DataFrame) -> DataFrame:
    """Per alerted id, the sorted set of ``codes`` over its alerts: at most one entry per rule."""
    codes = sort_array(collect_set("reason")).alias("codes")
    return explode_reasons(alerts).groupBy("transaction_id").agg(codes)


def hit_count_aggregates() -> list[Column]:
    """Aggregates over flagged rows: all of them, those labelled fraud, those labelled honest."""
    return [
        count("*").alias("flagged"),
        count_if("is_fraud").alias("true_hits"),
        count_if(~col("is_fraud")).alias("false_hits"),
    ]


def precision_recall_columns(all_frauds: Column) -> dict[str, Column]:
    """Precision and recall from ``hit_counts``. A rate is null if its divisor is 0."""
    return {
        "precision_rate": try_divide("true_hits", col("true_hits") + col("false_hits")),
        "recall_rate": try_divide("true_hits", all_frauds),
    }
