"""Unsupervised models for transaction anomaly scoring and card segmentation."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, log1p, stddev_pop

from cardrisk.functions.values import country_code, is_valid_amount
from cardrisk.models.convergence import fit_to_tolerance
from cardrisk.models.features import row_features
from cardrisk.operators.groups import join_summary
from cardrisk.workspace import materialize

ANOMALY_FEATURES = ("amount_band", "hour_of_day", "country_code")
BEHAVIOUR_FEATURES = ("log_count", "mean_log_amount", "away_share")

# Standard deviations below this are floating-point noise caused by summation order.
_SPREAD_EPSILON = 1e-12


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return an ``anomaly_score`` for each ``transaction_id``. Rarer feature values score higher.

    The score is the negative log likelihood under one histogram per feature (Goldstein and Dengel,
    "Histogram-based Outlier Score", 2012). All histograms are computed in a single pass.
    """
    features = row_features()
    rows = transactions.select(
        "transaction_id", *(features[name].alias(name) for name in ANOMALY_FEATURES)
    )
    grouped = rows.unpivot([], list(ANOMALY_FEATURES), "trait", "value").groupBy(
        "trait", "value"
    )
    histograms = materialize(grouped.count())
    total_rows = histograms.agg(F.sum("count") / len(ANOMALY_FEATURES)).scalar()
    for name in ANOMALY_FEATURES:
        feature_scores = histograms.filter(col("trait") == name).select(
            col("value").alias(name),
            log(total_rows / col("count")).alias(f"{name}_surprise"),
        )
        rows = join_summary(rows, feature_scores, [name])
    score = reduce(add, (col(f"{name}_surprise") for name in ANOMALY_FEATURES))
    return rows.select("transaction_id", score.alias("anomaly_score"))


def card_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Compute each card's log payment count, mean log amount and share outside its main country."""
    country_totals = (
        transactions.filter(col("card_id").isNotNull() & is_valid_amount())
        .groupBy("card_id", country_code())
        .agg(count("*").alias("rows"), F.sum(log1p("amount")).alias("log_amounts"))
    )
    payment_count = F.sum("rows")
    return country_totals.groupBy("card_id").agg(
        log(payment_count).alias("log_count"),
        (F.sum("log_amounts") / payment_count).alias("mean_log_amount"),
        ((payment_count - F.max("rows")) / payment_count).alias("away_share"),
    )


def card_segments(
    transactions: DataFrame, num_segments: int = 5, num_inits: int = 2
) -> DataFrame:
    """Return each card's behaviour features and its k-means ``segment``.

    Features are scaled to unit variance for clustering, and constant features are excluded. K-means
    can converge to a poor local optimum, so the best of ``num_inits`` seeded runs is used.
    """
    cards = materialize(card_behaviour_features(transactions))
    stddevs = zip(
        BEHAVIOUR_FEATURES, cards.agg(*map(stddev_pop, BEHAVIOUR_FEATURES)).first()
    )
    scaled_features = [
        col(name) / stddev
        for name, stddev in stddevs
        if (stddev or 0) > _SPREAD_EPSILON
    ]
    if not scaled_features:
        return cards.withColumn("segment", lit(0))
    scaled = cards.withColumn("features", array_to_vector(array(*scaled_features)))
    estimator = KMeans(k=num_segments, predictionCol="segment")
    models = [
        fit_to_tolerance(estimator.setSeed(seed), scaled, 0.01)
        for seed in range(num_inits)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).drop("features")


def segment_profiles(cards: DataFrame) -> DataFrame:
    """Return the card count and the mean of each behaviour feature per segment."""
    means = (avg(name).alias(name) for name in BEHAVIOUR_FEATURES)
    return cards.groupBy("segment").agg(count("*").alias("cards"), *means)
