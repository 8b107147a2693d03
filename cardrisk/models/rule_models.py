"""Learn rule weights and calibrate rule scores, using verdicts as labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from cardrisk.analytics.evidence import with_alert_score, with_label
from cardrisk.functions.values import total
from cardrisk.models.convergence import fit_to_tolerance
from cardrisk.operators.rules import WEIGHTS
from cardrisk.schemas import DOUBLE
from cardrisk.workspace import materialize, materialize_counted


def learn_rule_weights(
    transactions: DataFrame,
    alerts: DataFrame,
    verdicts: DataFrame,
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Fit logistic regression weights for the four rules, plus an intercept.

    Weights are null unless both classes are present. The fit minimises mean log loss plus
    ``l2_penalty`` times the sum of squared rule weights. Four flags and a label have only 32
    combinations, so the data is scanned once and the optimiser runs on the aggregated counts.
    """
    codes = list(WEIGHTS)
    rule_flags = alerts.groupBy("transaction_id").agg(
        *(
            F.max(array_contains("reasons", code).cast("int")).alias(code)
            for code in codes
        )
    )
    pattern_counts = materialize(
        with_label(transactions.select("transaction_id"), verdicts, "inner")
        .join(rule_flags, "transaction_id", "left")
        .fillna(0, codes)
        .groupBy(*codes, col("is_fraud").cast("double").alias("label"))
        .count()
    )
    weights = dict.fromkeys([*codes, "intercept"])
    if pattern_counts.select("label").distinct().count() == 2:
        estimator = LogisticRegression(
            weightCol="count", regParam=2 * l2_penalty, standardization=False
        )
        vectors = VectorAssembler(inputCols=codes, outputCol="features").transform(
            pattern_counts
        )
        model = fit_to_tolerance(estimator, vectors, 1e-10)
        weights = dict(
            zip(weights, [*model.coefficients.toArray().tolist(), model.intercept])
        )

    terms = (
        struct(
            lit(term).alias("term"),
            lit(weight).cast(DOUBLE).alias("weight"),
            total(col("count") * (col(term) if term in codes else 1)).alias("examples"),
        )
        for term, weight in weights.items()
    )
    return pattern_counts.agg(array(*terms).alias("terms")).select(inline("terms"))


def calibrate_scores(
    transactions: DataFrame, alerts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Map each observed score to a non-decreasing fraud probability using isotonic regression."""
    labelled = with_label(transactions.select("transaction_id"), verdicts, "inner")
    fraud_rates, score_count = materialize_counted(
        with_alert_score(labelled, alerts)
        .groupBy("score")
        .agg(count("*").alias("examples"), count_if("is_fraud").alias("frauds"))
        .withColumn("rate", col("frauds") / col("examples"))
    )
    if not score_count:
        return fraud_rates.withColumnRenamed("rate", "probability")
    estimator = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="examples",
        predictionCol="probability",
    )
    return estimator.fit(fraud_rates).transform(fraud_rates).drop("rate")
