"""Evaluate fraud rules against analyst verdicts and mine new candidate rules."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    bit_count,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    try_divide,
    when,
)

from cardrisk.analytics.evidence import (
    collect_alert_codes,
    hit_count_aggregates,
    precision_recall_columns,
    with_alert_score,
    with_label,
)
from cardrisk.functions.times import utc_hour_of_day
from cardrisk.functions.values import country_code, is_finite
from cardrisk.operators.ordering import with_running_sums
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.sources.tables import values_to_dataframe
from cardrisk.workspace import materialize

AMOUNT_BANDS = (0, 10, 100, 1_000, 10_000)
HOUR_BANDS = (0, 6, 12, 18)

_HIT_COUNT_COLUMNS = ("flagged", "true_hits", "false_hits")


def _bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    """Binary search the ascending ``boundaries`` for the largest one at or below ``value``."""
    if len(boundaries) == 1:
        return when(value >= boundaries[0], boundaries[0])
    middle = len(boundaries) // 2
    upper = _bucketize(value, boundaries[middle:])
    lower = _bucketize(value, boundaries[:middle])
    return when(value >= boundaries[middle], upper).otherwise(lower)


def _grand_total(df: DataFrame, col_name: str) -> Column:
    return df.agg(F.sum(col_name)).scalar()


def amount_threshold_sweep(
    transactions: DataFrame,
    verdicts: DataFrame,
    thresholds: Sequence[float] = range(500, 50_001, 500),
) -> DataFrame:
    """Compute hit counts, precision and recall for each candidate large-amount threshold.

    Each transaction is counted once, under the highest threshold it meets. Only the aggregated
    counts are then exploded to the lower thresholds.
    """
    boundaries = sorted(set(thresholds))
    labelled = with_label(transactions, verdicts).withColumn(
        "reached", _bucketize(col("amount"), boundaries)
    )
    bucket_counts = materialize(
        labelled.groupBy("reached").agg(*hit_count_aggregates())
    )
    counts = (
        bucket_counts.withColumn("threshold", explode(lit(boundaries)))
        .filter(col("threshold") <= col("reached"))
        .groupBy("threshold")
        .agg(*(F.sum(name).alias(name) for name in _HIT_COUNT_COLUMNS))
    )
    sweep = values_to_dataframe(
        transactions.sparkSession, "threshold", boundaries
    ).join(counts, "threshold", "left")
    return sweep.fillna(0).withColumns(
        precision_recall_columns(_grand_total(bucket_counts, "true_hits"))
    )


def compute_score_cutoff_curve(
    transactions: DataFrame, alerts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute precision, recall and false alarm rate with each distinct score as an inclusive cutoff."""
    labelled = with_label(
        with_alert_score(transactions.select("transaction_id"), alerts), verdicts
    )
    score_counts = labelled.groupBy(col("score").alias("cutoff")).agg(
        *hit_count_aggregates()
    )
    curve = with_running_sums(score_counts, [desc("cutoff")], _HIT_COUNT_COLUMNS)
    rates = precision_recall_columns(col("totals.true_hits"))
    rates["false_alarm_rate"] = try_divide("false_hits", "totals.false_hits")
    return curve.withColumns(rates).drop("totals")


def compute_country_fraud_rates(
    transactions: DataFrame,
    verdicts: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each country's confirmed fraud rate, lift over the overall rate and high-risk flag."""
    country_counts = materialize(
        with_label(transactions, verdicts)
        .groupBy(country_code().alias("country"))
        .agg(
            count("*").alias("txn_count"),
            count("is_fraud").alias("labelled"),
            count_if("is_fraud").alias("frauds"),
        )
    )
    overall_rate = country_counts.agg(
        try_divide(F.sum("frauds"), F.sum("labelled"))
    ).scalar()
    fraud_rate = try_divide("frauds", "labelled")
    return country_counts.filter(col("country").isNotNull()).withColumns(
        {
            "fraud_rate": fraud_rate,
            "lift": try_divide(fraud_rate, overall_rate),
            "is_listed": col("country").isin(list(settings.high_risk_countries)),
        }
    )


def evaluate_rules(
    transactions: DataFrame, alerts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute each rule's hit counts, precision, recall and number of frauds no other rule caught."""
    labelled = with_label(transactions.select("transaction_id"), verdicts)
    code_set_counts = materialize(
        labelled.join(collect_alert_codes(alerts), "transaction_id", "left")
        .groupBy("codes")
        .agg(*hit_count_aggregates())
    )
    sole_hits = when(array_size("codes") == 1, col("true_hits")).otherwise(0)
    rule_counts = (
        code_set_counts.withColumn("reason", explode("codes"))
        .groupBy("reason")
        .agg(
            *(F.sum(name).alias(name) for name in _HIT_COUNT_COLUMNS),
            F.sum(sole_hits).alias("sole_hits"),
        )
    )
    return rule_counts.withColumns(
        precision_recall_columns(_grand_total(code_set_counts, "true_hits"))
    )


def rule_overlap(alerts: DataFrame) -> DataFrame:
    """For each ordered rule pair, compute the share of the first rule's hits also flagged by the second.

    Transactions are pre-aggregated by their set of alert codes, so the overlap matrix is built
    from a table whose size depends only on the number of rules.
    """
    code_set_counts = materialize(collect_alert_codes(alerts).groupBy("codes").count())
    per_reason = code_set_counts.withColumn("reason", explode("codes"))
    overlap_count = when(
        array_contains("codes", col("other_reason")), col("count")
    ).otherwise(0)
    return (
        per_reason.withColumn("rules", per_reason.agg(collect_set("reason")).scalar())
        .withColumn("other_reason", explode(array_remove("rules", col("reason"))))
        .groupBy("reason", "other_reason")
        .agg(
            F.sum(overlap_count).alias("both_count"),
            F.sum("count").alias("reason_count"),
        )
        .withColumn("share", col("both_count") / col("reason_count"))
    )


def candidate_rules(
    transactions: DataFrame,
    verdicts: DataFrame,
    max_conditions: int = 3,
    min_frauds: int = 5,
    min_precision: float = 0.5,
) -> DataFrame:
    """Find combinations of country, merchant, amount band and hour band with a high fraud rate.

    Features that a candidate rule does not constrain are null in its row.
    """
    features = {
        "country": country_code(),
        "merchant": col("merchant"),
        "amount_band": when(
            is_finite("amount"), _bucketize(col("amount"), AMOUNT_BANDS)
        ),
        "hour_band": _bucketize(utc_hour_of_day("event_time"), HOUR_BANDS),
    }
    feature_counts = (
        with_label(transactions, verdicts, "inner")
        .groupBy(*(value.alias(name) for name, value in features.items()))
        .agg(count("*").alias("rows"), count_if("is_fraud").alias("fraud_rows"))
    )
    grouping_sets = [
        subset
        for size in range(1, max_conditions + 1)
        for subset in combinations(features, size)
    ]
    candidates = feature_counts.groupingSets(grouping_sets, *features).agg(
        bit_count(grouping_id()).alias("open_traits"),
        F.sum("rows").alias("examples"),
        F.sum("fraud_rows").alias("frauds"),
    )
    # Any null not introduced by the grouping set is a missing value, which matches no condition.
    null_count = sum(col(name).isNull().cast("int") for name in features)
    return (
        candidates.filter(null_count == col("open_traits"))
        .withColumn("precision_rate", col("frauds") / col("examples"))
        .filter(
            (col("frauds") >= min_frauds) & (col("precision_rate") >= min_precision)
        )
        .drop("open_traits")
    )
