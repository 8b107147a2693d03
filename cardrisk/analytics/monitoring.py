"""Operational alert reports and analyst review queues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode_outer,
    grouping_id,
    least,
    lit,
    sha2,
    sort_array,
    timestamp_micros,
    when,
    zeroifnull,
)

from cardrisk.analytics.evidence import explode_reasons, with_alert_flag
from cardrisk.functions.times import (
    HOUR,
    floor_div,
    seconds_between,
    time_bucket,
    utc_day,
)
from cardrisk.functions.values import country_code, is_finite
from cardrisk.operators.groups import join_summary, top_n_per_key
from cardrisk.operators.ordering import exact_order_statistics, with_global_row_number
from cardrisk.sources.tables import conform_to_schema


def build_alert_rollup(alerts: DataFrame) -> DataFrame:
    """Count distinct alerted transactions and cards by day, reason and country, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by.
    """
    dimensions = ["alert_day", "reason", "country"]
    alert_reasons = explode_reasons(alerts).select(
        utc_day("detected_at").alias("alert_day"),
        "reason",
        country_code().alias("country"),
        "transaction_id",
        "card_id",
    )
    # A rollup of empty input has no grand total. An all-null row adds it without affecting counts.
    null_row = conform_to_schema(
        alerts.sparkSession.range(1, numPartitions=1), alert_reasons.schema
    )
    groups = (
        alert_reasons.unionByName(null_row)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count_distinct("transaction_id").alias("txn_count"),
            count_distinct("card_id").alias("card_count"),
        )
    )
    result = groups.filter((col("txn_count") > 0) | (col("depth") == 0))
    return result.select("depth", *dimensions, "txn_count", "card_count")


def detect_alert_spikes(
    alerts: DataFrame, baseline_hours: int = 24, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Compare each rule's hourly count of alerted transactions with its trailing hourly mean.

    Spikes are only flagged once the alert history covers a full baseline window.
    """
    hour = time_bucket("detected_at", HOUR)
    hourly_counts = (
        explode_reasons(alerts)
        .groupBy("reason", hour.alias("hour"))
        .agg(count_distinct("transaction_id").alias("txn_count"))
    )
    baseline_window = (
        Window.partitionBy("reason").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    baseline_total = zeroifnull(F.sum("txn_count").over(baseline_window))
    count = col("txn_count")
    has_full_baseline = col("hour") >= alerts.agg(F.min(hour)).scalar() + baseline_hours
    exceeds_threshold = (count >= min_count) & (
        count * baseline_hours > baseline_total * factor
    )
    return hourly_counts.select(
        "reason",
        timestamp_micros(col("hour") * HOUR).alias("hour_start"),
        "txn_count",
        (baseline_total / baseline_hours).alias("baseline"),
        (has_full_baseline & exceeds_threshold).alias("is_spike"),
    )


def compute_detection_latency(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the seconds from a transaction to its first alert."""
    first_alerts = alerts.groupBy("transaction_id").agg(
        F.min("detected_at").alias("detected_at")
    )
    latencies = first_alerts.join(
        stored.filter(col("event_time").isNotNull()), "transaction_id"
    ).select(
        utc_day("detected_at").alias("alert_day"),
        seconds_between("event_time", "detected_at").alias("seconds"),
    )

    def nearest_rank(percent: int):
        return lambda size: floor_div(size * percent + 99, 100)

    ranks = {f"p{percent}_seconds": nearest_rank(percent) for percent in (50, 95, 99)}
    slow_count = count_if(col("seconds") > 60).alias("over_minute")
    daily_stats = exact_order_statistics(
        latencies, ["alert_day"], "seconds", ranks, [slow_count]
    )
    return daily_stats.select(
        "alert_day", col("size").alias("txn_count"), *ranks, "over_minute"
    )


def compute_merchant_alert_rates(
    stored: DataFrame, alerts: DataFrame, min_count: int = 20
) -> DataFrame:
    """Compute each merchant's alert rate and rank those with ``min_count`` or more transactions."""
    transactions = with_alert_flag(stored.filter(col("merchant").isNotNull()), alerts)
    alerted_card = when(col("is_alerted"), col("card_id"))
    merchant_stats = transactions.groupBy("merchant").agg(
        F.count("*").alias("txn_count"),
        count_if("is_alerted").alias("alerted"),
        count_distinct(alerted_card).alias("alerted_cards"),
        (count_if("is_alerted") / F.count("*")).alias("alert_rate"),
    )
    ranked_rate = when(col("txn_count") >= min_count, col("alert_rate"))
    numbered = with_global_row_number(
        merchant_stats.withColumn("ranked_rate", ranked_rate),
        [desc_nulls_last("ranked_rate")],
    )
    ranks = (
        numbered.filter(col("ranked_rate").isNotNull())
        .groupBy("ranked_rate")
        .agg(F.min("position").alias("rate_rank"))
    )
    return join_summary(numbered, ranks, ["ranked_rate"]).drop(
        "ranked_rate", "position"
    )


def get_daily_riskiest_cards(alerts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's top cards by total score, counting each transaction's max score once."""
    transactions = (
        alerts.filter(col("card_id").isNotNull() & is_finite("score"))
        .groupBy("card_id", "transaction_id")
        .agg(
            F.max("score").alias("score"),
            utc_day(F.min("detected_at")).alias("alert_day"),
        )
    )
    card_scores = transactions.groupBy("alert_day", "card_id").agg(
        F.count("*").alias("txn_count"), F.round(F.sum("score"), 2).alias("score_total")
    )
    top_cards = top_n_per_key(
        card_scores, ["alert_day"], [desc("score_total"), asc("card_id")], top_n
    )
    return top_cards.select("alert_day", "place", "card_id", "txn_count", "score_total")


def build_review_queue(
    alerts: DataFrame, stored: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return alerted transactions without a verdict, ranked by priority, with stored details."""
    detail_columns = ["card_id", "amount", "currency", "merchant", "event_time"]
    pending = (
        alerts.withColumn("reason", explode_outer("reasons"))
        .groupBy("transaction_id")
        .agg(
            F.max("score").alias("score"),
            sort_array(collect_set("reason")).alias("reasons"),
            F.min("detected_at").alias("first_detected_at"),
        )
        .join(
            verdicts.select("transaction_id").distinct(), "transaction_id", "left_anti"
        )
        .join(
            stored.select("transaction_id", *detail_columns), "transaction_id", "left"
        )
    )
    priority_order = [desc("score"), "first_detected_at", "transaction_id"]
    return with_global_row_number(pending, priority_order, "queue_place").select(
        "queue_place", *pending.columns
    )


def _sampling_hash() -> Column:
    """Hash the transaction ID into a deterministic sort key so that sampling is reproducible."""
    return sha2("transaction_id", 256)


def sample_for_review(
    stored: DataFrame, alerts: DataFrame, rows_per_stratum: int = 20
) -> DataFrame:
    """Draw a reproducible sample of transactions, stratified by ingest day and alert status.

    ``weight`` is the number of transactions each sampled row represents.
    """
    strata = ["ingest_day", "is_alerted"]
    transactions = with_alert_flag(
        stored.select("transaction_id", utc_day("ingested_at").alias("ingest_day")),
        alerts,
    )
    size = F.count("*")
    weights = transactions.groupBy(*strata).agg(
        (size / least(size, lit(rows_per_stratum))).alias("weight")
    )
    sample = top_n_per_key(transactions, strata, [_sampling_hash()], rows_per_stratum)
    return join_summary(sample, weights, strata).select(
        "transaction_id", *strata, "weight"
    )
