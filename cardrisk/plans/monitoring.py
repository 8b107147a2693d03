"""Alert monitoring reports and analyst review queues."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.analytics import monitoring
from cardrisk.plans import sql
from cardrisk.sources.tables import read_table, read_tables


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerted transactions and cards by day, reason and country, with subtotals."""
    return monitoring.build_alert_rollup(read_table(spark, data_dir, "stored_alerts"))


ALERT_ROLLUP_SQL = f"""
    SELECT CAST(3 - bit_count(grouping(alert_day, reason, country)) AS INT) AS depth,
        alert_day, reason, country,
        count(DISTINCT transaction_id) AS txn_count, count(DISTINCT card_id) AS card_count
    FROM (
        SELECT {sql.day("detected_at")} AS alert_day, reason, upper(country) AS country,
            transaction_id, card_id
        FROM {sql.ALERT_REASONS})
    GROUP BY ROLLUP (alert_day, reason, country)"""


def alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's hourly alert count with its trailing 24-hour baseline and flag spikes."""
    return monitoring.detect_alert_spikes(read_table(spark, data_dir, "stored_alerts"))


ALERT_SPIKES_SQL = f"""
    SELECT reason, hour_start, txn_count, earlier / 24 AS baseline,
        txn_count >= 5 AND txn_count * 8 > earlier AND epoch(hour_start) >= 86400 + (
            SELECT epoch({sql.interval_start("min(detected_at)", 3600)}) FROM stored_alerts
        ) AS is_spike
    FROM (
        SELECT *, coalesce(sum(txn_count) OVER (PARTITION BY reason ORDER BY epoch(hour_start)
            RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING), 0) AS earlier
        FROM (
            SELECT reason, {sql.interval_start("detected_at", 3600)} AS hour_start,
                count(DISTINCT transaction_id) AS txn_count
            FROM {sql.ALERT_REASONS} GROUP BY ALL))"""


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the latency from a transaction to its first alert."""
    alerts, stored = read_tables(
        spark, data_dir, "stored_alerts", "stored_transactions"
    )
    return monitoring.compute_detection_latency(alerts, stored)


DETECTION_LATENCY_SQL = f"""
    SELECT alert_day, count(*) AS txn_count,
        list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_seconds,
        list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_seconds,
        list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_seconds,
        count(*) FILTER (delay > 60) AS over_minute
    FROM (
        SELECT {sql.day("min(detected_at)")} AS alert_day,
            (epoch_us(min(detected_at)) - epoch_us(event_time)) / 1e6 AS delay
        FROM stored_alerts JOIN stored_transactions USING (transaction_id)
        WHERE event_time IS NOT NULL GROUP BY transaction_id, event_time)
    GROUP BY alert_day"""


def merchant_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by the fraction of their transactions that raise alerts."""
    stored, alerts = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts"
    )
    return monitoring.compute_merchant_alert_rates(stored, alerts)


MERCHANT_ALERT_RATES_SQL = f"""
    SELECT *, CASE WHEN txn_count >= 20 THEN
        rank() OVER (PARTITION BY txn_count >= 20 ORDER BY alert_rate DESC) END AS rate_rank
    FROM (
        SELECT merchant, count(*) AS txn_count, count(*) FILTER (hit) AS alerted,
            count(DISTINCT card_id) FILTER (hit) AS alerted_cards, alerted / txn_count AS alert_rate
        FROM (SELECT *, {sql.IS_ALERTED} AS hit FROM stored_transactions)
        WHERE merchant IS NOT NULL GROUP BY merchant)"""


def riskiest_cards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cards per day by total alert score."""
    return monitoring.get_daily_riskiest_cards(
        read_table(spark, data_dir, "stored_alerts")
    )


RISKIEST_CARDS_DAILY_SQL = f"""
    SELECT alert_day, CAST(row_number() OVER (
            PARTITION BY alert_day ORDER BY round(sum(best), 2) DESC, card_id) AS INT) AS place,
        card_id, count(*) AS txn_count, round(sum(best), 2) AS score_total
    FROM (
        SELECT card_id, max(score) AS best, {sql.day("min(detected_at)")} AS alert_day
        FROM stored_alerts WHERE card_id IS NOT NULL AND isfinite(score)
        GROUP BY card_id, transaction_id)
    GROUP BY alert_day, card_id QUALIFY place <= 20"""


def alert_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled alerted transactions, ranked by review priority."""
    tables = read_tables(
        spark, data_dir, "stored_alerts", "stored_transactions", "fraud_labels"
    )
    return monitoring.build_review_queue(*tables)


ALERT_REVIEW_QUEUE_SQL = """
    SELECT row_number() OVER (
            ORDER BY score DESC, first_detected_at, transaction_id) AS queue_place,
        transaction_id, score, reasons, first_detected_at,
        card_id, amount, currency, merchant, event_time
    FROM (
        SELECT transaction_id, max(score) AS score, min(detected_at) AS first_detected_at,
            list_sort(list_distinct(flatten(list(reasons)))) AS reasons
        FROM stored_alerts ANTI JOIN fraud_labels USING (transaction_id) GROUP BY transaction_id)
    LEFT JOIN stored_transactions USING (transaction_id)"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted transaction sample stratified by day and alert status."""
    stored, alerts = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts"
    )
    return monitoring.sample_for_review(stored, alerts)


REVIEW_SAMPLE_SQL = f"""
    SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
    FROM (
        SELECT transaction_id, {sql.day("ingested_at")} AS ingest_day,
            {sql.IS_ALERTED} AS is_alerted
        FROM stored_transactions)
    WINDOW stratum AS (PARTITION BY ingest_day, is_alerted)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(transaction_id)) <= 20"""
