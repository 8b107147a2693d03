"""Backtest alternative settings on the feed and evaluate the rules against fraud labels."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.analytics import backtests, tuning
from cardrisk.plans import sql
from cardrisk.settings import load_versions
from cardrisk.sources.tables import read_table, read_tables


def backtest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume that each settings version would produce on the feed."""
    feed_df, settings_df = read_tables(
        spark, data_dir, "raw_transactions", "rule_settings"
    )
    return backtests.backtest_alert_volume(feed_df, load_versions(settings_df))


_UNDER_EVERY_VERSION = sql.scored_with_settings(
    f"(SELECT * FROM rule_settings LEFT JOIN {sql.with_batch_uses('raw_transactions')} ON true)"
)
BACKTEST_SETTINGS_SQL = f"""
    SELECT settings_id,
        count(*) FILTER (list_contains(reasons, 'LARGE_AMOUNT')) AS large_rows,
        count(*) FILTER (list_contains(reasons, 'HIGH_RISK_COUNTRY')) AS country_rows,
        count(*) FILTER (list_contains(reasons, 'DUPLICATE_CARD')) AS duplicate_rows,
        count(*) FILTER (list_contains(reasons, 'RAPID_TXN')) AS rapid_rows,
        count(*) FILTER (len(reasons) > 0) AS alerts, round(sum(score), 2) AS score_total
    FROM {_UNDER_EVERY_VERSION} GROUP BY settings_id"""


def backtest_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the event-time velocity rule with each version's count threshold and window."""
    feed_df, settings_df = read_tables(
        spark, data_dir, "raw_transactions", "rule_settings"
    )
    return backtests.backtest_velocity_rule(feed_df, load_versions(settings_df))


BACKTEST_VELOCITY_WINDOWS_SQL = f"""
    SELECT settings_id, count(card_id) FILTER (rapid) AS flagged_rows,
        count(DISTINCT card_id) FILTER (rapid) AS flagged_cards
    FROM (
        SELECT settings_id, card_id, coalesce(rapid_count, 5) <= count(*) OVER (
            PARTITION BY settings_id, card_id ORDER BY epoch_us(event_time)
            RANGE CAST(coalesce(window_seconds, 60) AS BIGINT) * 1000000 PRECEDING) AS rapid
        FROM rule_settings LEFT JOIN raw_transactions ON {sql.HAS_CARD_AND_TIME})
    GROUP BY settings_id"""


def trigger_interval_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the trigger interval affects the rows flagged by the two card rules."""
    return backtests.backtest_trigger_intervals(
        read_table(spark, data_dir, "raw_transactions")
    )


TRIGGER_INTERVAL_SENSITIVITY_SQL = " UNION ALL ".join(f"""
    SELECT {seconds} AS interval_seconds, count(DISTINCT batch) AS batches,
        coalesce(max(size), 0) AS largest_batch, count(*) FILTER (uses >= 2) AS duplicate_rows,
        count(card_id) FILTER (uses >= 5) AS rapid_rows
    FROM (
        SELECT card_id, {sql.interval_start("arrived_at", seconds)} AS batch,
            count(*) OVER (PARTITION BY batch) AS size,
            count(*) OVER (PARTITION BY batch, card_id) AS uses
        FROM raw_transactions)""" for seconds in (1, 5, 30, 60, 300))


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the backlog and wait times for limits of 1 to 10,000 rows per trigger."""
    return backtests.simulate_backlog(read_table(spark, data_dir, "raw_transactions"))


TOPIC_BACKLOG_SQL = """
    WITH caps AS (SELECT unnest([1, 10, 100, 1000, 10000]) AS cap),
    queue AS (
        SELECT epoch_us(arrived_at) AS arrival, CAST(floor(arrival / 5e6) AS BIGINT) + 1 AS due,
            row_number() OVER (ORDER BY arrived_at) AS n
        FROM raw_transactions),
    served AS (
        SELECT cap, due, taken, taken * 5000000 - arrival AS wait FROM (
            SELECT *, CAST(floor((n + max(due * cap - n) OVER (PARTITION BY cap ORDER BY n)) / cap)
                AS BIGINT) AS taken
            FROM caps LEFT JOIN queue ON true)),
    backlogs AS (
        SELECT cap, sum(change) OVER (PARTITION BY cap ORDER BY moment) AS waiting
        FROM (SELECT cap, unnest([due, taken]) AS moment, unnest([1, -1]) AS change FROM served))
    SELECT cap AS batch_cap, count(*) FILTER (wait > 5e6) AS delayed_rows,
        count(*) FILTER (wait > 86400e6) AS over_retention,
        (SELECT CAST(max(waiting) AS BIGINT) FROM backlogs b WHERE b.cap = s.cap) AS peak_backlog,
        avg(wait) / 1e6 AS mean_wait_seconds, max(wait) / 1e6 AS max_wait_seconds
    FROM served s GROUP BY cap"""


def amount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall for large-amount thresholds from 500 to 50,000."""
    stored_df, labels_df = read_tables(
        spark, data_dir, "stored_transactions", "fraud_labels"
    )
    return tuning.amount_threshold_sweep(stored_df, labels_df)


_HITS = """
    count(transaction_id) AS flagged, count(*) FILTER (is_fraud) AS true_hits,
    count(*) FILTER (NOT is_fraud) AS false_hits"""
_RATES = f"""
    true_hits / nullif(true_hits + false_hits, 0) AS precision_rate,
    true_hits / (SELECT nullif(count(*), 0) FROM {sql.LABELLED} WHERE is_fraud) AS recall_rate"""

AMOUNT_THRESHOLD_SWEEP_SQL = f"""
    SELECT CAST(step AS INT) AS threshold, {_HITS}, {_RATES}
    FROM range(500, 50001, 500) steps(step)
    LEFT JOIN {sql.LABELLED} ON amount >= step OR isnan(amount) GROUP BY step"""


def score_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between review volume and missed fraud at each alert score cutoff."""
    tables = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts", "fraud_labels"
    )
    return tuning.compute_score_cutoff_curve(*tables)


SCORE_CUTOFF_CURVE_SQL = f"""
    WITH scored AS {sql.SCORED_AND_LABELLED}
    SELECT cutoff, {_HITS}, {_RATES},
        false_hits / (SELECT nullif(count(*), 0) FROM scored WHERE NOT is_fraud) AS false_alarm_rate
    FROM (SELECT DISTINCT score AS cutoff FROM scored) JOIN scored ON score >= cutoff
    GROUP BY cutoff"""


def country_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confirmed fraud rate per country and flag those on the high-risk list."""
    stored_df, labels_df = read_tables(
        spark, data_dir, "stored_transactions", "fraud_labels"
    )
    return tuning.compute_country_fraud_rates(stored_df, labels_df)


COUNTRY_FRAUD_RATES_SQL = f"""
    SELECT code AS country, count(*) AS txn_count, count(is_fraud) AS labelled,
        count(*) FILTER (is_fraud) AS frauds, avg(CAST(is_fraud AS INT)) AS fraud_rate,
        fraud_rate / (SELECT nullif(avg(CAST(is_fraud AS INT)), 0) FROM {sql.LABELLED}) AS lift,
        code IN ('NG', 'RU', 'KP', 'IR', 'SY') AS is_listed
    FROM (SELECT upper(country) AS code, is_fraud FROM {sql.LABELLED})
    WHERE code IS NOT NULL GROUP BY code"""


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision, recall and number of fraud cases no other rule detected."""
    tables = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts", "fraud_labels"
    )
    return tuning.evaluate_rules(*tables)


_FIRED = f"(SELECT DISTINCT transaction_id, reason FROM {sql.ALERT_REASONS})"

RULE_PRECISION_SQL = f"""
    SELECT reason, {_HITS}, count(*) FILTER (is_fraud AND codes = 1) AS sole_hits, {_RATES}
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS codes FROM {_FIRED})
    JOIN {sql.LABELLED} USING (transaction_id) GROUP BY reason"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pair of rules fires on the same transaction."""
    return tuning.rule_overlap(read_table(spark, data_dir, "stored_alerts"))


RULE_OVERLAP_SQL = f"""
    WITH fired AS {_FIRED}
    SELECT f.reason, o.reason AS other_reason, count(b.reason) AS both_count,
        count(*) AS reason_count, both_count / reason_count AS share
    FROM fired f JOIN (SELECT DISTINCT reason FROM fired) o ON o.reason <> f.reason
    LEFT JOIN fired b ON b.transaction_id = f.transaction_id AND b.reason = o.reason
    GROUP BY f.reason, o.reason"""


def mine_candidate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of simple conditions with a high fraud rate as candidates for new rules."""
    stored_df, labels_df = read_tables(
        spark, data_dir, "stored_transactions", "fraud_labels"
    )
    return tuning.candidate_rules(stored_df, labels_df)


MINE_CANDIDATE_RULES_SQL = f"""
    SELECT country, merchant, amount_band, hour_band, count(*) AS examples,
        count(*) FILTER (is_fraud) AS frauds, frauds / examples AS precision_rate
    FROM (
        SELECT is_fraud, upper(country) AS country, merchant,
            list_max([edge FOR edge IN [0, 10, 100, 1000, 10000]
                IF edge <= amount AND isfinite(amount)]) AS amount_band,
            CAST(hour(event_time AT TIME ZONE 'UTC') // 6 * 6 AS INT) AS hour_band
        FROM {sql.LABELLED} WHERE is_fraud IS NOT NULL)
    GROUP BY CUBE (country, merchant, amount_band, hour_band)
    HAVING grouping(country, merchant, amount_band, hour_band) NOT IN (0, 15)
        AND (country IS NULL) = (grouping(country) = 1)
        AND (merchant IS NULL) = (grouping(merchant) = 1)
        AND (amount_band IS NULL) = (grouping(amount_band) = 1)
        AND (hour_band IS NULL) = (grouping(hour_band) = 1)
        AND frauds >= 5 AND frauds * 2 >= examples"""
