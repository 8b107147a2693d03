"""Detect fraud patterns in each card's transaction history."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.analytics import history, patterns
from cardrisk.plans import sql
from cardrisk.sources.tables import read_table, read_tables

_TIMELINE = f"(SELECT *, epoch_us(event_time) AS t FROM stored_transactions WHERE {sql.HAS_CARD_AND_TIME})"


def _preceding_window_sql(seconds: int) -> str:
    frame = f"RANGE BETWEEN {seconds * 1_000_000} PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY card_id ORDER BY t {frame})"


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rule and model features for each stored transaction from its card's prior activity."""
    return history.build_card_history_features(
        read_table(spark, data_dir, "stored_transactions")
    )


CARD_HISTORY_FEATURES_SQL = f"""
    SELECT transaction_id, count(*) {_preceding_window_sql(3_600)} AS count_1h,
        count(*) {_preceding_window_sql(86_400)} AS count_24h, count(*) {_preceding_window_sql(604_800)} AS count_7d,
        count(DISTINCT upper(country)) {_preceding_window_sql(86_400)} AS countries_24h,
        avg(if({sql.IS_PAYMENT}, amount, NULL)) {_preceding_window_sql(604_800)} AS mean_amount_7d,
        (t - max(t) OVER (PARTITION BY card_id ORDER BY t
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 AS seconds_since_last
    FROM {_TIMELINE}"""


def unusual_for_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new transactions whose amount or country is anomalous given the card's history."""
    feed, stored = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    return history.find_card_anomalies(feed, stored)


UNUSUAL_FOR_CARD_SQL = f"""
    WITH usual AS (
        SELECT card_id, {sql.CURRENCY} AS code, median(amount) AS usual_amount
        FROM stored_transactions WHERE {sql.IS_PAYMENT} GROUP BY ALL HAVING count(*) >= 5),
    visited AS (
        SELECT card_id, list(upper(country)) AS countries
        FROM stored_transactions GROUP BY ALL HAVING count(*) >= 5)
    SELECT transaction_id, card_id, amount, country, usual_amount,
        coalesce(isfinite(amount) AND amount > 10 * usual_amount, false) AS high_amount,
        coalesce(country IS NOT NULL AND NOT list_contains(countries, upper(country)), false)
            AS new_country
    FROM (SELECT *, {sql.CURRENCY} AS code FROM raw_transactions)
    LEFT JOIN usual USING (card_id, code) LEFT JOIN visited USING (card_id)
    WHERE high_amount OR new_country"""


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect smaller payments that together reach the large-amount threshold within a minute."""
    return patterns.detect_split_payments(
        read_table(spark, data_dir, "stored_transactions")
    )


SPLIT_PAYMENTS_SQL = f"""
    SELECT transaction_id, card_id, code AS currency, event_time,
        count(*) OVER recent AS window_count, round(sum(amount) OVER recent, 2) AS window_total
    FROM (SELECT *, {sql.CURRENCY} AS code FROM {_TIMELINE} WHERE amount > 0 AND amount < 10000)
    WINDOW recent AS (PARTITION BY card_id, code ORDER BY t RANGE 60000000 PRECEDING)
    QUALIFY window_count >= 2 AND window_total >= 10000"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate charges with the same card, merchant and amount within a minute."""
    return patterns.detect_double_charges(
        read_table(spark, data_dir, "stored_transactions")
    )


DOUBLE_CHARGES_SQL = f"""
    SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, card_id, merchant, amount,
        (t - lag(t) OVER alike) / 1e6 AS gap_seconds
    FROM {_TIMELINE} WHERE merchant IS NOT NULL AND {sql.IS_PAYMENT}
    WINDOW alike AS (
        PARTITION BY card_id, merchant, amount, {sql.CURRENCY} ORDER BY t, transaction_id)
    QUALIFY gap_seconds <= 60"""


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large payments that follow a series of small test payments on the same card."""
    return patterns.detect_card_testing(
        read_table(spark, data_dir, "stored_transactions")
    )


CARD_TESTING_SQL = f"""
    SELECT big.transaction_id, big.card_id, big.amount, big.event_time, count(*) AS trials,
        min(tiny.event_time) AS first_trial_time
    FROM {_TIMELINE} big JOIN {_TIMELINE} tiny
        ON tiny.card_id = big.card_id AND big.t - tiny.t BETWEEN 1 AND 600000000
    WHERE big.amount >= 10000 AND isfinite(big.amount) AND tiny.amount > 0 AND tiny.amount < 10
    GROUP BY ALL HAVING count(*) >= 3"""


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where multiple cards were used shortly before confirmed fraud."""
    stored, labels = read_tables(spark, data_dir, "stored_transactions", "fraud_labels")
    return patterns.find_common_purchase_points(stored, labels)


COMMON_PURCHASE_POINTS_SQL = f"""
    WITH uses AS (SELECT * FROM {_TIMELINE} LEFT JOIN {sql.LABELS} USING (transaction_id))
    SELECT merchant, count(DISTINCT card_id) AS card_count,
        count(DISTINCT card_id) FILTER (defrauded) AS victims, victims / card_count AS victim_rate
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM uses later WHERE later.is_fraud AND later.card_id = visit.card_id
                AND later.t - visit.t BETWEEN 1 AND 14 * 86400000000) AS defrauded
        FROM uses visit WHERE merchant IS NOT NULL AND is_fraud IS NOT true)
    GROUP BY merchant HAVING victims >= 3"""
