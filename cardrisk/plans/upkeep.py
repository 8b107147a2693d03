"""Audit the feed and the stores, and run maintenance jobs on copies of the stores."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardrisk.analytics import audits, drift
from cardrisk.jobs import maintenance
from cardrisk.operators import reads
from cardrisk.plans import sql
from cardrisk.schemas import ALERT_FIELDS, TRANSACTION_FIELDS, build_schema
from cardrisk.settings import RuleSettings
from cardrisk.sources.stores import DailyStore, ParquetStore, Stores
from cardrisk.sources.tables import read_table, read_tables
from cardrisk.workspace import save_report, work_folder

TIGHTENED = RuleSettings(
    amount_threshold=5_000.0, high_risk_countries=("KP", "IR", "SY"), rapid_count=3
)


def _alert_store_copy(
    spark: SparkSession, data_dir: str, job_name: str
) -> ParquetStore:
    alerts_df = read_table(spark, data_dir, "stored_alerts")
    return ParquetStore.copy_of(alerts_df, work_folder(spark, job_name))


def repair_missing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts lost when a job stopped between its transaction and alert writes."""
    stored_df = read_table(spark, data_dir, "stored_transactions")
    alert_store = _alert_store_copy(spark, data_dir, "repair_missing_alerts")
    return maintenance.repair_alerts(stored_df, alert_store).select(
        *ALERT_FIELDS, "ingested_at"
    )


_STORED_BATCHES = sql.with_batch_uses(
    "(SELECT * FROM stored_transactions WHERE ingested_at IS NOT NULL)", "ingested_at"
)
REPAIR_MISSING_ALERTS_SQL = f"""
    SELECT {sql.ALERT_COLUMNS}, ingested_at FROM {sql.scored(_STORED_BATCHES)}
    WHERE len(reasons) > 0 AND NOT {sql.IS_ALERTED}"""


def rescore_alert_store(
    spark: SparkSession, data_dir: str, settings: RuleSettings = TIGHTENED
) -> DataFrame:
    """Rescore the alert store with new settings and return the inserts, updates and deletes."""
    stored_df = read_table(spark, data_dir, "stored_transactions")
    alert_store = _alert_store_copy(spark, data_dir, "rescore_alert_store")
    changes_df = maintenance.rescore_alerts(stored_df, alert_store, settings)
    return changes_df.select("transaction_id", "change_kind", "reasons", "score")


RESCORE_ALERT_STORE_SQL = f"""
    SELECT * FROM (
        SELECT transaction_id, CASE
            WHEN NOT {sql.IS_ALERTED} THEN if(len(reasons) > 0, 'insert', NULL)
            WHEN len(reasons) = 0 THEN 'delete'
            WHEN EXISTS (
                SELECT 1 FROM stored_alerts a
                WHERE a.transaction_id = t.transaction_id AND a.reasons IS DISTINCT FROM t.reasons)
            THEN 'update' END AS change_kind, reasons, score
        FROM {sql.scored(_STORED_BATCHES, sql.row_rules("5000", "['KP', 'IR', 'SY']"), "3")} t)
    WHERE change_kind IS NOT NULL"""


def compact_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert store, keeping the latest alert for each transaction."""
    return maintenance.compact_alerts(
        _alert_store_copy(spark, data_dir, "compact_alert_store")
    )


COMPACT_ALERT_STORE_SQL = f"""
    SELECT *, min(detected_at) OVER same_id AS first_detected_at, count(*) OVER same_id AS copies
    FROM stored_alerts WINDOW same_id AS (PARTITION BY transaction_id)
    QUALIFY row_number() OVER (same_id ORDER BY detected_at DESC, score DESC, {sql.ALERT_COLUMNS}) = 1"""


def partition_stores_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition copies of both stores by day, save their latest pages and return partition stats."""
    tables = read_tables(spark, data_dir, "stored_transactions", "stored_alerts")
    stores = Stores.under(
        work_folder(spark, "stores_by_day"), build_schema()
    ).starting_with(*tables)

    def partition_store(name: str, store: DailyStore, get_page: Callable) -> DataFrame:
        partition_stats_df = maintenance.partition_by_day(store)
        save_report(get_page(store.read_newest(reads.DEFAULT_LIMIT)), f"newest_{name}")
        return partition_stats_df.select(lit(name).alias("store"), "*")

    transaction_stats_df = partition_store(
        "transactions", stores.transactions, reads.list_transactions
    )
    return transaction_stats_df.union(
        partition_store("alerts", stores.alerts, reads.list_alerts)
    )


PARTITION_STORES_BY_DAY_SQL = f"""
    SELECT store, {sql.day("time")} AS store_day, count(*) AS row_count,
        count(DISTINCT transaction_id) AS distinct_ids,
        min(time) AS first_time, max(time) AS last_time,
        CAST(sum(count(*)) OVER (PARTITION BY store ORDER BY store_day DESC NULLS LAST) - count(*)
            AS BIGINT) AS newer_rows
    FROM (
        SELECT 'transactions' AS store, transaction_id, event_time AS time FROM stored_transactions
        UNION ALL SELECT 'alerts', transaction_id, detected_at FROM stored_alerts)
    GROUP BY store, store_day"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in amount, country, currency and merchant against the stored history."""
    feed_df, stored_df = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    return drift.compute_feed_drift(feed_df, stored_df)


def _bucket_shares(rows: str, day_expr: str) -> str:
    return f"""
        SELECT arrival_day, feature, bucket, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY arrival_day, feature) AS share
        FROM (
            SELECT {day_expr} AS arrival_day,
                unnest(['amount', 'country', 'currency', 'merchant']) AS feature,
                unnest([CAST(list_max([edge FOR edge IN [0, 10, 100, 1000, 10000]
                        IF isfinite(amount) AND edge <= amount]) AS VARCHAR),
                    upper(country), {sql.CURRENCY}, merchant]) AS bucket
            FROM {rows})
        GROUP BY arrival_day, feature, bucket"""


FEED_DRIFT_SQL = f"""
    WITH days AS ({_bucket_shares("raw_transactions", sql.day("arrived_at"))}),
    history AS ({_bucket_shares("stored_transactions", "NULL")}),
    compared AS (
        SELECT d.arrival_day, d.feature, CAST(sum(d.n) AS BIGINT) AS txn_count,
            (sum(abs(d.share - coalesce(h.share, 0))) + 1 - coalesce(sum(h.share), 0)) / 2 AS apart,
            coalesce(sum(d.share) FILTER (h.n IS NULL), 0) AS unseen
        FROM days d LEFT JOIN history h
            ON h.feature = d.feature AND h.bucket IS NOT DISTINCT FROM d.bucket
        GROUP BY ALL)
    SELECT arrival_day, feature, txn_count, if(EXISTS (FROM history), apart, NULL) AS distance,
        if(EXISTS (FROM history), unseen, NULL) AS unseen_share
    FROM compared"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are orphaned, duplicated or inconsistent with their transaction."""
    return audits.reconcile_alerts(
        *read_tables(spark, data_dir, "stored_alerts", "stored_transactions")
    )


RECONCILE_STORES_SQL = f"""
    SELECT transaction_id, 'orphan' AS issue, count(*) AS alert_rows FROM stored_alerts
    WHERE NOT {sql.IS_STORED} GROUP BY ALL
    UNION ALL
    SELECT transaction_id, 'repeated', count(*) FROM stored_alerts GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT transaction_id, 'mismatch', count(*)
    FROM stored_alerts a JOIN stored_transactions t USING (transaction_id)
    WHERE (a.card_id, a.user_id, a.amount, a.currency, a.country)
        IS DISTINCT FROM (t.card_id, t.user_id, t.amount, t.currency, t.country)
    GROUP BY ALL"""


def unreadable_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that fail strict validation and list their invalid fields."""
    stored_df, alerts_df = read_tables(
        spark, data_dir, "stored_transactions", "stored_alerts"
    )
    return audits.find_invalid_rows(stored_df, alerts_df)


_BAD_ALERT_FIELDS = sql.names_where(
    **{name: f"{name} IS NULL" for name in ("card_id", "user_id", "amount", "country")}
)
UNREADABLE_STORED_ROWS_SQL = f"""
    SELECT * FROM (
        SELECT 'transactions' AS store, transaction_id, {sql.BAD_FIELDS} AS bad_fields
        FROM stored_transactions
        UNION ALL SELECT 'alerts', transaction_id, {_BAD_ALERT_FIELDS} FROM stored_alerts)
    WHERE len(bad_fields) > 0"""


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids with conflicting field values, which deduplication would hide."""
    feed_df, stored_df = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    return audits.find_conflicting_ids(feed_df, stored_df)


_DIFFERING_FIELDS = sql.names_where(
    **{name: f"count(DISTINCT [{name}]) > 1" for name in TRANSACTION_FIELDS[1:]}
)
CONFLICTING_IDS_SQL = f"""
    SELECT transaction_id, count(*) AS copies, count(DISTINCT ({sql.TRANSACTION_COLUMNS})) AS versions,
        bool_or(kept) AS in_store, {_DIFFERING_FIELDS} AS differing_fields
    FROM (
        SELECT {sql.TRANSACTION_COLUMNS}, false AS kept FROM raw_transactions
        UNION ALL SELECT {sql.TRANSACTION_COLUMNS}, true FROM stored_transactions)
    GROUP BY transaction_id HAVING versions > 1"""


def feed_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for the raw feed."""
    return audits.profile_feed_by_hour(read_table(spark, data_dir, "raw_transactions"))


FEED_QUALITY_BY_HOUR_SQL = f"""
    SELECT {sql.interval_start("arrived_at", 3600)} AS hour_start, count(*) AS row_count,
        count(*) FILTER (coalesce(card_id, '') = '') AS no_card,
        count(*) FILTER (amount IS NULL OR isnan(amount) OR amount <= 0) AS bad_amount,
        count(*) FILTER (length(country) IS DISTINCT FROM 2) AS bad_country,
        count(*) FILTER (event_time IS NULL) AS no_time,
        count(*) FILTER (epoch_us(arrived_at) - epoch_us(event_time) > 600000000) AS late_rows,
        count(*) FILTER (event_time > arrived_at) AS future_rows,
        count(*) - count(DISTINCT transaction_id) AS repeated_ids
    FROM raw_transactions GROUP BY hour_start"""


def lateness_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that event-time streaming jobs would drop at each lateness tolerance."""
    return audits.sweep_lateness_tolerances(
        read_table(spark, data_dir, "raw_transactions")
    )


LATENESS_TOLERANCE_SWEEP_SQL = f"""
    SELECT tolerance_seconds, count(*) FILTER (delay > tolerance_seconds) AS late_rows,
        count(*) FILTER (delay < -tolerance_seconds) AS early_rows,
        (late_rows + early_rows) / nullif(count(delay), 0) AS lost_share
    FROM unnest([10, 60, 300, 600, 3600, 86400]) tolerances(tolerance_seconds) LEFT JOIN (
        SELECT (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay
        FROM raw_transactions WHERE {sql.HAS_CARD_AND_TIME}) ON true
    GROUP BY tolerance_seconds"""


def misrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that are not keyed by card id and may therefore arrive out of order."""
    return audits.find_misrouted_messages(read_table(spark, data_dir, "topic_messages"))


MISROUTED_MESSAGES_SQL = f"""
    SELECT message_id, arrived_at, transaction_id, card_id, msg_key AS sent_key
    FROM {sql.PARSED_MESSAGES}
    WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL
        AND msg_key IS DISTINCT FROM encode(card_id)"""
