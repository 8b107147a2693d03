"""Replay tables through each mode of the streaming scoring job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from cardrisk.jobs.publishing import Answers, replay_files, process_submissions
from cardrisk.plans import sql
from cardrisk.plans.intake import ACCEPTED_SUBMISSIONS, FILE_RECORDS
from cardrisk.plans.scoring import SCORED
from cardrisk.schemas import (
    ALERT_FIELDS,
    DEAD_LETTER_SCHEMA,
    LOGGED_MESSAGE_SCHEMA,
    LONG,
    SKIPPED_FILE_SCHEMA,
    STORED_ALERT_SCHEMA,
    TEXT,
    STRING_ARRAY,
    TRANSACTION_FIELDS,
    build_schema,
)
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import ParquetStore, Stores
from cardrisk.sources.tables import read_table, read_tables
from cardrisk.streaming.batching import BatchIdBatching, CountBatching, IntervalBatching
from cardrisk.streaming.recovery import simulate_failure_and_recovery
from cardrisk.streaming.replay import replay
from cardrisk.streaming.scoring import start_scoring, versioned_settings_scorer
from cardrisk.workspace import transient_tables, work_folder

FIVE_SECONDS = IntervalBatching(5)


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the stores in 5-second batches, and return the stored alerts."""
    work_dir = work_folder(spark, "stream_score_messages")
    stores = Stores.under(work_dir, FIVE_SECONDS.schema)
    job = partial(start_scoring, stores=stores, batching=FIVE_SECONDS)
    replay(read_table(spark, data_dir, "topic_messages"), ["arrived_at"], work_dir, job)
    return stores.alerts.read().select("batch_start", *STORED_ALERT_SCHEMA.names)


def _scored_by_interval(rows: str, arrival_col: str) -> str:
    batched_sql = (
        f"(SELECT *, {sql.interval_start(arrival_col, 5)} AS batch_start FROM {rows})"
    )
    return sql.scored(sql.with_batch_uses(batched_sql, "batch_start"))


_SCORED_MESSAGES = _scored_by_interval(
    f"(SELECT * FROM {sql.PARSED_MESSAGES} WHERE transaction_id IS NOT NULL)",
    "arrived_at",
)

# Excludes detected_at because it is a wall-clock timestamp.
STREAM_SCORE_MESSAGES_SQL = f"""
    SELECT batch_start, {sql.ALERT_COLUMNS} FROM {_SCORED_MESSAGES} WHERE len(reasons) > 0"""


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring stream between its two writes, restart it, and return both stores' rows."""
    work_dir = work_folder(spark, "stream_restart_recovery")
    stores = Stores.under(work_dir, FIVE_SECONDS.schema)
    job = partial(start_scoring, batching=FIVE_SECONDS)
    simulate_failure_and_recovery(
        read_table(spark, data_dir, "topic_messages"), work_dir, stores, job
    )
    transactions_df = stores.transactions.read().withColumn(
        "store", lit("transactions")
    )
    alerts_df = stores.alerts.read().withColumn("store", lit("alerts"))
    return transactions_df.unionByName(alerts_df, allowMissingColumns=True).select(
        "store",
        "batch_start",
        "transaction_id",
        "card_id",
        "amount",
        "reasons",
        "score",
    )


STREAM_RESTART_RECOVERY_SQL = f"""
    WITH scored AS {_SCORED_MESSAGES}
    SELECT 'alerts' AS store, batch_start, transaction_id, card_id, amount, reasons, score
    FROM scored WHERE len(reasons) > 0
    UNION ALL
    SELECT 'transactions', batch_start, transaction_id, card_id, amount, NULL, NULL FROM scored"""


def stream_capped_catchup(
    spark: SparkSession, data_dir: str, batch_size: int = 1_000
) -> DataFrame:
    """Drain the topic's backlog in batches of ``batch_size`` messages, and return the alerts."""
    work_dir = work_folder(spark, "stream_capped_catchup")
    batching = CountBatching(batch_size)
    stores = Stores.under(work_dir, batching.schema)
    job = partial(start_scoring, stores=stores, batching=batching)
    replay(
        read_table(spark, data_dir, "topic_messages"),
        ["arrived_at", "message_id"],
        work_dir,
        job,
    )
    return stores.alerts.read().select("batch_no", *ALERT_FIELDS)


_CAPPED_MESSAGES = f"""(
    SELECT *, (row_number() OVER (ORDER BY arrived_at, message_id) - 1) // 1000 AS batch_no
    FROM {sql.PARSED_MESSAGES} QUALIFY transaction_id IS NOT NULL)"""
STREAM_CAPPED_CATCHUP_SQL = f"""
    SELECT batch_no, {sql.ALERT_COLUMNS} FROM {sql.scored(sql.with_batch_uses(_CAPPED_MESSAGES, "batch_no"))}
    WHERE len(reasons) > 0"""


def stream_settings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with versioned settings, and return each alert with its settings ID."""
    work_dir = work_folder(spark, "stream_settings_changes")
    stores = Stores.under(work_dir, settings_id=LONG)
    scorer = versioned_settings_scorer(
        lambda: read_table(spark, data_dir, "rule_settings")
    )
    job = partial(
        start_scoring, stores=stores, settings=scorer, batching=BatchIdBatching()
    )
    replay(read_table(spark, data_dir, "raw_transactions"), ["batch_id"], work_dir, job)
    return stores.alerts.read().select(*SCORED, "settings_id")


_WITH_LIVE_SETTINGS = f"""(
    SELECT * FROM {sql.with_batch_uses("raw_transactions")} ASOF LEFT JOIN (
        SELECT * FROM rule_settings WHERE valid_from IS NOT NULL
        QUALIFY settings_id = max(settings_id) OVER (PARTITION BY valid_from))
    ON arrived_at >= valid_from)"""
STREAM_SETTINGS_CHANGES_SQL = f"""
    SELECT {", ".join(SCORED)}, settings_id FROM {sql.scored_with_settings(_WITH_LIVE_SETTINGS)}
    WHERE len(reasons) > 0"""


def _newly_stored_transactions(stores: Stores, batch_col: str) -> DataFrame:
    """Return the transactions a stream added to existing stores, with their reasons and score."""
    transactions_df, alerts_df = (
        store.read().filter(col(batch_col).isNotNull())
        for store in (stores.transactions, stores.alerts)
    )
    scores_df = alerts_df.select("transaction_id", "reasons", "score")
    joined_df = transactions_df.join(scores_df, "transaction_id", "left").fillna(
        {"score": 0.0}
    )
    return joined_df.withColumn(
        "reasons", coalesce("reasons", array().cast(STRING_ARRAY))
    )


def stream_ingest_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into copies of the stores, ingesting and scoring each new ID only once."""
    work_dir = work_folder(spark, "stream_ingest_unique")
    existing_dfs = read_tables(spark, data_dir, "stored_transactions", "stored_alerts")
    stores = Stores.under(work_dir).starting_with(*existing_dfs)
    job = partial(
        start_scoring, stores=stores, batching=BatchIdBatching(), unique_ids=True
    )
    replay(read_table(spark, data_dir, "raw_transactions"), ["batch_id"], work_dir, job)
    return _newly_stored_transactions(stores, "batch_id").select(
        "transaction_id",
        "batch_id",
        "card_id",
        "amount",
        "event_time",
        "reasons",
        "score",
    )


_UNSEEN = f"(SELECT * FROM {sql.DEDUPLICATED_TRANSACTIONS} WHERE NOT {sql.IS_STORED})"
STREAM_INGEST_UNIQUE_SQL = f"""
    SELECT transaction_id, batch_id, card_id, amount, event_time, reasons, score
    FROM {sql.scored(sql.with_batch_uses(_UNSEEN))}"""


@transient_tables()
def submissions_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all submissions, stream the published ones into the stores, and return the alerts."""
    work_dir = work_folder(spark, "submissions_to_alerts")
    topic = FolderFeed(work_dir / "topic")
    stores = Stores.under(work_dir, FIVE_SECONDS.schema)
    process_submissions(
        read_table(spark, data_dir, "submissions"),
        topic,
        Answers.under(work_dir),
        "intake",
    )
    job = partial(start_scoring, stores=stores, batching=FIVE_SECONDS)
    replay(topic.read(), ["arrived_at"], work_dir, job)
    return stores.alerts.read().select("batch_start", *ALERT_FIELDS)


# IDs generated by the job are null in the expected result.
SUBMISSIONS_TO_ALERTS_SQL = f"""
    SELECT batch_start, {sql.ALERT_COLUMNS} FROM {_scored_by_interval(ACCEPTED_SUBMISSIONS, "received_at")}
    WHERE len(reasons) > 0"""


@transient_tables()
def all_feeds_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: three publishers, one topic, and scoring into the existing stores.

    Returns each newly stored transaction with its source ``feed``. Rejected submissions, skipped
    files and undecodable messages are written to separate tables, so only duplicates are
    dropped.
    """
    work_dir = work_folder(spark, "all_feeds_to_stores")
    submissions_df, files_df, publications_df, direct_messages_df, *existing_dfs = (
        read_tables(
            spark,
            data_dir,
            "submissions",
            "replay_files",
            "replay_publications",
            "topic_messages",
            "stored_transactions",
            "stored_alerts",
        )
    )
    topic = FolderFeed(
        work_dir / "topic",
        build_schema(LOGGED_MESSAGE_SCHEMA, submission_id=LONG, file_id=LONG),
    )
    process_submissions(submissions_df, topic, Answers.under(work_dir), "intake")
    skipped_file_store = ParquetStore(work_dir / "skipped_files", SKIPPED_FILE_SCHEMA)
    replay_files(files_df, topic, skipped_file_store, "replay", publications_df)
    topic.publish(direct_messages_df, "direct")

    source_feed = (
        when(col("submission_id").isNotNull(), "intake")
        .when(col("file_id").isNotNull(), "replay")
        .otherwise("direct")
    )
    stores = Stores.under(work_dir, FIVE_SECONDS.schema, feed=TEXT).starting_with(
        *existing_dfs
    )
    job = partial(
        start_scoring,
        stores=stores,
        batching=FIVE_SECONDS,
        unique_ids=True,
        quarantine=ParquetStore(work_dir / "dead_letters", DEAD_LETTER_SCHEMA),
    )
    replay(topic.read().withColumn("feed", source_feed), ["arrived_at"], work_dir, job)
    ingested_df = _newly_stored_transactions(stores, "batch_start")
    return ingested_df.select(
        "feed", "batch_start", *TRANSACTION_FIELDS, "reasons", "score"
    )


_ADMITTED_FROM_ALL_FEEDS = f"""(
    SELECT * FROM (
        SELECT 'direct' AS feed, arrived_at, {sql.TRANSACTION_COLUMNS} FROM {sql.PARSED_MESSAGES}
        UNION ALL SELECT 'intake', received_at, {sql.TRANSACTION_COLUMNS} FROM {ACCEPTED_SUBMISSIONS}
        UNION ALL
        SELECT 'replay', published_at, {sql.TRANSACTION_COLUMNS}
        FROM {FILE_RECORDS} JOIN replay_publications USING (file_id))
    QUALIFY if(transaction_id IS NULL, feed = 'intake', NOT {sql.IS_STORED} AND row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY {sql.interval_start("arrived_at", 5)}, event_time, {sql.TRANSACTION_COLUMNS},
            feed <> 'direct', arrived_at, feed) = 1))"""

# IDs generated by the job are null in the expected result.
ALL_FEEDS_TO_STORES_SQL = f"""
    SELECT feed, batch_start, {sql.TRANSACTION_COLUMNS}, reasons, score
    FROM {_scored_by_interval(_ADMITTED_FROM_ALL_FEEDS, "arrived_at")}"""
