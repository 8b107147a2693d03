"""Replay tables through the streaming cleansing, windowing, join and aggregation jobs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, sort_array
from pyspark.sql.types import StructType

from cardrisk.jobs.publishing import Answers
from cardrisk.models.classifier import (
    PREDICTION,
    FraudModel,
    filter_ingested_since,
    get_training_set_as_of,
)
from cardrisk.models.features import row_features
from cardrisk.operators.validation import ACCEPTED, REJECTED
from cardrisk.plans import sql
from cardrisk.plans.intake import INTAKE_SUBMISSIONS_SQL, SUBMISSION_ERRORS_SQL
from cardrisk.plans.learning import TRAINING_CUT
from cardrisk.schemas import RAW_TRANSACTION_SCHEMA, STRING_ARRAY, TRANSACTION_FIELDS
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import ParquetStore
from cardrisk.sources.tables import read_table, read_tables, stream_table
from cardrisk.streaming import hygiene, notifications, profiles, velocity
from cardrisk.streaming.predictions import start_model_scoring
from cardrisk.streaming.replay import Job, drain, replay, replay_multiple_streams
from cardrisk.workspace import work_folder


def _replay_and_read_output(
    job: Job, df: DataFrame, order_col: str, job_name: str, schema: StructType
) -> DataFrame:
    """Replay a table through a job with a single ``output`` store, and return that store's rows."""
    work_dir = work_folder(df.sparkSession, job_name)
    output_store = ParquetStore(work_dir / "output", schema)
    replay(df, [order_col], work_dir, partial(job, output=output_store))
    return output_store.read()


def _read_card_events(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return raw_df.select("card_id", "event_time", "arrived_at", *extra_cols)


_PUNCTUAL = (
    f"(SELECT * FROM raw_transactions WHERE card_id IS NOT NULL AND {sql.IS_ON_TIME})"
)


def _rapid_windows_sql(slide: int) -> str:
    return f"""
        SELECT card_id, to_timestamp(opens) AS window_start, to_timestamp(opens + 60) AS window_end,
            count(*) AS txn_count
        FROM (
            SELECT card_id, epoch({sql.interval_start("event_time", slide)})
                - unnest(range(0, 60, {slide})) AS opens
            FROM {_PUNCTUAL})
        GROUP BY card_id, opens HAVING count(*) >= 5"""


def stream_tumbling_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-velocity cards in the stream using one-minute tumbling event-time windows."""
    job = velocity.start_window_counts
    events_df = _read_card_events(spark, data_dir)
    return _replay_and_read_output(
        job,
        events_df,
        "arrived_at",
        "tumbling_card_counts",
        velocity.RAPID_WINDOW_SCHEMA,
    )


STREAM_TUMBLING_CARD_COUNTS_SQL = _rapid_windows_sql(slide=60)


def stream_sliding_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-velocity cards in the stream using one-minute windows with a 10-second slide."""
    job = partial(velocity.start_window_counts, slide_seconds=10)
    events_df = _read_card_events(spark, data_dir)
    return _replay_and_read_output(
        job,
        events_df,
        "arrived_at",
        "sliding_card_counts",
        velocity.RAPID_WINDOW_SCHEMA,
    )


STREAM_SLIDING_CARD_COUNTS_SQL = _rapid_windows_sql(slide=10)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's event-time session windows in which a card is used more than once."""
    job = velocity.start_card_sessions
    events_df = _read_card_events(spark, data_dir)
    return _replay_and_read_output(
        job, events_df, "arrived_at", "card_sessions", velocity.CARD_SESSION_SCHEMA
    )


STREAM_CARD_SESSIONS_SQL = f"""
    SELECT card_id, session_start AS first_time, max(event_time) AS last_time, uses AS txn_count,
        reasons
    FROM {sql.scored(sql.with_session_uses(_PUNCTUAL), rules={})} WHERE uses >= 2 GROUP BY ALL"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed transactions that are their card's fifth or later within a minute."""
    job = velocity.start_velocity_alerts
    events_df = _read_card_events(spark, data_dir, "transaction_id")
    return _replay_and_read_output(
        job, events_df, "arrived_at", "velocity_alerts", velocity.VELOCITY_ALERT_SCHEMA
    )


STREAM_VELOCITY_ALERTS_SQL = f"""
    SELECT transaction_id, card_id, event_time, uses AS window_count
    FROM {sql.with_trailing_minute_uses(_PUNCTUAL)} WHERE uses >= 5"""


def stream_country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cards in the stream that are used in two countries within an hour."""
    job = velocity.start_country_hops
    events_df = _read_card_events(spark, data_dir, "transaction_id", "country")
    return _replay_and_read_output(
        job, events_df, "arrived_at", "country_hops", velocity.COUNTRY_HOP_SCHEMA
    )


STREAM_COUNTRY_HOPS_SQL = f"""
    SELECT card_id, transaction_id, event_time, lag(code) OVER uses AS previous_country,
        code AS country,
        (epoch_us(event_time) - lag(epoch_us(event_time)) OVER uses) / 1e6 AS gap_seconds
    FROM (SELECT *, upper(country) AS code FROM {_PUNCTUAL} WHERE length(country) = 2)
    WINDOW uses AS (PARTITION BY card_id ORDER BY event_time, transaction_id, code)
    QUALIFY previous_country <> code AND gap_seconds <= 3600"""


def stream_intake_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process submissions as a stream, and return the client response for each one."""
    work_dir = work_folder(spark, "stream_intake")
    response_stores = Answers.under(work_dir)
    job = partial(
        hygiene.start_intake,
        topic=FolderFeed(work_dir / "topic"),
        answers=response_stores,
    )
    drain(stream_table(spark, data_dir, "submissions"), work_dir, job)
    receipts_df = response_stores.receipts.read().withColumn(
        "bad_fields", array().cast(STRING_ARRAY)
    )
    rejections_df = response_stores.rejections.read().select(
        "submission_id",
        lit(REJECTED).alias("status"),
        sort_array("errors.field").alias("bad_fields"),
    )
    return receipts_df.unionByName(rejections_df, allowMissingColumns=True)


# IDs generated by the job are null in the expected result.
STREAM_INTAKE_SUBMISSIONS_SQL = f"""
    SELECT submission_id, transaction_id, status, coalesce(fields, []) AS bad_fields
    FROM ({INTAKE_SUBMISSIONS_SQL}) LEFT JOIN (
        SELECT submission_id, list(field ORDER BY field) AS fields
        FROM ({SUBMISSION_ERRORS_SQL}) GROUP BY ALL) USING (submission_id)"""


def stream_validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into clean and quarantine tables, and return the rows of both."""
    work_dir = work_folder(spark, "validate_feed")
    clean_store = ParquetStore(work_dir / "clean", RAW_TRANSACTION_SCHEMA)
    quarantine_store = ParquetStore(
        work_dir / "quarantine", hygiene.QUARANTINED_ROW_SCHEMA
    )
    job = partial(
        hygiene.start_validation, clean=clean_store, quarantine=quarantine_store
    )
    drain(stream_table(spark, data_dir, "raw_transactions"), work_dir, job)
    accepted_df = clean_store.read().withColumns(
        {"bad_fields": array().cast(STRING_ARRAY), "status": lit(ACCEPTED)}
    )
    rejected_df = quarantine_store.read().withColumn("status", lit(REJECTED))
    return accepted_df.unionByName(rejected_df).select(
        *TRANSACTION_FIELDS, "status", "bad_fields"
    )


STREAM_VALIDATE_FEED_SQL = f"""
    WITH checked AS (SELECT *, {sql.BAD_FIELDS} AS bad_fields FROM raw_transactions)
    SELECT {sql.TRANSACTION_COLUMNS}, 'rejected' AS status, bad_fields FROM checked WHERE len(bad_fields) > 0
    UNION ALL
    SELECT transaction_id, card_id, user_id, amount, {sql.CURRENCY}, merchant, upper(country),
        coalesce(event_time, arrived_at), 'accepted', bad_fields
    FROM checked WHERE len(bad_fields) = 0"""


def stream_dedupe_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by transaction ID, dropping duplicates that arrive within a day."""
    job = hygiene.start_deduplication
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return _replay_and_read_output(
        job, raw_df, "arrived_at", "dedupe_ids", RAW_TRANSACTION_SCHEMA
    ).drop("batch_id")


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows that fall behind a 10-minute watermark to a separate store, and return them."""
    work_dir = work_folder(spark, "late_rows")
    main_store = ParquetStore(work_dir / "main", RAW_TRANSACTION_SCHEMA)
    late_store = ParquetStore(work_dir / "late", hygiene.LATE_ROW_SCHEMA)
    job = partial(hygiene.start_late_row_split, main=main_store, late=late_store)
    replay(read_table(spark, data_dir, "raw_transactions"), ["batch_id"], work_dir, job)
    return late_store.read().select(
        "transaction_id",
        "card_id",
        "batch_id",
        "event_time",
        "watermark_time",
        "seconds_behind",
    )


STREAM_LATE_ROWS_SQL = """
    SELECT transaction_id, card_id, batch_id, event_time, make_timestamptz(mark) AS watermark_time,
        (mark - epoch_us(event_time)) / 1e6 AS seconds_behind
    FROM (
        SELECT *, max(if(event_time <= arrived_at, epoch_us(event_time), NULL)) OVER (
            ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS mark
        FROM raw_transactions)
    WHERE epoch_us(event_time) < mark"""


def stream_card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update card activity profiles from the stream, and return the final table."""
    work_dir = work_folder(spark, "card_profiles")
    profile_store = profiles.profile_store(work_dir / "profiles")
    events_df = _read_card_events(
        spark, data_dir, "transaction_id", "amount", "country"
    ).drop("arrived_at")
    replay(
        events_df,
        [],
        work_dir,
        partial(profiles.start_card_profiles, profiles=profile_store),
    )
    return profile_store.read()


STREAM_CARD_PROFILES_SQL = """
    SELECT card_id, count(*) OVER card AS txn_count,
        count(*) FILTER (amount >= 10000 OR isnan(amount)) OVER card AS large_count,
        min(event_time) OVER card AS first_time, event_time AS last_time,
        if(event_time IS NULL, NULL, transaction_id) AS last_transaction_id,
        if(event_time IS NULL, NULL, country) AS last_country
    FROM raw_transactions WHERE card_id IS NOT NULL WINDOW card AS (PARTITION BY card_id)
    QUALIFY row_number() OVER (card
        ORDER BY event_time DESC NULLS LAST, transaction_id DESC, country DESC NULLS LAST) = 1"""


def stream_approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and merchants with roughly 1% or more of a day's rows, using bounded state."""
    work_dir = work_folder(spark, "hot_keys")
    summary_store = profiles.hot_key_store(work_dir / "summaries")
    raw_df = read_table(spark, data_dir, "raw_transactions")
    keys_df = raw_df.select("card_id", "merchant", "arrived_at")
    replay(
        keys_df, [], work_dir, partial(profiles.start_hot_keys, summaries=summary_store)
    )
    return profiles.hot_keys(summary_store.read())


def stream_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich alerts with stored transactions using a stream-stream left join."""
    alerts_df, transactions_df = read_tables(
        spark, data_dir, "stored_alerts", "stored_transactions"
    )
    alerts_df = alerts_df.select("transaction_id", "detected_at", "reasons", "score")
    transactions_df = transactions_df.select(
        "transaction_id", "ingested_at", "merchant", "event_time"
    )
    work_dir = work_folder(spark, "alert_context")
    output_store = ParquetStore(work_dir / "output", notifications.ALERT_WITH_CONTEXT)
    job = partial(notifications.start_alert_context, output=output_store)
    replay_multiple_streams(
        [(alerts_df, ["detected_at"]), (transactions_df, ["ingested_at"])],
        work_dir,
        job,
    )
    return output_store.read()


STREAM_ALERT_CONTEXT_SQL = """
    SELECT a.transaction_id, detected_at, reasons, score,
        t.transaction_id IS NOT NULL AS is_matched, merchant, event_time
    FROM stored_alerts a LEFT JOIN stored_transactions t ON t.transaction_id = a.transaction_id
        AND epoch_us(detected_at) - epoch_us(ingested_at) BETWEEN 0 AND 600000000"""


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the alert stream to one notification per card per 10-minute cooldown period."""
    alerts_df = read_table(spark, data_dir, "stored_alerts")
    alerts_df = alerts_df.select("transaction_id", "card_id", "score", "detected_at")
    job = notifications.start_throttle
    return _replay_and_read_output(
        job, alerts_df, "detected_at", "alert_throttle", notifications.NOTIFICATION
    )


STREAM_ALERT_THROTTLE_SQL = """
    WITH RECURSIVE alerts AS (SELECT *, epoch_us(detected_at) AS t FROM stored_alerts),
    periods(card_id, opens) AS (
        SELECT card_id, min(t) FROM alerts GROUP BY card_id
        UNION ALL
        SELECT card_id, min(t) FROM periods JOIN alerts USING (card_id)
        WHERE t >= opens + 600000000 GROUP BY card_id)
    SELECT card_id, min(detected_at) AS notified_at,
        min(transaction_id) FILTER (t = opens) AS transaction_id,
        count(*) AS alerts, max(score) AS max_score
    FROM periods JOIN alerts USING (card_id) WHERE t >= opens AND t < opens + 600000000
    GROUP BY card_id, opens"""


def stream_model_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUT
) -> DataFrame:
    """Train and save a model, then use the saved model to score the post-cutoff stream."""
    transactions_df, labels_df = read_tables(
        spark, data_dir, "stored_transactions", "fraud_labels"
    )
    work_dir = work_folder(spark, "model_scoring")
    FraudModel.train(
        get_training_set_as_of(transactions_df, labels_df, cutoff), row_features()
    ).save(work_dir / "model")
    output_store = ParquetStore(work_dir / "output", PREDICTION)
    post_cutoff_df = filter_ingested_since(
        stream_table(spark, data_dir, "stored_transactions"), cutoff
    )
    drain(
        post_cutoff_df,
        work_dir,
        partial(
            start_model_scoring, model_folder=work_dir / "model", output=output_store
        ),
    )
    return output_store.read()
