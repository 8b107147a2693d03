"""Ingestion plans for submissions, messages, replay files and merges into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardrisk.jobs.ingest import load_files, insert_if_absent
from cardrisk.jobs.publishing import Answers, replay_files, process_submissions
from cardrisk.operators import validation, wire
from cardrisk.plans import sql
from cardrisk.schemas import (
    DEAD_LETTER_SCHEMA,
    TIMESTAMP,
    LOGGED_MESSAGE_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    SKIPPED_FILE_SCHEMA,
    TEXT,
    TRANSACTION_FIELDS,
    build_schema,
)
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import ParquetStore
from cardrisk.sources.tables import read_table, read_tables
from cardrisk.workspace import settled, transient_tables, work_folder


def submission_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors for each rejected submission."""
    return validation.submission_errors(read_table(spark, data_dir, "submissions"))


_PAYLOADS = rf"""(
    SELECT *, coalesce({sql.JSON_AMOUNT}, CASE
        WHEN regexp_full_match(
            doc ->> 'amount', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
        THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END) AS amount, {sql.JSON_TIME} AS sent_time
    FROM (SELECT *, {sql.json_of_type("payload", "OBJECT")} AS doc FROM submissions))"""

SUBMISSION_ERRORS_SQL = f"""
    SELECT submission_id, field, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, field) IS NULL
            THEN if(field IN ('transaction_id', 'currency', 'timestamp'), NULL, 'missing')
        WHEN CASE field WHEN 'amount' THEN amount IS NULL WHEN 'timestamp' THEN sent_time IS NULL
            ELSE json_type(doc, field) <> 'VARCHAR' END THEN 'wrong_type'
        WHEN field = 'amount' AND (amount <= 0 OR isnan(amount)) THEN 'not_positive'
        WHEN length(doc ->> field) <> CASE field WHEN 'currency' THEN 3 WHEN 'country' THEN 2 END
            THEN 'wrong_length' END AS error
    FROM (
        SELECT *, unnest(if(doc IS NULL, ['payload'], ['transaction_id', 'card_id', 'user_id',
            'amount', 'currency', 'merchant', 'country', 'timestamp'])) AS field
        FROM {_PAYLOADS})
    WHERE error IS NOT NULL"""


def intake_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all submissions, publish the accepted ones, and return a response for each."""
    work_dir = work_folder(spark, "intake_submissions")
    submissions = read_table(spark, data_dir, "submissions")
    results = process_submissions(
        submissions, FolderFeed(work_dir / "topic"), Answers.under(work_dir), "intake"
    )
    return results.select("submission_id", "status", "id_assigned", *TRANSACTION_FIELDS)


# Transaction IDs generated by the job are null in this query.
ACCEPTED_SUBMISSIONS = f"""(
    SELECT submission_id, received_at, (doc ->> 'transaction_id') IS NULL AS id_assigned,
        doc ->> 'transaction_id' AS transaction_id, doc ->> 'card_id' AS card_id,
        doc ->> 'user_id' AS user_id, amount,
        upper(coalesce(doc ->> 'currency', 'USD')) AS currency, doc ->> 'merchant' AS merchant,
        upper(doc ->> 'country') AS country, coalesce(sent_time, received_at) AS event_time
    FROM {_PAYLOADS} ANTI JOIN ({SUBMISSION_ERRORS_SQL}) USING (submission_id))"""

INTAKE_SUBMISSIONS_SQL = f"""
    SELECT submission_id, if(id_assigned IS NULL, 'rejected', 'accepted') AS status, id_assigned,
        {sql.TRANSACTION_COLUMNS}
    FROM submissions LEFT JOIN {ACCEPTED_SUBMISSIONS} USING (submission_id)"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed transactions, dropping those without an ID."""
    decoded = wire.decode(read_table(spark, data_dir, "topic_messages"))
    return decoded.select("message_id", *TRANSACTION_FIELDS)


DECODE_MESSAGES_SQL = f"""
    SELECT message_id, {sql.TRANSACTION_COLUMNS} FROM {sql.PARSED_MESSAGES} WHERE transaction_id IS NOT NULL"""


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages that decoding drops, each with its cause."""
    quarantine = ParquetStore(
        work_folder(spark, "dead_letter_messages"), DEAD_LETTER_SCHEMA
    )
    quarantine.append(
        wire.dead_letters(read_table(spark, data_dir, "topic_messages")), "topic"
    )
    return quarantine.read()


DEAD_LETTER_MESSAGES_SQL = f"""
    SELECT message_id, arrived_at,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed' ELSE 'missing_id' END AS cause,
        msg_key, msg_value
    FROM {sql.PARSED_MESSAGES} WHERE transaction_id IS NULL"""


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish recoverable dead letters, and return the decoded transactions."""
    work_dir = work_folder(spark, "redrive_dead_letters")
    topic = FolderFeed(
        work_dir / "topic", build_schema(LOGGED_MESSAGE_SCHEMA, cause=TEXT)
    )
    dead_letters = wire.dead_letters(read_table(spark, data_dir, "topic_messages"))
    topic.publish(wire.encode(wire.recover_dead_letters(dead_letters)), "redrive")
    return wire.decode(topic.read()).select("message_id", "cause", *TRANSACTION_FIELDS)


REDRIVE_DEAD_LETTERS_SQL = rf"""
    WITH renamed AS (
        SELECT message_id, cause, regexp_replace(try(decode(msg_value)),
            '([^\\])"transaction_id"(\s*:)', '\1"transaction_id"\2', 'gi') AS text
        FROM ({DEAD_LETTER_MESSAGES_SQL})),
    candidates AS (
        SELECT message_id, cause, {sql.json_of_type("text", "OBJECT")} AS doc FROM renamed
        UNION ALL
        SELECT message_id, cause, unnest(json_extract({sql.json_of_type("text", "ARRAY")}, '$[*]'))
        FROM renamed)
    SELECT message_id, cause, {sql.JSON_FIELDS} FROM candidates WHERE transaction_id IS NOT NULL"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw feed as keyed JSON messages and read them back from the topic."""
    topic_schema = build_schema(
        MESSAGE_SCHEMA, transaction_id=TEXT, event_time=TIMESTAMP
    )
    topic = FolderFeed(work_folder(spark, "encode_messages") / "topic", topic_schema)
    topic.publish(wire.encode(read_table(spark, data_dir, "raw_transactions")), "feed")
    return topic.read().select("transaction_id", "event_time", "msg_key", "msg_value")


@transient_tables()
def replay_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records from all replay files and read them back from the topic."""
    work_dir = work_folder(spark, "replay_json_files")
    topic = FolderFeed(work_dir / "topic", build_schema(MESSAGE_SCHEMA, file_id=LONG))
    skipped_store = ParquetStore(work_dir / "skipped_files", SKIPPED_FILE_SCHEMA)
    replay_files(
        read_table(spark, data_dir, "replay_files"), topic, skipped_store, "replay"
    )
    published = wire.with_parsed_fields(topic.read())
    return published.select(
        "file_id", col("msg_key").cast("string"), *TRANSACTION_FIELDS
    )


_FILES = (
    f"(SELECT *, {sql.json_of_type('file_text', 'ARRAY')} AS items FROM replay_files)"
)
FILE_RECORDS = f"""(
    SELECT file_id, {sql.JSON_FIELDS}
    FROM (SELECT file_id, unnest(json_extract(items, '$[*]')) AS doc FROM {_FILES})
    WHERE json_type(doc) = 'OBJECT')"""

REPLAY_JSON_FILES_SQL = f"""
    SELECT file_id, coalesce(card_id, 'seed') AS msg_key, {sql.TRANSACTION_COLUMNS} FROM {FILE_RECORDS}"""


@settled
def replay_files_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replay files into a copy of the store and return a per-file report.

    The load runs twice to simulate a publisher restart. It is idempotent, so the rerun adds no rows.
    """
    files, stored = read_tables(spark, data_dir, "replay_files", "stored_transactions")
    store = ParquetStore.copy_of(stored, work_folder(spark, "replay_files_into_store"))
    report = load_files(files, store)
    load_files(files, store)
    return report


REPLAY_FILES_INTO_STORE_SQL = f"""
    WITH fates AS (
        SELECT file_id, CASE
            WHEN transaction_id IS NULL THEN 'without_id'
            WHEN {sql.IS_STORED} THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY file_id) = 1
                THEN 'admitted'
            ELSE 'repeated' END AS fate
        FROM {FILE_RECORDS})
    SELECT file_id,
        CASE WHEN file_text IS NULL THEN 'missing' WHEN items IS NULL THEN 'broken'
            ELSE 'read' END AS status,
        count(fate) AS records,
        count(*) FILTER (fate = 'without_id') AS without_id,
        count(*) FILTER (fate = 'already_stored') AS already_stored,
        count(*) FILTER (fate = 'admitted') AS admitted,
        count(*) FILTER (fate = 'repeated') AS repeated
    FROM {_FILES} LEFT JOIN fates USING (file_id) GROUP BY ALL"""


def merge_unique_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw feed into a copy of the store and return all rows with their ``origin``."""
    feed, stored = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    work_dir = work_folder(spark, "merge_unique_transactions")
    store = ParquetStore.copy_of(stored.withColumn("origin", lit("stored")), work_dir)
    insert_if_absent(feed.withColumn("origin", lit("new")), store)
    return store.read().select(*TRANSACTION_FIELDS, "origin")


MERGE_UNIQUE_TRANSACTIONS_SQL = f"""
    SELECT {sql.TRANSACTION_COLUMNS}, 'stored' AS origin FROM stored_transactions
    UNION ALL
    SELECT {sql.TRANSACTION_COLUMNS}, 'new' FROM {sql.DEDUPLICATED_TRANSACTIONS} WHERE NOT {sql.IS_STORED}"""
