"""Publish transactions to the topic from client submissions, replayed files and whole tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from cardrisk.folders import Folder
from cardrisk.operators.validation import check_submissions, is_accepted
from cardrisk.operators.wire import encode, file_records_to_messages, explode_json_files
from cardrisk.schemas import RECEIPT_SCHEMA, REJECTION_SCHEMA
from cardrisk.sources.feeds import Feed
from cardrisk.sources.stores import ParquetStore, Store
from cardrisk.workspace import materialize


@dataclass(frozen=True)
class Answers:
    """Stores from which clients read the results of their submissions."""

    receipts: Store
    rejections: Store

    @classmethod
    def under(cls, folder: Folder) -> Answers:
        """Create Parquet stores for receipts and rejections under ``folder``."""
        return cls(
            ParquetStore(folder / "receipts", RECEIPT_SCHEMA),
            ParquetStore(folder / "rejections", REJECTION_SCHEMA),
        )


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Return each submission's validation result, keeping the payload only for rejected rows."""
    payload = when(~is_accepted(), col("payload"))
    return check_submissions(submissions).withColumn("payload", payload)


def publish_and_respond(
    outcomes: DataFrame, topic: Feed, answers: Answers, write_id: str
) -> None:
    """Publish the rows accepted by ``validate_submissions``, then write receipts and rejections.

    Receipts are written after the messages, so a receipt guarantees that its transaction has been
    published to the topic.
    """
    accepted = outcomes.filter(is_accepted())
    topic.publish(
        encode(accepted).withColumn("arrived_at", col("received_at")), write_id
    )
    answers.receipts.append(accepted, write_id)
    answers.rejections.append(outcomes.filter(~is_accepted()), write_id)


def process_submissions(
    submissions: DataFrame, topic: Feed, answers: Answers, write_id: str
) -> DataFrame:
    """Validate, publish and respond to submissions, and return the outcome of each."""
    outcomes = materialize(validate_submissions(submissions))
    publish_and_respond(outcomes, topic, answers, write_id)
    return outcomes


def replay_files(
    files: DataFrame,
    topic: Feed,
    skipped_store: Store,
    write_id: str,
    schedule: DataFrame | None = None,
) -> None:
    """Publish every object in the JSON array files, and record missing and malformed files.

    By default, messages are published once with the current timestamp. With ``schedule``, they are
    published once per ``published_at`` listed for their ``file_id``. A broker always assigns its
    own timestamps.
    """
    records = materialize(explode_json_files(files))
    messages = file_records_to_messages(records).withColumn(
        "published_at", current_timestamp()
    )
    if schedule is not None:
        messages = file_records_to_messages(records).join(schedule, "file_id")
    topic.publish(messages.withColumnRenamed("published_at", "arrived_at"), write_id)
    skipped_store.append(records.filter(col("status") != "read"), write_id)
