"""Tests for the output and idempotency of the batch jobs."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cardrisk.jobs import ingest, maintenance
from cardrisk.jobs.publishing import Answers, replay_files, process_submissions
from cardrisk.operators.validation import is_accepted
from cardrisk.operators.wire import decode
from cardrisk.plans.upkeep import TIGHTENED
from cardrisk.schemas import (
    ALERT_FIELDS,
    REPLAY_FILE_SCHEMA,
    SKIPPED_FILE_SCHEMA,
    TRANSACTION_FIELDS,
)
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import ParquetStore, Stores
from cardrisk.sources.tables import read_table
from tests.compare import to_multiset, to_dicts
from tests.rows import START, by_key, column, make_df


@pytest.fixture
def read(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def test_submissions_are_published_and_acknowledged_only_if_accepted(read, folder):
    topic = FolderFeed(folder / "topic")
    responses = Answers.under(folder)
    process_submissions(read("submissions"), topic, responses, "intake")
    outcomes = process_submissions(read("submissions"), topic, responses, "intake")
    accepted = outcomes.filter(is_accepted())
    rejected = outcomes.filter(~is_accepted())

    published = decode(topic.read().withColumn("key", col("msg_key").cast("string")))
    expected = accepted.select(col("card_id").alias("key"), *TRANSACTION_FIELDS)
    assert to_multiset(published.select(*expected.columns)) == to_multiset(expected)
    receipts = responses.receipts.read()
    assert to_multiset(receipts) == to_multiset(accepted.select(*receipts.columns))
    errors = by_key(responses.rejections.read(), "errors", "submission_id")
    assert sorted(errors) == column(rejected, "submission_id") and all(errors.values())


def test_replay_keeps_unknown_fields_and_reports_skipped_files(spark, folder):
    texts = ['[{"note": "kept"}]', None, "[{"]
    files = make_df(
        spark,
        [{"file_id": n, "file_text": t} for n, t in enumerate(texts)],
        REPLAY_FILE_SCHEMA,
    )
    topic = FolderFeed(folder / "topic")
    skipped = ParquetStore(folder / "skipped", SKIPPED_FILE_SCHEMA)
    replay_files(files, topic, skipped, "replay")
    (message,) = to_dicts(topic.read())
    assert (message["msg_key"], json.loads(message["msg_value"])) == (
        b"seed",
        {"note": "kept"},
    )
    assert by_key(skipped.read(), "status", "file_id") == {1: "missing", 2: "broken"}


def test_backfill_is_idempotent(read, folder):
    feed = read("raw_transactions")
    stores = Stores.under(folder)
    first_run = to_multiset(ingest.backfill(feed, stores, "week"))
    assert to_multiset(ingest.backfill(feed, stores, "week")) == first_run
    stored = stores.transactions.read().filter(col("ingested_at").isNotNull())
    assert to_multiset(stored.select(*TRANSACTION_FIELDS)) == to_multiset(
        feed.select(*TRANSACTION_FIELDS)
    )


def test_insert_if_absent_preserves_existing_rows_and_sets_ingested_at_once(
    read, folder
):
    store = ParquetStore.copy_of(read("stored_transactions"), folder)
    ingest.insert_if_absent(read("raw_transactions"), store)
    merged = to_multiset(store.read())
    assert merged > to_multiset(read("stored_transactions"))
    assert all(by_key(store.read(without="opening"), "ingested_at").values())
    ingest.insert_if_absent(read("raw_transactions"), store)
    assert to_multiset(store.read()) == merged


def test_load_files_is_idempotent(read, folder):
    store = ParquetStore.copy_of(read("stored_transactions"), folder)
    first_run = ingest.load_files(read("replay_files"), store)
    loaded = to_multiset(store.read())
    inserted = by_key(store.read(without="opening"), "ingested_at")
    assert len(inserted) == sum(column(first_run, "admitted")) > 0 and all(
        inserted.values()
    )
    assert sum(column(ingest.load_files(read("replay_files"), store), "admitted")) == 0
    assert to_multiset(store.read()) == loaded


def test_load_files_deduplicates_to_first_record_of_lowest_file_id(spark, read, folder):
    def make_file(file_id: int, *amounts: int) -> dict:
        records = [{"transaction_id": "t", "amount": amount} for amount in amounts]
        return {"file_id": file_id, "file_text": json.dumps(records)}

    store = ParquetStore.copy_of(read("stored_transactions").limit(0), folder)
    ingest.load_files(
        make_df(spark, [make_file(2, 1), make_file(1, 3, 2)], REPLAY_FILE_SCHEMA), store
    )
    assert by_key(store.read(), "amount") == {"t": 3.0}


def test_repair_alerts_is_append_only_and_idempotent(read, folder):
    stored = read("stored_transactions")
    alerts = ParquetStore.copy_of(read("stored_alerts"), folder)
    recovered = maintenance.repair_alerts(stored, alerts).select(
        *ALERT_FIELDS, "detected_at"
    )
    assert to_multiset(alerts.read()) == to_multiset(
        read("stored_alerts")
    ) + to_multiset(recovered)
    assert maintenance.repair_alerts(stored, alerts).isEmpty()


def test_rescore_alerts_modifies_only_changed_ids_and_is_idempotent(read, folder):
    stored = read("stored_transactions")
    before = read("stored_alerts")
    alerts = ParquetStore.copy_of(before, folder)
    changes = maintenance.rescore_alerts(stored, alerts, TIGHTENED)
    assert set(column(changes, "change_kind")) == {"insert", "update", "delete"}
    is_changed = col("transaction_id").isin(column(changes, "transaction_id"))
    assert to_multiset(alerts.read().filter(~is_changed)) == to_multiset(
        before.filter(~is_changed)
    )
    upserts = changes.filter("change_kind <> 'delete'").select(*ALERT_FIELDS)
    assert to_multiset(
        alerts.read().filter(is_changed).select(*ALERT_FIELDS)
    ) == to_multiset(upserts)
    assert maintenance.rescore_alerts(stored, alerts, TIGHTENED).isEmpty()


def test_compaction_overwrites_store(read, folder):
    alerts = ParquetStore.copy_of(read("stored_alerts"), folder)
    compacted = maintenance.compact_alerts(alerts)
    assert to_multiset(alerts.read()) == to_multiset(
        compacted.drop("first_detected_at", "copies")
    )
    assert set(column(maintenance.compact_alerts(alerts), "copies")) == {1}


def test_clustering_preserves_transactions(read, folder):
    store = ParquetStore.copy_of(read("stored_transactions"), folder)
    maintenance.cluster_transactions(store)
    assert to_multiset(store.read()) == to_multiset(read("stored_transactions"))


def test_export_writes_json_with_microsecond_precision(read, folder, tmp_path):
    pages = maintenance.export_pages(
        read("stored_transactions"), folder / "out", read_time=START
    )
    files = (tmp_path / "out").glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    event_times = {
        record["transaction_id"]: datetime.fromisoformat(record["event_time"])
        for record in records
    }
    assert event_times == by_key(pages, "event_time") and len(records) == len(
        event_times
    )
    assert list(records[0]) == pages.columns
