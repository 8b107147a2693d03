"""Tests for the Kafka and MongoDB adapters and the live job that uses both.

No servers are started. Spark's generic ``load`` and ``save`` are patched: a topic is a Parquet
directory, and a collection is a dict indexed by the upsert key. These tests therefore cover how the
adapters call the connectors, not the connectors themselves. All hostnames and credentials are fake.
"""

import json
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from cardrisk.jobs.ingest import backfill
from cardrisk.jobs.publishing import Answers
from cardrisk.schemas import (
    BINARY,
    TIMESTAMP,
    INT,
    LONG,
    SUBMISSION_SCHEMA,
    build_schema,
)
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.kafka import KafkaFeed, SaslLogin
from cardrisk.sources.mongo import mongo_stores
from cardrisk.streaming.live import running_live
from tests.compare import to_dicts
from tests.rows import START, by_key, column, make_df, txn

BROKER_RECORD_SCHEMA = build_schema(
    key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
)


@pytest.fixture
def collections() -> dict:
    return defaultdict(dict)


@pytest.fixture
def asked(spark, monkeypatch, folder, collections) -> dict:
    """Mock both connectors and capture the options passed to each type of call."""
    captured_options = defaultdict(dict)

    def fake_save(writer, format, mode, **options):
        captured_options[f"write {options.get('collection', format)}"] |= options
        if format == "kafka":
            writer.parquet((folder / options["topic"]).path, mode)
            return
        staging_path = folder.scratch("sent").path
        writer.parquet(staging_path)
        for document in to_dicts(spark.read.parquet(staging_path)):
            collections[options["collection"]][
                document[options["idFieldList"]]
            ] = document

    def fake_load(reader, format, schema, **options):
        return make_df(spark, list(collections[options["collection"]].values()), schema)

    def fake_load_stream(reader, format, **options):
        captured_options[f"read {format}"] |= options
        topic = folder / options["subscribe"]
        topic.create()
        return reader.schema(BROKER_RECORD_SCHEMA).parquet(topic.path)

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load_stream)
    return captured_options


def test_live_job_creates_alert_and_ignores_duplicate_submission(
    spark, folder, asked, collections
):
    credentials = SaslLogin("reader", "not-a-secret")
    topic = KafkaFeed(spark, "broker.invalid:9093", "payments", "SASL_SSL", credentials)
    stores = mongo_stores(spark, "mongodb://database.invalid", "risk")
    inbox = FolderFeed(folder / "inbox", SUBMISSION_SCHEMA)
    payment = dict(
        transaction_id="t", card_id="c", user_id="u", merchant="m", country="us"
    )

    with running_live(
        inbox.subscribe(),
        topic,
        Answers.under(folder),
        stores,
        folder / "state",
        every_seconds=0,
    ) as queries:
        for amount in (20_000, 30_000):
            payload = json.dumps(payment | {"amount": amount})
            row = {"submission_id": amount, "received_at": START, "payload": payload}
            inbox.publish(make_df(spark, [row], SUBMISSION_SCHEMA), str(amount))
            for query in queries:
                query.processAllAvailable()

    assert not any(query.isActive for query in queries)
    assert by_key(stores.alerts.read(), "amount") == {"t": 20_000}
    assert by_key(stores.transactions.read(), "event_time") == {"t": START}
    assert "timestamp" in collections["transactions"]["t"]
    assert column(stores.progress.read(), "alerts") == [1]
    read_options = asked["read kafka"]
    write_options = asked["write kafka"]
    assert (read_options["startingOffsets"], read_options["maxOffsetsPerTrigger"]) == (
        "latest",
        "1000",
    )
    assert (write_options["kafka.acks"], write_options["kafka.enable.idempotence"]) == (
        "all",
        "true",
    )
    assert (
        read_options["kafka.sasl.jaas.config"]
        == write_options["kafka.sasl.jaas.config"]
    )
    assert asked["write transactions"]["idFieldList"] == "transaction_id"


def test_duplicate_ids_keep_all_alerts_without_overwriting_transactions(spark, asked):
    stores = mongo_stores(spark, "mongodb://database.invalid", "risk")
    history = [
        txn("t", amount=2e4),
        txn("t", amount=2e4),
        txn("t", amount=3e4, batch_id=2),
    ]
    for _ in range(2):
        backfill(make_df(spark, history), stores, "history")
    backfill(make_df(spark, [txn("t", amount=4e4, batch_id=0)]), stores, "resend")
    assert column(stores.alerts.read(), "amount") == [2e4, 2e4, 3e4, 4e4]
    assert by_key(stores.transactions.read(), "amount") == {"t": 2e4}
    assert by_key(stores.progress.read(), "alerts", "batch_id") == {0: 1, 1: 2, 2: 1}


def test_credentials_are_escaped_and_hidden_from_repr(spark):
    credentials = SaslLogin("name", 'quote" and \\', "SCRAM-SHA-256")
    assert credentials.options()["kafka.sasl.jaas.config"].endswith(
        r'ScramLoginModule required username="name" password="quote\" and \\";'
    )
    assert "quote" not in repr(
        KafkaFeed(spark, "broker.invalid", protocol="SASL_SSL", login=credentials)
    )
    assert "secret" not in repr(
        mongo_stores(spark, "mongodb://name:secret@database.invalid", "db")
    )


def test_credentials_and_sasl_protocol_must_be_set_together(spark):
    assert (
        "kafka.sasl.mechanism"
        not in KafkaFeed(spark, "broker.invalid").reader_options()
    )
    with pytest.raises(ValueError):
        KafkaFeed(spark, "broker.invalid", protocol="SASL_SSL")
    with pytest.raises(ValueError):
        KafkaFeed(spark, "broker.invalid", login=SaslLogin("name", "word"))
