"""Tests for micro-batch processing and failure recovery in the streaming scoring job."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from cardrisk.operators.wire import encode
from cardrisk.schemas import (
    DEAD_LETTER_SCHEMA,
    LOGGED_MESSAGE_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    SETTINGS_VERSION_SCHEMA,
)
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import ParquetStore, Stores, new_write_id
from cardrisk.streaming.batching import (
    BatchIdBatching,
    CountBatching,
    IntervalBatching,
    TriggerBatching,
)
from cardrisk.streaming.hygiene import start_deduplication
from cardrisk.streaming.recovery import WriteFailingStore, simulate_failure_and_recovery
from cardrisk.streaming.runner import Schedule
from cardrisk.streaming.scoring import start_scoring, versioned_settings_scorer
from tests.compare import to_multiset
from tests.rows import timestamp_at, by_key, column, make_df, txn


class ScoringHarness:
    """Test harness that runs the scoring job with its own feed, stores and checkpoint."""

    def __init__(
        self,
        folder,
        batching=TriggerBatching(),
        schema=RAW_TRANSACTION_SCHEMA,
        **options
    ):
        self.spark = folder.spark
        self.feed = FolderFeed(folder / "feed", schema)
        self.stores = Stores.under(folder, batching.schema)
        self.schedule = Schedule(folder / "checkpoint")
        self.options = options | {"batching": batching}

    def send(self, *rows: dict) -> None:
        messages = encode(make_df(self.spark, list(rows)))
        messages_with_id = messages.withColumn("message_id", messages.batch_id)
        self.feed.publish(messages_with_id, new_write_id("sent"))

    def drain(self, **stores) -> None:
        sinks = replace(self.stores, **stores)
        start_scoring(
            self.feed.subscribe(), self.schedule, sinks, **self.options
        ).awaitTermination()

    def step(self, *rows: dict) -> None:
        self.send(*rows)
        self.drain()

    def stored(self) -> list[str]:
        return column(self.stores.transactions.read(), "transaction_id")

    def scores(self) -> dict[str, float]:
        return by_key(self.stores.alerts.read(), "score")


def test_trigger_batching_scores_each_micro_batch_independently(folder):
    harness = ScoringHarness(folder)
    harness.step(txn("a", card_id="c"))
    assert not (folder / "alerts").names("version=")
    harness.step(txn("b", card_id="c"), txn("c", card_id="c"))
    assert (harness.stored(), harness.scores()) == (
        ["a", "b", "c"],
        {"b": 0.3, "c": 0.3},
    )
    assert to_multiset(harness.stores.progress.read()) == {(1, 2): 1}


@pytest.mark.parametrize("batching", [BatchIdBatching(), IntervalBatching(5)])
def test_batch_split_across_micro_batches_is_scored_together(folder, batching):
    harness = ScoringHarness(folder, batching)
    harness.step(txn("a", card_id="c"))
    harness.step(txn("b"))
    assert harness.stored() == []
    harness.step(
        txn("c", card_id="c"),
        txn("next", card_id="c", batch_id=2, arrived_at=timestamp_at(5)),
    )
    assert (harness.stored(), harness.scores()) == (
        ["a", "b", "c"],
        {"a": 0.3, "c": 0.3},
    )
    assert len(set(column(harness.stores.alerts.read(), "detected_at"))) == 1
    harness.feed.close()
    harness.drain()
    assert (harness.stored(), harness.scores()) == (
        ["a", "b", "c", "next"],
        {"a": 0.3, "c": 0.3},
    )


def test_last_batch_of_idle_feed_is_scored_after_grace_period(folder):
    harness = ScoringHarness(folder, IntervalBatching(5, grace_seconds=1))
    harness.send(txn("a", card_id="c"), txn("b", card_id="c"))
    schedule = replace(harness.schedule, every_seconds=1)
    query = start_scoring(
        harness.feed.subscribe(), schedule, harness.stores, **harness.options
    )
    try:
        for _ in range(120):
            if query.awaitTermination(1) or harness.scores():
                break
    finally:
        query.stop()
    assert (harness.stored(), harness.scores()) == (["a", "b"], {"a": 0.3, "b": 0.3})


def test_max_bytes_per_trigger_splits_backlog_into_micro_batches(folder):
    harness = ScoringHarness(folder)
    harness.feed = FolderFeed(
        harness.feed.folder, RAW_TRANSACTION_SCHEMA, max_bytes_per_trigger=1
    )
    for txn_id in "abc":
        harness.send(txn(txn_id, card_id="c"))
    harness.drain()
    assert len(set(column(harness.stores.transactions.read(), "batch_id"))) == 3


def test_invalid_messages_count_towards_batch_size_and_are_quarantined(folder):
    quarantine = ParquetStore(folder / "quarantine", DEAD_LETTER_SCHEMA)
    harness = ScoringHarness(
        folder, CountBatching(2), LOGGED_MESSAGE_SCHEMA, quarantine=quarantine
    )
    rows = [
        txn(txn_id, card_id="c", batch_id=n)
        for n, txn_id in enumerate(["a", None, "b", "c", "d"])
    ]
    harness.step(*rows[:3])
    harness.send(*rows[3:])
    harness.feed.close()
    harness.drain()
    batches = by_key(harness.stores.transactions.read(), "batch_no")
    assert (batches, harness.scores()) == (
        {"a": 0, "b": 1, "c": 1, "d": 2},
        {"b": 0.3, "c": 0.3},
    )
    assert by_key(quarantine.read(), "cause", "message_id") == {1: "missing_id"}


def test_micro_batch_without_transactions_writes_nothing(folder):
    ScoringHarness(folder, schema=LOGGED_MESSAGE_SCHEMA).step(txn(None))
    assert not any(
        (folder / name).names("version=") for name in ("transactions", "alerts")
    )


@pytest.mark.parametrize("unique_ids", [False, True])
@pytest.mark.parametrize("failing", ["transactions", "alerts", "progress"])
def test_restart_after_any_sink_failure_writes_exactly_once(
    folder, failing, unique_ids
):
    harness = ScoringHarness(folder, BatchIdBatching(), unique_ids=unique_ids)
    harness.send(
        txn("a", card_id="c"), txn("b", card_id="c"), txn("c", card_id="d", batch_id=2)
    )
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        harness.drain(**{failing: WriteFailingStore(getattr(harness.stores, failing))})
    harness.send(txn("d", card_id="d", batch_id=2))
    harness.feed.close()
    harness.drain()
    assert (harness.stored(), harness.scores()) == (
        list("abcd"),
        dict.fromkeys("abcd", 0.3),
    )
    assert by_key(harness.stores.progress.read(), "alerts", "batch_id") == {1: 2, 2: 2}


def test_unique_ids_deduplicates_transactions_before_scoring(folder):
    harness = ScoringHarness(folder, unique_ids=True)
    harness.step(txn("a", card_id="c"), txn("a", card_id="c"))
    harness.step(txn("a", card_id="c"), txn("b", card_id="c"))
    assert (harness.stored(), harness.scores()) == (["a", "b"], {})


def test_deduplication_can_feed_the_scoring_job(spark, folder):
    harness = ScoringHarness(folder)
    source = FolderFeed(folder / "source", RAW_TRANSACTION_SCHEMA)
    source.publish(make_df(spark, [txn("a"), txn("a"), txn("b", amount=1e6)]), "sent")
    start_deduplication(
        source.subscribe(), Schedule(folder / "ids"), harness.feed
    ).awaitTermination()
    harness.drain()
    assert (harness.stored(), harness.scores()) == (["a", "b"], {"b": 0.5})


def test_write_ids_do_not_collide_across_checkpoints(folder):
    first = ScoringHarness(folder)
    first.step(txn("a"))
    second = ScoringHarness(folder / "second")
    second.stores = first.stores
    second.step(txn("b"))
    assert first.stored() == ["a", "b"]


def test_running_stream_reloads_settings_and_cleans_up_old_carry_over(spark, folder):
    versions = []
    settings = versioned_settings_scorer(
        lambda: make_df(spark, versions, SETTINGS_VERSION_SCHEMA)
    )
    harness = ScoringHarness(folder, BatchIdBatching(), settings=settings)
    schedule = replace(harness.schedule, every_seconds=0)
    query = start_scoring(
        harness.feed.subscribe(), schedule, harness.stores, **harness.options
    )
    try:
        for batch_id in range(4):
            harness.send(
                txn(str(batch_id), batch_id=batch_id, arrived_at=timestamp_at(batch_id))
            )
            query.processAllAvailable()
            versions[:] = [
                {
                    "settings_id": 1,
                    "valid_from": timestamp_at(2),
                    "amount_threshold": 1.0,
                }
            ]
    finally:
        query.stop()
    assert (harness.stored(), harness.scores()) == (["0", "1", "2"], {"2": 0.5})
    assert len((schedule.checkpoint / "carry_over").names("after=")) == 2


def test_simulated_failure_between_writes_reprocesses_only_failed_batch(spark, folder):
    feed = make_df(
        spark, [txn(str(n), amount=1e6, arrived_at=timestamp_at(n)) for n in range(30)]
    )
    stores = Stores.under(folder)
    counts_at_start = []
    queries = []

    def record_counts_and_start(stream, schedule, stores):
        counts_at_start.append(
            (stores.transactions.read().count(), stores.alerts.read().count())
        )
        queries.append(start_scoring(stream, schedule, stores))
        return queries[-1]

    simulate_failure_and_recovery(feed, folder, stores, record_counts_and_start)
    assert counts_at_start == [(0, 0), (10, 10), (20, 10), (30, 30)]
    rows_read = [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries[2:]
    ]
    assert rows_read == [20, 0]
