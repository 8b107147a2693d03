"""Tests for stateful streaming jobs: emission timing, state eviction and micro-batch invariance."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cardrisk.models.classifier import PREDICTION, FraudModel
from cardrisk.models.features import row_features
from cardrisk.plans.catalog import PLANS, expected_sql
from cardrisk.schemas import (
    RAW_TRANSACTION_SCHEMA,
    STORED_ALERT_SCHEMA,
    STORED_TRANSACTION_SCHEMA,
)
from cardrisk.session import session_settings
from cardrisk.settings import RuleSettings
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import ParquetStore, new_write_id
from cardrisk.sources.tables import read_table
from cardrisk.streaming import hygiene, notifications, profiles, replay, velocity
from cardrisk.streaming.predictions import start_model_scoring
from cardrisk.streaming.runner import Schedule
from tests.awkward import write_tables
from tests.compare import to_multiset, assert_plan_matches_sql, run_sql
from tests.rows import alert, timestamp_at, by_key, column, make_df, txn

HOUR, DAY = 3_600, 86_400


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_batch_runner(folder, job, *outputs, schema=RAW_TRANSACTION_SCHEMA):
    """Return a function that publishes rows and runs the job from its checkpoint.

    Each call returns the number of rows left in the state store.
    """
    feed = FolderFeed(folder / "feed", schema)

    def run_batch(*rows: dict) -> int:
        feed.publish(make_df(folder.spark, list(rows), schema), new_write_id("sent"))
        return count_state_rows(
            job(feed.subscribe(), Schedule(folder / "checkpoint"), *outputs)
        )

    return run_batch


def count_state_rows(query) -> int:
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def make_card_txn(
    txn_id: str, event_seconds: float, arrival_seconds: float, **fields
) -> dict:
    return (
        txn(
            txn_id,
            card_id="c",
            event_time=timestamp_at(event_seconds),
            arrived_at=timestamp_at(arrival_seconds),
        )
        | fields
    )


def fail_once_after(monkeypatch, store, method_name: str) -> None:
    """Fail the stream after the store's next write, before the checkpoint is committed."""
    original_write = getattr(store, method_name)

    def write_then_fail(*args):
        original_write(*args)
        monkeypatch.setattr(store, method_name, original_write)
        raise RuntimeError("planned stop")

    monkeypatch.setattr(store, method_name, write_then_fail)


@pytest.mark.parametrize(
    "name",
    [
        "stream_score_messages",
        "stream_capped_catchup",
        "stream_settings_changes",
        "stream_ingest_unique",
        "submissions_to_alerts",
        "all_feeds_to_stores",
        "stream_sliding_card_counts",
        "stream_card_sessions",
        "stream_velocity_alerts",
        "stream_country_hops",
        "stream_late_rows",
        "stream_alert_context",
        "stream_alert_throttle",
    ],
)
def test_results_are_independent_of_micro_batch_count(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(replay, "delivery_count", lambda *_: 9)
    assert_plan_matches_sql(spark, name, awkward_dir)


def test_replay_caps_state_partitions_at_core_count(spark, tmp_path, monkeypatch):
    cores = max(2, spark.sparkContext.defaultParallelism)
    queries = []
    original_start = notifications.start_alert_context

    def start_and_capture_query(*args, **kwargs):
        queries.append(original_start(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(notifications, "start_alert_context", start_and_capture_query)
    monkeypatch.setattr(replay, "MIN_ROWS_PER_STATE_PARTITION", 1)
    rows = [
        alert(str(n)) | {"ingested_at": timestamp_at(n), "detected_at": timestamp_at(n)}
        for n in range(2 * cores)
    ]
    data_dir = write_tables(
        tmp_path, dict.fromkeys(["stored_transactions", "stored_alerts"], rows)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(2 * cores)}):
        assert_plan_matches_sql(spark, "stream_alert_context", data_dir)
    progress_updates = [
        progress for query in queries for progress in query.recentProgress
    ]
    partition_counts = {
        operator.numShufflePartitions
        for progress in progress_updates
        for operator in progress.stateOperators
    }
    assert partition_counts == {cores}


@pytest.fixture(scope="module")
def ancient_and_future_dir(tmp_path_factory) -> str:
    """Write the same single-card burst in the years 2, 1969, 1970, 2025, 2250 and 9999."""
    rows = [
        alert(f"{year}.{n}", card_id="c", country=["US", "DE"][n % 2])
        | dict.fromkeys(
            ["event_time", "arrived_at", "ingested_at", "detected_at"],
            datetime(year, 1, 1, second=n, tzinfo=UTC),
        )
        for year in (2, 1969, 1970, 2025, 2250, 9999)
        for n in range(5)
    ]
    tables = dict.fromkeys(
        ["raw_transactions", "stored_transactions", "stored_alerts"], rows
    )
    return write_tables(tmp_path_factory.mktemp("dates"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "stream_tumbling_card_counts",
        "stream_sliding_card_counts",
        "stream_card_sessions",
        "stream_velocity_alerts",
        "stream_country_hops",
        "stream_alert_context",
        "stream_alert_throttle",
    ],
)
def test_streams_handle_extreme_dates(spark, ancient_and_future_dir, name):
    assert run_sql(ancient_and_future_dir, expected_sql(name)).num_rows >= 6
    assert_plan_matches_sql(spark, name, ancient_and_future_dir)


def test_deduplication_keeps_ids_with_extreme_dates(spark, ancient_and_future_dir):
    raw_df = read_table(spark, ancient_and_future_dir, "raw_transactions").drop(
        "batch_id"
    )
    assert to_multiset(
        PLANS["stream_dedupe_ids"](spark, ancient_and_future_dir)
    ) == to_multiset(raw_df)


def test_windows_of_any_length_are_aligned_to_the_epoch(folder):
    output = ParquetStore(folder / "output", velocity.RAPID_WINDOW_SCHEMA)
    settings = RuleSettings(rapid_count=1, window_seconds=7)
    run_batch = make_batch_runner(
        folder, velocity.start_window_counts, output, settings
    )
    run_batch(make_card_txn("a", 0, 0), make_card_txn("b", DAY, DAY))
    (window_start,) = column(output.read(), "window_start")
    assert window_start.timestamp() % 7 == 0 and timestamp_at(
        -7
    ) < window_start <= timestamp_at(0)


@pytest.mark.parametrize(
    ("job", "schema", "name", "value"),
    [
        (velocity.start_window_counts, velocity.RAPID_WINDOW_SCHEMA, "txn_count", 5),
        (velocity.start_card_sessions, velocity.CARD_SESSION_SCHEMA, "txn_count", 5),
        (
            velocity.start_velocity_alerts,
            velocity.VELOCITY_ALERT_SCHEMA,
            "window_count",
            5,
        ),
        (
            velocity.start_country_hops,
            velocity.COUNTRY_HOP_SCHEMA,
            "previous_country",
            "DE",
        ),
    ],
)
def test_result_is_emitted_exactly_once_after_allowed_lateness(
    folder, monkeypatch, job, schema, name, value
):
    output = ParquetStore(folder / "output", schema)
    run_batch = make_batch_runner(folder, job, output)
    run_batch(
        *(make_card_txn(str(t), t, t) for t in (1, 2, 3, 59)),
        make_card_txn("early", 1_200, 600, card_id="other"),
    )
    run_batch(make_card_txn("late", 0, 600, country="DE"))
    assert output.read().isEmpty()

    fail_once_after(monkeypatch, output, "append")
    with pytest.raises(StreamingQueryException):
        run_batch(make_card_txn("much later", 2 * HOUR, 2 * HOUR))
    assert run_batch() == 1
    assert column(output.read(), name) == [value]


def test_streaming_and_late_velocity_alerts_together_match_batch_result(
    spark, awkward_dir
):
    stream_ids, late_ids, expected_ids = (
        to_multiset(
            PLANS[name](spark, awkward_dir)
            .filter("window_count >= 5")
            .select("transaction_id")
        )
        for name in (
            "stream_velocity_alerts",
            "late_velocity_alerts",
            "velocity_trailing",
        )
    )
    assert stream_ids and late_ids and stream_ids + late_ids == expected_ids


def test_deduplication_state_expires_after_one_day(folder):
    output = ParquetStore(folder / "output", RAW_TRANSACTION_SCHEMA)
    run_batch = make_batch_runner(folder, hygiene.start_deduplication, output)
    run_batch(make_card_txn("a", 0, 0.5), make_card_txn("a", 0, 0))
    assert run_batch(make_card_txn("b", 0, DAY - 1)) == 2
    run_batch(make_card_txn("a", 0, DAY - 0.000001))
    assert run_batch(make_card_txn("c", 0, DAY + 1)) == 2
    assert by_key(output.read(), "arrived_at") == {
        "a": timestamp_at(0),
        "b": timestamp_at(DAY - 1),
        "c": timestamp_at(DAY + 1),
    }


def test_deduplication_keeps_earliest_row_and_drops_duplicates_within_a_day(
    spark, data_dir
):
    deduped_df = PLANS["stream_dedupe_ids"](spark, data_dir)
    assert to_multiset(deduped_df) <= to_multiset(
        read_table(spark, data_dir, "raw_transactions").drop("batch_id")
    )
    violations_sql = """
        (SELECT transaction_id, min(arrived_at) FROM raw_transactions GROUP BY ALL
            EXCEPT SELECT transaction_id, arrived_at FROM passed)
        UNION ALL
        (SELECT transaction_id, arrived_at FROM passed QUALIFY arrived_at < INTERVAL 24 HOURS
            + lag(arrived_at) OVER (PARTITION BY transaction_id ORDER BY arrived_at))"""
    assert run_sql(data_dir, violations_sql, passed=deduped_df.toArrow()).num_rows == 0


def test_late_rows_are_routed_when_a_source_batch_spans_two_micro_batches(folder):
    main_store = ParquetStore(folder / "main", RAW_TRANSACTION_SCHEMA)
    late_store = ParquetStore(folder / "late", hygiene.LATE_ROW_SCHEMA)
    run_batch = make_batch_runner(
        folder, hygiene.start_late_row_split, main_store, late_store
    )
    run_batch(
        make_card_txn("sets the mark", HOUR, HOUR),
        make_card_txn("from the future", DAY, HOUR),
    )
    run_batch(make_card_txn("same batch", 0, HOUR))
    run_batch(
        make_card_txn("behind", HOUR - 601, HOUR, batch_id=2),
        make_card_txn("on it", HOUR - 600, HOUR, batch_id=2),
    )
    assert by_key(late_store.read(), "seconds_behind") == {"behind": 1.0}
    assert main_store.read().count() == 4


def test_validation_recovers_from_failure_between_writes(folder, monkeypatch):
    clean_store = ParquetStore(folder / "clean", RAW_TRANSACTION_SCHEMA)
    quarantine_store = ParquetStore(
        folder / "quarantine", hygiene.QUARANTINED_ROW_SCHEMA
    )
    run_batch = make_batch_runner(
        folder, hygiene.start_validation, clean_store, quarantine_store
    )
    fail_once_after(monkeypatch, clean_store, "append")
    with pytest.raises(StreamingQueryException):
        run_batch(txn("good"), txn("bad", amount=0.0))
    run_batch()
    assert column(clean_store.read(), "transaction_id") == ["good"]
    assert by_key(quarantine_store.read(), "bad_fields") == {"bad": ["amount"]}


def test_stream_scoring_matches_batch_without_duplicates_after_restart(
    spark, folder, monkeypatch
):
    transactions_df = make_df(spark, [txn("honest"), txn("fraud", merchant="front")])
    training_df = transactions_df.withColumn(
        "is_fraud", transactions_df.merchant == "front"
    )
    model = FraudModel.train(training_df, row_features())
    model.save(folder / "model")
    output = ParquetStore(folder / "output", PREDICTION)
    run_batch = make_batch_runner(folder, start_model_scoring, folder / "model", output)
    rows = [
        txn("a", merchant="front"),
        txn("b", merchant="unseen"),
        {"transaction_id": "bare"},
    ]
    fail_once_after(monkeypatch, output, "append")
    with pytest.raises(StreamingQueryException):
        run_batch(rows[0])
    run_batch(*rows[1:])
    assert to_multiset(output.read()) == to_multiset(
        model.predict(make_df(spark, rows))
    )


@pytest.mark.parametrize(
    ("job", "open_store", "count"),
    [
        (profiles.start_card_profiles, profiles.profile_store, "txn_count"),
        (profiles.start_hot_keys, profiles.hot_key_store, "rows"),
    ],
)
def test_retried_upsert_is_idempotent(folder, monkeypatch, job, open_store, count):
    store = open_store(folder / "table")
    run_batch = make_batch_runner(folder, job, store)
    run_batch(make_card_txn("a", 0, 0))
    assert set(column(store.read(), count)) == {1}
    fail_once_after(monkeypatch, store, "upsert")
    with pytest.raises(StreamingQueryException):
        run_batch(make_card_txn("b", 1, 1))
    run_batch(make_card_txn("c", 2, 2))
    assert set(column(store.read(), count)) == {3}


def test_notification_is_emitted_when_throttle_window_closes(folder):
    output = ParquetStore(folder / "output", notifications.NOTIFICATION)
    run_batch = make_batch_runner(
        folder, notifications.start_throttle, output, schema=STORED_ALERT_SCHEMA
    )
    run_batch(alert("b", card_id="c"))
    run_batch(
        alert("a", card_id="c"),
        alert("inside", card_id="c", detected_at=timestamp_at(599), score=0.9),
    )
    assert output.read().isEmpty()
    run_batch(alert("next", card_id="c", detected_at=timestamp_at(600)))
    run_batch(alert("elsewhere", detected_at=timestamp_at(HOUR)))
    assert to_multiset(output.read()) == {
        ("c", timestamp_at(0), "a", 3, 0.9): 1,
        ("c", timestamp_at(600), "next", 1, 0.5): 1,
    }
    state_dir = folder / "checkpoint" / "carry_over"
    open_windows_df = folder.spark.read.parquet(
        (state_dir / state_dir.names("after=")[-1]).path
    )
    assert column(open_windows_df, "transaction_id") == ["elsewhere"]


def test_throttle_windows_span_arrow_batches_and_restarts(spark, folder, monkeypatch):
    output = ParquetStore(folder / "output", notifications.NOTIFICATION)
    run_batch = make_batch_runner(
        folder, notifications.start_throttle, output, schema=STORED_ALERT_SCHEMA
    )
    fail_once_after(monkeypatch, output, "append")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        with pytest.raises(StreamingQueryException):
            run_batch(
                *(
                    alert(str(n), card_id="c", detected_at=timestamp_at(250 * n))
                    for n in range(60)
                )
            )
        run_batch(alert("elsewhere", detected_at=timestamp_at(DAY)))
    assert to_multiset(output.read()) == {
        ("c", timestamp_at(250 * n), str(n), 3, 0.5): 1 for n in range(0, 60, 3)
    }


def test_alert_join_waits_for_lagging_transaction_stream(spark, folder):
    alert_feed = FolderFeed(folder / "alerts", STORED_ALERT_SCHEMA)
    transaction_feed = FolderFeed(folder / "stored", STORED_TRANSACTION_SCHEMA)
    output = ParquetStore(folder / "output", notifications.ALERT_WITH_CONTEXT)

    def run_batch(new_alerts: list[dict], new_transactions: list[dict]) -> int:
        for feed, rows in (
            (alert_feed, new_alerts),
            (transaction_feed, new_transactions),
        ):
            feed.publish(make_df(spark, rows, feed.schema), new_write_id("sent"))
        streams = alert_feed.subscribe(), transaction_feed.subscribe()
        schedule = Schedule(folder / "checkpoint")
        return count_state_rows(
            notifications.start_alert_context(*streams, schedule, output)
        )

    run_batch(
        [
            alert("known"),
            alert("orphan"),
            alert("recent", detected_at=timestamp_at(HOUR)),
        ],
        [],
    )
    assert output.read().isEmpty()
    backlog_transactions = [
        txn("known"),
        txn("unalerted"),
        txn("new", ingested_at=timestamp_at(HOUR)),
    ]
    assert (
        run_batch([alert("new", detected_at=timestamp_at(HOUR))], backlog_transactions)
        == 3
    )
    assert by_key(output.read(), "merchant") == {"known": "shop", "orphan": None}
