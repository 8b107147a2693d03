"""Tests for stores, feeds and temporary tables, including retries and failures."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from cardrisk.jobs.maintenance import partition_by_day
from cardrisk.operators.reads import list_transactions, matches_card
from cardrisk.schemas import LONG, STORED_TRANSACTION_SCHEMA, build_schema
from cardrisk.sources import stores
from cardrisk.sources.feeds import FolderFeed
from cardrisk.sources.stores import KeyedStore, ParquetStore
from cardrisk.workspace import (
    IterationTable,
    materialize,
    settled,
    shared_folder,
    transient_tables,
)
from tests.rows import timestamp_at, by_key, column, make_df, txn

ID_SCHEMA = build_schema(id=LONG)


def failing(rows):
    return rows.withColumn(
        "id", when(rows.id == 2, raise_error("planned")).otherwise(rows.id)
    )


def corrupt_files(files) -> None:
    """Overwrite files with invalid Parquet data so that any read of them fails."""
    for file in files:
        file.write_bytes(b"not Parquet")


def filter_new_transactions(batch, stored):
    return batch.join(stored, "transaction_id", "left_anti")


@pytest.fixture
def store(spark, folder) -> ParquetStore:
    return ParquetStore.copy_of(spark.range(3), folder)


def test_append_is_idempotent_even_after_rewrite(spark, store):
    store.append(spark.range(3, 5), "second")
    store.append(spark.range(3, 5), "second")
    assert column(store.read(without="second"), "id") == [0, 1, 2]
    store.rewrite(lambda rows: rows)
    store.append(spark.range(3, 5), "second")
    assert column(store.read(), "id") == [0, 1, 2, 3, 4]


def test_failed_append_commits_nothing_and_can_be_retried(spark, folder):
    store = ParquetStore(folder, ID_SCHEMA)
    with pytest.raises(PySparkException):
        store.append(failing(spark.range(4)), "write")
    assert store.read().isEmpty()
    store.append(spark.range(4), "write")
    assert store.read().count() == 4


def test_empty_append_leaves_no_files(spark, folder, tmp_path):
    ParquetStore(folder, ID_SCHEMA).append(spark.range(5).filter("id > 9"), "nothing")
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_failed_rewrite_preserves_existing_rows(store):
    with pytest.raises(PySparkException):
        store.rewrite(failing)
    assert column(store.read(), "id") == [0, 1, 2]


def test_rewrite_can_truncate_store_without_affecting_earlier_snapshot(store):
    snapshot = store.read()
    store.rewrite(lambda rows: rows.limit(0))
    assert (store.read().count(), snapshot.count()) == (0, 3)


def test_rewrite_aborts_on_concurrent_append(spark, store):
    def append_during_rewrite(rows):
        store.append(spark.range(3, 4), "meanwhile")
        return rows

    with pytest.raises(RuntimeError):
        store.rewrite(append_during_rewrite)
    assert column(store.read(), "id") == [0, 1, 2, 3]


def test_append_rejects_path_traversal_in_write_id(spark, store):
    with pytest.raises(ValueError):
        store.append(spark.range(1), "../elsewhere")


def test_small_batch_lookup_prunes_buckets_of_large_store(
    spark, folder, tmp_path, monkeypatch
):
    def make_transactions(*bounds: int):
        return spark.range(*bounds).select(
            col("id").cast("string").alias("transaction_id")
        )

    monkeypatch.setattr(stores, "IDS_PER_BUCKET", 500)
    store = stores.TransactionStore(folder, STORED_TRANSACTION_SCHEMA)
    store.append(make_transactions(20_000), "large")
    store.append(make_transactions(20_000, 20_002), "small")
    batch = make_transactions(19_999, 20_003)
    store.read_for(batch)
    (large_write_dir,) = tmp_path.glob("version=*/write_id=large")
    corrupt_files(large_write_dir.glob("*.parquet"))

    candidates = store.read_for(batch)
    assert column(filter_new_transactions(batch, candidates), "transaction_id") == [
        "20002"
    ]
    assert sum("bucket=" in uri for uri in candidates.inputFiles()) <= 4
    assert len(list(tmp_path.glob("_ids/*/bucket=*"))) == 40
    retry_reads = {
        write_id: store.read_for(batch, without=write_id)
        for write_id in ("large", "small")
    }
    assert column(retry_reads["large"], "transaction_id") == ["20000", "20001"]
    assert column(retry_reads["small"], "transaction_id") == ["19999"]


def test_id_index_is_not_built_for_first_small_batch_after_backlog(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "IDS_PER_BUCKET", 2)
    monkeypatch.setattr(stores, "MAX_PROBES", 2)
    store = stores.TransactionStore(folder, STORED_TRANSACTION_SCHEMA)
    large_df, small_df = (
        make_df(spark, [txn(txn_id) for txn_id in ids]) for ids in ("abcd", "de")
    )
    store.read_for(large_df)
    store.append(large_df, "large")
    for expected_tables in (0, 1):
        assert column(
            filter_new_transactions(small_df, store.read_for(small_df)),
            "transaction_id",
        ) == ["e"]
        assert len(list(tmp_path.glob("_ids/*"))) == expected_tables


def test_id_lookup_handles_large_write_with_one_distinct_id(spark, folder, monkeypatch):
    monkeypatch.setattr(stores, "IDS_PER_BUCKET", 2)
    store = stores.TransactionStore(folder, STORED_TRANSACTION_SCHEMA)
    store.append(make_df(spark, [txn("a")] * 20), "resends")
    batch = make_df(spark, [txn(txn_id) for txn_id in "abc"])
    assert column(
        filter_new_transactions(batch, store.read_for(batch)), "transaction_id"
    ) == ["b", "c"]


def test_read_newest_prunes_day_partitions(spark, folder, tmp_path):
    store = stores.TransactionStore(folder, STORED_TRANSACTION_SCHEMA)
    rows = [
        txn(f"{n:02d}", card_id=str(n % 2), event_time=timestamp_at(n * 21_600))
        for n in range(40)
    ]
    for part in range(2):
        null_time_txn = txn(f"timeless{part}", event_time=None)
        store.append(make_df(spark, [*rows[part::2], null_time_txn]), str(part))
    for _ in range(2):
        assert sum(column(partition_by_day(store), "row_count")) == 42
    store.append(
        make_df(spark, [txn("appended", event_time=timestamp_at(37.5 * 21_600))]),
        "later",
    )

    def get_page_ids(limit: int, card_id: str | None = None) -> list[str]:
        page = list_transactions(
            store.read_newest(limit, matches_card(card_id)), limit, card_id=card_id
        )
        return [row.transaction_id for row in page.sort("page_row").collect()]

    assert get_page_ids(43)[-3:] == ["00", "timeless0", "timeless1"]
    partition_files = sorted(tmp_path.glob("version=*2/*/store_day=2*/*.parquet"))
    assert len(partition_files) == 10
    corrupt_files(partition_files[:-3])
    assert get_page_ids(5) == ["39", "38", "appended", "37", "36"]
    assert get_page_ids(5, card_id="0") == ["38", "36", "34", "32", "30"]


def test_keyed_store_returns_latest_row_per_key(spark, folder):
    store = KeyedStore(folder, build_schema(id=LONG, value=LONG), ["id"])
    store.upsert(spark.range(2).withColumn("value", lit(10)), "first", 0)
    store.upsert(spark.range(1, 3).withColumn("value", lit(5)), "second", 1)
    assert by_key(store.read(), "value", "id") == {0: 10, 1: 5, 2: 5}
    store.compact()
    assert by_key(store.read(), "value", "id") == {0: 10, 1: 5, 2: 5}


def test_deliver_publishes_in_order_and_closes_feed(spark, folder):
    feed = FolderFeed(folder, ID_SCHEMA)
    snapshots = []
    for _ in feed.deliver(spark.range(90).sort(F.hash("id")), ["id"], parts=3, rows=90):
        snapshots.append(column(feed.read(), "id"))
    assert all(ids == list(range(len(ids))) for ids in snapshots)
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == 90
    with pytest.raises(RuntimeError):
        feed.publish(spark.range(1), "late")


def test_transient_tables_deletes_only_tables_created_in_its_context(spark):
    persistent_df = materialize(spark.range(1))
    with transient_tables():
        files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(1)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert persistent_df.count() == 1


def test_settled_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediates = []

    @settled
    def double_ids():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].withColumn("id", 2 * col("id"))

    assert column(double_ids(), "id") == [0, 2, 4]
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediates[0].inputFiles()
    )


def test_iteration_table_keeps_only_latest_version(spark):
    table = IterationTable()
    first = table.replace(spark.range(4))
    second = table.replace(first.filter("id > 0"), where=col("id") > 1)
    assert not any(Path(urlparse(uri).path).exists() for uri in first.inputFiles())
    assert (column(second, "id"), table.count) == ([1, 2, 3], 2)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert shared_folder(configured_spark).path == "/shared"
