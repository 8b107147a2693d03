"""Ingest transactions into the stores, with or without scoring them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, lit

from cardrisk.operators.groups import join_summary
from cardrisk.operators.rules import Rule
from cardrisk.operators.scoring import BATCH_KEYS, generate_alerts, score_batches
from cardrisk.operators.uniqueness import deduplicate_by_id, find_existing_ids, unseen
from cardrisk.operators.wire import has_id, explode_json_files
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.sources.stores import Store, Stores, new_write_id
from cardrisk.workspace import cached, materialize

Scorer = Callable[[DataFrame, Sequence[str]], DataFrame]


def _with_ingested_at(df: DataFrame) -> DataFrame:
    return df.withColumn("ingested_at", current_timestamp())


def make_scorer(
    settings: RuleSettings = DEFAULT_SETTINGS, rules: Sequence[Rule] | None = None
) -> Scorer:
    """Return a function that scores a DataFrame, given its batch keys, with fixed settings."""
    return lambda df, batch_keys: score_batches(df, batch_keys, settings, rules)


def store_and_score(
    df: DataFrame,
    stores: Stores,
    write_id: str,
    batch_keys: Sequence[str],
    scorer: Scorer,
) -> None:
    """Write complete batches, then their alerts, then each batch's alert count.

    Appends are idempotent per write id, so a retry only performs the writes that did not complete.
    """
    stores.transactions.append(_with_ingested_at(df), write_id)
    with cached(generate_alerts(scorer(df, batch_keys))) as alerts:
        stores.alerts.append(alerts, write_id)
        if stores.progress is not None:
            counts = alerts.groupBy(*batch_keys).agg(count("*").alias("alerts"))
            stores.progress.append(counts, write_id)


def backfill(
    df: DataFrame,
    stores: Stores,
    load_id: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    batch_keys: Sequence[str] = BATCH_KEYS,
) -> DataFrame:
    """Store and score historical data in one run, as the stream would, and return all stored alerts.

    ``load_id`` identifies the input. Rerunning the same load is idempotent.
    """
    store_and_score(
        df, stores, f"backfill-{load_id}", batch_keys, make_scorer(settings)
    )
    return stores.alerts.read()


def insert_if_absent(
    df: DataFrame, store: Store, order_by: Sequence[str] = BATCH_KEYS
) -> None:
    """Insert one row for each id that is not yet in the store. Existing rows are never updated."""
    store.append(
        _with_ingested_at(unseen(df, store.read(), order_by)), new_write_id("merge")
    )


def load_files(files: DataFrame, store: Store) -> DataFrame:
    """Insert new records from JSON array files into the store, and return a per-file load report.

    Each new id is taken from the lowest ``file_id`` that contains it, so reloading is idempotent.
    """
    records = materialize(explode_json_files(files).drop("text", "file_name"))
    records_with_id = records.filter(has_id())
    stored = store.read()
    existing_ids = materialize(find_existing_ids(records_with_id, stored)).withColumn(
        "known", lit(True)
    )
    deduplicated = deduplicate_by_id(records_with_id, ["file_id", "record_no"])
    new_records = materialize(
        deduplicated.join(existing_ids, "transaction_id", "left_anti")
    )
    store.append(_with_ingested_at(new_records), new_write_id("files"))

    file_counts = (
        join_summary(records, existing_ids, ["transaction_id"])
        .groupBy("file_id", "status")
        .agg(
            count("record_no").alias("records"),
            (count("record_no") - count("transaction_id")).alias("without_id"),
            count("known").alias("already_stored"),
        )
    )
    inserted_counts = new_records.groupBy("file_id").agg(count("*").alias("admitted"))
    duplicate_count = (
        col("records") - col("without_id") - col("already_stored") - col("admitted")
    )
    report = file_counts.join(inserted_counts, "file_id", "left").fillna(
        {"admitted": 0}
    )
    return report.withColumn("repeated", duplicate_count)
