"""Store maintenance jobs: repair, rescore, compact and export."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    when,
)

from cardrisk.folders import Folder
from cardrisk.functions.times import ISO_MICROS, utc_day
from cardrisk.operators.groups import join_summary_salted, first_per_key
from cardrisk.operators.reads import (
    MAX_LIMIT,
    alert_content_order,
    paginate_transactions,
)
from cardrisk.operators.scoring import generate_alerts, score_batches
from cardrisk.schemas import ALERT_FIELDS
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.sources.stores import DailyStore, ParquetStore, Store, new_write_id
from cardrisk.workspace import materialize, materialize_counted

# Rows from the same micro-batch share an ingestion timestamp. A store loaded with multiple batches
# per write also has a batch column, which callers should add to the batch keys.
INGESTION_COLUMNS = ("ingested_at",)

_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#transaction_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 * 2**20),
}


def _rescore_history(
    transactions: DataFrame, settings: RuleSettings, batch_keys: Sequence[str]
) -> DataFrame:
    """Rescore the stored batches, excluding rows that were imported outside a batch."""
    batched = transactions.filter(col("ingested_at").isNotNull())
    return score_batches(batched, batch_keys, settings).select(
        *ALERT_FIELDS, *batch_keys
    )


def repair_alerts(
    transactions: DataFrame,
    alert_store: Store,
    settings: RuleSettings = DEFAULT_SETTINGS,
    batch_keys: Sequence[str] = INGESTION_COLUMNS,
) -> DataFrame:
    """Append and return alerts for stored transactions that should have one but have none."""
    alerted_ids = alert_store.read().select("transaction_id").distinct()
    expected_alerts = generate_alerts(
        _rescore_history(transactions, settings, batch_keys)
    )
    missing_alerts = materialize(
        expected_alerts.join(alerted_ids, "transaction_id", "left_anti")
    )
    alert_store.append(missing_alerts, new_write_id("repair"))
    return missing_alerts


def diff_alerts(
    transactions: DataFrame,
    alerts: DataFrame,
    settings: RuleSettings,
    batch_keys: Sequence[str] = INGESTION_COLUMNS,
) -> DataFrame:
    """Return the transactions whose alerts would change under ``settings``.

    Each row has a ``change_kind`` and the number of stored alerts that it ``replaces``, if any.
    """
    # All alerts for an id match the new reasons if and only if both the min and max arrays do.
    current = alerts.groupBy("transaction_id").agg(
        F.min("reasons").alias("least"),
        F.max("reasons").alias("greatest"),
        count("*").alias("replaces"),
    )
    reasons = col("reasons")
    is_flagged = array_size(reasons) > 0
    has_alert = col("least").isNotNull()
    change_kind = (
        when(is_flagged & ~has_alert, "insert")
        .when(has_alert & ~is_flagged, "delete")
        .when((reasons != col("least")) | (reasons != col("greatest")), "update")
    )
    joined = _rescore_history(transactions, settings, batch_keys).join(
        current, "transaction_id", "left"
    )
    changes = joined.withColumn("change_kind", change_kind).drop("least", "greatest")
    return changes.filter(col("change_kind").isNotNull())


def rescore_alerts(
    transactions: DataFrame,
    alert_store: ParquetStore,
    settings: RuleSettings,
    batch_keys: Sequence[str] = INGESTION_COLUMNS,
) -> DataFrame:
    """Update the alert store to match new settings in a single rewrite, and return the changes."""
    changes, change_count = materialize_counted(
        diff_alerts(transactions, alert_store.read(), settings, batch_keys)
    )

    def apply_changes(current: DataFrame) -> DataFrame:
        stale_ids = changes.select("transaction_id", "replaces").dropna()
        unchanged = join_summary_salted(
            current, stale_ids, ["transaction_id"], "replaces", "left_anti"
        )
        return unchanged.unionByName(generate_alerts(changes), allowMissingColumns=True)

    if change_count:
        alert_store.rewrite(apply_changes)
    return changes


def get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return each transaction's latest alert, with ``first_detected_at`` and a ``copies`` count."""
    order_by = [desc("detected_at"), desc("score"), *alert_content_order()]
    alert_stats = alerts.groupBy("transaction_id").agg(
        F.min("detected_at").alias("first_detected_at"), count("*").alias("copies")
    )
    return first_per_key(alerts, ["transaction_id"], order_by).join(
        alert_stats, "transaction_id"
    )


def compact_alerts(alert_store: ParquetStore) -> DataFrame:
    """Overwrite the store with the result of ``get_latest_alerts``, and return those alerts."""
    return alert_store.rewrite(lambda current: materialize(get_latest_alerts(current)))


def cluster_transactions(store: ParquetStore) -> None:
    """Rewrite the store sorted by card and event time, within each day if partitioned by day.

    This compacts the small files left by streaming and enables data skipping in place of indexes:
    card lookups skip nearly all files using column statistics, and id lookups using Bloom filters.
    """
    store.rewrite(lambda df: df, ["card_id", "event_time"], **_ID_BLOOM_FILTER_OPTIONS)


def partition_by_day(store: DailyStore) -> DataFrame:
    """Rewrite a store into daily partitions, split into files by size, and return partition stats.

    The result has one row per ``store_day``, with the null day treated as the oldest.
    ``newer_rows`` is the offset of the day's first row in unfiltered pagination.
    """
    store.rewrite(lambda df: df)
    by_day = store.read().groupBy(utc_day(store.time).alias("store_day"))
    partition_stats = by_day.agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("distinct_ids"),
        F.min(store.time).alias("first_time"),
        F.max(store.time).alias("last_time"),
    )
    running_total = F.sum("row_count").over(
        Window.orderBy(desc_nulls_last("store_day"))
    )
    return partition_stats.withColumn("newer_rows", running_total - col("row_count"))


def export_pages(
    transactions: DataFrame,
    folder: Folder,
    page_size: int = MAX_LIMIT,
    read_time: datetime | None = None,
) -> DataFrame:
    """Write all transactions to a new folder as JSON lines with page numbers, and return them."""
    pages = paginate_transactions(transactions, page_size, read_time)
    pages.write.options(ignoreNullFields=False, **ISO_MICROS).json(folder.path)
    return pages
