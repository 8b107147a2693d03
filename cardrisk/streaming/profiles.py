"""Tables maintained incrementally from a stream: card profiles and daily hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    stack,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from cardrisk.folders import Folder
from cardrisk.functions.times import utc_day
from cardrisk.functions.values import meets_threshold, total
from cardrisk.operators.groups import top_n_per_key
from cardrisk.schemas import DATE, BOOLEAN, TIMESTAMP, LONG, TEXT, build_schema
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.sources.stores import KeyedStore
from cardrisk.streaming.runner import CheckpointedState, MicroBatch, Schedule, start
from cardrisk.workspace import cached

CARD_PROFILE_SCHEMA = build_schema(
    card_id=TEXT,
    txn_count=LONG,
    large_count=LONG,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    last_transaction_id=TEXT,
    last_country=TEXT,
)

HOT_KEY_SUMMARY_SCHEMA = build_schema(
    arrival_day=DATE,
    key_kind=TEXT,
    rows=LONG,
    max_error=LONG,
    counters=ArrayType(build_schema(key_value=TEXT, count=LONG)),
)
_SUMMARY_KEYS = ["arrival_day", "key_kind"]


def profile_store(folder: Folder) -> KeyedStore:
    """Return the store maintained by ``start_card_profiles``."""
    return KeyedStore(folder, CARD_PROFILE_SCHEMA, ["card_id"])


def start_card_profiles(
    stream: DataFrame,
    schedule: Schedule,
    profiles: KeyedStore,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Upsert the card profiles changed by each micro-batch. Late rows are never dropped."""
    transaction = struct("event_time", "transaction_id", "country")
    latest_transaction = F.max(when(col("event_time").isNotNull(), transaction))
    profile_updates = (
        stream.filter(col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            count("*").alias("txn_count"),
            count_if(meets_threshold("amount", settings.amount_threshold)).alias(
                "large_count"
            ),
            F.min("event_time").alias("first_time"),
            latest_transaction["event_time"].alias("last_time"),
            latest_transaction["transaction_id"].alias("last_transaction_id"),
            latest_transaction["country"].alias("last_country"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        profiles.upsert(batch.rows, batch.write_id, batch.number)

    return start(profile_updates, process_batch, schedule, "update")


def hot_key_store(folder: Folder) -> KeyedStore:
    """Return the store maintained by ``start_hot_keys``: one summary per day and key type."""
    return KeyedStore(folder, HOT_KEY_SUMMARY_SCHEMA, _SUMMARY_KEYS)


def _merge_summaries(
    counts: DataFrame, summaries: DataFrame, counters: int
) -> DataFrame:
    """Merge exact counts into Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", 2012).

    The largest evicted count is subtracted from all retained counters. Regardless of merge order,
    each counter underestimates by at most ``rows / (counters + 1)``.
    """
    combined_counts = (
        counts.unionByName(summaries.select(*_SUMMARY_KEYS, inline("counters")))
        .groupBy(*_SUMMARY_KEYS, "key_value")
        .agg(F.sum("count").alias("count"))
    )
    top_keys = (
        top_n_per_key(
            combined_counts,
            _SUMMARY_KEYS,
            [desc("count"), asc("key_value")],
            counters + 1,
        )
        .groupBy(*_SUMMARY_KEYS)
        .agg(
            collect_list(struct("key_value", "count")).alias("leaders"),
            total(when(col("place") > counters, col("count"))).alias("cut"),
        )
    )
    totals = (
        counts.withColumnRenamed("count", "rows")
        .unionByName(summaries, allowMissingColumns=True)
        .groupBy(*_SUMMARY_KEYS)
        .agg(
            F.sum("rows").alias("rows"),
            total("max_error").alias("max_error"),
            (count("key_value") > 0).alias("changed"),
        )
    )
    decrement = col("cut")
    retained_counters = transform(
        F.filter("leaders", lambda counter: counter["count"] > decrement),
        lambda counter: counter.withField("count", counter["count"] - decrement),
    )
    merged = totals.join(top_keys, _SUMMARY_KEYS)
    return merged.withColumns(
        {"counters": retained_counters, "max_error": col("max_error") + decrement}
    )


def start_hot_keys(
    stream: DataFrame, schedule: Schedule, summaries: KeyedStore, counters: int = 400
) -> StreamingQuery:
    """Track each day's most frequent cards and merchants with a fixed number of counters."""
    unpivoted_keys = stack(lit(2), lit("card"), "card_id", lit("merchant"), "merchant")
    keys = stream.select(
        utc_day("arrived_at").alias("arrival_day"),
        unpivoted_keys.alias("key_kind", "key_value"),
    ).filter(col("key_value").isNotNull())
    state = CheckpointedState(
        schedule, build_schema(HOT_KEY_SUMMARY_SCHEMA, changed=BOOLEAN)
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.groupBy(*_SUMMARY_KEYS, "key_value").count()) as counts:
            merged = state.save(
                _merge_summaries(counts, state.load(batch), counters), batch
            )
        summaries.upsert(merged.filter("changed"), batch.write_id, batch.number)

    return start(keys, process_batch, schedule)


def hot_keys(summaries: DataFrame, share: float = 0.01) -> DataFrame:
    """Return keys that may have at least ``share`` of their day's rows, with no false negatives."""
    estimates = summaries.select("*", inline("counters"))
    candidates = estimates.filter(
        (col("count") + col("max_error")) / col("rows") >= share
    )
    return candidates.select(
        *_SUMMARY_KEYS, "key_value", col("count").alias("count_estimate")
    )
