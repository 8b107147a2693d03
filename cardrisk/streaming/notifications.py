"""Enrich and throttle a stream of alerts for notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions.times import SECOND
from cardrisk.operators.groups import repeat_rows
from cardrisk.schemas import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    STORED_ALERT_SCHEMA,
    TEXT,
    pick,
    build_schema,
)
from cardrisk.sources.feeds import is_end_of_feed
from cardrisk.sources.stores import Sink
from cardrisk.streaming.kernels import with_period_start
from cardrisk.streaming.runner import CheckpointedState, MicroBatch, Schedule, start
from cardrisk.streaming.watermarks import (
    filter_keeping_end_marker,
    partition_salt,
    unshift_time,
    with_shifted_watermark,
)
from cardrisk.workspace import materialize

_ALERT = pick(STORED_ALERT_SCHEMA, "transaction_id", "detected_at", "reasons", "score")
ALERT_WITH_CONTEXT = build_schema(
    _ALERT, is_matched=BOOLEAN, merchant=TEXT, event_time=TIMESTAMP
)

_PERIOD = build_schema(
    card_id=TEXT, start=LONG, transaction_id=TEXT, alerts=LONG, max_score=DOUBLE
)
NOTIFICATION = build_schema(
    card_id=TEXT,
    notified_at=TIMESTAMP,
    transaction_id=TEXT,
    alerts=LONG,
    max_score=DOUBLE,
)


def start_alert_context(
    alerts: DataFrame,
    transactions: DataFrame,
    schedule: Schedule,
    output: Sink,
    wait_seconds: int = 600,
    watermark_delay_seconds: int = 0,
) -> StreamingQuery:
    """Enrich each alert with the merchant and event time of its transaction.

    An alert matches a transaction ingested at most ``wait_seconds`` before it. The time bound lets
    Spark evict state on both sides of the join and emit unmatched alerts. Duplicate alerts are
    collapsed into one counted row for the join, so a retry storm doesn't cause task skew.

    After a restart, Spark's watermark only advances once both streams have received data. Bounded
    feeds should therefore both be closed during, or just before, the same run.
    """
    alerts = with_shifted_watermark(
        alerts, "detected_at", watermark_delay_seconds
    ).select(*_ALERT.names, partition_salt())
    alert_counts = alerts.groupBy(*alerts.columns).agg(count("*").alias("copies"))
    # The join drops null ids before the watermark sees them, so the end-of-feed marker needs an id.
    transactions = filter_keeping_end_marker(
        transactions, col("ingested_at").isNotNull()
    ).withColumn("stored_id", coalesce("transaction_id", lit("")))
    transaction_context = with_shifted_watermark(
        transactions, "ingested_at", watermark_delay_seconds
    ).select("stored_id", "ingested_at", "merchant", "event_time")
    deadline = col("ingested_at") + expr(f"INTERVAL {wait_seconds:d} SECONDS")
    in_time_range = col("detected_at").between(col("ingested_at"), deadline)
    joined = alert_counts.join(
        transaction_context,
        (col("transaction_id") == col("stored_id")) & in_time_range,
        "left",
    )

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.rows.withColumns(
            {
                "is_matched": col("stored_id").isNotNull(),
                "detected_at": unshift_time("detected_at"),
            }
        )
        repartitioned = rows.repartition("transaction_id", "detected_at", "lane")
        output.append(repeat_rows(repartitioned, "copies"), batch.write_id)

    return start(joined, process_batch, schedule)


def _merge_periods(alerts: DataFrame, start_column: str) -> DataFrame:
    """Aggregate rows into one period per card and ``start_column`` value."""
    return alerts.groupBy("card_id", col(start_column).alias("start")).agg(
        F.min(struct("start", "transaction_id"))["transaction_id"].alias(
            "transaction_id"
        ),
        F.sum("alerts").alias("alerts"),
        F.max("max_score").alias("max_score"),
    )


def _suppression_periods(alerts: DataFrame, length: int) -> DataFrame:
    """Merge alerts and open periods into suppression periods.

    Only rows less than ``length`` from another row of the same card are processed in Python; the
    rest stay in the JVM.
    """
    card_window = Window.partitionBy("card_id").orderBy("start")
    time = col("start")
    min_gap = least(
        time - lag(time).over(card_window), lead(time).over(card_window) - time
    )
    events = _merge_periods(alerts, "start").withColumn(
        "near", (min_gap < length).eqNullSafe(True)
    )
    with_periods = with_period_start(events.filter("near").drop("near"), length)
    return _merge_periods(with_periods, "period_start").unionByName(
        events.filter("NOT near").drop("near")
    )


def start_throttle(
    alerts: DataFrame, schedule: Schedule, output: Sink, suppression_seconds: int = 600
) -> StreamingQuery:
    """Emit one notification per card and suppression period, once the period ends.

    Each period's start depends on the previous one, which a window can't express, so open periods
    are checkpointed between micro-batches. Alerts in a batch share a timestamp and are aggregated
    first, so a card's task input scales with the number of batches, not the number of alerts.
    Alerts must arrive in detection order.
    """
    duration = suppression_seconds * SECOND
    state = CheckpointedState(schedule, _PERIOD)
    alert_events = filter_keeping_end_marker(alerts, col("card_id").isNotNull()).select(
        "card_id",
        unix_micros("detected_at").alias("start"),
        "transaction_id",
        lit(1).cast(LONG).alias("alerts"),
        col("score").alias("max_score"),
        is_end_of_feed(alerts).alias("closing"),
    )

    def process_batch(batch: MicroBatch) -> None:
        latest_time, feed_ended = batch.rows.agg(
            F.max("start"), bool_or("closing")
        ).first()
        rows = (
            batch.rows.filter("NOT closing")
            .drop("closing")
            .unionByName(state.load(batch))
        )
        periods = materialize(_suppression_periods(rows, duration))
        is_closed = lit(True) if feed_ended else col("start") <= latest_time - duration
        notifications = periods.filter(is_closed).withColumn(
            "notified_at", timestamp_micros("start")
        )
        output.append(notifications, batch.write_id)
        state.save(periods.filter(~is_closed), batch)

    return start(alert_events, process_batch, schedule)
