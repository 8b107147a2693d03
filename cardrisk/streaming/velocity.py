"""Apply card rules to a stream in event time, across micro-batches and with out-of-order data.

Every job expects rows in arrival order and appends a result once the watermark has passed it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    char_length,
    col,
    count,
    desc,
    lit,
    session_window,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from cardrisk.analytics.patterns import detect_country_hops
from cardrisk.functions.times import SECOND, event_micros, micros_between
from cardrisk.functions.values import country_code
from cardrisk.operators.groups import first_per_key, repeat_rows
from cardrisk.operators.rules import CARD_USES, apply_rules, card_rules
from cardrisk.operators.trailing import TrailingAggregate, with_trailing_aggregates
from cardrisk.operators.velocity import TOLERANCE_SECONDS
from cardrisk.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, STRING_ARRAY, build_schema
from cardrisk.session import session_settings
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.sources.stores import Sink
from cardrisk.streaming.runner import (
    CheckpointedState,
    MicroBatch,
    Schedule,
    start,
    start_append_query,
)
from cardrisk.streaming.watermarks import (
    WATERMARK_SHIFT,
    emit_in_event_time_order,
    filter_keeping_end_marker,
    watermark_on_time_rows,
    unshift_time,
)

RAPID_WINDOW_SCHEMA = build_schema(
    card_id=TEXT, window_start=TIMESTAMP, window_end=TIMESTAMP, txn_count=LONG
)
CARD_SESSION_SCHEMA = build_schema(
    card_id=TEXT,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    txn_count=LONG,
    reasons=STRING_ARRAY,
)
VELOCITY_ALERT_SCHEMA = build_schema(
    transaction_id=TEXT, card_id=TEXT, event_time=TIMESTAMP, window_count=LONG
)
COUNTRY_HOP_SCHEMA = build_schema(
    card_id=TEXT,
    transaction_id=TEXT,
    event_time=TIMESTAMP,
    previous_country=TEXT,
    country=TEXT,
    gap_seconds=DOUBLE,
)

# Merge sessions within each partition before the shuffle to reduce the data for hot card keys.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

Transform = Callable[[DataFrame], DataFrame]


def start_window_counts(
    stream: DataFrame,
    schedule: Schedule,
    output: Sink,
    settings: RuleSettings = DEFAULT_SETTINGS,
    slide_seconds: int | None = None,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Append windows where a card reaches ``rapid_count``. ``slide_seconds`` makes them sliding."""
    duration = settings.window_seconds
    slide = slide_seconds or settings.window_seconds
    intervals = (
        f"{seconds} seconds"
        for seconds in (duration, slide, WATERMARK_SHIFT // SECOND % slide)
    )
    window = F.window("event_time", *intervals)
    rapid_windows_df = (
        watermark_on_time_rows(stream, tolerance_seconds)
        .groupBy("card_id", window)
        .agg(count("*").alias("txn_count"))
        .filter(col("txn_count") >= settings.rapid_count)
        .select(
            "card_id",
            unshift_time("window.start"),
            unshift_time("window.end"),
            "txn_count",
        )
        .toDF(*RAPID_WINDOW_SCHEMA.names)
    )
    return start_append_query(rapid_windows_df, output, schedule)


def start_card_sessions(
    stream: DataFrame,
    schedule: Schedule,
    output: Sink,
    settings: RuleSettings = DEFAULT_SETTINGS,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Append each closed card session that triggers a card rule."""
    sessions_df = (
        watermark_on_time_rows(stream, tolerance_seconds)
        .groupBy(
            "card_id",
            session_window("event_time", f"{settings.window_seconds} seconds"),
        )
        .agg(
            F.min(event_micros()).alias("first"),
            F.max(event_micros()).alias("last"),
            count("*").alias(CARD_USES),
        )
    )
    flagged_df = apply_rules(sessions_df, card_rules(settings)).filter(
        array_size("reasons") > 0
    )
    time_columns = (unshift_time(timestamp_micros(name)) for name in ("first", "last"))
    result_df = flagged_df.select("card_id", *time_columns, CARD_USES, "reasons").toDF(
        *CARD_SESSION_SCHEMA.names
    )
    with session_settings(stream.sparkSession, _LOCAL_SESSION_MERGE_CONF):
        return start_append_query(result_df, output, schedule)


def _start_with_history(
    stream: DataFrame,
    columns: Sequence[str],
    schedule: Schedule,
    output: Sink,
    lookback_micros: int,
    transform: Transform,
    compact_history: Transform = lambda df: df,
) -> StreamingQuery:
    """Apply a batch transform that looks back at most ``lookback_micros`` to a watermarked stream.

    ``transform`` receives each micro-batch of finalized rows plus the earlier rows still within the
    lookback window, as reduced by ``compact_history``. Only results for the new rows are appended.
    """
    finalized_df = emit_in_event_time_order(stream, columns)
    history = CheckpointedState(schedule, finalized_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        df = batch.rows.withColumn("is_new", lit(True)).unionByName(
            history.load(batch), allowMissingColumns=True
        )
        output.append(transform(df).filter("is_new"), batch.write_id)
        max_event_time = batch.rows.agg(F.max("event_time")).scalar()
        history.save(
            compact_history(
                df.filter(
                    micros_between("event_time", max_event_time) <= lookback_micros
                )
            ),
            batch,
        )

    return start(finalized_df, process_batch, schedule)


def start_velocity_alerts(
    stream: DataFrame,
    schedule: Schedule,
    output: Sink,
    settings: RuleSettings = DEFAULT_SETTINGS,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Append each transaction whose card reaches ``rapid_count`` within the trailing window."""
    lookback_micros = settings.window_seconds * SECOND

    def detect_rapid_transactions(df: DataFrame) -> DataFrame:
        aggregates = {
            "window_count": TrailingAggregate(
                "exact_sum", col("copies"), lookback_micros
            )
        }
        counts_df = with_trailing_aggregates(
            df, ["card_id"], event_micros(), aggregates
        )
        return repeat_rows(
            counts_df.filter(col("window_count") >= settings.rapid_count), "copies"
        )

    transactions_df = watermark_on_time_rows(stream, tolerance_seconds)
    return _start_with_history(
        transactions_df,
        ["card_id", "transaction_id"],
        schedule,
        output,
        lookback_micros,
        detect_rapid_transactions,
    )


def start_country_hops(
    stream: DataFrame,
    schedule: Schedule,
    output: Sink,
    within_seconds: int = 3_600,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Append transactions where a card changes country within ``within_seconds`` of its last use."""

    def get_latest_per_card(df: DataFrame) -> DataFrame:
        latest_first = [
            desc(name) for name in ("event_time", "transaction_id", "country")
        ]
        return first_per_key(df, ["card_id"], latest_first)

    transactions_df = filter_keeping_end_marker(
        stream, char_length("country") == 2
    ).withColumn("country", country_code())
    return _start_with_history(
        watermark_on_time_rows(transactions_df, tolerance_seconds),
        ["card_id", "transaction_id", "country"],
        schedule,
        output,
        within_seconds * SECOND,
        lambda df: detect_country_hops(df, within_seconds),
        get_latest_per_card,
    )
