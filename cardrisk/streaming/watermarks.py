"""Watermark helpers whose results don't depend on micro-batch boundaries or absolute event dates.

Spark's initial watermark is the epoch, so it drops all rows at or before that time. Timestamps are
therefore shifted far into the future for watermarking and restored with ``unshift_time``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    raise_error,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from cardrisk.functions.times import DAY
from cardrisk.operators.velocity import TOLERANCE_SECONDS, is_on_time
from cardrisk.sources.feeds import END_OF_FEED, is_end_of_feed

# About 137,000 years. A timestamp further than this from the epoch fails the query.
WATERMARK_SHIFT = 50_000_000 * DAY

# Timestamp of the end-of-feed marker. It advances the watermark past all data rows. The watermark
# never passes the marker itself, so the marker never appears in the output.
_END_OF_TIME = 2 * WATERMARK_SHIFT + 1_000_000 * DAY


def filter_keeping_end_marker(stream: DataFrame, condition: Column) -> DataFrame:
    """Filter a stream, always keeping the end-of-feed marker."""
    return stream.filter(condition | is_end_of_feed(stream))


def shift_time(time_col: str) -> Column:
    """Shift a timestamp forward by ``WATERMARK_SHIFT``, failing on out-of-range values."""
    micros = unix_micros(time_col)
    range_error = raise_error(f"{time_col} is too far from the epoch for a watermark")
    checked_micros = when(
        F.abs(micros) >= WATERMARK_SHIFT - DAY, range_error
    ).otherwise(micros)
    return timestamp_micros(checked_micros + WATERMARK_SHIFT)


def unshift_time(time_col: Column | str) -> Column:
    """Restore a shifted timestamp to its original value."""
    return timestamp_micros(unix_micros(time_col) - WATERMARK_SHIFT)


def with_shifted_watermark(
    stream: DataFrame, time_col: str, delay_seconds: int
) -> DataFrame:
    """Shift and watermark ``time_col``, allowing rows to be up to ``delay_seconds`` out of order.

    Spark drops a row that is exactly on the watermark, hence the extra second.
    """
    end_marker_time = when(is_end_of_feed(stream), timestamp_micros(lit(_END_OF_TIME)))
    shifted_df = stream.withColumn(
        time_col, end_marker_time.otherwise(shift_time(time_col))
    ).drop(END_OF_FEED)
    return shifted_df.withWatermark(time_col, f"{delay_seconds + 1} seconds")


def watermark_on_time_rows(
    stream: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Keep on-time rows that have a card id, and watermark them by event time.

    Each row's event time is compared with its own arrival time, so lateness doesn't depend on
    micro-batch boundaries, and one producer's clock skew can't advance the watermark past other
    rows. The watermark delay is twice the tolerance, since one row may be early by the full
    tolerance and the next equally late.
    """
    on_time_df = filter_keeping_end_marker(
        stream, col("card_id").isNotNull() & is_on_time(tolerance_seconds)
    )
    return with_shifted_watermark(on_time_df, "event_time", 2 * tolerance_seconds)


def partition_salt() -> Column:
    """Return a salt column so that duplicate rows are grouped only within a partition."""
    return spark_partition_id().alias("lane")


def emit_in_event_time_order(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Buffer a watermarked stream in state and emit each row once the watermark passes it.

    Each output micro-batch holds all rows in an event-time range later than that of any previous
    batch. State is keyed by the whole row rather than by card, so a hot card key is spread across
    all tasks. Duplicate rows are collapsed, with their count in ``copies``.
    """
    salted_df = stream.select("event_time", *columns, partition_salt())
    finalized_df = (
        salted_df.groupBy(*salted_df.columns)
        .agg(count("*").alias("copies"))
        .drop("lane")
    )
    return finalized_df.withColumn("event_time", unshift_time("event_time"))
