"""Event-time card velocity rules, independent of batch boundaries and arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from cardrisk.functions.times import SECOND, event_micros, micros_between, time_bucket
from cardrisk.operators.groups import join_summary_salted
from cardrisk.operators.rules import CARD_USES, apply_rules, card_rules, standard_rules
from cardrisk.operators.scoring import with_card_uses
from cardrisk.operators.trailing import (
    row_count,
    with_lookahead_flag,
    with_trailing_aggregates,
)
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings

TOLERANCE_SECONDS = 600


def filter_with_card_and_time(rows: DataFrame) -> DataFrame:
    """Return rows with a non-null card ID and event time."""
    return rows.filter(col("card_id").isNotNull() & col("event_time").isNotNull())


def is_on_time(tolerance_seconds: int = TOLERANCE_SECONDS) -> Column:
    """Return true for rows that arrived within the tolerance of their event time, early or late."""
    return (
        F.abs(micros_between("event_time", "arrived_at")) <= tolerance_seconds * SECOND
    )


def with_window_count(
    rows: DataFrame, seconds: int, output_col: str = "window_count"
) -> DataFrame:
    """Add the per-card row count over a trailing window of ``seconds``.

    Both bounds and timestamp ties are included. The count is null if the card or time is null.
    """
    return with_trailing_aggregates(
        rows, ["card_id"], event_micros(), {output_col: row_count(seconds * SECOND)}
    )


def flag_velocity(
    rows: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``window_count`` and ``is_rapid``, true if the count reaches ``settings.rapid_count``."""
    is_rapid = coalesce(col("window_count") >= settings.rapid_count, lit(False))
    return with_window_count(rows, settings.window_seconds).withColumn(
        "is_rapid", is_rapid
    )


def score_by_event_time(
    rows: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the four standard rules, counting card uses over the trailing window."""
    with_counts = with_window_count(rows, settings.window_seconds, CARD_USES)
    return apply_rules(with_counts, standard_rules(settings)).drop(CARD_USES)


def with_sessions(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` and ``session_rows``. A gap over ``gap_seconds`` ends a session.

    Rows in the same gap-sized time bucket always share a session, so sessionisation runs on one
    row per card and bucket. This bounds the rows per card by the time range, even for hot keys.
    """
    gap_micros = gap_seconds * SECOND
    bucketed = filter_with_card_and_time(rows).withColumn(
        "_slot", time_bucket("event_time", max(gap_micros, 1))
    )
    bucket_stats = bucketed.groupBy("card_id", "_slot").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("_rows"),
    )
    card_window = Window.partitionBy("card_id").orderBy("_slot")
    idle_micros = micros_between(lag("last").over(card_window), "first")
    sessions = (
        bucket_stats.withColumn(
            "opens", when(idle_micros <= gap_micros, None).otherwise(col("first"))
        )
        .withColumn("session_start", F.max("opens").over(card_window))
        .withColumn(
            "session_rows",
            F.sum("_rows").over(Window.partitionBy("card_id", "session_start")),
        )
        .select("card_id", "_slot", "_rows", "session_start", "session_rows")
    )
    multi_row_sessions = sessions.filter(col("session_rows") > 1)
    single_row_defaults = {
        "session_start": coalesce("session_start", "event_time"),
        "session_rows": coalesce("session_rows", lit(1)),
    }
    joined = join_summary_salted(
        bucketed, multi_row_sessions, ["card_id", "_slot"], "_rows"
    )
    return joined.withColumns(single_row_defaults).drop("_slot", "_rows")


def score_sessions(
    rows: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the two card rules, counting card uses over the row's session."""
    with_counts = with_sessions(rows, settings.window_seconds)
    with_counts = with_counts.withColumn(CARD_USES, col("session_rows"))
    return apply_rules(with_counts, card_rules(settings)).drop(CARD_USES)


def with_burst_flag(
    rows: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``in_burst``, true if any window containing the row reaches ``settings.rapid_count``.

    Any such window can be shifted to end on a row, so a row is in a burst if and only if a
    trailing window ending at most one window length later reaches the threshold.
    """
    rapid_window_ends = flag_velocity(
        rows.select("card_id", "event_time"), settings
    ).filter("is_rapid")
    return with_lookahead_flag(
        rows,
        rapid_window_ends,
        ["card_id"],
        settings.window_seconds * SECOND,
        "in_burst",
    )


def rapid_disagreements(
    rows: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return rows where the batch and event-time velocity checks disagree, with a ``finding``."""
    card_rows = rows.filter(col("card_id").isNotNull())
    compared = with_card_uses(with_burst_flag(card_rows, settings), among=card_rows)
    is_rapid_in_batch = col(CARD_USES) >= settings.rapid_count
    finding = when(is_rapid_in_batch, "batch_only").otherwise("missed_by_batch")
    mismatches = compared.filter(is_rapid_in_batch != col("in_burst"))
    return mismatches.withColumn("finding", finding).drop(CARD_USES, "in_burst")


def rapid_missed_by_stream(
    rows: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return rapid rows that streaming misses due to early or late arrivals in their window.

    ``window_count`` counts all rows in the window; ``punctual_count`` counts only the on-time rows
    the stream processed. A row that itself arrives outside the tolerance is always missed.
    """
    on_time = is_on_time(tolerance_seconds)
    window_micros = settings.window_seconds * SECOND
    aggregates = {
        "window_count": row_count(window_micros),
        "punctual_count": row_count(window_micros, on_time),
    }
    is_rapid = col("window_count") >= settings.rapid_count
    rapid_rows = with_trailing_aggregates(
        rows, ["card_id"], event_micros(), aggregates
    ).filter(is_rapid)
    return rapid_rows.filter(~on_time | (col("punctual_count") < settings.rapid_count))
