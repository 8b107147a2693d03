"""Backtest alternative settings on the feed to estimate alert volume before deploying them."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from cardrisk.functions.times import SECOND, event_micros, floor_div, time_bucket
from cardrisk.functions.values import total
from cardrisk.operators.ordering import with_running_maxima
from cardrisk.operators.rules import CARD_USES, any_fires, card_rules, standard_rules
from cardrisk.operators.scoring import with_card_uses
from cardrisk.operators.trailing import row_count, with_trailing_aggregates
from cardrisk.schemas import DOUBLE, LONG, build_schema
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings, SettingsVersion
from cardrisk.sources.tables import values_to_dataframe, empty_dataframe

_COUNT_COLUMN_BY_RULE = {
    "LARGE_AMOUNT": "large_rows",
    "HIGH_RISK_COUNTRY": "country_rows",
    "DUPLICATE_CARD": "duplicate_rows",
    "RAPID_TXN": "rapid_rows",
}
_ALERT_VOLUME_SCHEMA = build_schema(
    settings_id=LONG,
    **dict.fromkeys(_COUNT_COLUMN_BY_RULE.values(), LONG),
    alerts=LONG,
    score_total=DOUBLE,
)
_FLAGGED_COUNTS_SCHEMA = build_schema(
    settings_id=LONG, flagged_rows=LONG, flagged_cards=LONG
)


def _build_result_struct(
    version: SettingsVersion, aggregates: Mapping[str, Column]
) -> Column:
    fields = (value.alias(name) for name, value in aggregates.items())
    return struct(lit(version.settings_id).cast(LONG).alias("settings_id"), *fields)


def backtest_alert_volume(
    feed: DataFrame, versions: Sequence[SettingsVersion]
) -> DataFrame:
    """Count the rows each rule would flag under each settings version.

    All versions are aggregated in a single pass, without replicating the feed per version.
    """
    if not versions:
        return empty_dataframe(feed.sparkSession, _ALERT_VOLUME_SCHEMA)

    def build_metrics(version: SettingsVersion) -> Column:
        rules = standard_rules(version.settings)
        counts = {
            _COUNT_COLUMN_BY_RULE[rule.code]: count_if(rule.fires) for rule in rules
        }
        score_total = reduce(
            add, (count_if(rule.fires) * rule.weight for rule in rules)
        )
        totals = {
            "alerts": count_if(any_fires(rules)),
            "score_total": F.round(score_total, 2),
        }
        return _build_result_struct(version, counts | totals)

    results = with_card_uses(feed).agg(
        array(*map(build_metrics, versions)).alias("loads")
    )
    return results.select(inline("loads"))


def backtest_velocity_rule(
    feed: DataFrame, versions: Sequence[SettingsVersion]
) -> DataFrame:
    """Count the rows and cards the event-time velocity rule would flag per settings version.

    A window always includes the current row and rows with the same timestamp, even if its
    configured length is negative.
    """
    if not versions:
        return empty_dataframe(feed.sparkSession, _FLAGGED_COUNTS_SCHEMA)

    def get_window_seconds(version: SettingsVersion) -> int:
        return max(version.settings.window_seconds, 0)

    def count_flagged_rows(version: SettingsVersion) -> Column:
        is_rapid = (
            col(f"within_{get_window_seconds(version)}") >= version.settings.rapid_count
        )
        return count_if(is_rapid)

    window_lengths = sorted(set(map(get_window_seconds, versions)))
    aggregates = {
        f"within_{length}": row_count(length * SECOND) for length in window_lengths
    }
    transactions = feed.select("card_id", "event_time")
    window_counts = with_trailing_aggregates(
        transactions, ["card_id"], event_micros(), aggregates
    )
    card_counts = window_counts.groupBy("card_id").agg(
        array(*map(count_flagged_rows, versions)).alias("flagged")
    )

    def build_metrics(index: int, version: SettingsVersion) -> Column:
        flagged_count = col("flagged")[index]
        metrics = {
            "flagged_rows": total(flagged_count),
            "flagged_cards": count_if(flagged_count > 0),
        }
        return _build_result_struct(version, metrics)

    results = card_counts.agg(
        array(*(build_metrics(*pair) for pair in enumerate(versions))).alias("loads")
    )
    return results.select(inline("loads"))


def backtest_trigger_intervals(
    feed: DataFrame,
    intervals: Sequence[int] = (1, 5, 30, 60, 300),
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute micro-batch statistics and card rule hits for each trigger interval in seconds.

    Every batch falls within one period of the intervals' least common multiple. Partitioning the
    counts by card and period therefore lets all intervals be evaluated without reshuffling them.
    """
    step = math.gcd(*intervals)
    period = math.lcm(*intervals)
    card_counts = (
        feed.groupBy(
            "card_id", (time_bucket("arrived_at", step * SECOND) * step).alias("second")
        )
        .count()
        .withColumn("period", floor_div(col("second"), period))
        .repartition("card_id", "period")
        .withColumn("interval_seconds", explode(lit(sorted(set(intervals)))))
        .withColumn("batch", col("second") - pmod("second", "interval_seconds"))
        .groupBy("card_id", "period", "interval_seconds", "batch")
        .agg(F.sum("count").alias(CARD_USES))
    )
    flagged_counts = {
        _COUNT_COLUMN_BY_RULE[rule.code]: F.sum(when(rule.fires, col(CARD_USES)))
        for rule in card_rules(settings)
    }
    batches = card_counts.groupBy("interval_seconds", "batch").agg(
        F.sum(CARD_USES).alias("rows"),
        *(expr.alias(name) for name, expr in flagged_counts.items()),
    )
    results = batches.groupBy("interval_seconds").agg(
        count("*").alias("batches"),
        F.max("rows").alias("largest_batch"),
        *(F.sum(name).alias(name) for name in flagged_counts),
    )
    requested_intervals = values_to_dataframe(
        feed.sparkSession, "interval_seconds", intervals
    )
    return requested_intervals.join(results, "interval_seconds", "left").fillna(0)


def simulate_backlog(
    feed: DataFrame,
    batch_caps: Sequence[int] = (1, 10, 100, 1_000, 10_000),
    trigger_seconds: int = 5,
    retention_seconds: int = 86_400,
) -> DataFrame:
    """Simulate topic wait times and peak backlog for each cap on rows per trigger.

    For a given cap, trigger ``t`` processes the slots starting at ``t * cap``. Each row takes the
    slot after the previous row's or the first slot of the trigger after its arrival, whichever is
    later. ``slot - position`` is therefore a running maximum, which avoids iterating over a queue.
    """
    if min(batch_caps) < 1:
        raise ValueError("a cap must be at least 1")
    interval = trigger_seconds * SECOND
    position = col("position")
    next_trigger = floor_div(col("arrival"), interval) + 1
    slot_offsets = {f"lead_{cap}": next_trigger * cap - position for cap in batch_caps}
    arrivals = feed.select(unix_micros("arrived_at").alias("arrival"))

    def build_metrics(cap: int) -> Column:
        slot = col(f"lead_{cap}") + position
        wait_micros = floor_div(slot, cap) * interval - col("arrival")
        return struct(
            lit(cap).alias("batch_cap"),
            count_if(wait_micros > interval).alias("delayed_rows"),
            count_if(wait_micros > retention_seconds * SECOND).alias("over_retention"),
            greatest(F.max(slot + 1 - (next_trigger + 1) * cap), lit(0)).alias(
                "peak_backlog"
            ),
            (avg(wait_micros) / SECOND).alias("mean_wait_seconds"),
            (F.max(wait_micros) / SECOND).alias("max_wait_seconds"),
        )

    queued = with_running_maxima(arrivals, ["arrival"], slot_offsets)
    return queued.agg(array(*map(build_metrics, batch_caps)).alias("outcomes")).select(
        inline("outcomes")
    )
