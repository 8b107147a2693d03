"""Exact trailing-window aggregates per key, in linear time and without task skew.

A sliding ``RANGE`` frame sends all rows of a key to one task and recomputes the frame for every
row. Here, regular keys use a per-key window built only from running aggregates.

Hot keys are pre-aggregated to one row per point (a value of the ordering column), and the points
are bucketed into slices whose width divides every lookback (``reach``). The window ending at a
point then has three parts::

         | slice     | slice     | slice     | slice     |
               [ tail |      full slices      | head ]

The head is a running aggregate within the point's own slice. The tail is a reverse running
aggregate over copies of the points shifted forward by the lookback. The full slices are computed
from one row per key and slice. Each task therefore processes one slice of a key, or one row per
slice; both are bounded by the time span rather than by data volume.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardrisk.functions.times import MINUTE, event_micros, floor_div, time_bucket
from cardrisk.operators.groups import (
    join_summary_salted,
    split_hot_keys,
    repartition_for_windows,
)

MAX_SLICE_WIDTH = MINUTE

_AGGREGATES = {"exact_sum": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class TrailingAggregate:
    """An aggregate of ``value`` over a lookback of ``reach``, which is unbounded if ``None``.

    ``exact_sum`` requires integers or decimals. It is the cheapest kind and returns 0 for an empty
    window, whereas the other kinds return null.
    """

    kind: Literal["exact_sum", "sum", "min", "max"]
    value: Column
    reach: int | None

    def __post_init__(self) -> None:
        if self.reach is not None and self.reach < 0:
            raise ValueError(f"a reach can't be negative: {self.reach}")

    def aggregate(self, value: Column | str) -> Column:
        return _AGGREGATES[self.kind](value)

    def combine(self, partials: Sequence[Column]) -> Column:
        """Merge partial aggregates over disjoint parts of a window. Any of them may be null."""
        if self.kind == "exact_sum":
            return reduce(lambda a, b: a + b, map(zeroifnull, partials))
        if self.kind == "sum":
            return reduce(lambda a, b: coalesce(a + b, a, b), partials)
        return reduce(least if self.kind == "min" else greatest, partials)


def row_count(
    lookback: int | None, condition: Column | None = None
) -> TrailingAggregate:
    """Build a trailing row count, optionally limited to rows that satisfy ``condition``."""
    return TrailingAggregate(
        "exact_sum", lit(1) if condition is None else condition.cast("int"), lookback
    )


def _window_aggregate(
    keys: Sequence[str], order_col: str, agg: TrailingAggregate, inclusive: bool
) -> Column:
    """Compute a trailing aggregate using per-key window functions.

    Only expanding frames are used, since Spark updates them incrementally instead of recomputing.
    """

    def running_agg(window: WindowSpec, upper_bound: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, upper_bound)
        return agg.aggregate(agg.value).over(frame)

    key_window = Window.partitionBy(*keys)
    frame_end = 0 if inclusive else -1
    lookback = agg.reach
    cumulative = agg.combine([running_agg(key_window.orderBy(order_col), frame_end)])
    if lookback is None:
        return cumulative
    if agg.kind == "exact_sum":
        return cumulative - zeroifnull(
            running_agg(key_window.orderBy(order_col), -lookback - 1)
        )

    # Other kinds can't be subtracted, so bucket the ordering column into window-sized blocks. Each
    # window then covers a prefix of the current row's block and a suffix of its oldest row's block.
    block = floor_div(col(order_col), lookback + 1)
    block_window = Window.partitionBy(*keys, block)
    suffix = running_agg(block_window.orderBy(desc(order_col)), 0)
    lookback_frame = key_window.orderBy(desc(order_col)).rangeBetween(
        Window.unboundedPreceding, lookback
    )
    oldest_row = last(struct(block.alias("block"), suffix.alias("rest"))).over(
        lookback_frame
    )
    previous_suffix = when(oldest_row["block"] < block, oldest_row["rest"])
    return agg.combine(
        [running_agg(block_window.orderBy(order_col), frame_end), previous_suffix]
    )


def _aggregate_partial_slices(
    points: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, TrailingAggregate],
    slice_width: int,
    inclusive: bool,
    max_points: int,
) -> DataFrame:
    """Aggregate the head and tail of each point's window. ``max_points`` bounds the input size."""
    shifts = sorted({0} | {agg.reach or 0 for agg in aggregates.values()})
    shifted = (
        points.withColumn("_shift", explode(lit(shifts)))
        .withColumn("_point", col("_point") + col("_shift"))
        .withColumn("_slice", floor_div(col("_point"), slice_width))
    )
    shifted = repartition_for_windows(
        shifted, [*keys, "_slice"], max_points * len(shifts)
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    frame_end = 0 if inclusive else -1
    head_frame = slice_window.orderBy("_point").rangeBetween(
        Window.unboundedPreceding, frame_end
    )
    tail_frame = slice_window.orderBy(desc("_point"))

    def aggregate_head_and_tail(agg: TrailingAggregate) -> Column:
        if agg.reach == 0:
            return when(lit(inclusive), agg.value)
        frames = (
            {0: head_frame}
            if agg.reach is None
            else {0: head_frame, agg.reach: tail_frame}
        )
        return agg.combine(
            [
                agg.aggregate(when(col("_shift") == shift, agg.value)).over(frame)
                for shift, frame in frames.items()
            ]
        )

    windowed = shifted.withColumns(
        {name: aggregate_head_and_tail(agg) for name, agg in aggregates.items()}
    )
    return windowed.filter(col("_shift") == 0).drop("_shift")


def _aggregate_full_slices(
    points: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, TrailingAggregate],
    slice_width: int,
) -> DataFrame:
    """For each slice, aggregate the full slices between the tail and the head into ``_between``."""
    slices = points.groupBy(
        *keys, floor_div(col("_point"), slice_width).alias("_slice")
    ).agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()))

    def aggregate_preceding_slices(agg: TrailingAggregate) -> Column:
        num_slices = None if agg.reach is None else agg.reach // slice_width - 1
        return _window_aggregate(
            keys, "_slice", replace(agg, reach=num_slices), inclusive=False
        )

    agg_cols = (
        aggregate_preceding_slices(agg).alias(name) for name, agg in aggregates.items()
    )
    return slices.select(*keys, "_slice", struct(*agg_cols).alias("_between"))


def _with_sliced_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, TrailingAggregate],
    inclusive: bool,
    max_slice: int,
) -> DataFrame:
    """Add trailing aggregates to hot-key rows by combining partial and full slices."""
    slice_width = math.gcd(max_slice, *(agg.reach or 0 for agg in aggregates.values()))
    points = df.groupBy(*keys, "_point").agg(
        count("*").alias("_rows"),
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
    )
    point_aggs = {
        name: replace(agg, value=col(name)) for name, agg in aggregates.items()
    }
    windowed = _aggregate_partial_slices(
        points, keys, point_aggs, slice_width, inclusive, df.count()
    )
    partials = {name: [col(name)] for name in aggregates}
    if multi_slice_aggs := {
        name: agg
        for name, agg in point_aggs.items()
        if agg.reach is None or agg.reach > slice_width
    }:
        windowed = windowed.join(
            _aggregate_full_slices(points, keys, multi_slice_aggs, slice_width),
            [*keys, "_slice"],
            "left",
        )
        for name in multi_slice_aggs:
            partials[name].append(col("_between")[name])
    merged_cols = (
        agg.combine(partials[name]).alias(name) for name, agg in aggregates.items()
    )
    summary_df = windowed.select(*keys, "_point", "_rows", *merged_cols)
    return join_summary_salted(df, summary_df, [*keys, "_point"], "_rows").drop("_rows")


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    aggregates: Mapping[str, TrailingAggregate],
    *,
    inclusive: bool = True,
    max_slice: int = MAX_SLICE_WIDTH,
) -> DataFrame:
    """Add per-key trailing aggregates, ordered by the integer column ``order_col``.

    The window's lower bound is always inclusive. The current row and any rows tied with it are
    included if ``inclusive``. Rows with a null key or ordering value are ignored and get nulls.
    Hot-key rows are materialized with all their columns, so select only the needed ones first.
    """
    is_valid = reduce(
        lambda a, b: a & b, (col(name).isNotNull() for name in (*keys, "_point"))
    )
    masked_aggs = {
        name: replace(agg, value=when(is_valid, agg.value))
        for name, agg in aggregates.items()
    }
    df = df.withColumn("_point", order_col)
    regular_df, hot_df = split_hot_keys(df, keys) if keys else (df.limit(0), df)
    window_cols = {
        name: _window_aggregate(keys, "_point", agg, inclusive)
        for name, agg in masked_aggs.items()
    }
    result = regular_df.withColumns(window_cols)
    if hot_df is not None:
        result = result.unionByName(
            _with_sliced_aggregates(hot_df, keys, masked_aggs, inclusive, max_slice)
        )
    masked_cols = {name: when(is_valid, col(name)) for name in aggregates}
    return result.withColumns(masked_cols).drop("_point")


def with_lookahead_flag(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookahead: int,
    output_col: str,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Flag rows followed by an event with the same key within ``lookahead`` microseconds.

    ``events`` must also have the key columns and ``event_time``. Time buckets are as wide as the
    lookahead, so only the last event in the row's bucket and the first in the next need checking.
    """
    bucket_width = max(lookahead, 1)
    event_time = event_micros()
    bucket_offset = col("_back")
    bucketed = df.withColumn("_slot", time_bucket("event_time", bucket_width))
    bucket_bounds = (
        events.select(*keys, "event_time", explode(lit([0, 1])).alias("_back"))
        .withColumn("_slot", floor_div(event_time, bucket_width) - bucket_offset)
        .unionByName(bucketed.select(*keys, "_slot"), allowMissingColumns=True)
        .groupBy(*keys, "_slot")
        .agg(
            F.max(
                when(bucket_offset == 0, event_time if inclusive else event_time - 1)
            ).alias("_until"),
            F.min(when(bucket_offset == 1, event_time - lookahead)).alias("_from"),
            count_if(bucket_offset.isNull()).alias("_rows"),
        )
        .filter((col("_rows") > 0) & coalesce("_until", "_from").isNotNull())
    )
    has_upcoming_event = coalesce(
        (event_time <= col("_until")) | (event_time >= col("_from")), lit(False)
    )
    joined = join_summary_salted(bucketed, bucket_bounds, [*keys, "_slot"], "_rows")
    return joined.withColumn(output_col, has_upcoming_event).drop(
        "_slot", "_until", "_from", "_rows"
    )
