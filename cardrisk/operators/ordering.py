"""Row numbers, lags, running sums and exact quantiles over a global sort order.

A window function would move a whole table or group into one task. These operators range-partition
the rows into roughly equal sorted ranges and collect only one small aggregate record per range.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from cardrisk.functions.times import floor_div
from cardrisk.functions.values import total
from cardrisk.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33
_ROWS_PER_BLOCK = 256
_MIN_LONG = -(2**63)


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def repartition_by_range(
    df: DataFrame, order_by: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order_by``.

    The source partition id breaks ties, so even large runs of identical rows are split up.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )


def _materialize_sorted_ranges(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows and add their ``_range`` id and ``_offset`` within that range.

    The result is materialized because range boundaries are sampled and could change if recomputed.
    """
    sorted_df = repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    return materialized.withColumns(
        {
            "_range": shiftright("_serial", _ROW_BITS).cast("int"),
            "_offset": col("_serial") % (1 << _ROW_BITS),
        }
    ).drop("_serial")


def _collect_range_aggregates(
    sorted_df: DataFrame, aggregates: Sequence[Column], empty: int = 0
) -> list[list[int]]:
    """Collect each integer aggregate as a list indexed by range, using ``empty`` for empty ranges."""
    by_range = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_range").agg(*aggregates).collect()
    }
    range_ids = range(max(by_range, default=0) + 1)
    return [
        [
            by_range[range_id][index] if range_id in by_range else empty
            for range_id in range_ids
        ]
        for index in range(len(aggregates))
    ]


def _lookup_by_range(values: Iterable[int]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<long>")[col("_range")]


def _range_prefix_sum(range_sums: Sequence[int]) -> Column:
    return _lookup_by_range(accumulate(range_sums, initial=0))


def _number_rows_across_ranges(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    sorted_df = _materialize_sorted_ranges(df, order_by)
    (range_sizes,) = _collect_range_aggregates(sorted_df, [count("*")])
    return sorted_df.withColumn(
        output_col, _range_prefix_sum(range_sizes) + col("_offset") + 1
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number. The sort runs eagerly."""
    return _number_rows_across_ranges(df, order_by, output_col).drop(
        "_range", "_offset"
    )


def with_running_maxima(
    df: DataFrame, order_by: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add the row number ``position`` and each value's running maximum, including the current row.

    The values must be non-null integers and may reference ``position``.
    """
    numbered = _number_rows_across_ranges(df, order_by, "position")
    maxima_by_value = _collect_range_aggregates(
        numbered, list(map(F.max, values.values())), empty=_MIN_LONG
    )
    window = Window.partitionBy("_range").orderBy("_offset")
    running_maxima = {
        name: greatest(
            _lookup_by_range(accumulate(range_maxima, max, initial=_MIN_LONG)),
            F.max(value).over(window),
        )
        for (name, value), range_maxima in zip(values.items(), maxima_by_value)
    }
    return numbered.withColumns(running_maxima).drop("_range", "_offset")


def with_running_sums(
    df: DataFrame, order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Replace integer columns with their running sums, including the current row.

    Also adds a ``totals`` struct with each column's grand total.
    """
    sorted_df = _materialize_sorted_ranges(df, order_by)
    range_sums = dict(
        zip(
            columns,
            _collect_range_aggregates(sorted_df, [total(name) for name in columns]),
        )
    )
    window = Window.partitionBy("_range").orderBy("_offset")
    running_sums = {
        name: _range_prefix_sum(range_sums[name]) + F.sum(name).over(window)
        for name in columns
    }
    totals = struct(
        *(lit(sum(range_sums[name])).cast("long").alias(name) for name in columns)
    )
    return sorted_df.withColumns(running_sums | {"totals": totals}).drop(
        "_range", "_offset"
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, fields: Sequence[str]
) -> DataFrame:
    """Add the preceding row's ``fields`` as ``previous``, per key, dropping each key's first row.

    The lag runs over blocks of consecutive rows, each padded with the previous block's last row.
    """
    position = col("_position")
    current_block, next_row_block = (
        floor_div(pos, _ROWS_PER_BLOCK) for pos in (position, position + 1)
    )
    blocks = with_global_row_number(df, [*keys, *order_by], "_position").withColumn(
        "_block", explode(sequence(current_block, next_row_block))
    )
    block_window = Window.partitionBy("_block").orderBy(position)
    lagged = blocks.withColumn(
        "previous", lag(struct(*keys, *fields)).over(block_window)
    )
    for key in keys:
        lagged = lagged.filter(col(key) == col("previous")[key])
    deduplicated = lagged.filter(col("_block") == current_block).drop(
        "_position", "_block"
    )
    return deduplicated.withColumn("previous", col("previous").dropFields(*keys))


def key_offsets_and_sizes(
    numbered: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's offset (``before``) and row count (``size``) from rows numbered in key order."""
    return numbered.groupBy(*keys).agg(
        (F.min("position") - 1).alias("before"), count("*").alias("size"), *extra_aggs
    )


def exact_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each key's row count (``size``) and its exact value at each named rank.

    Each of ``rank_fns`` maps the row count to a 1-based rank in ascending order. ``extra_aggs`` are
    additional aggregates over ``value_col``.
    """
    numbered = with_global_row_number(df.select(*keys, value_col), [*keys, value_col])
    key_stats = key_offsets_and_sizes(numbered, keys, *extra_aggs)
    positions = {
        name: col("before") + rank_fn(col("size")) for name, rank_fn in rank_fns.items()
    }
    targets = key_stats.withColumn("position", explode(array(*positions.values())))
    rank_values = [
        F.max(when(col("position") == position, col(value_col))).alias(name)
        for name, position in positions.items()
    ]
    joined = targets.join(numbered.select("position", value_col), "position")
    return joined.groupBy(*key_stats.columns).agg(*rank_values).drop("before")
