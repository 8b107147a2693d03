"""Skew-resistant joins and per-key operations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    grouping,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cardrisk.workspace import materialize

# Maximum number of hot keys to broadcast. Any key beyond these holds at most 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Keys with fewer rows than this fit comfortably in a single task.
HOT_KEY_ROWS = 20_000

# Target rows per window task. A task buffers its rows once per window sort order.
WINDOW_TASK_ROWS = 200_000

# Salted joins give a key one salt bucket per 40 sampled rows, or about 2,000 input rows.
SAMPLED_SHARE = 0.02
SAMPLED_ROWS_PER_LANE = 40
MAX_LANES = 10_000


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a summary with one row per key, using null-safe equality.

    An aggregation followed by this join replaces a window over the key: partial aggregation shrinks
    hot keys before the shuffle, and adaptive query execution (AQE) splits skewed join partitions.
    AQE only does so when both sides come directly from a shuffle. The null-safe condition forces
    that; plain equality would reuse the aggregation's partitioning and leave a hot key in one task.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(summary_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _lanes(count: str) -> Column:
    return least(ceil(col(count) / SAMPLED_ROWS_PER_LANE), lit(MAX_LANES)).cast("int")


def _sampled_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys).sample(SAMPLED_SHARE, seed=0).groupBy(*keys).count()


def _expected_sample_counts(
    summary_df: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Scale full per-key row counts down to their expected counts in a sample."""
    return summary_df.select(*keys, (col(size) * SAMPLED_SHARE).alias("count"))


def _salted_keys(sample_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the largest keys that need salting, with their salt bucket count in ``_lanes``."""
    bucket_counts = sample_counts.select(*keys, _lanes("count").alias("_lanes"))
    return (
        bucket_counts.filter(col("_lanes") > 1).sort(desc("_lanes")).limit(MAX_HOT_KEYS)
    )


def _join_on_salt(
    rows: DataFrame,
    hot_keys: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Salt the hot keys in ``rows``, replicate ``other`` across its ``_lanes`` buckets, and join."""
    salt = zeroifnull(spark_partition_id() % col("_lanes"))
    salted = (
        join_summary(rows, broadcast(hot_keys), keys)
        .withColumn("_lane", salt)
        .drop("_lanes")
    )
    replicated = other.withColumn("_lane", explode(sequence(lit(0), col("_lanes") - 1)))
    return join_summary(salted, replicated.drop("_lanes"), [*keys, "_lane"], how).drop(
        "_lane"
    )


def join_summary_salted(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "left",
    sample: bool = True,
) -> DataFrame:
    """Run a salted ``join_summary``, where the summary's ``size`` column is each key's row count.

    AQE detects skew from compressed sizes, so it misses large runs of identical rows. This join
    spreads each hot key over salt buckets and replicates its summary row to each bucket. The bucket
    count comes from a sample for ``rows`` and from the full count for the summary. The latter is
    never lower, so the result doesn't depend on the sample.

    With ``sample=False``, both bucket counts come from the summary. This saves a scan if the
    summary is a plain aggregation, since Spark reuses its shuffle.
    """
    counts = (
        _sampled_counts(rows, keys)
        if sample
        else _expected_sample_counts(summary_df, keys, size)
    )
    hot_keys = _salted_keys(counts, keys)
    return _join_on_salt(
        rows, hot_keys, summary_df.withColumn("_lanes", _lanes(size)), keys, how
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Run a salted join, collecting the hot keys eagerly so that both sides use the same set.

    Hot keys are detected by sampling ``rows``, unless ``other`` has one row per key and ``size``
    names its row count column. Falls back to ``join_summary`` if there are no hot keys.
    """
    counts = (
        _expected_sample_counts(other, keys, size)
        if size
        else _sampled_counts(rows, keys)
    )
    hot_keys_arrow = _salted_keys(counts, keys).toArrow()
    if not hot_keys_arrow.num_rows:
        return join_summary(rows, other, keys, how)
    hot_keys = rows.sparkSession.createDataFrame(hot_keys_arrow)
    other_with_buckets = join_summary(other, broadcast(hot_keys), keys).fillna(
        {"_lanes": 1}
    )
    return _join_on_salt(rows, hot_keys, other_with_buckets, keys, how)


def repartition_for_windows(
    rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the row count ``size``.

    AQE sizes tasks by compressed bytes, which is a poor estimate of the memory that chained
    windows need, and it never creates more tasks than the session has shuffle partitions.
    """
    if size <= WINDOW_TASK_ROWS:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(size / WINDOW_TASK_ROWS)), *keys)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular-key rows, repartitioned for windows, and the hot-key rows or ``None``.

    Keys are counted eagerly and hot-key rows are materialized with all their columns, so the input
    is scanned at most three times, however often the hot-key rows are reused.
    """
    hot_key = when(col("count") >= HOT_KEY_ROWS, struct(*keys)).alias("_key")
    counts = rows.groupBy(*keys).count().select(hot_key, "count")
    total_and_hot_counts = (
        counts.rollup("_key")
        .agg(F.sum("count").alias("_rows"), (grouping("_key") == 1).alias("_is_total"))
        .filter(col("_is_total") | col("_key").isNotNull())
        .sort(desc("_is_total"), desc("_rows"))
        .limit(1 + MAX_HOT_KEYS)
        .select("_key.*", "_rows")
        .toArrow()
    )
    total_count, *hot_counts = total_and_hot_counts["_rows"].to_pylist() or [0]
    if not hot_counts:
        return repartition_for_windows(rows, keys, total_count), None
    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(
            total_and_hot_counts[1:].drop_columns("_rows")
        )
    )
    regular_df = join_summary(rows, hot_keys, keys, "left_anti")
    return (
        repartition_for_windows(regular_df, keys, total_count - sum(hot_counts)),
        materialize(join_summary(rows, hot_keys, keys, "left_semi")),
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their 1-based row number in ``place``.

    For counts up to 1,000, Spark applies the per-key limit within each task before shuffling.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, then drop that column."""
    return rows.withColumn(copies, explode(sequence(lit(1), copies))).drop(copies)
