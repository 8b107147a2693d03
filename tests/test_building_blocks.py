"""Test the skew-resistant operators against brute-force references, using many partitions."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
)

from cardrisk.analytics.backtests import simulate_backlog
from cardrisk.operators import groups
from cardrisk.operators.groups import join_summary, repeat_rows, top_n_per_key
from cardrisk.operators.ordering import (
    repartition_by_range,
    exact_order_statistics,
    with_global_row_number,
    with_previous_row,
    with_running_sums,
)
from cardrisk.operators.trailing import (
    TrailingAggregate,
    with_lookahead_flag,
    with_trailing_aggregates,
)
from cardrisk.schemas import DOUBLE, LONG, TEXT, build_schema
from cardrisk.session import session_settings
from tests.compare import to_multiset, to_dicts
from tests.rows import by_key, column, make_df

POINT_SCHEMA = build_schema(id=LONG, key=TEXT, at=LONG, value=LONG)
REFERENCE_AGGREGATES = {
    "exact_sum": sum,
    "sum": lambda values: sum(values) if values else None,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
}


def sorted_non_null_values(rows) -> list[int]:
    return sorted(row["value"] for row in rows if row["value"] is not None)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot"] * 6 + ["a", "b", "", None]),
            "at": rng.choice([rng.randrange(-150, 150)] * 20 + [None]),
            "value": rng.choice([rng.randrange(-9, 99)] * 5 + [None]),
        }
        for row_id in range(500)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(
    ("reaches", "max_slice"),
    [([12], 60), ([12, 36, 120, None], 60), ([60], 10), ([0, 7, 30], 60), ([None], 25)],
)
def test_trailing_aggregates_match_brute_force(
    spark, rows, monkeypatch, reaches, max_slice, inclusive
):
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(groups, "MAX_HOT_KEYS", 3)
    aggregates = {
        f"{kind}_{lookback}": TrailingAggregate(kind, col("value"), lookback)
        for kind in REFERENCE_AGGREGATES
        for lookback in reaches
    }
    result_df = with_trailing_aggregates(
        make_df(spark, rows, POINT_SCHEMA),
        ["key"],
        col("at"),
        aggregates,
        inclusive=inclusive,
        max_slice=max_slice,
    )
    valid_rows = [row for row in rows if None not in (row["key"], row["at"])]

    def compute_expected(
        key: str | None, timestamp: int | None, aggregate: TrailingAggregate
    ):
        if None in (key, timestamp):
            return None
        max_distance = 10**9 if aggregate.reach is None else aggregate.reach
        distances = range(0 if inclusive else 1, max_distance + 1)
        window = (
            row
            for row in valid_rows
            if row["key"] == key and timestamp - row["at"] in distances
        )
        return REFERENCE_AGGREGATES[aggregate.kind](sorted_non_null_values(window))

    assert to_multiset(result_df.select("id", *aggregates)) == {
        (
            row["id"],
            *(
                compute_expected(row["key"], row["at"], aggregate)
                for aggregate in aggregates.values()
            ),
        ): 1
        for row in rows
    }


def test_trailing_aggregate_rejects_negative_lookback(spark):
    with pytest.raises(ValueError):
        TrailingAggregate("max", col("value"), -1)


@pytest.mark.parametrize("keys", [["key"], []], ids=["in a window", "in slices"])
def test_trailing_sum_keeps_precision_after_large_value_leaves_window(spark, keys):
    rows = [
        {"key": "", "at": timestamp, "value": 1e300 if timestamp == 0 else 0.5}
        for timestamp in range(0, 100, 10)
    ]
    points_df = make_df(spark, rows, build_schema(key=TEXT, at=LONG, value=DOUBLE))
    aggregates = {"total": TrailingAggregate("sum", col("value"), 30)}
    sums = by_key(
        with_trailing_aggregates(points_df, keys, col("at"), aggregates, max_slice=10),
        "total",
        "at",
    )
    assert (sums[30], sums[40]) == (1e300, 2.0)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("reach", [0, 1, 9])
def test_lookahead_flag_matches_brute_force(spark, rows, reach, inclusive):
    rows = [row for row in rows if row["at"] is not None]
    markers = rows[::9]
    timestamped_dfs = (
        make_df(spark, records, POINT_SCHEMA).withColumn(
            "event_time", timestamp_micros("at")
        )
        for records in (rows, markers)
    )
    result_df = with_lookahead_flag(
        *timestamped_dfs, ["key"], reach, "ahead", inclusive=inclusive
    )
    distances = range(0 if inclusive else 1, reach + 1)
    assert by_key(result_df, "ahead", "id") == {
        row["id"]: any(
            m["key"] == row["key"] and m["at"] - row["at"] in distances for m in markers
        )
        for row in rows
    }


def test_global_row_numbers_are_consecutive_across_partitions(spark, rows):
    numbered_df = with_global_row_number(
        make_df(spark, rows, POINT_SCHEMA), [desc("id")]
    )
    assert by_key(numbered_df, "position", "id") == {n: 500 - n for n in range(500)}


def test_duplicate_rows_are_spread_across_partitions_and_numbered_without_gaps(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).select(lit("same").alias("key"))
    partition_sizes_df = (
        repartition_by_range(duplicates_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(column(partition_sizes_df, "count")) <= 1_000
    assert column(with_global_row_number(duplicates_df, ["key"]), "position") == list(
        range(1, 4_001)
    )


def test_running_sums(spark, rows):
    sums_df = with_running_sums(
        make_df(spark, rows, POINT_SCHEMA).fillna(0), ["id"], ["value"]
    )
    expected = list(accumulate(row["value"] or 0 for row in rows))
    assert by_key(sums_df, "value", "id") == dict(enumerate(expected))
    assert sums_df.first().totals.value == expected[-1]


def test_backlog_matches_per_trigger_queue_simulation(spark, rows):
    arrivals = sorted(row["at"] for row in rows if row["at"] is not None)
    feed_df = (
        make_df(spark, rows, POINT_SCHEMA)
        .select(timestamp_seconds("at").alias("arrived_at"))
        .dropna()
    )
    for actual in simulate_backlog(
        feed_df, [1, 8, 9, 100], retention_seconds=20
    ).collect():
        queue, wait_times, peak_backlog = list(arrivals), [], 0
        for trigger in range(-150, 3_000, 5):
            ready_count = sum(arrival < trigger for arrival in queue)
            batch_size = min(ready_count, actual.batch_cap)
            wait_times += [trigger - arrival for arrival in queue[:batch_size]]
            queue, peak_backlog = queue[batch_size:], max(
                peak_backlog, ready_count - batch_size
            )
        over_limit_counts = [
            sum(wait > limit for wait in wait_times) for limit in (5, 20)
        ]
        assert actual[1:] == pytest.approx(
            (
                *over_limit_counts,
                peak_backlog,
                sum(wait_times) / len(wait_times),
                max(wait_times),
            )
        )


def test_previous_row_is_partitioned_by_key(spark, rows):
    result_df = with_previous_row(
        make_df(spark, rows, POINT_SCHEMA), ["key"], ["id"], ["id"]
    )
    assert by_key(result_df, "previous", "id") == {
        current_id: {"id": previous_id}
        for key in ("hot", "a", "b", "")
        for previous_id, current_id in pairwise(
            row["id"] for row in rows if row["key"] == key
        )
    }


def test_exact_order_statistics(spark, rows):
    ranks = {"third": lambda size: lit(3), "last": lambda size: size}
    result_df = exact_order_statistics(
        make_df(spark, rows, POINT_SCHEMA).dropna(subset=["value"]),
        ["key"],
        "value",
        ranks,
    )
    assert result_df.count() == 5
    for group in to_dicts(result_df):
        values = sorted_non_null_values(
            row for row in rows if row["key"] == group["key"]
        )
        assert group["size"] == len(values)
        assert (group["third"], group["last"]) == (values[2], values[-1])


def test_join_summary_matches_null_keys(spark, rows):
    points_df = make_df(spark, rows, POINT_SCHEMA)
    counts = by_key(
        join_summary(points_df, points_df.groupBy("key").count(), ["key"]),
        "count",
        "id",
    )
    assert counts == {
        r["id"]: sum(other["key"] == r["key"] for other in rows) for r in rows
    }


@pytest.mark.parametrize(("hot_keys", "share"), [(0, 0.5), (2, 0.5), (99, 1.0)])
def test_salted_join_result_is_independent_of_hot_key_selection(
    spark, rows, monkeypatch, hot_keys, share
):
    monkeypatch.setattr(groups, "SAMPLED_ROWS_PER_LANE", 10)
    monkeypatch.setattr(groups, "SAMPLED_SHARE", share)
    monkeypatch.setattr(groups, "MAX_HOT_KEYS", hot_keys)
    points_df = make_df(spark, rows, POINT_SCHEMA)
    summary_df = points_df.groupBy("key").agg(
        count("*").alias("size"), F.min("id").alias("first")
    )
    summary_df = summary_df.filter("key IS DISTINCT FROM 'a'")
    salted_df = groups.join_summary_salted(points_df, summary_df, ["key"], "size")
    expected = to_multiset(join_summary(points_df, summary_df, ["key"]))
    assert to_multiset(salted_df) == expected
    for size_col in (None, "size"):
        assert (
            to_multiset(
                groups.join_salted(points_df, summary_df, ["key"], "left", size_col)
            )
            == expected
        )


def test_top_n_per_key_and_repeat_rows(spark):
    top_df = top_n_per_key(
        spark.range(10).withColumn("key", lit(1)), ["key"], [desc("id")], 3
    )
    assert column(repeat_rows(top_df, "place"), "id") == [7, 7, 7, 8, 8, 9]
