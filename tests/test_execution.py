"""Tests for physical execution: predicate pushdown, column pruning, shuffles and data skew."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    sha2,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from cardrisk.analytics.history import build_card_history_features
from cardrisk.functions.times import HOUR, event_micros
from cardrisk.operators import groups, reads
from cardrisk.operators.groups import join_summary, join_salted
from cardrisk.operators.scoring import score_batches
from cardrisk.operators.serving import serve_alert_pages
from cardrisk.operators.trailing import (
    TrailingAggregate,
    row_count,
    with_trailing_aggregates,
)
from cardrisk.operators.uniqueness import deduplicate_by_id
from cardrisk.operators.velocity import flag_velocity, score_sessions, with_burst_flag
from cardrisk.plans.catalog import PLANS
from cardrisk.schemas import READ_REQUEST_SCHEMA
from cardrisk.session import session_settings
from cardrisk.sources.tables import conform_to_schema, read_table

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SKEW_JOIN_32KB_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 rows, a third sharing one card, batch and event time."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000, numPartitions=16).select(
        sha2(col("id").cast("string"), 256).alias("transaction_id"),
        key.cast("string").alias("card_id"),
        key.alias("batch_id"),
        timestamp_seconds(key).alias("event_time"),
        lit(1.0).alias("amount"),
        lit("US").alias("country"),
    )


def max_rows_per_task(df) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == 60_000
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize(
    "operator", [score_batches, flag_velocity, score_sessions, with_burst_flag]
)
def test_card_rules_distribute_hot_key_across_tasks(spark, lopsided, operator):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert max_rows_per_task(operator(lopsided)) < 6_000


@pytest.mark.parametrize("size", [None, "count"])
def test_salted_join_distributes_hot_key_across_tasks(spark, lopsided, size):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = join_salted(
            lopsided, lopsided.groupBy("card_id").count(), ["card_id"], size=size
        )
        assert max_rows_per_task(joined_df) < 6_000


def test_aqe_splits_skewed_join_to_aggregate(spark, lopsided):
    with session_settings(spark, CLUSTER_LIKE_CONF | SKEW_JOIN_32KB_CONF):
        joined_df = join_summary(
            lopsided, lopsided.groupBy("card_id").count(), ["card_id"]
        )
        assert max_rows_per_task(joined_df) < 6_000


def test_trailing_aggregates_with_hot_key_scan_input_three_times(
    spark, lopsided, folder
):
    lopsided.write.parquet((folder / "input").path)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = (folder / "input").read(lopsided.schema)
    aggregates = {
        "hour": row_count(HOUR),
        "total": TrailingAggregate("sum", col("amount"), None),
    }
    df = df.mapInArrow(count_rows_read, df.schema)
    assert (
        len(
            with_trailing_aggregates(
                df, ["card_id"], event_micros(), aggregates
            ).toArrow()
        )
        == 60_000
    )
    assert rows_read.value == 3 * 60_000


def test_window_task_size_stays_bounded_with_many_cards(spark, lopsided, monkeypatch):
    monkeypatch.setattr(groups, "WINDOW_TASK_ROWS", 6_000)
    stored_df = lopsided.withColumn("card_id", col("transaction_id"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert max_rows_per_task(build_card_history_features(stored_df)) < 6_000


def test_hot_key_slice_partitions_scale_with_row_count(lopsided, monkeypatch, explain):
    monkeypatch.setattr(groups, "WINDOW_TASK_ROWS", 50)
    aggregates = {"hour": row_count(HOUR), "two_hours": row_count(2 * HOUR)}
    plan = explain(
        with_trailing_aggregates(lopsided, ["card_id"], event_micros(), aggregates)
    )
    assert re.search(r"hashpartitioning\(card_id#\d+, 800\)", plan)
    assert re.search(r"hashpartitioning\(card_id#\d+, _slice#\d+L, 1200\)", plan)


def test_requests_for_same_page_are_distributed_across_tasks(spark, sample_dir):
    requests_df = spark.range(3_000, numPartitions=1).select(
        col("id").alias("request_id"), lit("list_alerts").alias("route")
    )
    alerts_df = read_table(spark, sample_dir, "stored_alerts")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        pages_df = serve_alert_pages(
            conform_to_schema(requests_df, READ_REQUEST_SCHEMA), alerts_df
        )
        first_rows_df = pages_df.withColumn("task", spark_partition_id()).filter(
            "page_row = 1"
        )
        requests_per_task = Counter(first_rows_df.toArrow()["task"].to_pylist())
    assert requests_per_task.total() == 3_000 and max(requests_per_task.values()) < 750


def test_duplicate_ids_are_dropped_before_shuffle(spark, sample_dir, explain):
    plan = explain(deduplicate_by_id(read_table(spark, sample_dir, "raw_transactions")))
    assert "Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("name", ["decode_messages", "submission_errors"])
def test_payloads_are_parsed_once_in_jvm_without_shuffle(
    spark, sample_dir, explain, name
):
    plan = explain(PLANS[name](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_scan_prunes_unused_columns(spark, sample_dir, explain):
    plan = explain(PLANS["rapid_cards"](spark, sample_dir))
    assert "ReadSchema: struct<card_id:string,batch_id:bigint>" in plan


def test_pagination_pushes_down_filter_and_avoids_global_sort(
    spark, sample_dir, explain
):
    stored_df = read_table(spark, sample_dir, "stored_transactions")
    plan = explain(reads.list_transactions(stored_df, card_id="c"))
    assert "EqualTo(card_id,c)" in plan and "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "backtest_settings",
        "amount_threshold_sweep",
        "rule_overlap",
        "serve_alert_pages",
    ],
)
def test_multi_variant_plans_avoid_cartesian_and_nested_loop_joins(
    spark, sample_dir, explain, name
):
    plan = explain(PLANS[name](spark, sample_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
