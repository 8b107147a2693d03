"""Tests that deduplicating a batch against a store is exact and avoids a full store shuffle."""

import pytest

from cardrisk.operators import uniqueness
from cardrisk.schemas import RAW_TRANSACTION_SCHEMA
from cardrisk.session import session_settings
from cardrisk.sources.tables import conform_to_schema

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def transactions(spark, *range_args: int):
    return conform_to_schema(
        spark.range(*range_args).toDF("transaction_id"), RAW_TRANSACTION_SCHEMA
    )


def collect_transaction_ids(df) -> list[int]:
    return sorted(int(row.transaction_id) for row in df.collect())


def count_shuffled_rows(plan_node) -> int:
    records_written = plan_node.metrics().get("shuffleRecordsWritten")
    children = plan_node.children()
    node_row_count = records_written.get().value() if records_written.isDefined() else 0
    return node_row_count + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


def test_batch_too_large_to_broadcast_does_not_shuffle_store(spark):
    batch_df = transactions(spark, 499_000, 509_000)
    stored_df = transactions(spark, 500_000)
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF):
        unseen_df = uniqueness.unseen(batch_df, stored_df)
        assert collect_transaction_ids(unseen_df) == list(range(500_000, 509_000))
        assert (
            10_000
            <= count_shuffled_rows(unseen_df._jdf.queryExecution().executedPlan())
            < 25_000
        )


@pytest.mark.parametrize(
    "limits",
    [{"_MIN_BLOCKS": 1, "_IDS_PER_BLOCK": 10_000}, {"MAX_SCREENED_ROWS": 10}],
    ids=["full filter", "no filter"],
)
def test_deduplication_is_exact_with_saturated_or_disabled_prefilter(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(uniqueness, name, value)
    unseen_df = uniqueness.unseen(
        transactions(spark, 3_000), transactions(spark, 0, 9_000, 2)
    )
    assert collect_transaction_ids(unseen_df) == list(range(1, 3_000, 2))
