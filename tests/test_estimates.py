"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit

from cardrisk.analytics.estimates import (
    QUANTILES,
    IdBloomFilter,
    estimate_merchant_reach,
)
from cardrisk.plans import sql
from cardrisk.plans.catalog import PLANS
from cardrisk.streaming import profiles
from cardrisk.streaming.replay import replay
from tests.compare import to_dicts, run_sql
from tests.rows import START, timestamp_at, by_key, make_df, txn


def index_by_leading_columns(table, num_key_cols: int) -> dict:
    """Map the first ``num_key_cols`` values of each row to its remaining values."""
    rows = [tuple(row.values()) for row in to_dicts(table)]
    assert len({row[:num_key_cols] for row in rows}) == len(rows)
    return {row[:num_key_cols]: row[num_key_cols:] for row in rows}


def assert_counts_near(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    for key, exact_counts in exact.items():
        for estimate, exact_count in zip(estimates[key], exact_counts, strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_cards_per_merchant(spark, data_dir):
    query = f"""
        SELECT merchant, {sql.day("arrived_at")} AS day, count(*), count(DISTINCT card_id),
            count(DISTINCT user_id)
        FROM raw_transactions WHERE merchant IS NOT NULL GROUP BY merchant, ROLLUP (day)"""
    actual = index_by_leading_columns(
        PLANS["approx_distinct_cards"](spark, data_dir), 3
    )
    assert_counts_near(actual, index_by_leading_columns(run_sql(data_dir, query), 3))


def test_distinct_cards_far_above_sketch_capacity(spark):
    feed_df = spark.range(300_000).select(
        lit("shop").alias("merchant"),
        lit(START).alias("arrived_at"),
        col("id").cast("string").alias("card_id"),
        lit("").alias("user_id"),
    )
    overall = estimate_merchant_reach(feed_df).filter("arrival_day IS NULL").first()
    assert abs(overall.card_estimate - 300_000) < 9_000 and overall.user_estimate == 1


def test_rolling_alerted_cards(spark, data_dir):
    query = f"""
        WITH alerted AS (
            SELECT DISTINCT reason, {sql.day("detected_at")} AS day, card_id
            FROM {sql.ALERT_REASONS} WHERE card_id IS NOT NULL)
        SELECT d.reason, d.day, count(*) FILTER (a.day = d.day), count(DISTINCT card_id)
        FROM (SELECT DISTINCT reason, day FROM alerted) d
        JOIN alerted a ON a.reason = d.reason AND d.day - a.day BETWEEN 0 AND 6 GROUP BY ALL"""
    actual = index_by_leading_columns(
        PLANS["approx_rolling_alerted_cards"](spark, data_dir), 2
    )
    assert_counts_near(actual, index_by_leading_columns(run_sql(data_dir, query), 2))


def test_amount_quantiles(spark, data_dir):
    query = f"""
        SELECT {sql.CURRENCY}, list(amount ORDER BY amount) FROM raw_transactions
        WHERE {sql.IS_PAYMENT} GROUP BY ALL"""
    actual = index_by_leading_columns(
        PLANS["approx_amount_quantiles"](spark, data_dir), 1
    )
    exact = index_by_leading_columns(run_sql(data_dir, query), 1)
    assert actual.keys() == exact.keys()
    for currency, (amounts,) in exact.items():
        count, large_share, *estimates = actual[currency]
        assert count == len(amounts)
        assert large_share == sum(amount >= 10_000 for amount in amounts) / count
        tolerance = 0.0005 * count + 1
        for estimate, quantile in zip(estimates, QUANTILES.values(), strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    query = f"SELECT transaction_id, count(*), {sql.IS_STORED} FROM raw_transactions GROUP BY 1"
    actual = index_by_leading_columns(PLANS["approx_seen_ids"](spark, data_dir), 2)
    exact = index_by_leading_columns(run_sql(data_dir, query), 2)
    assert actual.keys() == exact.keys()
    assert all(actual[key][0] for key, (is_stored,) in exact.items() if is_stored)
    false_positive_flags = [
        actual[key][0] for key, (is_stored,) in exact.items() if not is_stored
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_reopened_bloom_filter_accepts_ids_and_keeps_false_positive_rate(spark, folder):
    def make_ids_df(start: int, end: int):
        return spark.range(start, end).select(
            col("id").cast("string").alias("transaction_id")
        )

    IdBloomFilter.create(folder, capacity=100_000).add(make_ids_df(0, 50_000), "first")
    IdBloomFilter.open(folder).add(make_ids_df(50_000, 100_000), "second")
    bloom_filter = IdBloomFilter.open(folder)
    assert (
        bloom_filter.screen(make_ids_df(0, 100_000))
        .filter("NOT maybe_stored")
        .isEmpty()
    )
    assert (
        bloom_filter.screen(make_ids_df(100_000, 200_000))
        .filter("maybe_stored")
        .count()
        < 200
    )


def test_hot_keys(spark, data_dir):
    query = f"""
        SELECT day, kind, key, count(*), sum(count(*)) OVER (PARTITION BY day, kind) * 1e0
        FROM (
            SELECT {sql.day("arrived_at")} AS day, unnest(['card', 'merchant']) AS kind,
                unnest([card_id, merchant]) AS key
            FROM raw_transactions)
        WHERE key IS NOT NULL GROUP BY day, kind, key"""
    actual = index_by_leading_columns(
        PLANS["stream_approx_hot_keys"](spark, data_dir), 3
    )
    exact = index_by_leading_columns(run_sql(data_dir, query), 3)
    assert {
        key for key, (count, total_rows) in exact.items() if count >= 0.01 * total_rows
    } <= actual.keys()
    for key, (estimate,) in actual.items():
        count, total_rows = exact[key]
        assert (
            count >= 0.005 * total_rows and abs(estimate - count) <= 0.005 * total_rows
        )


def test_small_sketch_retains_hot_key_under_key_churn(spark, folder):
    def make_card_id(index: int) -> str:
        return (
            "steady"
            if index % 5 == 0
            else f"{index // 200}.{min(index % 5, 2) * index % 7}"
        )

    rows = [
        txn(str(n), card_id=make_card_id(n), merchant=None, arrived_at=timestamp_at(n))
        for n in range(800)
    ]
    store = profiles.hot_key_store(folder / "summaries")

    def start_query(stream, schedule):
        return profiles.start_hot_keys(stream, schedule, store, counters=9)

    replay(make_df(spark, rows), ["arrived_at"], folder, start_query, deliveries=4)
    summary = store.read().first()
    assert len(summary.counters) <= 9 and 0 < summary.max_error <= 800 / 10
    estimates = by_key(
        profiles.hot_keys(store.read(), share=0.2), "count_estimate", "key_value"
    )
    assert 160 - summary.max_error <= estimates["steady"] <= 160
