"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cardrisk.analytics import estimates
from cardrisk.sources.stores import ParquetStore
from cardrisk.sources.tables import read_table, read_tables
from cardrisk.workspace import work_folder


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card and user counts per merchant, daily and overall."""
    return estimates.estimate_merchant_reach(
        read_table(spark, data_dir, "raw_transactions")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper quantiles of transaction amounts per currency."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "raw_transactions")
    )


def approx_rolling_alerted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per rule and estimate rolling weekly distinct cards from them alone."""
    sketch_store = ParquetStore(
        work_folder(spark, "daily_card_sketches"), estimates.DAILY_CARD_SKETCH_SCHEMA
    )
    alerts = read_table(spark, data_dir, "stored_alerts")
    sketch_store.append(estimates.build_daily_card_sketches(alerts), "stored_alerts")
    return estimates.estimate_rolling_alerted_cards(sketch_store.read())


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of stored IDs and check the feed's IDs using only the filter."""
    feed, stored = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    bloom_filter = estimates.IdBloomFilter.create(
        work_folder(spark, "stored_id_filter"), stored.count()
    )
    bloom_filter.add(stored, "stored_transactions")
    return bloom_filter.screen(
        feed.groupBy("transaction_id").agg(count("*").alias("copies"))
    )
