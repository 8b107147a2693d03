"""Data drift between the feed and the historical data that rules and models were tuned on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, nullif, when, zeroifnull

from cardrisk.functions.times import utc_day
from cardrisk.functions.values import country_code, currency_code, is_finite, total
from cardrisk.operators.groups import join_summary

AMOUNT_EDGES = (0, 10, 100, 1_000, 10_000)


def _bucket_counts(df: DataFrame, keys: list[str], count_column: str) -> DataFrame:
    """Count rows per ``feature`` and ``bucket``, treating null as its own bucket."""
    amount_bucket = greatest(
        *(when(col("amount") >= edge, edge) for edge in AMOUNT_EDGES)
    )
    features = {
        "amount": when(is_finite("amount"), amount_bucket).cast("string"),
        "country": country_code(),
        "currency": currency_code(),
        "merchant": col("merchant"),
    }
    buckets = df.withColumns(features).unpivot(
        keys, list(features), "feature", "bucket"
    )
    return buckets.groupBy(*keys, "feature", "bucket").agg(
        count("*").alias(count_column)
    )


def compute_feed_drift(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the total variation ``distance`` and ``unseen_share`` per arrival day and feature.

    The distance equals the share of the day's rows in excess of the bucket counts expected from
    history, so buckets absent that day can be skipped. Both metrics are null if history is empty.
    """
    dated_feed = feed.withColumn("arrival_day", utc_day("arrived_at"))
    daily_counts = dated_feed.groupBy("arrival_day").agg(count("*").alias("txn_count"))
    buckets = join_summary(
        _bucket_counts(dated_feed, ["arrival_day"], "today"),
        daily_counts,
        ["arrival_day"],
    )
    joined = join_summary(
        buckets, _bucket_counts(stored, [], "before"), ["feature", "bucket"]
    )
    history_count = stored.agg(nullif(count("*"), lit(0))).scalar()
    expected_count = zeroifnull("before") / col("history") * col("txn_count")
    excess_count = F.sum(greatest(col("today") - expected_count, lit(0)))
    unseen_count = total(when(col("before").isNull(), col("today")))
    txn_count = when(F.max("history").isNotNull(), col("txn_count"))
    return (
        joined.withColumn("history", history_count)
        .groupBy("arrival_day", "feature", "txn_count")
        .agg(
            (excess_count / txn_count).alias("distance"),
            (unseen_count / txn_count).alias("unseen_share"),
        )
    )
