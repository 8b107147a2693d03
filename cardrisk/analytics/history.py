"""Features and anomaly detection based on each card's transaction history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    least,
    lit,
    stack,
    try_divide,
    when,
)

from cardrisk.functions.times import DAY, HOUR, event_micros, floor_div, seconds_between
from cardrisk.functions.values import (
    country_code,
    currency_code,
    is_finite,
    is_valid_amount,
)
from cardrisk.operators.groups import join_summary, join_summary_salted
from cardrisk.operators.ordering import exact_order_statistics
from cardrisk.operators.trailing import (
    TrailingAggregate,
    row_count,
    with_trailing_aggregates,
)
from cardrisk.operators.velocity import filter_with_card_and_time
from cardrisk.workspace import materialize

WEEK = 7 * DAY


def _compute_country_deltas(df: DataFrame, window_micros: int) -> DataFrame:
    """Return the times after which a country enters (+1) or leaves (-1) a card's trailing window.

    Distinct counts are not additive, but these deltas are. Each time bucket keeps a country active
    from its first transaction until one window length after its last, or until the first
    transaction in that country's next bucket, whichever is earlier.
    """
    buckets = (
        df.filter(col("country").isNotNull())
        .groupBy(
            "card_id",
            country_code().alias("country"),
            floor_div(col("point"), window_micros),
        )
        .agg(F.min("point").alias("first"), F.max("point").alias("last"))
    )
    next_start = lead("first").over(
        Window.partitionBy("card_id", "country").orderBy("first")
    )
    intervals = buckets.withColumn(
        "until", least(col("last") + window_micros, next_start)
    )
    boundaries = stack(lit(2), "first", lit(1), "until", lit(-1))
    return intervals.select("card_id", boundaries.alias("point", "change"))


def build_card_history_features(stored: DataFrame) -> DataFrame:
    """Build features for each transaction from its card's strictly earlier activity.

    Transactions without a card or event time are excluded.
    """
    df = filter_with_card_and_time(stored).withColumn("point", event_micros())
    country_deltas = materialize(_compute_country_deltas(df, DAY))
    transactions = df.select(
        "transaction_id", "card_id", "amount", "event_time", "point"
    )
    events = transactions.unionByName(country_deltas, allowMissingColumns=True)
    is_transaction = col("change").isNull()
    counts = {
        "count_1h": row_count(HOUR, is_transaction),
        "count_24h": row_count(DAY, is_transaction),
        "count_7d": row_count(WEEK, is_transaction),
        "countries_24h": TrailingAggregate("exact_sum", col("change"), None),
    }
    aggregates = counts | {
        "payments": row_count(WEEK, is_valid_amount()),
        "paid": TrailingAggregate("sum", when(is_valid_amount(), col("amount")), WEEK),
        "last_time": TrailingAggregate("max", col("event_time"), None),
    }
    history = with_trailing_aggregates(
        events, ["card_id"], col("point"), aggregates, inclusive=False
    )
    return history.filter(is_transaction).select(
        "transaction_id",
        *counts,
        try_divide("paid", "payments").alias("mean_amount_7d"),
        seconds_between("last_time", "event_time").alias("seconds_since_last"),
    )


def compute_median_amounts(stored: DataFrame, min_history: int = 5) -> DataFrame:
    """Compute the exact median per card and currency with at least ``min_history`` payments."""
    payments = stored.filter(col("card_id").isNotNull() & is_valid_amount())
    median_ranks = {
        "lower": lambda size: floor_div(size + 1, 2),
        "upper": lambda size: floor_div(size, 2) + 1,
    }
    keys = ["card_id", "currency"]
    stats = exact_order_statistics(
        payments.withColumn("currency", currency_code()), keys, "amount", median_ranks
    )
    median = col("lower") / 2 + col("upper") / 2
    return stats.filter(col("size") >= min_history).select(
        *keys, median.alias("usual_amount")
    )


def find_card_anomalies(
    feed: DataFrame, stored: DataFrame, factor: float = 10, min_history: int = 5
) -> DataFrame:
    """Find new transactions far above the card's median amount or in a country new to the card.

    Profiles are looked up once per card, currency and country, so the feed is joined only once.
    """
    country_counts = (
        stored.filter(col("card_id").isNotNull())
        .groupBy("card_id", country_code().alias("country_code"))
        .agg(count("*").alias("visits"))
    )
    eligible_cards = (
        country_counts.groupBy("card_id")
        .agg(F.sum("visits").alias("history"))
        .filter(col("history") >= min_history)
        .select("card_id")
    )
    df = feed.withColumns({"currency": currency_code(), "country_code": country_code()})
    keys = ["card_id", "currency", "country_code"]
    profiles = join_summary(
        df.groupBy(*keys).count(), eligible_cards, ["card_id"], "inner"
    )
    profiles = join_summary(profiles, country_counts, ["card_id", "country_code"])
    profiles = join_summary(
        profiles, compute_median_amounts(stored, min_history), ["card_id", "currency"]
    )
    df = join_summary_salted(df, profiles, keys, "count", "inner")
    is_high_amount = is_finite("amount") & (
        col("amount") > col("usual_amount") * factor
    )
    return df.select(
        "transaction_id",
        "card_id",
        "amount",
        "country",
        "usual_amount",
        coalesce(is_high_amount, lit(False)).alias("high_amount"),
        (col("country").isNotNull() & col("visits").isNull()).alias("new_country"),
    ).filter(col("high_amount") | col("new_country"))
