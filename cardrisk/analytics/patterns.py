"""Detect known fraud patterns that span multiple transactions on a card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from cardrisk.analytics.evidence import with_label
from cardrisk.functions.times import (
    DAY,
    SECOND,
    event_micros,
    micros_between,
    seconds_between,
)
from cardrisk.functions.values import currency_code, is_finite, is_valid_amount
from cardrisk.operators.ordering import with_previous_row
from cardrisk.operators.trailing import (
    TrailingAggregate,
    row_count,
    with_lookahead_flag,
    with_trailing_aggregates,
)
from cardrisk.operators.velocity import filter_with_card_and_time
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings
from cardrisk.workspace import materialize

_PAYMENT_COLUMNS = ("transaction_id", "card_id", "amount", "event_time")


def detect_split_payments(
    stored: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect payments below the large-amount threshold whose sum reaches it in the velocity window.

    Amounts are summed per card and currency.
    """
    keys = ["card_id", "currency"]
    threshold = settings.amount_threshold
    window_micros = settings.window_seconds * SECOND
    payments = filter_with_card_and_time(stored).filter(
        is_valid_amount() & (col("amount") < threshold)
    )
    payments = payments.select(*_PAYMENT_COLUMNS, currency_code().alias("currency"))
    # Sum as decimals so the total and its rounding do not depend on summation order.
    aggregates = {
        "window_count": row_count(window_micros),
        "window_total": TrailingAggregate(
            "exact_sum", col("amount").cast("decimal(38, 12)"), window_micros
        ),
    }
    total = F.round("window_total", 2).cast("double")
    is_split_payment = (col("window_count") > 1) & (total >= threshold)
    matches = with_trailing_aggregates(
        payments, keys, event_micros(), aggregates
    ).filter(is_split_payment)
    return matches.select(
        "transaction_id",
        *keys,
        "event_time",
        "window_count",
        total.alias("window_total"),
    )


def detect_card_testing(
    stored: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    test_charge_threshold: float = 10,
    min_test_charges: int = 3,
    within_seconds: int = 600,
) -> DataFrame:
    """Detect large payments made shortly after several small charges used to test a stolen card."""
    transactions = filter_with_card_and_time(stored)
    window_micros = within_seconds * SECOND
    is_test_charge = (col("amount") > 0) & (col("amount") < test_charge_threshold)
    is_large = is_finite("amount") & (col("amount") >= settings.amount_threshold)
    aggregates = {
        "trials": row_count(window_micros, is_test_charge),
        "first_trial_time": TrailingAggregate(
            "min", when(is_test_charge, col("event_time")), window_micros
        ),
    }
    candidates = transactions.filter(is_test_charge | is_large).select(
        *_PAYMENT_COLUMNS
    )
    windowed = with_trailing_aggregates(
        candidates, ["card_id"], event_micros(), aggregates, inclusive=False
    )
    matches = windowed.filter(is_large & (col("trials") >= min_test_charges))
    return matches.select(
        "transaction_id", "card_id", "amount", "event_time", *aggregates
    )


def detect_double_charges(stored: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Detect charges made shortly after one with the same card, merchant, amount and currency."""
    keys = ["card_id", "merchant", "amount", "currency"]
    order_by = ["event_time", "transaction_id"]
    charges = filter_with_card_and_time(stored).filter(
        col("merchant").isNotNull() & is_valid_amount()
    )
    charges = charges.withColumn("currency", currency_code()).select(*keys, *order_by)
    is_in_window = (
        micros_between("previous.event_time", "event_time") <= within_seconds * SECOND
    )
    return (
        with_previous_row(charges, keys, order_by, order_by)
        .filter(is_in_window)
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_id"),
            "card_id",
            "merchant",
            "amount",
            seconds_between("previous.event_time", "event_time").alias("gap_seconds"),
        )
    )


def detect_country_hops(
    transactions: DataFrame, within_seconds: int = 3_600
) -> DataFrame:
    """Detect transactions made shortly after the card's previous one, in a different country.

    Country codes are compared exactly, without normalization.
    """
    order_by = ["event_time", "transaction_id", "country"]
    is_in_window = (
        micros_between("previous.event_time", "event_time") <= within_seconds * SECOND
    )
    return (
        with_previous_row(
            filter_with_card_and_time(transactions),
            ["card_id"],
            order_by,
            ["event_time", "country"],
        )
        .filter(is_in_window & (col("country") != col("previous.country")))
        .withColumn("previous_country", col("previous.country"))
        .withColumn("gap_seconds", seconds_between("previous.event_time", "event_time"))
        .drop("previous")
    )


def find_common_purchase_points(
    stored: DataFrame, verdicts: DataFrame, within_days: int = 14, min_victims: int = 3
) -> DataFrame:
    """Find likely points of compromise: merchants whose customers were often defrauded soon after."""
    labelled = with_label(filter_with_card_and_time(stored), verdicts).fillna(
        {"is_fraud": False}
    )
    labelled = materialize(
        labelled.select("card_id", "merchant", "event_time", "is_fraud")
    )
    purchases = labelled.filter(col("merchant").isNotNull() & ~col("is_fraud"))
    frauds = labelled.filter("is_fraud")
    window_micros = within_days * DAY
    merchant_stats = (
        with_lookahead_flag(
            purchases,
            frauds,
            ["card_id"],
            window_micros,
            "fraud_follows",
            inclusive=False,
        )
        .groupBy("merchant", "card_id")
        .agg(bool_or("fraud_follows").alias("is_victim"))
        .groupBy("merchant")
        .agg(count("*").alias("card_count"), count_if("is_victim").alias("victims"))
    )
    suspect_merchants = merchant_stats.filter(col("victims") >= min_victims)
    return suspect_merchants.withColumn(
        "victim_rate", col("victims") / col("card_count")
    )
