"""Model features. All are categorical, so invalid and missing values become extra categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    floor,
    least,
    lit,
    log10,
    log2,
    try_divide,
    unix_micros,
    when,
)

from cardrisk.analytics.evidence import collect_alert_codes
from cardrisk.functions.times import DAY, MINUTE, utc_hour_of_day
from cardrisk.functions.values import country_code, currency_code, is_valid_amount
from cardrisk.operators.trailing import (
    TrailingAggregate,
    row_count,
    with_trailing_aggregates,
)

MISSING_CATEGORY = "?"


def _to_categorical(**columns: Column) -> dict[str, Column]:
    return {
        name: coalesce(column.cast("string"), lit(MISSING_CATEGORY))
        for name, column in columns.items()
    }


def _log_amount() -> Column:
    return when(is_valid_amount(), log10("amount"))


def row_features() -> dict[str, Column]:
    """Return features derived from the transaction alone. Amounts use log10 bins of width 0.5."""
    return _to_categorical(
        amount_band=floor(_log_amount() * 2),
        hour_of_day=utc_hour_of_day("event_time"),
        country_code=country_code(),
        currency_code=currency_code(),
        merchant_name=col("merchant"),
    )


def context_features() -> dict[str, Column]:
    """Return features derived from the columns added by ``with_context``."""
    mean_log_amount = try_divide("log_paid_day", "payments_day")
    return _to_categorical(
        fired_rules=array_join("codes", "+"),
        burst_size=floor(log2("uses_recent")),
        day_size=floor(log2("uses_day")),
        recent_trials=least("trials_recent", lit(3)),
        step_from_usual=floor((_log_amount() - mean_log_amount) * 2 + 0.5),
    )


def with_context(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add each transaction's alert codes and trailing aggregates of its card's activity.

    Windows use ingestion time, so each row only sees data that was available when it was stored.
    """
    recent_window = 10 * MINUTE
    aggregates = {
        "uses_recent": row_count(recent_window),
        "trials_recent": row_count(
            recent_window, is_valid_amount() & (col("amount") < 10)
        ),
        "uses_day": row_count(DAY),
        "payments_day": row_count(DAY, is_valid_amount()),
        "log_paid_day": TrailingAggregate("sum", _log_amount(), DAY),
    }
    enriched = with_trailing_aggregates(
        transactions, ["card_id"], unix_micros("ingested_at"), aggregates
    )
    return enriched.join(collect_alert_codes(alerts), "transaction_id", "left")
