"""Individual queries against the stores: transaction lookups, pagination and row counts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    transform,
)

from cardrisk.functions.times import floor_div
from cardrisk.functions.values import DEFAULT_CURRENCY
from cardrisk.operators.ordering import with_global_row_number
from cardrisk.operators.validation import normalised_columns
from cardrisk.schemas import (
    ALERT_FIELDS,
    STORED_ALERT_SCHEMA,
    STORED_TRANSACTION_SCHEMA,
)

DEFAULT_LIMIT = 50
MAX_LIMIT = 500

# Largest skip + limit served by an in-memory top-N per task. Deeper pages use a distributed sort.
MAX_TOP_ROWS = 10_000


def transaction_order() -> list[Column]:
    """Order by newest event first, breaking ties by id so pages neither overlap nor leave gaps."""
    return [desc_nulls_last("event_time"), asc("transaction_id")]


def alert_content_order() -> list[Column]:
    """Order by the alert fields, ascending with nulls last, including nulls inside ``reasons``."""
    reasons_key = transform("reasons", lambda code: struct(code.isNull(), code))
    return [
        asc_nulls_last(reasons_key if name == "reasons" else name)
        for name in ALERT_FIELDS
    ]


def alert_order() -> list[Column]:
    """Order by newest alert first. Alerts in a batch share a timestamp, so content breaks ties."""
    return [desc("detected_at"), *alert_content_order()]


def transaction_display_columns(read_time: datetime | None = None) -> list[Column]:
    """Return the output columns for a transaction. A null event time defaults to the read time."""
    overrides = normalised_columns(
        current_timestamp() if read_time is None else lit(read_time)
    )
    return [
        overrides.get(name, col(name)).alias(name)
        for name in STORED_TRANSACTION_SCHEMA.names
    ]


def alert_display_columns() -> list[Column]:
    """Return the output columns for an alert. Only a null currency is given a default."""
    overrides = {"currency": coalesce("currency", lit(DEFAULT_CURRENCY))}
    return [
        overrides.get(name, col(name)).alias(name) for name in STORED_ALERT_SCHEMA.names
    ]


def _validate_page_args(limit: int, skip: int = 0) -> None:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {limit}")
    if skip < 0:
        raise ValueError(f"skip can't be negative: {skip}")


def _paginate(
    df: DataFrame, order_by: Sequence[Column], limit: int, skip: int
) -> DataFrame:
    _validate_page_args(limit, skip)
    if skip + limit <= MAX_TOP_ROWS:
        page = df.orderBy(*order_by).offset(skip).limit(limit)
        return page.withColumn("page_row", row_number().over(Window.orderBy(*order_by)))
    page = with_global_row_number(df, order_by).filter(
        col("position").between(skip + 1, skip + limit)
    )
    return page.withColumn("page_row", (col("position") - skip).cast("int"))


def get_transaction(
    stored: DataFrame, transaction_id: str, read_time: datetime | None = None
) -> DataFrame:
    """Look up a transaction by exact id, returning an empty DataFrame if there is no match."""
    matched = stored.filter(col("transaction_id") == transaction_id).limit(1)
    return matched.select(*transaction_display_columns(read_time))


def matches_card(card_id: str | None) -> Column:
    """Build an exact-match filter on ``card_id``. An empty value matches all transactions."""
    return col("card_id") == card_id if card_id else lit(True)


def matches_reason(reason: str | None) -> Column:
    """Build a filter for alerts containing the uppercased ``reason``. An empty value matches all."""
    return array_contains("reasons", reason.upper()) if reason else lit(True)


def list_transactions(
    stored: DataFrame,
    limit: int = DEFAULT_LIMIT,
    skip: int = 0,
    card_id: str | None = None,
    read_time: datetime | None = None,
) -> DataFrame:
    """Return one page of transactions, newest first, optionally filtered by ``card_id``."""
    page = _paginate(
        stored.filter(matches_card(card_id)), transaction_order(), limit, skip
    )
    return page.select("page_row", *transaction_display_columns(read_time))


def list_alerts(
    alerts: DataFrame,
    limit: int = DEFAULT_LIMIT,
    skip: int = 0,
    reason: str | None = None,
) -> DataFrame:
    """Return one page of alerts, newest first, optionally filtered by the uppercased ``reason``."""
    matched = alerts.filter(matches_reason(reason))
    return _paginate(matched, alert_order(), limit, skip).select(
        "page_row", *alert_display_columns()
    )


def paginate_transactions(
    stored: DataFrame, page_size: int = MAX_LIMIT, read_time: datetime | None = None
) -> DataFrame:
    """Return all transactions with their page number (``page_no``) and row on it (``page_row``)."""
    _validate_page_args(page_size)
    row_index = col("position") - 1
    return with_global_row_number(stored, transaction_order()).select(
        (floor_div(row_index, page_size) + 1).alias("page_no"),
        (row_index % page_size + 1).cast("int").alias("page_row"),
        *transaction_display_columns(read_time),
    )


def store_counts(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the exact row count and distinct id count of each store."""

    def count_store(store_name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(store_name).alias("store"),
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("distinct_ids"),
        )

    return count_store("transactions", transactions).unionByName(
        count_store("alerts", alerts)
    )
