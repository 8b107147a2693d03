"""Build small DataFrames for tests. All users, cards and merchants in the tests are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardrisk.schemas import RAW_TRANSACTION_SCHEMA
from tests.compare import to_dicts

START = datetime(2025, 9, 29, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def txn(transaction_id: str | None, **fields) -> dict:
    """Build a benign transaction with its own card ID and the columns of every transaction table."""
    return {
        "transaction_id": transaction_id,
        "card_id": f"card of {transaction_id}",
        "user_id": "user",
        "amount": 25.0,
        "currency": "USD",
        "merchant": "shop",
        "country": "US",
        "event_time": START,
        "arrived_at": START,
        "ingested_at": START,
        "batch_id": 1,
    } | fields


def alert(transaction_id: str, **fields) -> dict:
    return (
        txn(transaction_id, reasons=["LARGE_AMOUNT"], score=0.5, detected_at=START)
        | fields
    )


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_TRANSACTION_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def column(df: DataFrame, name: str) -> list:
    """Return the sorted values of a column."""
    return sorted(row[name] for row in to_dicts(df.select(name)))


def by_key(df: DataFrame, value_col: str, key_col: str = "transaction_id") -> dict:
    """Return a dict mapping ``key_col`` to ``value_col``, asserting that the keys are unique."""
    rows = to_dicts(df)
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row[value_col] for row in rows}
