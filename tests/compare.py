"""Compare Spark and DuckDB results as multisets of rows."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardrisk.plans.catalog import PLANS, expected_sql
from cardrisk.schemas import TABLE_SCHEMAS

WALL_CLOCK_PLANS = {"backfill_alerts", "stream_score_messages"}
ID_ASSIGNING_PLANS = {
    "all_feeds_to_stores",
    "intake_submissions",
    "stream_intake_submissions",
    "submissions_to_alerts",
}

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(files)])
    return connection


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    with connect_duckdb(data_dir) as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Convert rows to dictionaries with timezone-aware timestamps."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def _normalise_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    return value


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    return Counter(map(_normalise_value, to_dicts(table)))


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-11) if {type(a), type(b)} == {float} else a == b
        for a, b in zip(left, right)
    )


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_floats = [value for value in row if not isinstance(value, float)]
    return (
        repr([v.timestamp() if isinstance(v, datetime) else v for v in non_floats]),
        floats,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both contain the same multiset of rows, within floating-point tolerance."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    if len(extra) == len(missing):
        mismatches = [
            pair for pair in zip(extra, missing) if not _rows_approx_equal(*pair)
        ]
        extra, missing = [pair[0] for pair in mismatches], [
            pair[1] for pair in mismatches
        ]
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_plan_matches_sql(spark, plan_name: str, data_dir: str) -> None:
    actual = PLANS[plan_name](spark, data_dir)
    expected = run_sql(data_dir, expected_sql(plan_name))
    if plan_name in WALL_CLOCK_PLANS:
        assert actual.filter(col("detected_at").isNull()).isEmpty()
        actual = actual.drop("detected_at")
    if plan_name in ID_ASSIGNING_PLANS:
        provided_ids = set(expected["transaction_id"].drop_null().to_pylist())
        id_col = col("transaction_id")
        is_generated = id_col.rlike(UUID_PATTERN) & ~id_col.isin(list(provided_ids))
        actual = actual.withColumn("transaction_id", when(~is_generated, id_col))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
