"""Store read plans: pagination, bulk request serving, row counts and export."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs.maintenance import export_pages
from cardrisk.operators import reads, serving
from cardrisk.plans import sql
from cardrisk.sources.tables import read_table, read_tables
from cardrisk.workspace import save_report, work_folder

# As-of timestamp for these plans, used as the default for a null event time. It is fixed
# so that results are deterministic across runs.
READ_TIME = datetime(2025, 10, 6, tzinfo=UTC)

_SHOWN_TRANSACTION = f"""
    t.transaction_id, t.card_id, user_id, amount, {sql.CURRENCY} AS currency, merchant,
    upper(country) AS country,
    coalesce(event_time, TIMESTAMPTZ '2025-10-06 00:00:00+00') AS event_time, ingested_at"""
_SHOWN_ALERT = """
    t.transaction_id, t.card_id, user_id, amount, coalesce(currency, 'USD') AS currency, country,
    reasons, score, detected_at"""

_TRANSACTIONS_IN_ORDER = """(
    SELECT *, row_number() OVER (ORDER BY event_time DESC NULLS LAST, transaction_id) AS place
    FROM stored_transactions)"""
_ALERTS_IN_ORDER = f"""(
    SELECT *, row_number() OVER (ORDER BY detected_at DESC, {sql.ALERT_COLUMNS}) AS place
    FROM stored_alerts)"""


def transactions_page(
    spark: SparkSession,
    data_dir: str,
    limit: int = 50,
    skip: int = 100,
    card_id: str | None = None,
) -> DataFrame:
    """Return one page of stored transactions, newest first."""
    transactions_df = read_table(spark, data_dir, "stored_transactions")
    return reads.list_transactions(transactions_df, limit, skip, card_id, READ_TIME)


TRANSACTIONS_PAGE_SQL = f"""
    SELECT CAST(place - 100 AS INT) AS page_row, {_SHOWN_TRANSACTION}
    FROM {_TRANSACTIONS_IN_ORDER} t WHERE place BETWEEN 101 AND 150"""


def alerts_page(
    spark: SparkSession,
    data_dir: str,
    limit: int = 50,
    skip: int = 0,
    reason: str | None = "large_amount",
) -> DataFrame:
    """Return one page of stored alerts filtered by reason, newest first."""
    return reads.list_alerts(
        read_table(spark, data_dir, "stored_alerts"), limit, skip, reason
    )


ALERTS_PAGE_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY place) AS INT) AS page_row, {_SHOWN_ALERT}
    FROM {_ALERTS_IN_ORDER} t WHERE list_contains(reasons, 'LARGE_AMOUNT') QUALIFY page_row <= 50"""


def lookup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each transaction lookup request, including IDs that are not found."""
    requests_df, transactions_df = read_tables(
        spark, data_dir, "read_requests", "stored_transactions"
    )
    return serving.serve_lookups(requests_df, transactions_df, READ_TIME)


LOOKUP_TRANSACTIONS_SQL = f"""
    SELECT request_id, r.transaction_id, s.transaction_id IS NOT NULL AS found,
        s.* EXCLUDE (transaction_id)
    FROM read_requests r
    LEFT JOIN (SELECT {_SHOWN_TRANSACTION} FROM stored_transactions t) s
        ON s.transaction_id = r.transaction_id
    WHERE route = 'get_transaction'"""


def _pages_sql(route: str, rows: str, join_condition: str, select_list: str) -> str:
    return f"""
        SELECT request_id, page_row, {select_list}
        FROM {rows} t JOIN (
            SELECT request_id, place, CAST(row_number() OVER (
                PARTITION BY request_id ORDER BY place) - coalesce(page_skip, 0) AS INT) AS page_row
            FROM read_requests r JOIN {rows} t ON {join_condition}
            WHERE route = '{route}' AND coalesce(page_limit, 50) BETWEEN 1 AND 500
                AND coalesce(page_skip, 0) >= 0
            QUALIFY page_row BETWEEN 1 AND coalesce(page_limit, 50)) USING (place)"""


def serve_transaction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page for each valid list-transactions request and report rejected requests."""
    requests_df, transactions_df = read_tables(
        spark, data_dir, "read_requests", "stored_transactions"
    )
    rejected_df = serving.rejected_requests(requests_df, [serving.LIST_TRANSACTIONS])
    save_report(rejected_df, "refused_transaction_requests")
    return serving.serve_transaction_pages(requests_df, transactions_df, READ_TIME)


SERVE_TRANSACTION_PAGES_SQL = _pages_sql(
    "list_transactions",
    _TRANSACTIONS_IN_ORDER,
    "coalesce(r.card_id, '') = '' OR r.card_id = t.card_id",
    _SHOWN_TRANSACTION,
)


def serve_alert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page for each valid list-alerts request and report rejected requests."""
    requests_df, alerts_df = read_tables(
        spark, data_dir, "read_requests", "stored_alerts"
    )
    save_report(
        serving.rejected_requests(requests_df, [serving.LIST_ALERTS]),
        "refused_alert_requests",
    )
    return serving.serve_alert_pages(requests_df, alerts_df)


SERVE_ALERT_PAGES_SQL = _pages_sql(
    "list_alerts",
    _ALERTS_IN_ORDER,
    "coalesce(reason, '') = '' OR list_contains(reasons, upper(reason))",
    _SHOWN_ALERT,
)


def refused_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected page requests with their out-of-range arguments."""
    return serving.rejected_requests(read_table(spark, data_dir, "read_requests"))


_BAD_ARGUMENTS = sql.names_where(
    page_limit="page_limit NOT BETWEEN 1 AND 500", page_skip="page_skip < 0"
)
REFUSED_READ_REQUESTS_SQL = f"""
    SELECT request_id, route, coalesce(page_limit, 50) AS page_limit,
        coalesce(page_skip, 0) AS page_skip, {_BAD_ARGUMENTS} AS bad_arguments
    FROM read_requests
    WHERE route IN ('list_transactions', 'list_alerts') AND len(bad_arguments) > 0"""


def export_transaction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transaction store as JSON in numbered pages of 500, and return the rows."""
    transactions_df = read_table(spark, data_dir, "stored_transactions")
    return export_pages(
        transactions_df, work_folder(spark, "transaction_pages"), read_time=READ_TIME
    )


EXPORT_TRANSACTION_PAGES_SQL = f"""
    SELECT (place - 1) // 500 + 1 AS page_no, CAST((place - 1) % 500 + 1 AS INT) AS page_row,
        {_SHOWN_TRANSACTION}
    FROM {_TRANSACTIONS_IN_ORDER} t"""


def store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and distinct ID counts for the transaction and alert stores."""
    return reads.store_counts(
        *read_tables(spark, data_dir, "stored_transactions", "stored_alerts")
    )


STORE_COUNTS_SQL = """
    SELECT 'transactions' AS store, count(*) AS row_count,
        count(DISTINCT transaction_id) AS distinct_ids
    FROM stored_transactions
    UNION ALL SELECT 'alerts', count(*), count(DISTINCT transaction_id) FROM stored_alerts"""
