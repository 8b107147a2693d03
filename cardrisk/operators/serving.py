"""Serve a table of read requests in one pass over a store.

Requests are never joined to all rows matching their filter. Instead, each filter's result list is
numbered once, up to the deepest requested page. Each distinct page then fetches its rows by
position and is joined back to the requests for it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    upper,
    when,
    xxhash64,
)

from cardrisk.functions.times import HOUR, time_bucket
from cardrisk.functions.values import names_where
from cardrisk.operators import reads
from cardrisk.operators.groups import join_summary, join_summary_salted
from cardrisk.operators.ordering import key_offsets_and_sizes, with_global_row_number
from cardrisk.schemas import REJECTED_REQUEST_SCHEMA, STORED_TRANSACTION_SCHEMA
from cardrisk.workspace import materialize

GET_TRANSACTION = "get_transaction"
LIST_TRANSACTIONS = "list_transactions"
LIST_ALERTS = "list_alerts"

# Key of the unfiltered list. It can't collide with a filter value, since empty means no filter.
_NO_FILTER = ""
_NULL_HOUR_SENTINEL = -(2**62)

# Target number of response rows per salt bucket of a page.
ROWS_PER_SALT_BUCKET = 10_000


def _validate_page_requests(requests: DataFrame, routes: Sequence[str]) -> DataFrame:
    page_requests = requests.filter(col("route").isin(*routes)).fillna(
        {"page_limit": reads.DEFAULT_LIMIT, "page_skip": 0}
    )
    violations = {
        "page_limit": ~col("page_limit").between(1, reads.MAX_LIMIT),
        "page_skip": col("page_skip") < 0,
    }
    return page_requests.withColumn("bad_arguments", names_where(violations))


def rejected_requests(
    requests: DataFrame, routes: Sequence[str] = (LIST_TRANSACTIONS, LIST_ALERTS)
) -> DataFrame:
    """Return page requests with an out-of-range limit or skip, named in ``bad_arguments``."""
    rejected = _validate_page_requests(requests, routes).filter(
        array_size("bad_arguments") > 0
    )
    return rejected.select(*REJECTED_REQUEST_SCHEMA.names)


def _valid_page_requests(
    requests: DataFrame, route: str, filter_key: Column
) -> DataFrame:
    valid = _validate_page_requests(requests, [route]).filter(
        array_size("bad_arguments") == 0
    )
    skip = col("page_skip").cast("long")
    return valid.select(
        "request_id",
        coalesce(filter_key, lit(_NO_FILTER)).alias("list"),
        skip.alias("skip"),
        (skip + col("page_limit")).alias("depth"),
    )


def _prune_to_requested_pages(
    df: DataFrame, pages: DataFrame, time_col: str
) -> DataFrame:
    """Drop unrequested lists and any hourly buckets older than a list's deepest requested page."""
    df = df.withColumn(
        "hour", coalesce(time_bucket(time_col, HOUR), lit(_NULL_HOUR_SENTINEL))
    )
    max_depths = pages.groupBy("list").agg(F.max("depth").alias("depth"))
    newer_count = F.sum("count").over(
        Window.partitionBy("list").orderBy(desc("hour"))
    ) - col("count")
    cutoffs = materialize(
        df.groupBy("list", "hour")
        .count()
        .join(max_depths, "list")
        .withColumn("newer", newer_count)
        .groupBy("list")
        .agg(
            F.min(when(col("newer") < col("depth"), col("hour"))).alias("horizon"),
            F.sum("count").alias("size"),
        )
    )
    # The unfiltered list contains every row, so prune it before the join shuffles it.
    is_unfiltered = col("list") == _NO_FILTER
    within_cutoff = (
        col("hour") >= cutoffs.filter(is_unfiltered).select("horizon").scalar()
    )
    candidates = df.filter(~is_unfiltered | within_cutoff)
    joined = join_summary_salted(candidates, cutoffs, ["list"], "size", "inner")
    return joined.filter(col("hour") >= col("horizon")).drop("hour", "horizon", "size")


def _build_pages(
    pages: DataFrame,
    df: DataFrame,
    filter_keys: Column,
    time_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Fetch the rows of each distinct page, newest first by ``time_col``.

    ``filter_keys`` is an array of the filter values that a row matches.
    """
    exploded = df.withColumn(
        "list", explode(array_union(filter_keys, lit([_NO_FILTER])))
    )
    numbered = with_global_row_number(
        _prune_to_requested_pages(exploded, pages, time_col), ["list", *order_by]
    )
    page_length = (least("depth", "size") - col("skip")).cast("int")
    page_positions = (
        join_summary(
            pages, key_offsets_and_sizes(numbered, ["list"]), ["list"], "inner"
        )
        .filter(col("skip") < col("size"))
        .withColumn("page_row", explode(sequence(lit(1), page_length)))
        .withColumn("position", col("before") + col("skip") + col("page_row"))
        .select(*pages.columns, "page_row", "position")
    )
    return page_positions.join(numbered.drop("list"), "position")


def _serve_pages(
    requests: DataFrame,
    df: DataFrame,
    filter_keys: Column,
    time_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Join each request to its page's rows, salting popular pages by request id to avoid skew."""
    page_keys = ["list", "skip", "depth"]
    num_buckets = ceil(
        col("count") * (col("depth") - col("skip")) / ROWS_PER_SALT_BUCKET
    )
    pages = requests.groupBy(*page_keys).count().withColumn("lanes", num_buckets)
    salt = pmod(xxhash64("request_id"), "lanes").alias("lane")
    salted = join_summary_salted(requests, pages, page_keys, "count", "inner").select(
        "request_id", *page_keys, salt
    )
    page_rows = _build_pages(pages.drop("count"), df, filter_keys, time_col, order_by)
    replicated = page_rows.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    return salted.join(replicated, [*page_keys, "lane"])


def serve_transaction_pages(
    requests: DataFrame, stored: DataFrame, read_time: datetime | None = None
) -> DataFrame:
    """Serve valid ``list_transactions`` requests, returning one row per request and transaction."""
    page_requests = _valid_page_requests(requests, LIST_TRANSACTIONS, col("card_id"))
    responses = _serve_pages(
        page_requests, stored, array("card_id"), "event_time", reads.transaction_order()
    )
    return responses.select(
        "request_id", "page_row", *reads.transaction_display_columns(read_time)
    )


def serve_alert_pages(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Serve valid ``list_alerts`` requests, returning one row per request and alert."""
    page_requests = _valid_page_requests(requests, LIST_ALERTS, upper("reason"))
    responses = _serve_pages(
        page_requests, alerts, col("reasons"), "detected_at", reads.alert_order()
    )
    return responses.select("request_id", "page_row", *reads.alert_display_columns())


def serve_lookups(
    requests: DataFrame, stored: DataFrame, read_time: datetime | None = None
) -> DataFrame:
    """Return one row per ``get_transaction`` request, with ``found`` false if there is no match.

    The store is first filtered to the requested ids, which avoids shuffling it when they are few.
    """
    lookups = requests.filter(col("route") == GET_TRANSACTION).select(
        "request_id", "transaction_id"
    )
    request_counts = lookups.groupBy("transaction_id").count()
    matched = stored.join(request_counts, "transaction_id", "left_semi")
    formatted = matched.select(
        lit(True).alias("found"), *reads.transaction_display_columns(read_time)
    )
    results_by_id = request_counts.join(formatted, "transaction_id", "left").fillna(
        {"found": False}
    )
    responses = join_summary_salted(lookups, results_by_id, ["transaction_id"], "count")
    return responses.select(
        "request_id", "transaction_id", "found", *STORED_TRANSACTION_SCHEMA.names[1:]
    )
