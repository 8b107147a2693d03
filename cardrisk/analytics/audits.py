"""Data quality checks for the feed and consistency checks for the stores."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cardrisk.functions.times import HOUR, SECOND, micros_between, time_bucket_start
from cardrisk.functions.values import is_positive, items_where, names_where
from cardrisk.operators.groups import join_summary_salted
from cardrisk.operators.validation import bad_fields
from cardrisk.operators.velocity import filter_with_card_and_time
from cardrisk.operators.wire import decode
from cardrisk.schemas import COPIED_FIELDS, TRANSACTION_FIELDS

_CONTENT_FIELDS = TRANSACTION_FIELDS[1:]
_REQUIRED_ALERT_FIELDS = ("card_id", "user_id", "amount", "country")


def profile_feed_by_hour(feed: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Count rows per arrival hour for each data quality issue that affects the rules."""
    delay = micros_between("event_time", "arrived_at")
    quality_checks = {
        "no_card": col("card_id").isNull() | (col("card_id") == ""),
        "bad_amount": col("amount").isNull() | ~is_positive("amount"),
        "bad_country": ~char_length("country").eqNullSafe(2),
        "no_time": col("event_time").isNull(),
        "late_rows": delay > late_seconds * SECOND,
        "future_rows": delay < 0,
    }
    return feed.groupBy(time_bucket_start("arrived_at", HOUR).alias("hour_start")).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
        (count("*") - count_distinct("transaction_id")).alias("repeated_ids"),
    )


def sweep_lateness_tolerances(
    feed: DataFrame, tolerances: Sequence[int] = (10, 60, 300, 600, 3_600, 86_400)
) -> DataFrame:
    """Count the card rows that event-time streaming jobs would drop at each tolerance in seconds.

    A larger tolerance drops fewer rows but increases the latency of every result.
    """
    delay = micros_between("event_time", "arrived_at")

    def build_metrics(seconds: int) -> Column:
        late_count, early_count = (
            count_if(gap > seconds * SECOND) for gap in (delay, -delay)
        )
        return struct(
            lit(seconds).alias("tolerance_seconds"),
            late_count.alias("late_rows"),
            early_count.alias("early_rows"),
            try_divide(late_count + early_count, count("*")).alias("lost_share"),
        )

    results = filter_with_card_and_time(feed).agg(
        array(*map(build_metrics, tolerances)).alias("outcomes")
    )
    return results.select(inline("outcomes"))


def find_misrouted_messages(messages: DataFrame) -> DataFrame:
    """Return transactions whose message key does not match their card ID.

    The broker only guarantees ordering per key, so these can arrive out of order for their card.
    """
    decoded = decode(messages.withColumn("sent_key", col("msg_key")))
    card_key = col("card_id").cast("binary")
    misrouted = decoded.filter(
        card_key.isNotNull() & ~card_key.eqNullSafe(col("sent_key"))
    )
    return misrouted.select(
        "message_id", "arrived_at", "transaction_id", "card_id", "sent_key"
    )


def find_conflicting_ids(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return IDs with conflicting records across the feed and store, and the fields that differ."""

    def tag_source(df: DataFrame, in_store: bool) -> DataFrame:
        return df.select(*TRANSACTION_FIELDS, lit(in_store).alias("in_store"))

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    combined = tag_source(feed, False).unionByName(tag_source(stored, True))
    # Nearly all IDs are unique, so only run the expensive all-column groupBy on duplicates.
    duplicate_ids = combined.groupBy("transaction_id").count().filter(col("count") > 1)
    versions = (
        join_summary_salted(
            combined, duplicate_ids, ["transaction_id"], "count", "left_semi"
        )
        .groupBy(*TRANSACTION_FIELDS)
        .agg(count("*").alias("copies"), bool_or("in_store").alias("in_store"))
    )
    id_summary = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        bool_or("in_store").alias("in_store"),
        names_where({name: has_conflict(name) for name in _CONTENT_FIELDS}).alias(
            "differing_fields"
        ),
    )
    return id_summary.filter(col("versions") > 1)


def reconcile_alerts(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per alerted ID and ``issue``: orphan, repeated or copied-field mismatch."""
    originals = stored.select(
        "transaction_id", struct(*COPIED_FIELDS).alias("original")
    )
    original = col("original")
    has_mismatch = reduce(
        or_, (~col(name).eqNullSafe(original[name]) for name in COPIED_FIELDS)
    )
    issue_counts = (
        alerts.groupBy("transaction_id", *COPIED_FIELDS)
        .agg(count("*").alias("copies"))
        .join(originals, "transaction_id", "left")
        .groupBy("transaction_id")
        .agg(
            F.sum(when(original.isNull(), col("copies"))).alias("orphan"),
            when(F.sum("copies") > 1, F.sum("copies")).alias("repeated"),
            F.sum(when(original.isNotNull() & has_mismatch, col("copies"))).alias(
                "mismatch"
            ),
        )
    )
    issues = items_where(
        (
            struct(lit(issue).alias("issue"), col(issue).alias("alert_rows")),
            col(issue) > 0,
        )
        for issue in ("orphan", "repeated", "mismatch")
    )
    return issue_counts.select("transaction_id", inline(issues))


def find_invalid_rows(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return stored transactions and alerts that fail validation, with their invalid fields."""

    def select_invalid(
        store_name: str, df: DataFrame, invalid_fields: Column
    ) -> DataFrame:
        checked = df.select(
            lit(store_name).alias("store"),
            "transaction_id",
            invalid_fields.alias("bad_fields"),
        )
        return checked.filter(array_size("bad_fields") > 0)

    missing_fields = names_where(
        {name: col(name).isNull() for name in _REQUIRED_ALERT_FIELDS}
    )
    invalid_transactions = select_invalid("transactions", stored, bad_fields())
    return invalid_transactions.unionByName(
        select_invalid("alerts", alerts, missing_fields)
    )
