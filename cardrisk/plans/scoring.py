"""Score the raw feed as a static table, by batch and by event time."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.functions.times import utc_hour_of_day
from cardrisk.functions.values import meets_threshold
from cardrisk.jobs.ingest import backfill
from cardrisk.operators import scoring, velocity
from cardrisk.operators.rules import Rule
from cardrisk.operators.uniqueness import deduplicate_by_id
from cardrisk.plans import sql
from cardrisk.schemas import ALERT_FIELDS, TIMESTAMP, STORED_ALERT_SCHEMA, build_schema
from cardrisk.sources.stores import ParquetStore, Stores
from cardrisk.sources.tables import read_table
from cardrisk.workspace import materialize, work_folder

SCORED = (
    "transaction_id",
    "batch_id",
    "card_id",
    "amount",
    "country",
    "reasons",
    "score",
)

_BATCHED_FEED = sql.with_batch_uses("raw_transactions")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its score and the rules it triggers within its batch."""
    return scoring.score_batches(
        read_table(spark, data_dir, "raw_transactions")
    ).select(*SCORED)


SCORE_TRANSACTIONS_SQL = f"SELECT {', '.join(SCORED)} FROM {sql.scored(_BATCHED_FEED)}"


def _default_custom_rules() -> list[Rule]:
    return [
        Rule("TINY_AMOUNT", 0.15, "amount > 0 AND amount < 2"),
        Rule("FOREIGN_CURRENCY", 0.1, "upper(currency) <> 'USD'"),
        Rule("NO_MERCHANT", 0.25, "merchant IS NULL OR merchant = ''"),
        Rule(
            "NIGHT_SPEND",
            0.35,
            (utc_hour_of_day("event_time") < 5) & meets_threshold("amount", 1_000),
        ),
    ]


def score_custom_rules(
    spark: SparkSession, data_dir: str, rules: list[Rule] | None = None
) -> DataFrame:
    """Score each transaction with the custom rules, followed by the two built-in card rules."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    custom_rules = _default_custom_rules() if rules is None else rules
    return scoring.score_batches(raw_df, rules=custom_rules).select(*SCORED)


_HOUSE_RULES = {
    "TINY_AMOUNT": (0.15, "amount > 0 AND amount < 2"),
    "FOREIGN_CURRENCY": (0.1, "upper(currency) <> 'USD'"),
    "NO_MERCHANT": (0.25, "coalesce(merchant, '') = ''"),
    "NIGHT_SPEND": (0.35, "hour(event_time AT TIME ZONE 'UTC') < 5 AND amount >= 1000"),
}
SCORE_CUSTOM_RULES_SQL = f"""
    SELECT {", ".join(SCORED)} FROM {sql.scored(_BATCHED_FEED, _HOUSE_RULES)}"""


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and score the whole feed in one run, and return the stored alerts."""
    stores = Stores.under(work_folder(spark, "backfill_alerts"))
    alerts_df = backfill(
        read_table(spark, data_dir, "raw_transactions"), stores, "raw_transactions"
    )
    return alerts_df.select("batch_id", *STORED_ALERT_SCHEMA.names)


# Excludes detected_at because it is a wall-clock timestamp.
BACKFILL_ALERTS_SQL = f"""
    SELECT batch_id, {sql.ALERT_COLUMNS} FROM {sql.scored(_BATCHED_FEED)} WHERE len(reasons) > 0"""


def rapid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that reach the rapid-transaction threshold within a batch."""
    return scoring.rapid_cards(read_table(spark, data_dir, "raw_transactions"))


RAPID_CARDS_SQL = """
    SELECT batch_id, card_id, count(*) AS txn_count FROM raw_transactions
    WHERE card_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 5"""


def alerts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and alert counts for each batch with at least one alert."""
    return scoring.alerts_per_batch(read_table(spark, data_dir, "raw_transactions"))


ALERTS_PER_BATCH_SQL = f"""
    SELECT batch_id, count(*) AS txn_count, count(*) FILTER (len(reasons) > 0) AS alerts
    FROM {sql.scored(_BATCHED_FEED)} GROUP BY batch_id HAVING alerts > 0"""


def velocity_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's count over a trailing 60-second event-time window."""
    flagged_df = velocity.flag_velocity(read_table(spark, data_dir, "raw_transactions"))
    return flagged_df.select(
        "transaction_id", "card_id", "event_time", "window_count", "is_rapid"
    )


VELOCITY_TRAILING_SQL = f"""
    SELECT transaction_id, card_id, event_time, uses AS window_count,
        coalesce(uses >= 5, false) AS is_rapid
    FROM {sql.with_trailing_minute_uses("raw_transactions")}"""


def event_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return event-time alerts, unaffected by duplicates or batch boundaries."""
    deduplicated_df = materialize(
        deduplicate_by_id(read_table(spark, data_dir, "raw_transactions"))
    )
    work_dir = work_folder(spark, "event_time_alerts")
    alert_store = ParquetStore(
        work_dir / "alerts", build_schema(STORED_ALERT_SCHEMA, event_time=TIMESTAMP)
    )
    alert_store.append(
        scoring.generate_alerts(velocity.score_by_event_time(deduplicated_df)),
        "raw_transactions",
    )
    return alert_store.read().select(*ALERT_FIELDS, "event_time")


EVENT_TIME_ALERTS_SQL = f"""
    SELECT {sql.ALERT_COLUMNS}, event_time
    FROM {sql.scored(sql.with_trailing_minute_uses(sql.DEDUPLICATED_TRANSACTIONS))} WHERE len(reasons) > 0"""


def session_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction that has a card ID and event time by its card session's size."""
    scored_df = velocity.score_sessions(read_table(spark, data_dir, "raw_transactions"))
    session_cols = ("session_start", "session_rows", "reasons", "score")
    return scored_df.select("transaction_id", "card_id", "event_time", *session_cols)


_IN_SESSIONS = sql.with_session_uses(
    f"(SELECT * FROM raw_transactions WHERE {sql.HAS_CARD_AND_TIME})"
)
SESSION_SCORED_TRANSACTIONS_SQL = f"""
    SELECT transaction_id, card_id, event_time, session_start, uses AS session_rows, reasons, score
    FROM {sql.scored(_IN_SESSIONS, rules={})}"""


def batch_vs_event_time_rapid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where the per-batch and event-time rapid-transaction rules disagree."""
    mismatches_df = velocity.rapid_disagreements(
        read_table(spark, data_dir, "raw_transactions")
    )
    return mismatches_df.select(
        "transaction_id", "card_id", "batch_id", "event_time", "finding"
    )


BATCH_VS_EVENT_TIME_RAPID_SQL = f"""
    WITH spans AS (
        SELECT card_id, epoch_us(event_time) AS opens FROM raw_transactions WHERE {sql.HAS_CARD_AND_TIME}
        QUALIFY count(*) OVER (PARTITION BY card_id ORDER BY epoch_us(event_time)
            RANGE BETWEEN CURRENT ROW AND 60000000 FOLLOWING) >= 5)
    SELECT transaction_id, card_id, batch_id, event_time,
        if(uses >= 5, 'batch_only', 'missed_by_batch') AS finding
    FROM {_BATCHED_FEED} t
    WHERE card_id IS NOT NULL AND (uses >= 5) <> EXISTS (
        SELECT 1 FROM spans s
        WHERE s.card_id = t.card_id AND epoch_us(t.event_time) - opens BETWEEN 0 AND 60000000)"""


def late_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the velocity alerts the stream misses due to late data, for later reconciliation."""
    missed_df = velocity.rapid_missed_by_stream(
        read_table(spark, data_dir, "raw_transactions")
    )
    count_cols = ("window_count", "punctual_count")
    return missed_df.select(
        "transaction_id", "card_id", "event_time", "arrived_at", *count_cols
    )


LATE_VELOCITY_ALERTS_SQL = f"""
    SELECT transaction_id, card_id, event_time, arrived_at, count(*) OVER recent AS window_count,
        count(*) FILTER ({sql.IS_ON_TIME}) OVER recent AS punctual_count
    FROM raw_transactions WHERE {sql.HAS_CARD_AND_TIME}
    WINDOW recent AS (PARTITION BY card_id ORDER BY epoch_us(event_time) RANGE 60000000 PRECEDING)
    QUALIFY window_count >= 5 AND NOT ({sql.IS_ON_TIME} AND punctual_count >= 5)"""
