"""DuckDB SQL fragments shared by the expected-result queries."""

TRANSACTION_COLUMNS = (
    "transaction_id, card_id, user_id, amount, currency, merchant, country, event_time"
)
ALERT_COLUMNS = (
    "transaction_id, card_id, user_id, amount, currency, country, reasons, score"
)

HAS_CARD_AND_TIME = "card_id IS NOT NULL AND event_time IS NOT NULL"
IS_ON_TIME = "abs(epoch_us(event_time) - epoch_us(arrived_at)) <= 600000000"
IS_PAYMENT = "amount > 0 AND isfinite(amount)"
CURRENCY = "upper(coalesce(currency, 'USD'))"

LABELS = """(
    SELECT transaction_id, is_fraud FROM fraud_labels
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY labelled_at DESC, is_fraud DESC) = 1)"""

LABELLED = (
    f"(SELECT * FROM stored_transactions LEFT JOIN {LABELS} USING (transaction_id))"
)

SCORED_AND_LABELLED = f"""(
    SELECT transaction_id, is_fraud, coalesce(best, 0) AS score
    FROM {LABELLED} LEFT JOIN (
        SELECT transaction_id, max(score) AS best FROM stored_alerts WHERE isfinite(score)
        GROUP BY ALL) USING (transaction_id))"""

ALERT_REASONS = """(
    SELECT * FROM (SELECT *, unnest(reasons) AS reason FROM stored_alerts)
    WHERE reason IS NOT NULL)"""

DEDUPLICATED_TRANSACTIONS = f"""(
    SELECT * FROM raw_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY batch_id, event_time, {TRANSACTION_COLUMNS}) = 1)"""

IS_STORED = "transaction_id IN (SELECT transaction_id FROM stored_transactions)"
IS_ALERTED = "transaction_id IN (SELECT transaction_id FROM stored_alerts)"

LISTED_COUNTRIES = r"""[
    upper(code) FOR code IN [
        regexp_replace(typed, '^\s+|\s+$', '', 'g')
        FOR typed IN string_split(coalesce(high_risk_countries, 'NG,RU,KP,IR,SY'), ',')]
    IF code <> '']"""


def day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def interval_start(timestamp: str, seconds: int) -> str:
    """Build an expression that floors a timestamp to the start of its epoch-aligned interval."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds * 1_000_000}) * {seconds})"


def names_where(**conditions: str) -> str:
    """Build a list expression of the names whose condition is true."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{case_exprs}] IF name IS NOT NULL]"


BAD_FIELDS = names_where(
    card_id="card_id IS NULL",
    user_id="user_id IS NULL",
    amount="amount IS NULL OR isnan(amount) OR amount <= 0",
    currency="length(currency) <> 3",
    merchant="merchant IS NULL",
    country="length(country) IS DISTINCT FROM 2",
)


def row_rules(
    threshold: str = "10000", countries: str = "['NG', 'RU', 'KP', 'IR', 'SY']"
) -> dict:
    """Return the amount and country rules as ``code: (weight, condition)``."""
    return {
        "LARGE_AMOUNT": (0.5, f"amount >= {threshold} OR isnan(amount)"),
        "HIGH_RISK_COUNTRY": (0.4, f"list_contains({countries}, upper(country))"),
    }


def scored(relation: str, rules: dict | None = None, rapid_count: str = "5") -> str:
    """Add ``reasons`` and ``score`` to a relation with per-card transaction counts in ``uses``."""
    rules = (row_rules() if rules is None else rules) | {
        "DUPLICATE_CARD": (0.3, "uses >= 2"),
        "RAPID_TXN": (0.4, f"uses >= {rapid_count} AND card_id IS NOT NULL"),
    }
    reasons_expr = names_where(
        **{code: condition for code, (_, condition) in rules.items()}
    )
    score_expr = " + ".join(
        f"if({condition}, {weight}, 0)" for weight, condition in rules.values()
    )
    return f"(SELECT *, {reasons_expr} AS reasons, CAST({score_expr} AS DOUBLE) AS score FROM {relation})"


def scored_with_settings(relation: str) -> str:
    """Apply ``scored`` with rule parameters taken from each row's settings columns."""
    rules = row_rules("coalesce(amount_threshold, 10000)", LISTED_COUNTRIES)
    return scored(relation, rules, "coalesce(rapid_count, 5)")


def with_batch_uses(relation: str, batch_key: str = "batch_id") -> str:
    """Add ``uses``, the transaction count per card and batch."""
    return f"(SELECT *, count(*) OVER (PARTITION BY {batch_key}, card_id) AS uses FROM {relation})"


def with_trailing_minute_uses(relation: str) -> str:
    """Add ``uses``, the transaction count per card over a trailing 60-second window."""
    return f"""(
        SELECT *, CASE WHEN {HAS_CARD_AND_TIME} THEN count(*) OVER (
            PARTITION BY card_id ORDER BY epoch_us(event_time) RANGE 60000000 PRECEDING) END AS uses
        FROM {relation})"""


def with_session_uses(relation: str) -> str:
    """Add ``session_start`` and ``uses``, the transaction count per card and session."""
    sessionized = f"""(
        SELECT *, max(opens) OVER (PARTITION BY card_id ORDER BY event_time) AS session_start
        FROM (
            SELECT *, if(epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
                PARTITION BY card_id ORDER BY event_time) <= 60000000, NULL, event_time) AS opens
            FROM {relation}))"""
    return with_batch_uses(sessionized, "session_start")


def json_of_type(text: str, json_type: str) -> str:
    """Build an expression that returns the text if it is valid JSON of that type, else null."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = '{json_type}', {text}, NULL) END"


JSON_AMOUNT = """
    CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END"""

JSON_TIME = r"""
    CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
            THEN CASE WHEN CAST(doc ->> 'timestamp' AS HUGEINT)
                    BETWEEN -62135596800 AND 253402300799
                THEN to_timestamp(CAST(doc ->> 'timestamp' AS BIGINT)) END
        WHEN regexp_matches(doc ->> 'timestamp', '^\d{4}-\d\d-\d\d[T ].*(Z|[+-]\d\d:?\d*)$')
            THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ)
        WHEN regexp_matches(doc ->> 'timestamp', '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMP) AT TIME ZONE 'UTC' END"""

JSON_FIELDS = f"""
    doc ->> 'transaction_id' AS transaction_id, doc ->> 'card_id' AS card_id,
    doc ->> 'user_id' AS user_id, {JSON_AMOUNT} AS amount, doc ->> 'currency' AS currency,
    doc ->> 'merchant' AS merchant, doc ->> 'country' AS country, {JSON_TIME} AS event_time"""

PARSED_MESSAGES = f"""(
    SELECT *, {JSON_FIELDS} FROM (
        SELECT *, {json_of_type("text", "OBJECT")} AS doc
        FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)))"""
