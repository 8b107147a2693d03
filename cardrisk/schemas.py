"""Explicit schemas for every record the library reads or writes. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(TEXT)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def pick(schema: StructType, *names: str) -> StructType:
    """Select the named fields from ``schema``, in the given order."""
    return StructType([schema[name] for name in names])


TRANSACTION_SCHEMA = build_schema(
    transaction_id=TEXT,
    card_id=TEXT,
    user_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    merchant=TEXT,
    country=TEXT,
    event_time=TIMESTAMP,
)
TRANSACTION_FIELDS = tuple(TRANSACTION_SCHEMA.names)

# Maps each column name to its field name in JSON messages and stored documents.
WIRE_NAMES = {name: name for name in TRANSACTION_FIELDS} | {"event_time": "timestamp"}

# Fields copied from a transaction to its alert.
COPIED_FIELDS = ("card_id", "user_id", "amount", "currency", "country")
ALERT_FIELDS = ("transaction_id", *COPIED_FIELDS, "reasons", "score")

RAW_TRANSACTION_SCHEMA = build_schema(
    TRANSACTION_SCHEMA, arrived_at=TIMESTAMP, batch_id=LONG
)
BATCH_ID_SCHEMA = pick(RAW_TRANSACTION_SCHEMA, "batch_id")
STORED_TRANSACTION_SCHEMA = build_schema(TRANSACTION_SCHEMA, ingested_at=TIMESTAMP)
STORED_ALERT_SCHEMA = build_schema(
    pick(TRANSACTION_SCHEMA, "transaction_id", *COPIED_FIELDS),
    reasons=STRING_ARRAY,
    score=DOUBLE,
    detected_at=TIMESTAMP,
)

MESSAGE_SCHEMA = build_schema(arrived_at=TIMESTAMP, msg_key=BINARY, msg_value=BINARY)
LOGGED_MESSAGE_SCHEMA = build_schema(build_schema(message_id=LONG), MESSAGE_SCHEMA)
DEAD_LETTER_SCHEMA = build_schema(
    message_id=LONG, arrived_at=TIMESTAMP, cause=TEXT, msg_key=BINARY, msg_value=BINARY
)

SUBMISSION_SCHEMA = build_schema(
    submission_id=LONG, received_at=TIMESTAMP, payload=TEXT
)
RECEIPT_SCHEMA = build_schema(submission_id=LONG, transaction_id=TEXT, status=TEXT)
REJECTION_SCHEMA = build_schema(
    SUBMISSION_SCHEMA, errors=ArrayType(build_schema(field=TEXT, error=TEXT))
)

REPLAY_FILE_SCHEMA = build_schema(file_id=LONG, file_name=TEXT, file_text=TEXT)
REPLAY_PUBLICATION_SCHEMA = build_schema(
    publication_id=LONG, file_id=LONG, published_at=TIMESTAMP
)
SKIPPED_FILE_SCHEMA = build_schema(file_id=LONG, file_name=TEXT, status=TEXT)

FRAUD_LABEL_SCHEMA = build_schema(
    transaction_id=TEXT, is_fraud=BOOLEAN, labelled_at=TIMESTAMP
)

READ_REQUEST_SCHEMA = build_schema(
    request_id=LONG,
    route=TEXT,
    transaction_id=TEXT,
    card_id=TEXT,
    reason=TEXT,
    page_limit=INT,
    page_skip=INT,
)
REJECTED_REQUEST_SCHEMA = build_schema(
    pick(READ_REQUEST_SCHEMA, "request_id", "route", "page_limit", "page_skip"),
    bad_arguments=STRING_ARRAY,
)

SETTINGS_VERSION_SCHEMA = build_schema(
    settings_id=LONG,
    valid_from=TIMESTAMP,
    amount_threshold=DOUBLE,
    rapid_count=INT,
    window_seconds=INT,
    high_risk_countries=TEXT,
)

TABLE_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTION_SCHEMA,
    "topic_messages": LOGGED_MESSAGE_SCHEMA,
    "submissions": SUBMISSION_SCHEMA,
    "replay_files": REPLAY_FILE_SCHEMA,
    "replay_publications": REPLAY_PUBLICATION_SCHEMA,
    "stored_transactions": STORED_TRANSACTION_SCHEMA,
    "stored_alerts": STORED_ALERT_SCHEMA,
    "fraud_labels": FRAUD_LABEL_SCHEMA,
    "read_requests": READ_REQUEST_SCHEMA,
    "rule_settings": SETTINGS_VERSION_SCHEMA,
}
