"""Encode and decode transaction messages, with the card ID as key and a JSON object as value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
    zeroifnull,
)

from cardrisk.functions.payloads import (
    VARIANT_TYPE,
    NON_FINITE_LITERALS,
    allow_duplicate_keys,
    extract_array_objects,
    as_instant,
    as_number,
    evaluate_once,
    parse_json_strict,
)
from cardrisk.functions.times import ISO_MICROS
from cardrisk.functions.values import is_finite
from cardrisk.schemas import TEXT, WIRE_NAMES, build_schema

# Message key for replayed records with no card ID.
FALLBACK_KEY = "seed"

_FIELD_PARSERS = {"amount": as_number, "timestamp": as_instant}
_JSON_OBJECT_SCHEMA = build_schema(
    **{
        name: VARIANT_TYPE if name in _FIELD_PARSERS else TEXT
        for name in WIRE_NAMES.values()
    }
)


def _with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    allow_duplicate_keys(df.sparkSession)
    parsed = parse_json_strict(try_validate_utf8(json_col), _JSON_OBJECT_SCHEMA)
    return df.withColumn("_object", evaluate_once(parsed))


def _parse_field(name: str) -> Column:
    value = col("_object")[name]
    return _FIELD_PARSERS[name](value) if name in _FIELD_PARSERS else value


def encode(transactions: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value``. All eight transaction fields round-trip losslessly."""
    fields = struct(
        *(col(name).alias(wire_name) for name, wire_name in WIRE_NAMES.items())
    )
    unquoted_json = raw_json = to_json(fields, ISO_MICROS)
    for quoted, literal in NON_FINITE_LITERALS.items():
        unquoted_json = replace(
            unquoted_json, lit(f'"amount":"{quoted}"'), lit(f'"amount":{literal}')
        )
    value = when(~is_finite("amount"), unquoted_json).otherwise(raw_json)
    return transactions.withColumns(
        {"msg_key": col("card_id").cast("binary"), "msg_value": value.cast("binary")}
    )


def with_parsed_fields(df: DataFrame, json_col: str = "msg_value") -> DataFrame:
    """Parse ``json_col`` and add the eight transaction fields.

    All fields are null unless the value is a single complete JSON object. An unparseable amount
    or timestamp becomes null without affecting the other fields.
    """
    fields = {name: _parse_field(wire_name) for name, wire_name in WIRE_NAMES.items()}
    return _with_parsed_json(df, json_col).withColumns(fields).drop("_object")


def has_id() -> Column:
    """Return true if the ID is non-null, even if empty. Decoding requires no other field."""
    return col("transaction_id").isNotNull()


def decode(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming messages into transactions, dropping only those without an ID."""
    return with_parsed_fields(messages).filter(has_id()).drop("msg_key", "msg_value")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that ``decode`` drops, with their original bytes and a ``cause``."""
    cause = (
        when(zeroifnull(length("msg_value")) == 0, "empty")
        .when(col("_object").isNull(), "malformed")
        .otherwise("missing_id")
    )
    dropped = _with_parsed_json(messages, "msg_value").filter(
        _parse_field("transaction_id").isNull()
    )
    return dropped.withColumn("cause", cause).drop("_object")


def recover_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the transactions that can be recovered unambiguously from ``dead_letters`` output.

    Handles objects wrapped in a JSON array and ``transaction_id`` keys with the wrong casing.
    """
    text = try_validate_utf8("msg_value")
    normalised_json = regexp_replace(
        text, r'(?i)(?<!\\)"transaction_id"(?=\s*:)', '"transaction_id"'
    )
    objects = explode(
        coalesce(extract_array_objects(normalised_json), array(normalised_json))
    )
    candidates = messages.withColumn("text", objects).drop("msg_key", "msg_value")
    return with_parsed_fields(candidates, "text").filter(has_id()).drop("text")


def explode_json_files(files: DataFrame) -> DataFrame:
    """Explode JSON array files into one row per object, with its text and eight parsed fields.

    ``status`` is ``read``, ``missing`` or ``broken``. A file with no objects yields one row with a
    null ``record_no``. A malformed file yields no objects, even if it starts with valid ones.
    """
    parsed_files = files.select(
        "file_id",
        "file_name",
        col("file_text").isNull().alias("missing"),
        evaluate_once(extract_array_objects(col("file_text"))).alias("objects"),
    )
    status = (
        when(col("missing"), "missing")
        .when(col("objects").isNull(), "broken")
        .otherwise("read")
    )
    records = parsed_files.select(
        "file_id", "file_name", status.alias("status"), "objects"
    ).select(
        "file_id",
        "file_name",
        "status",
        posexplode_outer("objects").alias("record_no", "text"),
    )
    return with_parsed_fields(records, "text")


def file_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert ``explode_json_files`` records to unvalidated messages, preserving unknown fields."""
    return records.filter(col("record_no").isNotNull()).withColumns(
        {
            "msg_key": coalesce("card_id", lit(FALLBACK_KEY)).cast("binary"),
            "msg_value": col("text").cast("binary"),
        }
    )
