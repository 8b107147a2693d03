"""Validation rules for typed transaction rows and client-submitted JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    char_length,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    unix_micros,
    when,
)

from cardrisk.functions.payloads import (
    VARIANT_TYPE,
    allow_duplicate_keys,
    as_instant,
    as_number,
    as_text,
    evaluate_once,
    parse_json_strict,
)
from cardrisk.functions.values import (
    country_code,
    currency_code,
    is_positive,
    items_where,
    names_where,
)
from cardrisk.schemas import (
    TRANSACTION_SCHEMA,
    TRANSACTION_FIELDS,
    WIRE_NAMES,
    build_schema,
)

ACCEPTED = "accepted"
REJECTED = "rejected"

REQUIRED_FIELDS = ("card_id", "user_id", "amount", "merchant", "country")

_PAYLOAD_SCHEMA = build_schema(**dict.fromkeys(WIRE_NAMES.values(), VARIANT_TYPE))


def _value_error(name: str) -> Column:
    """Return the error code for a field's value, or null if the value is valid or missing."""
    if name == "amount":
        return when(~is_positive(name), "not_positive")
    if expected_length := {"currency": 3, "country": 2}.get(name):
        return when(char_length(name) != expected_length, "wrong_length")
    return lit(None).cast("string")


def _validation_status(errors_col: str) -> Column:
    return when(array_size(errors_col) == 0, ACCEPTED).otherwise(REJECTED)


def is_accepted() -> Column:
    """Return true for rows accepted by ``validate`` or ``check_submissions``."""
    return col("status") == ACCEPTED


def bad_fields() -> Column:
    """Return the names of a typed row's invalid fields, treating nulls as missing values."""

    def is_invalid(name: str) -> Column:
        has_error = _value_error(name).isNotNull()
        return has_error | col(name).isNull() if name in REQUIRED_FIELDS else has_error

    return names_where({name: is_invalid(name) for name in TRANSACTION_FIELDS})


def normalised_columns(default_time: Column) -> dict[str, Column]:
    """Return currency, country and event time with defaults applied and codes upper-cased."""
    return {
        "currency": currency_code(),
        "country": country_code(),
        "event_time": coalesce("event_time", default_time),
    }


def validate(df: DataFrame, default_time: Column) -> DataFrame:
    """Add ``status`` and ``bad_fields`` to a batch or streaming DataFrame of typed rows.

    Accepted rows are normalised. Rejected rows keep their original values for troubleshooting.
    """
    missing_fields = [
        field for field in TRANSACTION_SCHEMA if field.name not in df.columns
    ]
    validated = (
        df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        .withColumn("bad_fields", bad_fields())
        .withColumn("status", _validation_status("bad_fields"))
    )
    return validated.withColumns(
        {
            name: when(is_accepted(), value).otherwise(col(name))
            for name, value in normalised_columns(default_time).items()
        }
    )


def _deterministic_uuid() -> Column:
    """Derive a UUID from a hash of the submission, so retries assign the same ID."""
    hash_input = concat_ws("|", "submission_id", unix_micros("received_at"), "payload")
    uuid_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(sha2(hash_input, 256), uuid_pattern, "$1-$2-4$3-a$4-$5")


def _payload_field(name: str) -> Column:
    return col("_sent")[WIRE_NAMES[name]]


def _payload_errors() -> Column:
    errors = {"payload": when(col("_sent").isNull(), "malformed")}
    for name, wire_name in WIRE_NAMES.items():
        missing_error = (
            when(col("_sent").isNotNull(), "missing")
            if name in REQUIRED_FIELDS
            else None
        )
        errors[wire_name] = (
            when(_payload_field(name).isNull(), missing_error)
            .when(col(name).isNull(), "wrong_type")
            .otherwise(_value_error(name))
        )
    return items_where(
        (struct(lit(field).alias("field"), error.alias("error")), error.isNotNull())
        for field, error in errors.items()
    )


def check_submissions(submissions: DataFrame) -> DataFrame:
    """Validate the JSON payload of each submission in a batch or streaming DataFrame.

    Adds ``errors`` (the first error per field), ``status``, ``id_assigned`` and the eight
    transaction fields, which are defaulted and normalised if accepted and null otherwise.
    Defaults apply only to missing fields; an explicit null is a validation error.
    """
    allow_duplicate_keys(submissions.sparkSession)
    parsed_fields = {
        name: as_text(_payload_field(name)) for name in TRANSACTION_FIELDS
    } | {
        "amount": as_number(_payload_field("amount"), allow_text=True),
        "event_time": as_instant(_payload_field("event_time")),
    }
    typed_struct = struct(*(value.alias(name) for name, value in parsed_fields.items()))
    validated = (
        submissions.withColumn(
            "_sent", evaluate_once(parse_json_strict(col("payload"), _PAYLOAD_SCHEMA))
        )
        .withColumn("_typed", evaluate_once(typed_struct))
        .select("*", "_typed.*")
        .withColumn("errors", _payload_errors())
        .withColumn("status", _validation_status("errors"))
        .drop("_sent", "_typed")
    )
    output_columns = {
        **{name: col(name) for name in TRANSACTION_FIELDS},
        **normalised_columns(col("received_at")),
        "transaction_id": coalesce("transaction_id", _deterministic_uuid()),
        "id_assigned": col("transaction_id").isNull(),
    }
    return validated.withColumns(
        {name: when(is_accepted(), value) for name, value in output_columns.items()}
    )


def submission_errors(submissions: DataFrame) -> DataFrame:
    """Return one row per submission and invalid field."""
    return check_submissions(submissions).select("submission_id", inline("errors"))
