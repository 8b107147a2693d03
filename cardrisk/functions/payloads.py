"""Strict JSON parsing on top of Spark's lenient parser.

Fields whose JSON type matters are parsed as variants. A variant distinguishes ``12`` from ``"12"``
and an explicit null from a missing field, and a type mismatch can't affect other fields.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from cardrisk.functions.times import from_epoch_seconds, from_iso
from cardrisk.schemas import TEXT, STRING_ARRAY, build_schema

VARIANT_TYPE = VariantType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_BRACE_AFTER_QUOTE_PATTERN = r'"(\{|\\u007[bB])'
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMERIC_TEXT_PATTERN = r"\A([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\z"

# A random token that producers can't guess, so it won't appear in any payload.
_SENTINEL = f"seal{secrets.token_hex(12)}"

# Spark serializes non-finite numbers as quoted strings. These unquoted literals parse as numbers.
NON_FINITE_LITERALS = {"NaN": "NaN", "Infinity": "1e999", "-Infinity": "-1e999"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variant objects, which would otherwise fail the whole payload.

    Spark exposes this only as a session config, so every operator that parses JSON sets it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it."""
    return explode(array(value))


def parse_json_strict(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse exactly one JSON object or array matching ``schema``, returning null for anything else.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect both, the payload is wrapped in a two-element array that ends with a sentinel. Either
    error, or any attempt to close the envelope early, stops the sentinel from parsing as the
    second element.
    """
    is_object = isinstance(schema, StructType)
    sentinel_json = f'{{"seal":"{_SENTINEL}"}}' if is_object else f'["{_SENTINEL}"]'
    element_schema = build_schema(schema, seal=TEXT) if is_object else schema
    envelope_schema = build_schema(
        **{_SENTINEL: ArrayType(element_schema)}, corrupt=TEXT
    )

    def parse_envelope(payload: Column) -> Column:
        envelope = concat(
            lit(f'{{"{_SENTINEL}":['), payload, lit(f",{sentinel_json}]}}")
        )
        return when(
            ~_has_nonstandard_infinity(payload),
            from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
        )

    def extract_payload(parsed: Column) -> Column:
        payload, trailer = (get(parsed[_SENTINEL], index) for index in range(2))
        has_sentinel = (
            trailer["seal"] if is_object else get(trailer, 0).try_cast(TEXT)
        ) == _SENTINEL
        return when(has_sentinel & parsed["corrupt"].isNull(), payload)

    return get(transform(transform(array(text), parse_envelope), extract_payload), 0)


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for unquoted infinity literals that only Spark's parser accepts, such as +INF."""

    def contains_literal(fragment: Column) -> Column:
        return fragment.contains("INF") | fragment.contains("+Infinity")

    return contains_literal(text) & contains_literal(
        regexp_replace(text, _JSON_STRING_PATTERN, "")
    )


def _build_escape_aware_pattern(word: str) -> str:
    """Build a regex matching ``word`` in a JSON string, where any character may be Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in word)


def extract_array_objects(text: Column) -> Column:
    """Return each object in a JSON array as a string, or null unless ``text`` is one complete array.

    Parsing elements as strings strips their quotes, so a string could be mistaken for an object.
    In the rare case that a string starts with a brace, elements are parsed as variants instead,
    which preserves their types.

    Spark re-serializes each element, which quotes the ``NON_FINITE_LITERALS``. Strings that look
    like them are temporarily escaped with a trailing tilde so that only actual numbers get unquoted.
    """
    non_finite_pattern = "|".join(map(_build_escape_aware_pattern, NON_FINITE_LITERALS))
    tilde_pattern = _build_escape_aware_pattern("~")
    escaped = regexp_replace(
        text, rf'(?<!\\)"((?:{non_finite_pattern}){tilde_pattern}*+)"', '"$1~"'
    )

    def restore_literals(element: Column) -> Column:
        unquoted = element
        for quoted, literal in NON_FINITE_LITERALS.items():
            unquoted = regexp_replace(unquoted, rf'(?<!\\)"{quoted}"', literal)
        unescaped = regexp_replace(
            unquoted, rf'(?<!\\)"((?:{"|".join(NON_FINITE_LITERALS)})~*)~"', '"$1"'
        )
        has_non_finite = element.contains("NaN") | element.contains("Infinity")
        return when(has_non_finite, unescaped).otherwise(element)

    typed_elements = transform(
        parse_json_strict(escaped, ArrayType(VARIANT_TYPE)),
        lambda value: to_json(value),
    )
    elements = coalesce(
        when(text.rlike(_BRACE_AFTER_QUOTE_PATTERN), typed_elements),
        parse_json_strict(escaped, STRING_ARRAY),
    )
    return transform(
        F.filter(elements, lambda element: element.startswith("{")), restore_literals
    )


def as_text(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for other types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column, *, allow_text: bool = False) -> Column:
    """Cast a numeric variant to double, also accepting numeric strings if ``allow_text`` is set."""
    value_type = schema_of_variant(value)
    text = value.try_cast("string")
    is_numeric_text = text.rlike(_NUMERIC_TEXT_PATTERN) if allow_text else lit(False)
    return when(
        ~value_type.isin("STRING", "BOOLEAN") | is_numeric_text,
        value.try_cast("double"),
    )


def as_instant(value: Column) -> Column:
    """Parse an ISO-8601 string or integer epoch seconds as a timestamp. Other values become null."""
    value_type = schema_of_variant(value)
    return when(value_type == "STRING", from_iso(value.try_cast("string"))).when(
        value_type == "BIGINT", from_epoch_seconds(value.try_cast("long"))
    )
