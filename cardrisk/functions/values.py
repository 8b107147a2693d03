"""Predicates and normalization helpers for amounts, currency codes and country codes."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, isnan, lit, upper, when

DEFAULT_CURRENCY = "USD"


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(col_name) < math.inf


def is_positive(col_name: str) -> Column:
    """Check that a value is above zero, excluding NaN, which Spark orders above every number."""
    return (col(col_name) > 0) & ~isnan(col_name)


def is_valid_amount(col_name: str = "amount") -> Column:
    """Check that an amount is finite and positive, and therefore usable in statistics."""
    return (col(col_name) > 0) & (col(col_name) < math.inf)


def meets_threshold(col_name: str, threshold: Column | float) -> Column:
    """Check whether a value is at least ``threshold`` or is NaN.

    NaN is checked explicitly because Parquet statistics ignore it: with only the comparison,
    predicate pushdown could skip a row group that contains NaN.
    """
    return (col(col_name) >= threshold) | isnan(col_name)


def currency_code() -> Column:
    """Return the uppercase currency code, falling back to ``DEFAULT_CURRENCY`` when null."""
    return upper(coalesce("currency", lit(DEFAULT_CURRENCY)))


def country_code() -> Column:
    """Return the uppercase country code."""
    return upper("country")


def items_where(items: Iterable[tuple[Column, Column]]) -> Column:
    """Given ``(item, condition)`` pairs, return an array of the items whose condition is true, in order.

    Avoids higher-order functions, which would disable whole-stage codegen for the projection.
    """
    return concat(
        *(when(condition, array(item)).otherwise(array()) for item, condition in items)
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving order."""
    return items_where((lit(name), condition) for name, condition in conditions.items())


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
