"""Weighted fraud rules and score calculation."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit, struct

from cardrisk.functions.values import country_code, names_where, meets_threshold
from cardrisk.schemas import STRING_ARRAY
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings

# The standard rules and their weights, in the order in which an alert lists them.
WEIGHTS = {
    "LARGE_AMOUNT": 0.5,
    "HIGH_RISK_COUNTRY": 0.4,
    "DUPLICATE_CARD": 0.3,
    "RAPID_TXN": 0.4,
}

# Input column for the card rules: the card's transaction count within the row's batch,
# trailing window or session.
CARD_USES = "card_uses"


class Rule(NamedTuple):
    """A fraud rule with a reason code, a weight and a condition (a Column or SQL expression)."""

    code: str
    weight: float
    condition: Column | str

    @property
    def fires(self) -> Column:
        """The condition as a boolean column, with null treated as false."""
        condition = (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )
        return coalesce(condition, lit(False))


def _build_standard_rules(**conditions: Column) -> list[Rule]:
    return [
        Rule(code, WEIGHTS[code], condition) for code, condition in conditions.items()
    ]


def _setting_column(settings: RuleSettings | Column, name: str) -> Column:
    if isinstance(settings, Column):
        return settings[name]
    value = getattr(settings, name)
    return (
        lit(list(value)).cast(STRING_ARRAY) if isinstance(value, tuple) else lit(value)
    )


def settings_struct(settings: RuleSettings) -> Column:
    """Convert settings to a struct column, which the rule builders accept for per-row settings."""
    field_names = ("amount_threshold", "high_risk_countries", "rapid_count")
    return struct(
        *(_setting_column(settings, name).alias(name) for name in field_names)
    )


def row_rules(settings: RuleSettings | Column = DEFAULT_SETTINGS) -> list[Rule]:
    """Return the standard rules that evaluate a single transaction. Currency is ignored."""
    high_risk_countries = _setting_column(settings, "high_risk_countries")
    return _build_standard_rules(
        LARGE_AMOUNT=meets_threshold(
            "amount", _setting_column(settings, "amount_threshold")
        ),
        HIGH_RISK_COUNTRY=array_contains(high_risk_countries, country_code()),
    )


def card_rules(settings: RuleSettings | Column = DEFAULT_SETTINGS) -> list[Rule]:
    """Return the standard rules on ``card_uses``. A null card id can only trigger DUPLICATE_CARD."""
    card_uses = col(CARD_USES)
    return _build_standard_rules(
        DUPLICATE_CARD=card_uses >= 2,
        RAPID_TXN=col("card_id").isNotNull()
        & (card_uses >= _setting_column(settings, "rapid_count")),
    )


def standard_rules(settings: RuleSettings | Column = DEFAULT_SETTINGS) -> list[Rule]:
    """Return all four standard rules."""
    return row_rules(settings) + card_rules(settings)


def any_fires(rules: Sequence[Rule]) -> Column:
    """Return a column that is true where at least one rule fires."""
    return reduce(or_, (rule.fires for rule in rules))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reasons`` (fired codes in rule order) and ``score`` (uncapped sum of their weights)."""
    conditions = {rule.code: rule.fires for rule in rules}
    if not rules or len(conditions) < len(rules):
        raise ValueError(
            "scoring needs at least one rule, and a different code for each"
        )
    score = reduce(
        add, (conditions[rule.code].cast("double") * rule.weight for rule in rules)
    )
    return df.withColumns(
        {"reasons": names_where(conditions), "score": F.round(score, 2)}
    )
