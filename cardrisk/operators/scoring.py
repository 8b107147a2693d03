"""Score transactions per batch.

The card rules compare rows within a batch. ``scope`` lists the columns that identify a batch, so
any number of batches can be scored in one pass. An empty scope treats the DataFrame as one batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    size,
    unix_micros,
    when,
)

from cardrisk.operators.groups import join_summary_salted
from cardrisk.operators.rules import (
    CARD_USES,
    Rule,
    any_fires,
    apply_rules,
    card_rules,
    row_rules,
    settings_struct,
)
from cardrisk.settings import DEFAULT_SETTINGS, RuleSettings, SettingsVersion

BATCH_KEYS = ("batch_id",)


def with_card_uses(
    rows: DataFrame, scope: Sequence[str] = BATCH_KEYS, among: DataFrame | None = None
) -> DataFrame:
    """Add the transaction count per batch and card. Null card ids are counted as one group.

    Counts are computed over ``among`` if given. Most cards occur once per batch, so only counts
    above one are joined back.
    """
    keys = [*scope, "card_id"]
    among = rows if among is None else among
    card_counts = among.groupBy(*keys).agg(count("*").alias(CARD_USES))
    repeated_cards = card_counts.filter(col(CARD_USES) > 1)
    joined = join_summary_salted(rows, repeated_cards, keys, CARD_USES, sample=False)
    return joined.withColumn(CARD_USES, coalesce(CARD_USES, lit(1)))


def score_batches(
    rows: DataFrame,
    scope: Sequence[str] = BATCH_KEYS,
    settings: RuleSettings | Column = DEFAULT_SETTINGS,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Add ``reasons`` and ``score`` to every row.

    If given, ``rules`` replaces the amount and country rules. The card rules are always appended.
    """
    base_rules = row_rules(settings) if rules is None else list(rules)
    return apply_rules(
        with_card_uses(rows, scope), base_rules + card_rules(settings)
    ).drop(CARD_USES)


def score_with_versioned_settings(
    rows: DataFrame,
    versions: Sequence[SettingsVersion],
    scope: Sequence[str] = BATCH_KEYS,
) -> DataFrame:
    """Score each row with the settings in effect at its arrival time, and add ``settings_id``.

    If two versions take effect at the same time, the higher id is used. Rows that arrived before
    the first version use the default settings and get a null id.
    """
    sorted_versions = sorted(
        (version for version in versions if version.valid_from_micros is not None),
        key=lambda version: (version.valid_from_micros, version.settings_id),
    )
    start_times = lit([version.valid_from_micros for version in sorted_versions]).cast(
        "array<long>"
    )
    settings_ids = lit(
        [None, *(version.settings_id for version in sorted_versions)]
    ).cast("array<long>")
    settings = array(
        *map(
            settings_struct,
            [DEFAULT_SETTINGS, *(version.settings for version in sorted_versions)],
        )
    )
    version_index = size(
        F.filter(start_times, lambda start: start <= unix_micros("arrived_at"))
    )
    scored = score_batches(
        rows.withColumn("_begun", version_index), scope, settings[col("_begun")]
    )
    return scored.withColumn("settings_id", settings_ids[col("_begun")]).drop("_begun")


def generate_alerts(scored: DataFrame) -> DataFrame:
    """Keep rows with at least one reason, regardless of score, and add ``detected_at``."""
    flagged = scored.filter(array_size("reasons") > 0)
    return flagged.withColumn("detected_at", current_timestamp())


def rapid_cards(
    rows: DataFrame,
    scope: Sequence[str] = BATCH_KEYS,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the cards that reach ``rapid_count`` in a batch, with their ``txn_count``."""
    card_txns = rows.filter(col("card_id").isNotNull())
    card_counts = card_txns.groupBy(*scope, "card_id").agg(
        count("*").alias("txn_count")
    )
    return card_counts.filter(col("txn_count") >= settings.rapid_count)


def alerts_per_batch(
    rows: DataFrame,
    scope: Sequence[str] = BATCH_KEYS,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the transaction and alert counts of each batch that has alerts.

    A card rule flags either all of a card's rows or none, so per-card counts suffice without a join.
    """
    card_counts = rows.groupBy(*scope, "card_id").agg(
        count("*").alias(CARD_USES),
        count_if(any_fires(row_rules(settings))).alias("alone"),
    )
    alert_count = when(any_fires(card_rules(settings)), col(CARD_USES)).otherwise(
        col("alone")
    )
    batch_counts = card_counts.groupBy(*scope).agg(
        F.sum(CARD_USES).alias("txn_count"), F.sum(alert_count).alias("alerts")
    )
    return batch_counts.filter(col("alerts") > 0)
