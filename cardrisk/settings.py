"""Configurable fraud rule settings and their version history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

MAX_VERSIONS = 10_000


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the four standard rules."""

    amount_threshold: float = 10_000.0
    high_risk_countries: tuple[str, ...] = ("NG", "RU", "KP", "IR", "SY")
    rapid_count: int = 5
    window_seconds: int = 60

    def __post_init__(self) -> None:
        if isinstance(self.high_risk_countries, str):
            raise TypeError(
                "high_risk_countries takes codes; use as_typed() for 'NG,RU'"
            )
        codes = (code.strip().upper() for code in self.high_risk_countries)
        object.__setattr__(self, "high_risk_countries", tuple(filter(None, codes)))

    @classmethod
    def as_typed(
        cls,
        amount_threshold: float | None = None,
        high_risk_countries: str | None = None,
        rapid_count: int | None = None,
        window_seconds: int | None = None,
    ) -> RuleSettings:
        """Parse settings from user input.

        ``None`` keeps the default. ``high_risk_countries`` is a comma-separated string, and an
        empty string disables the country rule.
        """
        countries = (
            None if high_risk_countries is None else high_risk_countries.split(",")
        )
        overrides = {
            "amount_threshold": amount_threshold,
            "high_risk_countries": countries,
            "rapid_count": rapid_count,
            "window_seconds": window_seconds,
        }
        return cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )


DEFAULT_SETTINGS = RuleSettings()


@dataclass(frozen=True)
class SettingsVersion:
    """A version of the rule settings. ``valid_from_micros`` is ``None`` for drafts."""

    settings_id: int
    valid_from_micros: int | None
    settings: RuleSettings


def load_versions(settings_df: DataFrame) -> list[SettingsVersion]:
    """Collect the settings versions to the driver, ordered by id.

    The table is hand-edited configuration that is inlined as literals in query plans, so it is
    rejected if it has more than ``MAX_VERSIONS`` rows.
    """
    rows = settings_df.withColumn("valid_from", unix_micros("valid_from")).take(
        MAX_VERSIONS + 1
    )
    if len(rows) > MAX_VERSIONS:
        raise ValueError(f"the settings table holds more than {MAX_VERSIONS} versions")
    return [
        SettingsVersion(
            row.settings_id,
            row.valid_from,
            RuleSettings.as_typed(
                row.amount_threshold,
                row.high_risk_countries,
                row.rapid_count,
                row.window_seconds,
            ),
        )
        for row in sorted(rows, key=lambda row: row.settings_id)
    ]
