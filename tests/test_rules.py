"""Tests for rules, scoring and settings against hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import col

from cardrisk.operators.rules import Rule, apply_rules
from cardrisk.operators.scoring import generate_alerts, score_batches
from cardrisk.operators.velocity import (
    flag_velocity,
    rapid_disagreements,
    score_sessions,
)
from cardrisk.schemas import RAW_TRANSACTION_SCHEMA, pick
from cardrisk.settings import RuleSettings
from tests.rows import timestamp_at, by_key, column, make_df, txn


def reasons(spark, rows, **options) -> dict:
    return by_key(score_batches(make_df(spark, rows), **options), "reasons")


def make_card_txns(card_id: str | None, count: int, **fields) -> list[dict]:
    return [txn(f"{card_id}{n}", card_id=card_id, **fields) for n in range(count)]


def test_large_amount_includes_the_threshold_and_nan(spark):
    amounts = {
        "under": 9_999.99,
        "on": 10_000.0,
        "over": 50_000.0,
        "nan": math.nan,
        "none": None,
    }
    actual = reasons(
        spark, [txn(txn_id, amount=amount) for txn_id, amount in amounts.items()]
    )
    assert {txn_id for txn_id in actual if actual[txn_id] == ["LARGE_AMOUNT"]} == {
        "on",
        "over",
        "nan",
    }


def test_country_is_matched_case_insensitively_but_not_trimmed_or_modified(spark):
    rows = [
        txn("lower", country="ng"),
        txn("padded", country=" NG"),
        txn("none", country=None),
    ]
    alerts = generate_alerts(score_batches(make_df(spark, rows)))
    assert by_key(alerts, "country") == {"lower": "ng"}


def test_empty_country_list_flags_nothing(spark):
    settings = RuleSettings.as_typed(high_risk_countries="")
    rows = [txn("listed", country="NG"), txn("blank", country="")]
    assert reasons(spark, rows, settings=settings) == {"listed": [], "blank": []}


@pytest.mark.parametrize(
    ("card", "count", "expected"),
    [
        ("c", 1, []),
        ("c", 2, ["DUPLICATE_CARD"]),
        ("c", 4, ["DUPLICATE_CARD"]),
        ("c", 5, ["DUPLICATE_CARD", "RAPID_TXN"]),
        (None, 5, ["DUPLICATE_CARD"]),
    ],
)
def test_card_rules_flag_every_row_of_the_card(spark, card, count, expected):
    assert (
        list(reasons(spark, make_card_txns(card, count)).values()) == [expected] * count
    )


def test_batches_are_scored_independently_unless_scope_is_empty(spark):
    df = make_df(spark, [txn(str(n), card_id="c", batch_id=n // 3) for n in range(5)])
    assert column(score_batches(df), "score") == [0.3] * 5
    assert column(score_batches(df, scope=[]), "score") == [0.7] * 5


def test_score_is_uncapped_when_all_rules_fire(spark):
    minimal_schema = pick(
        RAW_TRANSACTION_SCHEMA, "transaction_id", "card_id", "amount", "country"
    )
    df = make_df(
        spark, make_card_txns("c", 5, amount=20_000.0, country="KP"), minimal_schema
    )
    row = score_batches(df, scope=[]).first()
    assert row.reasons == [
        "LARGE_AMOUNT",
        "HIGH_RISK_COUNTRY",
        "DUPLICATE_CARD",
        "RAPID_TXN",
    ]
    assert row.score == 1.6


def test_custom_rules_replace_the_row_rules_and_keep_the_card_rules(spark):
    rules = [
        Rule("TEXT", 0.1, "merchant = 'shop'"),
        Rule("UNKNOWN", 1, col("user_id") != "u"),
    ]
    rows = make_card_txns("c", 2, amount=99_999.0, user_id=None)
    assert reasons(spark, rows, rules=rules)["c0"] == ["TEXT", "DUPLICATE_CARD"]


@pytest.mark.parametrize(
    "rules", [[], [Rule("SAME", 1, "true"), Rule("SAME", 2, "false")]]
)
def test_apply_rules_rejects_empty_list_or_duplicate_codes(spark, rules):
    with pytest.raises(ValueError):
        apply_rules(make_df(spark, []), rules)


def test_raw_settings_are_normalized_and_fall_back_to_defaults():
    settings = RuleSettings.as_typed(high_risk_countries=" ng,,Ru ,", rapid_count=0)
    assert settings == RuleSettings(10_000.0, ("NG", "RU"), 0, 60)
    with pytest.raises(TypeError):
        RuleSettings(high_risk_countries="NG")


def test_trailing_window_lower_bound_is_inclusive_at_microsecond_precision(spark):
    times = [0, 10, 20, 30, 60, 70.000001]
    df = make_df(
        spark, [txn(str(t), card_id="c", event_time=timestamp_at(t)) for t in times]
    )
    flagged = flag_velocity(df)
    assert [by_key(flagged, "window_count")[str(t)] for t in times] == [
        1,
        2,
        3,
        4,
        5,
        4,
    ]
    assert column(flagged.filter("is_rapid"), "transaction_id") == ["60"]


def test_session_gap_is_inclusive(spark):
    df = make_df(
        spark,
        [
            txn(str(t), card_id="c", event_time=timestamp_at(t))
            for t in (0, 60, 120.000001)
        ],
    )
    assert by_key(score_sessions(df), "session_rows") == {
        "0": 2,
        "60": 2,
        "120.000001": 1,
    }


def test_batch_and_event_time_velocity_disagree_on_split_bursts_and_bulk_uploads(spark):
    split_burst = [
        txn(f"s{n}", card_id="split", batch_id=n, event_time=timestamp_at(15 * n))
        for n in range(5)
    ]
    bulk_upload = [
        txn(f"u{n}", card_id="upload", event_time=timestamp_at(3_600 * n))
        for n in range(5)
    ]
    disagreements = rapid_disagreements(
        make_df(spark, split_burst + bulk_upload + make_card_txns("both", 5))
    )
    assert by_key(disagreements, "finding") == {
        **{f"s{n}": "missed_by_batch" for n in range(5)},
        **{f"u{n}": "batch_only" for n in range(5)},
    }
