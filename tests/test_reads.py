"""Tests for point lookups and paginated reads of stored transactions and alerts."""

import pytest

from cardrisk.operators import reads
from cardrisk.schemas import STORED_ALERT_SCHEMA, STORED_TRANSACTION_SCHEMA
from cardrisk.sources.tables import read_table
from tests.compare import to_multiset, to_dicts
from tests.rows import alert, timestamp_at, by_key, column, make_df, txn


@pytest.fixture
def stored(spark):
    rows = [
        txn("old", card_id="c", event_time=timestamp_at(0), ingested_at=None),
        txn("new", card_id="C", event_time=timestamp_at(9)),
        txn("bare", card_id="c", event_time=None, currency=None, country="de"),
    ]
    return make_df(spark, rows, STORED_TRANSACTION_SCHEMA)


def test_pages_sort_by_stored_event_time_before_filling_defaults(stored):
    page = reads.list_transactions(stored, card_id="", read_time=timestamp_at(99))
    assert by_key(page, "page_row") == {"new": 1, "old": 2, "bare": 3}


def test_card_filter_requires_exact_match(stored):
    assert by_key(reads.list_transactions(stored, skip=1, card_id="c"), "page_row") == {
        "bare": 1
    }


def test_lookup_fills_defaults_and_returns_empty_for_unknown_id(stored):
    (row,) = to_dicts(reads.get_transaction(stored, "bare", read_time=timestamp_at(99)))
    assert (row["currency"], row["country"], row["event_time"]) == (
        "USD",
        "DE",
        timestamp_at(99),
    )
    assert reads.get_transaction(stored, "BARE").isEmpty()


def test_reason_filter_matches_whole_codes_case_insensitively(spark):
    rows = [alert("large"), alert("twice", reasons=["DUPLICATE_CARD"])]
    alerts = make_df(spark, rows, STORED_ALERT_SCHEMA)
    assert column(
        reads.list_alerts(alerts, reason="large_amount"), "transaction_id"
    ) == ["large"]
    assert reads.list_alerts(alerts, reason="LARGE").isEmpty()
    assert reads.list_alerts(alerts, reason="").count() == 2


@pytest.mark.parametrize(("limit", "skip"), [(0, 0), (501, 0), (50, -1)])
def test_out_of_range_limit_or_skip_raises(spark, stored, limit, skip):
    with pytest.raises(ValueError):
        reads.list_transactions(stored, limit, skip)
    with pytest.raises(ValueError):
        reads.list_alerts(make_df(spark, [], STORED_ALERT_SCHEMA), limit, skip)


def test_individual_pages_match_paginated_export(spark, awkward_dir):
    stored = read_table(spark, awkward_dir, "stored_transactions")
    export = reads.paginate_transactions(stored, 250, timestamp_at(0))
    for page_no in (1, 2, 3, 4):
        page = reads.list_transactions(
            stored, 250, 250 * (page_no - 1), read_time=timestamp_at(0)
        )
        assert to_multiset(page) == to_multiset(
            export.filter(export.page_no == page_no).drop("page_no")
        )


def test_pagination_is_contiguous_across_max_top_rows_boundary(spark):
    offset = reads.MAX_TOP_ROWS
    rows = [txn(str(n), event_time=timestamp_at(-n)) for n in range(offset + 1)]
    stored = make_df(spark, rows, STORED_TRANSACTION_SCHEMA)
    assert by_key(reads.list_transactions(stored, 1, offset - 1), "page_row") == {
        str(offset - 1): 1
    }
    assert by_key(reads.list_transactions(stored, 5, offset), "page_row") == {
        str(offset): 1
    }
