"""Compare each plan with its reference SQL on sample data, edge cases and empty tables."""

import pytest

from cardrisk.plans.catalog import PLANS, expected_sql
from tests.compare import assert_plan_matches_sql, run_sql

PLANS_WITH_EXPECTED_SQL = [name for name in PLANS if expected_sql(name)]


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_plan_matches_expected_sql(spark, data_dir, name):
    assert_plan_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_expected_sql_returns_rows_for_edge_case_data(awkward_dir, name):
    assert run_sql(awkward_dir, expected_sql(name)).num_rows > 0
