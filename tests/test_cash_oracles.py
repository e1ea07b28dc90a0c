"""Cash flows, daily balances and the snapshot check against their reference SQL."""

import pytest

from marthouse.plans import sql
from marthouse.plans.cash import flows
from tests.support import assert_same

CASES = {
    "cash_flow_classification": flows.cash_flow_classification_query,
    "account_daily_balances": flows.account_daily_balances_query,
    "cash_flow_and_balances": flows.cash_flow_and_balances_query,
    "cash_balance_flow_mismatch": flows.cash_balance_flow_mismatch_query,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck, name):
    assert_same(CASES[name](spark, sf_dir), duck, sql.sql_text("cash", name))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(CASES[name](spark, odd_dir), duck_odd, sql.sql_text("cash", name))
