"""Every query with an independent DuckDB statement returns the same rows."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from ledgerspark.operators import oracle
from ledgerspark.plans import catalog, runs

# Queries whose statement takes long in DuckDB's recursive walk run at the
# smallest size only; all others also run on the table copy with odd rows.
WALK = {"account_balance_range", "fx_revaluation", "red_balance_periods", "form_101", "form_101_compat", "form_101_range",
        "ledger_balances_at", "trial_balance_check"}


def _query(name):
    return getattr(catalog, name, None) or getattr(runs, name)


@pytest.mark.parametrize("name", oracle.names())
def test_matches_oracle(spark, sf_small, name):
    got = rows_of_spark(_query(name)(spark, sf_small))
    want = rows_of_duck(duck(sf_small), oracle.expected_sql(name))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", [n for n in oracle.names() if n not in WALK])
def test_matches_oracle_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows")
    got = rows_of_spark(_query(name)(spark, odd))
    want = rows_of_duck(duck(odd), oracle.expected_sql(name))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["load_postings", "account_turnover", "form_101"])
def test_jobs_write_what_queries_compute(spark, sf_small, name):
    written = rows_of_spark(getattr(runs, name)(spark, sf_small))
    computed = rows_of_spark(getattr(catalog, name)(spark, sf_small)) if hasattr(catalog, name) \
        else rows_of_duck(duck(sf_small), oracle.expected_sql(name))
    assert written == computed, diff(written, computed)
