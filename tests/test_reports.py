"""Queries with no exact SQL statement, checked against brute-force versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duck
from ledgerspark.operators import oracle
from ledgerspark.plans import catalog, runs
from ledgerspark.plans.ledger import Ledger

D = dt.date


def test_quantile_estimates_are_present_values_within_rank_error(spark, sf_small):
    got = {r.month_start: r for r in catalog.posting_amount_quantiles(spark, sf_small).collect()}
    values = (Ledger(spark, sf_small).postings.where(F.col("credit_amount").isNotNull())
              .select(F.trunc("oper_date", "month").alias("m"),
                      F.col("credit_amount").cast("double").alias("v")).toPandas())
    assert set(got) == set(values["m"])
    for month, group in values.groupby("m"):
        vs = sorted(group["v"])
        n = len(vs)
        row = got[month]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99), (0.999, row.p999)):
            assert est in vs
            lo = vs.index(est) + 1
            hi = n - vs[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_active_account_estimates_within_five_percent(spark, sf_small):
    est = {r.oper_date: r.active_accounts for r in catalog.approx_active_accounts(spark, sf_small).collect()}
    p = Ledger(spark, sf_small).postings
    legs = p.select("oper_date", F.explode(F.array("credit_account_rk", "debit_account_rk")).alias("a"))
    exact = {r.oper_date: r.n for r in legs.groupBy("oper_date").agg(F.count_distinct("a").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_missing_from_mart_page_holds_only_qualifying_rows(spark, sf_small):
    page = catalog.missing_from_mart(spark, sf_small).collect()
    con = duck(sf_small)
    mart = oracle.expected_sql("loan_holiday_info")
    qualifying = con.execute(
        f"SELECT count(*) FROM loan_holiday WHERE deal_rk NOT IN (SELECT deal_rk FROM ({mart}))"
    ).fetchone()[0]
    assert len(page) == min(100, qualifying)
    mart_keys = {r[0] for r in con.execute(f"SELECT DISTINCT deal_rk FROM ({mart})").fetchall()}
    assert all(r.deal_rk is not None and r.deal_rk not in mart_keys for r in page)


def test_feed_load_audit_events(spark, sf_small):
    events = runs.run_audit(spark, sf_small).collect()
    by_run = {}
    for e in events:
        by_run.setdefault(e.run_id, []).append(e)
    assert len(by_run) == 6
    names = {"ft_balance_f", "ft_posting_f", "md_account_d", "md_currency_d",
             "md_exchange_rate_d", "md_ledger_account_s"}
    assert {evs[0].process_name for evs in by_run.values()} == names
    for evs in by_run.values():
        start = [e for e in evs if e.status == "STARTED"]
        end = [e for e in evs if e.status == "SUCCESS"]
        assert len(start) == 1 and len(end) == 1 and start[0].rows_processed == 0
        assert end[0].event_time >= start[0].event_time and end[0].error_message is None
    posted = [evs for evs in by_run.values() if evs[0].process_name == "ft_posting_f"][0]
    accepted = Ledger(spark, sf_small).postings.count()
    assert max(e.rows_processed for e in posted) == accepted


def test_run_status_one_row_per_run(spark, sf_small):
    rows = runs.run_status(spark, sf_small).collect()
    assert len(rows) == 6 and all(r.status == "SUCCESS" and r.end_time >= r.start_time for r in rows)


def test_load_log_rows_count_each_refresh(spark, sf_small):
    rows = sorted(runs.load_log(spark, sf_small).collect(), key=lambda r: r.load_date)
    assert [r.table_name for r in rows] == ["loan_holiday_info"] * 2
    assert rows[1].load_date >= rows[0].load_date
    want = [catalog.loan_holiday_info(spark, sf_small, a).count()
            for a in (D(2019, 6, 30), D(2019, 12, 31))]
    assert [r.records_loaded for r in rows] == want


def test_daily_close_equals_rolling_from_the_backfill(spark, sf_small):
    day = D(2018, 1, 2)
    got = sorted((tuple(r) for r in runs.daily_close(spark, sf_small, day).collect()), key=repr)
    want = sorted((tuple(r) for r in runs.account_balance_day(spark, sf_small, day).collect()),
                  key=repr)
    assert got == want


@pytest.mark.parametrize("name", ["form_101", "form_101_compat", "form_101_range",
                                  "account_balance_range", "turnover_reconciliation",
                                  "missing_from_mart", "loan_holiday_monthly_snapshots",
                                  "ledger_type_conflicts", "overlapping_versions", "currency_split",
                                  "unknown_account_postings", "missing_rate_days",
                                  "source_row_counts", "orphan_counts", "fx_convert"])
def test_plans_stay_jvm_side(spark, sf_small, name):
    """No Python UDF in the plan, and no nested-loop or cartesian join."""
    plan = (getattr(catalog, name, None) or getattr(runs, name))(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_posting_scan_prunes_columns_and_pushes_dates(spark, sf_small):
    df = catalog.unknown_account_postings(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<oper_date:string,credit_account_rk:bigint" in plan
    assert "feed_date" not in plan.split("posting_feed")[1].split("\n")[0]
