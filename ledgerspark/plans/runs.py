"""Named jobs of the warehouse, each a function of ``(spark, source_dir)``.

Each run works in a fresh warehouse below the cluster's shared
``spark.checkpoint.dir``, writes what its job writes (typed tables, marts,
audit events, exported files) and returns the resulting table read back
from storage. Parameters default to the warehouse calendar in
:mod:`ledgerspark.plans.ledger`.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_ends, report_period
from ..operators import balances as bal
from ..operators import changes, correspondence, form101, statements
from ..operators.feeds import typed_rows
from ..operators.joins import daily_rates
from ..schemas import (ACCOUNTS, BALANCES, CURRENCIES, F101, LEDGER_CHART, POSTINGS, RATES,
                       TURNOVER)
from ..sources import exchange
from ..sources.raw import read_source
from . import audit as audit_mod
from . import jobs
from .ledger import AS_OF, OPENING_DATE, REPORT_DATE, SPAN_END, SPAN_START, Ledger
from .loads import load_all, load_feed, load_report
from .warehouse import KeyViolation, Warehouse


def _warehouse(spark: SparkSession, name: str, grain: str = "month") -> Warehouse:
    return Warehouse.for_run(spark, name, grain)


def _marts(spark: SparkSession, source_dir: str, name: str, grain: str = "month") -> jobs.Marts:
    """Marts in a fresh warehouse; jobs that replace single days keep one partition a day."""
    return jobs.Marts(_warehouse(spark, name, grain), Ledger(spark, source_dir))


def _day(d: dt.date, n: int) -> dt.date:
    return d + dt.timedelta(days=n)


# feed loads -----------------------------------------------------------------------

def _load(spark: SparkSession, source_dir: str, spec) -> DataFrame:
    wh = _warehouse(spark, f"load-{spec.label}")
    load_feed(wh, read_source(spark, source_dir, spec.feed), spec)
    return wh.read(spec.table)


def load_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of the posting table; rejected rows are quarantined."""
    return _load(spark, source_dir, POSTINGS)


def load_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the balance snapshot feed; the later feed line wins per (on_date, account_rk)."""
    return _load(spark, source_dir, BALANCES)


def load_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert account versions; the later feed line wins per (data_actual_date, account_rk)."""
    return _load(spark, source_dir, ACCOUNTS)


def load_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the currency dictionary, codes kept exactly as sent."""
    return _load(spark, source_dir, CURRENCIES)


def load_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert exchange-rate versions into the typed rate table."""
    return _load(spark, source_dir, RATES)


def load_ledger_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of the ledger chart; the later feed line wins per (ledger_account, start_date)."""
    return _load(spark, source_dir, LEDGER_CHART)


def load_all_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six feeds in order, stopping at the first failure; one report row each."""
    wh = _warehouse(spark, "load-all")
    return load_report(spark, load_all(wh, source_dir))


def run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit events one run of the feed load records."""
    wh = _warehouse(spark, "audit")
    load_all(wh, source_dir)
    return audit_mod.AuditLog(wh).events()


def run_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status row per job run of the feed load."""
    wh = _warehouse(spark, "status")
    load_all(wh, source_dir)
    return audit_mod.run_status(audit_mod.AuditLog(wh).events())


# daily marts --------------------------------------------------------------------------

def opening_balances(spark: SparkSession, source_dir: str, on=OPENING_DATE) -> DataFrame:
    """Balance mart seed rows from one day's snapshot, converted to roubles."""
    m = _marts(spark, source_dir, "opening")
    m.build_opening(on)
    return m.balances().where(F.col("on_date") == F.lit(as_date(on)))


def account_turnover(spark: SparkSession, source_dir: str, start=SPAN_START,
                     end=SPAN_END) -> DataFrame:
    """Daily credit and debit turnover per account, native and in roubles."""
    m = _marts(spark, source_dir, "turnover")
    m.build_turnover(start, end)
    return m.turnover()


def account_turnover_day(spark: SparkSession, source_dir: str,
                         day=dt.date(2018, 1, 15)) -> DataFrame:
    """Turnover of a single operation day."""
    m = _marts(spark, source_dir, "turnover-day", "day")
    m.build_turnover(day, day)
    return m.turnover().where(F.col("on_date") == F.lit(as_date(day)))


def _backfilled(m: jobs.Marts, through: dt.date) -> jobs.Marts:
    """Opening rows, turnover and balances up to ``through`` (none if before the span)."""
    m.build_opening(OPENING_DATE)
    if through >= SPAN_START:
        m.build_turnover(SPAN_START, through)
        m.build_balances(SPAN_START, through, refuse_until=max(through, SPAN_END))
    return m


def account_balance_range(spark: SparkSession, source_dir: str, end=SPAN_END) -> DataFrame:
    """Daily closing balances for every valid account-day of the span."""
    m = _marts(spark, source_dir, "balances")
    end = as_date(end)
    m.build_opening(OPENING_DATE)
    m.build_turnover(SPAN_START, end)
    m.build_balances(SPAN_START, end)
    return m.balances(_day(OPENING_DATE, 1))


def account_balance_day(spark: SparkSession, source_dir: str,
                        day=dt.date(2018, 1, 1)) -> DataFrame:
    """Build the marts up to the day before, then that day's balances from the previous day."""
    m = _backfilled(_marts(spark, source_dir, "balance-day", "day"), _day(as_date(day), -1))
    return jobs.daily_close(m, day)


def daily_close(spark: SparkSession, source_dir: str, day=dt.date(2018, 1, 2)) -> DataFrame:
    """Recompute one day's turnover and balances on top of the earlier days' marts."""
    m = _backfilled(_marts(spark, source_dir, "daily-close", "day"), _day(as_date(day), -1))
    return jobs.daily_close(m, day)


def red_balance_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which an account's closing balance is negative."""
    m = _marts(spark, source_dir, "red-balances")
    m.build_opening(OPENING_DATE)
    m.build_turnover(SPAN_START, SPAN_END)
    return bal.red_periods(m.balance_spans(SPAN_START, SPAN_END))


def fx_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-currency balances at every month end, converted anew at the day's rate."""
    m = _marts(spark, source_dir, "revaluation")
    m.build_opening(OPENING_DATE)
    m.build_turnover(SPAN_START, SPAN_END)
    days = month_ends(SPAN_START, SPAN_END)
    ends = bal.days_of(m.balance_spans(SPAN_START, SPAN_END), days)
    return correspondence.fx_revaluation(ends, m.accounts, m.rates, days)


def _span_balances(spark: SparkSession, source_dir: str, name: str) -> tuple[jobs.Marts, DataFrame]:
    """The standard backfill's balances over the whole span, as runs of equal days."""
    m = _marts(spark, source_dir, name)
    m.build_opening(OPENING_DATE)
    m.build_turnover(SPAN_START, SPAN_END)
    return m, m.balance_spans(SPAN_START, SPAN_END)


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every entry of every account with its counter account and the balance after it."""
    m, spans = _span_balances(spark, source_dir, "statements")
    return statements.account_statements(m.postings, spans, m.accounts,
                                         daily_rates(m.rates, SPAN_START, SPAN_END), SPAN_START, SPAN_END)


def snapshot_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance snapshots, later deliveries included, against the computed balances."""
    m, spans = _span_balances(spark, source_dir, "snapshots")
    raw = m.tables.raw
    sent = changes.latest_rows(changes.row_versions(raw(BALANCES.feed), raw("feed_lines"), BALANCES), BALANCES)
    return statements.snapshot_differences(sent, spans, SPAN_START, SPAN_END)


def day_by_day_backfill(spark: SparkSession, source_dir: str, start=dt.date(2018, 1, 1),
                        end=dt.date(2018, 1, 31)) -> DataFrame:
    """Backfill January one day at a time, each day rolled from the previous day's stored rows."""
    wh = _warehouse(spark, "day-by-day", "day")
    feeds = (POSTINGS, ACCOUNTS, RATES, BALANCES)
    with ThreadPoolExecutor(len(feeds)) as pool:  # each feed has its own tables
        list(pool.map(lambda spec: load_feed(wh, read_source(spark, source_dir, spec.feed), spec), feeds))
    m = jobs.Marts(wh)  # each day reads the loaded tables, skipping other days' row groups
    m.build_opening(OPENING_DATE)
    return jobs.day_by_day_backfill(m, start, end)


# Form 101 ------------------------------------------------------------------------------

def _form_101_marts(spark: SparkSession, source_dir: str, name: str, report_dates) -> jobs.Marts:
    last = max(report_period(r)[1] for r in report_dates)
    m = _backfilled(_marts(spark, source_dir, name), last)
    m.build_form_101(report_dates)
    return m


def form_101(spark: SparkSession, source_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """Form 101 for one month, each balance counted once."""
    m = _form_101_marts(spark, source_dir, "form-101", [report_date])
    return m.form_101().where(F.col("from_date") == F.lit(report_period(report_date)[0]))


def form_101_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for every month of the span in one job."""
    dates = form101.report_dates_between(SPAN_START, SPAN_END)
    return _form_101_marts(spark, source_dir, "form-101-range", dates).form_101()


def form_101_compat(spark: SparkSession, source_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """Form 101 with the original fan-out semantics (balances repeated per turnover day)."""
    first, last = report_period(report_date)
    m = _backfilled(_marts(spark, source_dir, "form-101-compat"), last)
    return form101.form_101_compat(m.accounts, m.chart, m.balances(days=[_day(first, -1), last]),
                                   m.turnover(first, last), report_date)


def form_101_corrections(spark: SparkSession, source_dir: str, report_date=REPORT_DATE,
                         sent_on=dt.date(2018, 2, 8)) -> DataFrame:
    """Form 101 figures that postings changed which arrived after the report was sent."""
    lg = Ledger(spark, source_dir)
    postings = typed_rows(lg.raw(POSTINGS.feed), POSTINGS, keep=("feed_date",))
    return jobs.form_101_corrections(_warehouse(spark, "corrections"), lg, postings, report_date, sent_on)


def trial_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 rows whose closing balance does not follow from opening and turnover."""
    return form101.trial_balance_check(form_101_range(spark, source_dir))


def form_101_export(spark: SparkSession, source_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """Export the Form 101 table (holding one month) and read the file back."""
    m = _form_101_marts(spark, source_dir, "form-101-export", [report_date])
    path = m.export_form_101(m.wh.path("exports"))
    return exchange.read_csv(spark, path, F101)


def _import_once(m: jobs.Marts, path: str) -> bool:
    """Import a file into the keyed copy; False when the copy refused it."""
    try:
        m.import_form_101(path)
        return True
    except KeyViolation:
        return False


def form_101_import(spark: SparkSession, source_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """Import the exported Form 101 file into the keyed copy; the copy afterwards.

    The copy keeps the (from_date, ledger_account) key, so a file in which a
    ledger appears with two account types is refused and nothing is written.
    """
    m = _form_101_marts(spark, source_dir, "form-101-import", [report_date])
    path = m.export_form_101(m.wh.path("exports"))
    _import_once(m, path)
    return m.wh.read(jobs.F101_COPY)


def form_101_roundtrip(spark: SparkSession, source_dir: str,
                       report_date=REPORT_DATE) -> DataFrame:
    """Export, import into an empty copy and compare the two tables."""
    m = _form_101_marts(spark, source_dir, "form-101-roundtrip", [report_date])
    path = m.export_form_101(m.wh.path("exports"))
    imported = _import_once(m, path)
    exported = m.form_101()
    copy = m.wh.read(jobs.F101_COPY)
    a = exported.groupBy(*exported.columns).count()
    b = copy.groupBy(*copy.columns).count()
    j = a.join(b, [a[c].eqNullSafe(b[c]) for c in exported.columns], "full")
    mismatched = (j.select(F.coalesce(a["count"], F.lit(0)).alias("x"),
                           F.coalesce(b["count"], F.lit(0)).alias("y"))
                  .agg(F.coalesce(F.sum(F.abs(F.col("x") - F.col("y"))), F.lit(0)).alias("m")))
    from ..operators.reconcile import row_counts
    counts = row_counts(exported_rows=exported, imported_rows=copy)
    m = int(mismatched.first()["m"])
    return counts.select("exported_rows", "imported_rows",
                         F.lit(m).cast("long").alias("mismatched_rows"),
                         F.lit(not imported).alias("import_failed"))


def csv_export(spark: SparkSession, source_dir: str, start=dt.date(2018, 1, 1),
               end=dt.date(2018, 1, 31)) -> DataFrame:
    """Export the turnover mart of a period as stamped CSV and read it back."""
    m = _marts(spark, source_dir, "csv-export")
    m.build_turnover(start, end)
    path = exchange.export_csv(m.turnover(), m.wh.path("exports"), jobs.TURNOVER_TABLE)
    return exchange.read_csv(spark, path, TURNOVER)


def csv_import(spark: SparkSession, source_dir: str, start=dt.date(2018, 1, 1),
               end=dt.date(2018, 1, 31)) -> DataFrame:
    """Import an exported turnover file into a keyed copy of the mart."""
    m = _marts(spark, source_dir, "csv-import")
    m.build_turnover(start, end)
    path = exchange.export_csv(m.turnover(), m.wh.path("exports"), jobs.TURNOVER_TABLE)
    copy = f"{jobs.TURNOVER_TABLE}_copy"
    m.wh.create_like(copy, TURNOVER)
    m.wh.insert_unique(copy, exchange.read_csv(spark, path, TURNOVER), ["on_date", "account_rk"])
    return m.wh.read(copy)


def month_close(spark: SparkSession, source_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """The monthly close: load feeds, build the marts, produce Form 101 and export it."""
    return jobs.month_close(spark, source_dir, _warehouse(spark, "month-close"), report_date)


# loan-holiday mart ------------------------------------------------------------------------

def _loan_sources(spark: SparkSession, source_dir: str):
    lg = Ledger(spark, source_dir)
    return lg.deals, lg.holidays, lg.products


def loan_holiday_refresh(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Replace the loan-holiday mart with a fresh build and log the rows loaded."""
    wh = _warehouse(spark, "loan-refresh")
    return jobs.refresh_loan_holidays(wh, *_loan_sources(spark, source_dir), as_of)


def loan_holiday_rebuild(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Build the loan-holiday mart beside the live one, check it, then swap it in."""
    wh = _warehouse(spark, "loan-rebuild")
    return jobs.rebuild_loan_holidays(wh, *_loan_sources(spark, source_dir), as_of)


def loan_holiday_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan-holiday mart of every day, each row with the days on which it stands in it."""
    wh = _warehouse(spark, "loan-history")
    return jobs.build_loan_history(wh, *_loan_sources(spark, source_dir))


def load_log(spark: SparkSession, source_dir: str,
             as_of_dates=(dt.date(2019, 6, 30), dt.date(2019, 12, 31))) -> DataFrame:
    """Refresh the loan-holiday mart at each date in turn; the load_log rows."""
    wh = _warehouse(spark, "load-log")
    for as_of in as_of_dates:
        jobs.refresh_loan_holidays(wh, *_loan_sources(spark, source_dir), as_of)
    return audit_mod.LoadLog(wh).rows()
