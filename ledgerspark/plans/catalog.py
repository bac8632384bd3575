"""Named read-only queries of the warehouse, each a function of
``(spark, source_dir)`` that reads the raw sources in ``source_dir`` and
returns a DataFrame with the warehouse's default parameters.

The jobs that write (loads, marts, exchange, streams) live in
:mod:`ledgerspark.plans.jobs` and :mod:`ledgerspark.streaming`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_ends
from ..functions.temporal import valid_at as _valid_at
from ..functions.temporal import valid_at_open_ended as _valid_at_open_ended
from ..functions.temporal import valid_during as _valid_during
from ..operators import (changes, correspondence, form101, history, joins, loans, quality, reconcile, stats,
                         turnover, validate)
from ..operators.feeds import typed_rows
from ..schemas import FEEDS, POSTINGS
from ..sources.deliveries import delivered_rows
from .ledger import AS_OF, SPAN_END, SPAN_START, Ledger

ACCOUNT_COLUMNS = ["data_actual_date", "data_actual_end_date", "account_rk", "account_number",
                   "char_type", "currency_rk", "currency_code"]


# feed checks -----------------------------------------------------------------

def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct operation-date text of the posting feed and how it parses."""
    return quality.date_text_formats(Ledger(spark, source_dir).raw("posting_feed"), "oper_date")


def validate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting feed rows the load quarantines, unchanged, with all their reasons."""
    return validate.rejected_rows(Ledger(spark, source_dir).raw("posting_feed"), POSTINGS)


def rejected_rows_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows of every feed per reason."""
    lg = Ledger(spark, source_dir)
    parts = [validate.reason_counts(lg.raw(spec.feed), spec) for spec in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per feed, delivered file and reason, to spot a feed that starts breaking a rule."""
    lines = Ledger(spark, source_dir).raw("feed_lines")
    loads = lines.groupBy("feed", "delivered_on").agg(F.count(F.lit(1)).alias("load_rows"))
    rejected = [validate.rejected_rows(delivered_rows(lines.where(F.col("feed") == spec.feed), spec), spec)
                .select(F.lit(spec.feed).alias("feed"), "delivered_on", "reasons") for spec in FEEDS]
    return validate.reason_trend(loads, reduce(DataFrame.unionByName, rejected))


def delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored values that each delivered file overwrote or removed."""
    lg = Ledger(spark, source_dir)
    lines = lg.raw("feed_lines")
    parts = [changes.delivery_changes(changes.row_versions(lg.raw(spec.feed), lines, spec), lines, spec)
             for spec in FEEDS if spec.key]
    return reduce(DataFrame.unionByName, parts)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys sent more than once in the balance and account feeds."""
    from ..functions.dates import parse_feed_date
    lg = Ledger(spark, source_dir)
    b = (lg.raw("balance_feed").withColumn("_key_date", parse_feed_date(F.col("on_date")))
         .where(F.col("_key_date").isNotNull()))
    return (quality.key_violations("balance_feed", b, "_key_date", "account_rk",
                                   ignore=("line_no", "_key_date"))
            .unionByName(quality.key_violations("account_versions", lg.raw("account_versions"),
                                                "data_actual_date", "account_rk")))


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting feed rows sent more than once, with the number of copies."""
    return validate.repeated_rows(Ledger(spark, source_dir).raw("posting_feed"), "copies")


def late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per operation day, postings that arrived after the next day's feed."""
    rows = typed_rows(Ledger(spark, source_dir).raw("posting_feed"), POSTINGS, keep=("feed_date",))
    return quality.late_postings(rows)


def unknown_account_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting legs whose account has no version valid on the operation day."""
    lg = Ledger(spark, source_dir)
    return quality.unknown_account_postings(lg.postings, lg.accounts)


def account_currency_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance snapshots whose currency differs from that of the account version valid that day."""
    lg = Ledger(spark, source_dir)
    return quality.account_currency_mismatch(lg.balances, lg.accounts)


def currency_code_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dictionary rows whose numeric or letter code is malformed."""
    return quality.currency_code_anomalies(Ledger(spark, source_dir).raw("currency_ref"))


def overlapping_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of overlapping versions of one account or one currency's rate."""
    lg = Ledger(spark, source_dir)
    return quality.overlapping_versions(lg.accounts, lg.rates)


def ledger_type_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, ledger codes whose accounts carry more than one account type."""
    return quality.ledger_type_conflicts(Ledger(spark, source_dir).accounts, SPAN_START, SPAN_END)


def unmapped_ledger_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger codes used by accounts that have no row in the ledger chart."""
    lg = Ledger(spark, source_dir)
    return quality.unmapped_ledger_accounts(lg.accounts, lg.chart)


def missing_rate_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a foreign-currency account is valid but its currency has no usable rate."""
    lg = Ledger(spark, source_dir)
    return quality.missing_rate_days(lg.accounts, joins.daily_rates(lg.rates, SPAN_START, SPAN_END),
                                     SPAN_START, SPAN_END)


def posting_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and tail percentiles of credit amounts per month."""
    return stats.amount_quantiles(Ledger(spark, source_dir).postings)


def approx_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct accounts with postings per day."""
    return stats.active_accounts(Ledger(spark, source_dir).postings)


# versioned dimensions ----------------------------------------------------------

def valid_at(spark: SparkSession, source_dir: str, on=dt.date(2018, 6, 30)) -> DataFrame:
    """Account versions valid on a date, both ends inclusive."""
    return _valid_at(Ledger(spark, source_dir).accounts, as_date(on)).select(*ACCOUNT_COLUMNS)


def valid_at_open_ended(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Deal versions valid on a date, a NULL end meaning still valid."""
    return _valid_at_open_ended(Ledger(spark, source_dir).deals, as_date(as_of)).select(
        *loans.DEAL_COLUMNS)


def valid_during(spark: SparkSession, source_dir: str, lo=dt.date(2018, 3, 1),
                 hi=dt.date(2018, 3, 31)) -> DataFrame:
    """Account versions whose validity overlaps a period."""
    return _valid_during(Ledger(spark, source_dir).accounts, as_date(lo), as_date(hi)).select(
        *ACCOUNT_COLUMNS)


def account_history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions rebuilt so that every account has one version a day."""
    values = [c for c in ACCOUNT_COLUMNS[2:] if c != "account_rk"]
    return history.repaired(Ledger(spark, source_dir).accounts, "account_rk", values)


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each posting's credit leg with every account version valid on its date."""
    lg = Ledger(spark, source_dir)
    p = lg.postings.select("oper_date", "credit_account_rk", "credit_amount")
    v = lg.accounts.select(F.col("account_rk").alias("_a_rk"), "data_actual_date",
                           "data_actual_end_date", "char_type", "currency_rk")
    j = joins.join_valid_at(p, v, "credit_account_rk", "_a_rk", "oper_date")
    return j.select("oper_date", "credit_account_rk", "credit_amount", "data_actual_date",
                    "char_type", "currency_rk")


def fx_convert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each posting's debit leg in roubles at its account's rate on the day (missing rate: 1)."""
    lg = Ledger(spark, source_dir)
    return joins.fx_convert(lg.postings, lg.accounts, lg.rates, side="debit")


def ledger_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with every chart row of their ledger code, regardless of dates."""
    lg = Ledger(spark, source_dir)
    return joins.with_ledger(lg.accounts, lg.chart).select(
        "account_rk", "data_actual_date", "ledger_account", "chapter", "ledger_account_name",
        "start_date")


def daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate versions expanded to one row per currency, day and valid version."""
    return joins.daily_rates(Ledger(spark, source_dir).rates, SPAN_START, SPAN_END)


# loan-holiday mart ---------------------------------------------------------------

def loan_holiday_info(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """The loan-holiday mart: current deals with their current holidays and product."""
    lg = Ledger(spark, source_dir)
    return loans.loan_holiday_info(lg.deals, lg.holidays, lg.products, as_of)


def loan_holiday_monthly_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan-holiday mart as it stood at every month end of the span."""
    lg = Ledger(spark, source_dir)
    return loans.loan_holiday_snapshots(lg.deals, lg.holidays, lg.products,
                                        month_ends(SPAN_START, SPAN_END))


def validity_intersection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Common validity of each deal version and each holiday version of the deal."""
    lg = Ledger(spark, source_dir)
    return loans.holiday_validity_pairs(lg.deals, lg.holidays)


def active_holidays_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals on a current payment holiday per product and holiday type."""
    return loans.active_holidays_by_product(loan_holiday_info(spark, source_dir))


def deal_version_conflicts(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Deals with more than one version current at a date."""
    return loans.deal_version_conflicts(Ledger(spark, source_dir).deals, as_of)


def source_row_counts(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Row counts of the three loan sources and of the mart, in one row."""
    lg = Ledger(spark, source_dir)
    return reconcile.row_counts(deal_count=lg.deals, holiday_count=lg.holidays,
                                product_count=lg.products,
                                dm_count=loan_holiday_info(spark, source_dir, as_of))


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal rows without holidays and holiday rows without deals, over all versions."""
    lg = Ledger(spark, source_dir)
    return reconcile.orphan_counts(lg.deals, lg.holidays)


def rebuild_count_check(spark: SparkSession, source_dir: str,
                        live_as_of=dt.date(2019, 3, 31), candidate_as_of=AS_OF) -> DataFrame:
    """Row counts of a live and a candidate loan-holiday mart, compared before a swap."""
    return reconcile.row_counts(old_count=loan_holiday_info(spark, source_dir, live_as_of),
                                new_count=loan_holiday_info(spark, source_dir, candidate_as_of))


def missing_from_mart(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """A page of holiday rows whose deal is NOT IN the mart (null-aware)."""
    lg = Ledger(spark, source_dir)
    return reconcile.missing_from_mart(lg.holidays.select(*loans.HOLIDAY_COLUMNS),
                                       loan_holiday_info(spark, source_dir, as_of))


# ledger marts and reports -----------------------------------------------------------


def ledger_balances_at(spark: SparkSession, source_dir: str,
                       on=dt.date(2018, 12, 31)) -> DataFrame:
    """Closing rouble balances at a date per ledger code, type and currency class."""
    lg = Ledger(spark, source_dir)
    on = as_date(on)
    return form101.ledger_balances_at(lg.balance_range(on, at_dates=[on]), lg.accounts, on)


def ledger_correspondence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover between every debited and every credited ledger account, in roubles."""
    lg = Ledger(spark, source_dir)
    return correspondence.ledger_correspondence(lg.postings, lg.accounts, lg.rates)


def currency_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rouble turnover per ledger code and type, split by currency class."""
    lg = Ledger(spark, source_dir)
    return form101.currency_split(lg.turnover(), lg.accounts)


def turnover_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, posted native totals against the turnover mart's totals."""
    lg = Ledger(spark, source_dir)
    totals = turnover.day_totals(lg.postings, SPAN_START, SPAN_END)
    mart = turnover.convert_totals(totals, lg.accounts, lg.rates, SPAN_START, SPAN_END)
    return quality.turnover_reconciliation(totals, mart, SPAN_START, SPAN_END)


def backfill_refused_accounts(spark: SparkSession, source_dir: str, end=SPAN_END) -> DataFrame:
    """Accounts the standard balance backfill leaves out, with the reason:
    two versions valid on one day of the span, or several opening rows."""
    return Ledger(spark, source_dir).rejected(as_date(end))


def month_end_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balances of every account at each month end of the span,
    without materialising the other days."""
    lg = Ledger(spark, source_dir)
    return lg.balance_range(SPAN_END, at_dates=month_ends(SPAN_START, SPAN_END))
