"""The typed tables and marts derived from one folder of raw sources."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import balances as bal
from ..operators import feeds
from ..operators.turnover import account_turnover
from ..sources.raw import read_source

# Business calendar of the warehouse: the opening snapshot, the posting span,
# the default report date and the default as-of date of the loan mart.
OPENING_DATE = dt.date(2017, 12, 31)
SPAN_START = dt.date(2018, 1, 1)
SPAN_END = dt.date(2019, 12, 31)
REPORT_DATE = dt.date(2018, 2, 1)
AS_OF = dt.date(2019, 6, 30)


class Ledger:
    """Lazily built typed tables of one source folder.

    Every property is a DataFrame plan; nothing runs until an action. Each
    typed table is exactly what its load writes into an empty table.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def postings(self) -> DataFrame:
        return feeds.postings(self.raw("posting_feed"))

    @cached_property
    def balances(self) -> DataFrame:
        return feeds.balances(self.raw("balance_feed"))

    @cached_property
    def accounts(self) -> DataFrame:
        return feeds.accounts(self.raw("account_versions"))

    @cached_property
    def currencies(self) -> DataFrame:
        return feeds.currencies(self.raw("currency_ref"))

    @cached_property
    def rates(self) -> DataFrame:
        return feeds.rates(self.raw("fx_rates"))

    @cached_property
    def chart(self) -> DataFrame:
        return feeds.ledger_chart(self.raw("ledger_chart"))

    @property
    def deals(self) -> DataFrame:
        return self.raw("deal_info")

    @property
    def holidays(self) -> DataFrame:
        return self.raw("loan_holiday")

    @property
    def products(self) -> DataFrame:
        return self.raw("product")

    # marts -----------------------------------------------------------------

    def turnover(self, start=SPAN_START, end=SPAN_END) -> DataFrame:
        return account_turnover(self.postings, self.accounts, self.rates, start, end)

    def opening(self, on=OPENING_DATE) -> DataFrame:
        return bal.opening_balances(self.balances, self.accounts, self.rates, on)

    def balance_range(self, end=SPAN_END, opening_date=OPENING_DATE,
                      turnover: DataFrame | None = None, refuse_until=SPAN_END,
                      at_dates=None) -> DataFrame:
        """Backfilled balances from the day after ``opening_date`` to ``end``.

        Accounts are refused as the backfill up to ``refuse_until`` (by
        default the whole span) refuses them, so a shorter range yields the
        same rows as the standard mart. ``at_dates`` keeps only those days.
        """
        start = opening_date + dt.timedelta(days=1)
        t = turnover if turnover is not None else self.turnover(start, end)
        return bal.account_balances(self.opening(opening_date), t, self.accounts, start, end,
                                    opening_date=opening_date, refuse_until=refuse_until,
                                    at_dates=at_dates)

    def rejected(self, end=SPAN_END, opening_date=OPENING_DATE) -> DataFrame:
        return bal.rejected_accounts(self.opening(opening_date), self.accounts,
                                     opening_date + dt.timedelta(days=1), end)

    def balance_rows(self, end=SPAN_END, opening_date=OPENING_DATE) -> DataFrame:
        """Opening rows plus the range backfill: every row of the balance mart."""
        return self.opening(opening_date).unionByName(self.balance_range(end, opening_date))
