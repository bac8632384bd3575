"""Daily credit and debit turnover per account (the turnover mart)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import AMOUNT, MEASURE, RATE
from .joins import broadcast_if_small, daily_rates, join_valid_at, with_rates
from .tasks import dealt


def posting_legs(postings: DataFrame, start=None, end=None, keep=()) -> DataFrame:
    """Both legs of every posting from one scan: credit to the credit account,
    debit to the debit account. Output: on_date, the ``keep`` columns, account_rk,
    credit, debit."""
    p = postings
    if start is not None:
        p = p.where(F.col("oper_date") >= F.lit(start).cast("date"))
    if end is not None:
        p = p.where(F.col("oper_date") <= F.lit(end).cast("date"))
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").cast(AMOUNT).alias("credit"),
                 F.lit(None).cast(AMOUNT).alias("debit")),
        F.struct(F.col("debit_account_rk").alias("account_rk"),
                 F.lit(None).cast(AMOUNT).alias("credit"),
                 F.col("debit_amount").cast(AMOUNT).alias("debit")))
    return p.select(F.col("oper_date").alias("on_date"), *keep, F.inline(legs))


def day_totals(postings: DataFrame, start=None, end=None, keep=()) -> DataFrame:
    """Native leg totals per (on_date, account_rk) and ``keep``, before any dimension join.

    Summing first makes partial aggregation absorb busy accounts on the map
    side, so a correspondent account that takes a tenth of all legs costs one
    row per day after the shuffle. The sums keep the amount type: a total
    that does not fit it would not fit the mart either, and ANSI mode fails
    the job instead of wrapping.

    A large table's legs are dealt by day and account first: a task that summed
    what it scanned would hold nearly all of it. A busy account is spread by day.
    """
    return (dealt(posting_legs(postings, start, end, keep), "on_date", "account_rk")
            .groupBy("on_date", "account_rk", *keep)
            .agg(F.sum("credit").cast(AMOUNT).alias("credit"),
                 F.sum("debit").cast(AMOUNT).alias("debit")))


def convert_totals(totals: DataFrame, accounts: DataFrame, rates: DataFrame,
                   start, end) -> DataFrame:
    """Turnover rows from native day totals (see :func:`day_totals`).

    Each total counts once per pair of an account version valid on its day
    and a rate of that version's currency valid then; with no version, no
    rate or a NULL rate it counts once at rate 1. Rows whose native credit
    and debit totals are both 0 are dropped.
    """
    versions = accounts.select(F.col("account_rk").alias("_a_rk"),
                               F.col("data_actual_date").alias("_a_from"),
                               F.col("data_actual_end_date").alias("_a_to"),
                               F.col("currency_rk").alias("_a_cur"))
    small = broadcast_if_small(versions)
    # Large accounts join by a shuffle, which should have enough tasks too.
    facts = dealt(totals, "account_rk") if small is versions else totals
    joined = join_valid_at(facts, small, "account_rk", "_a_rk", "on_date", "_a_from", "_a_to")
    joined = with_rates(joined, daily_rates(rates, start, end), "_a_cur", "on_date")
    rate = F.coalesce(F.col("rate"), F.lit(1).cast(RATE))
    out = (joined.groupBy("on_date", "account_rk")
           .agg(F.sum("credit").alias("c"), F.sum(F.col("credit") * rate).alias("c_rub"),
                F.sum("debit").alias("d"), F.sum(F.col("debit") * rate).alias("d_rub")))
    zero = F.lit(0).cast(MEASURE)
    return (out.select(
        "on_date", "account_rk",
        F.coalesce(F.col("c").cast(MEASURE), zero).alias("credit_amount"),
        F.coalesce(F.col("c_rub").cast(MEASURE), zero).alias("credit_amount_rub"),
        F.coalesce(F.col("d").cast(MEASURE), zero).alias("debet_amount"),
        F.coalesce(F.col("d_rub").cast(MEASURE), zero).alias("debet_amount_rub"))
        .where((F.col("credit_amount") != 0) | (F.col("debet_amount") != 0)))


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     start, end) -> DataFrame:
    """Turnover per day and account between ``start`` and ``end`` (inclusive).

    Legs are summed per day and account first, then converted: a leg counts
    once per valid account version and valid rate pair, at rate 1 without
    one, and rows whose native totals are both 0 are dropped.
    """
    return convert_totals(day_totals(postings, start, end), accounts, rates, start, end)
