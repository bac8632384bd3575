"""Turnover between ledger accounts, and the worth of foreign balances at a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.money import AMOUNT, MEASURE, RATE, is_rouble
from .history import in_force
from .joins import join_valid_at, ledger_code, rates_by_month, to_roubles, with_valid_rates


def _with_rate(rows: DataFrame, rates: DataFrame, currency: str, on: str) -> DataFrame:
    """``rows`` with the one ``rate`` in force of their currency on their date, NULL if there is none."""
    r = rates_by_month(in_force(rates, "currency_rk", ["reduced_cource"]), "span_lo", "span_hi")
    return with_valid_rates(rows, r, currency, on)


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly turnover between every debited and every credited ledger, in roubles.

    Both sides of a posting take the version of their account in force on the day and
    its currency's rate then, so each posting counts once. Without a version the ledger
    is NULL, without a rate the amount counts at 1.

    Postings are summed per day and pair of accounts before the lookups, in one scan. An
    account that takes part in a large share of them makes a skewed join, whose rows
    adaptive execution may split freely, as the sums that follow go by ledger.
    """
    out = postings.groupBy("oper_date", "debit_account_rk", "credit_account_rk").agg(
        F.count("*").alias("postings"), F.sum("debit_amount").cast(AMOUNT).alias("debit"),
        F.sum("credit_amount").cast(AMOUNT).alias("credit"))
    versions = in_force(accounts, "account_rk", ["account_number", "currency_rk"])
    for side in ("debit", "credit"):
        v = versions.select(F.col("account_rk").alias("_a_rk"), F.col("span_lo").alias("_a_lo"),
                            F.col("span_hi").alias("_a_hi"), F.col("currency_rk").alias("_a_cur"),
                            ledger_code().alias(f"{side}_ledger"))
        out = join_valid_at(out, v, f"{side}_account_rk", "_a_rk", "oper_date", "_a_lo", "_a_hi")
        out = _with_rate(out, rates, "_a_cur", "oper_date")
        out = (out.withColumn(f"{side}_rub", F.col(side) * F.coalesce("rate", F.lit(1).cast(RATE)))
               .drop("_a_rk", "_a_lo", "_a_hi", "_a_cur", "rate"))
    zero = F.lit(0).cast(MEASURE)
    return (out.groupBy(F.trunc("oper_date", "month").alias("month_start"), "debit_ledger", "credit_ledger")
            .agg(F.sum("postings").alias("postings"),
                 *[F.coalesce(F.sum(f"{side}_rub").cast(MEASURE), zero)
                   .alias(f"{side}_amount_rub") for side in ("debit", "credit")]))


def fx_revaluation(balances: DataFrame, accounts: DataFrame, rates: DataFrame, days: list) -> DataFrame:
    """Foreign-currency balances at each of ``days``, converted anew at the day's rate.

    ``balances`` holds the balance rows of these days. The mart carries rouble balances
    forward, so ``difference`` is what the currency has gained or lost since.
    """
    versions = accounts.where(~is_rouble("currency_code")).select(
        F.col("account_rk").alias("_a_rk"), "currency_rk", "data_actual_date", "data_actual_end_date")
    at = balances.where(F.col("on_date").isin([as_date(d) for d in days]))
    held = join_valid_at(at, versions, "account_rk", "_a_rk", "on_date", how="inner")
    rated = _with_rate(held, rates, "currency_rk", "on_date")
    return rated.select("on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub", "rate",
                        to_roubles("balance_out").alias("revalued_rub")).withColumn(
        "difference", (F.col("revalued_rub") - F.col("balance_out_rub")).cast(MEASURE))
