"""Joins against date-versioned dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import AMOUNT, MEASURE, RATE

# Largest dimension, in bytes by the optimizer's estimate, that is ever broadcast.
# Beyond it the join shuffles, and adaptive execution may still broadcast it after
# measuring its actual size.
BROADCAST_MAX_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast if the statistics of the tables behind ``df`` say it is small.

    No job runs for it; an unknown size counts as large.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if size <= max_bytes else df


def daily_rates(rates: DataFrame, start, end) -> DataFrame:
    """One row per currency, day and valid rate version within ``start..end``.

    A NULL end is valid on no day; overlapping versions give several rows
    for a day. Output: on_date, currency_rk, version_from, reduced_cource.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    v = rates.where(F.col("data_actual_end_date").isNotNull()
                    & (F.col("data_actual_date") <= hi)
                    & (F.col("data_actual_end_date") >= lo)
                    & (F.col("data_actual_date") <= F.col("data_actual_end_date")))
    return v.select(
        F.explode(F.sequence(F.greatest(F.col("data_actual_date"), lo),
                             F.least(F.col("data_actual_end_date"), hi))).alias("on_date"),
        "currency_rk",
        F.col("data_actual_date").alias("version_from"),
        F.col("reduced_cource").cast(RATE).alias("reduced_cource"))


def join_valid_at(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                  on: str, start: str = "data_actual_date",
                  end: str = "data_actual_end_date", how: str = "left") -> DataFrame:
    """Attach every dimension version valid on the fact's date (containment).

    Equality on the key plus ``start <= on <= end``; a NULL end never matches.
    A fact row with no valid version keeps NULL dimension columns (left join).
    """
    cond = ((fact[fact_key] == dim[dim_key])
            & (dim[start] <= fact[on]) & (fact[on] <= dim[end]))
    return fact.join(dim, cond, how)


def with_rates(df: DataFrame, rates_daily: DataFrame, currency: str = "currency_rk",
               on: str = "on_date") -> DataFrame:
    """Left join each row to every rate of its currency valid on its date."""
    r = broadcast_if_small(rates_daily.select(
        F.col("currency_rk").alias("_r_cur"), F.col("on_date").alias("_r_day"),
        F.col("reduced_cource").alias("rate")))
    return (df.join(r, (F.col(currency) == F.col("_r_cur")) & (F.col(on) == F.col("_r_day")),
                    "left")
            .drop("_r_cur", "_r_day"))


def rates_by_month(rates: DataFrame, start: str = "data_actual_date", end: str = "data_actual_end_date") -> DataFrame:
    """Rate versions repeated for every month that they are valid in.

    Rates change daily; matched by currency and month, a row meets a month's versions only
    and no range of dates needs to be known. Output: _r_cur, _r_month, _r_lo, _r_hi, rate.
    """
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    return broadcast_if_small(rates.where(F.col(start) <= F.col(end)).select(
        F.col("currency_rk").alias("_r_cur"), F.col(start).alias("_r_lo"), F.col(end).alias("_r_hi"),
        F.explode(months).alias("_r_month"), F.col("reduced_cource").cast(RATE).alias("rate")))


def with_valid_rates(rows: DataFrame, by_month: DataFrame, currency: str, on: str) -> DataFrame:
    """Left join each row to every rate of :func:`rates_by_month` valid on its date."""
    same = (F.col(currency) == F.col("_r_cur")) & (F.trunc(on, "month") == F.col("_r_month"))
    return (rows.join(by_month, same & F.col(on).between(F.col("_r_lo"), F.col("_r_hi")), "left")
            .drop("_r_cur", "_r_month", "_r_lo", "_r_hi"))


def to_roubles(amount_col: str, rate_col: str = "rate"):
    """amount * coalesce(rate, 1), exact at scale 12, as a mart measure."""
    return (F.col(amount_col).cast(AMOUNT)
            * F.coalesce(F.col(rate_col), F.lit(1).cast(RATE))).cast(MEASURE)


def fx_convert(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
               side: str = "debit") -> DataFrame:
    """Convert one leg of every posting to roubles at its account's rate.

    One row per posting, valid account version and valid rate of that
    version's currency; no version or no rate still gives one row, at rate 1.
    """
    acct = F.col(f"{side}_account_rk")
    legs = postings.select("oper_date", acct.alias(f"{side}_account_rk"),
                           F.col(f"{side}_amount").cast(AMOUNT).alias(f"{side}_amount"))
    versions = accounts.select(F.col("account_rk").alias("_a_rk"),
                               F.col("data_actual_date").alias("_a_from"),
                               F.col("data_actual_end_date").alias("_a_to"),
                               F.col("currency_rk").alias("_a_cur"))
    joined = join_valid_at(legs, versions, f"{side}_account_rk", "_a_rk", "oper_date",
                           "_a_from", "_a_to")
    joined = with_valid_rates(joined, rates_by_month(rates), "_a_cur", "oper_date")
    return joined.select(
        "oper_date", f"{side}_account_rk", f"{side}_amount",
        F.col("rate").cast(RATE).alias("rate"),
        F.col("rate").isNull().alias("rate_missing"),
        (F.col(f"{side}_amount") * F.coalesce(F.col("rate"), F.lit(1).cast(RATE)))
        .cast(MEASURE).alias(f"{side}_amount_rub"))


def ledger_code(account_number: str = "account_number"):
    """Ledger code of an account: the first five characters of its number."""
    return F.substring(F.col(account_number), 1, 5)


def with_ledger(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Attach every chart row whose code equals the account's ledger code.

    No validity test; an account without a chart row keeps NULL chart columns.
    """
    c = broadcast_if_small(chart.select(
        F.col("ledger_account").cast("string").alias("_code"), "chapter",
        "ledger_account_name", "start_date"))
    a = accounts.withColumn("ledger_account", ledger_code())
    return a.join(c, a["ledger_account"] == c["_code"], "left").drop("_code")
