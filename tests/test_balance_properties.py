"""The range backfill equals a plain day-by-day loop, on generated accounts.

Accounts, versions and turnover here are generated for the test.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.operators import balances as bal
from ledgerspark.schemas import BALANCE, TURNOVER

START = dt.date(2018, 1, 1)
DAYS = 12
TYPES = ["А", "П", "A", "X"]  # Cyrillic asset, Cyrillic liability, then two unknown types


@st.composite
def account_history(draw):
    """Disjoint versions (with gaps and type changes), an opening balance and turnover."""
    versions, day = [], draw(st.integers(0, 3))
    while day < DAYS and len(versions) < 4:
        length = draw(st.integers(1, 5))
        versions.append((day, min(day + length - 1, DAYS - 1), draw(st.sampled_from(TYPES))))
        day += length + draw(st.sampled_from([0, 0, 1, 2]))
    opening = draw(st.one_of(st.none(), st.integers(-50, 50)))
    moves = draw(st.dictionaries(st.integers(0, DAYS - 1),
                                 st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=6))
    return versions, opening, moves


def brute_force(versions, opening, moves):
    by_day = {d: t for lo, hi, t in versions for d in range(lo, hi + 1)}
    out, prev = {}, None
    for d in range(DAYS):
        if d not in by_day:
            prev = None
            continue
        if d == 0:
            p = opening or 0                      # the day after the opening snapshot
        else:
            p = prev if prev is not None else 0   # after a gap the balance restarts at 0
        deb, cre = moves.get(d, (0, 0))
        t = by_day[d]
        b = p + deb - cre if t == "А" else p - deb + cre if t == "П" else 0
        out[d] = b
        prev = b
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(account_history())
def test_range_backfill_matches_day_loop(spark, history):
    versions, opening, moves = history
    def day(i):
        return START + dt.timedelta(days=i)

    acc = spark.createDataFrame(
        [(day(lo), day(hi), 1, "30102810000000000001", t, 34, "810") for lo, hi, t in versions],
        "data_actual_date date, data_actual_end_date date, account_rk bigint, "
        "account_number string, char_type string, currency_rk bigint, currency_code string")
    op = spark.createDataFrame(
        [] if opening is None else
        [(START - dt.timedelta(days=1), 1, Decimal(opening), Decimal(opening))], BALANCE)
    t = spark.createDataFrame(
        [(day(d), 1, Decimal(c), Decimal(c), Decimal(b), Decimal(b)) for d, (b, c) in moves.items()],
        TURNOVER)
    got = {(r.on_date - START).days: int(r.balance_out) for r in
           bal.account_balances(op, t, acc, START, day(DAYS - 1)).collect()}
    assert got == brute_force(versions, opening, moves)
    rub = {r.balance_out == r.balance_out_rub for r in
           bal.account_balances(op, t, acc, START, day(DAYS - 1)).select(
               "balance_out", "balance_out_rub").collect()}
    assert rub <= {True}


def test_closing_follows_opening_for_accounts_valid_all_month(spark, sf_small):
    from ledgerspark.functions.money import ASSET, LIABILITY
    from ledgerspark.plans.ledger import Ledger
    lg = Ledger(spark, sf_small)
    f, t_end = dt.date(2018, 1, 1), dt.date(2018, 1, 31)
    whole = (lg.accounts.where((F.col("data_actual_date") <= f) & (F.col("data_actual_end_date") >= t_end)
                               & F.col("char_type").isin(ASSET, LIABILITY))
             .groupBy("account_rk").agg(F.count(F.lit(1)).alias("n"), F.first("char_type").alias("t"))
             .where("n = 1"))
    rows = lg.opening().unionByName(lg.balance_range(t_end, refuse_until=t_end))
    opening = rows.where(F.col("on_date") == dt.date(2017, 12, 31)).select(
        "account_rk", F.col("balance_out_rub").alias("o"))
    closing = rows.where(F.col("on_date") == t_end).select("account_rk", F.col("balance_out_rub").alias("c"))
    turn = (lg.turnover(f, t_end).groupBy("account_rk")
            .agg(F.sum("debet_amount_rub").alias("d"), F.sum("credit_amount_rub").alias("k")))
    j = (whole.join(closing, "account_rk").join(opening, "account_rk", "left")
         .join(turn, "account_rk", "left").na.fill(0, ["d", "k"]))
    checked = j.withColumn("o", F.coalesce("o", F.lit(0))).collect()
    assert checked
    for r in checked:
        signed = r.d - r.k if r.t == ASSET else r.k - r.d
        assert r.c == r.o + signed, r
