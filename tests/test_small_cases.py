"""Hand-built cases for the rules that are easy to get wrong.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_feed_date
from ledgerspark.functions.money import kopecks
from ledgerspark.operators import balances as bal
from ledgerspark.operators import feeds, form101, loans, reconcile, turnover
from ledgerspark.schemas import BALANCE, TURNOVER

D = dt.date
A, P = "А", "П"  # Cyrillic asset and liability types


def accounts(spark, rows):
    """rows: (account_rk, from, to, char_type, currency_rk, currency_code, number)"""
    return spark.createDataFrame(
        [(f, t, rk, num, ct, cur, code) for rk, f, t, ct, cur, code, num in rows],
        "data_actual_date date, data_actual_end_date date, account_rk bigint, "
        "account_number string, char_type string, currency_rk bigint, currency_code string")


def rates(spark, rows):
    return spark.createDataFrame(
        [(f, t, cur, Decimal(r) if r is not None else None, None) for f, t, cur, r in rows],
        "data_actual_date date, data_actual_end_date date, currency_rk bigint, "
        "reduced_cource decimal(18,8), code_iso_num string")


def postings(spark, rows):
    return spark.createDataFrame(
        [(d, c, db, None if ca is None else Decimal(ca), None if da is None else Decimal(da))
         for d, c, db, ca, da in rows],
        "oper_date date, credit_account_rk bigint, debit_account_rk bigint, "
        "credit_amount decimal(19,4), debit_amount decimal(19,4)")


def opening(spark, rows):
    return spark.createDataFrame(
        [(D(2017, 12, 31), rk, Decimal(b), Decimal(b)) for rk, b in rows], BALANCE)


def turnover_rows(spark, rows):
    return spark.createDataFrame(
        [(d, rk, Decimal(c), Decimal(c), Decimal(db), Decimal(db)) for d, rk, c, db in rows],
        TURNOVER)


def test_feed_dates(spark):
    df = spark.createDataFrame([("31.12.2017",), ("9-01-2018",), ("2018-01-09",),
                                ("31.02.2018",), (" 1.2.2018 ",), ("01.01.18",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_feed_date(F.col("t"))).collect()]
    assert got == [D(2017, 12, 31), D(2018, 1, 9), D(2018, 1, 9), None, D(2018, 2, 1), None, None]


def test_balances_counted_once_or_per_turnover_day(spark):
    """Opening 100 and debits of 10 on three days: 100/130, or 300/390 as the original does."""
    acc = accounts(spark, [(1, D(2017, 1, 1), D(2050, 12, 31), A, 34, "810", "30102810000000000001")])
    t = turnover_rows(spark, [(D(2018, 1, d), 1, "0", "10") for d in (3, 10, 20)])
    op = opening(spark, [(1, "100")])
    rng = bal.account_balances(op, t, acc, D(2018, 1, 1), D(2018, 1, 31))
    rows = op.unionByName(rng)
    chart = spark.createDataFrame([("А", 30102, D(2010, 1, 1))],
                                  "chapter string, ledger_account int, start_date date")
    default = form101.form_101(acc, chart, rows, t, D(2018, 2, 1)).first()
    compat = form101.form_101_compat(acc, chart, rows, t, D(2018, 2, 1)).first()
    assert (default.balance_in_total, default.balance_out_total) == (Decimal(100), Decimal(130))
    assert (compat.balance_in_total, compat.balance_out_total) == (Decimal(300), Decimal(390))
    assert default.turn_deb_total == compat.turn_deb_total == Decimal(30)


def test_unknown_type_closes_at_zero_and_gap_restarts(spark):
    acc = accounts(spark, [
        (1, D(2017, 1, 1), D(2050, 12, 31), "A", 34, "810", "30102810000000000001"),  # Latin A
        (2, D(2017, 1, 1), D(2018, 1, 2), A, 34, "810", "30102810000000000002"),
        (2, D(2018, 1, 4), D(2050, 12, 31), A, 34, "810", "30102810000000000002"),
    ])
    op = opening(spark, [(1, "50"), (2, "70")])
    t = turnover_rows(spark, [(D(2018, 1, 1), 1, "0", "5"), (D(2018, 1, 4), 2, "0", "3")])
    got = {(r.on_date.day, r.account_rk): r.balance_out
           for r in bal.account_balances(op, t, acc, D(2018, 1, 1), D(2018, 1, 5)).collect()}
    assert got[(1, 1)] == 0 and got[(5, 1)] == 0
    assert got[(1, 2)] == 70 and got[(2, 2)] == 70
    assert (3, 2) not in got                      # no valid version that day
    assert got[(4, 2)] == 3 and got[(5, 2)] == 3  # restarts from 0


def test_idle_ledgers_keep_null_totals(spark):
    acc = accounts(spark, [
        (1, D(2017, 1, 1), D(2050, 12, 31), P, 34, "810", "30126810000000000001"),
        (2, D(2017, 1, 1), D(2050, 12, 31), A, 34, "810", "30425810000000000002"),
        (3, D(2017, 1, 1), D(2050, 12, 31), A, 35, "840", "30425840000000000003"),
    ])
    chart = spark.createDataFrame([], "chapter string, ledger_account int, start_date date")
    op = opening(spark, [(1, "10"), (2, "20"), (3, "30")])
    empty_t = spark.createDataFrame([], TURNOVER)
    rng = bal.account_balances(op, empty_t, acc, D(2018, 1, 1), D(2018, 1, 31))
    rows = {r.ledger_account: r for r in
            form101.form_101(acc, chart, op.unionByName(rng), empty_t, D(2018, 2, 1)).collect()}
    rub_only, mixed = rows["30126"], rows["30425"]
    assert (rub_only.turn_deb_rub, rub_only.turn_deb_val, rub_only.turn_deb_total) == (None, 0, None)
    assert (mixed.turn_deb_rub, mixed.turn_deb_val, mixed.turn_deb_total) == (0, 0, None)
    assert mixed.balance_in_total == 50


def test_rates_on_both_validity_ends_and_overlaps(spark):
    acc = accounts(spark, [(1, D(2017, 1, 1), D(2050, 12, 31), A, 35, "840", "30102840000000000001")])
    r = rates(spark, [(D(2018, 1, 1), D(2018, 1, 5), 35, "2"),
                      (D(2018, 1, 5), D(2018, 1, 9), 35, "3"),     # overlaps on 01-05
                      (D(2018, 1, 10), None, 35, "100")])         # NULL end: never valid
    p = postings(spark, [(D(2018, 1, 1), 9, 1, "0", "1"), (D(2018, 1, 5), 9, 1, "0", "1"),
                         (D(2018, 1, 9), 9, 1, "0", "1"), (D(2018, 1, 10), 9, 1, "0", "1")])
    got = {row.on_date.day: (row.debet_amount, row.debet_amount_rub) for row in
           turnover.account_turnover(p, acc, r, D(2018, 1, 1), D(2018, 1, 31))
           .where("account_rk = 1").collect()}
    assert got[1] == (1, 2)
    assert got[5] == (2, 5)       # counted once per overlapping rate
    assert got[9] == (1, 3)
    assert got[10] == (1, 1)      # no valid rate: rate 1


def test_offsetting_legs_leave_no_row(spark):
    acc = accounts(spark, [(1, D(2017, 1, 1), D(2050, 12, 31), A, 34, "810", "30102810000000000001")])
    p = postings(spark, [(D(2018, 1, 2), 1, 2, "5", "5"), (D(2018, 1, 2), 1, 2, "-5", "-5")])
    t = turnover.account_turnover(p, acc, rates(spark, []), D(2018, 1, 1), D(2018, 1, 31))
    assert t.count() == 0


def test_ledger_with_both_types_gives_two_rows(spark):
    acc = accounts(spark, [
        (1, D(2017, 1, 1), D(2050, 12, 31), A, 34, "810", "30102810000000000001"),
        (2, D(2017, 1, 1), D(2050, 12, 31), P, 34, "810", "30102810000000000002"),
    ])
    chart = spark.createDataFrame([], "chapter string, ledger_account int, start_date date")
    op = opening(spark, [(1, "1"), (2, "2")])
    t = spark.createDataFrame([], TURNOVER)
    rep = form101.form_101(acc, chart, op, t, D(2018, 2, 1))
    assert sorted(r.characteristic for r in rep.collect()) == [A, P]


def test_deal_without_holiday_is_open_ended(spark):
    deals = spark.createDataFrame(
        [(7, D(2019, 1, 1), None, 1, 1, 1, 5, "x", D(2019, 1, 1), "n", "N-7", Decimal("1.5"))],
        "deal_rk bigint, effective_from_date date, effective_to_date date, agreement_rk bigint, "
        "client_rk bigint, department_rk bigint, product_rk bigint, deal_type_cd string, "
        "deal_start_date date, deal_name string, deal_num string, deal_sum decimal(19,4)")
    holidays = spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in [("deal_rk", "bigint"), ("effective_from_date", "date"),
                                ("effective_to_date", "date"), ("loan_holiday_type_cd", "string"),
                                ("loan_holiday_start_date", "date"),
                                ("loan_holiday_finish_date", "date"),
                                ("loan_holiday_fact_finish_date", "date"),
                                ("loan_holiday_finish_flg", "boolean"),
                                ("loan_holiday_last_possible_date", "date")]))
    products = spark.createDataFrame([], "product_rk bigint, product_name string, "
                                         "effective_from_date date, effective_to_date date")
    row = loans.loan_holiday_info(deals, holidays, products, D(2019, 6, 30)).first()
    assert row.effective_from_date == D(2019, 1, 1)
    assert row.effective_to_date == D(9999, 12, 31)
    assert row.deal_number == "N-7" and row.loan_holiday_type_cd is None


def test_rounding_goes_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.665"),), (Decimal("-2.665"),)], "x decimal(23,8)")
    assert [r[0] for r in df.select(kopecks("x")).collect()] == [Decimal("2.67"), Decimal("-2.67")]


def test_not_in_is_null_aware(spark):
    holidays = spark.createDataFrame([(1,), (None,)], "deal_rk bigint")
    with_null = spark.createDataFrame([(2,), (None,)], "deal_rk bigint")
    empty = spark.createDataFrame([], "deal_rk bigint")
    assert reconcile.missing_from_mart(holidays, with_null).count() == 0
    assert reconcile.missing_from_mart(holidays, empty).count() == 2


def test_later_feed_line_wins_with_its_nulls(spark):
    raw = spark.createDataFrame(
        [("31.12.2017", 5, 34, 10.0, 1), ("31.12.2017", 5, 35, None, 2), ("bad", 6, 34, 1.0, 3)],
        "on_date string, account_rk bigint, currency_rk bigint, balance_out double, line_no bigint")
    rows = feeds.balances(raw).collect()
    assert len(rows) == 1 and rows[0].currency_rk == 35 and rows[0].balance_out is None


def test_codes_and_numbers_stay_text(spark):
    raw = spark.createDataFrame(
        [("012", 1, D(2017, 1, 1), None, "DZD")],
        "currency_code string, currency_rk bigint, data_actual_date date, "
        "data_actual_end_date date, code_iso_char string")  # headers in another order
    row = feeds.currencies(raw).first()
    assert row.currency_code == "012" and row.currency_rk == 1


@pytest.mark.parametrize("text,ok", [("30102810000000000001", True), ("301028100000000000011", False)])
def test_account_number_length(spark, text, ok):
    raw = spark.createDataFrame([(D(2018, 1, 1), D(2050, 12, 31), 1, text, A, 34, "810", 1)],
                                "data_actual_date date, data_actual_end_date date, account_rk bigint, "
                                "account_number string, char_type string, currency_rk bigint, "
                                "currency_code string, line_no bigint")
    assert feeds.accounts(raw).count() == (1 if ok else 0)


def test_calendar_includes_both_ends_and_refuses_reversed_ranges(spark):
    from ledgerspark.functions.dates import calendar
    days = [r.on_date for r in calendar(spark, D(2018, 1, 30), D(2018, 2, 2)).collect()]
    assert days == [D(2018, 1, 30), D(2018, 1, 31), D(2018, 2, 1), D(2018, 2, 2)]
    with pytest.raises(ValueError):
        calendar(spark, D(2018, 2, 2), D(2018, 1, 30))


def test_report_period_selects_the_previous_month():
    from ledgerspark.functions.dates import month_ends, report_period
    assert report_period(D(2018, 2, 1)) == (D(2018, 1, 1), D(2018, 1, 31))
    assert report_period(D(2018, 3, 17)) == (D(2018, 2, 1), D(2018, 2, 28))
    assert report_period(D(2020, 1, 1)) == (D(2019, 12, 1), D(2019, 12, 31))
    assert month_ends(D(2019, 1, 15), D(2019, 3, 1)) == [D(2019, 1, 31), D(2019, 2, 28), D(2019, 3, 31)]


def test_duplicate_keys_and_repeated_rows(spark):
    from ledgerspark.operators.validate import duplicate_keys, repeated_rows
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c")],
                               "k bigint, v string")
    assert sorted((r.k, r.rows) for r in duplicate_keys(df, ["k"]).collect()) == [(1, 3), (2, 2)]
    assert sorted((r.k, r.v, r.copies) for r in repeated_rows(df).collect()) == \
        [(1, "a", 2), (2, None, 2)]


def test_missing_rate_days_count_each_account_once(spark):
    """Two overlapping versions of account 1, one of account 2; a rate on the third only."""
    from ledgerspark.operators import quality
    a = accounts(spark, [(1, D(2018, 1, 1), D(2018, 1, 3), A, 7, "840", "1"),
                         (1, D(2018, 1, 2), D(2018, 1, 4), A, 7, "840", "1"),
                         (2, D(2018, 1, 4), D(2050, 1, 1), A, 7, "840", "2"),
                         (3, D(2018, 1, 1), D(2050, 1, 1), A, 8, "643", "3")])
    r = spark.createDataFrame([(D(2018, 1, 3), 7, Decimal(60)), (D(2018, 1, 4), 7, None)],
                              "on_date date, currency_rk bigint, reduced_cource decimal(18,8)")
    got = sorted(tuple(x) for x in quality.missing_rate_days(a, r, D(2018, 1, 1), D(2018, 1, 5))
                 .select("on_date", "currency_rk", "accounts").collect())
    assert got == [(D(2018, 1, 1), 7, 1), (D(2018, 1, 2), 7, 1), (D(2018, 1, 4), 7, 2), (D(2018, 1, 5), 7, 1)]
