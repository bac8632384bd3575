"""Histories with overlapping versions, and the reports that rest on one version a day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from ledgerspark.operators import balances, correspondence, history, oracle
from ledgerspark.plans import jobs, runs
from ledgerspark.plans.ledger import OPENING_DATE, SPAN_END, SPAN_START, Ledger
from ledgerspark.schemas import F101_MEASURES

D = dt.date
VERSIONS = "data_actual_date date, data_actual_end_date date, account_rk long, char_type string"


def versions(spark, rows):
    return spark.createDataFrame([(D(2018, 1, a), None if b is None else D(2018, 1, b), k, v) for k, a, b, v in rows], VERSIONS)


def days(rows):
    return sorted((r.account_rk, r.data_actual_date.day, r.data_actual_end_date.day, r.char_type) for r in rows)


def test_older_version_resumes_and_equal_neighbours_merge(spark):
    v = versions(spark, [
        (1, 1, 20, "a"), (1, 5, 8, "b"), (1, 7, 7, "c"),      # nested twice
        (2, 1, 4, "a"), (2, 5, 9, "a"), (2, 11, 12, "a"),      # neighbours, then a gap
        (3, 9, 5, "x"), (3, 6, None, "y"),                     # valid on no day
        (4, 1, 10, "a"), (4, 3, 5, "a")])                      # an equal value inside
    fixed = history.repaired(v, "account_rk", ["char_type"])
    assert fixed.columns == v.columns
    assert days(fixed.collect()) == [
        (1, 1, 4, "a"), (1, 5, 6, "b"), (1, 7, 7, "c"), (1, 8, 8, "b"), (1, 9, 20, "a"),
        (2, 1, 9, "a"), (2, 11, 12, "a"), (4, 1, 10, "a")]
    assert days(history.repaired(fixed, "account_rk", ["char_type"]).collect()) == days(fixed.collect())


def test_version_in_force_equals_day_loop(spark):
    rng, rows = random.Random(7), {}
    for _ in range(300):
        a = rng.randint(1, 28)
        rows[rng.randrange(25), a] = (min(28, a + rng.choice([0, 1, 3, 20])), rng.choice("ab"))
    v = versions(spark, [(k, a, b, t) for (k, a), (b, t) in rows.items()])
    want = {}
    for (k, a), (b, t) in sorted(rows.items()):
        want |= {(k, d): t for d in range(a, b + 1)}
    got = [(r.account_rk, d, r.char_type) for r in history.in_force(v, "account_rk", ["char_type"]).collect()
           for d in range(r.span_lo.day, r.span_hi.day + 1)]
    assert sorted(got) == sorted((k, d, t) for (k, d), t in want.items())


def test_repaired_accounts_are_no_longer_refused(spark, sf_small):
    lg = Ledger(spark, sf_small)
    refused = balances.rejected_accounts(lg.opening(), lg.accounts, SPAN_START, SPAN_END)
    overlapping = refused.where("reason = 'overlapping_versions'")
    assert overlapping.count() > 0
    fixed = history.repaired(lg.accounts, "account_rk", [c for c in lg.accounts.columns[3:]])
    assert balances.rejected_accounts(lg.opening(), fixed, SPAN_START, SPAN_END).where(
        "reason = 'overlapping_versions'").count() == 0


def test_each_posting_counts_once_in_the_correspondence(spark, sf_small):
    lg = Ledger(spark, sf_small)
    sheet = correspondence.ledger_correspondence(lg.postings, lg.accounts, lg.rates)
    assert sheet.agg(F.sum("postings")).first()[0] == lg.postings.count()


def test_red_periods_end_at_zero_and_at_gaps(spark):
    rows = [(1, 1, 3, -5), (1, 4, 6, -7), (1, 7, 7, 0), (1, 8, 9, -1), (1, 12, 12, -2), (2, 1, 9, 3)]
    spans = spark.createDataFrame([(k, D(2018, 1, a), D(2018, 1, b), v) for k, a, b, v in rows],
                                  "account_rk long, span_lo date, span_hi date, balance_out int")
    got = sorted(map(tuple, balances.red_periods(spans).collect()))
    assert got == [(1, D(2018, 1, 1), D(2018, 1, 6), 6, -7), (1, D(2018, 1, 8), D(2018, 1, 9), 2, -1),
                   (1, D(2018, 1, 12), D(2018, 1, 12), 1, -2)]


def test_corrections_equal_two_separate_reports(spark, sf_small):
    con = duck(sf_small)

    def report():
        rows = con.execute(oracle.expected_sql("form_101")).fetchall()
        names = [c[0] for c in con.description]
        return {(r[0], *r[2:5], f"r_{m}"): r[names.index(f"r_{m}")] for r in rows for m in F101_MEASURES}

    now = report()
    con.execute(f"CREATE OR REPLACE VIEW posting_feed AS SELECT * FROM read_parquet("
                f"'{sf_small}/posting_feed.parquet') WHERE feed_date <= DATE '2018-02-08'")
    sent = report()
    assert set(now) == set(sent)
    want = {(*k, sent[k], now[k]) for k in now if sent[k] != now[k]}
    got = {tuple(r) for r in runs.form_101_corrections(spark, sf_small).collect()}
    assert want and got == want


def test_report_sent_after_the_last_posting_needs_no_correction(spark, sf_small):
    assert runs.form_101_corrections(spark, sf_small, sent_on=D(2030, 1, 1)).count() == 0
