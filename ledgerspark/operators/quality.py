"""Data-quality reports over the feeds and the typed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_starts, parse_feed_date
from ..functions.money import AMOUNT, MEASURE, is_rouble
from .joins import broadcast_if_small, ledger_code


def late_postings(postings_with_feed_date: DataFrame) -> DataFrame:
    """Per operation day: rows that arrived after the next day's feed.

    Input: accepted postings with their ``feed_date``.
    """
    p = postings_with_feed_date.withColumn("_delay", F.datediff("feed_date", "oper_date"))
    late = F.col("_delay") > 1
    return (p.groupBy("oper_date")
            .agg(F.sum(late.cast("long")).alias("late_rows"), F.count(F.lit(1)).alias("all_rows"),
                 F.max(F.when(late, F.col("_delay"))).cast("int").alias("max_delay_days"),
                 F.min(F.when(late, F.col("feed_date"))).alias("first_feed_date"))
            .where(F.col("late_rows") > 0))


def unknown_account_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting legs whose account has no version valid on the operation date.

    Legs are first summed per (day, account, side), so the anti join sees one
    row per group however busy the account is.
    """
    sides = F.array(*[F.struct(F.col(f"{side}_account_rk").alias("account_rk"),
                               F.lit(side).alias("side"),
                               F.col(f"{side}_amount").cast(AMOUNT).alias("amount"))
                      for side in ("credit", "debit")])
    legs = (postings.select("oper_date", F.inline(sides)).groupBy("oper_date", "account_rk", "side")
            .agg(F.count(F.lit(1)).alias("legs"), F.sum("amount").cast(MEASURE).alias("amount")))
    v = accounts.select(F.col("account_rk").alias("_a_rk"), "data_actual_date",
                        "data_actual_end_date")
    return legs.join(v, (legs["account_rk"] == v["_a_rk"])
                     & (v["data_actual_date"] <= legs["oper_date"])
                     & (legs["oper_date"] <= v["data_actual_end_date"]), "left_anti")


def account_currency_mismatch(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    v = accounts.select(F.col("account_rk").alias("_a_rk"), "data_actual_date",
                        "data_actual_end_date", F.col("currency_rk").alias("account_currency_rk"))
    j = balances.join(v, (balances["account_rk"] == v["_a_rk"])
                      & (v["data_actual_date"] <= balances["on_date"])
                      & (balances["on_date"] <= v["data_actual_end_date"]))
    return (j.where(F.col("currency_rk").isNotNull() & F.col("account_currency_rk").isNotNull()
                    & (F.col("currency_rk") != F.col("account_currency_rk")))
            .select("on_date", "account_rk", F.col("currency_rk").alias("feed_currency_rk"),
                    "account_currency_rk", F.col("data_actual_date").alias("account_from")))


def currency_code_anomalies(currencies: DataFrame) -> DataFrame:
    """Currency rows whose numeric code is not three ASCII digits, or whose
    letter code is not three ASCII upper-case letters (one row per issue)."""
    bad_num = ~F.coalesce(F.col("currency_code").rlike(r"\A[0-9]{3}\z"), F.lit(False))
    bad_chr = ~F.coalesce(F.col("code_iso_char").rlike(r"\A[A-Z]{3}\z"), F.lit(False))
    issues = F.array_compact(F.array(F.when(bad_num, F.lit("bad_currency_code")),
                                     F.when(bad_chr, F.lit("bad_iso_char"))))
    return currencies.select("currency_rk", "data_actual_date",
                             F.explode(issues).alias("issue"), "currency_code", "code_iso_char")


def overlapping_pairs(versions: DataFrame, key: str, start: str, end: str,
                      source: str) -> DataFrame:
    """Ordered pairs of versions of one key whose periods overlap.

    Work is proportional to the pairs found, not to all pairs of a key:
    versions are ranked by start within their key, and for each version the
    rank of the last version starting by its end is found with one running
    maximum over starts and ends together. Each version is then exploded
    into exactly the ranks of the later versions it overlaps, and those are
    fetched by an equi-join on (key, rank). Starts are unique per key (they
    are part of the key), so rank order is start order.
    """
    v = versions.where(F.col(end).isNotNull()).select(
        F.col(key).alias("key_rk"), F.col(start).alias("f"), F.col(end).alias("t"))
    ranked = v.withColumn("rank", F.row_number().over(
        Window.partitionBy("key_rk").orderBy("f")))
    events = (ranked.select("key_rk", F.col("f").alias("d"), F.lit(0).alias("kind"),
                            "rank", F.lit(None).cast("date").alias("f"),
                            F.lit(None).cast("date").alias("t"))
              .unionByName(ranked.select("key_rk", F.col("t").alias("d"), F.lit(1).alias("kind"),
                                         "rank", "f", "t")))
    sweep = Window.partitionBy("key_rk").orderBy("d", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = (events.withColumn("_last", F.max(F.when(F.col("kind") == 0, F.col("rank"))).over(sweep))
            .where(F.col("kind") == 1)
            .where(F.col("_last") > F.col("rank")))
    firsts = last.select("key_rk", F.col("f").alias("first_from"), F.col("t").alias("first_to"),
                         F.explode(F.sequence(F.col("rank") + 1, F.col("_last"))).alias("rank"))
    seconds = ranked.select("key_rk", "rank", F.col("f").alias("second_from"),
                            F.col("t").alias("second_to"))
    j = firsts.join(seconds, ["key_rk", "rank"])
    return j.select(F.lit(source).alias("source"), "key_rk", "first_from", "second_from",
                    (F.datediff(F.least("first_to", "second_to"), F.col("second_from")) + 1)
                    .cast("int").alias("overlap_days"))


def overlapping_versions(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    return (overlapping_pairs(accounts, "account_rk", "data_actual_date",
                              "data_actual_end_date", "accounts")
            .unionByName(overlapping_pairs(rates, "currency_rk", "data_actual_date",
                                           "data_actual_end_date", "rates")))


def ledger_type_conflicts(accounts: DataFrame, first_month, last_month) -> DataFrame:
    months = F.array(*[
        F.struct(F.lit(m).alias("s"),
                 F.lit((m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
                       - dt.timedelta(days=1)).alias("e"))
        for m in month_starts(first_month, last_month)])
    frm, to = F.col("data_actual_date"), F.col("data_actual_end_date")
    j = accounts.withColumn("month_start", F.explode(F.transform(
        F.filter(months, lambda m: (frm <= m["e"]) & (to >= m["s"])), lambda m: m["s"])))
    return (j.groupBy("month_start", ledger_code().alias("ledger_account"))
            .agg(F.count_distinct("char_type").cast("int").alias("types"),
                 F.count_distinct("account_rk").alias("accounts"))
            .where(F.col("types") >= 2))


def unmapped_ledger_accounts(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    codes = broadcast_if_small(chart.select(F.col("ledger_account").cast("string").alias("_code"))
                               .distinct())
    a = accounts.select(ledger_code().alias("ledger_account"), "account_rk")
    return (a.join(codes, a["ledger_account"] == codes["_code"], "left_anti")
            .groupBy("ledger_account").agg(F.count_distinct("account_rk").alias("accounts")))


def missing_rate_days(accounts: DataFrame, rates_daily: DataFrame, start, end) -> DataFrame:
    """Days on which a foreign account is valid but its currency has no usable rate.

    Accounts are counted by where their periods begin and end, so the days that
    are generated are those of currencies, not of accounts.
    """
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    earlier = (Window.partitionBy("currency_rk", "account_rk").orderBy("f")
               .rowsBetween(Window.unboundedPreceding, -1))
    # overlapping versions of an account count once: each adds only its later days
    periods = (accounts.where(~is_rouble("currency_code") & F.col("account_rk").isNotNull())
               .select("account_rk", "currency_rk", F.greatest("data_actual_date", lo).alias("f"),
                       F.least("data_actual_end_date", hi).alias("t"))
               .where(F.col("f") <= F.col("t"))
               .withColumn("f", F.greatest("f", F.date_add(F.max("t").over(earlier), 1)))
               .where(F.col("f") <= F.col("t")))
    one = F.lit(1).cast("long")
    changes = (periods.select("currency_rk", F.inline(F.array(
        F.struct(F.col("f").alias("day"), one.alias("n")),
        F.struct(F.date_add("t", 1).alias("day"), (-one).alias("n")))))
        .groupBy("currency_rk", "day").agg(F.sum("n").alias("n")))
    by_day = Window.partitionBy("currency_rk").orderBy("day")
    days = (changes.select("currency_rk", F.sum("n").over(by_day).alias("accounts"), "day",
                           F.date_sub(F.lead("day").over(by_day), 1).alias("until"))
            .where(F.col("accounts") > 0)
            .select(F.explode(F.sequence("day", "until")).alias("on_date"), "currency_rk", "accounts"))
    usable = (rates_daily.where(F.col("reduced_cource").isNotNull())
              .select("on_date", F.col("currency_rk").alias("_r_cur")).distinct())
    return days.join(usable, (days["on_date"] == usable["on_date"])
                     & (days["currency_rk"] == usable["_r_cur"]), "left_anti")


def key_violations(feed: str, df: DataFrame, key_date: str, key_rk: str,
                   ignore: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Keys sent more than once in a keyed feed, with how many distinct rows."""
    value_cols = [c for c in df.columns if c not in ignore]
    per_value = df.groupBy(F.col(key_date).alias("_kd"), *value_cols).agg(
        F.count(F.lit(1)).alias("_n")).withColumn(key_date, F.col("_kd"))
    return (per_value.groupBy(F.col(key_date).alias("key_date"), F.col(key_rk).alias("account_rk"))
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("rows") >= 2)
            .select(F.lit(feed).alias("feed"), "key_date", "account_rk", "rows",
                    "distinct_values"))


def turnover_reconciliation(totals: DataFrame, turnover: DataFrame, start, end) -> DataFrame:
    """Per day: posted native totals against the turnover mart's totals.

    ``totals`` are the posted :func:`~ledgerspark.operators.turnover.day_totals`;
    a mart computed from the same ones shares their scan and shuffle.
    """
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    posted = (totals.where((F.col("on_date") >= lo) & (F.col("on_date") <= hi))
              .groupBy("on_date")
              .agg(F.sum("credit").cast(MEASURE).alias("posted_credit"),
                   F.sum("debit").cast(MEASURE).alias("posted_debit")))
    mart = (turnover.where((F.col("on_date") >= lo) & (F.col("on_date") <= hi))
            .groupBy("on_date")
            .agg(F.sum("credit_amount").cast(MEASURE).alias("mart_credit"),
                 F.sum("debet_amount").cast(MEASURE).alias("mart_debit")))
    z = F.lit(0).cast(MEASURE)
    j = posted.join(mart, "on_date", "full")
    cols = {c: F.coalesce(F.col(c), z) for c in ("posted_credit", "posted_debit",
                                                 "mart_credit", "mart_debit")}
    return j.select(
        "on_date", cols["posted_credit"].alias("posted_credit"),
        cols["mart_credit"].alias("mart_credit"),
        (cols["mart_credit"] - cols["posted_credit"]).cast(MEASURE).alias("credit_gap"),
        cols["posted_debit"].alias("posted_debit"), cols["mart_debit"].alias("mart_debit"),
        (cols["mart_debit"] - cols["posted_debit"]).cast(MEASURE).alias("debit_gap"))


def date_text_formats(raw: DataFrame, column: str) -> DataFrame:
    """Every distinct date text of a feed column, how it parses and how often."""
    from ..functions.dates import feed_date_format
    counts = raw.groupBy(F.col(column).alias("oper_date_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    t = F.col("oper_date_text")
    return counts.select("oper_date_text", parse_feed_date(t).alias("parsed_date"),
                         feed_date_format(t).alias("format"), "rows")
