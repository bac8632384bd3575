"""Form 101, the monthly trial balance by ledger account, and related reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_starts, report_period
from ..functions.money import ASSET, LIABILITY, MEASURE, is_rouble, kopecks
from ..schemas import F101_COLUMNS, F101_MEASURES
from .joins import broadcast_if_small, ledger_code

MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")


def _months(report_dates) -> list:
    return [report_period(r) for r in report_dates]


def _month_frame(spark, periods) -> DataFrame:
    return spark.createDataFrame(
        [(f, t) for f, t in periods], "from_date date, to_date date")


def _month_array(periods) -> Column:
    return F.array(*[F.struct(F.lit(f).alias("from_date"), F.lit(t).alias("to_date"))
                     for f, t in periods])


def _account_months(accounts: DataFrame, periods) -> DataFrame:
    """Every account version paired with each reported month it overlaps.

    The months are a short literal list, so each version is expanded in
    place (a narrow explode) rather than joined.
    """
    frm, to = F.col("data_actual_date"), F.col("data_actual_end_date")
    hits = F.filter(_month_array(periods),
                    lambda m: (frm <= m["to_date"]) & (to >= m["from_date"]))
    return (accounts.withColumn("_m", F.explode(hits))
            .withColumn("from_date", F.col("_m.from_date"))
            .withColumn("to_date", F.col("_m.to_date")).drop("_m"))


def _balance_at(balances: DataFrame, months: DataFrame, which: str) -> DataFrame:
    """Balance rows on the day before each month (``in``) or its last day (``out``)."""
    day = F.date_sub("from_date", 1) if which == "in" else F.col("to_date")
    m = F.broadcast(months.select("from_date", day.alias("_day")))
    return (balances.join(m, balances["on_date"] == m["_day"])
            .select("from_date", "account_rk", "balance_out_rub"))


def _month_turnover(turnover: DataFrame, periods) -> DataFrame:
    """Turnover rows of the reported months, tagged with their month."""
    starts = sorted({f for f, _ in periods})
    return (turnover.withColumn("from_date", F.trunc("on_date", "month"))
            .where(F.col("from_date").isin(starts))
            .select("from_date", "account_rk", "debet_amount_rub", "credit_amount_rub"))


def _split_sums(rows: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Rouble, foreign and total sums of each measure in one aggregation.

    ``_rub`` adds 0 for foreign accounts and ``_val`` adds 0 for rouble ones,
    while ``_total`` has no default, so an all-NULL group stays NULL.
    """
    rub = F.col("_is_rub")
    aggs = []
    for name, v in values.items():
        aggs += [F.sum(F.when(rub, v).otherwise(F.lit(0).cast(MEASURE))).alias(f"{name}_rub"),
                 F.sum(F.when(~rub, v).otherwise(F.lit(0).cast(MEASURE))).alias(f"{name}_val"),
                 F.sum(v).alias(f"{name}_total")]
    return rows.groupBy(*keys).agg(*aggs)


def _finish(df: DataFrame) -> DataFrame:
    """Cast the 12 sums to the measure type and add their rounded twins."""
    cols = [F.col("from_date"), F.col("to_date"), F.col("chapter"),
            F.col("ledger_account"), F.col("characteristic")]
    for c in F101_COLUMNS[5:]:
        if c.startswith("r_"):
            cols.append(kopecks(F.col(c[2:]).cast(MEASURE)).alias(c))
        else:
            cols.append(F.col(c).cast(MEASURE).alias(c))
    return df.select(*cols)


def _chart_codes(chart: DataFrame) -> DataFrame:
    return chart.select(F.col("ledger_account").cast("string").alias("_code"),
                        "chapter", "start_date")


def form_101_months(accounts: DataFrame, chart: DataFrame, balances: DataFrame,
                    turnover: DataFrame, report_dates) -> DataFrame:
    """Form 101 for each report date, each balance counted once.

    Per account and month: its latest version overlapping the month gives the
    ledger code, type and currency class; the chapter is that of the latest
    chart row of the code starting by month end. Balances are the rouble
    closing balances on the day before the month and on its last day;
    turnover sums the month's rouble turnover. Everything is reduced to one
    row per account and month before the join, so no balance is repeated.
    """
    spark = accounts.sparkSession
    periods = _months(report_dates)
    months = _month_frame(spark, periods)
    am = _account_months(accounts, periods)
    latest = (am.groupBy("from_date", "to_date", "account_rk")
              .agg(F.max_by(F.struct("account_number", "char_type", "currency_code"),
                            "data_actual_date").alias("_v"))
              .select("from_date", "to_date", "account_rk",
                      ledger_code("_v.account_number").alias("ledger_account"),
                      F.col("_v.char_type").alias("characteristic"),
                      is_rouble("_v.currency_code").alias("_is_rub")))
    ends = F.array(*[F.lit(t) for t in sorted({t for _, t in periods})])
    codes = _chart_codes(chart)
    chap = (codes.withColumn("_c_to", F.explode(
                F.filter(ends, lambda t: F.col("start_date") <= t)))
            .groupBy("_c_to", "_code")
            .agg(F.max_by("chapter", "start_date").alias("chapter")))
    bal_in = (_balance_at(balances, months, "in").groupBy("from_date", "account_rk")
              .agg(F.sum("balance_out_rub").cast(MEASURE).alias("balance_in")))
    bal_out = (_balance_at(balances, months, "out").groupBy("from_date", "account_rk")
               .agg(F.sum("balance_out_rub").cast(MEASURE).alias("balance_out")))
    turn = (_month_turnover(turnover, periods).groupBy("from_date", "account_rk")
            .agg(F.sum("debet_amount_rub").cast(MEASURE).alias("turn_deb"),
                 F.sum("credit_amount_rub").cast(MEASURE).alias("turn_cre")))
    rows = (latest
            .join(bal_in, ["from_date", "account_rk"], "left")
            .join(bal_out, ["from_date", "account_rk"], "left")
            .join(turn, ["from_date", "account_rk"], "left")
            .join(broadcast_if_small(chap),
                  (F.col("ledger_account") == F.col("_code")) & (F.col("to_date") == F.col("_c_to")),
                  "left"))
    sums = _split_sums(rows, ["from_date", "to_date", "chapter", "ledger_account", "characteristic"],
                       {m: F.col(m) for m in MEASURES})
    return _finish(sums)


def form_101(accounts: DataFrame, chart: DataFrame, balances: DataFrame,
             turnover: DataFrame, report_date) -> DataFrame:
    """Form 101 for the month before ``report_date``'s month."""
    return form_101_months(accounts, chart, balances, turnover, [report_date])


def report_dates_between(first_month, last_month) -> list[dt.date]:
    """Report dates for every month from ``first_month`` to ``last_month``."""
    out = []
    for m in month_starts(first_month, last_month):
        out.append((m.replace(day=28) + dt.timedelta(days=4)).replace(day=1))
    return out


def form_101_compat(accounts: DataFrame, chart: DataFrame, balances: DataFrame,
                    turnover: DataFrame, report_date) -> DataFrame:
    """Form 101 with the plain outer-join semantics of the original report.

    The original joins every account version overlapping the month, each
    chart row of its code (any date), the balance rows on the day before the
    month and on its last day, and each turnover row of the month, then sums.
    Each balance therefore counts once per turnover day, and each measure once
    per extra version. The same sums are computed here without materialising
    that fan-out: every per-account total is multiplied by the number of rows
    the other joins would have paired it with (at least one each).
    """
    spark = accounts.sparkSession
    periods = [report_period(report_date)]
    months = _month_frame(spark, periods)
    am = _account_months(accounts, periods).select(
        "from_date", "to_date", "account_rk",
        ledger_code().alias("ledger_account"), F.col("char_type").alias("characteristic"),
        is_rouble("currency_code").alias("_is_rub"))
    bal_in = (_balance_at(balances, months, "in").groupBy("from_date", "account_rk")
              .agg(F.sum("balance_out_rub").cast(MEASURE).alias("bi"),
                   F.count(F.lit(1)).alias("n_bi")))
    bal_out = (_balance_at(balances, months, "out").groupBy("from_date", "account_rk")
               .agg(F.sum("balance_out_rub").cast(MEASURE).alias("bo"),
                    F.count(F.lit(1)).alias("n_bo")))
    turn = (_month_turnover(turnover, periods).groupBy("from_date", "account_rk")
            .agg(F.sum("debet_amount_rub").cast(MEASURE).alias("td"),
                 F.sum("credit_amount_rub").cast(MEASURE).alias("tc"),
                 F.count(F.lit(1)).alias("n_t")))
    codes = broadcast_if_small(_chart_codes(chart).select("_code", "chapter"))
    rows = (am.join(bal_in, ["from_date", "account_rk"], "left")
            .join(bal_out, ["from_date", "account_rk"], "left")
            .join(turn, ["from_date", "account_rk"], "left")
            .join(codes, F.col("ledger_account") == F.col("_code"), "left"))

    def weight(*counts: str) -> Column:
        w = F.lit(1)
        for c in counts:
            w = w * F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("int")
        return w.cast("int")

    values = {
        "balance_in": F.col("bi") * weight("n_bo", "n_t"),
        "turn_deb": F.col("td") * weight("n_bi", "n_bo"),
        "turn_cre": F.col("tc") * weight("n_bi", "n_bo"),
        "balance_out": F.col("bo") * weight("n_bi", "n_t"),
    }
    sums = _split_sums(rows, ["from_date", "to_date", "chapter", "ledger_account", "characteristic"],
                       values)
    return _finish(sums)


def currency_split(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly rouble turnover per ledger code and account type, by currency class.

    Each turnover row joins every account version valid on its day; rows
    with no valid version are skipped.
    """
    v = accounts.select(F.col("account_rk").alias("_a_rk"), "data_actual_date",
                        "data_actual_end_date", "account_number", "char_type", "currency_code")
    j = turnover.join(v, (turnover["account_rk"] == v["_a_rk"])
                      & (v["data_actual_date"] <= turnover["on_date"])
                      & (turnover["on_date"] <= v["data_actual_end_date"]))
    rows = j.select(F.trunc("on_date", "month").alias("month_start"),
                    ledger_code().alias("ledger_account"), "char_type",
                    is_rouble("currency_code").alias("_is_rub"),
                    "debet_amount_rub", "credit_amount_rub")
    sums = _split_sums(rows, ["month_start", "ledger_account", "char_type"],
                       {"deb": F.col("debet_amount_rub"), "cre": F.col("credit_amount_rub")})
    return sums.select("month_start", "ledger_account", "char_type",
                       *[F.coalesce(F.col(f"{m}_{s}"), F.lit(0)).cast(MEASURE).alias(f"{m}_{s}")
                         for m in ("deb", "cre") for s in ("rub", "val", "total")])


def ledger_balances_at(balances: DataFrame, accounts: DataFrame, on) -> DataFrame:
    """Closing rouble balances at ``on`` per ledger code, type and currency class."""
    on = as_date(on)
    b = balances.where(F.col("on_date") == F.lit(on))
    v = accounts.where((F.col("data_actual_date") <= F.lit(on))
                       & (F.col("data_actual_end_date") >= F.lit(on)))
    j = b.join(v, "account_rk")
    return (j.select(ledger_code().alias("ledger_account"), "char_type",
                     F.when(is_rouble("currency_code"), F.lit("rub")).otherwise(F.lit("val"))
                     .alias("currency_class"), "account_rk", "balance_out_rub")
            .groupBy("ledger_account", "char_type", "currency_class")
            .agg(F.count_distinct("account_rk").alias("accounts"),
                 F.sum("balance_out_rub").cast(MEASURE).alias("balance_out_rub")))


def trial_balance_check(report: DataFrame) -> DataFrame:
    """Form 101 rows whose closing balance does not follow from opening and turnover."""
    z = F.lit(0).cast(MEASURE)

    def nz(c):
        return F.coalesce(F.col(c), z)

    expected = (F.when(F.col("characteristic") == ASSET,
                       nz("balance_in_total") + nz("turn_deb_total") - nz("turn_cre_total"))
                .otherwise(nz("balance_in_total") - nz("turn_deb_total") + nz("turn_cre_total")))
    return (report.where(F.col("characteristic").isin(ASSET, LIABILITY))
            .select("from_date", "chapter", "ledger_account", "characteristic",
                    expected.cast(MEASURE).alias("expected_out"), "balance_out_total")
            .withColumn("difference", (F.coalesce(F.col("balance_out_total"), z)
                                       - F.col("expected_out")).cast(MEASURE))
            .where(F.col("difference") != 0))


def changed_measures(sent: DataFrame, current: DataFrame) -> DataFrame:
    """Rounded measures that differ between two states of the same report lines.

    One row per line and measure, NULL differing from every number.
    """
    line = ["from_date", "chapter", "ledger_account", "characteristic"]
    both = sent.withColumn("_now", F.lit(False)).unionByName(current.withColumn("_now", F.lit(True)))
    measures = F.array(*[F.struct(F.lit(f"r_{m}").alias("measure"), F.col(f"r_{m}").alias("value"))
                         for m in F101_MEASURES])
    return (both.select(*line, "_now", F.inline(measures)).groupBy(*line, "measure")
            .agg(F.max(F.when(~F.col("_now"), F.col("value"))).alias("sent_value"),
                 F.max(F.when(F.col("_now"), F.col("value"))).alias("current_value"))
            .where(~F.col("sent_value").eqNullSafe(F.col("current_value"))))
