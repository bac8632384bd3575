"""Daily closing balances per account (the balance mart).

The day-by-day recurrence ``balance(d) = balance(d-1) + signed turnover(d)``
is evaluated for any date range in one job as a segmented running sum:
a segment is a run of consecutive valid days of a known account type, and
the balance is the running sum of signed turnover within the segment, plus
the opening balance when the segment starts right after the opening day.
A day of an unknown type closes at 0, and a day on which the account has no
valid version has no row, so the next valid day restarts from 0.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.money import ASSET, LIABILITY, MEASURE, RATE
from .copies import COPIES, counted
from .history import joined_runs
from .joins import broadcast_if_small
from .tasks import dealt


# Kinds of events, in the order in which they count within a day.
REFUSED, OPENING, VERSION, MOVE = range(4)


def _zero() -> Column:
    return F.lit(0).cast(MEASURE)


def signed(type_col: Column, debit: Column, credit: Column) -> Column:
    """Signed movement: asset debit - credit, liability credit - debit, else 0."""
    d, c = F.coalesce(debit, _zero()), F.coalesce(credit, _zero())
    return (F.when(type_col == ASSET, d - c)
            .when(type_col == LIABILITY, c - d)
            .otherwise(_zero()))


def opening_balances(balances: DataFrame, accounts: DataFrame, rates: DataFrame,
                     on) -> DataFrame:
    """Seed rows of the balance mart from the snapshot of date ``on``.

    Each snapshot row joins every account version valid on ``on`` and every
    rate of that version's currency valid on ``on`` (never the snapshot's own
    currency); with no version or no rate it still gives one row, at rate 1.
    """
    on = as_date(on)
    snap = balances.where(F.col("on_date") == F.lit(on)).select(
        "on_date", "account_rk", F.col("balance_out").cast(MEASURE).alias("balance_out"))
    versions = accounts.where(
        (F.col("data_actual_date") <= F.lit(on)) & (F.col("data_actual_end_date") >= F.lit(on))
    ).select(F.col("account_rk").alias("_a_rk"), F.col("currency_rk").alias("_a_cur"))
    day_rates = broadcast_if_small(rates.where(
        (F.col("data_actual_date") <= F.lit(on)) & (F.col("data_actual_end_date") >= F.lit(on))
    ).select(F.col("currency_rk").alias("_r_cur"),
             F.col("reduced_cource").cast(RATE).alias("_rate")))
    joined = (snap.join(versions, snap["account_rk"] == versions["_a_rk"], "left")
              .join(day_rates, F.col("_a_cur") == F.col("_r_cur"), "left"))
    return joined.select(
        "on_date", "account_rk", "balance_out",
        (F.col("balance_out") * F.coalesce(F.col("_rate"), F.lit(1).cast(RATE)))
        .cast(MEASURE).alias("balance_out_rub"))


def roll_balance(previous: DataFrame, turnover: DataFrame, accounts: DataFrame,
                 on) -> DataFrame:
    """One day's closing balance for every account version valid on ``on``.

    ``previous`` holds the balance rows of the day before, ``turnover`` the
    turnover rows (both filtered here to their day). Plain join semantics: a
    version times each previous row and each turnover row of its account,
    an absent one counting as a single NULL row.

    While an account has two versions, its rows double every day. With a column
    ``copies`` in ``previous``, equal rows are one row there and in the result.
    """
    on = as_date(on)
    prev = previous.where(F.col("on_date") == F.lit(on - dt.timedelta(days=1))).select(
        F.col("account_rk").alias("_p_rk"), F.col("balance_out").alias("_p"),
        F.col("balance_out_rub").alias("_p_rub"), *[c for c in previous.columns if c == COPIES])
    turn = turnover.where(F.col("on_date") == F.lit(on)).select(
        F.col("account_rk").alias("_t_rk"), "credit_amount", "credit_amount_rub",
        "debet_amount", "debet_amount_rub")
    acct = accounts.where(
        (F.col("data_actual_date") <= F.lit(on)) & (F.col("data_actual_end_date") >= F.lit(on))
    ).select("account_rk", "char_type")
    j = (acct.join(prev, acct["account_rk"] == prev["_p_rk"], "left")
         .join(turn, acct["account_rk"] == turn["_t_rk"], "left"))
    t = F.col("char_type")
    copies = [F.coalesce(COPIES, F.lit(1)).alias(COPIES)] if COPIES in previous.columns else []
    rows = j.select(
        F.lit(on).alias("on_date"), "account_rk",
        F.when(t.isin(ASSET, LIABILITY),
               F.coalesce("_p", _zero())
               + signed(t, F.col("debet_amount"), F.col("credit_amount")))
        .otherwise(_zero()).cast(MEASURE).alias("balance_out"),
        F.when(t.isin(ASSET, LIABILITY),
               F.coalesce("_p_rub", _zero())
               + signed(t, F.col("debet_amount_rub"), F.col("credit_amount_rub")))
        .otherwise(_zero()).cast(MEASURE).alias("balance_out_rub"), *copies)
    return counted(rows) if copies else rows


def _clipped_versions(accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    lo = F.greatest(F.col("data_actual_date"), F.lit(first))
    hi = F.least(F.col("data_actual_end_date"), F.lit(last))
    return (accounts.select("account_rk", "char_type", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi")))


def rejected_accounts(opening: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    """Accounts a range backfill refuses, with the reason.

    ``overlapping_versions``: two versions valid on one day of the range;
    ``several_opening_rows``: more than one opening row. Computed from the
    versions and the opening rows alone, without expanding days.
    """
    first, last = as_date(start), as_date(end)
    v = dealt(_clipped_versions(accounts, first, last), "account_rk")
    w = Window.partitionBy("account_rk").orderBy("lo", "hi")
    overlap = (v.withColumn("_prev_hi", F.max("hi").over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("_prev_hi") >= F.col("lo"))
        .select("account_rk").distinct()
        .withColumn("reason", F.lit("overlapping_versions")))
    several = (dealt(opening.select("account_rk"), "account_rk").groupBy("account_rk").count().where(F.col("count") > 1)
               .select("account_rk", F.lit("several_opening_rows").alias("reason")))
    return overlap.unionByName(several)


def _events(refused: DataFrame, opening: DataFrame, versions: DataFrame, turnover: DataFrame) -> DataFrame:
    """All that decides an account's balances, one row each, ``step`` giving the order within a day.

    Refusals and opening rows have no day and come first.
    """
    def rows(df: DataFrame, step: int, **columns: Column) -> DataFrame:
        return df.where(F.col("account_rk").isNotNull()).select(
            "account_rk", F.lit(step).alias("step"), *[c.alias(n) for n, c in columns.items()])

    col = F.col
    parts = [
        rows(turnover, MOVE, on_date=col("on_date"), debit=col("debet_amount"), credit=col("credit_amount"),
             debit_rub=col("debet_amount_rub"), credit_rub=col("credit_amount_rub")),
        rows(versions, VERSION, on_date=col("lo"), hi=col("hi"), char_type=col("char_type")),
        rows(opening, OPENING, debit=col("balance_out").cast(MEASURE), debit_rub=col("balance_out_rub").cast(MEASURE)),
        rows(refused, REFUSED)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def balance_spans(opening: DataFrame, turnover: DataFrame, accounts: DataFrame,
                  start, end, opening_date=None, refuse_until=None,
                  refused: DataFrame | None = None) -> DataFrame:
    """Closing balances from ``start`` to ``end``, one row for each run of days
    (``span_lo`` to ``span_hi``) on which an account's balance stays the same.

    ``opening`` holds the balance rows of the day before ``start``
    (``opening_date``, default ``start - 1``). Accounts listed by
    :func:`rejected_accounts` for ``start`` to ``refuse_until`` (default
    ``end``) are left out on every day; a later horizon lets a partial
    backfill refuse the same accounts as the full one. ``refused`` gives the
    refused accounts explicitly instead (for a backfill resumed mid-range).

    The balance only changes on turnover days and where a version starts. These events
    are shuffled by account once and read in order of days; what an account has had so
    far tells each event's version, segment and running sum. A busy account has at most a
    few events per day, so no group outgrows the length of the range.
    """
    first, last = as_date(start), as_date(end)
    if first > last:
        raise ValueError(f"reversed date range {first} > {last}")
    o = as_date(opening_date) if opening_date is not None else first - dt.timedelta(days=1)
    horizon = as_date(refuse_until) if refuse_until is not None else last
    if refused is None:
        refused = rejected_accounts(opening, accounts, first, max(horizon, last))
    events = _events(refused, opening, _clipped_versions(accounts, first, last),
                     turnover.where(F.col("on_date").between(F.lit(first), F.lit(last))))

    w = Window.partitionBy("account_rk").orderBy("on_date", "step")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    version = F.when(F.col("step") == VERSION, F.struct("char_type", "hi"))
    e = dealt(events, "account_rk", shuffled=True).select(
        "account_rk", "on_date", "step", "debit", "credit", "debit_rub", "credit_rub",
        F.min("step").over(so_far).alias("_first"),
        F.last(version, ignorenulls=True).over(so_far).alias("_v"),
        F.last(version, ignorenulls=True).over(earlier).alias("_before"),
        *[F.sum(F.when(F.col("step") == OPENING, F.col(c))).over(so_far).alias(f"_opening{c[5:]}")
          for c in ("debit", "debit_rub")])
    known = F.col("_v.char_type").isin(ASSET, LIABILITY)
    moves = (F.col("step") == MOVE) & known & (F.col("on_date") <= F.col("_v.hi"))
    e = (e.where((F.col("_first") > REFUSED) & ((F.col("step") == VERSION) | moves))
         .withColumns({f"_sum{c}": F.sum(F.when(moves, signed(F.col("_v.char_type"), F.col(f"debit{c}"),
                                                              F.col(f"credit{c}"))).otherwise(_zero())).over(so_far)
                       for c in ("", "_rub")}))
    # A segment begins with its opening balance, whatever was summed before it.
    continues = F.col("_before.char_type").isin(ASSET, LIABILITY) & (F.col("_before.hi") == F.date_sub("on_date", 1))
    begins = (F.col("step") == VERSION) & ~F.coalesce(continues, F.lit(False))
    opens = F.col("on_date") == F.lit(o + dt.timedelta(days=1))
    next_day = F.lead("on_date").over(w)

    def balance(c: str) -> Column:
        seed = F.when(opens, F.coalesce(f"_opening{c}", _zero())).otherwise(_zero()) - F.col(f"_sum{c}")
        seed = F.last(F.when(begins, seed), ignorenulls=True).over(so_far)
        return F.when(known, F.col(f"_sum{c}") + seed).otherwise(_zero()).cast(MEASURE).alias(f"balance_out{c}")

    return (e.select("account_rk", F.col("on_date").alias("span_lo"),
                     F.least(F.col("_v.hi"), F.date_sub(next_day, 1)).alias("span_hi"), balance(""), balance("_rub"))
            # The last event of a day has the day's whole sum.
            .where(F.col("span_lo") <= F.col("span_hi")))


def account_balances(opening: DataFrame, turnover: DataFrame, accounts: DataFrame,
                     start, end, opening_date=None, refuse_until=None,
                     refused: DataFrame | None = None, at_dates=None) -> DataFrame:
    """Closing balances for every valid account-day from ``start`` to ``end``:
    the days of :func:`balance_spans`, or only those of ``at_dates``."""
    spans = balance_spans(opening, turnover, accounts, start, end, opening_date, refuse_until,
                          refused)
    return days_of(spans, at_dates)


def days_of(spans: DataFrame, at_dates=None) -> DataFrame:
    """One balance row for every day of the spans, or only for those of ``at_dates``."""
    if at_dates is None:
        days = F.sequence("span_lo", "span_hi")
    else:
        wanted = F.array(*[F.lit(as_date(d)) for d in sorted(set(at_dates))])
        days = F.filter(wanted, lambda d: (d >= F.col("span_lo")) & (d <= F.col("span_hi")))
    return spans.select(F.explode(days).alias("on_date"), "account_rk", "balance_out",
                        "balance_out_rub")


def red_periods(spans: DataFrame) -> DataFrame:
    """Longest runs of days on which an account's balance is below 0.

    Takes the rows of :func:`balance_spans`, so no day is made. A day without a balance
    row ends a run.
    """
    runs = joined_runs(spans.where(F.col("balance_out") < 0), "account_rk", [],
                       [F.min("balance_out").alias("lowest_balance")])
    return runs.select("account_rk", F.col("span_lo").alias("from_date"), F.col("span_hi").alias("to_date"),
                       (F.datediff("span_hi", "span_lo") + 1).alias("days"), "lowest_balance")
