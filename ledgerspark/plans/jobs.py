"""Jobs that build the marts and reports in a warehouse, each audited.

Marts are recomputed idempotently: a job replaces exactly the days (or
months) it computes, so rerunning it, or rerunning it after its inputs
changed, leaves the mart as a fresh build would. Every job reads its inputs
back from the warehouse, so a job's lineage starts at stored tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, report_period
from ..functions.money import AMOUNT
from ..operators import balances as bal
from ..operators import form101, loans
from ..operators.turnover import account_turnover, convert_totals, day_totals
from ..schemas import (ACCOUNTS, BALANCE, BALANCES, F101, F101_KEY, LEDGER_CHART,
                       POSTINGS, RATES, TURNOVER)
from ..sources import exchange
from .audit import AuditLog, LoadLog
from .ledger import OPENING_DATE, SPAN_END, SPAN_START
from .loads import load_all
from .warehouse import KeyViolation, Warehouse, observed

TURNOVER_TABLE = "dm_account_turnover_f"
BALANCE_TABLE = "dm_account_balance_f"
F101_TABLE = "dm_f101_round_f"
F101_COPY = "dm_f101_round_f_v2"
LOAN_MART = "loan_holiday_info"
LOAN_HISTORY = "loan_holiday_history"
REFUSED_TABLE = "dm_account_balance_f_refused"


def _day(d: dt.date, n: int) -> dt.date:
    return d + dt.timedelta(days=n)


class StoredTables:
    """The typed feed tables as loaded into a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    @property
    def postings(self) -> DataFrame:
        return self.wh.read(POSTINGS.table)

    @property
    def accounts(self) -> DataFrame:
        return self.wh.read(ACCOUNTS.table)

    @property
    def rates(self) -> DataFrame:
        return self.wh.read(RATES.table)

    @property
    def balances(self) -> DataFrame:
        return self.wh.read(BALANCES.table)

    @property
    def chart(self) -> DataFrame:
        return self.wh.read(LEDGER_CHART.table)


class Marts:
    """The marts and reports of one warehouse.

    ``tables`` supplies the typed feed tables: by default those loaded into
    the warehouse, or any object with the same attributes (for example a
    :class:`~ledgerspark.plans.ledger.Ledger` deriving them from raw feeds).
    """

    def __init__(self, warehouse: Warehouse, tables=None, audit: AuditLog | None = None):
        self.wh = warehouse
        self.tables = tables if tables is not None else StoredTables(warehouse)
        self.audit = audit or AuditLog(warehouse)

    @property
    def postings(self) -> DataFrame:
        return self.tables.postings

    @property
    def accounts(self) -> DataFrame:
        return self.tables.accounts

    @property
    def rates(self) -> DataFrame:
        return self.tables.rates

    @property
    def balance_feed(self) -> DataFrame:
        return self.tables.balances

    @property
    def chart(self) -> DataFrame:
        return self.tables.chart

    def turnover(self, start=None, end=None) -> DataFrame:
        return self.wh.read_period(TURNOVER_TABLE, TURNOVER, "on_date", start, end)

    def balances(self, start=None, end=None, days=None) -> DataFrame:
        return self.wh.read_period(BALANCE_TABLE, BALANCE, "on_date", start, end, days)

    def form_101(self, start=None, end=None) -> DataFrame:
        return self.wh.read_period(F101_TABLE, F101, "from_date", start, end)

    # builders ------------------------------------------------------------------

    def build_turnover(self, start, end, run_id: str | None = None,
                       postings: DataFrame | None = None, totals: DataFrame | None = None) -> int:
        """Recompute the turnover mart for every day of ``start..end``.

        ``totals`` gives native day totals that are summed already.
        """
        start, end = as_date(start), as_date(end)
        with self.audit.audited(TURNOVER_TABLE, run_id) as run:
            if totals is None:
                totals = day_totals(postings if postings is not None else self.postings, start, end)
            t = convert_totals(totals, self.accounts, self.rates, start, end)
            run.rows = self.wh.replace_period(TURNOVER_TABLE, t, "on_date", start, end)
        return run.rows

    def build_opening(self, on=OPENING_DATE, run_id: str | None = None) -> int:
        """Seed the balance mart with the snapshot of ``on`` converted to roubles."""
        on = as_date(on)
        with self.audit.audited(f"{BALANCE_TABLE}:opening", run_id) as run:
            rows = bal.opening_balances(self.balance_feed, self.accounts, self.rates, on)
            run.rows = self.wh.replace_period(BALANCE_TABLE, rows, "on_date", on, on)
        return run.rows

    def refused(self, start, end, opening_date=OPENING_DATE) -> DataFrame:
        """Accounts the backfill from ``opening_date`` to ``end`` refuses."""
        o = as_date(opening_date)
        return bal.rejected_accounts(self.balances(o, o), self.accounts, start, end)

    def balance_spans(self, start, end, refuse_until=None, opening_date=OPENING_DATE) -> DataFrame:
        """Balances of ``start..end`` from the stored opening rows and turnover, as runs of equal days.

        Refused accounts (see :meth:`build_balances`) are left out and listed in
        ``dm_account_balance_f_refused``.
        """
        start, end = as_date(start), as_date(end)
        prev = _day(start, -1)
        refused = self.refused(_day(as_date(opening_date), 1),
                               as_date(refuse_until) if refuse_until else end, opening_date)
        self.wh.overwrite(REFUSED_TABLE, refused)
        return bal.balance_spans(self.balances(prev, prev), self.turnover(start, end), self.accounts,
                                 start, end, refused=self.wh.read(REFUSED_TABLE))

    def build_balances(self, start, end, run_id: str | None = None,
                       refuse_until=None, opening_date=OPENING_DATE) -> int:
        """Backfill the balance mart from ``start`` to ``end`` in one job.

        The previous day's mart rows are the opening; accounts are refused as
        the backfill from the opening snapshot to ``refuse_until`` (default
        ``end``) refuses them, and listed in ``dm_account_balance_f_refused``.
        """
        start, end = as_date(start), as_date(end)
        with self.audit.audited(BALANCE_TABLE, run_id) as run:
            rows = self.balance_spans(start, end, refuse_until, opening_date)
            run.rows = self.wh.replace_period(BALANCE_TABLE, rows, "on_date", start, end,
                                              spans=("span_lo", "span_hi"))
        return run.rows

    def build_balance_day(self, day, run_id: str | None = None) -> int:
        """One day's balances rolled from the previous day's mart rows."""
        day = as_date(day)
        with self.audit.audited(f"{BALANCE_TABLE}:day", run_id) as run:
            prev = _day(day, -1)
            before = self.wh.read_counted(BALANCE_TABLE, BALANCE, "on_date", prev, prev)
            rows = bal.roll_balance(before, self.turnover(day, day),
                                    self.accounts, day)
            run.rows = self.wh.replace_period(BALANCE_TABLE, rows, "on_date", day, day)
        return run.rows

    def build_form_101(self, report_dates, run_id: str | None = None,
                       strict_key: bool = False) -> int:
        """Replace the reported months of the Form 101 table.

        The table is keyed on the report's grouping (month, chapter, ledger,
        type). A ledger holding accounts of both types gives two rows with
        one (from_date, ledger_account); ``strict_key=True`` refuses such a
        write, as a table keyed on that pair would. The keyed report copy
        always enforces the pair (see :meth:`import_form_101`).
        """
        dates = [as_date(r) for r in report_dates]
        with self.audit.audited(F101_TABLE, run_id) as run:
            periods = [report_period(r) for r in dates]
            # Only the days before and at the end of each month, and the months' turnover.
            edges = self.balances(days=[d for a, b in periods for d in (_day(a, -1), b)])
            turnover = self.turnover(min(p[0] for p in periods), max(p[1] for p in periods))
            report = form101.form_101_months(self.accounts, self.chart, edges, turnover, dates)
            if strict_key:
                key = list(F101_KEY)
                repeated = report.groupBy(*key).count().where(F.col("count") > 1).limit(5).collect()
                if repeated:
                    raise KeyViolation(
                        f"Form 101 key {key} repeats, e.g. {[tuple(r)[:len(key)] for r in repeated]}")
            run.rows = self.wh.replace_period(F101_TABLE, report, "from_date",
                                              min(p[0] for p in periods),
                                              max(p[0] for p in periods),
                                              days={p[0] for p in periods})
        return run.rows

    def export_form_101(self, folder: str, run_id: str | None = None) -> str:
        """Export the whole Form 101 table as a stamped CSV; logs EXPORT."""
        with self.audit.audited("EXPORT", run_id) as run:
            table = self.form_101()
            path = exchange.export_csv(table, folder, F101_TABLE)
            run.rows = table.count()
        return path

    def import_form_101(self, path: str, run_id: str | None = None) -> int:
        """Import a Form 101 CSV into the keyed copy, all or nothing; logs IMPORT."""
        with self.audit.audited("IMPORT", run_id) as run:
            self.wh.create_like(F101_COPY, F101)
            rows = exchange.read_csv(self.wh.spark, path, F101)
            self.wh.insert_unique(F101_COPY, rows, list(F101_KEY))
            run.rows = self.wh.read(F101_COPY).count()
        return run.rows


def form_101_corrections(warehouse: Warehouse, tables, postings: DataFrame, report_date,
                         sent_on) -> DataFrame:
    """Figures of a sent Form 101 that postings arriving after ``sent_on`` have changed.

    ``postings`` carries the ``feed_date`` on which each row arrived. They are summed once,
    apart for early and late arrivals; from these sums the marts and the report are built
    as they stood on ``sent_on`` and as they stand now, and both reports are kept.
    """
    _, last = report_period(report_date)
    late = (F.col("feed_date") > F.lit(as_date(sent_on))).alias("late")
    warehouse.overwrite("posting_totals", day_totals(postings.select("*", late), SPAN_START, last, keep=("late",)))
    totals = warehouse.read("posting_totals")
    now = totals.groupBy("on_date", "account_rk").agg(
        *[F.sum(c).cast(AMOUNT).alias(c) for c in ("credit", "debit")])
    reports = []
    for state, known in (("sent", totals.where(~F.col("late"))), ("current", now)):
        m = Marts(Warehouse(warehouse.spark, warehouse.path(state), warehouse.grain), tables)
        m.build_opening()
        m.build_turnover(SPAN_START, last, totals=known)
        m.build_balances(SPAN_START, last, refuse_until=max(last, SPAN_END))
        m.build_form_101([report_date])
        reports.append(m.form_101())
    return form101.changed_measures(*reports)


# loan-holiday mart --------------------------------------------------------------

def build_loan_history(warehouse: Warehouse, deals: DataFrame, holidays: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Replace the history of the loan-holiday mart, sorted so that a day's rows are found quickly."""
    with AuditLog(warehouse).audited(LOAN_HISTORY) as run:
        warehouse.overwrite(LOAN_HISTORY, loans.loan_holiday_history(deals, holidays, products), "valid_from")
        run.rows = warehouse.read(LOAN_HISTORY).count()
    return warehouse.read(LOAN_HISTORY)


def refresh_loan_holidays(warehouse: Warehouse, deals: DataFrame, holidays: DataFrame,
                          products: DataFrame, as_of) -> DataFrame:
    """Replace the loan-holiday mart with a fresh build and log the row count."""
    from pyspark.sql import Observation
    obs = Observation()
    mart = loans.loan_holiday_info(deals, holidays, products, as_of).observe(
        obs, F.count(F.lit(1)).alias("n"))
    with AuditLog(warehouse).audited(LOAN_MART) as run:
        warehouse.overwrite(LOAN_MART, mart)
        run.rows = int(observed(obs).get("n") or 0)
    LoadLog(warehouse).record(LOAN_MART, run.rows)
    return warehouse.read(LOAN_MART)


REBUILD_CHECKS = "loan_holiday_info_rebuild_checks"


def non_empty(old_count: int, new_count: int) -> bool:
    """Default rebuild rule: publish any candidate that has rows."""
    return new_count > 0


def rebuild_loan_holidays(warehouse: Warehouse, deals: DataFrame, holidays: DataFrame,
                          products: DataFrame, as_of, accept=non_empty) -> DataFrame:
    """Build the mart beside the live one, compare row counts, then swap it in.

    The candidate is staged as a new version; the live and candidate row
    counts are computed and recorded in ``loan_holiday_info_rebuild_checks``;
    ``accept(old_count, new_count)`` decides, and only then is the candidate
    published. A failed build or a refused check leaves the live mart as it
    was.
    """
    from ..operators.reconcile import row_counts
    from pyspark.sql.types import LongType, StructField, StructType, TimestampType
    candidate = loans.loan_holiday_info(deals, holidays, products, as_of)
    schema = StructType([StructField("checked_at", TimestampType()),
                         StructField("old_count", LongType()), StructField("new_count", LongType())])

    def check(staged: DataFrame, live: DataFrame | None) -> bool:
        empty = warehouse.spark.createDataFrame([], staged.schema)
        counts = row_counts(old_count=live if live is not None else empty,
                            new_count=staged).first()
        warehouse.append_rows(REBUILD_CHECKS, [(dt.datetime.now(dt.timezone.utc).replace(
            tzinfo=None), counts["old_count"], counts["new_count"])], schema)
        return accept(counts["old_count"], counts["new_count"])

    with AuditLog(warehouse).audited(f"{LOAN_MART}:rebuild") as run:
        version = warehouse.publish_checked(LOAN_MART, candidate, check)
        run.rows = warehouse.read_version(version).count()
    return warehouse.read(LOAN_MART)


# runs -------------------------------------------------------------------------------

def month_close(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                report_date, export_dir: str | None = None) -> DataFrame:
    """The monthly close: load feeds, seed balances, build the daily marts
    through the reported month, produce Form 101 and export it.

    All steps share one run id and a failed step stops the run. Accounts
    are refused as the backfill of the whole span refuses them, so the
    report equals the standalone Form 101 for the month.
    """
    audit = AuditLog(warehouse)
    run_id = uuid.uuid4().hex
    results = load_all(warehouse, source_dir, audit=audit, run_id=run_id)
    failed = [r for r in results if r.status != "SUCCESS"]
    if failed:
        raise RuntimeError(f"feed load failed: {failed[0].feed}: {failed[0].error}")
    marts = Marts(warehouse, audit=audit)
    _, last = report_period(report_date)
    marts.build_opening(OPENING_DATE, run_id)
    marts.build_turnover(SPAN_START, last, run_id)
    marts.build_balances(SPAN_START, last, run_id, refuse_until=max(last, SPAN_END))
    marts.build_form_101([report_date], run_id)
    marts.export_form_101(export_dir or warehouse.path("exports"), run_id)
    from_date, _ = report_period(report_date)
    return marts.form_101().where(F.col("from_date") == F.lit(from_date))


def daily_close(marts: Marts, day, run_id: str | None = None) -> DataFrame:
    """The day job: recompute the day's turnover, then its balances from the
    previous day's mart rows. Later days are not refreshed."""
    day = as_date(day)
    marts.build_turnover(day, day, run_id)
    marts.build_balance_day(day, run_id)
    return marts.balances(day, day)


def day_by_day_backfill(marts: Marts, start, end) -> DataFrame:
    """Backfill one day at a time, in date order, each day rolled from the
    previous day's stored rows (the opening rows for the first day).

    Turnover does not depend on balances, so the next day's turnover is computed
    while a day's balances are rolled.
    """
    start, end = as_date(start), as_date(end)
    days = [_day(start, n) for n in range((end - start).days + 1)]
    with ThreadPoolExecutor(1) as ahead:
        turnover = [ahead.submit(marts.build_turnover, d, d) for d in days[:1]]
        for d in days:
            turnover.pop().result()
            if d < end:
                turnover.append(ahead.submit(marts.build_turnover, _day(d, 1), _day(d, 1)))
            marts.build_balance_day(d)
    return marts.balances(start, end)


def backfill_balances(marts: Marts, start, end, chunk_days: int = 31,
                      on_chunk=None, progress_table: str = "balance_backfill_progress",
                      refuse_until=None) -> DataFrame:
    """Restartable range backfill of the balance mart.

    The range is processed in chunks of ``chunk_days``; after each chunk is
    written its last day is recorded as completed. A rerun with the same
    parameters resumes an unfinished run after its last completed day and
    rewrites the next chunk whole, so a chunk broken by a crash is replaced,
    never doubled. Once a run has reached the end, the next call starts anew.
    Every chunk refuses the accounts the full range refuses.
    ``on_chunk(last_day)`` is called after each completed chunk.
    """
    from pyspark.sql.types import DateType, StringType, StructField, StructType
    start, end = as_date(start), as_date(end)
    key = f"{start.isoformat()}..{end.isoformat()}"
    schema = StructType([StructField("range", StringType()), StructField("run", StringType()),
                         StructField("through", DateType())])
    open_run = (marts.wh.read_rows(progress_table, schema).where(F.col("range") == key)
                .groupBy("run").agg(F.max("through").alias("through"))
                .where(F.col("through") < end).orderBy(F.desc("through")).first())
    run = open_run["run"] if open_run else uuid.uuid4().hex
    d = _day(open_run["through"], 1) if open_run else start
    horizon = as_date(refuse_until) if refuse_until else end
    while d <= end:
        last = min(_day(d, chunk_days - 1), end)
        marts.build_balances(d, last, refuse_until=horizon)
        marts.wh.append_rows(progress_table, [(key, run, last)], schema)
        if on_chunk is not None:
            on_chunk(last)
        d = _day(last, 1)
    return marts.balances(start, end)


def restate_late_postings(marts: Marts, late: DataFrame, through, first=SPAN_START,
                          refuse_until=None, batch: str | None = None) -> DataFrame:
    """Apply postings that arrived late.

    The late rows are appended to the posting table; turnover is recomputed
    for exactly the operation days (within ``first..through``) they touch,
    and balances from the earliest touched day through ``through``. The set
    of touched days is bounded by the length of the span. ``batch`` names the
    rows, so that a repeat after a failure appends them only once.
    """
    through, first = as_date(through), as_date(first)
    days = sorted(r[0] for r in late.select("oper_date").distinct()
                  .where(F.col("oper_date").between(first, through)).collect())
    marts.wh.append(POSTINGS.table, late.select(*POSTINGS.targets), batch)
    if not days:
        return marts.balances()
    postings = marts.postings.where(F.col("oper_date").isin(days))
    with marts.audit.audited(TURNOVER_TABLE) as run:
        t = account_turnover(postings, marts.accounts, marts.rates, days[0], days[-1])
        run.rows = marts.wh.replace_period(TURNOVER_TABLE, t, "on_date", days[0], days[-1],
                                           days=set(days))
    marts.build_balances(days[0], through, refuse_until=refuse_until or through)
    return marts.balances()
