"""Write modes, audit trail and report exchange behave as jobs rely on.

All rows here are made up for the test.
"""

import datetime as dt
import threading
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans.audit import AuditLog, run_status
from ledgerspark.plans.warehouse import CheckFailed, KeyViolation, Warehouse
from ledgerspark.schemas import RATES, TURNOVER
from ledgerspark.sources import exchange

D = dt.date


def turnover(spark, rows):
    return spark.createDataFrame(
        [(d, rk, Decimal(c), Decimal(c), Decimal(x), Decimal(x)) for d, rk, c, x in rows], TURNOVER)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_every_column_and_is_idempotent(spark, warehouse):
    schema = "k bigint, v string, n bigint"
    warehouse.upsert("t", spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), ["k"], "n")
    batch = spark.createDataFrame([(2, None, 3), (2, "c", 4), (3, "d", 5)], schema)
    warehouse.upsert("t", batch, ["k"], "n")
    once = as_set(warehouse.read("t"))
    warehouse.upsert("t", batch, ["k"], "n")
    assert once == as_set(warehouse.read("t")) == [(1, "a"), (2, "c"), (3, "d")]


def test_replace_period_clears_an_emptied_day_and_keeps_others(spark, warehouse):
    first = turnover(spark, [(D(2018, 1, 14), 1, "1", "0"), (D(2018, 1, 15), 1, "2", "0"),
                             (D(2018, 1, 16), 1, "3", "0"), (D(2018, 2, 1), 1, "4", "0")])
    warehouse.replace_period("m", first, "on_date", D(2018, 1, 1), D(2018, 2, 28))
    for _ in range(2):  # recomputing the same day twice changes nothing
        warehouse.replace_period("m", spark.createDataFrame([], TURNOVER), "on_date",
                                 D(2018, 1, 15), D(2018, 1, 15))
    days = [r.on_date for r in warehouse.read_period("m", TURNOVER, "on_date")
            .orderBy("on_date").collect()]
    assert days == [D(2018, 1, 14), D(2018, 1, 16), D(2018, 2, 1)]


def test_replace_period_empties_a_whole_month(spark, warehouse):
    warehouse.replace_period("m", turnover(spark, [(D(2018, 3, 3), 1, "1", "0")]), "on_date",
                             D(2018, 3, 1), D(2018, 3, 31))
    warehouse.replace_period("m", spark.createDataFrame([], TURNOVER), "on_date",
                             D(2018, 3, 1), D(2018, 3, 31))
    assert warehouse.read_period("m", TURNOVER, "on_date").count() == 0


def test_replace_period_refuses_rows_outside(spark, warehouse):
    warehouse.replace_period("m", turnover(spark, [(D(2018, 3, 2), 1, "1", "0")]),
                             "on_date", D(2018, 3, 1), D(2018, 3, 31))
    with pytest.raises(Exception, match="outside"):
        warehouse.replace_period("m", turnover(spark, [(D(2018, 3, 3), 1, "1", "0"),
                                                       (D(2018, 4, 1), 1, "1", "0")]),
                                 "on_date", D(2018, 3, 1), D(2018, 3, 31))
    days = [r.on_date for r in warehouse.read_period("m", TURNOVER, "on_date").collect()]
    assert days == [D(2018, 3, 2)]


def test_append_adds_rows_again(spark, warehouse):
    rows = spark.createDataFrame([(1,), (1,)], "k bigint")
    warehouse.append("a", rows)
    warehouse.append("a", rows)
    assert warehouse.read("a").count() == 4


def test_failed_check_keeps_live_table(spark, warehouse):
    warehouse.overwrite("live", spark.createDataFrame([(1,)], "k bigint"))
    with pytest.raises(CheckFailed):
        warehouse.publish_checked("live", spark.createDataFrame([], "k bigint"),
                                  lambda staged, live: staged.count() > 0)
    assert as_set(warehouse.read("live")) == [(1,)]
    warehouse.publish_checked("live", spark.createDataFrame([(2,)], "k bigint"),
                              lambda staged, live: staged.count() > 0)
    assert as_set(warehouse.read("live")) == [(2,)]


def test_insert_unique_is_all_or_nothing(spark, warehouse):
    warehouse.create_like("c", spark.createDataFrame([], "k bigint, v string").schema)
    warehouse.insert_unique("c", spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), ["k"])
    with pytest.raises(KeyViolation):
        warehouse.insert_unique("c", spark.createDataFrame([(3, "c"), (2, "x")], "k bigint, v string"),
                                ["k"])
    assert as_set(warehouse.read("c")) == [(1, "a"), (2, "b")]


def test_failed_job_is_logged_and_raises(spark, warehouse):
    log = AuditLog(warehouse)
    with pytest.raises(ZeroDivisionError):
        with log.audited("job") as run:
            run.rows = 5
            raise ZeroDivisionError("x" * 400)
    with log.audited("job2") as run:
        run.rows = 7
    status = {r.process_name: r for r in run_status(log.events()).collect()}
    assert status["job"].status == "FAILED" and len(status["job"].error_message) == 255
    assert status["job2"].status == "SUCCESS" and status["job2"].rows_processed == 7
    assert status["job2"].end_time >= status["job2"].start_time


def test_logging_failure_does_not_fail_the_job(spark, warehouse):
    class Broken:
        def append_rows(self, *a, **k):
            raise OSError("log storage down")
    log = AuditLog(warehouse)
    log.warehouse = Broken()
    with pytest.warns(UserWarning):
        with log.audited("job") as run:
            run.rows = 1


def test_csv_round_trip_keeps_null_zero_and_text(spark, warehouse):
    df = spark.createDataFrame(
        [(D(2018, 1, 1), "А, \"q\"", None, Decimal(0)), (D(2018, 1, 2), "", Decimal("1.5"), None)],
        "d date, s string, x decimal(23,8), y decimal(23,8)")
    path = exchange.export_csv(df, warehouse.root, "t")
    import os
    import re
    assert re.fullmatch(r"t_\d{8}_\d{6}\.csv", os.path.basename(path))
    assert os.path.isfile(path.removeprefix("file:"))
    parts = exchange.export_csv(df.repartition(2), warehouse.root, "p", parts=True)
    assert os.path.isdir(parts.removeprefix("file:"))
    assert exchange.read_csv(spark, parts, df.schema).count() == 2
    back = exchange.read_csv(spark, path, df.schema)
    assert as_set(back) == [(D(2018, 1, 1), "А, \"q\"", None, Decimal(0)),
                            (D(2018, 1, 2), None, Decimal("1.5"), None)]


def test_chunked_backfill_equals_one_job(spark, sf_small):
    from ledgerspark.plans import jobs
    from ledgerspark.plans.ledger import Ledger
    lg = Ledger(spark, sf_small)
    m = jobs.Marts(Warehouse.for_run(spark, "chunks"), lg)
    m.build_opening()
    m.build_turnover(D(2018, 1, 1), D(2018, 3, 31))
    chunked = as_set(jobs.backfill_balances(m, D(2018, 1, 1), D(2018, 3, 31), chunk_days=10))
    whole = as_set(lg.balance_range(D(2018, 3, 31), refuse_until=D(2018, 3, 31)))
    assert chunked == whole


def test_day_by_day_equals_range_for_single_version_accounts(spark, sf_small):
    from ledgerspark.plans import jobs
    from ledgerspark.plans.ledger import Ledger
    lg = Ledger(spark, sf_small)
    m = jobs.Marts(Warehouse.for_run(spark, "daily"), lg)
    m.build_opening()
    daily = jobs.day_by_day_backfill(m, D(2018, 1, 1), D(2018, 1, 5))
    refused = lg.rejected(D(2018, 1, 5))
    rng = lg.balance_range(D(2018, 1, 5), refuse_until=D(2018, 1, 5))
    keep = daily.join(refused, "account_rk", "left_anti").select(*rng.columns)
    assert as_set(keep) == as_set(rng)


def test_month_close_output_equals_form_101(spark, sf_small):
    from ledgerspark.plans import catalog, runs
    assert as_set(runs.month_close(spark, sf_small)) == as_set(runs.form_101(spark, sf_small))


def test_create_tables_declares_typed_empty_tables(spark, warehouse):
    from ledgerspark.schemas import snapshot_tables
    made = warehouse.create_tables()
    assert set(made) == set(snapshot_tables())
    assert warehouse.create_tables() == []
    postings = warehouse.read("ft_posting_f")
    assert postings.count() == 0
    assert dict(postings.dtypes)["credit_amount"] == "decimal(19,4)"


def test_spans_are_written_as_days(spark, warehouse):
    """A span over a month's end, beside a kept day of the first month."""
    schema = "on_date date, account_rk bigint"
    days = spark.createDataFrame([(D(2018, 1, 5), 1), (D(2018, 1, 30), 1)], schema)
    warehouse.replace_period("t", days, "on_date", D(2018, 1, 1), D(2018, 1, 31))
    spans = spark.createDataFrame([(2, D(2018, 1, 30), D(2018, 2, 2)), (3, D(2018, 3, 1), D(2018, 3, 1))],
                                  "account_rk bigint, a date, b date")
    rows = warehouse.replace_period("t", spans, "on_date", D(2018, 1, 20), D(2018, 3, 31), spans=("a", "b"))
    assert rows == 5
    got = sorted(tuple(r) for r in warehouse.read_period("t", days.schema, "on_date").collect())
    assert got == [(D(2018, 1, 5), 1), (D(2018, 1, 30), 2), (D(2018, 1, 31), 2), (D(2018, 2, 1), 2),
                   (D(2018, 2, 2), 2), (D(2018, 3, 1), 3)]
    with pytest.raises(Exception, match="row outside"):
        warehouse.replace_period("t", spans, "on_date", D(2018, 1, 31), D(2018, 3, 31), spans=("a", "b"))


def test_spans_are_stored_once(spark, warehouse):
    """A month of equal days is one stored row, and stays right when some of its days are replaced."""
    schema = "on_date date, account_rk bigint"
    spans = spark.createDataFrame([(1, D(2018, 1, 1), D(2018, 2, 28))], "account_rk bigint, a date, b date")
    warehouse.replace_period("t", spans, "on_date", D(2018, 1, 1), D(2018, 2, 28), spans=("a", "b"))
    assert spark.read.parquet(warehouse.path("t")).count() == 2
    new = spark.createDataFrame([(D(2018, 1, 10), 2), (D(2018, 1, 12), 3)], schema)
    warehouse.replace_period("t", new, "on_date", D(2018, 1, 10), D(2018, 1, 12), days={D(2018, 1, 10), D(2018, 1, 12)})
    warehouse.replace_period("t", new.limit(0), "on_date", D(2018, 1, 20), D(2018, 2, 27))
    want = {D(2018, 1, n): 1 for n in range(1, 20)} | {D(2018, 1, 10): 2, D(2018, 1, 12): 3, D(2018, 2, 28): 1}

    def read(**only):
        return sorted(tuple(r) for r in warehouse.read_period("t", new.schema, "on_date", **only).collect())

    assert read() == sorted(want.items())
    assert read(start=D(2018, 1, 18), end=D(2018, 2, 27)) == [(D(2018, 1, 18), 1), (D(2018, 1, 19), 1)]
    assert read(days=[D(2018, 1, 12), D(2018, 1, 25), D(2018, 2, 28)]) == [(D(2018, 1, 12), 3), (D(2018, 2, 28), 1)]
    assert read(days=[]) == []


def test_rebuild_compares_counts_before_the_swap(spark, warehouse, sf_small):
    import datetime as dt
    from pyspark.sql.types import LongType, StructField, StructType, TimestampType
    from ledgerspark.plans import jobs
    from ledgerspark.plans.ledger import Ledger
    lg = Ledger(spark, sf_small)
    jobs.refresh_loan_holidays(warehouse, lg.deals, lg.holidays, lg.products, dt.date(2019, 3, 31))
    live = warehouse.read(jobs.LOAN_MART).count()
    with pytest.raises(CheckFailed):
        jobs.rebuild_loan_holidays(warehouse, lg.deals, lg.holidays, lg.products,
                                   dt.date(2019, 6, 30), accept=lambda old, new: False)
    assert warehouse.read(jobs.LOAN_MART).count() == live
    out = jobs.rebuild_loan_holidays(warehouse, lg.deals, lg.holidays, lg.products, dt.date(2019, 6, 30))
    schema = StructType([StructField("checked_at", TimestampType()),
                         StructField("old_count", LongType()), StructField("new_count", LongType())])
    checks = warehouse.read_rows(jobs.REBUILD_CHECKS, schema).collect()
    assert len(checks) == 2 and all(c.old_count == live for c in checks)
    assert {c.new_count for c in checks} == {out.count()}


def test_another_writer_sees_a_new_version(spark, warehouse):
    other = Warehouse(spark, warehouse.root)
    for n in (1, 2):
        warehouse.overwrite("t", spark.range(n))
        assert other.read("t").count() == n


def test_a_repeated_batch_is_appended_once(spark, warehouse):
    for batch in ("a", "a", "b", None, None):
        warehouse.append("t", spark.range(1), batch)
    assert warehouse.read("t").count() == 4


def test_emptied_partition_keeps_no_rows(spark, warehouse):
    rows = spark.createDataFrame([(D(2018, 1, 1), 1), (D(2018, 2, 1), 2)], "d date, n int")
    warehouse.replace_period("t", rows, "d", D(2018, 1, 1), D(2018, 2, 28))
    warehouse.replace_period("t", rows.where("n = 2"), "d", D(2018, 1, 1), D(2018, 2, 28))
    assert [r.n for r in warehouse.read_period("t", rows.schema, "d").collect()] == [2]
    assert warehouse.read_period("t", rows.schema, "d", days=[D(2018, 1, 1)]).count() == 0


def test_month_close_audits_every_step_with_one_run_id(spark, warehouse, sf_small):
    from ledgerspark.plans import jobs
    jobs.month_close(spark, sf_small, warehouse, D(2018, 2, 1))
    assert AuditLog(warehouse).events().select("run_id").distinct().count() == 1
    assert warehouse.read(jobs.REFUSED_TABLE).count() > 0


@pytest.mark.parametrize("step", ["write_new_file", "rename_new"])
def test_commit_that_breaks_off_leaves_the_table_usable(spark, warehouse, monkeypatch, step):
    """Whether the pointer is half written or not yet renamed, the old rows stay and writes go on."""
    from ledgerspark import session
    warehouse.overwrite("t", spark.range(3))
    original = session.write_new_file

    def stop(spark, path, *rest):
        if step == "write_new_file":
            original(spark, path, b"")
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(session, step, stop)
        with pytest.raises(OSError):
            warehouse.overwrite("t", spark.range(5))
    later = type(warehouse)(spark, warehouse.root)
    assert later.read("t").count() == 3
    later.append("t", spark.range(4))
    assert warehouse.read("t").count() == 7


def test_two_writers_cannot_commit_the_same_version(spark, warehouse):
    from ledgerspark.session import commit_new_file
    commit_new_file(spark, f"{warehouse.root}/x/n=1.json", b"first")
    with pytest.raises(Exception, match="exist"):
        commit_new_file(spark, f"{warehouse.root}/x/n=1.json", b"second")


def test_upsert_writes_only_the_months_of_its_batch(spark, warehouse):
    def send(*rows, **how):
        batch = spark.createDataFrame(rows, "on_date date, account_rk bigint, balance_out bigint, line_no bigint")
        return warehouse.upsert("t", batch, ["on_date", "account_rk"], "line_no", **how)

    def stored():
        return sorted(tuple(r) for r in warehouse.read("t").collect())
    jan, jan2, feb, mar = (dt.date(2018, *d) for d in ((1, 31), (1, 2), (2, 28), (3, 31)))
    send((jan, 1, 10, 1), (feb, 1, 20, 2))                       # a table in one piece
    first = send((feb, 1, 21, 1), (feb, 1, 22, 2), (feb, 2, 5, 3), part_by="on_date")
    assert stored() == [(jan, 1, 10), (feb, 1, 22), (feb, 2, 5)]
    second = send((feb, 2, None, 1), (mar, 1, 30, 2), part_by="on_date")
    assert stored() == [(jan, 1, 10), (feb, 1, 22), (feb, 2, None), (mar, 1, 30)]
    same = {m for m in first["parts"] if first["parts"][m] == second["parts"][m]}
    assert same == {"part=2018-01"} and len(second["folders"]) == 3
    assert send(part_by="on_date")["parts"] == second["parts"]   # an empty batch changes nothing
    warehouse.append("t", spark.createDataFrame([(jan2, 7, 1)], "on_date date, account_rk bigint, balance_out bigint"))
    send((jan2, 7, 2, 1), part_by="on_date")
    assert stored() == [(jan2, 7, 2), (jan, 1, 10), (feb, 1, 22), (feb, 2, None), (mar, 1, 30)]


def test_rows_of_overlapping_versions_are_stored_once(spark):
    """Two versions valid at once double an account's rows every day: 2 ** 20 of them on the 20th."""
    from ledgerspark.functions.money import ASSET
    from ledgerspark.plans import jobs
    accounts = spark.createDataFrame(
        [(rk, D(2017, 1, first), D(2018, 12, 31), ASSET, 1) for rk, first in ((1, 1), (1, 2), (2, 1))],
        "account_rk long, data_actual_date date, data_actual_end_date date, char_type string, currency_rk long")
    tables = SimpleNamespace(
        accounts=accounts,
        rates=spark.createDataFrame([], RATES.schema()),
        balances=spark.createDataFrame([(D(2017, 12, 31), 1, 5.0)], "on_date date, account_rk long, balance_out double"),
        postings=spark.createDataFrame([(D(2018, 1, 2), 1, 2, 3.0, 3.0)], "oper_date date, credit_account_rk long, "
                                       "debit_account_rk long, credit_amount double, debit_amount double"))
    m = jobs.Marts(Warehouse.for_run(spark, "copies", "day"), tables)
    m.build_opening()
    rows = jobs.day_by_day_backfill(m, D(2018, 1, 1), D(2018, 1, 20))
    stored = spark.read.parquet(m.wh.path(jobs.BALANCE_TABLE)).where("on_date = '2018-01-20'")
    assert stored.count() == 2
    found = rows.where("on_date = '2018-01-20'").groupBy("account_rk", "balance_out").count().collect()
    # The posting is counted once for each of the two versions, in the turnover.
    assert {(r[0], int(r[1]), r[2]) for r in found} == {(1, 5 - 2 * 3, 2 ** 21), (2, 3, 1)}


def test_next_day_turnover_is_built_while_balances_are_rolled():
    from ledgerspark.plans import jobs
    begun = {d: threading.Event() for d in (1, 2, 3)}

    class Marts:
        def build_turnover(self, start, end):
            begun[start.day].set()

        def build_balance_day(self, day):
            assert begun[min(day.day + 1, 3)].wait(10)

        def balances(self, start, end):
            return start, end

    assert jobs.day_by_day_backfill(Marts(), D(2018, 1, 1), D(2018, 1, 3)) == (D(2018, 1, 1), D(2018, 1, 3))


def test_period_rows_are_written_from_where_they_are(spark, warehouse):
    """Storing a mart adds no shuffle to the job that computes it."""
    counter = spark.sparkContext.statusTracker()
    rows = spark.range(0, 40, 1, 4).select(
        F.date_add(F.lit(D(2018, 1, 1)), (F.col("id") * 9).cast("int")).alias("on_date"), F.col("id").alias("n"))
    spark.sparkContext.setJobGroup("stored", "stored")
    try:
        assert warehouse.replace_period("t", rows, "on_date", D(2018, 1, 1), D(2018, 12, 31)) == 40
        stages = [s for job in counter.getJobIdsForGroup("stored") for s in counter.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) == 1
    assert warehouse.read_period("t", rows.schema, "on_date").count() == 40
