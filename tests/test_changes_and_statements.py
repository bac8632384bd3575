"""What deliveries overwrite, what balances consist of, and the loan mart of every day."""

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest

from compare import duck
from ledgerspark.operators import changes, loans, oracle
from ledgerspark.plans import catalog, runs
from ledgerspark.plans.ledger import Ledger
from ledgerspark.schemas import BALANCES, FEEDS_BY_NAME
from test_deliveries import as_day, delivered, reasons

D = dt.date
STORED = {"balance_feed": "balances", "account_versions": "accounts", "currency_ref": "currencies",
          "fx_rates": "rates", "ledger_chart": "chart"}


def as_text(value, col):
    """A typed value as the change list writes it."""
    kind = col.dtype.typeName()
    if value is None or kind == "string":
        return value
    if kind == "date":
        return (value if isinstance(value, dt.date) else as_day(value)).isoformat()
    return f"{Decimal(value):.{getattr(col.dtype, 'scale', 0)}f}"


def replayed(folder, files):
    """Load all files one after another into dictionaries, noting what each one changes."""
    tables = {}
    for feed, name in STORED.items():
        spec, columns = FEEDS_BY_NAME[feed], ", ".join(FEEDS_BY_NAME[feed].targets)
        rows = duck(folder).execute(f"WITH {oracle.expand('-- @typed_feeds')} SELECT {columns} FROM {name}").fetchall()
        tables[feed] = {tuple(str(r[spec.targets.index(k)]) for k in spec.key):
                        [as_text(v, c) for v, c in zip(r, spec.columns)] for r in rows}
    out = []
    for (day, feed), lines in sorted(files.items()):
        if feed not in STORED:
            continue
        spec, before = FEEDS_BY_NAME[feed], tables[feed]
        after = {} if spec.mode == "reload" else dict(before)
        names = lines[0][0].lower().split(";")
        for values in csv.reader((line for _, line in lines), delimiter=";"):
            row = dict(zip(names, [v or None for v in values]))
            broken, key = reasons(row, spec)
            if not broken:
                after[tuple(str(k) for k in key)] = [as_text(row.get(c.source.lower()), c) for c in spec.columns]
        for key, old in before.items():
            when, who = sorted(key, key=lambda k: "-" not in k)
            named = (day, feed, D.fromisoformat(when), int(who))
            if key not in after:
                out.append((*named, None, None, None))
            else:
                out += [(*named, c, a, b) for c, a, b in zip(spec.targets, old, after[key]) if a != b]
        tables[feed] = after
    return out, tables


def test_changes_are_those_of_loading_file_after_file(spark, delivered):
    folder, files = delivered
    want, tables = replayed(folder, files)
    got = [tuple(r) for r in catalog.delivery_changes(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == set(want), sorted(set(got) ^ set(want), key=str)[:6]
    raw = Ledger(spark, folder).raw
    latest = changes.latest_rows(changes.row_versions(raw("balance_feed"), raw("feed_lines"), BALANCES), BALANCES)
    assert {tuple(as_text(v, c) for v, c in zip(r, BALANCES.columns)) for r in latest.collect()} == {
        tuple(r) for r in tables["balance_feed"].values()}


def test_reloading_a_chart_lists_keys_that_go_and_come_back(spark):
    # The lines are made up for the test.
    header = "ledger_account;start_date;chapter"
    sent = [(D(2019, 1, 1), 1, "20202;2010-01-01;A"), (D(2019, 1, 2), 1, "30102;2010-01-01;A"),
            (D(2019, 1, 3), 1, "20202;2010-01-01;B"), (D(2019, 1, 4), 1, "20202;2010-01-01;B"),
            (D(2019, 1, 4), 2, "20202;2010-01-01;C")]
    lines = spark.createDataFrame([(d, "ledger_chart", n, header, line) for d, n, line in sent],
                                  "delivered_on date, feed string, line_no bigint, header string, line string")
    spec = FEEDS_BY_NAME["ledger_chart"]
    raw = spark.createDataFrame([], ", ".join(f"{c.source} {c.dtype.simpleString()}" for c in spec.columns) + ", line_no bigint")
    got = changes.delivery_changes(changes.row_versions(raw, lines, spec), lines, spec)
    assert sorted((r.delivered_on.day, r.key_id, r.column_name, r.old_value, r.new_value) for r in got.collect()) == [
        (2, 20202, None, None, None), (3, 30102, None, None, None), (4, 20202, "chapter", "B", "C")]


def test_snapshot_query_has_every_snapshot_once(spark, sf_small):
    rows = runs.snapshot_reconciliation(spark, sf_small).collect()
    assert rows and len({(r.on_date, r.account_rk) for r in rows}) == len(rows)
    last, total = {}, {}
    for r in sorted(rows, key=lambda r: r.on_date):
        if r.difference is not None:
            last[r.account_rk] = r.difference
            total[r.account_rk] = total.get(r.account_rk, 0) + r.new_difference
    assert last == total


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_history_holds_the_loan_mart_of_every_day(spark, data_root, size):
    """The mart changes only on days on which a row begins or after one ends."""
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip("no table copy with odd rows")
    con = duck(folder)
    history = runs.loan_holiday_history(spark, folder).toArrow()
    con.register("history", history)
    turns = " UNION ".join(f"SELECT effective_from_date AS as_of FROM {t} UNION SELECT effective_to_date + 1 FROM {t} "
                           "WHERE effective_to_date < DATE '9999-12-31'" for t in ("deal_info", "loan_holiday", "product"))
    columns = ", ".join(loans.MART_COLUMNS)
    con.execute(f"CREATE TABLE daily AS WITH snapshot_dates AS ({turns}) {oracle.expand('-- @loan_mart')} "
                f"SELECT as_of, {columns} FROM mart")
    con.execute(f"CREATE TABLE held AS WITH d AS ({turns}) SELECT as_of, {columns} FROM history JOIN d "
                "ON as_of BETWEEN valid_from AND valid_to")
    assert con.execute("SELECT count(*) FROM daily").fetchone()[0] > 0
    for a, b in (("daily", "held"), ("held", "daily")):
        extra = con.execute(f"SELECT * FROM {a} EXCEPT ALL SELECT * FROM {b} LIMIT 3").fetchall()
        assert not extra, (a, extra)


def test_days_without_a_holiday_are_runs_of_their_own(spark, sf_small):
    lg = Ledger(spark, sf_small)
    def rows(like, **values):
        return spark.createDataFrame([tuple(v.get(c) for c in like.columns) for v in
                                      [dict(zip(values, row)) for row in zip(*values.values())]], like.schema)
    deals = rows(lg.deals, deal_rk=[1], effective_from_date=[D(2019, 1, 1)], product_rk=[5])
    # Two holidays follow each other without a gap; one ends before it starts.
    holidays = rows(lg.holidays, deal_rk=[1, 1, 1], loan_holiday_type_cd=["a", "b", "never"],
                    effective_from_date=[D(2019, 2, 1), D(2019, 3, 1), D(2019, 6, 2)],
                    effective_to_date=[D(2019, 2, 28), D(2019, 3, 31), D(2019, 6, 1)])
    products = rows(lg.products, product_rk=[5], effective_from_date=[D(2018, 1, 1)], product_name=["p"])
    got = loans.loan_holiday_history(deals, holidays, products).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.loan_holiday_type_cd, r.product_name) for r in got] == [
        (D(2019, 1, 1), D(2019, 1, 31), None, "p"), (D(2019, 2, 1), D(2019, 2, 28), "a", "p"),
        (D(2019, 3, 1), D(2019, 3, 31), "b", "p"), (D(2019, 4, 1), D(9999, 12, 31), None, "p")]
