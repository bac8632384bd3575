"""Delivered feed files against a plain reading of the same lines with Python's csv module."""

import csv
import datetime as dt
import decimal
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerspark.plans import catalog, loads
from ledgerspark.plans.audit import AuditLog, run_status
from ledgerspark.schemas import FEEDS_BY_NAME
from ledgerspark.sources.conform import MissingColumnError

DATES = [r"(?P<d>\d\d?)\.(?P<m>\d\d?)\.(?P<y>\d{4})", r"(?P<d>\d\d?)-(?P<m>\d\d?)-(?P<y>\d{4})",
         r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)"]


def as_day(text):
    for shape in DATES:
        m = re.fullmatch(shape, (text or "").strip(), re.ASCII)
        if m:
            try:
                return dt.date(int(m["y"]), int(m["m"]), int(m["d"]))
            except ValueError:
                pass
    return None


def reasons(row, spec):
    """The rules that a row of text breaks, and its key."""
    out, key = [], {}
    for col in spec.columns:
        value = row.get(col.source)
        kind = col.dtype.typeName()
        if col.source not in row:
            continue
        if kind == "date":
            key[col.target] = as_day(value)
            if key[col.target] is None and (value is not None or col.required):
                out.append(f"bad_{col.source}")
            continue
        key[col.target] = value
        if value is not None and kind != "string":
            good = re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", value, re.ASCII) and not (kind != "decimal" and "." in value)
            if not good:
                out.append(f"bad_{col.source}")
            else:
                key[col.target] = decimal.Decimal(value)
        if value is None and col.required:
            out.append(f"null_{col.source}")
        if value is not None and col.max_len and len(value) > col.max_len:
            out.append(f"long_{col.source}")
    return out, tuple(key.get(k) for k in spec.key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def delivered(request, data_root):
    """Every file's header and lines, by date and feed."""
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no table copy with odd rows")
    files = defaultdict(list)
    for day, feed, header, line in duckdb.sql(
            f"SELECT delivered_on, feed, header, line FROM '{folder}/feed_lines.parquet' ORDER BY line_no").fetchall():
        files[day, feed].append((header, line))
    return folder, files


def parsed(files):
    for (day, feed), lines in sorted(files.items()):
        spec = FEEDS_BY_NAME[feed]
        names = lines[0][0].lower().split(";")
        for values in csv.reader((line for _, line in lines), delimiter=";"):
            yield day, feed, spec, *reasons(dict(zip(names, [v or None for v in values])), spec)


def test_trend_has_a_series_for_every_reason(spark, delivered):
    folder, files = delivered
    found = Counter((feed, reason, day) for day, feed, _, broken, _ in parsed(files) for reason in broken)
    want = set()
    for feed, reason in {(f, r) for f, r, _ in found}:
        days = sorted(d for d, f in files if f == feed)
        for i, day in enumerate(days):
            n = found[feed, reason, day]
            before = sum(found[feed, reason, d] for d in days[:i])
            want.add((feed, day, reason, len(files[day, feed]), n, bool(i and n and not before)))
    got = [tuple(r) for r in catalog.quarantine_trend(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(starts for *_, starts in want)


def test_files_load_in_date_order(spark, delivered, warehouse, tmp_path):
    folder, files = delivered
    if folder.endswith("odd"):
        pytest.skip("one size is enough for the slow load")
    for (day, feed), lines in files.items():
        (tmp_path / str(day)).mkdir(exist_ok=True)
        text = "\n".join([lines[0][0], *(line for _, line in lines)]) + "\n"
        (tmp_path / str(day) / f"{feed}.csv").write_text(text, encoding="utf-8")
    (tmp_path / "2019-05-03" / "notes.txt").write_text("no feed")
    counts, tables = defaultdict(lambda: [0, 0]), defaultdict(set)
    sizes = {}
    for day, feed, spec, broken, key in parsed(files):
        if spec.mode == "reload" and (day, feed) not in counts:
            tables[feed] = set()
        counts[day, feed][bool(broken)] += 1
        if not broken:
            tables[feed].add(key if spec.key else counts[day, feed][0])
        sizes[day, feed] = len(tables[feed])
    got = {(r.delivered_on, r.feed): (r.rows_accepted, r.rows_rejected, r.table_rows)
           for r in loads.load_deliveries(warehouse, str(tmp_path)).collect()}
    assert got == {k: (*counts[k], sizes[k]) for k in files}
    kept = Counter((r.delivered_on, r.feed) for feed in {feed for _, feed in files} for r in
                   warehouse.read(loads.rejected_deliveries(FEEDS_BY_NAME[feed])).collect())
    assert kept == {k: n[1] for k, n in counts.items() if n[1]}
    assert {r.status for r in run_status(AuditLog(warehouse).events()).collect()} == {"SUCCESS"}


def test_missing_column_stops_before_the_file_is_loaded(spark, warehouse, tmp_path):
    # The lines are made up for the test.
    for day, header in (("2019-01-01", "on_date;account_rk;currency_rk;balance_out"), ("2019-01-02", "on_date;currency_rk;balance_out")):
        (tmp_path / day).mkdir()
        (tmp_path / day / "balance_feed.csv").write_text(f'{header}\n31.12.2018;1;2;""\n')
    with pytest.raises(MissingColumnError):
        loads.load_deliveries(warehouse, str(tmp_path))
    assert [tuple(r) for r in warehouse.read("ft_balance_f").collect()] == [(dt.date(2018, 12, 31), 1, 2, None)]
    assert sorted(r.status for r in run_status(AuditLog(warehouse).events()).collect()) == ["FAILED", "SUCCESS"]
