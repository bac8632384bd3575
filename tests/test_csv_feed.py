"""A posting feed arriving as a ';' text file loads like the Parquet feed.

The feed lines here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.operators.validate import rejected_rows
from ledgerspark.plans.loads import load_feed, quarantine_table
from ledgerspark.schemas import CURRENCIES, POSTINGS
from ledgerspark.sources.conform import MissingColumnError, conform
from ledgerspark.sources.csv_feed import read_feed

FEED = (
    "DEBET_AMOUNT;OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;EXTRA\r\n"
    "10.5;31.12.2017;1;2;10.5;x\r\n"
    "7;9-01-2018;1;2;abc;x\r\n"
    "1;31.02.2018;1;2;1;x\r\n"
    ";2018-01-09;3;;;x\r\n"
    "2; 01.02.2018 ;4;5;-2;x\r\n"
)


@pytest.fixture
def feed_path(tmp_path):
    p = tmp_path / "postings.csv"
    p.write_bytes(FEED.encode("utf-8"))
    return str(p)


def test_scan_reads_text_by_header(spark, feed_path):
    df = read_feed(spark, feed_path)
    assert df.columns[:3] == ["DEBET_AMOUNT", "OPER_DATE", "CREDIT_ACCOUNT_RK"]
    assert dict(df.dtypes)["CREDIT_AMOUNT"] == "string"
    assert df.count() == 5


def test_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_feed(spark, str(tmp_path / "absent.csv")).count()


def test_conform_binds_by_name_and_defaults_absent_amounts(spark, feed_path):
    raw = read_feed(spark, feed_path).drop("CREDIT_AMOUNT")
    rows = conform(raw, POSTINGS).collect()
    assert {r.credit_amount for r in rows} == {Decimal(0)}
    assert rows[0].debit_account_rk == 2 and rows[0].debit_amount == Decimal("10.5")
    with pytest.raises(MissingColumnError):
        conform(raw.drop("OPER_DATE"), POSTINGS)


def test_text_feed_load_quarantines_with_reasons(spark, feed_path, warehouse):
    raw = read_feed(spark, feed_path)
    reasons = sorted(tuple(r.reasons) for r in rejected_rows(raw, POSTINGS).collect())
    # reasons name the column as the table spec does, whatever case the header uses
    assert reasons == [("bad_credit_amount",), ("bad_oper_date",), ("null_debet_account_rk",)]
    result = load_feed(warehouse, raw, POSTINGS)
    assert (result.rows_accepted, result.rows_rejected, result.rows_written) == (2, 3, 2)
    loaded = sorted(tuple(r) for r in warehouse.read(POSTINGS.table).collect())
    assert loaded == [(dt.date(2017, 12, 31), 1, 2, Decimal("10.5"), Decimal("10.5")),
                      (dt.date(2018, 2, 1), 4, 5, Decimal("-2"), Decimal("2"))]
    assert warehouse.read(quarantine_table(POSTINGS)).count() == 3


def test_load_fails_before_writing_without_a_required_column(spark, feed_path, warehouse):
    raw = read_feed(spark, feed_path).drop("CREDIT_ACCOUNT_RK")
    with pytest.raises(MissingColumnError):
        load_feed(warehouse, raw, POSTINGS)
    assert not warehouse.exists(POSTINGS.table)


def test_codes_keep_leading_zeros_and_control_characters(spark, tmp_path, warehouse):
    p = tmp_path / "cur.csv"
    p.write_bytes("CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR\r\n"
                  "373;2016-07-15;2050-12-31;012;DZD\r\n"
                  "294;2012-05-07;;348;\u0098\r\n".encode("utf-8"))
    raw = read_feed(spark, str(p))
    load_feed(warehouse, raw, CURRENCIES)
    rows = {r.currency_rk: r for r in warehouse.read(CURRENCIES.table).collect()}
    assert rows[373].currency_code == "012" and rows[294].code_iso_char == "\u0098"
    assert rows[294].data_actual_end_date is None


def test_a_folder_of_csv_feeds_loads(spark, warehouse, tmp_path):
    """Six made-up feed files: the later line wins, and quotes and backslashes survive."""
    from ledgerspark.plans.loads import load_all
    files = {
        "posting_feed": ["oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount",
                         "\t02.01.2018 ;1;2;10.5;10.5"],
        "balance_feed": ["on_date;account_rk;currency_rk;balance_out", "31.12.2017;1;1;5", "2017-12-31;1;1;7"],
        "account_versions": ["data_actual_date;data_actual_end_date;account_rk;account_number;char_type;currency_rk;currency_code",
                             "2018-01-01;2050-12-31;1;40702810000000000001;А;1;810"],
        "currency_ref": ["currency_rk;data_actual_date;data_actual_end_date;currency_code;code_iso_char",
                         "1;2018-01-01;2050-12-31;643;RUB"],
        "fx_rates": ["data_actual_date;data_actual_end_date;currency_rk;reduced_cource;code_iso_num",
                     "2018-01-01;2018-01-01;2;57.6;840"],
        "ledger_chart": ["chapter;chapter_name;section_number;section_name;subsection_name;ledger1_account;"
                         "ledger1_account_name;ledger_account;ledger_account_name;characteristic;start_date;end_date",
                         "А;x;1;x;x;407;x;40702;first;П;2018-01-01;",
                         'А;x;1;x;x;407;x;40702;"a ""b""; c\\";П;2018-01-01;'],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    results = load_all(warehouse, str(tmp_path))
    assert [(r.status, r.error) for r in results] == [("SUCCESS", None)] * 6
    assert [float(r.balance_out) for r in warehouse.read("ft_balance_f").collect()] == [7.0]
    assert [r.ledger_account_name for r in warehouse.read("md_ledger_account_s").collect()] == ['a "b"; c\\']
    assert warehouse.read("ft_posting_f").count() == 1
