"""The command-line entry point lists and runs named queries."""

from ledgerspark.__main__ import main, named


def test_every_named_query_is_described():
    assert all((fn.__doc__ or "").strip() for fn in named().values())


def test_list_prints_names(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "form_101 " in out and "month_close " in out


def test_runs_a_query_and_writes_its_result(spark, sf_small, tmp_path):
    target = str(tmp_path / "orphans")
    assert main(["orphan_counts", sf_small, "--output", target]) == 0
    rows = {r.issue: r.rows for r in spark.read.parquet(target).collect()}
    assert set(rows) == {"deals_without_holidays", "holidays_without_deals"}
