"""Large inputs are dealt over more tasks than a session's shuffles have."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerspark.operators import tasks
from ledgerspark.operators.balances import balance_spans
from ledgerspark.operators.loans import loan_holiday_snapshots
from ledgerspark.operators.turnover import account_turnover

DAY = dt.date(2018, 1, 1)


def _tables(spark, folder):
    """2,000 accounts with one posting each, stored, so that their size is known."""
    n = spark.range(2000).select(F.lit(DAY).alias("day"), "id")
    n.select(F.col("day").alias("oper_date"), F.col("id").alias("credit_account_rk"),
             (F.col("id") + 1).alias("debit_account_rk"), F.lit(5).cast("decimal(19,4)").alias("credit_amount"),
             F.lit(5).cast("decimal(19,4)").alias("debit_amount")).write.parquet(f"{folder}/postings")
    n.select(F.col("day").alias("data_actual_date"), F.lit(dt.date(2018, 12, 31)).alias("data_actual_end_date"),
             F.col("id").alias("account_rk"), F.lit("А").alias("char_type"),
             F.lit(1).cast("long").alias("currency_rk")).write.parquet(f"{folder}/accounts")
    rates = spark.createDataFrame([(DAY, DAY, 1, 2.0)], "data_actual_date date, data_actual_end_date date, "
                                                        "currency_rk long, reduced_cource double")
    return spark.read.parquet(f"{folder}/postings"), spark.read.parquet(f"{folder}/accounts"), rates


def test_more_input_means_more_tasks_and_the_same_rows(spark, tmp_path, monkeypatch):
    postings, accounts, rates = _tables(spark, str(tmp_path))
    opening = spark.createDataFrame([], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")

    def marts():
        turnover = account_turnover(postings, accounts, rates, DAY, DAY)
        return turnover, balance_spans(opening, turnover, accounts, DAY, DAY)

    usual = [df.collect() for df in marts()]
    size = tasks.stored_bytes(postings)
    monkeypatch.setattr(tasks, "TASK_BYTES", size // 20)
    for df, rows in zip(marts(), usual):
        assert df.rdd.getNumPartitions() >= 20  # the session's shuffles have 8
        assert sorted(df.collect()) == sorted(rows) and len(rows) >= 2000


def test_account_versions_are_dealt_with_the_turnover(spark, tmp_path, monkeypatch):
    postings, accounts, _ = _tables(spark, str(tmp_path))
    opening = spark.createDataFrame([], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    monkeypatch.setattr(tasks, "TASK_BYTES", tasks.stored_bytes(postings) // 20)
    turnover = postings.selectExpr("oper_date on_date", "credit_account_rk account_rk", "credit_amount", "debit_amount debet_amount",
                                   "credit_amount credit_amount_rub", "debit_amount debet_amount_rub")
    spans = balance_spans(opening, turnover, accounts, DAY, DAY, refused=spark.createDataFrame([], "account_rk long"))
    shuffles = re.findall(r"hashpartitioning\(.*?, (\d+)\)", spans._jdf.queryExecution().executedPlan().toString())
    assert shuffles and min(map(int, shuffles)) >= 20


def test_unknown_sizes_are_shuffled_as_usual(spark):
    rows = spark.sparkContext.parallelize([(1,), (2,)]).toDF("a long")
    assert tasks.dealt(rows, "a") is rows
    assert tasks.dealt(rows, "a", shuffled=True).rdd.getNumPartitions() <= 8


def test_stamped_holidays_are_not_broadcast(spark, tmp_path):
    valid = "date'2018-01-01' effective_from_date, cast(null as date) effective_to_date"
    columns = {
        "deals": f"id deal_rk, {valid}, 1L agreement_rk, 1L client_rk, 1L department_rk, 1L product_rk, 'A' deal_type_cd, "
                 "date'2018-01-01' deal_start_date, 'n' deal_name, 'n' deal_num, 1.0 deal_sum",
        "holidays": f"id deal_rk, {valid}, 'K' loan_holiday_type_cd, date'2018-01-01' loan_holiday_start_date, "
                    "date'2018-02-01' loan_holiday_finish_date, date'2018-02-01' loan_holiday_fact_finish_date, "
                    "true loan_holiday_finish_flg, date'2018-03-01' loan_holiday_last_possible_date",
        "products": f"id + 1 product_rk, 'p' product_name, {valid}"}
    for name, select in columns.items():
        rows = spark.range(1 if name == "products" else 5)
        rows.selectExpr(*[c.strip() for c in select.split(", ")]).write.parquet(f"{tmp_path}/{name}")
    out = loan_holiday_snapshots(*[spark.read.parquet(f"{tmp_path}/{n}") for n in columns],
                                 [DAY, dt.date(2018, 1, 31)])
    assert out.count() == 10 and out.where("loan_holiday_type_cd = 'K' and product_name = 'p'").count() == 10
    assert "SortMergeJoin" in out._jdf.queryExecution().executedPlan().toString()
