"""The raw source tables, as they land, read from one folder of Parquet or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists
from .csv_feed import read_feed, with_line_order

LEDGER_FEEDS = ("posting_feed", "balance_feed", "account_versions", "currency_ref",
                "fx_rates", "ledger_chart")
LOAN_SOURCES = ("deal_info", "loan_holiday", "product")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table: ``<source_dir>/<name>.parquet``, or ``<name>.csv`` if that is what was sent."""
    path = f"{source_dir.rstrip('/')}/{name}"
    if path_exists(spark, f"{path}.csv") and not path_exists(spark, f"{path}.parquet"):
        return with_line_order(read_feed(spark, f"{path}.csv"))
    return spark.read.parquet(f"{path}.parquet")


def read_sources(spark: SparkSession, source_dir: str, names=LEDGER_FEEDS) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in names}

