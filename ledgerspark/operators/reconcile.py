"""Reconciliation of the loan-holiday mart against its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(**tables: DataFrame) -> DataFrame:
    """One row holding the row count of each named table (``<name>`` columns).

    The counts are stacked as (name, n) rows and pivoted into one row.
    """
    names = list(tables)
    stacked = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        stacked = part if stacked is None else stacked.unionByName(part)
    wide = stacked.groupBy().pivot("name", names).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def orphan_counts(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Deal rows without holidays and holiday rows without deals, all versions."""
    dk = deals.select(F.col("deal_rk").alias("k")).where(F.col("k").isNotNull()).distinct()
    hk = holidays.select(F.col("deal_rk").alias("k")).where(F.col("k").isNotNull()).distinct()
    no_h = deals.join(hk, deals["deal_rk"] == hk["k"], "left_anti")
    no_d = holidays.join(dk, holidays["deal_rk"] == dk["k"], "left_anti")
    return (no_h.agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("deals_without_holidays").alias("issue"), "rows")
            .unionByName(no_d.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("holidays_without_deals").alias("issue"), "rows")))


def missing_from_mart(holidays: DataFrame, mart: DataFrame, limit: int = 100) -> DataFrame:
    """Holiday rows whose deal is NOT IN the mart, with SQL's null-aware semantics.

    One NULL key in the mart empties the result; a NULL holiday key
    qualifies only when the mart is empty; otherwise a row qualifies when
    its non-NULL key is absent from the mart. Two counts over the mart decide
    the case, and the general case is an ordinary anti join on the key, so
    the plan never needs a nested-loop join, however large the mart.
    ``limit`` is the report's page size; rows are ordered so the page is stable.
    """
    stats = mart.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("deal_rk").isNull(), 1)).alias("nulls")).first()
    if stats["nulls"]:
        out = holidays.limit(0)
    elif stats["n"] == 0:
        out = holidays
    else:
        keys = mart.select(F.col("deal_rk").alias("_mart_rk")).distinct()
        out = (holidays.where(F.col("deal_rk").isNotNull())
               .join(keys, F.col("deal_rk") == F.col("_mart_rk"), "left_anti"))
    return out.orderBy(*holidays.columns).limit(limit)
