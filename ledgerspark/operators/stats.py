"""Approximate statistics for monitoring and threshold setting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def amount_quantiles(postings: DataFrame, column: str = "credit_amount",
                     accuracy: int = 10_000) -> DataFrame:
    """Per month: exact count and approximate quantiles of an amount.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, merged
    across partitions, so memory stays bounded however large a month grows.
    Its estimates are values present in the data with rank error below
    ``1 / accuracy`` of the group size.
    """
    v = postings.where(F.col(column).isNotNull()).select(
        F.trunc("oper_date", "month").alias("month_start"), F.col(column).cast("double").alias("v"))
    q = F.percentile_approx("v", list(QUANTILES), accuracy)
    return (v.groupBy("month_start").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month_start", "n", *[F.col("_q")[i].alias(name) for i, name in
                                          enumerate(("p50", "p90", "p99", "p999"))]))


def active_accounts(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct accounts on either side."""
    legs = postings.select("oper_date", F.explode(F.array("credit_account_rk", "debit_account_rk"))
                           .alias("account_rk"))
    return (legs.groupBy("oper_date")
            .agg(F.approx_count_distinct("account_rk", rsd).alias("active_accounts")))
