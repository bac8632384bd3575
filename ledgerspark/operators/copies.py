"""Equal rows kept as one row with their number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How often a row stands.
COPIES = "copies"
# Copies that are made at a time; a larger number is dealt out over many tasks.
AT_ONCE = 1 << 16


def counted(rows: DataFrame) -> DataFrame:
    """Equal rows as one, their ``copies`` added up."""
    return rows.groupBy(*[c for c in rows.columns if c != COPIES]).agg(F.sum(COPIES).alias(COPIES))


def repeated(rows: DataFrame) -> DataFrame:
    """Every row as often as its ``copies`` says."""
    values = [c for c in rows.columns if c != COPIES]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = F.explode(F.sequence(F.lit(0).cast("long"), F.col(COPIES) - 1, F.lit(AT_ONCE).cast("long")))
    dealt = rows.where(F.col(COPIES) > 1).select("*", before.alias("_before")).repartition(tasks)
    some = F.least(F.col(COPIES) - F.col("_before"), F.lit(AT_ONCE)).cast("int")
    many = dealt.select(*values, F.explode(F.array_repeat(F.lit(True), some)).alias("_copy")).select(*values)
    return rows.where(F.col(COPIES) == 1).select(*values).unionByName(many)
