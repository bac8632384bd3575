"""Headed, separator-delimited UTF-8 feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a headed UTF-8 feed file with every column as text.

    Columns are named by the header, an empty field reads as NULL, and a
    missing path is an error (Spark raises when the path does not exist).
    No schema is inferred, so codes keep their leading zeros.
    """
    return (spark.read
            .option("header", True)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def with_line_order(feed: DataFrame, name: str = "line_no") -> DataFrame:
    """``feed``, read from one file, with numbers that rise from line to line.

    A feed that sends such a column keeps it. The number is where the line's part
    of the file begins, in bytes, plus its place among the lines of that task;
    lines are never more than bytes, so the order holds across tasks.
    """
    if name in [c.lower() for c in feed.columns]:
        return feed
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    return feed.select("*", (F.col("_metadata.file_block_start") + place).alias(name))
