"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import shared_dir


def written(table: DataFrame, label: str) -> DataFrame:
    """Compute ``table`` once, store it in the shared folder and read it back.

    What follows reads the stored rows, so a lost executor repeats only its own
    part and expensive columns are never computed twice.
    """
    spark = table.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def whole_text(name: str = "text"):
    """The text column, with a missing text as an empty one."""
    return F.coalesce(F.col(name), F.lit(""))
