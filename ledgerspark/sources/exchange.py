"""Report exchange as headed UTF-8 comma-separated text.

An export is one headed file named ``<name>_<YYYYMMDD_HHMMSS>.csv`` or, on
request, a folder of headed parts written in parallel. Quoting is minimal
(only values that need it, doubling embedded quotes), NULL is an empty field
and an empty string is ``""``. Numbers keep their exact decimal text.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import folder_names
from ..sources.conform import MissingColumnError

CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def stamp(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def export_csv(df: DataFrame, folder: str, name: str, when: dt.datetime | None = None,
               parts: bool = False) -> str:
    """Write ``df`` to the file ``<folder>/<name>_<stamp>.csv``; returns that path.

    The header uses lower-case column names. With ``parts`` the path is a folder
    of headed files written in parallel, which read back as one table. Fails if
    the path exists.
    """
    path = f"{folder.rstrip('/')}/{name}_{stamp(when)}"
    out = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    if parts:
        out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        return path
    # One writer makes one file in a folder of its own; the file then moves to its name.
    made = f"{path}-{uuid.uuid4().hex}"
    out.repartition(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(made)
    part = next(n for n in folder_names(df.sparkSession, made) if n.startswith("part-"))
    jvm = df.sparkSession.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (f"{made}/{part}", f"{path}.csv"))
    fs = source.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path}.csv")
    fs.delete(source.getParent(), True)
    return f"{path}.csv"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV by its header into ``schema``.

    Columns bind by header name (case ignored, any order); every empty field
    is NULL, whatever the column type; a missing column is an error.
    """
    text = (spark.read.options(**{**CSV_OPTIONS, "emptyValue": ""})
            .option("inferSchema", "false").csv(path))
    by_lower = {c.lower(): c for c in text.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"{path}: columns absent from the header: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{by_lower[f.name.lower()]}`")
        c = F.when(c == "", F.lit(None)).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return text.select(*cols)
