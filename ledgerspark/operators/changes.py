"""How the content of a keyed table changes from one delivery of its feed to the next.

The states are read off the delivered rows themselves; no table is loaded for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ..schemas import FeedSpec
from ..sources.deliveries import delivered_rows
from .feeds import latest_per_key, load_content, typed_rows
from .joins import broadcast_if_small

# Stands for the delivery date of rows that were stored before the first delivery.
STORED = "0001-01-01"


def row_versions(raw: DataFrame, lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every row that the table of ``spec`` held or was sent, with its ``delivered_on``.

    ``raw`` is the feed that was loaded first, ``lines`` the raw lines of later files. A
    key has at most one row per delivery: that of the file's last accepted line.
    """
    stored = load_content(raw, spec).withColumn("delivered_on", F.lit(STORED).cast("date"))
    sent = typed_rows(delivered_rows(lines.where(F.col("feed") == spec.feed), spec, keep=("line_no",)),
                      spec, keep=("delivered_on", "line_no"))
    return stored.unionByName(latest_per_key(sent, (*spec.key, "delivered_on"), "line_no", stored.columns))


def latest_rows(versions: DataFrame, spec: FeedSpec) -> DataFrame:
    """The table of an upserted feed after all deliveries of :func:`row_versions`."""
    return latest_per_key(versions, spec.key, "delivered_on", spec.targets)


def delivery_changes(versions: DataFrame, lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stored values that a delivery replaced, one row for each key and column.

    A feed that reloads its table also removes the keys that a file lacks; those give one
    row without a column name. New keys are no change. Values are given as text.
    """
    key_date, key_id = sorted(spec.key, key=lambda c: not isinstance(versions.schema[c].dataType, DateType))
    values = F.array(*[F.struct(F.lit(c.lower()).alias("name"), F.col(c).cast("string").alias("value"))
                       for c in spec.targets if c not in spec.key])
    by_key = Window.partitionBy(*spec.key).orderBy("delivered_on")
    rows = versions.select(*spec.key, "delivered_on", values.alias("new"))
    rows = rows.select("*", F.lag("new").over(by_key).alias("old"), F.lag("delivered_on").over(by_key).alias("since"),
                       F.lead("delivered_on").over(by_key).alias("until"))
    changed = F.filter(F.zip_with("old", "new", lambda a, b: F.struct(
        b["name"].alias("column_name"), a["value"].alias("old_value"), b["value"].alias("new_value"))),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    if spec.mode == "reload":
        # A row lasts only until the next file, whether or not that file has its key.
        first = lines.sparkSession.range(1).select(F.lit(spec.feed).alias("feed"), F.lit(STORED).cast("date").alias("delivered_on"))
        days = lines.where(F.col("feed") == spec.feed).select("feed", "delivered_on").distinct().unionByName(first)
        in_order = Window.partitionBy("feed").orderBy("delivered_on")
        files = days.select("delivered_on", F.lead("delivered_on").over(in_order).alias("next_file"),
                            F.lag("delivered_on").over(in_order).alias("last_file"))
        rows = rows.join(broadcast_if_small(files), "delivered_on")
        gone = rows.where(F.col("next_file").isNotNull() & ~F.col("next_file").eqNullSafe(F.col("until"))).select(
            F.col("next_file").alias("delivered_on"), *spec.key,
            *[F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")])
        rows = rows.where(F.col("since") == F.col("last_file"))
    out = rows.where(F.col("old").isNotNull()).select("delivered_on", *spec.key, F.inline(changed))
    if spec.mode == "reload":
        out = out.unionByName(gone)
    return out.select("delivered_on", F.lit(spec.feed).alias("feed"), F.col(key_date).alias("key_date"),
                      F.col(key_id).cast("long").alias("key_id"), "column_name", "old_value", "new_value")
