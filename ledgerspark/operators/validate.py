"""Row validation, key checks and duplicate detection for the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ..functions.dates import parse_feed_date
from ..schemas import FeedSpec
from ..sources.conform import from_text, resolve


def rule_checks(df: DataFrame, spec: FeedSpec) -> list[tuple[str, Column]]:
    """Every rule of ``spec`` as ``(reason, broken)`` pairs, in column order.

    ``bad_<col>``: text that cannot be read as the column's type, or a required
    date sent as text that is empty; ``null_<col>``: a required column is
    NULL; ``long_<col>``: text longer than its limit in characters. Each
    ``broken`` is a non-NULL boolean.
    """
    found = resolve(df, spec)
    checks = []
    for col in spec.columns:
        actual = found.get(col.source)
        if actual is None:
            continue
        src = F.col(actual)
        name = col.source
        is_text = (isinstance(df.schema[actual].dataType, StringType)
                   and not isinstance(col.dtype, StringType))
        if col.date_text or (is_text and col.required and isinstance(col.dtype, DateType)):
            checks.append((f"bad_{name}", parse_feed_date(src).isNull()))
        else:
            if is_text:
                checks.append((f"bad_{name}", src.isNotNull() & from_text(src, col.dtype).isNull()))
            if col.required:
                checks.append((f"null_{name}", src.isNull()))
        if col.max_len is not None:
            checks.append((f"long_{name}",
                           F.coalesce(F.char_length(src) > col.max_len, F.lit(False))))
    return checks


def is_rejected(df: DataFrame, spec: FeedSpec) -> Column:
    """True when a row breaks at least one rule (a plain, codegen-friendly OR)."""
    out = F.lit(False)
    for _, broken in rule_checks(df, spec):
        out = out | broken
    return out


def rejection_reasons(df: DataFrame, spec: FeedSpec) -> Column:
    """Array of every rule a row breaks, in column order."""
    checks = rule_checks(df, spec)
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in checks]))


def with_reasons(df: DataFrame, spec: FeedSpec) -> DataFrame:
    return df.withColumn("reasons", rejection_reasons(df, spec))


def rejected_rows(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed rows breaking at least one rule, unchanged, plus their ``reasons``.

    The reasons array is only built for rows that fail the boolean test.
    """
    return with_reasons(df.where(is_rejected(df, spec)), spec)


def accepted_rows(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed rows breaking no rule, unchanged."""
    return df.where(~is_rejected(df, spec))


def reason_counts(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """``(feed, reason, rows)``: a row with several reasons counts under each."""
    return (rejected_rows(df, spec)
            .select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(spec.feed).alias("feed"), "reason", "rows"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present more than once, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times (NULL equal to NULL)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def reason_trend(loads: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejected rows of each feed over its loads, per reason, without gaps.

    ``loads`` has ``feed, delivered_on, load_rows``, ``rejected`` one row per rejected row
    with ``feed, delivered_on, reasons``. Every reason that a feed ever had gives one row
    per load of the feed. ``starts`` marks where a reason appears for the first time,
    unless that is the feed's first load.
    """
    counts = (rejected.select("feed", "delivered_on", F.explode("reasons").alias("reason"))
              .groupBy("feed", "delivered_on", "reason").agg(F.count(F.lit(1)).alias("rejected_rows")))
    series = loads.join(counts.select("feed", "reason").distinct(), "feed").join(
        counts, ["feed", "delivered_on", "reason"], "left").fillna(0, "rejected_rows")
    earlier = (Window.partitionBy("feed", "reason").orderBy("delivered_on")
               .rowsBetween(Window.unboundedPreceding, -1))
    # NULL for a feed's first load, which has none before it.
    starts = (F.col("rejected_rows") > 0) & (F.sum("rejected_rows").over(earlier) == 0)
    return series.select("feed", "delivered_on", "reason", "load_rows", "rejected_rows",
                         F.coalesce(starts, F.lit(False)).alias("starts"))
