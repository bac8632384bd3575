"""The typed content of each feed table, as its load defines it.

Each function takes the raw feed as it lands and returns exactly the rows the
load writes: rejected rows removed, columns bound by name and cast, date text
parsed, and keyed feeds collapsed so that the row sent last wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_feed_date
from ..schemas import (ACCOUNTS, BALANCES, CURRENCIES, LEDGER_CHART, POSTINGS,
                       RATES, FeedSpec)
from ..sources.conform import conform
from .validate import accepted_rows


def typed_rows(raw: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted feed rows in the table's columns and types, repeats kept."""
    df = conform(accepted_rows(raw, spec), spec, keep=keep)
    for col in spec.columns:
        if col.date_text:
            df = df.withColumn(col.target, parse_feed_date(F.col(col.target)))
    return df


def latest_per_key(df: DataFrame, key: tuple[str, ...], order_by: str | None,
                   columns: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``order_by``, else any row.

    Written as an aggregation (not a window) so that partial aggregation
    collapses a key sent many times before the shuffle.
    """
    rest = [c for c in columns if c not in key]
    if order_by is None:
        picked = F.any_value(F.struct(*rest))
    else:
        picked = F.max_by(F.struct(*rest), F.col(order_by))
    return (df.groupBy(*key).agg(picked.alias("_row"))
            .select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c)
                      for c in columns]))


def load_content(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows the load of ``spec`` writes into an empty table."""
    keep = (spec.order_by,) if spec.order_by else ()
    df = typed_rows(raw, spec, keep=keep)
    if spec.dedupe and spec.key:
        return latest_per_key(df, spec.key, spec.order_by, spec.targets)
    return df.select(*spec.targets)


def postings(raw: DataFrame) -> DataFrame:
    """The posting table: every accepted row, repeats kept."""
    return load_content(raw, POSTINGS)


def balances(raw: DataFrame) -> DataFrame:
    return load_content(raw, BALANCES)


def accounts(raw: DataFrame) -> DataFrame:
    return load_content(raw, ACCOUNTS)


def currencies(raw: DataFrame) -> DataFrame:
    return load_content(raw, CURRENCIES)


def rates(raw: DataFrame) -> DataFrame:
    return load_content(raw, RATES)


def ledger_chart(raw: DataFrame) -> DataFrame:
    return load_content(raw, LEDGER_CHART)


CONTENT = {
    POSTINGS.feed: postings, BALANCES.feed: balances, ACCOUNTS.feed: accounts,
    CURRENCIES.feed: currencies, RATES.feed: rates, LEDGER_CHART.feed: ledger_chart,
}
