"""Date rules shared by every feed and report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The formats the loader accepts, in the order they are tried, with the name
# each one is reported under: day.month.year, day-month-year, year-month-day.
# Day and month take one or two digits, the year exactly four. Each shape is
# rewritten to ISO year-month-day text and cast, which rejects dates that do
# not exist (31.02.2018) and is much cheaper than a pattern-driven parser.
DATE_FORMATS = [
    ("dmy_dot", r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", "$3-$2-$1"),
    ("dmy_dash", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "$3-$2-$1"),
    ("ymd", r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "$1-$2-$3"),
]

# Spaces, tabs, line ends and no-break spaces around a date do not matter.
WHITE_SPACE = " \t\n\r\x0b\x0c\x85\xa0"

OPEN_END = dt.date(9999, 12, 31)


def _attempts(text: Column) -> list[tuple[str, Column]]:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return [
        (name, F.when(trimmed.rlike(shape),
                      F.regexp_replace(trimmed, shape, iso).try_cast("date")))
        for name, shape, iso in DATE_FORMATS
    ]


def parse_feed_date(text: Column) -> Column:
    """Parse feed date text; NULL when no format yields a real date."""
    return F.coalesce(*[parsed for _, parsed in _attempts(text)])


def feed_date_format(text: Column) -> Column:
    """Name of the first format that parses ``text``, or ``none``."""
    expr = F.lit("none")
    for name, parsed in reversed(_attempts(text)):
        expr = F.when(parsed.isNotNull(), F.lit(name)).otherwise(expr)
    return expr


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def report_period(report_date) -> tuple[dt.date, dt.date]:
    """Month reported for a report date: any date selects the previous month."""
    r = as_date(report_date)
    to_date = r.replace(day=1) - dt.timedelta(days=1)
    return to_date.replace(day=1), to_date


def month_starts(first, last) -> list[dt.date]:
    """First days of every calendar month from ``first``'s to ``last``'s."""
    d, last = as_date(first).replace(day=1), as_date(last)
    out = []
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def month_ends(first, last) -> list[dt.date]:
    """Last days of every calendar month from ``first``'s to ``last``'s."""
    return [(m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            - dt.timedelta(days=1) for m in month_starts(first, last)]


def calendar(spark: SparkSession, start, end, name: str = "on_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"reversed date range {start} > {end}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))
