"""Bind feed columns to a typed table by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ..functions.dates import parse_feed_date
from ..schemas import Col, FeedSpec


class MissingColumnError(ValueError):
    """A required feed column is absent from the header."""


def resolve(df: DataFrame, spec: FeedSpec) -> dict[str, str]:
    """Map each spec source name to the feed's actual column name (case ignored).

    Raises before any output when a required or date column is absent.
    """
    by_lower = {c.lower(): c for c in df.columns}
    found, missing = {}, []
    for col in spec.columns:
        actual = by_lower.get(col.source.lower())
        if actual is not None:
            found[col.source] = actual
        elif col.required or col.date_text or col.header_required:
            missing.append(col.source)
    if missing:
        raise MissingColumnError(
            f"{spec.feed}: required column(s) absent: {', '.join(missing)}")
    return found


# Numbers as feeds write them: an optional minus, digits and at most one point.
NUMBER = r"\A-?(\d+\.?\d*|\.\d+)\z"


def from_text(value: Column, dtype) -> Column:
    """What feed text says as a date or number; NULL if it cannot be read as one."""
    if isinstance(dtype, DateType):
        return parse_feed_date(value)
    return F.when(value.rlike(NUMBER), value.try_cast(dtype))


def typed(df: DataFrame, col: Col, actual: str | None) -> Column:
    """The column cast to its table type; date text stays text."""
    if actual is None:
        value = F.lit(col.default)
        return value.cast(StringType() if col.date_text else col.dtype)
    if col.date_text:
        return F.col(actual).cast(StringType())
    if isinstance(df.schema[actual].dataType, StringType) and not isinstance(col.dtype, StringType):
        return from_text(F.col(actual), col.dtype)
    return F.col(actual).cast(col.dtype)


def conform(df: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``select``: rename, cast, default absent optional columns, drop extras.

    ``keep`` names feed columns to carry along unchanged (e.g. ``line_no``).
    """
    found = resolve(df, spec)
    by_lower = {c.lower(): c for c in df.columns}
    cols = [typed(df, c, found.get(c.source)).alias(c.target) for c in spec.columns]
    cols += [F.col(by_lower[k.lower()]).alias(k) for k in keep if k.lower() in by_lower]
    return df.select(*cols)
