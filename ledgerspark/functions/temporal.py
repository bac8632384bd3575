"""Validity tests for date-versioned (SCD type 2) tables.

Validity is inclusive at both ends. Two conventions exist for a NULL end:
account and rate versions with a NULL end are valid on no day, while loan
sources read a NULL end as still valid (9999-12-31).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dates import OPEN_END


def open_end(end: Column | str) -> Column:
    col = F.col(end) if isinstance(end, str) else end
    return F.coalesce(col, F.lit(OPEN_END))


def is_valid_on(on: Column, start: str, end: str, open_ended: bool = False) -> Column:
    """``start <= on <= end``; a NULL end never matches unless ``open_ended``."""
    end_col = open_end(end) if open_ended else F.col(end)
    return (F.col(start) <= on) & (on <= end_col)


def valid_at(df: DataFrame, on, start: str = "data_actual_date",
             end: str = "data_actual_end_date", open_ended: bool = False) -> DataFrame:
    """Versions valid on one date."""
    on_col = on if isinstance(on, Column) else F.lit(on)
    return df.where(is_valid_on(on_col, start, end, open_ended))


def valid_at_open_ended(df: DataFrame, on, start: str = "effective_from_date",
                        end: str = "effective_to_date") -> DataFrame:
    """Versions valid on a date, a NULL end meaning still valid."""
    return valid_at(df, on, start, end, open_ended=True)


def valid_during(df: DataFrame, lo, hi, start: str = "data_actual_date",
                 end: str = "data_actual_end_date") -> DataFrame:
    """Versions whose validity overlaps the period ``lo`` to ``hi``."""
    return df.where((F.col(start) <= F.lit(hi)) & (F.col(end) >= F.lit(lo)))


def intersect_validity(starts: list[Column], ends: list[Column]) -> tuple[Column, Column]:
    """Common period of several versions: latest start, earliest end.

    NULL starts are skipped; NULL ends read as open (9999-12-31), so the
    resulting end is never NULL.
    """
    return F.greatest(*starts), F.least(*[open_end(e) for e in ends])
