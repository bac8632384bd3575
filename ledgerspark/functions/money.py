"""Exact decimal types for amounts, rates and mart measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(19, 4)   # source amounts
RATE = DecimalType(18, 8)     # roubles per currency unit
MEASURE = DecimalType(23, 8)  # every computed mart measure

# Numeric codes of the rouble (the current and the pre-1998 code).
ROUBLE_CODES = ["810", "643"]

# Account types: Cyrillic A (asset) and Cyrillic Pe (liability).
ASSET = "А"
LIABILITY = "П"


def amount(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(AMOUNT)


def measure(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MEASURE)


def kopecks(c: Column | str) -> Column:
    """Round to 2 places, halves away from zero, keeping the measure type."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast(MEASURE)


def is_rouble(code: Column | str) -> Column:
    col = F.col(code) if isinstance(code, str) else code
    return col.isin(*ROUBLE_CODES)
