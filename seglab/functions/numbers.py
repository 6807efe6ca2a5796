"""Numeric parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation with optional sign and exponent; words such as NaN,
# Infinity, '-' or 'N/A' are not numbers here.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def numeric_or_null(c: Column | str) -> Column:
    """Text to double when it is a plain number, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMERIC_TEXT), F.trim(c).try_cast("double"))
