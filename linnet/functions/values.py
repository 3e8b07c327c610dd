"""Validation and parsing of raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal integer with an optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
#: Eight ASCII digits, the yyyyMMdd date layout.
DATE_PATTERN = r"^[0-9]{8}\z"
#: A number as Java writes a double: 0.0123, 7.72E-7, 12, -3.5e10.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_int(text: Column) -> Column:
    """The 32-bit integer written in ``text`` (surrounding spaces allowed), else null.

    ``12.5``, ``1e3``, ``NaN``, ``- 5``, non-ASCII digits and values outside 32 bits give null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def strict_date(text: Column) -> Column:
    """The calendar date written as ``yyyyMMdd`` in ``text``, else null (``19910229`` is null)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def strict_double(text: Column) -> Column:
    """The number written in ``text`` in Java double notation, else null."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))
