"""Casts that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tatlens.functions._util import as_col


def decimal_text(c, length: int = 100) -> Column:
    """A number or id as plain text (so numeric and text ids join as text), cut at `length` characters."""
    return F.substring(as_col(c).cast("string"), 1, length)


def truncate_to_int(c) -> Column:
    """Text or number to int, truncated toward zero after trimming blanks; bad input is NULL."""
    c = as_col(c)
    if isinstance(c, Column):
        c = F.trim(c.cast("string"))
    return c.try_cast("decimal(38,18)").try_cast("int")


def int_flag(c) -> Column:
    """Boolean or 0/1 column to int 1/0, with NULL and false both 0."""
    c = as_col(c)
    return F.when(c.cast("boolean"), F.lit(1)).otherwise(F.lit(0))
