"""Predicates and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tatlens.functions._util import as_col

# Leading or trailing white space, including no-break and other Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def exclude_keep_null(c, values, placeholder: str = "NA") -> Column:
    """``NOT IN values`` that keeps NULL rows (NULL is read as ``placeholder``)."""
    return ~F.coalesce(as_col(c), F.lit(placeholder)).isin(list(values))


def normalised_text(c) -> Column:
    """Trim surrounding white space and lower-case; empty text becomes NULL."""
    t = F.lower(F.regexp_replace(as_col(c), _EDGE_SPACE, ""))
    return F.when(t != "", t)


def trimmed_upper(c) -> Column:
    """Trim surrounding white space and upper-case."""
    return F.upper(F.regexp_replace(as_col(c), _EDGE_SPACE, ""))
