"""Rolling-window filters.

The window is inclusive of the cutoff and open-ended: rows loaded after the
run date are kept, exactly as a batch recomputing its window would see them.
A literal cutoff lets the reader prune ``dt`` partitions and push the
predicate into Parquet row-group statistics.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tatlens.functions._util import as_col
from tatlens.functions.time import wall_clock


def partition_lookback(df: DataFrame, cutoff: _dt.date, column: str = "dt") -> DataFrame:
    """Keep rows whose load date is on or after ``cutoff`` (NULL dates drop)."""
    return df.where(F.col(column) >= F.lit(cutoff))


def event_time_lookback(df: DataFrame, ts, cutoff: _dt.date) -> DataFrame:
    """Keep rows whose event time is at or after midnight of ``cutoff`` (NULL drops)."""
    return df.where(as_col(ts) >= wall_clock(cutoff))
