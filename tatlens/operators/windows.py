"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key, order_by: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (NULLs lowest).

    Written as a ``max`` over a struct instead of ``row_number`` so Spark
    aggregates partially on the map side; a key holding a third of all rows
    is reduced in every task before the shuffle, instead of being sorted in
    one task.  Ties on ``order_by`` are broken by the ``keep`` columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = [*order_by, *[c for c in keep if c not in order_by]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])
