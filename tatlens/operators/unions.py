"""Stacking the two order systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def union_all(first: DataFrame, second: DataFrame, schema: T.StructType) -> DataFrame:
    """Bag union of two frames after casting both to ``schema`` (by name, duplicates kept)."""
    def shape(df: DataFrame) -> DataFrame:
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return shape(first).unionByName(shape(second))
