"""Streaming reads of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tatlens.sources.readers import file_status, find_source
from tatlens.sources.schemas import SOURCE_SCHEMAS


def stream_source(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of source ``name``, found where batch reads find it.

    A folder is streamed as it fills; otherwise the files
    ``<base>/<name>*.parquet`` are picked out of ``base``.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = find_source(spark, base, name)
    if found and file_status(spark, found[0]).isDirectory():
        return reader.format(found[1]).load(found[0])
    fmt = found[1] if found else "parquet"
    return reader.option("pathGlobFilter", f"{name}*.{fmt}").format(fmt).load(base)
