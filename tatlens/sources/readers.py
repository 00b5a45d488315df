"""Source readers.

A source is either a catalog table (``table_scan``) or a Parquet/ORC file or
folder named ``<name>.parquet`` / ``<name>.orc`` (or just ``<name>``) under a
base path.  All reads use the declared schema of ``schemas.py``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tatlens.sources.schemas import SOURCE_SCHEMAS


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table or view, optionally keeping only ``columns``."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a path on the file system it belongs to, or None if nothing is there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(place) if fs.exists(place) else None


def find_source(spark: SparkSession, base: str, name: str, fmt: str | None = None) -> tuple[str, str] | None:
    """Path and format of source ``name`` below ``base``: ``<name>.parquet``, ``<name>.orc`` or ``<name>``."""
    base = base.rstrip("/")
    suffixes = [fmt] if fmt else ["parquet", "orc"]
    places = [(f"{base}/{name}.{s}", s) for s in suffixes] + [(f"{base}/{name}", suffixes[0])]
    return next((p for p in places if file_status(spark, p[0]) is not None), None)


def read_source(spark: SparkSession, base: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read source ``name`` below ``base``, a path on any file system Spark knows, with its declared schema."""
    found = find_source(spark, base, name, fmt)
    if found is None:
        raise FileNotFoundError(f"no source {name!r} below {base!r}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).format(found[1]).load(found[0])


class SourceTables:
    """Lazy, cached-by-name access to the sources of one folder or catalog database.

    ``SourceTables(spark, path=...)`` reads files; ``SourceTables(spark,
    database=...)`` reads catalog tables.  Each access builds a fresh scan,
    so Catalyst prunes columns and pushes filters per use.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, database: str | None = None,
                 fmt: str | None = None):
        if (path is None) == (database is None):
            raise ValueError("give exactly one of path or database")
        self.spark, self.path, self.database, self.fmt = spark, path, database, fmt

    def __getitem__(self, name: str) -> DataFrame:
        if self.database is not None:
            schema = SOURCE_SCHEMAS[name]
            df = table_scan(self.spark, f"{self.database}.{name}")
            return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return read_source(self.spark, self.path, name, self.fmt)

    def has(self, name: str) -> bool:
        if self.database is not None:
            return self.spark.catalog.tableExists(f"{self.database}.{name}")
        return find_source(self.spark, self.path, name, self.fmt) is not None

    def optional(self, name: str) -> DataFrame | None:
        return self[name] if self.has(name) else None
