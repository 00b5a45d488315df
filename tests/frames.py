"""Small hand-built source frames with the declared schemas (missing fields are NULL)."""

from __future__ import annotations

import datetime as dt

from tatlens.sources.schemas import SOURCE_SCHEMAS


def frame(spark, name: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


class Tables(dict):
    """Stands in for ``SourceTables``: a dict of frames with ``optional``."""

    def optional(self, name):
        return self.get(name)
