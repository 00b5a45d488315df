"""URL filtering with lists that change over time.

List entries are dated: a pattern is put on a list and may be taken off again.
`validity_intervals` turns these changes into half-open intervals. `filter_captures`
evaluates every capture of a page against the entries active when it was fetched.

A pattern is a host (`example.com`, which covers its subdomains) or a host with the
beginning of a path in whole segments (`example.com/private`). The longest active
pattern decides; between equally long ones a block wins.

Defined cases: hosts compare in lower case; a capture with a null URL, without a host or
without a fetch time matches nothing; entries with a null pattern, list or date are left
out; of several changes of one entry at one time a removal wins; repeated rows get equal
verdicts. Columns of the input stay, except those named like a result column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatlens.llm.tables import Workspace

RESULTS = ("blocked", "pattern", "list_name", "active_since")
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """From (list_name, pattern, verdict, changed_at, listed) rows the times in which an entry holds.

    Returns list_name, pattern, verdict, active_since and active_until (null while it holds).
    """
    known = changes.where(F.col("pattern").isNotNull() & F.col("list_name").isNotNull() & F.col("changed_at").isNotNull())
    once = known.groupBy("list_name", "pattern", "changed_at").agg(F.min("listed").alias("listed"), F.min("verdict").alias("verdict"))
    entry = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return once.withColumn("active_until", F.lead("changed_at").over(entry)).where("listed").select(
        "list_name", "pattern", "verdict", F.col("changed_at").alias("active_since"), "active_until")


def url_patterns(url: Column, segments: int) -> Column:
    """Every pattern that covers the URL: its host and parent domains, each alone and with up to `segments` path segments."""
    host = F.lower(F.regexp_extract(url, HOST, 1))
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, HOST + r"(?::\d*)?/([^?#]*)", 2)
    parts = F.slice(F.filter(F.split(path, "/"), lambda part: part != ""), 1, segments) if segments else F.array().cast("array<string>")
    ends = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.when(i == 0, F.lit("")).otherwise(
        F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"))))
    return F.when(host != "", F.flatten(F.transform(hosts, lambda h: F.transform(ends, lambda end: F.concat(h, end)))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Captures (url, fetched_at, ...) with `blocked` and the pattern, list and date that decided."""
    space = Workspace(captures.sparkSession, "url-filters")
    entries = space.write(validity_intervals(changes), "intervals")
    depth = entries.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    given = captures.drop(*RESULTS)
    found = given.select("url", "fetched_at").where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).distinct().withColumn(
        "pattern", F.explode(url_patterns(F.col("url"), int(depth))))
    active = (F.col("fetched_at") >= F.col("active_since")) & (F.col("active_until").isNull() | (F.col("fetched_at") < F.col("active_until")))
    decided = found.join(entries, "pattern").where(active).groupBy("url", "fetched_at").agg(F.max(F.struct(
        F.length("pattern").alias("size"), (F.col("verdict") == "block").alias("blocked"), "pattern", "list_name", "active_since")).alias("by"))
    verdicts = space.write(decided.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), "by.*").drop("size"), "verdicts")
    return given.join(verdicts, (given["url"] == verdicts["_url"]) & (given["fetched_at"] == verdicts["_at"]), "left").select(
        *[given[f"`{c}`"] for c in given.columns], F.coalesce("blocked", F.lit(False)).alias("blocked"), *RESULTS[1:])
