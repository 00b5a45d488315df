"""Removal of lines that many documents share: menus, licence lines, footers.

A line's key is a 128-bit hash of the line without outer white space and with
A-Z in lower case. Keys live in levelled sorted runs: each batch of documents
adds one run (key, number of documents, largest doc_id) sorted by key, and once
a level holds `fanout` runs they are merged into one run of the next level.
`remove_known_lines` takes a corpus that arrives batch by batch: a batch's lines
are merge-anti-joined with the runs of all earlier batches, then its own run is
added; earlier texts are never read again. `remove_repeated_lines` takes a whole
corpus, where the last holder keeps a line, so its runs are complete before any line
goes. Only keys and ids are compared; texts are shuffled once, when the decisions
return to them.

Defined cases: a null or empty text is one empty line and stays as it is; lines
with keys under `min_chars` code points always stay; rows that share a doc_id
count as one document (all rows with a null id together as one, which never is the
document that keeps a line); an empty table gives an empty result. Columns of
the input stay, except those named like a result column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.llm.tables import Workspace, read_table, schema_with, unused

BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The key of a line, or None for a line too short to judge."""
    line = line.strip(BLANKS)
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """The distinct line keys of every document, as (doc_id, key)."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                own = {line_key(x, min_chars) for x in (text.as_py() or b"").split(b"\n")} - {None}
                rows.extend([i] * len(own))
                found.extend(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], ["doc_id", "key"])

    kind = documents.schema["doc_id"].dataType
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        keys, T.StructType([T.StructField("doc_id", kind), T.StructField("key", T.BinaryType())]))


class LineRuns:
    """Levelled sorted runs of line keys in a shared folder.

    `index` lists the runs' paths by level. A later job that gets it goes on from there; runs that an index
    has named are never deleted here, so a job that fails can start again from the last index.
    """

    def __init__(self, space: Workspace, fanout: int = 4, index: list[list[str]] | None = None) -> None:
        self.space, self.fanout, self.made = space, fanout, 0
        self.levels = [list(level) for level in index or []]
        self._unnamed: dict[str, str] = {}

    def index(self) -> list[list[str]]:
        self._unnamed.clear()
        return [list(level) for level in self.levels]

    def _store(self, run: DataFrame, level: int) -> None:
        name = f"run-{self.made}"
        self.made += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.space.write(run.sortWithinPartitions("key"), name)
        path = f"{self.space.folder}/{name}"
        self._unnamed[path] = name
        self.levels[level].append(path)

    def _open(self, paths: list[str]) -> list[DataFrame]:
        return [self.space.spark.read.parquet(path) for path in paths]

    @staticmethod
    def _merged(runs: Iterable[DataFrame]) -> DataFrame:
        runs = list(runs)
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key) rows; a document's lines must all come in one batch."""
        per_doc = lines.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
        self._store(per_doc.groupBy("key").agg(F.count("one").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            old, self.levels[level] = self.levels[level], []
            self._store(self._merged(self._open(old)), level + 1)
            for path in old:
                if path in self._unnamed:
                    self.space.drop(self._unnamed.pop(path))
            level += 1

    def held(self, min_docs: int) -> DataFrame:
        """Keys that at least `min_docs` documents hold, with the document that keeps the line."""
        runs = self._open([path for level in self.levels for path in level])
        return self.space.write(self._merged(runs).where(F.col("n_docs") >= min_docs).drop("n_docs"), f"held-{self.made}")


def remove_repeated_lines(documents: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Documents without the lines that at least `min_docs` documents hold; the largest doc_id keeps them.

    Adds `n_lines` (lines before) and `n_dropped`. `batches` only sets how many runs the corpus arrives in.
    """
    space = Workspace(documents.sparkSession, "line-dedup")
    lines = space.write(line_keys(documents, min_chars).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")), "lines")
    runs = LineRuns(space)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("doc_id", "key"))
    held = runs.held(min_docs)
    gone = lines.join(held, "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).select("doc_id", "key")
    return cut_lines(documents, gone, min_chars)


def remove_known_lines(documents: DataFrame, runs: LineRuns, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """A new batch without the lines that at least `min_docs` documents of earlier batches hold; then its lines join the runs.

    A document's rows must all come in one batch. Adds `n_lines` (lines before) and `n_dropped`.
    """
    lines = runs.space.write(line_keys(documents, min_chars), f"lines-{runs.made}")
    if not any(runs.levels):
        runs.add(lines)
        return cut_lines(documents, lines.limit(0), min_chars)
    held = runs.held(min_docs).hint("merge")
    runs.add(lines.join(held, "key", "left_anti"))  # keys that are held already need no further count
    return cut_lines(documents, lines.join(held, "key", "left_semi"), min_chars)


def cut_lines(documents: DataFrame, gone: DataFrame, min_chars: int) -> DataFrame:
    """Documents without the lines that (doc_id, key) rows name."""
    given = documents.drop("n_lines", "n_dropped")
    gone_id, gone_keys = unused(given, "gone_id"), unused(given, "gone")
    gone = gone.groupBy(F.col("doc_id").alias(gone_id)).agg(F.collect_set("key").alias(gone_keys))
    joined = given.join(gone, given["doc_id"].eqNullSafe(gone[gone_id]), "left").drop(gone_id)
    at, text_at = len(given.columns), given.columns.index("text")
    names = [*given.columns, "n_lines", "n_dropped"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, gone in zip(batch.column(text_at), batch.column(at)):
                text, gone = text.as_py(), gone.as_py()
                total = 1 if text is None else text.count("\n") + 1
                if gone and text is not None:
                    gone = set(gone)
                    lines = text.encode().split(b"\n")
                    kept = [x for x in lines if line_key(x, min_chars) not in gone]
                    text = b"\n".join(kept).decode()
                    dropped.append(total - len(kept))
                else:
                    dropped.append(0)
                texts.append(text)
                totals.append(total)
            columns = [*batch.columns[:at], pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
            columns[text_at] = pa.array(texts, batch.column(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, schema_with(given, n_lines=T.LongType(), n_dropped=T.LongType()))


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many lines it had, how many went, and the digest of what is left."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
