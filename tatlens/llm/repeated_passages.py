"""Removal of every passage of `length` bytes that also starts somewhere else.

The text is a string of positions, each the start of a window of `length` bytes. Sorting
all of them would take many times the corpus in shuffle files, so windows are compared
through sampled positions: the smallest hash of `core` bytes inside a window picks its
sample, which depends on content only, so equal windows pick equal samples. Neighbouring
windows with one sample form a run. The sample's hash is the run's name, and
- a name that occurs once has no repeated window;
- runs with one name whose whole stretch of text is equal are repeated as a whole;
- only the remaining runs, at the edges of repeats, are compared window by window, one run
  for each different stretch.
So every byte is judged exactly (up to 64-bit hashes), while about one row per 100 bytes is
shuffled. Texts are shuffled once, for the windows at the edges and the final cut alike.

Defined cases: a null text has no bytes; texts shorter than `length` stay whole; repeated rows
are documents of their own, so their windows repeat; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tatlens.llm.bytetext import Texts, mix, powers, prefix_hash, slices, span_hash
from tatlens.llm.tables import Workspace, read_table


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each `width` neighbours."""
    count = len(x) - width + 1
    padded = np.concatenate((x, np.full(-len(x) % width, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def runs(texts: Texts, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one sample: document, first window in it, number of windows, name, hash of the whole stretch."""
    size = len(texts.data)
    if size < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hash(texts.data)
    names = mix((prefix[core:] - prefix[:-core]) * powers(size + 1, down=True)[: size - core + 1])
    bits = np.uint64(size.bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    picked = (sliding_least((names & ~low) | np.arange(len(names), dtype=np.uint64), length - core + 1) & low).astype(np.int64)
    valid = np.zeros(len(picked) + 1, np.int64)
    whole = np.diff(texts.bounds) >= length
    np.add.at(valid, texts.bounds[:-1][whole], 1)
    np.add.at(valid, texts.bounds[1:][whole] - length + 1, -1)
    picked[np.cumsum(valid[:-1]) == 0] = -1
    starts = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
    ends = np.append(starts[1:], len(picked))
    good = picked[starts] >= 0
    starts, ends = starts[good], ends[good]
    doc = np.searchsorted(texts.bounds, starts, side="right") - 1
    return doc, starts - texts.bounds[doc], ends - starts, names[picked[starts]], span_hash(prefix, starts, ends - 1 + length)


def run_table(documents: DataFrame, length: int, core: int) -> DataFrame:
    """All runs of (doc, text) rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in slices(batch.column(1), 1 << 20):
                doc, start, count, name, stretch = runs(texts, length, core)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[texts.first + doc]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(name.view(np.int64)), pa.array(stretch.view(np.int64))], ["doc", "start", "n", "name", "stretch"])

    return documents.mapInArrow(find, "doc long, start int, n int, name long, stretch long")


def remove_repeated_passages(documents: DataFrame, length: int = 400, core: int = 240) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes that are left."""
    spark = documents.sparkSession
    space = Workspace(spark, "repeated-passages")
    given = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text"))
    table = space.write(run_table(given.select("doc", "text"), length, core), "runs")
    names = space.write(table.groupBy("name").agg(
        F.count(F.lit(1)).alias("times"), (F.min("stretch") == F.max("stretch")).alias("alike")).where(F.col("times") > 1).drop("times"), "names")
    members = space.write(table.join(names, "name"), "members")
    space.drop("runs")
    mixed = members.where(~F.col("alike"))
    stretches = space.write(mixed.groupBy("name", "stretch").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "start", "n")).alias("one")), "stretches")
    spans = F.struct("start", (F.col("start") + F.col("n") - 1 + length).alias("end")).alias("span")
    whole = members.where("alike").select("doc", spans).unionByName(
        mixed.join(space.write(stretches.where(F.col("times") > 1).select("name", "stretch"), "repeated"), ["name", "stretch"]).select("doc", spans))
    edges = stretches.select("one.*").groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(2)):
                prefix, docs, starts = prefix_hash(texts.data), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for i in range(len(texts)):
                    for run in batch.column(3)[texts.first + i].as_py():
                        starts.append(np.arange(run["start"], run["start"] + run["n"]) + texts.bounds[i])
                        docs.append(np.full(run["n"], i))
                doc, start = np.concatenate(docs), np.concatenate(starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).take(pa.array(texts.first + doc)), pa.array((start - texts.bounds[doc]).astype(np.int32)),
                    pa.array(span_hash(prefix, start, start + length).view(np.int64))], ["doc", "start", "window"])

    windows = given.join(edges, "doc").select("doc_id", "doc", "text", "runs").mapInArrow(expand, "doc long, start int, window long")
    again = windows.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("window"))).where(F.col("times") > 1).select(
        "doc", F.struct("start", (F.col("start") + length).alias("end")).alias("span"))
    gone = whole.unionByName(again).groupBy("doc").agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, count, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                merged = joined(found.values) if found.is_valid else []
                pieces, at = [], 0
                for start, end in merged:
                    pieces.append(text[at:start])
                    at = end
                kept.append(b"".join([*pieces, text[at:]]))
                removed.append(len(text) - len(kept[-1]))
                count.append(len(merged))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.asarray(removed) + [len(k) for k in kept], pa.int64()), pa.array(removed, pa.int64()),
                pa.array(count, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return given.join(gone, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def joined(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Byte ranges in order, those that touch or overlap as one."""
    start, end = spans.field(0).to_numpy(), spans.field(1).to_numpy()
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
    return list(zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, how many went in how many places, and the digest of what is left."""
    found = remove_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
