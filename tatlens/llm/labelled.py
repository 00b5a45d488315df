"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatlens.llm.tables import Workspace


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int,
                    space: Workspace) -> DataFrame:
    """About `max_rows` documents with their 0/1 label, as (text, label), chosen by a hash of their id.

    `usable` says of a doc_id whether its label may be learnt from. Of several
    labels of one document the larger counts. The chosen labels are written
    first; being that few, they reach the documents without a shuffle of texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = space.write(known.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
                         .coalesce(1), f"sample-{label}")
    return documents.select("doc_id", "text").join(picked, "doc_id").select("text", "label")


def text_sample(documents: DataFrame, usable: Column, max_rows: int) -> DataFrame:
    """About `max_rows` texts of the usable documents, chosen by a hash of their id."""
    known = documents.where(usable & F.col("text").isNotNull())
    share = min(1.0, max_rows / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 40)) < int(share * (1 << 40))).select("text")
