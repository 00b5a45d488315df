"""From raw documents to a training mix: drop toxic texts, shared lines, near copies and benchmark passages, then mix sources.

Every stage takes the documents that the one before it wrote, and returns documents with the same
columns; `n_chars` follows the text where a stage cuts it. Documents without text pass every stage
but the mix, which takes them as often as their source's rate says; an empty table stays empty; extra
columns of any name stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatlens.llm.decontaminate import remove_items
from tatlens.llm.jaccard_join import one_of_each
from tatlens.llm.labelled import labelled_sample, text_sample
from tatlens.llm.line_dedup import remove_repeated_lines
from tatlens.llm.mixing import mix_sources, repeat_documents
from tatlens.llm.tables import Workspace, read_table
from tatlens.llm.toxicity import fit_toxicity, score_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: What the operators work with.
OWN = ("doc_id", "text", "source")


def keeping_columns(stage: Stage) -> Stage:
    """A stage whose operator sees only the columns it works with; the others travel in one struct, so no name can clash."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN]
        packed = docs.select(*[c for c in docs.columns if c in OWN],
                             F.struct(*([docs[f"`{c}`"] for c in others] or [F.lit(0)])).alias("others"))
        return stage(spark, packed, sf_dir).select(*[F.col(c if c in OWN else f"others.`{c}`") for c in docs.columns])

    return run_stage


def measured(documents: DataFrame) -> DataFrame:
    """Documents with `n_chars` counted anew for texts that are there."""
    others = documents.schema["others"].dataType
    if "n_chars" not in others.names:
        return documents
    counted = F.coalesce(F.length("text").cast(others["n_chars"].dataType), F.col("others.n_chars"))
    return documents.withColumn("others", F.col("others").withField("n_chars", counted))


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier scores under 0.5; it learns from the labels of these documents."""
    space = Workspace(spark, "toxicity")
    sample = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", F.lit(True), 20000, space)
    return score_toxicity(docs, fit_toxicity(sample, space, text_sample(docs, F.lit(True), 20000))).where("score < 0.5")


@keeping_columns
def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that three or more documents share, but for one document each."""
    return measured(remove_repeated_lines(docs))


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


@keeping_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items; documents that mostly consist of them go."""
    return measured(remove_items(docs, read_table(spark, sf_dir, "benchmark")))


@keeping_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights."""
    return repeat_documents(mix_sources(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written before the next one starts."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = space.write(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
