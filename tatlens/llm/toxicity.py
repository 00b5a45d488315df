"""Toxicity by weak supervision.

Many simple voters look at a text: groups of insult words and patterns in their
use. A generative label model (two classes of vote vectors with one covariance)
estimates by expectation-maximisation how accurate each voter is and how voters
depend on each other, which gives every document a probability. A linear
classifier over single words then learns those probabilities and scores any text.

The voters' words are those that labelled documents tie to toxic text, in any
language, and those of a `lexicon` if the caller has one; beginnings of words count
like words. The label model judges unlabelled documents too, so the classifier
also learns insults that stand beside known ones but in no labelled text. Fitting
uses bounded samples of labelled and of all documents (`max_rows` each); words are
compared by hash, A-Z as a-z.

Defined cases: a null or wordless text gets the score of a text without any known
word; without toxic labels only the `lexicon` votes, and without that every text gets
one low score; repeated rows get the same score; an empty table gives an empty result.
Columns of the input stay, except those named like a result column.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.llm.bytetext import ALPHANUMERIC, FOLDED, Texts, member, prefix_hash, slices, span_hash, words
from tatlens.llm.labelled import labelled_sample, text_sample
from tatlens.llm.tables import Workspace, read_table, remainder, schema_with, share

#: Lengths in bytes of the word beginnings that count as terms of their own; they catch compounds and endings.
BEGINNINGS = (4, 5, 6)
GROUPS = 10


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the beginnings of longer ones, and per document its range of them."""
    starts, ends, ranges = words(texts, ALPHANUMERIC)
    prefix = prefix_hash(texts.data, FOLDED)
    found, size = [span_hash(prefix, starts, ends)], ends - starts
    for length in BEGINNINGS:
        part = span_hash(prefix, starts, np.minimum(starts + length, ends)) + np.uint64(length)
        found.append(np.where(size > length, part, found[0]))
    return np.stack(found, axis=1).ravel(), ranges * len(found)


def hashed(names: tuple[str, ...]) -> np.ndarray:
    """Ascending hashes of whole words."""
    return np.unique(terms(next(slices(pa.array([" ".join(names)]))))[0][:: 1 + len(BEGINNINGS)])


def counted(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per document its distinct terms and their counts."""
    for texts in slices(batch):
        hashes, ranges = terms(texts)
        for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
            yield np.unique(hashes[a:b], return_counts=True)


@dataclass
class Votes:
    """Groups of insult words; each group votes, and so do patterns over all of them."""

    words: np.ndarray
    group: np.ndarray

    def __call__(self, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One document's votes, 0 or 1 each: a word of the group; two, three, or five insults; a hundredth of all words."""
        known = member(own, self.words)
        hits, total = counts[known], int(counts[known].sum())
        votes = np.zeros(GROUPS + 6)
        votes[self.group[np.searchsorted(self.words, own[known])]] = 1
        votes[GROUPS + 1 :] = (total >= 2, total >= 3, total >= 5, len(hits) >= 3, total * 100 >= max(counts.sum(), 1))
        return votes


def label_model(votes: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias that turn a row of votes into the log odds of the positive class.

    Class means hold the voters' accuracies, the shared covariance their correlations.
    """
    chance = np.clip(votes.mean(axis=1) / max(votes.mean(axis=1).max(), 1e-9), 0.02, 0.98)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        high = chance @ votes / max(chance.sum(), 1e-9)
        low = (1 - chance) @ votes / max((1 - chance).sum(), 1e-9)
        a, b = votes - high, votes - low
        spread = ((a * chance[:, None]).T @ a + (b * (1 - chance)[:, None]).T @ b) / len(votes) + 0.02 * np.eye(votes.shape[1])
        weight = np.linalg.solve(spread, high - low)
        bias = float(np.log(share / (1 - share)) - (high + low) @ weight / 2)
        chance = logistic(votes @ weight + bias)
    return weight, bias


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class ToxicityModel:
    """A linear classifier over words: ascending hashes with their weights."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, own: np.ndarray, counts: np.ndarray) -> float:
        known = member(own, self.words)
        total = self.bias + float(np.log1p(counts[known]) @ self.weights[np.searchsorted(self.words, own[known])])
        return 1 / (1 + float(np.exp(-min(max(total, -30.0), 30.0))))


def linked_terms(sample: DataFrame, usual: float, space: Workspace, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Terms that stand mostly in toxic documents, ascending, and how surely each does.

    The measure is a likelihood ratio against the usual share of toxic documents; it must exceed
    what the best of all terms reaches by chance.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, labels = [d[0] for d in counted(batch.column(0))], batch.column(1).to_numpy()
            found, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *docs]), return_inverse=True)
            toxic = np.bincount(place, np.repeat(labels, [len(d) for d in docs]), len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(toxic), pa.array(
                np.bincount(place, minlength=len(found)))], ["term", "toxic", "total"])

    terms = space.write(sample.mapInArrow(tally, "term long, toxic double, total long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")), name)
    share = F.least(F.col("toxic") / F.col("total"), F.lit(1 - 1e-9))
    sure = F.col("total") * (share * F.log(share / usual) + (1 - share) * F.log((1 - share) / (1 - usual)))
    found = terms.where(F.col("toxic") >= 0.8 * F.col("total")).select("term", sure.alias("sure")).where(
        F.col("sure") >= float(np.log(max(terms.count(), 1)))).toArrow()
    term = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(term)
    return term[order], found["sure"].to_numpy()[order]


def fit_toxicity(sample: DataFrame, space: Workspace, pool: DataFrame | None = None, lexicon: tuple[str, ...] = ()) -> ToxicityModel:
    """Fit on (text, label) rows and on the texts of `pool`, by default those of the sample; a text that repeats counts once.

    Only votes and counts of insults come to the driver.
    """
    sample = space.write(sample.groupBy(F.xxhash64("text").alias("name")).agg(
        F.first("text").alias("text"), F.max("label").cast("double").alias("label")).drop("name"), "sample")
    texts = sample.select("text") if pool is None else space.write(
        pool.groupBy(F.xxhash64("text").alias("name")).agg(F.first("text").alias("text")).drop("name"), "pool")
    seeds, usual = hashed(lexicon) if lexicon else np.zeros(0, np.uint64), sample.agg(F.avg("label")).first()[0]
    strong, sure = linked_terms(sample, usual, space, "labelled-terms") if 0 < (usual or 0) < 1 else (seeds[:0], np.zeros(0))
    kept, first = np.unique(np.concatenate((strong, seeds)), return_index=True)
    if not len(kept):
        return ToxicityModel(kept, np.zeros(0), -2.5)
    voters = Votes(kept, np.concatenate((1 + np.argsort(np.argsort(-sure)) % GROUPS, np.zeros(len(seeds), np.int64)))[first])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = [voters(own, counts) for own, counts in counted(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(given, pa.list_(pa.float64()))], ["votes"])

    votes = texts.mapInArrow(vote, "votes array<double>").toArrow()["votes"]
    if not len(votes):
        return ToxicityModel(kept, np.full(len(kept), 2.0), -2.5)
    weight, bias = label_model(np.stack(votes.to_numpy()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.asarray([voters(own, counts) @ weight + bias for own, counts in counted(batch.column(0))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logistic(odds))], ["text", "label"])

    judged = space.write(texts.mapInArrow(judge, "text string, label double"), "judged")
    usual = judged.agg(F.avg("label")).first()[0]
    return fit_classifier(judged, np.union1d(kept, linked_terms(judged, usual, space, "judged-terms")[0]))


def fit_classifier(judged: DataFrame, known: np.ndarray) -> ToxicityModel:
    """Logistic regression of the labels, chances from 0 to 1, on the counts of the known terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = [], []
            for own, counts in counted(batch.column(0)):
                held = member(own, known)
                places.append(np.searchsorted(known, own[held]))
                values.append(np.log1p(counts[held]))
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.array(places, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.float64()))], ["label", "terms", "counts"])

    found = judged.mapInArrow(count, "label double, terms array<long>, counts array<double>").toArrow()
    docs, chance = len(found), found["label"].to_numpy()
    column = np.concatenate(found["terms"].to_numpy()).astype(np.int64)
    value = np.concatenate(found["counts"].to_numpy())
    row = np.repeat(np.arange(docs), [len(x) for x in found["terms"].to_numpy()])
    weights, bias = np.zeros(len(known)), -2.0
    square = np.full(len(known) + 1, 1e-8)
    for _ in range(400):
        error = chance - logistic(bias + np.bincount(row, value * weights[column], docs))
        up = np.append(np.bincount(column, error[row] * value, len(known)) / docs - 1e-5 * weights, error.mean())
        square += up * up
        step = 0.3 * up / np.sqrt(square)
        weights, bias = weights + step[:-1], bias + step[-1]
    return ToxicityModel(known, weights, float(bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Documents with `score`, how likely the text is toxic."""
    shared = share(documents.sparkSession, model)
    given = documents.drop("score")
    text_at, names = given.columns.index("text"), [*given.columns, "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: ToxicityModel = pickle.loads(shared.value)
        for batch in batches:
            scores = np.zeros(len(batch))
            for texts in slices(batch.column(text_at)):
                hashes, ranges = terms(texts)
                at = np.flatnonzero(member(hashes, own.words))
                cut = np.searchsorted(at, ranges)
                for i in range(len(texts)):
                    scores[texts.first + i] = own.score(*np.unique(hashes[at[cut[i] : cut[i + 1]]], return_counts=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names)

    return given.mapInArrow(judge, schema_with(given, score=T.DoubleType()))


def toxicity_scores(spark: SparkSession, sf_dir: str, max_rows: int = 20000) -> DataFrame:
    """Per document the likelihood that it is toxic, learnt from four fifths of the labels."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 0
    space = Workspace(spark, "toxicity")
    sample = labelled_sample(documents, read_table(spark, sf_dir, "labels"), "toxic", ~held_out, max_rows, space)
    pool = text_sample(documents, ~held_out, max_rows)
    return score_toxicity(documents, fit_toxicity(sample, space, pool)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
