"""Document quality from its lines, by a linear-chain conditional random field.

Every line is labelled good or bad from measures of itself and of the lines
around it. The field's forward-backward marginals say how likely each line is
good; weighted by length they give the share of good text, and a logistic curve
fitted on labelled documents turns that share into a score.

Only documents carry labels, so training starts with all lines of a document
labelled as it is, and then lets lines of bad documents that look good count as
good. Fitting uses a bounded sample of labelled documents (`max_rows`).

Defined cases: a null or empty text is one empty line and gets that line's score;
with labels of one kind only, or none, every score is their mean (0.5 without
any); repeated rows get the same score. Columns of the input stay, except those
named like a result column.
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

from tatlens.llm.bytetext import NOT_SPACE, Texts, byte_set, prefix_hash, slices, span_hash, words
from tatlens.llm.labelled import labelled_sample
from tatlens.llm.tables import Workspace, read_table, remainder, schema_with, share

#: Bytes counted in every line: capitals, small letters, digits, characters beyond ASCII, sentence marks, other marks.
KINDS = (
    byte_set((0x41, 0x5A)), byte_set((0x61, 0x7A)), byte_set((0x30, 0x39)), byte_set((0xC0, 0xFF)),
    np.isin(np.arange(256), list(b".,;:'\"()-")), np.isin(np.arange(256), list(b"!?|*#$%&@<>{}[]=+_/\\^~`")),
)
BLOCK = 1 << 20


def line_measures(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line its measures and its length in bytes; per document its range of lines."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate((texts.bounds[:-1], breaks + 1)), kind="stable")
    per_doc = np.searchsorted(breaks, texts.bounds[1:]) - np.searchsorted(breaks, texts.bounds[:-1]) + 1
    ranges = np.concatenate(([0], np.cumsum(per_doc)))
    ends = np.append(starts[1:] - 1, texts.bounds[-1])
    ends[ranges[1:] - 1] = texts.bounds[1:]
    size = np.maximum(ends - starts, 0)
    columns = [np.log1p(size)]
    for kind in KINDS:
        total = np.concatenate(([0], np.cumsum(kind[texts.data])))
        columns.append((total[ends] - total[starts]) / np.maximum(size, 1))
    first, last, _ = words(texts, NOT_SPACE)
    hashes = span_hash(prefix_hash(texts.data), first, last)
    again = np.zeros(len(hashes) + 1)
    if len(hashes) > 1:
        again[2:] = np.cumsum((hashes[1:] == hashes[:-1]) | np.append(False, hashes[2:] == hashes[:-2])[: len(hashes) - 1])
    a, b = np.searchsorted(first, starts), np.searchsorted(first, ends)
    count = b - a
    columns += [np.log1p(count), size / np.maximum(count, 1) / 10, (again[b] - again[np.minimum(a + 1, b)]) / np.maximum(count, 1)]
    stop = np.isin(texts.data[np.maximum(ends - 1, 0)], list(b".!?")) if len(texts.data) else np.zeros(len(ends), bool)
    columns += [stop & (size > 0), size == 0]
    own = np.stack(columns, axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[ranges[:-1]] = 0
    after[ranges[1:] - 1] = 0
    return np.hstack((own, own**2, before, after, np.ones((len(own), 1)))), size, ranges


def marginals(scores: np.ndarray, switch: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents side by side: each line's chance of 'good', and expected neighbour pairs.

    `scores` are log-odds of 'good' per line, `switch` log-potentials of neighbouring labels.
    """
    size = np.diff(ranges)
    order = np.argsort(-size, kind="stable")
    start, longest = ranges[:-1][order], int(size.max(initial=0))
    active = np.searchsorted(-size[order], -np.arange(1, longest + 1), side="right")
    node = np.exp(np.stack((-np.clip(scores, -30, 30) / 2, np.clip(scores, -30, 30) / 2), axis=1))
    move = np.exp(switch)
    ahead, behind = np.ones_like(node), np.ones_like(node)
    for t in range(longest):
        at = start[: active[t]] + t
        now = node[at] if t == 0 else node[at] * (ahead[at - 1] @ move)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        at = start[: active[t + 1]] + t
        after = node[at + 1] * behind[at + 1]
        both = ahead[at][:, :, None] * move * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = after @ move.T
        behind[at] = now / now.sum(axis=1, keepdims=True)
    good = ahead * behind
    return good[:, 1] / good.sum(axis=1), pairs


def neighbours(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Sums over neighbouring lines of the products of their label chances."""
    inner = np.ones(len(values), bool)
    inner[ranges[1:] - 1] = False
    at = np.flatnonzero(inner)
    left, right = values[at], values[at + 1]
    return np.asarray([[((1 - left) * (1 - right)).sum(), ((1 - left) * right).sum()], [(left * (1 - right)).sum(), (left * right).sum()]])


@dataclass
class LineField:
    """A fitted random field and the curve from the share of good text to a score."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    switch: np.ndarray
    curve: tuple[float, float]

    def share(self, measures: np.ndarray, size: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's length-weighted share of good text, and each line's chance of 'good'."""
        good, _ = marginals(((measures - self.center) / self.scale) @ self.weights, self.switch, ranges)
        weight = size + 1.0
        return np.add.reduceat(good * weight, ranges[:-1]) / np.add.reduceat(weight, ranges[:-1]), good

    def score(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * share, -30, 30)))


def ascend(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Follow a gradient with per-weight step sizes (Adam)."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return at


def fit_field(measures: np.ndarray, size: np.ndarray, ranges: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit the field on labelled documents in three rounds of line labels."""
    center, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-6
    center[-1], scale[-1] = 0, 1
    x, width = (measures - center) / scale, measures.shape[1]
    of_doc = np.repeat(labels.astype(float), np.diff(ranges))
    target, found = of_doc, np.zeros(width + 4)
    for steps in (80, 40, 40):
        truth = neighbours(target, ranges)

        def gradient(w: np.ndarray, target=target, truth=truth) -> np.ndarray:
            good, pairs = marginals(x @ w[:width], w[width:].reshape(2, 2), ranges)
            up = np.concatenate((x.T @ (target - good), (truth - pairs).ravel())) / len(x)
            return up - 1e-4 * w

        found = ascend(gradient, found, steps)
        good, _ = marginals(x @ found[:width], found[width:].reshape(2, 2), ranges)
        target = np.where(of_doc == 1, 1.0, good)
    field = LineField(center, scale, found[:width], found[width:].reshape(2, 2), (0.0, 0.0))
    share, _ = field.share(measures, size, ranges)
    spread = share.std() + 1e-6
    z = (share - share.mean()) / spread
    a, b = ascend(lambda w: np.asarray([(e := labels - 1 / (1 + np.exp(-(w[0] + w[1] * z)))).mean(), (e * z).mean() - 1e-3 * w[1]]),
                  np.zeros(2), 600, 0.05)
    field.curve = (float(a - b * share.mean() / spread), float(b / spread))
    return field


def fit_quality(sample: DataFrame) -> LineField | float:
    """Fit on (text, label) rows; their mean label if they don't hold both kinds."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in slices(batch.column(0), BLOCK):
                measures, size, ranges = line_measures(texts)
                rows += [np.column_stack((size, measures))[a:b].astype(np.float32).tobytes() for a, b in zip(ranges[:-1], ranges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["lines", "label"])

    found = sample.mapInArrow(measure, "lines binary, label int").toArrow()
    labels = found["label"].to_numpy()
    if len(set(labels.tolist())) < 2:
        return float(labels.mean()) if len(labels) else 0.5
    width = len(line_measures(Texts(0, np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0][0]) + 1
    docs = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, width) for x in found["lines"]]
    lines = np.concatenate(docs).astype(np.float64)
    return fit_field(lines[:, 1:], lines[:, 0], np.concatenate(([0], np.cumsum([len(d) for d in docs]))), labels)


def score_quality(documents: DataFrame, model: LineField | float) -> DataFrame:
    """Documents with `score` (likelihood of being good) and `good_lines`, each line's chance of being good."""
    shared = share(documents.sparkSession, model)
    given = documents.drop("score", "good_lines")
    text_at, names = given.columns.index("text"), [*given.columns, "score", "good_lines"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(shared.value)
        for batch in batches:
            scores, lines = [], []
            for texts in slices(batch.column(text_at), BLOCK):
                measures, size, ranges = line_measures(texts)
                if isinstance(own, float):
                    total, good = np.full(len(texts), own), np.full(len(size), own)
                else:
                    shares, good = own.share(measures, size, ranges)
                    total = own.score(shares)
                scores.append(total)
                lines += np.split(good.astype(np.float32), ranges[1:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores])),
                                              pa.array(lines, pa.list_(pa.float32()))], names)

    return given.mapInArrow(judge, schema_with(given, score=T.DoubleType(), good_lines=T.ArrayType(T.FloatType())))


def quality_scores(spark: SparkSession, sf_dir: str, max_rows: int = 8000) -> DataFrame:
    """Per document the likelihood that it is of good quality, learnt from two thirds of the labels."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 3) == 1
    sample = labelled_sample(documents, read_table(spark, sf_dir, "labels"), "quality", ~held_out, max_rows, Workspace(spark, "quality"))
    return score_quality(documents, fit_quality(sample)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
