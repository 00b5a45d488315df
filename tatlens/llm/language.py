"""Language identification of mixed-language text.

Each word is scored per language by the byte trigrams of its letters; the script
of a word (by Unicode range) rules out languages that hardly use it. A Viterbi
pass over a document's words with a penalty for each switch labels spans; the
language with the most words is the document's. Trigram counts come from all
labelled documents.

Most documents have one language throughout. If no run of words favours another
language by more than half the penalty, staying is the best path, which is tested
for all documents of a slice at once; only the rest walk word by word.

Defined cases: a null text or one without letters is `und` with score 0; without
any labelled document every text is `und`; repeated rows get the same result.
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

from tatlens.llm.bytetext import Texts, byte_set, slices, words
from tatlens.llm.tables import read_table, remainder, schema_with, share, small_batches

LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
BUCKETS = 1 << 16
#: Scripts by the first byte of their characters in UTF-8: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic and Thai, Kana, Han, Hangul.
SCRIPTS = ((0x00, 0xCD), (0xCE, 0xCF), (0xD0, 0xD4), (0xD6, 0xD7), (0xD8, 0xDF), (0xE0, 0xE2), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xF7))
SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType()),
                                  T.StructField("lang", T.StringType())]))


def _trigram_codes() -> np.ndarray:
    fold = np.where(LETTERS, np.arange(256), 0).astype(np.uint32)
    fold[0x41:0x5B] = fold[0x61:0x7B]
    return np.stack([(fold * np.uint32(m)) >> np.uint32(s) for m, s in ((2654435761, 0), (2246822519, 0), (3266489917, 0))])


TRIGRAMS = _trigram_codes()


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that end at each position; letters fold A-Z, all else is one blank."""
    padded = np.concatenate((np.zeros(2, np.uint8), data))
    return (TRIGRAMS[0][padded[:-2]] ^ TRIGRAMS[1][padded[1:-1]] ^ TRIGRAMS[2][padded[2:]]) >> np.uint32(16)


def scripts(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """The highest script among each word's characters."""
    of_byte = np.zeros(256, np.uint8)
    for i, (low, high) in enumerate(SCRIPTS):
        of_byte[low : high + 1] = i
    return np.maximum.reduceat(of_byte[texts.data], starts) if len(starts) else np.zeros(0, np.uint8)


@dataclass
class LanguageModel:
    """Log-probabilities of trigrams per language, and the languages that each script allows."""

    langs: list[str]
    trigrams: np.ndarray
    allowed: np.ndarray
    penalty: float = 24.0
    most: float = 8.0

    def word_scores(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per word and language, how much likelier the word is than in the average language, up to a limit."""
        grams = trigrams(texts.data)
        out = np.empty((len(starts), len(self.langs)))
        for k, table in enumerate(self.trigrams):
            total = np.concatenate(([0.0], np.cumsum(table[grams])))
            out[:, k] = total[ends] - total[starts]
        out -= out.mean(axis=1, keepdims=True)
        np.clip(out, -self.most, self.most, out=out)
        return np.where(self.allowed[scripts(texts, starts)], out, -2 * self.most)

    def paths(self, scores: np.ndarray, ranges: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per document the starts of its spans and their languages."""
        sums = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)))
        best = (sums[ranges[1:]] - sums[ranges[:-1]]).argmax(axis=1)
        sizes = np.diff(ranges)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        gain = np.zeros(len(sizes))
        full = np.flatnonzero(sizes)
        if len(full):
            own = scores[np.arange(len(scores)), best[doc]]
            apart = 4 * self.most * (len(scores) + 1)
            for k in range(scores.shape[1]):
                more = scores[:, k] - own
                total = np.cumsum(more) - apart * doc
                least = np.minimum.accumulate(total - more)
                gain[full] = np.maximum(gain[full], np.maximum.reduceat(total - least, ranges[:-1][full]))
        out = [(np.zeros(1, np.int64), np.asarray([b])) for b in best]
        for i in np.flatnonzero(gain > self.penalty / 2).tolist():
            out[i] = self.walk(scores[ranges[i] : ranges[i + 1]])
        return out

    def walk(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best path over one document's words."""
        kinds = range(scores.shape[1])
        value, back = [0.0] * len(kinds), []
        for row in scores.tolist():
            top = max(kinds, key=value.__getitem__)
            limit = value[top] - self.penalty
            back.append([k if value[k] >= limit else top for k in kinds])
            value = [max(v, limit) + x for v, x in zip(value, row)]
        path = np.empty(len(scores), np.int64)
        at = max(kinds, key=value.__getitem__)
        for i in range(len(back) - 1, -1, -1):
            path[i] = at
            at = back[i][at]
        starts = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
        return starts, path[starts]


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Count trigrams and scripts over all documents with a text and a language."""
    given = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    langs = [row["lang"] for row in given.select("lang").distinct().orderBy("lang").collect()]
    width = BUCKETS + len(SCRIPTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(langs), width), np.int64)
        place = {lang: k for k, lang in enumerate(langs)}
        for batch in batches:
            own = np.asarray([place[x] for x in batch.column(1).to_pylist()], np.int64)
            for texts in slices(batch.column(0)):
                lang = own[texts.first : texts.first + len(texts)]
                starts, _, ranges = words(texts, LETTERS)
                grams, letter, script = trigrams(texts.data), LETTERS[texts.data], scripts(texts, starts)
                of_byte, of_word = np.repeat(lang, np.diff(texts.bounds)), np.repeat(lang, np.diff(ranges))
                for k in np.unique(lang).tolist():
                    totals[k, :BUCKETS] += np.bincount(grams[letter & (of_byte == k)], minlength=BUCKETS)
                    totals[k, BUCKETS:] += np.bincount(script[of_word == k], minlength=len(SCRIPTS))
        lang, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(totals[lang, bucket])], ["lang", "bucket", "n"])

    counts = np.zeros((len(langs), width))
    if langs:
        found = given.select("text", "lang").mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(
            F.sum("n").alias("n")).toArrow()
        counts[found["lang"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    grams, script = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    used = script > 0.001 * script.sum(axis=1, keepdims=True)
    allowed = np.where(used.any(axis=0), used, True).T if langs else np.ones((len(SCRIPTS), 0), bool)
    return LanguageModel(langs, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), allowed)


def has_letter(raw: bytes) -> bool:
    return any(c.isalpha() for c in raw.decode("utf-8", "replace"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents with `lang_pred`, `score` (0 to 1) and `lang_spans`, word ranges with one language each."""
    shared = share(documents.sparkSession, model)
    given = documents.drop("lang_pred", "score", "lang_spans")
    text_at, names = given.columns.index("text"), [*given.columns, "lang_pred", "score", "lang_spans"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: LanguageModel = pickle.loads(shared.value)
        ascii_letter = LETTERS & (np.arange(256) < 0x80)
        for batch in batches:
            langs, sure, spans = [], [], []
            for texts in slices(batch.column(text_at)) if own.langs else []:
                starts, ends, ranges = words(texts, LETTERS)
                scores = own.word_scores(texts, starts, ends)
                plain = np.concatenate(([0], np.cumsum(ascii_letter[texts.data])))[texts.bounds]
                for i, (first, kinds) in enumerate(own.paths(scores, ranges)):
                    size = int(ranges[i + 1] - ranges[i])
                    if not size or plain[i] == plain[i + 1] and not has_letter(texts.raw(i)):
                        langs.append("und")
                        sure.append(0.0)
                        spans.append([])
                        continue
                    sizes = np.diff(np.append(first, size))
                    total = np.bincount(kinds, sizes, len(own.langs))
                    top = int(total.argmax())
                    sums = scores[ranges[i] : ranges[i + 1]].sum(axis=0)
                    odds = np.exp(np.minimum(sums - sums[top], 0.0)).sum()
                    langs.append(own.langs[top])
                    sure.append(float(total[top] / size / odds))
                    spans.append([{"first_word": int(a), "end_word": int(a + n), "lang": own.langs[k]}
                                  for a, n, k in zip(first, sizes, kinds)])
            if not own.langs:
                langs, sure, spans = ["und"] * len(batch), [0.0] * len(batch), [[]] * len(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(sure, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("lang", pa.string())])))], names)

    return given.mapInArrow(identify, schema_with(given, lang_pred=T.StringType(), score=T.DoubleType(), lang_spans=SPANS))


def language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the predicted language, learnt from four fifths of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    small_batches(spark)
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
