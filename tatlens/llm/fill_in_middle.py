"""Fill-in-the-middle training texts: cut a document in three and move the middle to the end.

Cuts are drawn in characters, but texts are stored as UTF-8, where a character may take several bytes. Only those
characters are indexed: their positions, and how many bytes they take beyond the first. A cut in characters becomes one in
bytes by adding the excess of the indexed characters before it, found by binary search; a text that is all ASCII has an
empty index and needs arithmetic only. Cuts drawn in bytes (`unit="bytes"`) go the other way and move back to the start of
the character they fall into.

Every document's draws depend on its doc_id and the seed alone. Texts that contain a marker stay plain, so the original
can always be told from the result (`restored`).

Defined cases: a null text counts as empty and comes out empty; empty texts stay plain; a null doc_id draws as an empty id;
rows that repeat a doc_id draw alike; an empty table gives an empty result; input columns named like a result column make way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.llm.bytetext import Texts, slices
from tatlens.llm.tables import read_table, schema_with, small_batches

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


@dataclass
class Exceptions:
    """The characters of some texts that take more than one byte: where they start, and the excess bytes up to each."""

    at: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Exceptions:
        at = np.flatnonzero(data >= 0xC0)
        lead = data[at]
        return cls(at, np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)))))

    def characters(self, offset: np.ndarray) -> np.ndarray:
        """Number of characters before byte offsets that are starts of characters."""
        return offset - self.excess[np.searchsorted(self.at, offset)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        """Byte offsets of characters, given by their number."""
        return character + self.excess[np.searchsorted(self.at - self.excess[:-1], character)]

    def starts(self, offset: np.ndarray) -> np.ndarray:
        """Any byte offsets, moved back to the start of the character they fall into."""
        before = np.searchsorted(self.at, offset, side="right") - 1
        if not len(self.at):
            return offset
        start = self.at[np.maximum(before, 0)]
        width = 1 + self.excess[np.maximum(before, 0) + 1] - self.excess[np.maximum(before, 0)]
        return np.where((before >= 0) & (offset < start + width), start, offset)


def cuts(texts: Texts, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of characters, and its two cuts in characters and in bytes (ascending, from the text's start)."""
    index, begin, end = Exceptions.of(texts.data), texts.bounds[:-1, None], texts.bounds[1:, None]
    first, last = index.characters(begin), index.characters(end)
    if unit == "bytes":
        offset = index.starts(begin + np.sort(draws % (end - begin + 1), axis=1))
        return (last - first)[:, 0], index.characters(offset) - first, offset - begin
    character = np.sort(draws % (last - first + 1), axis=1)
    return (last - first)[:, 0], character, index.bytes(first + character) - begin


def fill_in_middle(documents: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1, markers: tuple[str, str, str] = MARKERS,
                   unit: str = "characters") -> DataFrame:
    """Documents with `text` rearranged, and n, form, prefix_chars and middle_chars (null for plain texts).

    `rate` percent of the texts are rearranged, `suffix_first` percent of those with the suffix before the prefix (form
    `spm`, else `psm`). Markers must start with a character that none of them holds elsewhere.
    """
    if unit not in ("characters", "bytes"):
        raise ValueError(f"unit must be characters or bytes, not {unit!r}")
    if not all(markers) or any(m[0] in other[1:] for m in markers for other in markers) or len(set(markers)) < 3:
        raise ValueError("markers must differ and start with a character that none of them holds elsewhere")
    small_batches(documents.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | reduce(Column.__or__, [F.contains(text, F.lit(m)) for m in markers]) | (F.get(draw, F.lit(2)) % 100 >= rate)
    form = F.when(plain, "plain").when(F.get(draw, F.lit(3)) % 100 < suffix_first, "spm").otherwise("psm")
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n", "form", "prefix_chars", "middle_chars")]
    ready = documents.select(*others, text.alias("text"), form.alias("form"), draw.alias("_draws"))
    result = T.StructType([*schema_with(documents.select(*others), text=T.StringType(), form=T.StringType()).fields, T.StructField("n", T.LongType()),
                           T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())])
    p, s, m = (x.encode() for x in markers)
    texts_at, names = len(others), result.names

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(texts_at)):
                part = batch.slice(texts.first, len(texts))
                kinds = part.column(texts_at + 1).to_pylist()
                draws = part.column(texts_at + 2).flatten().to_numpy().reshape(-1, 4)[:, :2]
                n, character, offset = cuts(texts, draws, unit)
                out = []
                for i, kind in enumerate(kinds):
                    raw, (a, b) = texts.raw(i), offset[i]
                    out.append(raw if kind == "plain" else b"".join(
                        (p, raw[:a], s, raw[b:], m, raw[a:b]) if kind == "psm" else (s, raw[b:], p, raw[:a], m, raw[a:b])))
                moved = pa.array([k != "plain" for k in kinds])
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:texts_at], pa.array(out, pa.binary()).cast(pa.string()), part.column(texts_at + 1), pa.array(n),
                    *(pa.array(x, mask=~np.asarray(moved)) for x in (character[:, 0], character[:, 1] - character[:, 0]))], names)

    return ready.mapInArrow(rearrange, result)


def restored(text: str = "text", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of a rearranged one."""
    p, s, m = markers

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(text, start, -1), end, 1)

    middle = F.substring_index(text, m, -1)
    return F.when(F.col(form) == "psm", F.concat(between(p, s), middle, between(s, m))).when(
        F.col(form) == "spm", F.concat(between(p, m), middle, between(s, p))).otherwise(F.col(text))


def fill_in_middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the form and cuts it got, with digests of the rearranged text and of the original rebuilt from it."""
    made = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(), 256).alias("restored_sha256"))
