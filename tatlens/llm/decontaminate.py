"""Removal of benchmark passages from training texts.

All test items go into one generalised suffix automaton over their normalised
words. Each document streams through it; the longest matching length is tracked
at every word, so each occurrence of a window (`window` successive item words, or
a whole shorter item) is found. Matched spans are cut out, and a document whose
matched share exceeds `max_coverage` goes altogether.

A word is a run of digits, letters or non-ASCII characters; A-Z count as a-z. Only
stretches in which every pair of neighbouring words also stands in some item enter
the automaton; other words can't lie in a window. Items are grouped into parts of
at most about `part_bytes` of text; each part has its own automaton, is sent to the
executors by itself, and documents pass the parts one after the other.

Defined cases: null or wordless texts have no words and no hits; items without words
match nothing; repeated item rows count once by item_id, and an item with a null id
is cut but not listed; an empty item table leaves all texts as they are. Columns
of the input stay, except those named like a result column.
"""

from __future__ import annotations

import pickle
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatlens.llm.bytetext import ALPHANUMERIC, member, mix, slices, word_hashes, words
from tatlens.llm.tables import Workspace, read_table, share

HITS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class GrowingAutomaton:
    """States and transitions while items are added; a transition's key is `state << 32 | word number`."""

    def __init__(self) -> None:
        self.link, self.length = array("i", [-1]), array("i", [0])
        self.edges: dict[int, int] = {}
        #: By state: its newest transition; by transition: its word and the one of the same state before it.
        self.newest, self.word, self.before = array("i", [-1]), array("i"), array("i")

    def add(self, sequence: list[int]) -> None:
        """Add an item's word numbers."""
        last = 0
        for word in sequence:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the string that ends in state `last`; returns the new string's state."""
        known = self.edges.get(last << 32 | word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._state(self.length[last] + 1, 0)
        at = last
        while at >= 0 and (at << 32 | word) not in self.edges:
            self._connect(at, word, new)
            at = self.link[at]
        if at >= 0:
            target = self.edges[at << 32 | word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, target, word)
        return new

    def _state(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.newest.append(-1)
        return len(self.link) - 1

    def _connect(self, state: int, word: int, target: int) -> None:
        self.edges[state << 32 | word] = target
        self.word.append(word)
        self.before.append(self.newest[state])
        self.newest[state] = len(self.word) - 1

    def _split(self, at: int, target: int, word: int) -> int:
        """Give the strings of `target` that are no longer than those of `at` plus a word their own state."""
        short = self._state(self.length[at] + 1, self.link[target])
        edge = self.newest[target]
        while edge >= 0:
            self._connect(short, self.word[edge], self.edges[target << 32 | self.word[edge]])
            edge = self.before[edge]
        self.link[target] = short
        while at >= 0 and self.edges.get(at << 32 | word) == target:
            self.edges[at << 32 | word] = short
            at = self.link[at]
        return short


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences, with the windows that end in each state, in flat arrays."""

    def __init__(self, items: Iterable[tuple[Any, np.ndarray]], window: int) -> None:
        items = [(item, hashes) for item, hashes in items if len(hashes)]
        self.items = [item for item, _ in items]
        none = np.zeros(0, np.uint64)
        self.vocabulary = np.unique(np.concatenate([none, *(h for _, h in items)]))
        grown = GrowingAutomaton()
        for _, hashes in items:
            grown.add(np.searchsorted(self.vocabulary, hashes).tolist())
        self.link, self.length = grown.link, grown.length
        ends, sizes, owners = array("i"), array("i"), array("i")
        for number, (_, hashes) in enumerate(items):
            size, state = min(window, len(hashes)), 0
            for i, word in enumerate(np.searchsorted(self.vocabulary, hashes).tolist()):
                state = grown.edges[state << 32 | word]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    ends.append(at)
                    sizes.append(size)
                    owners.append(number)
        keys = np.fromiter(grown.edges.keys(), np.int64, len(grown.edges))
        targets = np.fromiter(grown.edges.values(), np.int32, len(grown.edges))
        del grown
        order = np.argsort(keys)
        #: Transitions by key, and the states that they lead to.
        self.keys, self.targets = array("q", keys[order].tobytes()), array("i", targets[order].tobytes())
        found = np.unique(np.array([ends, sizes, owners], np.int32).reshape(3, -1), axis=1)
        #: Windows by state: those of state s stand from `first[s]` to `first[s + 1]`.
        self.sizes, self.owners = array("i", found[1].tobytes()), array("i", found[2].tobytes())
        self.first = array("i", np.searchsorted(found[0], np.arange(len(self.link) + 1)).astype(np.int32).tobytes())
        #: The nearest state with windows, the state itself included, going up by links.
        self.above = array("i", [-1]) * len(self.link)
        for state in np.argsort(np.asarray(self.length), kind="stable")[1:].tolist():
            self.above[state] = state if self.first[state] < self.first[state + 1] else self.above[self.link[state]]
        self.pairs = np.unique(np.concatenate([none, *(mix(h[:-1] * np.uint64(3) + h[1:]) for _, h in items)]))
        self.shortest = min((min(window, len(h)) for _, h in items), default=1)
        self.single = np.unique(np.asarray([h[0] for _, h in items if min(window, len(h)) == 1], np.uint64))

    def after(self, state: int, word: int) -> int:
        """The state that a word leads to, 0 if none."""
        key = state << 32 | word
        at = bisect_left(self.keys, key)
        return self.targets[at] if at < len(self.keys) and self.keys[at] == key else 0

    def matches(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Word ranges of all windows in the sequence, overlapping ones joined, and their items."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        if not len(self.vocabulary):
            return spans, found
        numbers = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(numbers, len(self.vocabulary) - 1)] == hashes
        state = length = 0
        for i, word in enumerate(np.where(known, numbers, len(self.vocabulary)).tolist()):
            following = self.after(state, word)
            while state and not following:
                state = self.link[state]
                length = self.length[state]
                following = self.after(state, word)
            state = following
            length = length + 1 if state else 0
            at, longest = self.above[state], 0
            while at >= 0:
                for k in range(self.first[at], self.first[at + 1]):
                    if self.sizes[k] <= length:
                        longest = max(longest, self.sizes[k])
                        found.add(self.owners[k])
                at = self.above[self.link[at]]
            if longest:
                start = i + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, {self.items[number] for number in found}

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Words that may lie in a window: those in a known pair with a neighbour, or items by themselves."""
        near = np.zeros(len(hashes), bool)
        if len(hashes) > 1 and len(self.pairs):
            pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
            known = member(pairs, self.pairs)
            near[:-1] |= known
            near[1:] |= known
        if len(self.single):
            near |= member(hashes, self.single)
        return near


def automata(benchmark: DataFrame, window: int, part_bytes: int) -> Iterator[SuffixAutomaton]:
    """One automaton for each part of the items."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        column = own["text"].combine_chunks()
        ids, found = own["item_id"].to_pylist(), []
        for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
            for texts in slices(chunk):
                hashes, ranges = word_hashes(texts, ALPHANUMERIC)
                found += [(ids[texts.first + i], hashes[ranges[i] : ranges[i + 1]]) for i in range(len(texts))]
        yield SuffixAutomaton(found, window)


def find_items(documents: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 16 << 20) -> DataFrame:
    """Documents with `n_words`, `hits` (joined word ranges inside windows) and `items` (ids of the items found)."""
    spark = documents.sparkSession
    given = documents.drop("n_words", "hits", "items")
    item_type = T.ArrayType(benchmark.schema["item_id"].dataType)
    found = given.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast(HITS), "items": F.array().cast(item_type)})
    text_at, width, schema = given.columns.index("text"), len(given.columns), found.schema
    names = found.columns
    space = Workspace(spark, "decontaminate")
    for part, automaton in enumerate(automata(benchmark, window, part_bytes)):
        if part:
            found = space.write(found, f"part-{part}")
        shared = share(spark, automaton)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own: SuffixAutomaton = pickle.loads(shared.value)
            for batch in batches:
                totals, hits, items = [], batch.column(width + 1).to_pylist(), batch.column(width + 2).to_pylist()
                for texts in slices(batch.column(text_at)):
                    hashes, ranges = word_hashes(texts, ALPHANUMERIC)
                    totals.append(np.diff(ranges))
                    near = own.candidates(hashes)
                    for i in np.unique(np.searchsorted(ranges, np.flatnonzero(near), side="right") - 1).tolist():
                        first, last = ranges[i], ranges[i + 1]
                        edges = np.flatnonzero(np.diff(np.concatenate(([False], near[first:last], [False]))))
                        spans, seen = [], set()
                        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                            if b - a >= own.shortest:
                                more, new = own.matches(hashes[first + a : first + b])
                                spans += [(a + x, a + y) for x, y in more]
                                seen |= new
                        if spans:
                            row = texts.first + i
                            hits[row] = joined([(h["start"], h["end"]) for h in hits[row]] + spans)
                            items[row] = sorted({*items[row], *(seen - {None})})
                columns = [*batch.columns[:width], pa.array(np.concatenate([np.zeros(0, np.int64), *totals]), pa.int64()),
                           pa.array(hits, batch.column(width + 1).type), pa.array(items, batch.column(width + 2).type)]
                yield pa.RecordBatch.from_arrays(columns, names)

        found = found.mapInArrow(search, schema)
    return found


def joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges in order, those that touch or overlap as one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def remove_items(documents: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Documents without the benchmark's passages; those covered beyond `max_coverage` go altogether."""
    found = find_items(documents, benchmark, window)
    size = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    kept = found.where(size <= max_coverage * F.col("n_words")).drop("n_words", "items")
    given = kept.drop("hits")
    text_at, hits_at, names = kept.columns.index("text"), kept.columns.index("hits"), given.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, out = batch.column(hits_at).to_pylist(), batch.column(text_at).to_pylist()
            for texts in slices(batch.column(text_at)):
                rows = [i for i in range(len(texts)) if hits[texts.first + i]]
                starts, ends, ranges = words(texts, ALPHANUMERIC) if rows else (None, None, None)
                for i in rows:
                    pieces, at = [], texts.bounds[i]
                    for hit in hits[texts.first + i]:
                        pieces.append(texts.data[at : starts[ranges[i] + hit["start"]]].tobytes())
                        at = ends[ranges[i] + hit["end"] - 1]
                    pieces.append(texts.data[at : texts.bounds[i + 1]].tobytes())
                    out[texts.first + i] = b"".join(pieces).decode()
            columns = [c for k, c in enumerate(batch.columns) if k != hits_at]
            columns[names.index("text")] = pa.array(out, batch.column(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return kept.mapInArrow(cut, given.schema)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items it holds."""
    found = find_items(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
