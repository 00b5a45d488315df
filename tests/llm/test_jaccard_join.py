"""The similarity join against brute force; all texts here are made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tatlens.llm.jaccard_join import apart_keys, candidates, joined_labels, leading_slices, one_of_each, shingle_table, similar_documents
from tatlens.llm.tables import Workspace

#: The largest hash.
TOP = np.iinfo(np.uint64).max


def edited(base: list[str], changes: int, draw) -> str:
    words = list(base)
    for i in draw.choice(len(words), changes, replace=False):
        words[i] = f"x{draw.integers(1 << 40)}"
    return " ".join(words)


def brute_force(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        own = text.lower().split()
        sets[i] = {tuple(own[k : k + words]) for k in range(max(len(own) - words + 1, 1))} if own else set()
    label = {i: i for i in texts}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: top(i) for i in texts}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, words, percent):
    """Groups of edited copies around the threshold, of texts from 2 to 900 words, and texts without words."""
    draw = np.random.default_rng(words)
    texts, at = {0: "", 1: " ", 2: "one two"}, 3
    for size in (2, 4, 9, 20, 60, 150, 400, 900):
        base = [f"w{x}" for x in draw.integers(0, 4000, size)]
        for changes in range(12):
            texts[at] = edited(base, min(int(changes * size / 250), size), draw)
            at += 1
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_documents(frame, words, percent / 100).collect()}
    assert found == brute_force(texts, words, percent)
    assert len(set(found.values())) < len(texts)


def test_pairs_stay_few_among_texts_that_are_alike_but_not_linked(spark):
    """Two edits of one text share about 70 of 100 shingles: nearly every slice is shared by many, and no pair is linked."""
    draw = np.random.default_rng(9)
    base = [f"w{x}" for x in range(300)]
    frame = spark.createDataFrame([(i, edited(base, 11, draw)) for i in range(800)], "doc_id long, text string")
    space = Workspace(spark, "few-pairs")
    nodes = space.write(shingle_table(frame, 5, 0.8), "nodes")
    held = apart_keys(nodes.select(F.explode("keys").alias("key"), "node"), None, space, "all")
    assert candidates(held, nodes, 0.8, every=True).count() < 800


def test_unrelated_sets_share_no_key():
    """Slices that are empty in both sets do not make them candidates."""
    draw = np.random.default_rng(4)
    keys = np.concatenate([leading_slices(np.sort(draw.integers(0, TOP, size, np.uint64)), Fraction(4, 5)) for size in range(300, 700)])
    assert len(np.unique(keys)) == len(keys)


def test_common_shingles_lose_no_link():
    """Sets of which a part, nearly all or all shingles are common still meet those that are alike enough."""
    draw, limit = np.random.default_rng(6), Fraction(4, 5)
    for size in (3, 10, 40, 300):
        for shared in (0.0, 0.3, 0.9, 1.0):
            one = draw.integers(0, TOP, size, np.uint64)
            other = np.append(one[: size - size // 10], draw.integers(0, TOP, size // 10, np.uint64))
            common = one[: int(size * shared)]
            one, other = np.sort(one), np.sort(other)
            keys = [leading_slices(x, limit, x[~np.isin(x, common)]) for x in (one, other)]
            assert len(np.intersect1d(*keys))


def test_later_links_join_whole_components(spark):
    space = Workspace(spark, "joined-labels")
    first, later = (spark.createDataFrame(rows, "a long, b long") for rows in ([(1, 2), (3, 4), (5, 6)], [(2, 4), (7, 8), (6, 9)]))
    found = joined_labels(joined_labels(None, first, space, "first"), later, space, "later")
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (9, 5), (7, 7), (8, 7)}
    assert found.count() == 9


def test_other_columns_and_repeated_rows(spark):
    rows = [(1, "same text here", "a", "b"), (1, "same text here", "a", "b"), (2, "same text here", None, "c"), (3, None, "d", "e")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, _text string, id string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "same text here", "a", "b"), (3, None, "d", "e")]
    assert one_of_each(kept.limit(0)).count() == 0
