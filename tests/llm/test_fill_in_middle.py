"""Fill-in-the-middle against character arithmetic in Python; all texts here are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tatlens.llm.fill_in_middle import Exceptions, fill_in_middle, fill_in_middle_digests, restored

PIECES = ["plain words ", "é", "ß", "日本", "🙂", "\n", "a", "̈", "<", "<P", "S>"]


def expected(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h, n = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)], len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.fixture(scope="module")
def texts(spark):
    """Random mixtures of characters of one to four bytes, and odd rows."""
    draw = np.random.default_rng(5)
    rows = [(i, "".join(draw.choice(PIECES, draw.integers(0, 40))), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, "", "x"), (302, "with <M> inside", "x"), (None, "no id é", "x"), (303, "long é日🙂" * 60000, "x"), (5, "again", "x"), (5, "again", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, form string")


def test_forms_and_cuts(texts):
    rows, documents = texts
    made = fill_in_middle(documents)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in made.collect()]
    assert sorted(got, key=str) == sorted(((i, *expected(i, t)) for i, t, _ in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    again = made.withColumn("back", restored()).select("doc_id", "back").collect()
    assert sorted(((r.doc_id, r.back) for r in again), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)


def test_cuts_in_bytes_fall_between_characters(texts):
    rows, documents = texts
    made = fill_in_middle(documents, rate=100, markers=("\x01", "\x02", "\x03"), unit="bytes").withColumn(
        "back", restored(markers=("\x01", "\x02", "\x03"))).collect()
    assert sorted((r.back for r in made), key=str) == sorted((t or "" for _, t, _ in rows), key=str)
    assert all(r.form == "plain" or r.text.find("\x02") == r.prefix_chars + 1 for r in made if r.form != "spm")


def test_index_converts_both_ways():
    text = "aé日🙂z" * 3
    index = Exceptions.of(np.frombuffer(text.encode(), np.uint8))
    offsets = np.asarray([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.bytes(np.arange(len(text) + 1)).tolist() == offsets.tolist()
    assert index.characters(offsets).tolist() == list(range(len(text) + 1))
    every = np.arange(offsets[-1] + 1)
    assert index.starts(every).tolist() == offsets[np.searchsorted(offsets, every, side="right") - 1].tolist()


def test_markers_that_cannot_be_told_apart_are_refused(texts):
    for markers in (("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("<P<", "<S>", "<M>")):
        with pytest.raises(ValueError, match="markers"):
            fill_in_middle(texts[1], markers=markers)


def test_whole_table_is_restored(spark, sf0001):
    originals = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = fill_in_middle_digests(spark, sf0001).collect()
    assert len(rows) == len(originals)
    assert all(r.restored_sha256 == hashlib.sha256(originals[r.doc_id].encode()).hexdigest() for r in rows)
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
