"""Corpus preparation against brute-force versions on small rows; all texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tatlens.llm.decontaminate import SuffixAutomaton, find_items, remove_items
from tatlens.llm.embedding_dedup import hash_vectors, key_shape, near_embeddings, unit
from tatlens.llm.jaccard_join import one_of_each, similar_documents
from tatlens.llm.language import fit_languages, identify_languages
from tatlens.llm.line_dedup import LineRuns, remove_known_lines, remove_repeated_lines
from tatlens.llm.linking import shared_keys
from tatlens.llm.mixing import mix_sources, repeat_documents
from tatlens.llm.quality import quality_scores
from tatlens.llm.repeated_passages import remove_repeated_passages
from tatlens.llm.tables import Workspace
from tatlens.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores
from tatlens.llm.url_filters import filter_captures

DOCS = "doc_id long, text string, source string, size string"
LINE = "This footer line stands in many documents."


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in draw.integers(0, 5000, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, a null id, repeated rows, copies, near copies, shared lines, a clashing column."""
    long = prose(1, 300)
    near = long.split()
    near[150] = "changed"
    rows = [(1, long), (2, long), (3, " ".join(near)), (4, None), (5, ""), (6, "  \n "), (None, prose(2, 50)), (7, prose(3, 20)), (7, prose(3, 20)),
            *((10 + i, f"{prose(10 + i, 30)}\n  {LINE.upper()} \n{prose(50 + i, 5)}") for i in range(4)), (20, "short text"), (21, "Short text")]
    return spark.createDataFrame([(i, t, None if (i or 0) % 5 == 0 else f"s{(i or 0) % 3}", "x") for i, t in rows], DOCS).cache()


def test_lines(docs):
    got = {(r.doc_id, r.n_lines, r.n_dropped): r.text for r in remove_repeated_lines(docs).collect()}
    assert {k for k in got if k[2]} == {(10, 3, 1), (11, 3, 1), (12, 3, 1)}
    assert LINE.upper() in got[(13, 3, 0)] and LINE.upper() not in got[(10, 3, 1)]
    assert got[(4, 1, 0)] is None and got[(6, 2, 0)] == "  \n "


def test_lines_of_later_batches(spark):
    """Every batch loses the lines that two earlier documents hold; runs outlive the job that wrote them and are merged on the way."""
    line = lambda n: f"This is shared line number {n}."
    batches = [[(1, line(1)), (2, line(1) + "\n" + line(2))], [(3, f" {line(1).upper()}\n{line(2)}"), (4, None)], [(5, line(2) + "\nown"), (5, line(3))],
               [], [(6, line(3) + "\n" + line(3)), (7, line(3))], [(8, f"{line(1)}\n{line(2)}\n{line(3)}\nshort")]]
    kept, index = {}, None
    for rows in batches:
        runs = LineRuns(Workspace(spark, "line-batches"), fanout=2, index=index)
        for r in remove_known_lines(spark.createDataFrame(rows, "doc_id long, text string"), runs, min_docs=2).collect():
            kept.setdefault(r.doc_id, []).append((r.text, r.n_dropped))
        old, index = index, runs.index()
        assert all(spark.read.parquet(path).columns for level in old or [] for path in level)
    assert kept == {1: [(line(1), 0)], 2: [(line(1) + "\n" + line(2), 0)], 3: [(line(2), 1)], 4: [(None, 0)], 5: [("own", 1), (line(3), 0)],
                    6: [(line(3) + "\n" + line(3), 0)], 7: [(line(3), 0)], 8: [("short", 3)]}
    assert len(index) > 2 and sum(map(len, index)) <= 3


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, prose(11, 30)), (1, prose(11, 30)), (2, "SHORT"), (3, None), (None, prose(12, 12))], "item_id long, text string")
    found = {r.doc_id: r for r in find_items(docs, items).collect()}
    assert list(found[11]["items"]) == [1] and found[11].hits[0].asDict() == {"start": 0, "end": 30}
    assert list(found[20]["items"]) == [2] and found[12].hits and not found[12]["items"] and not found[1].hits and found[4].n_words == 0
    cleaned = remove_items(docs, items)
    assert not [r for r in find_items(cleaned, items).collect() if r.hits] and cleaned.columns == docs.columns


@pytest.mark.parametrize("window", [1, 2, 4])
def test_windows_of_few_words(window):
    """Few different words make many overlapping windows; each must be found with all of its items."""
    draw = np.random.default_rng(window)
    for _ in range(60):
        items = [(n, draw.integers(0, 4, draw.integers(0, 12)).astype(np.uint64)) for n in range(6)]
        text = draw.integers(0, 5, 40).astype(np.uint64)
        hit, found = np.zeros(len(text), bool), set()
        for item, words in items:
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                for j in range(len(text) - size + 1):
                    if (text[j : j + size] == words[i : i + size]).all():
                        hit[j : j + size] = True
                        found.add(item)
        spans, names = SuffixAutomaton(items, window).matches(text)
        assert names == found and {i for a, b in spans for i in range(a, b)} == set(np.flatnonzero(hit).tolist())


def test_similar_documents(docs):
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert (got[1], got[2], got[3], got[20], got[21], got[4], got[5]) == (1, 1, 1, 20, 20, 4, 5)
    kept = [r.doc_id for r in one_of_each(docs).collect()]
    assert kept.count(7) == 1 and {2, 3, 21}.isdisjoint(kept) and {1, 4, 5, 6, 10, None} <= set(kept)


def test_repeated_passages(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = defaultdict(int)
    for _, text in texts:
        for i in range(len(text) - 399):
            starts[text[i : i + 400]] += 1
    expected = []
    for doc, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if starts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected.append((doc, len(text), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and sum(r[2] for r in got) > 0


def test_mix_reaches_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.copies <= 3 for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert repeat_documents(mix_sources(docs)).count() == sum(r.copies for r in rows)


def test_large_documents_share_draws(spark):
    """500 documents of 3 sizes fill each source: all are large, and the taken words still meet the targets closely."""
    rows = [(i, " ".join("a" * (1 + i % 3) for _ in range(20 * 2 ** (i % 3))), f"s{i % 2}") for i in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)).collect()
    taken, target = defaultdict(int), {}
    for r in mixed:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert len(mixed) == 1000 and all(abs(taken[s] / target[s] - 1) < 0.03 for s in target)


def test_embeddings(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((30, 16))
    vectors = np.concatenate((base, base[:10] + 0.02 * draw.standard_normal((10, 16)), base[:3]))
    rows = [(i, v.tolist(), i % 10 % 3) for i, v in enumerate(vectors)] + [(90, None, 1), (91, [0.0] * 16, 1), (92, base[0].tolist(), None), (93, [float("nan")] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (np.asarray([r[2] for r in rows[:43]])[:, None] == [r[2] for r in rows[:43]])
    assert [got[i][0] for i in range(43)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i][1] for i in range(43)] == near.argmax(axis=1).tolist() and all(got[i] == (0, i) for i in range(90, 94))


def test_strangers_met_stay_level_and_near_vectors_meet():
    """Random vectors of one label share keys with about as many others at any size; pairs at the threshold nearly always share one."""
    draw, met = np.random.default_rng(8), []
    for count in (2000, 8000, 32000):
        tables, projections = key_shape(count)
        keys = hash_vectors(unit(draw.standard_normal((count, 64))), np.zeros(count), tables, projections, 1.5, 11)
        sizes = [np.unique(k, return_counts=True)[1] for k in keys.T]
        met.append(sum(int((s * (s - 1)).sum()) for s in sizes) / count / tables)
    assert max(met) < 3
    one, other = unit(draw.standard_normal((4000, 64))), draw.standard_normal((4000, 64))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    for count in (100, 8000, 10**6):
        shape = key_shape(count)
        a, b = (hash_vectors(v, np.zeros(4000), *shape, 1.5, 11) for v in (one, 0.93 * one + np.sqrt(1 - 0.93**2) * other))
        assert (a == b).any(axis=1).mean() > 0.98


def test_languages(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = identify_languages(documents.where("doc_id % 5 = 0"), fit_languages(documents.where("doc_id % 5 > 0"))).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(odd, fit_languages(documents)).collect()} == {"und"}


@pytest.mark.parametrize(("scores", "label", "recall", "precision"), [(toxicity_scores, "toxic", 0.6, 0.95), (quality_scores, "quality", 0.97, 0.97)])
def test_held_out_recall_and_precision(spark, sf001, scores, label, recall, precision):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [(r.predicted, labels[r.doc_id]) for r in scores(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    right = rows.count((1, 1))
    assert right >= recall * sum(y for _, y in rows) > 0 and right >= precision * sum(x for x, _ in rows)


def test_insults_are_learnt_beside_known_ones(spark):
    """No labelled text holds "snorf"; unlabelled texts hold two of four insults each. The insults are made up for the test."""
    pairs = [("blarg", "grumf"), ("grumf", "zwock"), ("zwock", "blarg")]
    more = [*pairs, ("snorf", "blarg"), ("grumf", "snorf"), ("snorf", "zwock")]
    insulting = lambda seed, own: f"{prose(seed, 20)} {' '.join(own)} {' '.join(own)}"
    labelled = [(insulting(i, pairs[i % 3]), 1) for i in range(30)] + [(prose(100 + i, 20), 0) for i in range(60)] + [(None, 0), ("", 0)]
    pool = [(insulting(200 + i, more[i % 6]),) for i in range(60)] + [(prose(300 + i, 20),) for i in range(300)]
    model = fit_toxicity(spark.createDataFrame(labelled, "text string, label int"), Workspace(spark, "toxicity"), spark.createDataFrame(pool, "text string"))
    texts = [(1, "you snorf, snorf, snorf"), (2, "you BLARG, blarg zwock"), (3, prose(999, 20)), (4, None), (5, "")]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert min(got[1], got[2]) > 0.5 > max(got[3], got[4], got[5]) and got[3] == got[4] == got[5]


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "text string, label int")
    texts = spark.createDataFrame([(1, "a blarg text"), (2, "a text"), (3, None)], "doc_id long, text string")
    for lexicon, pool in (((), None), (("blarg",), None)):
        got = {r.doc_id: r.score for r in score_toxicity(texts, fit_toxicity(none, Workspace(spark, "toxicity"), pool, lexicon)).collect()}
        assert got[2] == got[3] < 0.5 and (got[1] > got[2]) == bool(lexicon)


def test_columns_with_inner_names_stay(docs):
    """Names that the operators use inside come back with the input's values."""
    names = ("gone", "gone_id", "_rate", "_source", "_drawn", "document", "_copy")
    given = docs.select("doc_id", "text", "source", *[F.lit(n).alias(n) for n in names])
    for result in (remove_repeated_lines(given), mix_sources(given), repeat_documents(mix_sources(given)), one_of_each(given)):
        rows = result.select(*names).distinct().collect()
        assert [tuple(r) for r in rows] == [names]
    empty = given.limit(0)
    assert not [r for result in (remove_repeated_lines(empty), mix_sources(empty), one_of_each(empty)) for r in result.collect()]


def test_url_filters(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame([("a", "bad.org", "block", day(5), True), ("a", "bad.org", "block", day(10), False),
                                     ("b", "bad.org/ok", "allow", day(1), True), ("a", None, "block", day(1), True)],
                                    "list_name string, pattern string, verdict string, changed_at timestamp, listed boolean")
    rows = [("http://www.bad.org/x", day(4), False), ("http://www.Bad.org/x", day(5), True), ("http://bad.org/ok/1", day(6), False),
            ("http://bad.org", day(10), False), (None, day(6), False), ("no host", day(6), False), ("http://bad.org/okay", day(6), True)]
    got = filter_captures(spark.createDataFrame(rows, "url string, fetched_at timestamp, expected boolean"), changes).collect()
    assert len(got) == len(rows) and all(r.blocked == r.expected for r in got)


def test_keys_with_the_same_holders_are_merged(spark):
    """Keys 1 and 2 join the same nodes, key 3 one more, key 4 joins nothing."""
    rows = [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 11), (3, 12), (4, 12)]
    merged = shared_keys(spark.createDataFrame(rows, "key long, node long"), Workspace(spark, "merged-keys"), merge=True)
    assert sorted((r.key, r.node, r.size) for r in merged.collect()) == [(1, 10, 2), (1, 11, 2), (3, 10, 3), (3, 11, 3), (3, 12, 3)]


def test_stages_keep_every_column(spark, docs, tmp_path):
    """Columns named like an operator's own come through each stage, from an empty table too."""
    names = ["size", "score", "hits", "items", "n_words", "n_lines", "copies", "others", "gone"]
    given = docs.select("doc_id", "text", "source", F.length("text").alias("n_chars"), *[F.lit(n).alias(n) for n in names])
    spark.createDataFrame([(1, prose(11, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, given, str(tmp_path))
        assert result.schema.names == given.schema.names and [tuple(r) for r in result.select(*names).distinct().collect()] == [tuple(names)], name
        assert not result.where(F.length("text") != F.col("n_chars")).count() and stage(spark, given.limit(0), str(tmp_path)).count() == 0, name
