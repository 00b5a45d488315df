"""The dataset manifest against a tree built in Python; all texts here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tatlens.llm.manifest import dataset_manifest, merkle_manifest, proof_digest, root_from, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for each leaf the hashes of its siblings, level by level."""
    under, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), arity)
        for at in runs:
            for i in range(at, min(at + arity, len(nodes))):
                for x in under[i]:
                    paths[x] += nodes[at:i] + nodes[i + 1 : at + arity]
        under = [sum(under[at : at + arity], []) for at in runs]
        nodes = [sha(*nodes[at : at + arity]) for at in runs]
    return nodes[0], paths


def expected(rows: list[tuple], arity: int) -> dict:
    """From (doc_id, group, leaf): per doc_id its leaf, subroot, root and proof digest."""
    groups = defaultdict(list)
    for doc, group, hash_ in rows:
        groups[group].append((doc is not None, doc, hash_))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [tree([h for *_, h in sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2]))], arity) for g in order]
    root, upper = tree([t for t, _ in tops], arity)
    return {d: (h, top, root, sha(*own, *up)) for g, (top, paths), up in zip(order, tops, upper)
            for (_, d, h), own in zip(sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2])), paths)}


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_proofs(spark, arity):
    """Groups of three levels and of a single row, a null and an empty group, a null id, a column name that clashes."""
    sizes = {None: 9, "": 1, "a": arity**2 + 6, "b": 8, "é": 3}
    rows = [(i, g, f"text {i}", "x") for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))] + [(None, "b", None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string")
    made = merkle_manifest(frame.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))), F.col("lang"), F.col("doc_id"), arity)
    found = made.select("*", proof_digest().alias("digest"), root_from(F.col("leaf")).alias("same"), root_from(F.sha2("leaf", 256)).alias("other")).collect()
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.digest) for r in found}
    assert got == expected([(d, g, leaf(d, t)) for d, g, t, _ in rows], arity)
    assert all(r.same == r.root != r.other for r in found)


def test_repeated_and_missing_rows(spark):
    same = spark.createDataFrame([(1, "a", "x")] * 20, "doc_id long, lang string, text string")
    same = same.withColumn("leaf", row_digest(F.col("text")))
    made = merkle_manifest(same, F.col("lang"), F.col("doc_id")).collect()
    assert len(made) == 20 and len({(r.subroot, r.root) for r in made}) == 1
    none = merkle_manifest(same.limit(0), F.col("lang"), F.col("doc_id"))
    assert none.count() == 0 and none.columns == ["doc_id", "lang", "text", "leaf", "subroot", "root", "proof"]


def test_manifest_of_the_documents(spark, sf001):
    rows = [(r.doc_id, r.lang, leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text)) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    found = dataset_manifest(spark, sf001).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows, 8)
    assert len(found) == len(rows) and {r.verified for r in found} == {True, False}
    assert all(r.verified == (r.folded_root == r.root) for r in found)
