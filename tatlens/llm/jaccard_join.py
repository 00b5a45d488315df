"""Similarity join of documents by the Jaccard similarity of their word shingles.

Candidates are found by several global token orders. For a size class, `m` orders are
used; order i puts the i-th slice of the hashed shingles first. Sets as alike as the
threshold asks differ in at most `d` shingles, so they share their whole leading slice
under at least m - d of the orders: no link is lost, and unrelated documents that
share a common phrase rarely agree on any slice. Pairs that meet are then compared under
many more, finer orders at once: a sketch holds one bit per fine slice, slices that agree have
equal bits, and a pair with more unequal bits than shingles it may differ in is dropped. Only
what passes all orders is verified on the full sets.

Shingles that many documents hold, such as those of a licence text, are left out of the slices: two
sets differ in no more shingles without them, so the same number of slices agrees. Where that
leaves a set with so many empty slices that all agreeing ones may be empty, its slices with
all shingles are keys too. Which shingles count as common is learnt from a sample of at most
`SAMPLE_DOCUMENTS` documents; it only decides how many candidates there are, never which links are found.

Equal sets are one node from the start. Groups of documents that may all be alike are
joined in steps: a spanning forest of the candidates under a share of the orders, then one
under all of them, then what is left. Every step looks only at slices whose holders are
still apart, so large groups cost about a link per member, and no link between components
is missed.

Defined cases: a document with fewer words than a shingle is one shingle; one without
words has none, links with nothing and is its own component; a null doc_id takes part,
but is nobody's smallest id; repeated rows fall into one component; an empty table gives an
empty result. `similar_documents` ignores other columns, `one_of_each` keeps them, whatever their names.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatlens.llm.bytetext import NOT_SPACE, member, mix, shingle_sets, slices, word_hashes
from tatlens.llm.linking import components, each_block, gathered, in_blocks, same_holders, tree
from tatlens.llm.tables import Workspace, read_table, share

GROWTH = 1.5
#: Bits of the shortest and the longest sketches.
LEAST_BITS, MOST_BITS = 512, 65536
#: One order in so many is tried first.
FIRST_SHARE = 8
#: Pairs per node up to which a block puts out all of them.
FEW_PAIRS = 4
#: Common shingles are those of at least `COMMON` texts among a sixteenth of the documents, up to `SAMPLE_DOCUMENTS` of them.
SAMPLE_DOCUMENTS, COMMON, MOST_COMMON = 40_000, 3, 250_000
#: Keys are compared in up to `MOST_PASSES` passes of about `PASS_KEYS`, so that only one pass's shuffle files are on disk.
PASS_KEYS, MOST_PASSES = 8_000_000, 8
#: About 16 MB of ids.
BROADCAST_IDS = 1_000_000


def size_classes(most: int = 1 << 40) -> np.ndarray:
    """Upper ends of the size classes."""
    tops = [1]
    while tops[-1] < most:
        tops.append(max(tops[-1] + 1, int(tops[-1] * GROWTH)))
    return np.asarray(tops)


CLASSES = size_classes()


def differing(size: int, threshold: Fraction) -> int:
    """Most shingles in one of two linked sets but not in both, if together they hold `size`."""
    return int(size * (1 - threshold) / (1 + threshold))


def leading_slices(own: np.ndarray, threshold: Fraction, rare: np.ndarray | None = None) -> np.ndarray:
    """A key for the slice that each order puts first, in the set's class and the next if it has partners there.

    `rare` are the set's shingles that are not common.
    """
    size, keys = len(own), []
    first = int(np.searchsorted(CLASSES, size))
    for c in (first, first + 1) if size >= threshold * (int(CLASSES[first]) + 1) else (first,):
        apart = differing(2 * int(CLASSES[c]), threshold)
        orders = apart + 1 + apart // 20
        # The set's own partners are no larger than size / threshold, so they agree with it in at least so many slices.
        agreeing = orders - differing(size + min(int(CLASSES[c]), int(size / threshold)), threshold)
        if rare is not None and len(rare) < size:
            key, empty = slice_keys(rare, orders, c)
            keys.append(key[~empty])
            if empty.sum() < agreeing:
                continue
        key, empty = slice_keys(own, orders, c)
        keys.append(key[~empty] if empty.sum() < agreeing else key)
    return np.unique(np.concatenate(keys))


def slice_keys(own: np.ndarray, orders: int, c: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each slice of a sorted set, and which slices are empty."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(own))))
    edges = np.searchsorted(own >> np.uint64(32), (np.arange(orders + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(orders))
    edges[-1] = len(own)
    key = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(orders, dtype=np.uint64) + np.uint64(c << 40)))
    return key, edges[1:] == edges[:-1]


def sketch(own: np.ndarray) -> np.ndarray:
    """Parities of the numbers of shingles in two to four times as many hash classes as there are shingles, as 64-bit words."""
    bits = min(max(LEAST_BITS, 1 << (2 * len(own) - 1).bit_length()), MOST_BITS)
    odd = np.bincount((mix(own ^ np.uint64(99)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def folded(words: np.ndarray, size: int) -> np.ndarray:
    """Sketches with fewer hash classes: classes that fall together add their parities."""
    return np.bitwise_xor.reduce(words.reshape(*words.shape[:-1], -1, size), axis=-2)


def common_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """Hashes of shingles that several texts of a sample hold, ascending; the most common ones, if there are very many."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                found, _ = shingle_sets(*word_hashes(texts, NOT_SPACE), words)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    part = min(1 / 16, SAMPLE_DOCUMENTS / max(documents.count(), 1))
    sample = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < int(part * (1 << 40))).distinct()
    held = sample.mapInArrow(collect, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    most = held.where(F.col("texts") >= COMMON).orderBy(F.desc("texts"), "shingle").limit(MOST_COMMON)
    return np.sort(most.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def shingle_table(documents: DataFrame, words: int, threshold: Fraction, common: np.ndarray | None = None) -> DataFrame:
    """Per document its number of shingles, a hash of the whole set (`node`), its keys and its sketch."""
    shared = share(documents.sparkSession, np.zeros(0, np.uint64) if common is None else common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(shared.value)
        for batch in batches:
            sizes, nodes, keys, bits = [], [], [], []
            for texts in slices(batch.column(1)):
                found, ranges = shingle_sets(*word_hashes(texts, NOT_SPACE), words)
                rare = ~member(found, known)
                for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
                    own = found[a:b]
                    sizes.append(b - a)
                    nodes.append(set_hash(own) if b > a else None)
                    keys.append(leading_slices(own, threshold, own[rare[a:b]]).view(np.int64) if b > a else None)
                    bits.append(sketch(own).tobytes() if b > a else None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                pa.array(bits, pa.binary())], ["doc_id", "text_hash", "n_shingles", "node", "keys", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        describe, f"doc_id {kind}, text_hash long, n_shingles long, node long, keys array<long>, sketch binary")


def set_hash(own: np.ndarray) -> int:
    return int(mix(mix(own ^ np.uint64(7)).sum(keepdims=True) + np.uint64(len(own)))[0].astype(np.int64))


def apart_keys(holders: DataFrame, labels: DataFrame | None, space: Workspace, name: str) -> DataFrame:
    """Of (key, node) rows, those whose key nodes of several components hold, as (key, node, component, size).

    Of keys that exactly the same nodes hold, one stays: the others would bring the same pairs together.
    """
    if labels is None:
        rows = holders.withColumn("component", F.col("node"))
    else:
        rows = space.write(holders.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), f"{name}-held")
    same = [F.min("node").alias("_least"), F.max("node").alias("_most"), *same_holders()]
    held = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("_a"), F.max("component").alias("_b"), *same)
    held = held.where("_a < _b").groupBy("size", "_least", "_most", "_one", "_two").agg(
        F.min("key").alias("key"))
    return space.write(rows.join(held.select("key", "size"), "key"), f"{name}-apart")


def alike(size: np.ndarray, sketches: list[bytes], threshold: Fraction) -> np.ndarray:
    """Which pairs of sets may be as alike as the threshold asks, by their sizes and sketches."""
    n, share = size.astype(np.float32), float((1 - threshold) / (1 + threshold))
    near = np.minimum(n[:, None], n) >= float(threshold) * np.maximum(n[:, None], n) - 1e-3
    np.fill_diagonal(near, False)
    width = np.asarray([len(x) // 8 for x in sketches])
    for words in np.unique(width).tolist():
        own = np.flatnonzero(width >= words)
        if len(own) < 2 or not near[np.ix_(own, own)].any():
            continue
        bits = np.stack([folded(np.frombuffer(sketches[i], np.uint64), words) for i in own])
        most = (share * (n[own][:, None] + n[own]) + 1e-2).astype(np.uint32)
        # Sets with little in common exceed the limit within the first third of the bits.
        apart, head = np.zeros((len(own), len(own)), np.uint32), words // 3 + 1
        for column in np.ascontiguousarray(bits[:, :head].T):
            apart += np.bitwise_count(column[:, None] ^ column)
        x, y = np.nonzero(near[np.ix_(own, own)] & (apart <= most))
        near[np.ix_(own, own)] = False
        for at in range(0, len(x), 1 << 14):
            i, j = x[at : at + (1 << 14)], y[at : at + (1 << 14)]
            rest = np.bitwise_count(bits[i, head:] ^ bits[j, head:]).sum(axis=1, dtype=np.uint32)
            near[own[i], own[j]] = apart[i, j] + rest <= most[i, j]
    return near


def candidates(members: DataFrame, nodes: DataFrame, threshold: Fraction, every: bool) -> DataFrame:
    """Pairs of nodes (a, b) of different components that share a key and agree under enough fine orders.

    A block with more than `FEW_PAIRS` pairs for each of its nodes puts out a spanning forest of them, marked with the key as
    `open`; with `every`, all pairs come out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in each_block(batches):
            node, size, own, part = (table[c].to_numpy() for c in ("node", "n_shingles", "own", "component"))
            cross, found = table["low"].to_numpy() != table["high"].to_numpy(), [np.zeros((0, 3), np.int64)]
            for a, b in blocks:
                if (part[a:b] == part[a]).all():
                    continue
                near = alike(size[a:b], table["sketch"].slice(a, b - a).to_pylist(), threshold)
                if cross[a]:
                    near &= own[a:b, None] != own[None, a:b]
                near &= part[a:b, None] != part[None, a:b]
                live = np.flatnonzero(near.any(axis=1))
                if not len(live):
                    continue
                near = near[np.ix_(live, live)]
                x, y = np.nonzero(np.triu(near))
                cut = not every and len(x) > FEW_PAIRS * len(live)
                if cut:
                    _, y = tree(near)
                    x = np.flatnonzero(y != np.arange(len(live)))
                    y = y[x]
                ends = np.sort(np.stack((node[a:b][live[x]], node[a:b][live[y]]), axis=1), axis=1)
                found.append(np.column_stack((ends, np.full(len(ends), table["key"][a].as_py() if cut else 0))))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2], mask=pairs[:, 2] == 0)],
                                             ["a", "b", "open"])

    blocks = in_blocks(members, 512, "component").join(nodes.select("node", "n_shingles", "sketch"), "node").select(
        "key", "low", "high", "own", "node", "n_shingles", "sketch", "component")
    return gathered(blocks).mapInArrow(compare, "a long, b long, open long").distinct()


def verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs whose full sets are alike enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both * threshold.denominator >= (len(x) + len(y) - both) * threshold.numerator)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingles of the wanted documents (doc_id), as (node, shingles)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for texts in slices(batch.column(0)):
                found, ranges = shingle_sets(*word_hashes(texts, NOT_SPACE), words)
                for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
                    if b > a:
                        nodes.append(set_hash(found[a:b]))
                        sets.append(found[a:b].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    own = documents.select(F.col("doc_id").alias("_id"), "text")
    return own.join(sized(wanted), own["_id"].eqNullSafe(wanted["doc_id"]), "left_semi").select("text").mapInArrow(
        collect, "node long, shingles binary").dropDuplicates(["node"])


def sized(ids: DataFrame) -> DataFrame:
    """A list of ids, marked for broadcast if it has at most `BROADCAST_IDS` rows; longer lists are shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def key_holders(every: DataFrame, space: Workspace) -> DataFrame:
    """The distinct (key, node) rows of keys that several nodes hold."""
    total = every.where(F.col("node").isNotNull()).agg(F.sum(F.size("keys"))).first()[0] or 0
    passes, parts = min(MOST_PASSES, 1 + total // PASS_KEYS), []
    for i in range(passes):
        keys = every.select(F.explode("keys").alias("key"), "node").where(F.pmod("key", F.lit(passes)) == i)
        held = keys.groupBy("key").agg(F.min("node").alias("_a"), F.max("node").alias("_b"))
        shared = space.write(held.where("_a != _b").select("key"), f"shared-{i}")
        parts.append(space.write(keys.join(shared, "key").distinct(), f"holders-{i}"))
        space.drop(f"shared-{i}")
    return reduce(DataFrame.unionByName, parts)


def similar_documents(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and text_hash."""
    spark, limit = documents.sparkSession, Fraction(threshold).limit_denominator(10000)
    space = Workspace(spark, "jaccard-join")
    every = space.write(shingle_table(documents, words, limit, common_shingles(documents, words)), "shingles")
    table = space.write(every.select("doc_id", "text_hash", "n_shingles", "node"), "documents")
    nodes = space.write(every.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
        F.first("doc_id").alias("doc_id")), "nodes")
    holders = key_holders(every, space)
    space.drop("shingles")
    labels = None
    part = holders.where(F.pmod("key", F.lit(FIRST_SHARE)) == 0)
    for name in ("first", "next", "last"):
        found = space.write(candidates(apart_keys(part, labels, space, name), nodes, limit, every=name == "last"), f"{name}-pairs")
        open_keys = found.where(F.col("open").isNotNull()).select(F.col("open").alias("key")).distinct()
        part = holders if name == "first" else holders.join(open_keys, "key")
        pairs = found.select("a", "b").distinct()
        if not pairs.take(1):
            continue
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = space.write(full_sets(documents, space.write(nodes.join(ends, "node").select("doc_id"), f"{name}-ends"), words), f"{name}-sets")
        linked = space.write(verified(pairs, sets, limit), f"{name}-links")
        space.drop(f"{name}-sets")
        if linked.take(1):
            labels = joined_labels(labels, linked, space, name)
    if labels is None:
        labels = nodes.select("node", F.col("node").alias("component"))
    least = space.write(labels.join(nodes.select("node", "least"), "node").groupBy("component").agg(
        F.min("least").alias("component_id")), "least")
    named = space.write(nodes.select("node", "least").join(labels.join(least, "component"), "node", "left").select(
        "node", F.coalesce("component_id", "least").alias("component_id")), "named")
    return table.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash")


def one_of_each(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of every component: the one with the smallest doc_id. Rows that repeat id and text are one document."""
    space = Workspace(documents.sparkSession, "one-of-each")
    found = similar_documents(documents, words, threshold)
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    again = found.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    gone, again = (space.write(rows.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct(), name)
                   for rows, name in ((gone, "gone"), (again, "again")))
    rows = documents.select(F.struct("*").alias("document")).select("document", F.col("document.doc_id").alias("id"), F.xxhash64("document.text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("hash") == F.col("gone_hash"))
    left = rows.join(sized(gone), same, "left_anti")
    once, repeated = (left.join(sized(again), same, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(repeated.dropDuplicates(["id", "hash"])).select("document.*")


def as_hubs(links: DataFrame) -> DataFrame:
    """Pairs (a, b) as (node, hub) rows for `components`."""
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("hub")).distinct()


def joined_labels(labels: DataFrame | None, links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Components (node, component) after further links (a, b). Components are joined as wholes, so earlier links are not read again."""
    if labels is None:
        return components(space.write(as_hubs(links), f"{name}-hubs"), space, name)
    for end in ("a", "b"):
        known = labels.select(F.col("node").alias(end), "component")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    found = components(space.write(as_hubs(links.distinct()), f"{name}-hubs"), space, name)
    above = found.select(F.col("node").alias("component"), F.col("component").alias("_above"))
    old = labels.join(above, "component", "left").select("node", F.coalesce("_above", "component").alias("component"))
    return space.write(old.unionByName(found.join(labels, "node", "left_anti")), f"{name}-labels")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its number of 3-word shingles and its component of documents with similarity 0.9 or more."""
    return similar_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), words=3, threshold=0.9).drop(
        "text_hash")
