"""Nearest neighbours by inner product: a neighbour graph built by NN-descent, and greedy search through it.

Vectors are dealt over shards of about `SHARD_ROWS`. A first graph links each vector to its nearest ones in a few
blocks of vectors with similar random projections. Every round then joins neighbours of neighbours: each vector gathers
those that it links to or that link to it, all of them are compared with each other, and each keeps the best it met.
A query walks every shard's graph from sampled entry points, always on to the most promising vectors seen so far, and the
shards' answers are merged. Work per task is bounded by the shard and by a block of queries, whatever the table's size.

Larger inner products of long vectors are respected: the graph compares vectors with one more component that brings
all of them to the same length, which turns inner product into angle. Equal vectors are one point of the graph; their rows
are told apart only in the answers.

Defined cases: a vector that is null, zero or holds null or non-finite numbers takes no part, nor does a row without
vec_id; vectors of different lengths are never compared; rows that repeat a vec_id are rows of their own; a query with fewer
than `k` other vectors gets all of them; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tatlens.llm.tables import Workspace, read_table

SHARD_ROWS = 16384
QUERY_ROWS = 2048
#: Links that a vector keeps, and how many vectors meet at one vector in a round.
LINKS, MEETING = 20, 16
NEAR = "array<struct<sim:float,id:long,fresh:boolean>>"


def sound(vector: str) -> Column:
    """Whether a vector has a direction: some component, all of them finite, and not all zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A list column whose lists have one length, as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def codes(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors stored as signed bytes; only their order of nearness matters."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)


def points(vectors: DataFrame) -> DataFrame:
    """Distinct vectors with their shard: (node, shard, embedding), from rows that all take part."""
    nodes = vectors.select("node", F.size("embedding").alias("width"), "embedding").dropDuplicates(["node"])
    shards = nodes.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    return nodes.join(shards, "width").select(
        "node", (F.col("width") * F.lit(1 << 32) + F.pmod(F.xxhash64("node", F.lit(3)), "shards")).alias("shard"), "embedding")


def first_links(longest: float, blocks: int = 3, size: int = 512, seed: int = 7) -> Callable[[pa.Table], pa.Table]:
    """For one shard: codes of equal length, and links within blocks of similar random projections."""

    def start(shard: pa.Table) -> pa.Table:
        flat, rows = matrix(shard["embedding"], np.float64) / longest, np.arange(len(shard))
        flat = np.column_stack((flat, np.sqrt(np.maximum(1 - (flat * flat).sum(axis=1), 0))))
        code = np.rint(flat * (127 / np.abs(flat).max())).astype(np.int8)
        flat, node = code.astype(np.float32), shard["node"].to_numpy()
        draw, keep = np.random.default_rng(seed), min(LINKS, len(shard) - 1)
        near, sims = np.zeros((len(shard), 0), np.int64), np.zeros((len(shard), 0), np.float32)
        for _ in range(blocks if len(shard) > size else 1):
            order = np.lexsort((node, flat @ draw.standard_normal(flat.shape[1])))
            found, sim = np.zeros((len(shard), keep), np.int64), np.full((len(shard), keep), -np.inf, np.float32)
            for at in range(0, len(shard), size):
                own = order[max(0, min(at, len(shard) - size)) :][:size]
                every = flat[own] @ flat[own].T
                np.fill_diagonal(every, -np.inf)
                best = np.argsort(-every, axis=1, kind="stable")[:, :keep]
                found[own], sim[own] = own[best], np.take_along_axis(every, best, axis=1)
            near, sims = np.column_stack((near, found)), np.column_stack((sims, sim))
        order = np.argsort(near, axis=1, kind="stable")
        near, sims = np.take_along_axis(near, order, axis=1), np.take_along_axis(sims, order, axis=1)
        sims[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
        order = np.argsort(-sims, axis=1, kind="stable")[:, :keep]
        near, sims = np.take_along_axis(near, order, axis=1), np.take_along_axis(sims, order, axis=1)
        links = [[{"sim": s, "id": i, "fresh": True} for s, i in zip(a, b) if s > -np.inf]
                 for a, b in zip(sims.tolist(), node[near].tolist())] if keep else [[] for _ in rows]
        kind = pa.list_(pa.struct([("sim", pa.float32()), ("id", pa.int64()), ("fresh", pa.bool_())]))
        return pa.table({"node": node, "shard": shard["shard"], "code": pa.array([c.tobytes() for c in code], pa.binary()),
                         "near": pa.array(links, kind)})

    return start


def meet(group: pa.Table) -> pa.Table:
    """Compare all vectors that meet at one hub; a pair comes out for each end that it improves."""
    group = group.take(pa.array(np.argsort(group["hub"].to_numpy(), kind="stable")))
    hub, member, worst, code = group["hub"].to_numpy(), group["member"].to_numpy(), group["worst"].to_numpy(), codes(group["code"])
    starts = np.flatnonzero(np.concatenate(([True], hub[1:] != hub[:-1])))
    seat = np.full((len(starts), MEETING), -1)
    which = np.cumsum(np.concatenate(([False], hub[1:] != hub[:-1])))
    seat[which, np.arange(len(hub)) - starts[which]] = np.arange(len(hub))
    out = []
    for at in range(0, len(seat), 512):
        own = seat[at : at + 512]
        here = code[own]
        sim = here @ here.transpose(0, 2, 1)
        better = ((own >= 0)[:, :, None] & (own >= 0)[:, None, :] & (member[own][:, :, None] != member[own][:, None, :])
                  & (sim > worst[own][:, :, None]))
        i, x, y = np.nonzero(better)
        out.append((member[own[i, x]], member[own[i, y]], sim[i, x, y]))
    node, near, sim = (np.concatenate(x) for x in zip(*out))
    return pa.table({"node": node, "id": near, "sim": sim})


def joined_neighbours(graph: DataFrame, turn: int, parts: int) -> DataFrame:
    """One round of NN-descent over (node, shard, code, near)."""
    links = graph.select("node", "shard", F.explode("near").alias("n"))
    both = links.select(F.col("node").alias("hub"), F.col("n.id").alias("member"), "shard", "n.fresh").unionByName(
        links.select(F.col("n.id").alias("hub"), F.col("node").alias("member"), "shard", "n.fresh"))
    seat = F.row_number().over(Window.partitionBy("hub").orderBy(F.desc("fresh"), F.xxhash64("member", "hub", F.lit(turn))))
    seated = both.withColumn("seat", seat).where(F.col("seat") <= MEETING).select("hub", "member", "shard")
    worst = F.when(F.size("near") >= LINKS, F.element_at("near", -1)["sim"]).otherwise(F.lit(float("-inf"))).cast("float")
    known = graph.select(F.col("node").alias("member"), "code", worst.alias("worst"))
    met = seated.join(known, "member").withColumn("part", F.pmod(F.xxhash64("hub"), F.lit(parts))).groupBy("shard", "part").applyInArrow(
        meet, "node long, id long, sim float")
    old = links.select("node", F.col("n.id").alias("id"), F.col("n.sim").alias("sim"), F.lit(False).alias("fresh"))
    best = old.unionByName(met.withColumn("fresh", F.lit(True))).groupBy("node", "id").agg(
        F.max("sim").alias("sim"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sim"), "id"))
    near = best.withColumn("place", place).where(F.col("place") <= LINKS).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("sim", "id", "fresh")), asc=False).alias("near"))
    return graph.drop("near").join(near, "node", "left").withColumn("near", F.coalesce("near", F.array().cast(NEAR)))


def neighbour_graph(nodes: DataFrame, space: Workspace, rounds: int = 4) -> DataFrame:
    """Per vector of (node, shard, embedding) its nearest others in its shard, as (node, near)."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    size = nodes.agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest")).first()
    graph = space.write(nodes.groupBy("shard").applyInArrow(
        first_links(size.longest or 1.0), f"node long, shard long, code binary, near {NEAR}"), "graph-0")
    for turn in range(1, rounds + 1):
        graph = space.write(joined_neighbours(graph, turn, min(SHARD_ROWS, size.rows) // 4096 + 1), f"graph-{turn}")
        space.drop(f"graph-{turn - 1}")
    return graph.select("node", F.transform("near", lambda n: n["id"]).alias("near"))


def both_ways(node: np.ndarray, near: pa.ChunkedArray) -> np.ndarray:
    """Links of a shard in both directions, as positions; a row is filled up with the number of vectors."""
    near = near.combine_chunks()
    start = np.repeat(np.arange(len(node)), near.value_lengths().to_numpy())
    end = np.searchsorted(node, near.flatten().to_numpy())
    pairs = np.unique(np.concatenate((start * len(node) + end, end * len(node) + start)))
    start, end = pairs // len(node), pairs % len(node)
    place = np.arange(len(pairs)) - np.searchsorted(start, start)
    table = np.full((len(node), 3 * LINKS), len(node))
    fits = place < 3 * LINKS
    table[start[fits], place[fits]] = end[fits]
    return table


def walk(asked: np.ndarray, flat: np.ndarray, links: np.ndarray, beam: int, entries: int, stride: int = 8) -> np.ndarray:
    """Positions of the best vectors found for each query, at most `beam`; missing ones are the number of vectors."""
    size, rows = len(flat), np.arange(len(asked))[:, None]
    padded = np.concatenate((flat, np.zeros((1, flat.shape[1]), flat.dtype)))
    seen = np.zeros((len(asked), size + 1), bool)
    seen[:, size] = True
    start = np.unique(np.linspace(0, size - 1, min(entries, size)).astype(np.int64))
    seen[:, start] = True
    front, score = np.tile(start, (len(asked), 1)), asked @ flat[start].T
    tried = np.zeros(front.shape, bool)
    while True:
        if front.shape[1] > beam:
            best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            front, score, tried = (np.take_along_axis(x, best, axis=1) for x in (front, score, tried))
        open_score = np.where(tried, -np.inf, score)
        turn = np.argpartition(-open_score, min(stride, front.shape[1]) - 1, axis=1)[:, :stride]
        live = np.take_along_axis(open_score, turn, axis=1) > -np.inf
        if not live.any():
            return front
        np.put_along_axis(tried, turn, True, axis=1)
        found = links[np.minimum(np.take_along_axis(front, turn, axis=1), size - 1)]
        found[~live] = size
        found = np.sort(found.reshape(len(asked), -1), axis=1)
        fresh = ~seen[rows, found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        found = np.where(fresh, found, size)
        width = max(int(fresh.sum(axis=1).max()), 1)
        found = np.take_along_axis(found, np.argsort(~fresh, axis=1, kind="stable")[:, :width], axis=1)
        more = np.where(found < size, np.einsum("qd,qkd->qk", asked, padded[found]), -np.inf)
        front, score = np.column_stack((front, found)), np.column_stack((score, more))
        tried = np.column_stack((tried, found == size))


def answer(k: int, beam: int, entries: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For one shard and one block of queries: the best `k` + 1 vectors found for each query, by exact inner product."""

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(queries):
            shard = shard.take(pa.array(np.argsort(shard["node"].to_numpy(), kind="stable")))
            node, exact, asked = shard["node"].to_numpy(), matrix(shard["embedding"], np.float64), matrix(queries["embedding"], np.float64)
            links, light, query = both_ways(node, shard["near"]), exact.astype(np.float32), queries["node"].to_numpy()
            for at in range(0, len(asked), 512):
                own = asked[at : at + 512]
                found = walk(own.astype(np.float32), light, links, beam, entries)
                score = np.where(found < len(node), np.einsum("qd,qkd->qk", own, exact[np.minimum(found, len(node) - 1)]), -np.inf)
                least = -np.partition(-score, min(k, score.shape[1] - 1), axis=1)[:, min(k, score.shape[1] - 1)]
                i, j = np.nonzero((score >= least[:, None]) & (score > -np.inf))
                out.append((query[at + i], node[found[i, j]], score[i, j]))
        asked_by, found_node, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query": asked_by, "node": found_node, "score": score})

    return search


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 20, beam: int = 256, entries: int = 512) -> DataFrame:
    """For the rows of (vec_id, embedding) that `asks` selects, their nearest other rows: (query_id, rank, vec_id, score)."""
    space = Workspace(vectors.sparkSession, "neighbours")
    clean = F.transform("embedding", lambda x: x + F.lit(0).cast("float"))
    rows = space.write(vectors.where(F.col("vec_id").isNotNull() & sound("embedding")).select(
        "vec_id", F.xxhash64(clean).alias("node"), clean.alias("embedding"), F.coalesce(asks, F.lit(False)).alias("asks")), "rows")
    nodes = space.write(points(rows), "points")
    graph = nodes.join(neighbour_graph(nodes, space), "node")
    asked = space.write(nodes.join(rows.where("asks").select("node").distinct(), "node", "left_semi"), "asked")
    blocks = asked.count() // QUERY_ROWS + 1
    width = F.shiftright("shard", 32)
    shards = nodes.select(F.col("shard").alias("home"), width.alias("width")).distinct()
    queries = asked.select("node", "embedding", width.alias("width"), F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("part")).join(shards, "width")
    everywhere = graph.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = space.write(everywhere.groupBy("shard", "block").cogroup(queries.groupBy("home", "part")).applyInArrow(
        answer(k, beam, entries), "query long, node long, score double"), "found")
    smallest = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = rows.select("node", "vec_id").withColumn("place", smallest).where(F.col("place") <= k + 1).drop("place")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = found.join(copies, "node").withColumn("place", place).where(F.col("place") <= k + 1).groupBy(F.col("query").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score", "node"))).alias("best"))
    own = F.expr("array_position(transform(best, x -> x.vec_id = query_id AND x.node = node), true)")
    others = F.expr(f"slice(filter(best, (x, i) -> i != own - 1), 1, {int(k)})")
    return rows.where("asks").select(F.col("vec_id").alias("query_id"), "node").join(best, "node").withColumn("own", own).select(
        "query_id", F.posexplode(others).alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("b.vec_id").alias("vec_id"), F.col("b.score").alias("score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
