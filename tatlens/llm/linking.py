"""Comparing members of candidate groups in blocks, and joining links into components.

Groups may hold a large part of all rows. They are cut into parts of at most
about `limit` members; each pair of parts is one block, so a task never holds
more than two parts, and blocks of one group spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tatlens.llm.tables import Workspace

BLOCK = ("key", "low", "high")


def same_holders() -> list[Column]:
    """Two 64-bit hashes over all nodes that hold a key; together with their number and extremes they tell groups of holders apart."""
    return [F.bit_xor(F.xxhash64("node")).alias("_one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("_two")]


def shared_keys(keys: DataFrame, space: Workspace, name: str = "members", merge: bool = False) -> DataFrame:
    """Of distinct (key, node) rows, those whose key several nodes hold, with the number of holders as `size`.

    With `merge`, keys that exactly the same nodes hold become one key: they would bring the same pairs together.
    Holders count as the same if their number, their extremes and two 64-bit hashes over all of them agree.
    """
    holders = [F.min("node").alias("_least"), F.max("node").alias("_most"), *same_holders()] if merge else []
    held = keys.groupBy("key").agg(F.count("node").alias("size"), *holders).where(F.col("size") > 1)
    if merge:
        held = held.groupBy("size", "_least", "_most", "_one", "_two").agg(F.min("key").alias("key")).select("key", "size")
    return space.write(keys.join(space.write(held, f"{name}-keys"), "key"), name)


def in_blocks(members: DataFrame, limit: int = 1024, *more: str) -> DataFrame:
    """Members (key, node, size) as blocks: `own` is the member's part, `low` and `high` the parts of the block."""
    parts = F.ceil(F.col("size") / limit).cast("int")
    own = F.pmod(F.xxhash64("node", "key"), parts).cast("int")
    return members.withColumn("own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "key", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"), "own", "node", *more)


def gathered(blocks: DataFrame) -> DataFrame:
    """Bring each block's rows together, one block after the other."""
    return blocks.repartition(*BLOCK).sortWithinPartitions(*BLOCK)


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of whole blocks, with the row range of every block of at least two members."""
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        key = [table[c].to_numpy() for c in BLOCK]
        new = np.ones(len(table), bool)
        new[1:] = (key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1]) | (key[2][1:] != key[2][:-1])
        return np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*rest, batch])
        starts = cut(table)
        last = int(starts[-1])
        if last:
            bounds = starts.tolist()
            yield table.slice(0, last), [(a, b) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
        rest = table.slice(last).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, [(0, len(table))] if len(table) > 1 else []


def tree(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of a symmetric yes/no matrix: for each row its root, and the row it was reached from."""
    size = len(near)
    root, parent = np.full(size, -1), np.arange(size)
    for i in range(size):
        if root[i] < 0:
            root[i], front = i, np.asarray([i])
            while len(front):
                reached = near[front] & (root < 0)
                new = np.flatnonzero(reached.any(axis=0))
                parent[new], root[new] = front[reached[:, new].argmax(axis=0)], i
                front = new
    return root, parent


def components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Smallest node of each component, as (node, component), from (node, hub) rows; nodes of one hub belong together.

    Every node takes the smallest label that its hubs know, then its label's own label, until nothing
    changes. Tables are written between the steps: lineage stays short, and both sides of every join are
    shuffled by it, so that a hub or label with very many rows can be split.
    """
    labels = space.write(links.select("node").distinct().select("node", F.col("node").alias("component")), f"{name}-0")
    step = 0
    while True:
        step += 1
        hubs = space.write(links.join(labels, "node").groupBy("hub").agg(F.min("component").alias("least")), f"{name}-{step}-hubs")
        took = space.write(links.join(hubs, "hub").groupBy("node").agg(F.min("least").alias("component")), f"{name}-{step}-took")
        above = took.select(F.col("node").alias("component"), F.col("component").alias("_above"))
        jumped = space.write(took.join(above, "component").select("node", F.col("_above").alias("component")), f"{name}-{step}")
        changed = jumped.join(labels.withColumnRenamed("component", "_old"), "node").where(F.col("_old") != F.col("component"))
        done = not changed.take(1)
        labels = jumped
        if done:
            return labels
