"""Near-duplicate embeddings by Euclidean (p-stable) hashing with exact cosine checks.

Vectors are scaled to length one, projected on random directions and cut into steps
of fixed width; several steps make one key, and independent keys (tables) let close
vectors meet at least once. Whoever shares a key is compared exactly, in blocks.
Keys get longer as the most frequent label gets more vectors, so that a vector meets
about as many strangers in each table of a large corpus as of a small one, and tables
are added so that near pairs meet as surely as before: a pair with cosine 0.93 is missed in 3 of
1,000 cases and one with 0.96 in fewer than 1 of 100,000. Equal vectors are compared once.

Only vectors with equal, non-null labels are compared. Defined cases: a vector that is
null, zero, or holds null or non-finite numbers links with nothing, and so do vectors of
different lengths; rows that repeat a vec_id are vectors of their own with that id; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatlens.llm.bytetext import mix
from tatlens.llm.linking import components, each_block, gathered, in_blocks, shared_keys
from tatlens.llm.tables import Workspace, read_table


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def step_agreement(cosine: float, width: float) -> float:
    """The chance that two vectors of length one fall into the same step of a random projection."""
    ratio = width / math.sqrt(max(2 - 2 * cosine, 1e-6))
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def key_shape(vectors: int, threshold: float = 0.93, width: float = 1.5, missed: float = 0.003) -> tuple[int, int]:
    """Tables and projections for so many vectors of one label.

    Unrelated vectors (cosine 0) that share a given key stay at about one in `vectors`, with eight
    projections at least; the tables follow from the share of pairs at the threshold that may be missed.
    """
    projections = max(8, math.ceil(math.log(max(vectors, 1)) / -math.log(step_agreement(0.0, width))))
    return math.ceil(math.log(missed) / math.log1p(-step_agreement(threshold, width) ** projections)), projections


def hash_vectors(vectors: np.ndarray, labels: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One key per vector and table; the label is part of it."""
    draw = np.random.default_rng((seed, vectors.shape[1]))
    steps = np.floor((vectors @ draw.standard_normal((vectors.shape[1], tables * projections))
                      + draw.uniform(0, width, tables * projections)) / width).astype(np.int64).astype(np.uint64)
    steps = steps.reshape(len(vectors), tables, projections)
    key = mix(labels.astype(np.int64).astype(np.uint64)[:, None] * np.uint64(1 << 20) + np.arange(tables, dtype=np.uint64))
    for k in range(projections):
        key = mix(key + steps[:, :, k])
    return key.view(np.int64)


def near_embeddings(vectors: DataFrame, threshold: float = 0.93, width: float = 1.5, seed: int = 11) -> DataFrame:
    """Per row of (vec_id, embedding, label): vec_id, n_links, component_id and kept (the smallest id of its component)."""
    space = Workspace(vectors.sparkSession, "embeddings")
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    node = F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", F.transform("embedding", lambda x: x + F.lit(0.0))))
    rows = space.write(vectors.select("vec_id", "label", "embedding", node.alias("node")), "rows")
    largest = rows.where(F.col("node").isNotNull()).select("label", "node").distinct().groupBy("label").count().agg(F.max("count")).first()[0]
    tables, projections = key_shape(largest or 0, threshold, width)
    distinct = rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, labels = batch.column(4), batch.column(3).to_numpy()
            sizes = column.value_lengths().to_numpy()
            out: list = [None] * len(batch)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                flat = column.take(pa.array(own)).flatten().to_numpy().astype(np.float64).reshape(-1, size)
                for i, row in zip(own.tolist(), hash_vectors(unit(flat), labels[own], tables, projections, width, seed)):
                    out[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    kind = rows.schema["embedding"].dataType.simpleString()
    nodes = space.write(distinct.mapInArrow(
        keys, f"node long, copies long, least {rows.schema['vec_id'].dataType.simpleString()}, "
              f"label {rows.schema['label'].dataType.simpleString()}, embedding {kind}, keys array<long>"), "nodes")
    members = shared_keys(nodes.select(F.explode("keys").alias("key"), "node"), space)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in each_block(batches):
            ids, links, hubs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            own, node, copies = table["own"].to_numpy(), table["node"].to_numpy(), table["copies"].to_numpy()
            place = {name: table.column_names.index(name) for name in ("embedding", "keys")}
            for a, b in blocks:
                part = table.slice(a, b - a).combine_chunks()
                sizes = part.column(place["embedding"]).combine_chunks()
                lengths = sizes.value_lengths().to_numpy()
                if lengths.min() != lengths.max():
                    continue
                flat = unit(sizes.flatten().to_numpy().astype(np.float64).reshape(b - a, -1))
                near = flat @ flat.T >= threshold
                np.fill_diagonal(near, False)
                if table["low"][a].as_py() != table["high"][a].as_py():
                    near &= own[a:b, None] != own[None, a:b]
                if not near.any():
                    continue
                x, y = np.nonzero(near)
                sign = part.column(place["keys"]).combine_chunks().flatten().to_numpy().reshape(b - a, -1)
                same = sign[x] == sign[y]
                first = sign[x, same.argmax(axis=1)] == table["key"][a].as_py()
                x, y = x[first], y[first]
                least = np.arange(b - a)
                for _ in range(b - a):
                    before = least.copy()
                    np.minimum.at(least, x, before[y])
                    if (least == before).all():
                        break
                found = np.unique(x)
                ids.append(node[a:b][found])
                links.append(np.bincount(x, copies[a:b][y], b - a)[found].astype(np.int64))
                hubs.append(node[a:b][least[found]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, links, hubs)], ["node", "links", "hub"])

    blocks = gathered(in_blocks(members).join(nodes.select("node", "copies", "embedding", "keys"), "node").select(
        "key", "low", "high", "own", "node", "copies", "embedding", "keys"))
    found = space.write(blocks.mapInArrow(compare, "node long, links long, hub long"), "links")
    total = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select("node", "hub").distinct(), space, "component")
    least = joined.join(nodes.select("node", "least"), "node").groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(space.write(least, "least"), "component").select("node", "component_id")
    result = space.write(nodes.select("node", "copies", "least").join(total, "node", "left").join(named, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id")), "result")
    return rows.select("vec_id", "node").join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector: its direct links, its component, and whether it is the one to keep."""
    return near_embeddings(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label"))
