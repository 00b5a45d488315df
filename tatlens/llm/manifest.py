"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last tree. On every level each node is
joined with its siblings, whose places follow from its own: the other slots of its run of `arity` nodes (for binary trees, the
place with its last bit flipped). The rows in slot zero then know their whole run and put out the parent. Proofs are
put together from the top down, so that the upper part of a proof is built once for all rows below it.

All work is spread over places in the tree, never over groups: a group that holds most rows is no heavier than others.

Defined cases: nulls in any column have a digest of their own, as has a null group; rows that repeat an id are leaves next to
each other; equal rows are interchangeable; an empty table gives an empty manifest; other columns are kept, except those
named subroot, root or proof, which make way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tatlens.llm.tables import Workspace, read_table, remainder

#: The hashes of the siblings before and after a node, one after the other; between hashing steps, hashes are kept as 32 bytes.
STEP = "struct<before:binary,after:binary>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of several values, each with its length before it, so that no two rows share the text that is hashed."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(leaves: DataFrame, space: Workspace, name: str) -> DataFrame:
    """Leaves (tree, key, leaf, row) with their place among the leaves of their tree, from 0, in the order of key and leaf.

    Places are counted within sorted ranges; the ranges' sizes, one row per range and tree, give where each begins.
    """
    ranged = space.write(leaves.repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf").select(
        "*", F.monotonically_increasing_id().alias("seat")), name)
    part = F.shiftright("seat", 33)
    sizes = ranged.groupBy("tree", part.alias("part")).agg(F.min("seat").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = space.write(sizes.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")), f"{name}-starts")
    return ranged.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("place", F.col("seat") + F.col("shift")).drop(
        "seat", "shift", "part")


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes (tree, place, hash) with the hashes of the siblings before and after them."""
    slot = F.col("place") % arity
    if arity == 2:
        places = F.array(F.col("place").bitwiseXOR(F.lit(1)))
    else:
        places = F.transform(F.sequence(F.lit(1), F.lit(arity - 1)), lambda k: F.col("place") - slot + (slot + k) % arity)
    wanted = nodes.select("tree", "place", F.explode(places).alias("sibling"))
    siblings = nodes.select("tree", F.col("place").alias("sibling"), F.col("hash").alias("_hash"))
    found = wanted.join(siblings, ["tree", "sibling"]).groupBy("tree", "place").agg(
        F.sort_array(F.collect_list(F.struct("sibling", "_hash"))).alias("_siblings"))

    def side(before: bool) -> Column:
        kept = F.filter("_siblings", lambda s: (s["sibling"] < F.col("place")) == F.lit(before))
        return F.coalesce(joined(F.transform(kept, lambda s: s["_hash"])), F.lit(b""))

    return nodes.join(found, ["tree", "place"], "left").select("tree", "place", "hash", F.struct(
        side(True).alias("before"), side(False).alias("after")).alias("step"))


def joined(hashes: Column) -> Column:
    """Several hashes, one after the other."""
    return F.aggregate(hashes, F.lit(b""), lambda all_, one: F.concat(all_, one))


def hash_of(hashes: Column) -> Column:
    """SHA-256 of hashes written as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(hashes)), 256))


def text_of(hash_: Column) -> Column:
    return F.lower(F.hex(hash_))


def folded(hash_: Column, step: Column) -> Column:
    """The parent's hash of a node and its siblings."""
    return hash_of(F.concat(step["before"], hash_, step["after"]))


def climbed(nodes: DataFrame, arity: int, space: Workspace, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over nodes (tree, place, hash), from the leaves up, and the trees' tops (tree, top, level)."""
    levels, tops, level = [], None, 0
    while True:
        alone = nodes.groupBy("tree").agg(F.max("place").alias("last"), F.min("hash").alias("top")).where("last = 0").select(
            "tree", "top", F.lit(level).alias("level"))
        alone = space.write(alone, f"{name}-tops-{level}")
        tops = alone if tops is None else tops.unionByName(alone)
        growing = nodes.join(alone.select("tree"), "tree", "left_anti")
        if not growing.take(1):
            return levels, tops
        levels.append(space.write(with_siblings(growing, arity), f"{name}-level-{level}"))
        nodes = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", (F.col("place") / arity).cast("long").alias("place"), folded(F.col("hash"), F.col("step")).alias("hash"))
        level += 1


def proofs(levels: list[DataFrame], ends: DataFrame, arity: int, space: Workspace, name: str) -> DataFrame:
    """Proofs of all leaves, as (tree, place, proof, and what `ends` holds), from the proofs of the trees' tops.

    `ends` holds tree, level (of the tree's top) and proof (from the top on) with further columns of the tree.
    """
    more = [c for c in ends.columns if c not in ("tree", "level", "proof")]
    above = None
    for level in range(len(levels), -1, -1):
        known = ends.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "proof", *more)
        if above is not None:
            below = levels[level].withColumn("up", (F.col("place") / arity).cast("long")).join(
                above.withColumnRenamed("place", "up"), ["tree", "up"])
            known = known.unionByName(below.select("tree", "place", F.concat(F.array("step"), "proof").alias("proof"), *more))
        above = space.write(known, f"{name}-proofs-{level}") if level else known
    return above


def merkle_manifest(rows: DataFrame, group: Column, order: Column, arity: int = 8) -> DataFrame:
    """Rows with subroot (of their group), root, and proof: per level the hashes of the siblings before and after.

    `leaf` holds each row's digest (see `row_digest`). Groups are ordered by their text, null first.
    """
    space = Workspace(rows.sparkSession, "manifest")
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = placed(rows.select(tree.alias("tree"), order.alias("key"), F.unhex("leaf").alias("leaf"), F.struct(*kept).alias("row")), space, "leaves")
    leaves = space.write(leaves.drop("key"), "placed")
    levels, tops = climbed(leaves.select("tree", "place", F.col("leaf").alias("hash")), arity, space, "rows")
    groups = placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"), F.struct("tree", "level").alias("row")),
                    space, "groups")
    groups = space.write(groups, "placed-groups")
    above, root = climbed(groups.select("tree", "place", F.col("leaf").alias("hash")), arity, space, "groups")
    ends = root.select("tree", "level", F.array().cast(f"array<{STEP}>").alias("proof"), F.col("top").alias("root"))
    ends = proofs(above, ends, arity, space, "groups").join(groups, ["tree", "place"]).select(
        F.col("row.tree").alias("tree"), F.col("row.level").alias("level"), "proof", "root", F.col("leaf").alias("subroot"))
    found = proofs(levels, space.write(ends, "ends"), arity, space, "rows")
    return leaves.join(found, ["tree", "place"]).select(
        "row.*", *(text_of(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")), "proof")


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all sibling hashes of a proof, from the leaf's level up."""
    return text_of(hash_of(joined(F.transform(proof, lambda s: F.concat(s["before"], s["after"])))))


def root_from(leaf: Column, proof: str = "proof") -> Column:
    """The root that a leaf leads to by its proof; it is the manifest's root only if the row is unchanged."""
    return text_of(F.aggregate(proof, F.unhex(leaf), folded))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still verifies after some documents were lower-cased."""
    documents = read_table(spark, sf_dir, "documents")

    def digest(text: Column) -> Column:
        return row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = documents.select("doc_id", "lang", digest(F.col("text")).alias("leaf"),
                            F.when(remainder(F.col("doc_id"), 3) == 0, digest(lowered)).alias("tampered"))
    found = merkle_manifest(rows, F.col("lang"), F.col("doc_id"))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"),
                        root_from(F.coalesce("tampered", "leaf")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
