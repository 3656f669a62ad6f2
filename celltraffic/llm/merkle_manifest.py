"""A Merkle tree over the rows of a dataset: one digest for all of it, and a proof for every row.

Rows of a group (such as a source) are leaves in a fixed order. Every three neighbours become one node, until
the group has one; the groups' nodes become the tree's root likewise. A row's proof holds the digests beside
its way up, so anyone can tell from the row, its proof and the root alone whether the row is unchanged.

The number of a leaf in base three says where it hangs. Leaves go to blocks of 3^6. Within a block the lowest
digit is grouped away again and again; each time three structs nest in a new one. All of that takes one
shuffle, as the block stays part of the key. Unpacking the nested struct hands each child the digests beside
it, and so makes the proofs of a whole block without a join. Only blocks, one row each, are joined with the
tree above them, which is built the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .work import saved

FAN_OUT = 3
LEVELS_PER_BLOCK = 6
BLOCK = FAN_OUT ** LEVELS_PER_BLOCK


def row_digest(*values: Column) -> Column:
    """The SHA-256 of values that tells apart every two rows: each as its length in bytes, a colon and its text; null as ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``number``, a row's place in its ``group``, and ``size``, the rows of the group.

    Range partitions hold the rows in order, and only their row counts are added up; no task sorts a group.
    """
    ordered = saved(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "leaves")
    runs = ordered.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("group", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(group).alias("size"))
    return ordered.join(runs, ["group", "part"]).withColumn("number", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Rows of ``group, size, block, node``: up to 3^6 nodes of a group nested in one struct, with their common digest."""
    digits = [F.expr(f"number div {FAN_OUT ** level} % {FAN_OUT}").alias(f"digit{level}") for level in range(LEVELS_PER_BLOCK)]
    nested = nodes.select("group", "size", F.expr(f"number div {BLOCK}").alias("block"), *digits,
                          F.struct("digest", "row").alias("node")).repartition("group", "block")
    for level in range(LEVELS_PER_BLOCK):
        above = [f"digit{upper}" for upper in range(level + 1, LEVELS_PER_BLOCK)]
        nested = nested.groupBy("group", "size", "block", *above).agg(
            F.array_sort(F.collect_list(F.struct(f"digit{level}", "node"))).alias("children"))
        digests = F.col("children.node.digest")
        # A level where the group has a single node left is above its tree.
        digest = F.when(F.col("size") > FAN_OUT ** level, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        nested = nested.select("group", "size", "block", *above,
                               F.struct(digest.alias("digest"), F.col("children.node").alias("children")).alias("node"))
    return nested


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks: of the given nodes, of those blocks, and so on, up to a single block for each group."""
    tiers = []
    while True:
        blocks = saved(_blocks(nodes), "blocks")
        tiers.append(blocks)
        if not blocks.agg(F.max("block")).first()[0]:
            return tiers
        nodes = blocks.select("group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("number"),
                              F.col("node.digest").alias("digest"), F.struct("block").alias("row"))


def _children(parents: Column, level: int) -> Column:
    """The nodes one level below, each with its way up to the root."""
    def of(parent: Column) -> Column:
        nodes = parent["node"]["children"]
        digests = nodes["digest"]

        def child(node: Column, at: Column) -> Column:
            step = F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                            F.array_join(F.slice(digests, at + 2, F.lit(FAN_OUT)), "").alias("after"))
            proof = F.when(F.col("size") > FAN_OUT ** level, F.concat(F.array(step), parent["proof"])).otherwise(parent["proof"])
            return F.struct(node.alias("node"), proof.alias("proof"))
        return F.transform(nodes, child)
    return F.flatten(F.transform(parents, of))


def _proofs(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row, digest, proof`` of every node at the bottom, with the columns of ``tops``: ``group``, the ``proof`` of its top node, others."""
    others = [name for name in tops.columns if name != "proof"]
    found = tops.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        nodes = F.array(F.struct("node", "proof"))
        for level in reversed(range(LEVELS_PER_BLOCK)):
            nodes = _children(nodes, level)
        leaves = tier.join(found, ["group", "block"]).select(*others, F.explode(nodes).alias("leaf"))
        found = leaves.select(*others, F.col("leaf.proof").alias("proof"), F.col("leaf.node.digest").alias("digest"),
                              F.col("leaf.node.row").alias("row"))
        if tier is not tiers[0]:
            found = found.select(*others, "proof", F.col("row.block").alias("block"))
    return found


def merkle_manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``row, leaf, subroot, root, proof`` for every row, whose own digest is in the column ``leaf``.

    ``row`` is the given row; leave out long columns, as all of it goes through the shuffles. Leaves of a
    group are in the order of ``order`` (nulls first, ties by digest), groups in the order of their names (null
    first, by UTF-8 bytes). ``proof`` has for each level up to the root the digests ``before`` and ``after`` the row's
    own node. Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("group"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    tiers = _tiers(_numbered(leaves, "key", "digest").drop("key"))
    subroots = tiers[-1].select(F.lit("").alias("group"), F.col("node.digest").alias("digest"),
                                F.struct("group", F.col("node.digest").alias("subroot")).alias("row"))
    upper = _tiers(_numbered(subroots, "row"))
    step = "array<struct<before: string, after: string>>"
    root = upper[-1].select("group", F.col("node.digest").alias("root"), F.array().cast(step).alias("proof"))
    tops = _proofs(upper, root).select("row.group", "row.subroot", "root", "proof")
    return _proofs(tiers, tops).select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")
