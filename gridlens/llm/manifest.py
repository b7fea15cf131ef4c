"""A manifest of a dataset: a Merkle tree over its rows, with a proof for every row.

Every row is a leaf, the SHA-256 of its column values. The leaves of a group, in key order, form a tree: each two
neighbours become the hash of both, a last one without a neighbour becomes its own hash, until one is left. The tops of
the groups' trees form one more tree, whose top is the root. A row's proof is the siblings that it meets on its way up;
hashing the row with them gives the root, if nothing was changed.

Trees of any size are built in tiers. A block of neighbouring leaves derives its inner nodes by itself; only its top goes
on to the next tier. On the way back, all proofs of a block miss the same nodes above it. These are fetched once
for the block, which then expands the proof of each leaf from them and from the inner nodes that the leaves share.

Null values, keys and groups are values of their own, and null groups come first. Rows with equal keys are ordered by their
hashes. An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import saved
from gridlens.operators.paging import page_assign

#: A block has 2 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
#: Siblings from the leaf up; `before` tells that the sibling is the left one.
PATH = "array<struct<before: boolean, digest: string>>"
PATH_TYPE = pa.list_(pa.struct([("before", pa.bool_()), ("digest", pa.string())]))


def row_digest(columns: Sequence[Column | str]) -> Column:
    """The hash of a row: per column a dash for null, else the value's length in bytes, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The top that a leaf has with the siblings of its path. A sibling without digest stands for none."""
    return F.aggregate(
        path,
        F.col(leaf) if isinstance(leaf, str) else leaf,
        lambda node, s: F.sha2(F.when(s.digest.isNull(), node).when(s.before, F.concat(s.digest, node)).otherwise(F.concat(node, s.digest)), 256),
    )


def inner_levels(nodes: list[str], levels: int) -> list[list[str]]:
    """`nodes` and the levels above them."""
    out = [nodes]
    for _ in range(levels):
        nodes = [hashlib.sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def _levels_in_block(size: int, block_levels: int) -> int:
    """How far a block of a tree of `size` nodes goes up by itself: to the tree's top, or to the block's."""
    return min(block_levels, (size - 1).bit_length())


def tree_tiers(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """The leaves (tree, at, size, digest, ...), the tops of their blocks, those of blocks of these, up to one node per tree.

    `at` counts the nodes of a tree from 0, `size` is their number.
    """

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        tree, at, size = (rows[name][0].as_py() for name in ("tree", "at", "size"))
        node = inner_levels(rows["digest"].to_pylist(), _levels_in_block(size, block_levels))[-1]
        return pa.table({"tree": [tree], "at": [at >> block_levels], "size": [-(-size >> block_levels)], "digest": node})

    tiers = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 1
    while most > 1:
        nodes = tiers[-1].select("tree", "at", "size", "digest").groupBy("tree", F.shiftright("at", block_levels))
        tiers.append(saved(nodes.applyInArrow(top, "tree bigint, at bigint, size bigint, digest string"), "tree-tops"))
        most = -(-most >> block_levels)
    return tiers


def with_paths(tiers: list[DataFrame], above: DataFrame | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The leaves of `tree_tiers` with the `path` of each: up to its tree's top, and on along `above` (tree, path) from there."""
    paths = tiers[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(PATH).alias("path"))
    if above is not None:
        paths = above.select("tree", F.lit(0).cast("long").alias("block"), "path")
    if len(tiers) == 1:  # each tree is a single leaf
        return tiers[0].join(paths.drop("block"), "tree")

    def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        levels = inner_levels(rows["digest"].to_pylist(), _levels_in_block(rows["size"][0].as_py(), block_levels))[:-1]
        shared = fetched["path"][0].as_py()
        found = []
        for i in range(len(rows)):
            path = []
            for nodes in levels:
                path.append({"before": i % 2 == 1, "digest": nodes[i ^ 1] if i ^ 1 < len(nodes) else None})
                i >>= 1
            found.append(path + shared)
        return rows.append_column("path", pa.array(found, PATH_TYPE))

    for nodes in reversed(tiers[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", F.shiftright("at", block_levels).alias("block"))
        expanded = blocks.cogroup(paths.groupBy("tree", "block")).applyInArrow(expand, f"{schema}, path {PATH}")
        paths = expanded.withColumnRenamed("at", "block")
    return expanded


def checked_copy(table: DataFrame, copy: DataFrame, columns: Sequence[str], key: str, group: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of `table`, with each row of `copy` checked against it.

    One row per row of `table`: its `key`, `leaf`, the `subroot` of its group, the `root`, its `path`, `folded_root`, which the
    row of `copy` with that key gives with this path, and `verified`, whether that is the root. A row that `copy`
    lacks gives null and false. Of rows of `copy` with equal keys, that with the least hash counts.
    """
    received = copy.groupBy(F.col(key).alias("key_received")).agg(F.min(row_digest(columns)).alias("received"))
    rows = table.select(F.col(key).alias("key"), F.col(group).cast("string").alias("group"), row_digest(columns).alias("digest"))
    rows = rows.join(received, F.col("key").eqNullSafe(F.col("key_received")), "left").drop("key_received")
    rows = page_assign(rows, ["group", "key", "digest"]).drop("page_no")
    groups = rows.groupBy("group").agg(F.min("row_no").alias("tree"), F.count("*").alias("size"))
    groups = saved(groups.withColumnRenamed("group", "name"), "manifest-groups")
    leaves = rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).withColumn("at", F.col("row_no") - F.col("tree"))
    tiers = tree_tiers(saved(leaves.select("tree", "at", "size", "digest", "key", "received"), "manifest-leaves"), block_levels)

    # trees are named by the number of their first row, which is in the order of the groups
    tops = page_assign(tiers[-1].select(F.col("tree").alias("first"), "digest"), ["first"])
    count = groups.agg(F.count("*").alias("size"))
    tops = tops.crossJoin(count).select(F.lit(0).cast("long").alias("tree"), (F.col("row_no") - 1).alias("at"), "size", "digest", "first")
    tops = saved(with_paths(tree_tiers(saved(tops, "subroots"), block_levels), block_levels=block_levels), "subroot-paths")
    proven = with_paths(tiers, tops.select(F.col("first").alias("tree"), "path"), block_levels)
    roots = tops.select(F.col("first").alias("tree"), F.col("digest").alias("subroot"), folded("digest", "path").alias("root"))
    return (
        proven.join(roots, "tree")
        .withColumn("folded_root", folded("received", "path"))
        .select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
    )


def checked_documents(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Per document: its place in the manifest of `documents`, a digest of its proof, and whether its row in `copy` is unchanged."""
    rows = checked_copy(documents, copy, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang")
    siblings = F.array_join(F.transform("path", lambda s: s.digest), "")
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
