"""Merkle manifest of a dataset, with only every third level of each tree on disk.

Each row is a leaf; every group of rows has a tree of its own, and the tops of
these trees are the leaves of one more tree, whose top is the root of the
dataset.  A stored row is an aligned subtree: up to 512 neighbouring nodes of
one level.  The two levels above them are never written: a proof is drawn by
computing them again from the stored row, and only its siblings are kept.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.llm.texts import read, stored
from stockline.sources.tables import run_folder, written

#: Children of a node, levels from one stored level to the next, nodes in an aligned subtree.
FAN, STRIDE = 8, 3
SPAN = FAN ** STRIDE
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

SIBLINGS = "array<struct<left: string, right: string>>"
NODE = "tree string, position long, total long, digest string"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values: each ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    return F.aggregate(siblings, digest, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """An aligned subtree's levels, from its stored nodes up to its top; ``total`` counts the tree's nodes on the stored level."""
    levels = [nodes]
    while total > 1 and len(levels) <= STRIDE:
        below = levels[-1]
        levels.append([_digest(below[i:i + FAN]) for i in range(0, len(below), FAN)])
        total = -(-total // FAN)
    return levels


def _tops(batches):
    """The top of every aligned subtree, as a node of the next stored level."""
    for batch in batches:
        rows = [(r["tree"], r["block"], -(-r["total"] // SPAN), _levels([n["digest"] for n in r["nodes"]], r["total"])[-1][0])
                for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True) if rows else [[]] * 4, [pa.string(), pa.int64(), pa.int64(), pa.string()], strict=True)],
            ["tree", "position", "total", "digest"])


def _siblings(batches):
    """Every node of the aligned subtrees with its siblings up to the root; ``above`` holds those of the subtree's top."""
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for batch in batches:
        for at in range(batch.num_rows):
            own = batch.slice(at, 1)
            row, nodes = own.drop_columns(["nodes"]).to_pylist()[0], own.column("nodes").flatten()
            digests = nodes.field("digest").to_pylist()
            # the siblings of a node serve all leaves below it
            runs = [[{"left": "".join(level[i - i % FAN:i]), "right": "".join(level[i + 1:i - i % FAN + FAN])} for i in range(len(level))]
                    for level in _levels(digests, row["total"])[:-1]]
            paths = [[run[i // FAN ** k] for k, run in enumerate(runs)] + row["above"] for i in range(len(digests))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(digests), pa.string()), nodes, pa.array([row["subroot"]] * len(digests), pa.string()),
                 pa.array(paths, kind)], ["tree", "node", "subroot", "siblings"])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their tree by ``order``, and the tree's ``total``.

    Rows are sorted into ranges, so that a tree with most rows is spread over
    many tasks; a small table says how many rows of a tree lie in earlier ranges.
    """
    rows = stored(rows.withColumn("tie", F.monotonically_increasing_id()), "leaves")  # equal rows are spread, too
    keys = ["tree", *order, "tie"]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "leaves")
    runs = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"),
                       F.sum("rows").over(tree).alias("total"))
    return (ranged.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
            .withColumn("position", F.col("place") + F.col("shift")).drop("of", "in", "shift", "part", "place", "tie"))


def _subtrees(nodes: DataFrame, *more: str) -> DataFrame:
    """One row per aligned subtree, its nodes in order."""
    return (nodes.groupBy("tree", "total", F.floor(F.col("position") / SPAN).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("position", "digest", *more))).alias("nodes")))


def _grown(leaves: DataFrame, path: str, *more: str) -> list[DataFrame]:
    """Write the stored levels of all trees over ``leaves``; the last holds one node per tree."""
    levels = [written(_subtrees(leaves, *more), f"{path}-0")]
    while (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        levels.append(written(_subtrees(levels[-1].mapInArrow(_tops, NODE)), f"{path}-{len(levels)}"))
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame | None = None) -> DataFrame:
    """Every leaf with its siblings: (tree, node, subroot, siblings), drawn level by level.

    ``tops`` has (tree, position, subroot, siblings) of the trees' tops, none for a single tree.
    """
    above = tops
    for level in reversed(levels):
        if above is None:
            level = level.withColumns({"subroot": F.lit(None).cast("string"), "above": F.array().cast(SIBLINGS)})
        else:
            up = above.select(F.col("tree").alias("of"), F.col("position").alias("at"), "subroot", F.col("siblings").alias("above"))
            level = level.join(up, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        node = level.schema["nodes"].dataType.elementType.simpleString()
        found = level.select("tree", "total", "nodes", "subroot", "above").mapInArrow(
            _siblings, f"tree string, node {node}, subroot string, siblings {SIBLINGS}")
        above = found.withColumn("position", F.col("node.position"))
    return found


class Manifest:
    """The stored levels of a dataset's trees: those of its groups and those over their tops."""

    def __init__(self, groups: list[DataFrame], top: list[DataFrame]):
        self.groups, self.top = groups, top

    def root(self) -> str | None:
        """Digest of the whole dataset, none if it is empty."""
        row = self.top[-1].select(F.col("nodes")[0]["digest"]).first()
        return row and row[0]

    def proofs(self) -> DataFrame:
        """Every leaf with its proof: (tree, node, subroot, siblings), siblings from the leaf up to the root.

        ``node`` holds the leaf's position, digest and carried columns.
        """
        tops = _proofs(self.top).select(F.col("node.name").alias("tree"), F.lit(0).cast("long").alias("position"),
                                        F.col("node.digest").alias("subroot"), "siblings")
        return _proofs(self.groups, tops)


def write_manifest(docs: DataFrame, path: str, columns=COLUMNS, group: str = "lang", key: str = "doc_id",
                   carry: dict[str, Column] | None = None) -> Manifest:
    """Write the manifest of ``docs`` below ``path``.

    A leaf covers ``columns`` of one row; leaves of one ``group`` ascend by
    ``key``, those with equal keys by digest.  A null group is a group of its
    own and comes first, null keys come first, repeated rows are leaves each.
    An empty table has no leaves and no root.  ``carry`` names further
    expressions over ``docs`` to keep beside the leaves.
    """
    carry = {"key": F.col(f"`{key}`"), **(carry or {})}
    leaves = docs.select(F.col(f"`{group}`").cast("string").alias("tree"), leaf_digest(*(F.col(f"`{c}`") for c in columns)).alias("digest"),
                         *(c.alias(name) for name, c in carry.items()))
    groups = _grown(_numbered(leaves, "key", "digest"), f"{path}/groups", *carry)
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("nodes")[0]["digest"].alias("digest"), F.col("tree").alias("name"))
    return Manifest(groups, _grown(_numbered(tops, "name"), f"{path}/top", "name"))


def checked(manifest: Manifest, received: str) -> DataFrame:
    """Check the digests in the carried column ``received`` against the root.

    They are the rows' digests as someone else holds them.  Returns (key, leaf,
    subroot, root, siblings, folded_root, verified): ``folded_root`` is what
    the received digest gives with the siblings of the true tree.
    """
    return (manifest.proofs().withColumn("root", F.lit(manifest.root()).cast("string"))
            .withColumn("folded_root", folded(F.col(f"node.{received}"), F.col("siblings")))
            .select("node.key", F.col("node.digest").alias("leaf"), "subroot", "root", "siblings", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which a third of the texts lost their capital letters."""
    docs = read(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hit = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    text = F.when(hit, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    received = leaf_digest(*(text if c == "text" else F.col(c) for c in COLUMNS))
    manifest = write_manifest(docs, run_folder(spark, "manifest"), carry={"received": received})
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), ""), 256)
    return checked(manifest, "received").select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof.alias("proof_sha256"),
                                                "folded_root", "verified")
