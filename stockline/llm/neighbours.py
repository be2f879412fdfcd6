"""Nearest neighbours by a forest of hash prefixes.

Each tree sorts all vectors by a long hash string, one bit per random plane.
Vectors that share a prefix are neighbours in this order, so a query's longest
matches lie around its own place, and a shorter prefix is a wider range.  The
sorted arrays are cut into blocks that tasks hold one at a time.

A search first goes down to the blocks with the query's own string.  The
neighbours found there tell how far up it has to go: all trees together give
up one bit after the other until a vector as near as the last one found would
share the prefix in some tree with the wanted probability.  On tight clusters
that is a long prefix and few rows; on vectors without any structure it comes
near the root.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.llm.texts import ranges, read, stored

#: Trees, bits of a hash string, and trees searched on the way down.
TREES, BITS, FIRST = 8, 62, 2
#: Vectors in a block, and vectors (about) that the cuts between blocks are drawn from.
BLOCK, SAMPLE = 4096, 100_000
FOUND = "query long, node long, score double"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as rows of ``width`` doubles, shorter lists filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), ranges(np.zeros(len(sizes), np.int64), sizes)] = column.flatten().to_numpy()
    return out


def packed(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


class Forest:
    """Hash planes and the cuts of the sorted arrays; a few megabytes whatever the number of vectors."""

    def __init__(self, width: int, longest: float, kind: str):
        self.width, self.longest, self.kind = width, longest, kind
        self.planes = np.random.default_rng(7).normal(size=(width + 1, TREES * BITS))
        self.cuts, self.parts = [np.zeros(0, np.int64)] * TREES, {}

    def strings(self, x: np.ndarray, asked: bool) -> np.ndarray:
        """(row, tree) hash strings.

        Vectors get one more component that makes them equally long; queries
        get a zero there, so the angle between them orders like the inner product.
        """
        more = np.zeros(len(x)) if asked else np.sqrt(np.maximum(self.longest ** 2 - (x * x).sum(1), 0))
        bits = np.concatenate([x, more[:, None]], 1) @ self.planes > 0
        return bits.reshape(len(x), TREES, BITS) @ (1 << np.arange(BITS)[::-1])

    def cut(self, sample: np.ndarray, blocks: int) -> None:
        """Cut every tree's order into ``blocks`` with about equally many vectors of the sample."""
        at = np.arange(1, blocks) * len(sample) // blocks
        self.cuts = [np.sort(own)[at] for own in sample.T]

    def blocks(self, strings: np.ndarray, tree: int) -> np.ndarray:
        return np.searchsorted(self.cuts[tree], strings, side="right") | tree << 24

    def depth(self, score: np.ndarray, size: np.ndarray, recall: float) -> np.ndarray:
        """Longest prefix at which a vector with that inner product shares it in some tree with probability ``recall``."""
        cosine = np.clip(score / (size * self.longest), -1, 1)
        same = np.clip(1 - np.arccos(cosine) / np.pi, 1e-9, 1 - 1e-9)
        return np.clip(np.log(1 - (1 - recall) ** (1 / TREES)) / np.log(same), 0, BITS).astype(np.int64)


def _best(batches, k: int, forest: Forest):
    """The ``k`` nearest vectors of its block for every query; each part brings its vectors first, then its queries."""
    part, vectors = None, []
    tolerance = 1e-12 * forest.longest

    def search(nodes, x, queries, q, least):
        scores = q @ x.T
        slack = tolerance * np.sqrt((q * q).sum(1))
        floor = least - slack
        if x.shape[0] > k:
            floor = np.maximum(floor, np.partition(scores, -k, 1)[:, -k] - slack)
        i, j = np.nonzero(scores >= floor[:, None])
        exact = np.einsum("ij,ij->i", q[i], x[j])  # the same digits in every block
        order = np.lexsort((nodes[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        i, j, exact = i[rank < k], j[rank < k], exact[rank < k]
        return pa.RecordBatch.from_arrays([pa.array(queries[i]), pa.array(nodes[j]), pa.array(exact)], ["query", "node", "score"])

    for batch in batches:
        if not batch.num_rows:
            continue
        parts, asked, nodes, least = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "asked", "node", "least"))
        x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), forest.kind).reshape(len(nodes), -1)
        marks = np.flatnonzero((parts[1:] != parts[:-1]) | (asked[1:] != asked[:-1])) + 1
        for a, b in zip([0, *marks], [*marks, len(nodes)], strict=True):
            if parts[a] != part:
                part, vectors = parts[a], []
            if not asked[a]:
                vectors.append((nodes[a:b], x[a:b].astype(float)))
            elif vectors:
                vectors = [tuple(np.concatenate(c) for c in zip(*vectors, strict=True))]
                for at in range(a, b, 256):
                    own = slice(at, min(at + 256, b))
                    yield search(*vectors[0], nodes[own], x[own].astype(float), least[own])


def _met(vectors: DataFrame, queries: DataFrame, k: int, forest: Forest) -> DataFrame:
    """Bring the queries to the vectors of their parts and search there."""
    both = vectors.withColumns({"asked": F.lit(False), "least": F.lit(0.0)}).unionByName(queries.withColumn("asked", F.lit(True)))
    both = both.select("part", "asked", "node", "least", "vector").repartition("part").sortWithinPartitions("part", "asked")
    return both.mapInArrow(lambda b: _best(b, k, forest), FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every query by inner product: (query_id, rank, vec_id, score).

    Both tables have an id and a vector; a query's own id is no candidate.
    ``recall`` is the probability with which each neighbour is found, counted
    for the last of them.  Ties go to the smaller id.  Vectors that are null,
    empty, zero or hold null or non-finite components, and rows without an id,
    take no part.  Shorter vectors count as filled up with zeros.  Repeated
    rows count once; an id with several vectors counts with the best of them.
    Equal vectors are searched once.  An empty table gives no rows.
    """
    number = "double" if "float" not in vectors.schema[vector_column].dataType.simpleString() else "float"

    def sound(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast(f"array<{number}>").alias("v"))
        return rows.where("id is not null").where(F.exists("v", lambda x: x != 0) & F.forall(
            "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    most = k + 1  # one may be the query itself
    copies = sound(vectors).withColumn("copy", F.dense_rank().over(Window.partitionBy("v").orderBy("id"))).where(F.col("copy") <= most)
    classes = stored(copies.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("node", F.col("ids")[0]), "vectors")
    asked = sound(queries)
    searched = stored(asked.groupBy("v").agg(F.min("id").alias("node")), "queries")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    size = classes.select(F.size("v").alias("width"), length.alias("length")).agg(F.count("*"), F.max("width"), F.max("length")).first()
    width = max(size[1] or 1, searched.agg(F.max(F.size("v"))).first()[0] or 1)
    forest = Forest(width, size[2] or 1.0, "<f4" if number == "float" else "<f8")

    def strings(batches):
        for batch in batches:
            own = forest.strings(matrix(batch.column("v"), width), False)
            yield pa.RecordBatch.from_arrays([packed(own)], ["strings"])

    sample = classes.sample(min(1.0, SAMPLE / max(size[0], 1)), seed=1).select("v").mapInArrow(strings, "strings binary").toArrow()
    sample = np.frombuffer(b"".join(sample.column("strings").to_pylist()), np.int64).reshape(-1, TREES)
    if len(sample):
        forest.cut(sample, max(1, min(-(-size[0] // BLOCK), len(sample) // 16)))

    # blocks that hold too many vectors all the same are dealt out in parts
    def blocks(batches):
        for batch in batches:
            own = forest.strings(matrix(batch.column("v"), width), False)
            found, counts = np.unique(np.stack([forest.blocks(own[:, t], t) for t in range(TREES)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["block", "rows"])

    large = classes.select("v").mapInArrow(blocks, "block long, rows long").groupBy("block").agg(F.sum("rows").alias("rows"))
    forest.parts = {r["block"]: -(-r["rows"] // BLOCK) for r in large.where(F.col("rows") > 2 * BLOCK).collect()}

    def parts_of(block: np.ndarray) -> np.ndarray:
        return np.array([forest.parts.get(b, 1) for b in block.tolist()], np.int64)

    def placed(batches, trees: int):
        """Every vector in its part of each tree."""
        for batch in batches:
            x, nodes = matrix(batch.column("v"), width), batch.column("node").to_numpy()
            own, rows = forest.strings(x, False), packed(x.astype(forest.kind))
            for tree in range(trees):
                block = forest.blocks(own[:, tree], tree)
                part = block << 32 | (nodes * 0x9E3779B1 >> 7) % parts_of(block)
                yield pa.RecordBatch.from_arrays([pa.array(part), batch.column("node"), rows], ["part", "node", "vector"])

    def descended(batches):
        """Every query at its own place in the first trees, one part of the block."""
        for batch in batches:
            x, nodes = matrix(batch.column("v"), width), batch.column("node").to_numpy()
            own, rows = forest.strings(x, True), packed(x.astype(forest.kind))
            for tree in range(FIRST):
                block = forest.blocks(own[:, tree], tree)
                yield pa.RecordBatch.from_arrays([pa.array(block << 32 | nodes % parts_of(block)), batch.column("node"), rows,
                                                  pa.array(np.full(len(x), -np.inf))], ["part", "node", "vector", "least"])

    def ascended(batches):
        """Every query in all parts that its prefix reaches, the same length in all trees."""
        for batch in batches:
            x, nodes = matrix(batch.column("v"), width), batch.column("node")
            least = batch.column("least").fill_null(-np.inf).to_numpy(zero_copy_only=False)
            own, rows = forest.strings(x, True), packed(x.astype(forest.kind))
            depth = np.where(np.isfinite(least), forest.depth(least, np.sqrt((x * x).sum(1)), recall), 0)
            for tree in range(TREES):
                some = np.flatnonzero((depth > 0) | (tree == 0))  # the root of one tree holds everything
                rest = (1 << (BITS - depth[some])) - 1
                low, high = (forest.blocks(s, tree) for s in (own[some, tree] & ~rest, own[some, tree] | rest))
                block, row = ranges(low, high - low + 1), np.repeat(some, high - low + 1)
                many = parts_of(block)
                part, row = np.repeat(block << 32, many) | ranges(np.zeros(len(many), np.int64), many), np.repeat(row, many)
                for at in range(0, len(row), 10_000):
                    take = pa.array(row[at:at + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(part[at:at + 10_000]), nodes.take(take), rows.take(take),
                                                      pa.array(least[row[at:at + 10_000]])], ["part", "node", "vector", "least"])

    row, question = "part long, node long, vector binary", "part long, node long, vector binary, least double"
    here = classes.select("node", "v")
    first = _met(here.mapInArrow(lambda b: placed(b, FIRST), row), searched.mapInArrow(descended, question), most, forest)
    bound = (first.groupBy("query").agg(F.sort_array(F.collect_set(F.struct("score", "node")), asc=False).alias("best"))
             .select(F.col("query").alias("node"), F.get("best", F.lit(most - 1))["score"].alias("least")))
    second = _met(here.mapInArrow(lambda b: placed(b, TREES), row),
                  searched.join(bound, "node", "left").mapInArrow(ascended, question), most, forest)
    found = second.groupBy("query", "node").agg(F.max("score").alias("score"))
    by_score = [F.desc("score"), "node"]
    found = found.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("at") <= most)
    members = found.join(classes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("node"))
    members = members.groupBy("query", "node").agg(F.max("score").alias("score"))
    members = members.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("at") <= most)
    lists = members.groupBy("query").agg(F.collect_list(F.struct("score", "node")).alias("found"))
    answers = asked.join(searched.join(lists, searched["node"] == lists["query"]).select("v", "found"), "v")
    answers = (answers.select(F.col("id").alias("query_id"), F.explode("found").alias("f")).where(F.col("query_id") != F.col("f.node"))
               .groupBy("query_id", F.col("f.node").alias("vec_id")).agg(F.max("f.score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every one whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
