"""Near-duplicate vectors by cross-polytope hashing.

Vectors are rotated by random sign flips and fast Hadamard transforms; the
coordinate with the largest size, with its sign, is the hash.  Each table
joins two such hashes and also probes the runners-up.  Vectors that share a
bucket are compared in double precision.

Exact copies are compared once.  A bucket with very many vectors is cut into
parts, and every pair of parts is a unit of work of its own, so no task holds
more than two parts and no pair is left out.  Units return a count per vector
and links to the smallest vector of a cluster, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.llm.components import connected_components
from stockline.llm.texts import read, stored

#: Hash tables, and vectors in a part of a large bucket.
TABLES, PART = 8, 1000
UNIT_SCHEMA = "node long, links long, root long"


def rotations(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Random rotation of every row: three rounds of sign flips and Hadamard transforms."""
    n, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    x = np.zeros((n, size))
    x[:, :width] = vectors
    random = np.random.default_rng(seed)
    for _ in range(3):
        x *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """(row, 3 * tables) codes: per table the best corner pair, and the two with one runner-up."""
    codes = []
    for table in range(tables):
        corners = []
        for k in range(2):
            x = rotations(vectors, 2 * table + k)
            best = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            sizes = np.take_along_axis(x, best, 1)
            swap = np.abs(sizes[:, 0]) < np.abs(sizes[:, 1])
            best[swap], sizes[swap] = best[swap, ::-1], sizes[swap, ::-1]
            corners.append(2 * best + (sizes < 0))
        (a, b), size = corners, 2 * x.shape[1]
        codes += [table * size * size + p * size + q for p, q in ((a[:, 0], b[:, 0]), (a[:, 1], b[:, 0]), (a[:, 0], b[:, 1]))]
    return np.stack(codes, 1)


def _matrix(column, kind: str) -> np.ndarray:
    """A column of equally long binary values as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _compare(left: np.ndarray, right: np.ndarray, vectors: np.ndarray, codes: np.ndarray, code: int, least: float):
    """Linked pairs between two lists of rows, and which of them this bucket counts.

    A pair counts in the smallest code that both rows have, whichever of them comes first.
    """
    pairs = []
    for at in range(0, max(1, len(left)), 512):  # a part can be empty
        part = left[at:at + 512]
        i, j = np.nonzero(vectors[part] @ vectors[right].T >= least)
        pairs.append(np.stack([part[i], right[j]]))
    i, j = np.concatenate(pairs, 1)
    if left is right:
        i, j = i[i < j], j[i < j]
    first = np.empty(len(i), bool)
    for at in range(0, len(i), 100_000):
        a, b = codes[i[at:at + 100_000]], codes[j[at:at + 100_000]]
        common = (a[:, :, None] == b[:, None, :]).any(2)
        first[at:at + 100_000] = np.where(common, a, np.iinfo(np.int64).max).min(1) == code
    return i, j, first


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row reachable from every row over the pairs."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = np.minimum(root, root[root])
        if (root == before).all():
            return root


def _units(batches, least: float):
    """Links within each unit; rows come sorted by unit, a unit may span batches."""
    held: list[pa.RecordBatch] = []

    def search(table: pa.Table):
        table = table.sort_by("node")
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        vectors = _matrix(table.column("vector"), "<f8")
        codes, part = _matrix(table.column("codes"), "<i8"), table.column("part").to_numpy()
        low, high, code = (table.column(c)[0].as_py() for c in ("low", "high", "code"))
        rows = np.flatnonzero(part == low)
        i, j, first = _compare(rows, rows if low == high else np.flatnonzero(part == high), vectors, codes, code, least)
        links = np.bincount(i[first], copies[j[first]], len(nodes)) + np.bincount(j[first], copies[i[first]], len(nodes))
        root = _roots(len(nodes), i, j)
        some = (links > 0) | (root != np.arange(len(nodes)))
        return [nodes[some], links[some].astype(np.int64), nodes[root[some]]]

    def finished(final: bool):
        table = pa.Table.from_batches(held).combine_chunks()
        labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        keys = np.stack([labels, *(table.column(c).to_numpy() for c in ("code", "low", "high"))], 1)
        marks = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)]])
        stop = len(marks) - (1 if final else 2)
        out = [search(table.slice(a, b - a)) for a, b in zip(marks[:stop], marks[1:stop + 1], strict=True) if b - a > 1]
        held[:] = [] if final else table.slice(marks[stop]).to_batches()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["node", "links", "root"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 4 * PART:
            yield from finished(False)
    if held:
        yield from finished(True)


def similar_vectors(vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """Links and groups of vectors with equal labels: (id, n_links, component_id, kept).

    Two vectors are linked when found with a cosine of ``least`` or more;
    ``component_id`` is the smallest id reachable, ``kept`` marks that vector.
    Vectors that are null, empty, zero or hold null or non-finite components,
    those without a label and those without an id link with nothing.  Rows that repeat id,
    label and vector count once as a partner and each get the result.  All
    vectors with one label must have the same length.  Labels may be numbers or
    texts, ids are whole numbers; other columns are ignored, and an empty table
    gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("v"))
    sound = (F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = good.distinct().groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    classes = stored(classes, "vectors")

    def hashed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column("v")
            for size in np.unique(column.value_lengths().to_numpy()):
                own = batch.filter(pc.equal(column.value_lengths(), int(size)))
                v = own.column("v").flatten().to_numpy().reshape(-1, size)
                v = v / np.abs(v).max(1, keepdims=True)
                v /= np.sqrt((v * v).sum(1, keepdims=True))
                codes = bucket_codes(v).astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [own.column("label"), own.column("node"), own.column("copies"), pa.array([x.tobytes() for x in v], pa.binary()),
                     pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(codes.tolist(), pa.list_(pa.int64()))],
                    ["label", "node", "copies", "vector", "codes", "each"])

    label_kind = rows.schema["label"].dataType.simpleString()
    coded = stored(classes.mapInArrow(hashed, f"label {label_kind}, node long, copies long, vector binary, codes binary, each array<long>"), "codes")
    places = coded.select("label", "node", F.explode("each").alias("code"))
    parts = (places.groupBy("label", "code").count().where("count > 1")
             .select("label", "code", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    met = (coded.select("label", "node", "copies", "vector", "codes", F.explode("each").alias("code"))
           .join(parts, ["label", "code"]).withColumn("part", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("label", "code", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   "part", "node", "copies", "vector", "codes"))
    unit = ["label", "code", "low", "high"]
    links = stored(met.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(lambda b: _units(b, least), UNIT_SCHEMA), "links")
    groups = connected_components(links.select("node", "root"))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.join(totals, "node", "left").join(groups, "node", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    joined = good.join(named, ["label", "v"]).select("id", "n_links", "component_id")
    alone = rows.where(~(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))))
    every = joined.unionAll(alone.select("id", F.lit(0).cast("long"), "id"))
    return every.select(F.col("id").alias(id_column), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def vector_dedup_job(spark, folder):
    """Near-duplicate groups of all embeddings with equal labels at a cosine of 0.93."""
    return similar_vectors(read(spark, folder, "embeddings"), least=0.93)
