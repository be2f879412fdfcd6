"""Near-duplicate documents by SimHash fingerprints, met half-way.

Two fingerprints within a bit distance r share a value within half of r of
both.  So every distinct fingerprint sends out all values within half the
radius, equal values meet, and the pairs that met are verified.  A value
meets only fingerprints close to it, which bounds every such group by the
number of values a fingerprint sends out, however many copies exist.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockline.llm.components import connected_components
from stockline.llm.texts import as_strings, by_bytes, read, stored


def fingerprint(text: str, shingle: int) -> int:
    """Bits set in over half the XXH64 hashes (seed 42) of the text's word shingles, A-Z lower-cased."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # bytes split at, and lower-case, ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    stops = (ends[size - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, row, fingerprint) of every row, the fingerprint's 64 bits as a long; a text without words has zero.

    ``row`` is the xxhash64 of the text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("row"), F.col(text_column).alias("text"))

    def run(batches):
        for batch in by_bytes(batches, "text"):
            values = [fingerprint(t, shingle) for t in as_strings(batch.column("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(np.array(values, np.uint64).view(np.int64))],
                                             ["id", "row", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, row long, fingerprint long")


def linked(prints: DataFrame, distance: int) -> DataFrame:
    """(id, row, fingerprint, group) of all rows of ``prints``; ``group`` is the smallest fingerprint reachable by links."""
    classes = prints.select("fingerprint").distinct()
    masks = [sum(1 << b for b in bits) for k in range((distance + 1) // 2 + 1) for bits in combinations(range(64), k)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))
    near = (classes.select("fingerprint", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("value"))
            # for an odd distance, two that are both the rounded-up half away can differ in one bit too many,
            # so all link to the smallest that is at most the rounded-down half away; each linked pair has such a value
            .withColumn("close", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value"))) <= distance // 2)
            .withColumn("first", F.min(F.when(F.col("close"), F.col("fingerprint"))).over(Window.partitionBy("value"))))
    links = near.where(F.col("fingerprint") != F.col("first"))
    groups = connected_components(links.select("fingerprint", "first")).withColumnRenamed("node", "fingerprint")
    return prints.join(groups, "fingerprint", "left").select(
        "id", "row", "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every document: (id, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id reachable by links.
    Null texts count as empty, and all texts without words link to each
    other.  Links join texts, not ids: an id that stands on different texts
    does not link them.  A null id is never a group's smallest unless the
    group has no other.  Other columns are ignored, an empty table gives an
    empty result.
    """
    rows = stored(linked(stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints"), distance), "groups")
    smallest = rows.groupBy("group").agg(F.min("id").alias("component_id"))
    return rows.join(smallest, "group").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def simhash_job(spark, folder):
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    groups = simhash_groups(read(spark, folder, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of every near-duplicate group, with all its columns: the one with the smallest id, null last.

    Documents without an id, and different texts that share one, are told apart by their text.
    """
    rows = linked(stored(fingerprints(docs, shingle), "fingerprints"), distance)
    kept = (rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("kept"))
            .select("kept.id", "kept.row"))
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col("doc_id").alias("own_id"),
                        F.xxhash64("text").alias("own_row"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_row") == F.col("row"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_row"]).select(*(F.col(f"doc.`{c}`") for c in docs.columns))
