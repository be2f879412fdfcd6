"""Choosing documents that look like good text, by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are estimated: one
on good documents, one on all.  A document's weight is the ratio of the two;
documents are drawn without replacement in proportion to their weights by
adding Gumbel noise to the log weights and taking the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.llm.passages import _mixed, _word_hashes
from stockline.llm.texts import as_strings, by_bytes, read, stored

BUCKETS = 1 << 14
#: Labelled documents the models and the share to draw are fitted on, at most.
LABELLED = 20_000
#: Log weights count as if every document had this many n-grams (about the usual number), so that length does not decide.
LENGTH = 1000


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and neighbouring pairs, and the text each belongs to."""
    words, begins = _word_hashes(texts)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    pairs = _mixed(words[:-1] * np.uint64(3) + words[1:])[owner[:-1] == owner[1:]]
    return (np.concatenate([words, pairs]) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(
        [owner, owner[:-1][owner[:-1] == owner[1:]]])


def ngram_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bucket counts over all texts and over those with ``good`` set; one pair of numbers per bucket leaves Spark."""
    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in by_bytes(batches, "text"):
            buckets, owner = _features(as_strings(batch.column("text")))
            good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
            total += np.stack([np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[good[owner]], minlength=BUCKETS)])
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0][some]), pa.array(total[1][some])], ["b", "n", "g"])

    rows = docs.mapInArrow(count, "b long, n long, g long").groupBy("b").agg(F.sum("n").alias("n"), F.sum("g").alias("g")).toPandas()
    out = np.zeros((2, BUCKETS))
    out[:, rows["b"].to_numpy(np.int64)] = rows[["n", "g"]].to_numpy(float).T
    return out[0], out[1]


def largest(scores: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting in ever finer bins (never more than 1024 rows at a time)."""
    low, high, above = *scores.agg(F.min(column), F.max(column)).first(), 0
    while low is not None and low < high:
        width = (high - low) / 1024
        if width == 0 or low + width == low:
            break
        inside = scores.where(F.col(column).between(low, high))
        bins = {r["b"]: r for r in inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(1023)).alias("b"))
                .agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("z")).collect()}
        for b in sorted(bins, reverse=True):
            if above + bins[b]["n"] >= k:
                low, high = bins[b]["a"], bins[b]["z"]
                break
            above += bins[b]["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Weight of every document and whether it is drawn: (id, n_features, log_weight, draw_key, kept).

    ``labels`` has (id, quality); up to ``LABELLED`` of them are used: the
    good ones are the target, and together they set the log weight that best
    tells both apart.  As many documents are drawn as reach it.  Without both
    kinds of labels every document is kept.  Null texts count as empty; a
    text without words has weight zero and is not drawn where labels decide.
    Repeated rows share their noise.
    """
    judged = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).withColumnRenamed("doc_id", "id"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = rows.join(F.broadcast(judged), "id", "left").select("id", "text", (F.coalesce("quality", F.lit(0)) == 1).alias("good"))
    raw, target = ngram_counts(marked)
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def weigh(batches):
        for batch in by_bytes(batches, "text"):
            buckets, owner = _features(as_strings(batch.column("text")))
            n = np.bincount(owner, minlength=batch.num_rows)
            weight = np.bincount(owner, ratio[buckets], batch.num_rows) / np.maximum(n, 1) * LENGTH
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(weight)], ["id", "n_features", "log_weight"])

    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scores = stored(rows.mapInArrow(weigh, f"id {rows.schema['id'].dataType.simpleString()}, n_features long, log_weight double")
                    .withColumn("draw_key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    known = scores.join(F.broadcast(judged), "id").where("n_features > 0").select("log_weight", "quality").toPandas()
    kept = F.lit(True)
    if known["quality"].nunique() == 2:
        ordered = known.sort_values("log_weight")
        good = ordered["quality"].to_numpy() == 1
        right = np.cumsum(~good) / (~good).sum() + 1 - np.cumsum(good) / good.sum()
        border = float(ordered["log_weight"].iloc[int(np.argmax(right))])
        k = scores.where((F.col("log_weight") > border) & (F.col("n_features") > 0)).count()
        kept = F.col("draw_key") >= largest(scores.where("n_features > 0"), "draw_key", k) if k else F.lit(False)
        kept = kept & (F.col("n_features") > 0)
    return scores.select(F.col("id").alias(id_column), "n_features", "log_weight", "draw_key", kept.alias("kept"))


def resampling_job(spark, folder):
    """All documents with their weight as good text, drawn against the quality labels."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "labels"))
