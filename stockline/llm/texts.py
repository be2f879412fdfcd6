"""Shared helpers: reading tables, storing intermediate tables, Arrow batches of text."""

from __future__ import annotations

import re
import sys
import types
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.sources.tables import require_checkpoint_dir, table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = f"{require_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def worker_memo(key) -> dict:
    """A dict that lives as long as the Python worker process and is shared by its tasks."""
    home = sys.modules.setdefault("stockline_worker_memo", types.ModuleType("stockline_worker_memo"))
    return home.__dict__.setdefault(key, {})


def as_strings(column) -> pa.Array:
    """A text column of an Arrow batch as plain strings, null as empty."""
    return pc.fill_null(column.cast(pa.string()), "")


def by_bytes(batches: Iterable[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space of all texts in one array, and where each text's words begin."""
    lists = pc.ascii_split_whitespace(texts)
    words, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.greater(pc.binary_length(words), 0)
    counts = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(filled), counts[ends]


#: White space as the tokenizers' patterns see it.
WHITE = " \t-\r\x85\xa0  -     　"


def pieces_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut every text before each space that a non-space follows.

    No token of the byte-level or word-level patterns spans such a place, so
    the pieces can be encoded one by one.  Returns all pieces in one array
    and where each text's pieces begin.
    """
    unusual = pc.any(pc.match_substring_regex(texts, r"\x00| [\t-\r \x{85}\p{Z}]")).as_py()
    if unusual:
        cut = re.compile(f"(?= [^{WHITE}])")
        lists = pa.array([cut.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    else:
        lists = pc.split_pattern(pc.replace_substring(texts, " ", "\x00 "), "\x00")
    return lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()


def edited(docs: DataFrame, marks: DataFrame, edit) -> DataFrame:
    """``docs`` with the texts that ``marks`` names changed by ``edit(text, marks) -> text``.

    ``marks`` has (id, row, marks), with row the xxhash64 of the text.  All
    columns of ``docs`` stay; ``n_chars``, if there, is counted anew.  Other
    documents' texts are not touched and do not go through Python.
    """
    def run(texts, listed):
        import pandas as pd

        return pd.Series([None if t is None else edit(t, m) for t, m in zip(texts, listed, strict=True)], dtype=object)

    change = F.pandas_udf(run, "string")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col("doc_id").alias("id"),
                        F.xxhash64("text").alias("row"))
    marks = marks.select(F.col("id").alias("marked_id"), F.col("row").alias("marked_row"), "marks")
    both = keyed.join(marks, F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("row") == F.col("marked_row")), "left")
    both = both.withColumn("new", change(F.when(F.col("marks").isNotNull(), F.col("doc.text")), "marks"))
    text = F.when(F.col("marks").isNull(), F.col("doc.text")).otherwise(F.col("new"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return both.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
