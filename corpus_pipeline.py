"""From raw documents to packed training sequences.

Five stages, each on all that the one before it kept: documents of low
quality go, one of each group of near-copies stays, passages that an earlier
document holds are cut, personal data is masked, and what is left is packed.
Between stages the documents are stored below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockline.llm.curve_packing import packed_digests
from stockline.llm.passages import cut_repeats
from stockline.llm.personal_data import without_personal_data
from stockline.llm.quality_rules import passing
from stockline.llm.simhash import one_per_group
from stockline.llm.texts import read, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the prose policy."""
    return passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest document of every group whose fingerprints (3-word shingles) chain at 2 bits or fewer."""
    return one_per_group(docs, shingle=3, distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of 50 words or more that an earlier document holds."""
    return cut_repeats(docs, window=50)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return without_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 ids, similar documents side by side."""
    return packed_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
