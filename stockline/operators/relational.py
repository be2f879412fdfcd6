"""Reusable relational pieces: de-duplication, top-k, single-row attach,
calendar spines and a distributed ranked running sum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.sources.tables import require_checkpoint_dir


def once(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per ``key``; re-delivered copies are identical rows.

    Project the needed columns before calling this: the shuffle then only
    carries those columns, and the partial aggregate drops copies map-side.
    """
    return df.dropDuplicates([key])


def once_with(df: DataFrame, *cols: str, key: str = "id") -> DataFrame:
    """The named columns with each ``key`` counted once.

    A table without the key column holds no copies any more: jobs that need
    the same rows many times drop copies once, keep the rest without the key,
    and pass that on.
    """
    return once(df.select(key, *cols), key) if key in df.columns else df.select(*cols)


#: Rows that one task takes where ``task_count`` says how many tasks there are.
TASK_ROWS = 1_000_000


def task_count(df: DataFrame) -> int:
    """Number of tasks to divide a stored table into: ``spark.sql.shuffle.partitions``, or more of them
    where a task would get over ``TASK_ROWS`` rows, so that a task's memory does not grow with the table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))


#: Rows of one key that one task takes in ``join_spread``.
KEY_ROWS = 500_000


def busy_keys(df: DataFrame, key: str, rows: int = KEY_ROWS) -> DataFrame:
    """Keys with more than ``rows`` rows, and the number of parts of about that size to divide them into."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > rows).select(key, F.ceil(F.col("_rows") / rows).alias("_parts"))


def join_spread(df: DataFrame, other: DataFrame, key: str, busy: DataFrame, spread: str = "id") -> DataFrame:
    """Left join with a table that has every ``key`` once.

    The rows of ``busy`` keys are divided by ``spread`` into parts, and their
    row of ``other`` is repeated for each part, so that no task has to hold a
    key with a large share of all rows.
    """
    busy = F.broadcast(busy)
    parts = F.coalesce("_parts", F.when(F.col(key).isNull(), 1024), F.lit(1))
    left = df.join(busy, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts)).drop("_parts")
    numbers = F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)
    right = other.join(busy, key, "left").withColumn("_part", F.explode(numbers)).drop("_parts")
    return left.join(right, [key, "_part"], "left").drop("_part")


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (TakeOrderedAndProject: a per-task
    heap of k rows, then one merge), optionally numbered 1..k."""
    out = df.orderBy(*order).limit(k)
    if position:
        out = out.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column], position: str) -> DataFrame:
    """The first ``n`` rows of every group, numbered 1..n.

    ``row_number() <= n`` lets Catalyst insert a per-task group limit before
    the shuffle, so even a group holding a large share of all rows only ships
    ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).filter(F.col(position) <= n)


def top_n_distinct(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column], position: str) -> DataFrame:
    """As ``top_n_per_group`` for a table that may hold copies of a row: each is counted once.

    ``order`` must tell different rows apart.  Copies then share a dense rank,
    so every task passes on its first ``n`` ranks only, and copies are
    dropped from those few rows instead of from the whole table.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    top = df.withColumn(position, F.dense_rank().over(w).cast("int")).filter(F.col(position) <= n)
    return top.dropDuplicates([*group, position])


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (an aggregate) to every row.

    The one-row side is broadcast; its size is one row by construction.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    if end < start:
        return spark.range(0).select(F.lit(None).cast("date").alias(name)).limit(0)
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name))


def month_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "month") -> DataFrame:
    """One row per first-of-month date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias(name)
    )


def ranked_running_sum(
    df: DataFrame,
    value: str,
    tie: str,
    rank: str = "rank",
    running: str = "running",
    parts: int | None = None,
) -> DataFrame:
    """Global rank by ``value`` descending (ties by ``tie``) and the running
    sum of ``value`` over the ranks, without a single-partition window.

    Rows are range-partitioned on the full order (value, then tie), so equal
    values are split by ``tie`` and every range holds a similar number of
    rows even when one value repeats very often.  Each range is counted and
    summed, the tiny per-range table
    gets its offsets (rows and value before it) and is broadcast back, and
    the exact rank and running sum are finished inside each range.  ``value``
    should be a decimal so the running sums add up exactly.
    """
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(value).desc(), F.col(tie).asc()]
    # stored once, so that offsets and rows come from the same split into ranges
    require_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    per_range = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
    )
    inner = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(rank, (F.col("_n_before") + F.row_number().over(inner)).cast("int"))
        .withColumn(running, F.col("_s_before") + F.sum(value).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_range", "_n_before", "_s_before")
    )


def sum_before(df: DataFrame, value: str, group: str, order: Sequence[Column], month: Column, name: str = "before") -> DataFrame:
    """The sum of ``value`` over the rows of the same ``group`` that come earlier in ``order``, newest first.

    ``month`` is the month of the leading order column.  Months are summed
    first, and rows are only ordered within their month, so a group that holds
    a large share of all rows is spread over many tasks.
    """
    df = df.withColumn("_month", F.coalesce(F.year(month) * 12 + F.month(month), F.lit(-1)))
    months = df.groupBy(F.col(group).alias("_group"), F.col("_month").alias("_of")).agg(F.sum(value).alias("_sum"))
    newer = Window.partitionBy("_group").orderBy(F.desc("_of")).rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("_group", "_of", F.coalesce(F.sum("_sum").over(newer), F.lit(0)).alias("_newer"))
    within = Window.partitionBy(group, "_month").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(months, (F.col(group) == F.col("_group")) & (F.col("_month") == F.col("_of")))
            .withColumn(name, F.col("_newer") + F.col("_within")).drop("_group", "_of", "_month", "_newer", "_within"))
