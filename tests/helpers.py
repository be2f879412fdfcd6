"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

DAY0 = dt.date(2024, 1, 1)


def history(spark: SparkSession, values, product_id: int = 1, start: dt.date = DAY0, kind: str = "long") -> DataFrame:
    """Daily history rows (product_id, day, y) on consecutive days."""
    rows = [(product_id, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"product_id long, day date, y {kind}")


def pattern(n: int, base: int = 50, spike_at: int | None = None, mult: int = 5):
    """base + 2 x (i mod 7), with an optional spike of base x mult."""
    return [base * mult if i == spike_at else base + (i % 7) * 2 for i in range(n)]


def id_cuts(df: DataFrame, n: int, key: str = "id") -> list[tuple[int | None, int | None]]:
    """n consecutive (lo, hi] ranges of ``key`` holding about equal rows."""
    qs = df.select(df[key].cast("double").alias("k")).approxQuantile("k", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *sorted({int(q) for q in qs}), None]
    return list(zip(bounds[:-1], bounds[1:]))


def write_part(df: DataFrame, lo, hi, path: str, key: str = "id") -> None:
    """Write the rows with lo < key <= hi as one arriving file."""
    cond = None
    if lo is not None:
        cond = df[key] > lo
    if hi is not None:
        c = df[key] <= hi
        cond = c if cond is None else cond & c
    (df if cond is None else df.filter(cond)).coalesce(1).write.parquet(path)
