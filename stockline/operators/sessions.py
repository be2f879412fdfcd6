"""Sessions cut from each user's ordered events, computed in time chunks.

A new session starts at a user's first event, after an idle gap longer
than ``idle``, and at the event following a closing event (a logout).  A
plain window over each user puts a very active user (a service account can
own a large share of all events) into one task.  Here events are windowed
per (user, chunk of time) instead: each chunk needs only the last event of
the user's previous non-empty chunk, and the session numbering needs only
the count of session starts in earlier chunks.  Both come from a small
per-(user, chunk) summary, windowed per user over its chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, user: str, ts: str, tie: str, idle_seconds: float, closes: Column,
               chunk_seconds: int = 3600) -> DataFrame:
    """``events`` with a ``session`` number per user (1, 2, ...) and a ``session_start`` flag.

    ``closes`` marks events that end their session (the next event starts a new one).
    """
    micros = F.unix_micros(F.col(ts))
    e = events.withColumn("_chunk", F.floor(micros / (chunk_seconds * 1_000_000)).cast("long")).withColumn(
        "_closes", F.coalesce(closes, F.lit(False))
    )
    local = Window.partitionBy(user, "_chunk").orderBy(ts, tie)
    e = e.withColumn("_prev_ts", F.lag(ts).over(local)).withColumn("_prev_closes", F.lag("_closes").over(local))

    # per (user, chunk): last event and first event, then the previous chunk's last event
    summary = e.groupBy(user, "_chunk").agg(
        F.max_by(F.struct(F.col(ts).alias("t"), F.col("_closes").alias("c")), F.struct(ts, tie)).alias("_last"),
    )
    over_chunks = Window.partitionBy(user).orderBy("_chunk")
    summary = summary.withColumn("_before", F.lag("_last").over(over_chunks))

    e = e.join(summary.select(user, "_chunk", "_before"), [user, "_chunk"])
    prev_ts = F.coalesce(F.col("_prev_ts"), F.col("_before.t"))
    prev_closes = F.when(F.col("_prev_ts").isNotNull(), F.col("_prev_closes")).otherwise(F.col("_before.c"))
    gap = micros - F.unix_micros(prev_ts)
    start = prev_ts.isNull() | (gap > F.lit(int(idle_seconds * 1_000_000))) | F.coalesce(prev_closes, F.lit(False))
    e = e.withColumn("session_start", start)

    starts = e.groupBy(user, "_chunk").agg(F.sum(F.col("session_start").cast("long")).alias("_n"))
    starts = starts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(over_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    e = e.join(starts.select(user, "_chunk", "_offset"), [user, "_chunk"])
    running = F.sum(F.col("session_start").cast("long")).over(local.rowsBetween(Window.unboundedPreceding, 0))
    return e.withColumn("session", F.col("_offset") + running).drop(
        "_chunk", "_closes", "_prev_ts", "_prev_closes", "_before", "_offset"
    )
