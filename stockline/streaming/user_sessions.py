"""User sessions kept current from the activity stream, open ones included.

One stateful operator holds each user's recent sessions.  New events extend or
join them, and every session that changed is written again with its micro-batch;
the newest version of each is the result.  A session leaves the state once no
event can reach it any more, so the state holds a few rows per user.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stockline.sources.tables import run_folder
from stockline.streaming.alerts import named_states
from stockline.streaming.jobs import batch_folder_sink, dedupe_events, file_stream, latest_rows, run_available_now, stream_source


def joined(sessions: np.ndarray, gap: int) -> np.ndarray:
    """Rows (first, last, events) with those joined that lie ``gap`` or less apart."""
    sessions = sessions[np.argsort(sessions[:, 0], kind="stable")]
    last = np.maximum.accumulate(sessions[:, 1])
    begins = np.flatnonzero(np.r_[True, sessions[1:, 0] - last[:-1] > gap])
    return np.stack([sessions[begins, 0], np.maximum.reduceat(sessions[:, 1], begins), np.add.reduceat(sessions[:, 2], begins)], 1)


class UserSessions(StatefulProcessor):
    """A user's sessions that can still grow; gives those that changed, with no events for one that another took in."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getValueState("recent", "sessions array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = np.concatenate([r["micros"].to_numpy(dtype=np.int64) for r in rows])
        before = np.array(self.recent.get()[0] if self.recent.exists() else [], np.int64).reshape(-1, 3)
        after = joined(np.concatenate([before, np.stack([times, times, np.ones_like(times)], 1)]), self.gap)
        known = {tuple(s) for s in before.tolist()}
        changed = [s for s in after.tolist() if tuple(s) not in known]
        gone = set(before[:, 0].tolist()) - set(after[:, 0].tolist())
        reachable = after[:, 1] + self.gap >= timerValues.getCurrentWatermarkInMs() * 1000
        self.recent.update((after[reachable].ravel().tolist(),))
        out = pd.DataFrame(changed + [[s, s, 0] for s in gone], columns=["first", "last", "events"])
        out.insert(0, "user_id", key[0])
        yield out

    def close(self) -> None:
        pass


def sessions_stream(audit: DataFrame, gap_minutes: int = 30, lateness: str = "4 days") -> DataFrame:
    """Changed sessions of each micro-batch: (user_id, session_start, session_end, events).

    A session is a run of one user's events with gaps of at most
    ``gap_minutes``; each id counts once, events without a user are left out.
    """
    gap = gap_minutes * 60_000_000
    events = dedupe_events(audit.where("user_id is not null").select("id", "user_id", "created_at"), lateness)
    changed = (events.withColumn("micros", F.unix_micros("created_at")).groupBy("user_id")
               .transformWithStateInPandas(UserSessions(gap), "user_id long, first long, last long, events long", "Append", "EventTime"))
    return changed.select("user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros(F.col("last") + gap).alias("session_end"), "events")


def run_sessions(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Process the activity files that have arrived at ``source`` and return all sessions so far, open ones included."""
    with named_states(spark):
        run_available_now(sessions_stream(file_stream(spark, source, "audit_log", files_per_batch)), f"{folder}/checkpoint",
                          sink=batch_folder_sink(f"{folder}/sessions"))
    return latest_rows(spark, f"{folder}/sessions", ["user_id", "session_start"]).where("events > 0")


def session_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream a folder's activity and return every user's sessions."""
    return run_sessions(spark, stream_source(path, "audit_log"), run_folder(spark, "sessions"))


# ------------------------------------------------------- the result stated in DuckDB SQL

SESSION_STREAM_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, created_at FROM audit_log WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY created_at, id) AS sid FROM f)
SELECT user_id, min(created_at) AS session_start, max(created_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS events
FROM g GROUP BY user_id, sid
"""


# Ship the state's code to Python workers by value, so workers need not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
