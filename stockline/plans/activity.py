"""User activity from the audit trail: sessions, recent events and counts.

Sessions are cut from each user's events in time order: a new session starts
at a user's first event, after an idle gap longer than ``idle_hours`` and at
the event following a logout (the logout closes its own session).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators.relational import once, top_n_distinct
from stockline.operators.sessions import sessionize
from stockline.sources.tables import Tables


def latest_event(audit_log: DataFrame) -> dt.datetime:
    """Time of the newest audit event (an aware UTC datetime)."""
    row = audit_log.agg(F.max("created_at").alias("m")).first()
    ts = row["m"] if row else None
    if ts is None:
        return dt.datetime.now(dt.timezone.utc)
    return _aware(ts)


def _aware(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        return ts
    # collected timestamps are naive wall-clock times of the session zone
    return ts.astimezone(dt.timezone.utc)


def sessions(audit_log: DataFrame, as_of: dt.datetime, idle_hours: float = 24, user_id: int | None = None) -> DataFrame:
    """One row per session: user, first and last event, event count, whether it ended by logout."""
    ev = once(audit_log.filter(F.col("user_id").isNotNull() & (F.col("created_at") <= F.lit(as_of))).select(
        "id", "user_id", "action", "created_at"
    ))
    if user_id is not None:
        ev = ev.filter(F.col("user_id") == user_id)
    ev = sessionize(ev, "user_id", "created_at", "id", idle_hours * 3600, F.col("action") == "logout")
    return ev.groupBy("user_id", "session").agg(
        F.min("created_at").alias("login_at"),
        F.max("created_at").alias("last_activity"),
        F.count(F.lit(1)).alias("events"),
        F.max_by("action", F.struct("created_at", "id")).alias("_last_action"),
    ).drop("session")


def active_sessions(audit_log: DataFrame, as_of: dt.datetime, idle_hours: float = 24,
                    user_id: int | None = None) -> DataFrame:
    """Open sessions: last event not a logout and within ``idle_hours`` of ``as_of``."""
    s = sessions(audit_log, as_of, idle_hours, user_id)
    cutoff = F.lit(as_of - dt.timedelta(hours=idle_hours))
    return s.filter((F.col("_last_action") != "logout") & (F.col("last_activity") >= cutoff)).select(
        "user_id", "login_at", "last_activity", "events"
    )


def close_stale_sessions(audit_log: DataFrame, as_of: dt.datetime, idle_hours: float = 24) -> DataFrame:
    """Sessions left open and idle longer than ``idle_hours``, closed at ``as_of``."""
    s = sessions(audit_log, as_of, idle_hours)
    cutoff = F.lit(as_of - dt.timedelta(hours=idle_hours))
    return s.filter((F.col("_last_action") != "logout") & (F.col("last_activity") < cutoff)).select(
        "user_id", "login_at", "last_activity", F.lit(as_of).alias("logout_at")
    )


def recent_activity(audit_log: DataFrame, app_users: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest audit events with the acting user's name."""
    top = top_n_distinct(audit_log, [], n, [F.col("created_at").desc(), F.col("id").desc()], "position")
    users = app_users.select(F.col("id").alias("user_id"), "username")
    return top.join(users, "user_id", "left").select(
        "id", "position", "action", "target_type", "target_id", "detail", "created_at", "username"
    )


def activity_count(audit_log: DataFrame, as_of: dt.datetime, hours: float = 24) -> DataFrame:
    """Distinct audit events in the ``hours`` before ``as_of`` (both ends included)."""
    lo = as_of - dt.timedelta(hours=hours)
    ev = audit_log.filter((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") <= F.lit(as_of))).select("id")
    return ev.agg(F.countDistinct("id").alias("events"))


# ------------------------------------------------------------------- jobs

def active_sessions_job(spark: SparkSession, path: str) -> DataFrame:
    a = Tables(spark, path).audit_log
    return active_sessions(a, latest_event(a))


def close_stale_sessions_job(spark: SparkSession, path: str) -> DataFrame:
    a = Tables(spark, path).audit_log
    return close_stale_sessions(a, latest_event(a))


def recent_activity_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return recent_activity(t.audit_log, t.app_users)


def activity_count_job(spark: SparkSession, path: str) -> DataFrame:
    a = Tables(spark, path).audit_log
    return activity_count(a, latest_event(a))


# ------------------------------------------------------- results stated in DuckDB SQL

ACTIVITY_COUNT_SQL = """
WITH a AS (SELECT max(created_at) AS t FROM audit_log)
SELECT count(DISTINCT id) AS events FROM audit_log, a
WHERE created_at >= t - INTERVAL 24 HOUR AND created_at <= t
"""

RECENT_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM audit_log),
t AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM e)
SELECT t.id, CAST(t.position AS INTEGER) AS position, t.action, t.target_type, t.target_id, t.detail,
       t.created_at, u.username
FROM t LEFT JOIN app_users u ON u.id = t.user_id WHERE t.position <= 50
"""

_SESSIONS = """
WITH a AS (SELECT max(created_at) AS as_of FROM audit_log),
e AS (SELECT DISTINCT id, user_id, action, created_at FROM audit_log, a
      WHERE user_id IS NOT NULL AND created_at <= as_of),
f AS (SELECT *, lag(created_at) OVER w AS prev_ts, lag(action) OVER w AS prev_action
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
g AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR created_at - prev_ts > INTERVAL 24 HOUR OR prev_action = 'logout'
                         THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY created_at, id) AS sid FROM f),
s AS (SELECT user_id, sid, min(created_at) AS login_at, max(created_at) AS last_activity, count(*) AS events,
             arg_max(action, (created_at, id)) AS last_action FROM g GROUP BY user_id, sid)
"""

ACTIVE_SESSIONS_SQL = _SESSIONS + """
SELECT user_id, login_at, last_activity, events FROM s, a
WHERE last_action <> 'logout' AND last_activity >= as_of - INTERVAL 24 HOUR
"""

CLOSE_STALE_SESSIONS_SQL = _SESSIONS + """
SELECT user_id, login_at, last_activity, as_of AS logout_at FROM s, a
WHERE last_action <> 'logout' AND last_activity < as_of - INTERVAL 24 HOUR
"""
