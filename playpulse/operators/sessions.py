"""Play sessions inferred from raw client events.

`raw_events` carries no session id, so a session is a run of one player's
events in which consecutive events are less than `gap` apart; an event at
least `gap` after the previous one starts a new session (the rule of Spark's
`session_window`). Sessions are chained over all valid events, each delivery
counted once, and dated by the UTC date of their first event; the range picks
sessions, not events, so none is cut at its ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.time import DAY_MILLIS, DAY_SECONDS, DateRange, as_range, date_of_millis, date_of_millis_sql, floor_div
from playpulse.operators.ingest import INGEST_RAW_EVENTS_SQL, clean_events

# Inactivity, in milliseconds, that ends a session.
SESSION_GAP_MS = 30 * 60 * 1000


def sessions(raw_events: DataFrame, rng: DateRange | None = None, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session: event_user, start_ms, end_ms (first and last event) and events.

    Time is cut into buckets `gap_ms` wide. Two events of one bucket are less
    than `gap_ms` apart, so a bucket never splits a session, and each
    (player, bucket) shrinks to its first and last time and its count before
    the shuffle. A player's non-empty buckets are then chained in time order:
    a bucket starts a session when its first event is at least `gap_ms` after
    the previous bucket's last. The window per player holds one row per
    bucket, bounded by the player's time span, not by their event count.

    No valid event is filed before it happened, so storage days further back than one gap before
    the range hold nothing that its sessions depend on, and they aren't read.
    """
    rng = as_range(rng)
    first = rng.start_s - -(-gap_ms // DAY_MILLIS) * DAY_SECONDS
    return starting_in(rng, sessions_from_buckets(bucket_summaries(clean_events(raw_events.where(F.col("day") >= first)), gap_ms), gap_ms))


def starting_in(rng: DateRange, chained: DataFrame) -> DataFrame:
    return chained.where((F.col("start_ms") >= rng.start_s * 1000) & (F.col("start_ms") < rng.after_s * 1000))


def bucket_summaries(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """(event_user, b, lo, hi, n): per player and `gap_ms` bucket, first and last event time and events.

    Rows without a player or an event time are left out.
    """
    known = events.where(F.col("event_user").isNotNull() & F.col("event_time").isNotNull())
    return known.groupBy("event_user", floor_div("event_time", gap_ms).alias("b")).agg(
        F.min("event_time").alias("lo"), F.max("event_time").alias("hi"), F.count("*").alias("n")
    )


def stored_sessions(summaries: DataFrame, rng: DateRange | None = None, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The sessions of `sessions` from stored bucket summaries, dated by `period`, the day their bucket begins.

    A bucket may have several summaries, one per delivery of events; they add up. Days further
    back than a gap and a bucket before the range aren't read.
    """
    rng = as_range(rng)
    first = max(0, rng.start_s - -(-2 * gap_ms // DAY_MILLIS) * DAY_SECONDS)
    kept = summaries.where(F.col("period") >= F.date_from_unix_date(F.lit(first // DAY_SECONDS))) if first else summaries
    buckets = kept.groupBy("event_user", "b").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"))
    return starting_in(rng, sessions_from_buckets(buckets, gap_ms))


def sessions_from_buckets(buckets: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Chain each player's bucket summaries into sessions (see `sessions`)."""
    in_time = Window.partitionBy("event_user").orderBy("b")
    starts = buckets.withColumn(
        "starts",
        F.coalesce((F.col("lo") - F.lag("hi").over(in_time)) >= gap_ms, F.lit(True)).cast("int"),
    )
    numbered = starts.withColumn(
        "session", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("event_user", "session").agg(
        F.min("lo").alias("start_ms"), F.max("hi").alias("end_ms"), F.sum("n").alias("events")
    ).drop("session")


def session_length_daily(raw_events: DataFrame, rng: DateRange | None = None, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per date of session start: sessions, players, mean session seconds and mean events per session.

    A session's length runs from its first to its last event, so a one-event
    session lasts 0 seconds.
    """
    return daily_lengths(sessions(raw_events, rng, gap_ms))


def daily_lengths(per_session: DataFrame) -> DataFrame:
    """Per date of session start, from one row per session (event_user, start_ms, end_ms, events)."""
    daily = per_session.groupBy(date_of_millis("start_ms").alias("period")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("event_user").alias("players"),
        F.sum(F.col("end_ms") - F.col("start_ms")).alias("_ms"),
        F.sum("events").alias("_events"),
    )
    return daily.select(
        "period",
        "sessions",
        "players",
        (F.col("_ms") / F.lit(1000.0) / F.col("sessions")).alias("avg_session_seconds"),
        (F.col("_events") / F.col("sessions")).alias("avg_events"),
    ).orderBy("period")


# DuckDB statement over raw_events registered as a view, for a 30-minute gap and the default range
# 2023-05-01 .. 2023-05-31; without its last condition, for all sessions.
def _session_length_sql(which: str) -> str:
    return (
        f"WITH c AS ({INGEST_RAW_EVENTS_SQL}), e AS (SELECT event_user, event_time, "
        "LAG(event_time) OVER (PARTITION BY event_user ORDER BY event_time) AS prev FROM c WHERE event_user IS NOT NULL), "
        "s AS (SELECT event_user, event_time, SUM(CASE WHEN prev IS NULL OR event_time - prev >= 1800000 THEN 1 ELSE 0 END) "
        "OVER (PARTITION BY event_user ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM e), "
        "t AS (SELECT event_user, sid, MIN(event_time) AS a, MAX(event_time) AS z, COUNT(*) AS n FROM s GROUP BY 1, 2) "
        f"SELECT {date_of_millis_sql('a')} AS period, COUNT(*) AS sessions, "
        "COUNT(DISTINCT event_user) AS players, CAST(SUM(z - a) AS DOUBLE) / 1000.0 / COUNT(*) AS avg_session_seconds, "
        f"SUM(n) / COUNT(*) AS avg_events FROM t {which}GROUP BY 1 ORDER BY period"
    )


SESSION_LENGTH_DAILY_SQL = _session_length_sql("WHERE a >= 1682899200000 AND a < 1685577600000 ")
ALL_SESSION_LENGTH_DAILY_SQL = _session_length_sql("")
