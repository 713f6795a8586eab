"""Builders of the two player tables from raw activity.

* `player_days`: one row per (player, UTC date of event time), with the last
  event time of that date.
* `player_snapshots`: for each described date d, every player seen by the end of
  d, stamped with the midnight after d and carrying their latest activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.time import (
    DAY_SECONDS as D,
    DateRange,
    as_range,
    day_number_of_millis,
    epoch_seconds,
    midnight_of_millis,
)

PLAYER_DAY_COLUMNS = ["event_user", "day", "last_active"]
SNAPSHOT_COLUMNS = ["event_user", "hour", "last_active"]


def player_days_from_events(raw_events: DataFrame) -> DataFrame:
    """One row per (player, UTC date of event_time): day = that midnight, last_active = latest event.

    Any event type counts and the storage day is ignored. The maximum is
    combined map-side, so repeated deliveries and very active players cost one
    row per partition.
    """
    kept = raw_events.where(F.col("event_user").isNotNull() & F.col("event_time").isNotNull())
    return kept.groupBy("event_user", midnight_of_millis("event_time").alias("day")).agg(
        F.max("event_time").alias("last_active")
    )


def merge_player_days(target: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Upsert a batch of raw events into a player_days table by (player, day).

    The result holds every key of either side once, with the largest activity
    time; NULL players and repeated target rows collapse or drop. Merging is a
    maximum, so merging a batch twice or batches in any grouping agrees.
    """
    return latest_per_day(target.select(*PLAYER_DAY_COLUMNS).unionByName(player_days_from_events(batch_events)))


def latest_per_day(player_days: DataFrame) -> DataFrame:
    """One row per (player, day) with the latest activity; rows without a player drop."""
    known = player_days.where(F.col("event_user").isNotNull())
    return known.groupBy("event_user", "day").agg(F.max("last_active").alias("last_active"))


def snapshots_from_player_days(player_days: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Dense daily snapshots for each described date of the range.

    For date d (N = the midnight after d) each player with any row whose
    last_active < N*1000 gets a row (hour = N) holding the largest such
    last_active. History before the range is folded into one bucket per
    player; each player then has at most one row per day of the range before
    the window, and a running maximum is carried forward across the dates
    with `sequence` until the player's next active date.
    """
    rng = as_range(rng)
    first_day = rng.start_s // D
    last_day = rng.end_s // D
    kept = player_days.where(
        F.col("event_user").isNotNull() & (F.col("last_active") < rng.after_s * 1000)
    )
    bucket = F.greatest(day_number_of_millis("last_active"), F.lit(first_day - 1))
    per_day = kept.groupBy("event_user", bucket.alias("b")).agg(F.max("last_active").alias("m"))
    by_player = Window.partitionBy("event_user").orderBy("b")
    carried = per_day.select(
        "event_user",
        "b",
        F.max("m").over(by_player.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("latest"),
        F.lead("b").over(by_player).alias("next_b"),
    )
    spans = carried.select(
        "event_user",
        "latest",
        F.greatest(F.col("b"), F.lit(first_day)).alias("lo"),
        F.least(F.coalesce(F.col("next_b") - 1, F.lit(last_day)), F.lit(last_day)).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    dates = spans.select(
        "event_user", "latest", F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("d")
    )
    return dates.select(
        "event_user", ((F.col("d") + 1) * D).cast("long").alias("hour"), F.col("latest").alias("last_active")
    )


def next_snapshot(snapshots: DataFrame, player_days: DataFrame, n: int, h: int) -> DataFrame:
    """The snapshot stamped `n`, carried forward from the existing snapshot `h` < n.

    Each player of snapshot h, or with activity in [h, n) (milliseconds
    h*1000 .. n*1000), gets one row stamped n with the largest of their non-NULL
    activity times from both; NULL when they have none. Repeated rows collapse.
    """
    if h >= n:
        raise ValueError("the carried snapshot must be older than the new one")
    carried = snapshots.where(F.col("hour") == h).select("event_user", "last_active")
    la = F.col("last_active")
    fresh = player_days.where(
        F.col("event_user").isNotNull() & (la >= h * 1000) & (la < n * 1000)
    ).select("event_user", "last_active")
    both = carried.unionByName(fresh).where(F.col("event_user").isNotNull())
    return both.groupBy("event_user").agg(F.max("last_active").alias("last_active")).select(
        "event_user", F.lit(n).cast("long").alias("hour"), "last_active"
    )


def snapshot_stamps(described: str | None, latest_hour: int | None) -> int:
    """The stamp N of the snapshot to append: the midnight after `described`,
    or the day after the latest existing snapshot."""
    if described is not None:
        return epoch_seconds(described) + D
    if latest_hour is None:
        raise ValueError("no snapshot exists to carry forward; pass the described date")
    return latest_hour + D


def latest_hour_below(snapshots: DataFrame, limit: int | None) -> DataFrame:
    """One-row frame: the largest snapshot stamp, below `limit` when given."""
    hours = snapshots if limit is None else snapshots.where(F.col("hour") < limit)
    return hours.agg(F.max("hour").alias("hour"))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names.

BUILD_PLAYER_DAYS_SQL = (
    "SELECT event_user, CAST(floor(event_time / 86400000) AS BIGINT) * 86400 AS day, "
    "MAX(event_time) AS last_active FROM raw_events "
    "WHERE event_user IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"
)
# Snapshots describing 2023-05-01 .. 2023-05-31: stamps 2023-05-02 .. 2023-06-01.
BUILD_PLAYER_SNAPSHOTS_SQL = (
    "WITH stamps AS (SELECT 1682985600 + i * 86400 AS n FROM range(31) t(i)) "
    "SELECT x.event_user, s.n AS hour, MAX(x.last_active) AS last_active FROM stamps s "
    "JOIN player_days x ON x.last_active < s.n * 1000 WHERE x.event_user IS NOT NULL GROUP BY 1, 2"
)
APPEND_PLAYER_SNAPSHOTS_SQL = (
    "WITH h AS (SELECT MAX(hour) AS h FROM player_snapshots), "
    "c AS (SELECT s.event_user, s.last_active FROM player_snapshots s, h WHERE s.hour = h.h "
    "UNION ALL SELECT p.event_user, p.last_active FROM player_days p, h WHERE p.event_user IS NOT NULL "
    "AND p.last_active >= h.h * 1000 AND p.last_active < (h.h + 86400) * 1000) "
    "SELECT c.event_user, h.h + 86400 AS hour, MAX(c.last_active) AS last_active FROM c, h "
    "WHERE c.event_user IS NOT NULL GROUP BY c.event_user, h.h"
)
UPSERT_PLAYER_DAYS_SQL = (
    "WITH b AS (SELECT event_user, CAST(floor(event_time / 86400000) AS BIGINT) * 86400 AS day, "
    "event_time AS last_active FROM raw_events WHERE day = (SELECT MAX(day) FROM raw_events) "
    "AND event_user IS NOT NULL AND event_time IS NOT NULL), "
    "t AS (SELECT event_user, day, last_active FROM player_days WHERE event_user IS NOT NULL) "
    "SELECT event_user, day, MAX(last_active) AS last_active FROM (SELECT * FROM t UNION ALL SELECT * FROM b) u "
    "GROUP BY 1, 2"
)
