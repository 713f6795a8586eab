"""Gameplay: completed levels and attempts per player and day, level difficulty.

Attempts are filtered by their storage `day` but dated by `event_time`, so dates
just outside the range can appear, and an attempt filed after the range is
dropped. Averages are over (player, date) groups, NULL players forming one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import rounded_ratio, rounded_ratio_sql, unrounded_ratio
from playpulse.functions.time import date_of_millis_sql, DateRange, as_range, date_of_millis

# Completion outcome names of the first and second game profile.
COMPLETIONS_A = ("Level.Complete", "Chains.Level.Complete")
COMPLETIONS_B = ("Level.LevelComplete",)
# Every name that marks a completed level.
ALL_COMPLETIONS = COMPLETIONS_A + COMPLETIONS_B


def _series(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("period"))


def attempts_in_range(attempts: DataFrame, rng: DateRange | None = None) -> DataFrame:
    rng = as_range(rng)
    return attempts.where(F.col("day").between(rng.start_s, rng.end_s))


def _mean_levels_per_player_day(kept: DataFrame, name: str) -> DataFrame:
    per_player_day = kept.groupBy("event_user", date_of_millis("event_time").alias("period")).agg(
        F.count("level").alias("n")
    )
    return per_player_day.groupBy("period").agg(
        rounded_ratio(F.sum("n"), F.count("*")).alias(name)
    )


def avg_speed_unordered(attempts: DataFrame, rng: DateRange | None = None, names=COMPLETIONS_A) -> DataFrame:
    kept = attempts_in_range(attempts, rng).where(F.col("name").isin(list(names)))
    return _mean_levels_per_player_day(kept, "avg_speed")


def avg_speed(attempts: DataFrame, rng: DateRange | None = None, names=COMPLETIONS_A) -> DataFrame:
    """Mean completed levels (rows with a level) per completing player per day."""
    return _series(avg_speed_unordered(attempts, rng, names))


def avg_attempts_unordered(attempts: DataFrame, rng: DateRange | None = None) -> DataFrame:
    return _mean_levels_per_player_day(attempts_in_range(attempts, rng), "attempts_avg")


def gameplay_daily_unordered(attempts: DataFrame, rng: DateRange | None = None, names=COMPLETIONS_A) -> DataFrame:
    """Per date, `avg_speed` (completion names `names`) and `attempts_avg` in one pass.

    One grouping per (player, date) counts both the rows with a level and the
    completion rows with a level; completing players are the groups with any
    completion row. `avg_speed` is NULL on a date without one, as its series has
    no row there.
    """
    kept = attempts_in_range(attempts, rng)
    done = F.col("name").isin(list(names))
    per_player_day = kept.groupBy("event_user", date_of_millis("event_time").alias("period")).agg(
        F.count("level").alias("n"),
        F.count(F.when(done, F.col("level"))).alias("n_done"),
        F.count(F.when(done, F.lit(1))).alias("rows_done"),
    )
    completing = F.col("rows_done") > 0
    completers = F.count(F.when(completing, F.lit(1)))
    return per_player_day.groupBy("period").agg(
        F.when(completers > 0, rounded_ratio(F.sum(F.when(completing, F.col("n_done"))), completers)).alias(
            "avg_speed"
        ),
        rounded_ratio(F.sum("n"), F.count("*")).alias("attempts_avg"),
    )


def avg_attempts(attempts: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Mean level attempts (rows with a level) per attempting player per day, any outcome."""
    return _series(avg_attempts_unordered(attempts, rng))


def attempt_counts_by_name(attempts: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per date and exact outcome name: attempts, rows with a level, distinct players."""
    kept = attempts_in_range(attempts, rng)
    return kept.groupBy(date_of_millis("event_time").alias("period"), "name").agg(
        F.count("*").alias("attempts"),
        F.count("level").alias("levels"),
        F.count_distinct("event_user").alias("players"),
    ).orderBy(F.asc_nulls_last("period"), F.asc_nulls_last("name"))


def level_attempts_summary(attempts: DataFrame, rng: DateRange | None = None, completions=ALL_COMPLETIONS) -> DataFrame:
    """Per level over the range: attempts, completions, distinct players, completion rate."""
    kept = attempts_in_range(attempts, rng).where(F.col("level").isNotNull())
    done = F.col("name").isin(list(completions))
    per_level = kept.groupBy("level").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(done, F.lit(1))).alias("completions"),
        F.count_distinct("event_user").alias("players"),
    )
    return per_level.withColumn(
        "completion_rate", unrounded_ratio(F.col("completions"), F.col("attempts"))
    ).orderBy("level")


def level_funnel(attempts: DataFrame, rng: DateRange | None = None, completions=ALL_COMPLETIONS) -> DataFrame:
    """Per level over the range: players who attempted it, who completed it, and who are stuck on it.

    A player is stuck on a level when it is the highest level they attempted in
    the range and they never completed it there. Rows with a NULL player or level
    are left out. Rows shrink to one per (player, level) before the shuffle, so
    the per-player maximum spans at most one row per level.
    """
    kept = attempts_in_range(attempts, rng).where(F.col("event_user").isNotNull() & F.col("level").isNotNull())
    done = F.coalesce(F.col("name").isin(list(completions)), F.lit(False))
    per_player_level = kept.groupBy("event_user", "level").agg(F.max(done).alias("completed"))
    furthest = F.max("level").over(Window.partitionBy("event_user"))
    marked = per_player_level.select("level", "completed", (F.col("level") == furthest).alias("is_furthest"))
    return (
        marked.groupBy("level")
        .agg(
            F.count("*").alias("players"),
            F.count(F.when(F.col("completed"), F.lit(1))).alias("completers"),
            F.count(F.when(F.col("is_furthest") & ~F.col("completed"), F.lit(1))).alias("stuck"),
        )
        .orderBy("level")
    )


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names, for
# the default range 2023-05-01 .. 2023-05-31.

_IN_RANGE = "day BETWEEN 1682899200 AND 1685491200"
_P_MS = date_of_millis_sql("event_time")


def _mean_sql(where: str, name: str) -> str:
    return (
        f"WITH g AS (SELECT event_user, {_P_MS} AS period, COUNT(level) AS n FROM attempts "
        f"WHERE {_IN_RANGE}{where} GROUP BY 1, 2) "
        f"SELECT period, {rounded_ratio_sql('SUM(n)', 'COUNT(*)', 0)} AS {name} FROM g GROUP BY period"
    )


AVG_SPEED_A_BODY_SQL = _mean_sql(" AND name IN ('Level.Complete', 'Chains.Level.Complete')", "avg_speed")
AVG_SPEED_A_SQL = AVG_SPEED_A_BODY_SQL + " ORDER BY period"
AVG_SPEED_B_BODY_SQL = _mean_sql(" AND name = 'Level.LevelComplete'", "avg_speed")
AVG_SPEED_B_SQL = AVG_SPEED_B_BODY_SQL + " ORDER BY period"
AVG_ATTEMPTS_BODY_SQL = _mean_sql("", "attempts_avg")
AVG_ATTEMPTS_SQL = AVG_ATTEMPTS_BODY_SQL + " ORDER BY period"
ATTEMPT_COUNTS_BY_NAME_SQL = (
    f"SELECT {_P_MS} AS period, name, COUNT(*) AS attempts, COUNT(level) AS levels, "
    f"COUNT(DISTINCT event_user) AS players FROM attempts WHERE {_IN_RANGE} GROUP BY 1, 2 ORDER BY period, name"
)
LEVEL_FUNNEL_SQL = (
    "WITH pl AS (SELECT event_user, level, "
    "BOOL_OR(COALESCE(name IN ('Level.Complete', 'Chains.Level.Complete', 'Level.LevelComplete'), FALSE)) AS completed "
    f"FROM attempts WHERE {_IN_RANGE} AND event_user IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2), "
    "top AS (SELECT event_user, MAX(level) AS furthest FROM pl GROUP BY 1) "
    "SELECT level, COUNT(*) AS players, COUNT(*) FILTER (WHERE completed) AS completers, "
    "COUNT(*) FILTER (WHERE level = furthest AND NOT completed) AS stuck "
    "FROM pl JOIN top USING (event_user) GROUP BY level ORDER BY level"
)
LEVEL_ATTEMPTS_SUMMARY_SQL = (
    "SELECT level, COUNT(*) AS attempts, "
    "COUNT(*) FILTER (WHERE name IN ('Level.Complete', 'Chains.Level.Complete', 'Level.LevelComplete')) AS completions, "
    "COUNT(DISTINCT event_user) AS players, "
    "CAST(COUNT(*) FILTER (WHERE name IN ('Level.Complete', 'Chains.Level.Complete', 'Level.LevelComplete')) AS DOUBLE) "
    f"/ COUNT(*) AS completion_rate FROM attempts WHERE {_IN_RANGE} AND level IS NOT NULL GROUP BY level ORDER BY level"
)
