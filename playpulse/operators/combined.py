"""Metrics that line several daily series up by period: reports and reconciliations.

Series are combined by a union and one grouping on `period` instead of a chain
of outer joins: each series contributes at most one row per period, so the
maximum of its column within a period is its value, or NULL when it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.numeric import unrounded_ratio
from playpulse.functions.time import DateRange, as_range
from playpulse.operators import audience, economy, gameplay, monetization


def merge_series(series: list[DataFrame], columns: list[str]) -> DataFrame:
    """One row per period present in any series, with each series' value column."""
    merged = series[0]
    for other in series[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged.groupBy("period").agg(*[F.max(c).alias(c) for c in columns])


def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("period"))


def economy_net_daily(
    currency_stream: DataFrame, cash_earned: DataFrame, cash_spent: DataFrame, rng: DateRange | None = None
) -> DataFrame:
    """Per day, booster and cash flows of the first profile and their net balances."""
    rng = as_range(rng)
    cols = ["boosts_received", "boosts_used", "cash_earned", "cash_spent"]
    merged = merge_series(
        [
            economy.boost_flows_by_currency_unordered(currency_stream, rng),
            economy.cash_earned_unordered(cash_earned, rng),
            economy.cash_spent_unordered(cash_spent, rng),
        ],
        cols,
    )
    zero = F.lit(0).cast("long")
    return _ordered(
        merged.select(
            "period",
            *cols,
            (F.coalesce("boosts_received", zero) - F.coalesce("boosts_used", zero)).alias("boosts_net"),
            (F.coalesce("cash_earned", zero) - F.coalesce("cash_spent", zero)).alias("cash_net"),
        )
    )


def profile_reconciliation_dau(snapshots: DataFrame, player_days: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per day, active counts of the snapshot model beside those of the activity model."""
    rng = as_range(rng)
    merged = merge_series(
        [
            audience.dau_snapshot_unordered(snapshots, rng).withColumnRenamed("dau", "dau_snapshot"),
            audience.dau_activity_unordered(player_days, rng).withColumnRenamed("dau", "dau_activity"),
        ],
        ["dau_snapshot", "dau_activity"],
    )
    return _ordered(merged.withColumn("diff", F.col("dau_activity") - F.col("dau_snapshot")))


def stickiness_daily(player_days: DataFrame, rng: DateRange | None = None, days: int = 30) -> DataFrame:
    """Per day with both figures and mau > 0: dau (a row count) over trailing-window distinct players."""
    rng = as_range(rng)
    merged = merge_series(
        [
            audience.dau_activity_unordered(player_days, rng),
            audience.rolling_distinct_unordered(player_days, rng, days, "mau"),
        ],
        ["dau", "mau"],
    )
    both = merged.where(F.col("dau").isNotNull() & (F.col("mau") > 0))
    return _ordered(both.withColumn("stickiness", unrounded_ratio(F.col("dau"), F.col("mau"))))


REPORT_A_COLUMNS = [
    "dau",
    "mau",
    "arpu",
    "arppu",
    "avg_speed",
    "attempts_avg",
    "boosts_received",
    "boosts_used",
    "cash_earned",
    "cash_spent",
]
REPORT_B_COLUMNS = REPORT_A_COLUMNS[:8] + ["coins_earned", "coins_spent"]


def report_a_series(
    snapshots: DataFrame,
    payments: DataFrame,
    attempts: DataFrame,
    currency_stream: DataFrame,
    cash_earned: DataFrame,
    cash_spent: DataFrame,
    rng: DateRange | None = None,
) -> dict[str, DataFrame]:
    """The ten daily series of the first profile's report, keyed by their value column.

    Series that share inputs share one frame: dau and mau (one pass over the
    snapshots) with the daily ARPU and ARPPU, the two gameplay means, and the
    booster flows.
    """
    rng = as_range(rng)
    boosts = economy.boost_flows_by_currency_unordered(currency_stream, rng)
    revenue = monetization.audience_revenue_daily(audience.snapshot_audience_unordered(snapshots, rng), payments, rng)
    play = gameplay.gameplay_daily_unordered(attempts, rng, gameplay.COMPLETIONS_A)
    return {
        "dau": revenue,
        "mau": revenue,
        "arpu": revenue,
        "arppu": revenue,
        "avg_speed": play,
        "attempts_avg": play,
        "boosts_received": boosts,
        "boosts_used": boosts,
        "cash_earned": economy.cash_earned_unordered(cash_earned, rng),
        "cash_spent": economy.cash_spent_unordered(cash_spent, rng),
    }


def report_b_series(
    player_days: DataFrame,
    payments: DataFrame,
    attempts: DataFrame,
    currency_stream: DataFrame,
    raw_events: DataFrame,
    rng: DateRange | None = None,
) -> dict[str, DataFrame]:
    """The ten daily series of the second profile's report, keyed by their value column.

    Series that share inputs share one frame: dau with the daily ARPU and
    ARPPU, the two gameplay means, the booster flows, and the coin flows.
    """
    rng = as_range(rng)
    boosts = economy.boost_flows_by_item_unordered(currency_stream, rng)
    coins = economy.coin_flows_unordered(raw_events, rng)
    revenue = monetization.audience_revenue_daily(audience.dau_activity_unordered(player_days, rng), payments, rng)
    play = gameplay.gameplay_daily_unordered(attempts, rng, gameplay.COMPLETIONS_B)
    return {
        "dau": revenue,
        "mau": audience.rolling_distinct_unordered(player_days, rng, 30, "mau"),
        "arpu": revenue,
        "arppu": revenue,
        "avg_speed": play,
        "attempts_avg": play,
        "boosts_received": boosts,
        "boosts_used": boosts,
        "coins_earned": coins,
        "coins_spent": coins,
    }


def series_groups(series: dict[str, DataFrame], columns: list[str]) -> list[tuple[list[str], DataFrame]]:
    """The distinct frames of `series` with the columns each provides, in column order."""
    groups: list[tuple[list[str], DataFrame]] = []
    for c in columns:
        for cols, frame in groups:
            if frame is series[c]:
                cols.append(c)
                break
        else:
            groups.append(([c], series[c]))
    return groups


def daily_report(series: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Join daily series into one row per period, columns in the given order."""
    frames = [frame.select("period", *cols) for cols, frame in series_groups(series, columns)]
    merged = merge_series(frames, columns)
    return _ordered(merged.select("period", *columns))


def kpi_daily_report_a(snapshots, payments, attempts, currency_stream, cash_earned, cash_spent, rng=None) -> DataFrame:
    """The first profile's daily report: audience, revenue, gameplay, boosters and cash."""
    series = report_a_series(snapshots, payments, attempts, currency_stream, cash_earned, cash_spent, rng)
    return daily_report(series, REPORT_A_COLUMNS)


def kpi_daily_report_b(player_days, payments, attempts, currency_stream, raw_events, rng=None) -> DataFrame:
    """The second profile's daily report: audience, revenue, gameplay, boosters and coins."""
    series = report_b_series(player_days, payments, attempts, currency_stream, raw_events, rng)
    return daily_report(series, REPORT_B_COLUMNS)


def _range_summary(rng: DateRange, actives: DataFrame, payments: DataFrame) -> DataFrame:
    row = monetization.range_revenue_summary(actives, payments, rng)
    return row.select(
        F.lit(rng.start).alias("period_start"),
        F.lit(rng.end).alias("period_end"),
        F.col("mau").cast("long").alias("mau"),
        "arpu",
        "arppu",
    )


def kpi_range_summary_a(snapshots: DataFrame, payments: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """The first profile's range totals: snapshot actives, ARPU and ARPPU."""
    rng = as_range(rng)
    return _range_summary(rng, audience.mau_total_snapshot(snapshots, rng), payments)


def kpi_range_summary_b(player_days: DataFrame, payments: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """The second profile's range totals: distinct actives, ARPU and ARPPU."""
    rng = as_range(rng)
    return _range_summary(rng, audience.mau_total_activity(player_days, rng), payments)


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names, for
# the default range 2023-05-01 .. 2023-05-31, built from the series' own SQL.


def _merged_sql(bodies: dict[str, str], types: dict[str, str], order: list[str]) -> str:
    parts = []
    for name, body in bodies.items():
        cols = ", ".join(
            f"s.{c} AS {c}" if c == name else f"CAST(NULL AS {types[c]}) AS {c}" for c in order
        )
        parts.append(f"SELECT s.period, {cols} FROM ({body}) s")
    union = " UNION ALL ".join(parts)
    aggs = ", ".join(f"MAX({c}) AS {c}" for c in order)
    return f"SELECT period, {aggs} FROM ({union}) u GROUP BY period"


_TYPES = {
    "dau": "BIGINT", "mau": "BIGINT", "arpu": "DOUBLE", "arppu": "DOUBLE", "avg_speed": "DOUBLE",
    "attempts_avg": "DOUBLE", "boosts_received": "BIGINT", "boosts_used": "BIGINT", "cash_earned": "BIGINT",
    "cash_spent": "BIGINT", "coins_earned": "BIGINT", "coins_spent": "BIGINT", "dau_snapshot": "BIGINT",
    "dau_activity": "BIGINT",
}

KPI_DAILY_REPORT_A_SQL = _merged_sql(
    {
        "dau": audience.DAU_SNAPSHOT_BODY_SQL,
        "mau": audience.MAU_ROLLING_SNAPSHOT_BODY_SQL,
        "arpu": monetization.ARPU_DAILY_SNAPSHOT_BODY_SQL,
        "arppu": monetization.ARPPU_DAILY_BODY_SQL,
        "avg_speed": gameplay.AVG_SPEED_A_BODY_SQL,
        "attempts_avg": gameplay.AVG_ATTEMPTS_BODY_SQL,
        "boosts_received": economy.BOOSTS_RECEIVED_BY_CURRENCY_BODY_SQL,
        "boosts_used": economy.BOOSTS_USED_BY_CURRENCY_BODY_SQL,
        "cash_earned": economy.CASH_EARNED_DAILY_BODY_SQL,
        "cash_spent": economy.CASH_SPENT_DAILY_BODY_SQL,
    },
    _TYPES,
    REPORT_A_COLUMNS,
) + " ORDER BY period"
ECONOMY_NET_DAILY_SQL = (
    "SELECT period, boosts_received, boosts_used, cash_earned, cash_spent, "
    "COALESCE(boosts_received, 0) - COALESCE(boosts_used, 0) AS boosts_net, "
    "COALESCE(cash_earned, 0) - COALESCE(cash_spent, 0) AS cash_net FROM ("
    + _merged_sql(
        {
            "boosts_received": economy.BOOSTS_RECEIVED_BY_CURRENCY_BODY_SQL,
            "boosts_used": economy.BOOSTS_USED_BY_CURRENCY_BODY_SQL,
            "cash_earned": economy.CASH_EARNED_DAILY_BODY_SQL,
            "cash_spent": economy.CASH_SPENT_DAILY_BODY_SQL,
        },
        _TYPES,
        ["boosts_received", "boosts_used", "cash_earned", "cash_spent"],
    )
    + ") m ORDER BY period"
)
PROFILE_RECONCILIATION_DAU_SQL = (
    f"WITH s AS ({audience.DAU_SNAPSHOT_BODY_SQL}), a AS ({audience.DAU_ACTIVITY_BODY_SQL}) "
    "SELECT COALESCE(s.period, a.period) AS period, s.dau AS dau_snapshot, a.dau AS dau_activity, "
    "a.dau - s.dau AS diff FROM s FULL OUTER JOIN a ON s.period = a.period ORDER BY period"
)
KPI_RANGE_SUMMARY_A_SQL = (
    "SELECT DATE '2023-05-01' AS period_start, DATE '2023-05-31' AS period_end, m.mau, a.arpu, p.arppu "
    f"FROM ({audience.MAU_TOTAL_SNAPSHOT_SQL}) m, ({monetization.ARPU_TOTAL_SNAPSHOT_SQL}) a, "
    f"({monetization.ARPPU_TOTAL_SQL}) p"
)
KPI_RANGE_SUMMARY_B_SQL = (
    "SELECT DATE '2023-05-01' AS period_start, DATE '2023-05-31' AS period_end, m.mau, a.arpu, p.arppu "
    f"FROM ({audience.MAU_TOTAL_ACTIVITY_SQL}) m, ({monetization.ARPU_TOTAL_ACTIVITY_SQL}) a, "
    f"({monetization.ARPPU_TOTAL_SQL}) p"
)
