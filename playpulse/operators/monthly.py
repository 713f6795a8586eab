"""Monthly totals of the second profile for whole calendar months.

Each player_days row belongs to exactly one month by its activity time and
each payment to one month by its storage day, so all months are computed in a
single grouped pass; a month's result never depends on which other months run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.numeric import DEFAULT_SHARE, NET_UNITS_SQL, gross_sum, net_ratio, rounded_ratio_sql
from playpulse.functions.time import date_of_millis, date_of_seconds, epoch_seconds


def _month_bounds(months: list[str]) -> tuple[int, int]:
    firsts = sorted(_dt.date.fromisoformat(m).replace(day=1) for m in months)
    last = firsts[-1]
    after = (last.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return epoch_seconds(firsts[0]), epoch_seconds(after)


def monthly_totals(
    player_days: DataFrame, payments: DataFrame, months: list[str] | None = None, share=DEFAULT_SHARE
) -> DataFrame:
    """One row per calendar month holding a player_days storage day: mau, arpu, arppu.

    mau counts distinct players with last_active in the month; arpu and arppu
    divide the month's net revenue (payments filed in the month) by mau and by
    the month's distinct payers. `months` (first dates) restricts the months.
    """
    month_of_day = F.trunc(date_of_seconds("day"), "month")
    month_of_activity = F.trunc(date_of_millis("last_active"), "month")
    days, pays = player_days, payments
    if months:
        lo, hi = _month_bounds(months)
        la = F.col("last_active")
        days = days.where(F.col("day").between(lo, hi - 1) | ((la >= lo * 1000) & (la < hi * 1000)))
        pays = pays.where(F.col("day").between(lo, hi - 1))
    # Each player's months once, then one grouping for the players of a month and for its storage days.
    seen = days.select("event_user", month_of_day.alias("filed"), month_of_activity.alias("active")).distinct()
    either = seen.select(
        F.inline(
            F.array(
                F.struct(F.col("active").alias("month"), "event_user", F.lit(False).alias("listed")),
                F.struct(F.col("filed").alias("month"), F.lit(None).cast("long").alias("event_user"), F.lit(True).alias("listed")),
            )
        )
    )
    mau = either.groupBy("month").agg(F.count_distinct("event_user").alias("mau"), F.max("listed").alias("listed"))
    mau = mau.where(F.col("listed") & F.col("month").isNotNull())
    if months:
        mau = mau.where(F.col("month").isin([_dt.date.fromisoformat(m).replace(day=1) for m in months]))
    revenue = pays.groupBy(month_of_day.alias("month")).agg(
        gross_sum().alias("gross"), F.count_distinct("event_user").alias("payers")
    )
    # Months are calendar months: a few hundred rows at most on either side.
    return mau.join(F.broadcast(revenue), "month", "left").select(
        "month",
        "mau",
        net_ratio(F.col("gross"), F.col("mau"), share).alias("arpu"),
        net_ratio(F.col("gross"), F.col("payers"), share).alias("arppu"),
    ).orderBy("month")


# ---------------------------------------------------------------- check SQL
# DuckDB statement over tables registered as views under their own names: for
# each month of a storage day, filter the activity and payments of that month.

KPI_MONTHLY_BACKFILL_SQL = (
    "WITH months AS (SELECT DISTINCT CAST(date_trunc('month', "
    "DATE '1970-01-01' + CAST(floor(day / 86400) AS INTEGER)) AS DATE) AS month FROM player_days), "
    "bounds AS (SELECT month, CAST(epoch(month) AS BIGINT) AS lo, "
    "CAST(epoch(CAST(month + INTERVAL 1 MONTH AS DATE)) AS BIGINT) AS hi FROM months), "
    "m AS (SELECT b.month, COUNT(DISTINCT x.event_user) AS mau FROM bounds b LEFT JOIN player_days x "
    "ON x.last_active >= b.lo * 1000 AND x.last_active < b.hi * 1000 GROUP BY b.month), "
    f"r AS (SELECT b.month, {NET_UNITS_SQL} AS x, COUNT(DISTINCT p.event_user) AS payers "
    "FROM bounds b LEFT JOIN payments p ON p.day >= b.lo AND p.day < b.hi GROUP BY b.month) "
    f"SELECT m.month, m.mau, {rounded_ratio_sql('r.x', 'm.mau', 4)} AS arpu, "
    f"{rounded_ratio_sql('r.x', 'r.payers', 4)} AS arppu FROM m JOIN r ON m.month = r.month ORDER BY month"
)
