"""Approximate distinct counts for very large player bases.

Distinct players are estimated with HyperLogLog sketches, which merge across
partitions and days without a shuffle of players. Sketch precision is chosen
so that the relative error stays well under 5%: HLL++ with a 1% target error
for plain counts, and Datasketches HLL with 2^16 buckets (about 0.4%) where
daily sketches are unioned over a trailing window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.numeric import gross_sum, net_of
from playpulse.functions.time import DAY_SECONDS as D, DateRange, as_range, date_of_millis, date_of_seconds, floor_div
from playpulse.operators.monetization import payments_in_range

RSD = 0.01
SKETCH_LG_K = 16


def _approx_distinct(col: str):
    return F.approx_count_distinct(col, RSD)


def mau_total_activity_approx(player_days: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Approximate distinct players with last_active in the range (one row, 0 on empty input)."""
    rng = as_range(rng)
    la = F.col("last_active")
    kept = player_days.where((la >= rng.start_s * 1000) & (la < rng.after_s * 1000))
    return kept.agg(_approx_distinct("event_user").cast("double").alias("mau"))


def arppu_daily_approx(payments: DataFrame, rng: DateRange | None = None, share="0.66") -> DataFrame:
    """Per day, unrounded net revenue per approximately counted paying player."""
    kept = payments_in_range(payments, rng)
    daily = kept.groupBy(date_of_seconds("day").alias("period")).agg(
        net_of(gross_sum(), share).alias("net"), _approx_distinct("event_user").alias("payers")
    )
    return daily.select(
        "period", F.try_divide(F.col("net").cast("double"), F.col("payers").cast("double")).alias("arppu")
    ).orderBy("period")


def dau_events_approx(raw_events: DataFrame) -> DataFrame:
    """Approximate distinct players per UTC date of event time, over the whole table."""
    daily = raw_events.groupBy(date_of_millis("event_time").alias("period")).agg(
        _approx_distinct("event_user").cast("double").alias("dau")
    )
    return daily.orderBy("period")


def mau_rolling_activity_approx(player_days: DataFrame, rng: DateRange | None = None, days: int = 30) -> DataFrame:
    """Approximate trailing-window distinct players per storage day present in the range.

    Report points are the distinct `day` values of the range. Time is cut at
    the two ends of every point's window, and at midnights, into segments that
    lie wholly inside or outside each window. Every row falls into one segment,
    one sketch per segment is built with a map-side partial aggregate, and each
    point unions the sketches of its window. Which points get a row is decided
    exactly, by row counts per segment.
    """
    rng = as_range(rng)
    day, second = F.col("day"), F.col("s")
    points = player_days.where(day.between(rng.start_s, rng.end_s)).select(day.alias("p")).distinct()
    first, after = F.col("p") - (days - 1) * D, F.col("p") + D
    ends = points.select(F.explode(F.array(first, after)).alias("e")).distinct()
    # At most two cuts per report day, gathered by the date they fall on.
    cuts = ends.groupBy(floor_div("e", D).alias("b")).agg(F.sort_array(F.collect_set("e")).alias("cuts"))

    la = F.col("last_active")
    rows = player_days.where((la >= (rng.start_s - (days - 1) * D) * 1000) & (la < (rng.end_s + D) * 1000)).select(
        "event_user", floor_div("last_active", 1000).alias("s"), floor_div("last_active", D * 1000).alias("b")
    )
    passed = F.filter("cuts", lambda e: e <= second)
    segment = F.coalesce(F.array_max(passed), F.col("b") * D)
    sketches = (
        rows.join(F.broadcast(cuts), "b", "left")
        .groupBy("b", segment.alias("start"))
        .agg(F.hll_sketch_agg("event_user", SKETCH_LG_K).alias("sk"), F.count("*").alias("n"))
    )
    dates = F.sequence(floor_div(first, D), floor_div(after - 1, D))
    covered = points.select("p", F.explode(dates).alias("b")).join(sketches, "b").where(
        (F.col("start") >= first) & (F.col("start") < after)
    )
    unions = covered.groupBy("p").agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).cast("double").alias("mau"))
    return unions.select(date_of_seconds("p").alias("period"), "mau").orderBy("period")
