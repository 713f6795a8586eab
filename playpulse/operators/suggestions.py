"""Boosters that players are likely to use next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.time import DAY_SECONDS, day_number_of_millis, day_number_of_seconds, epoch_seconds

#: Days of uses that the weights are tried on.
TRIAL_DAYS = 14
#: How many uses of its own the taste of all players is worth, for the trial to choose from.
WEIGHTS = (0.3, 1.0, 3.0, 10.0, 30.0, 100.0)


@dataclass
class BoosterTaste:
    """What suggestions are made from: each booster's share of all uses, and the weight of that share.

    `hit_rate` is the part of later uses, by players that the weight wasn't chosen on, of a
    suggested booster; None where there were none.
    """

    shares: DataFrame
    weight: float
    hit_rate: float | None


def _shares(uses: DataFrame) -> DataFrame:
    counts = uses.groupBy("item").agg(F.sum("n").alias("n"))
    return counts.select("item", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))  # one row per booster


def suggest(uses: DataFrame, shares: DataFrame, weights: tuple[float, ...], top: int) -> DataFrame:
    """(event_user, weight, rank, item): each player's `top` boosters by own uses plus weight times share.

    `uses` has one row per player and booster with n. Of the boosters that a player never used only
    the `top` most common can be among theirs, so these are all that is added to their own.
    """
    common = [r["item"] for r in shares.orderBy(F.desc("share"), "item").limit(top).collect()]
    added = uses.select("event_user").distinct().select("event_user", F.explode(F.array(*[F.lit(i) for i in common]).cast("array<string>")).alias("item"))
    every = uses.select("event_user", "item", "n").unionByName(added.withColumn("n", F.lit(0).cast("long"))).groupBy("event_user", "item").agg(F.sum("n").alias("n"))
    scored = every.join(shares, "item").withColumn("weight", F.explode(F.array(*[F.lit(w) for w in weights])))
    best = Window.partitionBy("event_user", "weight").orderBy(F.desc(F.col("n") + F.col("weight") * F.col("share")), F.desc("share"), "item")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("event_user", "weight", "rank", "item")


def booster_suggestions(currency_stream: DataFrame, as_of: str | None = None, top: int = 3) -> tuple[DataFrame, BoosterTaste]:
    """The `top` boosters that each player will most likely use after `as_of`, and what they were made from.

    A player's own uses count most once there are many of them; players with few follow the taste of
    all. How many is many is learned: suggestions from the uses up to 14 days before `as_of` are
    tried on the uses since, with half of the players to choose the weight and half to measure it.
    Only uses that had happened and been filed by `as_of` count. Repeated rows count again.
    """
    now = epoch_seconds(as_of or "2023-05-22") // DAY_SECONDS
    used = currency_stream.where("event_user is not null and item is not null and currency = 'BoostOut'")
    seen = F.greatest(day_number_of_millis("event_time"), day_number_of_seconds("day"))
    # One row per player, booster and side of the trial's first day.
    counts = used.select("event_user", "item", seen.alias("seen")).where(F.col("seen") <= now).groupBy(
        "event_user", "item", (F.col("seen") > now - TRIAL_DAYS).alias("late")
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    early, late = counts.where("not late"), counts.where("late")
    half = F.pmod(F.xxhash64("event_user"), F.lit(2)).alias("half")
    tried = suggest(early, _shares(early), WEIGHTS, top)
    hits = {(r[0], r[1]): r[2] for r in tried.join(late, ["event_user", "item"]).groupBy("weight", half).agg(F.sum("n")).collect()}
    weight = max(WEIGHTS, key=lambda w: (hits.get((w, 0), 0), -abs(w - 3)))
    measured = late.join(early.select("event_user").distinct(), "event_user", "semi").where(half == 1).agg(F.sum("n")).first()[0]
    uses = counts.groupBy("event_user", "item").agg(F.sum("n").alias("n"))
    shares = _shares(uses)
    taste = BoosterTaste(shares, weight, hits.get((weight, 1), 0) / measured if measured else None)
    return suggest(uses, shares, (weight,), top).select("event_user", "rank", "item"), taste
