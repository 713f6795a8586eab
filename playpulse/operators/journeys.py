"""What players do before they first pay, and what boosters change."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.time import DAY_MILLIS, DateRange, floor_div
from playpulse.operators.asof import with_nearest
from playpulse.operators.gameplay import ALL_COMPLETIONS, attempts_in_range

HOUR_MILLIS = 3_600_000


def _middle_times(events: DataFrame) -> DataFrame:
    """The middle of each player's different event times, the earlier one of two: event_user, moment.

    Times are counted by hour first, and only those of the hour that holds the middle are put in
    order, so a very active player is no larger than their busiest hour.
    """
    times = events.select("event_user", "event_time").distinct().withColumn("hour", floor_div("event_time", HOUR_MILLIS))
    hours = times.groupBy("event_user", "hour").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("event_user").orderBy("hour")
    middle = F.floor((F.sum("n").over(Window.partitionBy("event_user")) + 1) / 2)
    place = hours.select("event_user", "hour", "n", (middle - F.sum("n").over(so_far) + F.col("n")).alias("place")).where("place between 1 and n")
    inside = Window.partitionBy("event_user", "hour").orderBy("event_time")
    found = times.join(place, ["event_user", "hour"]).withColumn("at", F.row_number().over(inside)).where("at = place")
    return found.select("event_user", F.col("event_time").alias("moment"))


def _events_before(events: DataFrame, players: DataFrame, before: int) -> DataFrame:
    """The typed events of each player's last `before` milliseconds before their moment: event_user, paid, event_type, event_time.

    Players meet their events by day, so no task reads all events of a very active player.
    """
    day = floor_div("event_time", DAY_MILLIS)
    days = F.sequence(floor_div(F.col("moment") - before, DAY_MILLIS), floor_div(F.col("moment") - 1, DAY_MILLIS))
    typed = events.where("event_type is not null").select("event_user", "event_type", "event_time", day.alias("on_day"))
    near = typed.join(players.withColumn("on_day", F.explode(days)), ["event_user", "on_day"])
    return near.where((F.col("event_time") < F.col("moment")) & (F.col("event_time") >= F.col("moment") - before)).select("event_user", "paid", "event_type", "event_time")


def paths_to_first_purchase(raw_events: DataFrame, payments: DataFrame, min_share: str = "0.01", before: int = DAY_MILLIS) -> DataFrame:
    """Orders of one to three event types in the day before a player's first payment, next to players who never paid.

    Others are looked at before the middle of their own events. A player took a path if its types
    occur in this order, each later than the one before, whatever lies between. Returned are paths
    taken by at least `min_share` of the payers.

    Events shrink to one row per player and pair of types before paths are put together, so their
    number depends on the event types, not on how active a player is.
    """
    events = raw_events.where("event_user is not null")
    payers = payments.where("event_user is not null").groupBy("event_user").agg(F.min("event_time").alias("moment"))
    others = _middle_times(events).join(payers, "event_user", "left_anti")
    players = payers.withColumn("paid", F.lit(True)).unionByName(others.withColumn("paid", F.lit(False)))
    near = _events_before(events, players, before)
    ends = near.groupBy("event_user", "paid", "event_type").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    types = ends.groupBy("event_user").agg(F.collect_list(F.struct("event_type", "first", "last")).alias("types"))
    # For each first type, the earliest event of each type after it.
    second = (
        near.join(types, "event_user").select("event_user", "paid", "event_type", "event_time", F.explode("types").alias("a"))
        .where("a.first < event_time").groupBy("event_user", "paid", F.col("a.event_type").alias("a"), F.col("event_type").alias("b")).agg(F.min("event_time").alias("at"))
    )
    third = second.join(types, "event_user").select("*", F.explode("types").alias("c")).where("c.last > at")
    taken = (
        ends.select("paid", F.array("event_type").alias("path")).unionByName(second.select("paid", F.array("a", "b").alias("path")))
        .unionByName(third.select("paid", F.array("a", "b", "c.event_type").alias("path")))
    )
    count = lambda paid: F.count(F.when(F.col("paid") == paid, 1))
    all_payers, all_others = players.agg(count(True)).scalar(), players.agg(count(False)).scalar()
    paths = taken.groupBy("path").agg(count(True).alias("payers"), count(False).alias("others"))
    return paths.where(F.col("payers") >= F.lit(Decimal(min_share)) * all_payers).select(
        "path", "payers", F.try_divide(F.col("payers"), all_payers).alias("payer_share"), "others", F.try_divide(F.col("others"), all_others).alias("other_share")
    )


def booster_effect(attempts: DataFrame, currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per booster: the completion rate of attempts with it, and that of similar attempts without any.

    A booster belongs to its player's next attempt. Attempts are similar if they are of one level
    and their players had tried it equally often before. Those of the range are compared; earlier
    and later rows still decide how often a level was tried and whose a booster is. Repeated rows
    count once.
    """
    known = attempts.where("event_user is not null and level is not null").distinct()
    uses = currency_stream.where("event_user is not null and currency = 'BoostOut'").select("event_user", "event_time", "item").distinct()
    times = known.select("event_user", "event_time", F.col("event_time").alias("mark")).distinct()
    used = with_nearest(uses, times, ahead=True).where("mark is not null").select("event_user", F.col("mark").alias("event_time"), "item").distinct()
    by_level = Window.partitionBy("event_user", "level").orderBy("event_time")
    done = F.coalesce(F.col("name").isin(list(ALL_COMPLETIONS)), F.lit(False)).cast("long")
    tried = attempts_in_range(known.withColumn("earlier", F.rank().over(by_level)), rng).select("event_user", "event_time", "level", "earlier", done.alias("done"))
    plain = tried.join(used, ["event_user", "event_time"], "left_anti").groupBy("level", "earlier").agg(F.avg("done").alias("usual"))
    helped = tried.join(used.where("item is not null"), ["event_user", "event_time"]).groupBy("item", "level", "earlier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("done").alias("done")
    )
    return helped.join(plain, ["level", "earlier"]).groupBy("item").agg(
        F.sum("n").alias("attempts"), (F.sum("done") / F.sum("n")).alias("rate_with"), (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("rate_without")
    )


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names, for the defaults.

PATHS_TO_FIRST_PURCHASE_SQL = (
    "WITH p AS (SELECT event_user AS u, MIN(event_time) AS m, TRUE AS paid FROM payments WHERE event_user IS NOT NULL GROUP BY 1), "
    "t AS (SELECT DISTINCT event_user AS u, event_time AS t FROM raw_events WHERE event_user IS NOT NULL AND event_user NOT IN (SELECT u FROM p)), "
    "o AS (SELECT u, quantile_disc(t, 0.5) AS m, FALSE AS paid FROM t GROUP BY 1), a AS (FROM p UNION ALL FROM o), "
    "e AS (SELECT DISTINCT u, paid, event_type AS k, event_time AS t FROM raw_events JOIN a ON event_user = u "
    "WHERE event_type IS NOT NULL AND event_time < m AND event_time >= m - 86400000), "
    "w AS (SELECT DISTINCT u, paid, [k] AS path FROM e UNION ALL SELECT DISTINCT x.u, x.paid, [x.k, y.k] FROM e x JOIN e y ON x.u = y.u AND x.t < y.t "
    "UNION ALL SELECT DISTINCT x.u, x.paid, [x.k, y.k, z.k] FROM e x JOIN e y ON x.u = y.u AND x.t < y.t JOIN e z ON y.u = z.u AND y.t < z.t), "
    "n AS (SELECT COUNT(*) FILTER (WHERE paid) AS np, COUNT(*) FILTER (WHERE NOT paid) AS no FROM a) "
    "SELECT path, COUNT(*) FILTER (WHERE paid) AS payers, COUNT(*) FILTER (WHERE paid) / NULLIF(ANY_VALUE(np), 0) AS payer_share, "
    "COUNT(*) FILTER (WHERE NOT paid) AS others, COUNT(*) FILTER (WHERE NOT paid) / NULLIF(ANY_VALUE(no), 0) AS other_share "
    "FROM w, n GROUP BY path HAVING 100 * COUNT(*) FILTER (WHERE paid) >= ANY_VALUE(np)"
)
BOOSTER_EFFECT_SQL = (
    "WITH a AS (SELECT DISTINCT event_user AS u, event_time AS t, level AS l, day, name FROM attempts WHERE event_user IS NOT NULL AND level IS NOT NULL), "
    "b AS (SELECT c.event_user AS u, c.item, MIN(a.t) AS t FROM (SELECT DISTINCT event_user, event_time, item FROM currency_stream WHERE currency = 'BoostOut') c "
    "JOIN a ON a.u = c.event_user AND a.t >= c.event_time GROUP BY c.event_user, c.item, c.event_time), "
    "k AS (SELECT u, t, l, day, (SELECT COUNT(*) FROM a e WHERE e.u = a.u AND e.l = a.l AND e.t < a.t) AS n, "
    "CAST(COALESCE(name IN ('Level.Complete', 'Chains.Level.Complete', 'Level.LevelComplete'), FALSE) AS INTEGER) AS done FROM a), "
    "r AS (SELECT * FROM k WHERE day BETWEEN 1682899200 AND 1685491200), "
    "plain AS (SELECT l, n, AVG(done) AS usual FROM r WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.u = r.u AND b.t = r.t) GROUP BY 1, 2) "
    "SELECT item, COUNT(*) AS attempts, AVG(done) AS rate_with, AVG(usual) AS rate_without FROM r JOIN (SELECT DISTINCT u, t, item FROM b WHERE item IS NOT NULL) "
    "USING (u, t) JOIN plain USING (l, n) GROUP BY item"
)
