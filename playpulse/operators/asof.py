"""As-of matching of one player's events with another table's, and what is built on it.

Time is cut into days. Within a day a window finds the nearest row, and one row per player and day
carries it on to the days beyond, so no task holds all events of a very active player.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import DEFAULT_SHARE, GROSS_TYPE, gross_sum, net_of
from playpulse.functions.time import DAY_MILLIS, DateRange, as_range, floor_div
from playpulse.operators.monetization import payments_in_range


def with_nearest(events: DataFrame, marks: DataFrame, ahead: bool = False) -> DataFrame:
    """`events` with `mark`, that of the player's latest row of `marks` at or before the event.

    With `ahead` it is the first row at or after the event. `marks` has event_user, event_time and
    mark, and at most one row per player and time. Events without a player, or without such a row,
    have a NULL mark.
    """
    time = -F.col("event_time") if ahead else F.col("event_time")
    columns = events.columns
    row = F.struct(*columns)
    kind = marks.schema["mark"].dataType
    both = (
        events.where("event_user is not null").select("event_user", time.alias("t"), F.lit(None).cast(kind).alias("mark"), row.alias("row"))
        .unionByName(marks.where("event_user is not null").select("event_user", time.alias("t"), "mark"), allowMissingColumns=True)
        .withColumn("b", floor_div("t", DAY_MILLIS))
    )
    # A mark at the very time of an event comes first.
    in_day = Window.partitionBy("event_user", "b").orderBy("t", F.col("row").isNotNull())
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = both.withColumn("near", F.last("mark", ignorenulls=True).over(upto))
    ends = both.groupBy("event_user", "b").agg(F.max_by("mark", F.when(F.col("mark").isNotNull(), F.col("t"))).alias("mark"))
    earlier = Window.partitionBy("event_user").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("event_user", "b", F.last("mark", ignorenulls=True).over(earlier).alias("carried"))
    found = near.where("row is not null").join(carried, ["event_user", "b"]).select("row.*", F.coalesce("near", "carried").alias("mark"))
    return found.unionByName(events.where("event_user is null").withColumn("mark", F.lit(None).cast(kind)))


def revenue_by_level(payments: DataFrame, attempts: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE) -> DataFrame:
    """Payments of the range by the level their player had last attempted: payments, payers, gross and net.

    The latest attempt with a level counts, however long ago; of several at one time, the highest
    level. Payments without one form a group of their own with a NULL level.
    """
    levels = attempts.where("level is not null").groupBy("event_user", "event_time").agg(F.max("level").alias("mark"))
    paid = with_nearest(payments_in_range(payments, rng).select("event_user", "event_time", "offer_price"), levels)
    return (
        paid.groupBy(F.col("mark").alias("level"))
        .agg(F.count("*").alias("payments"), F.count_distinct("event_user").alias("payers"), gross_sum().alias("gross"))
        .withColumn("net", net_of(F.col("gross"), share)).orderBy(F.asc_nulls_last("level"))
    )


def boosts_per_level(currency_stream: DataFrame, attempts: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per level attempted in the range: attempts, boosters used for them, and boosters per attempt.

    A booster belongs to its player's next attempt, however much later; of several at one time, to
    the one with the highest level, then the latest storage day. An unlimited booster, known by
    its item name, counts as one.
    """
    rng = as_range(rng)
    known = attempts.where("event_user is not null and level is not null")
    marks = known.groupBy("event_user", "event_time").agg(F.max(F.struct("level", "day")).alias("mark"))
    unlimited = F.coalesce(F.lower("item").contains("unlimited"), F.lit(False))
    used = (
        currency_stream.where("event_user is not null and currency = 'BoostOut'")
        .groupBy("event_user", "event_time").agg(F.sum(F.when(unlimited, F.lit(1)).otherwise(F.col("quantity"))).alias("worth"))
    )
    filed = F.col("day").between(rng.start_s, rng.end_s)
    boosts = (
        with_nearest(used, marks, ahead=True).select("mark.*", "worth").where(filed)
        .groupBy("level").agg(F.sum("worth").alias("boosts"))
    )
    counts = known.where(filed).groupBy("level").agg(F.count("*").alias("attempts"))
    return counts.join(boosts, "level", "left").select(
        "level", "attempts", F.coalesce("boosts", F.lit(0)).cast("long").alias("boosts_used"),
        (F.coalesce("boosts", F.lit(0)) / F.col("attempts")).cast("double").alias("boosts_per_attempt"),
    ).orderBy("level")


def cash_ledger_audit(cash_earned: DataFrame, cash_spent: DataFrame) -> DataFrame:
    """Per player: cash earned and spent, the closing balance, and the lowest balance with its time.

    Balances start at 0 and move in order of time; all movements of one millisecond apply
    together. A lowest balance below 0 is spending that no recorded credit covers; lowest_time is
    NULL where there is none. Repeated deliveries count once.
    """
    credits = cash_earned.distinct().selectExpr("event_user", "event_time", "amount as earned", "0L as spent")
    debits = cash_spent.distinct().selectExpr("event_user", "event_time", "0L as earned", "free_cash as spent")
    moves = (
        credits.unionByName(debits).where("event_user is not null and earned is not null and spent is not null")
        .groupBy("event_user", floor_div("event_time", DAY_MILLIS).alias("b"), "event_time")
        .agg(F.sum("earned").alias("earned"), F.sum("spent").alias("spent"))
    )
    in_day = Window.partitionBy("event_user", "b").orderBy("event_time")
    running = moves.withColumn("low", F.sum(F.col("earned") - F.col("spent")).over(in_day))
    days = running.groupBy("event_user", "b").agg(
        F.sum("earned").alias("earned"), F.sum("spent").alias("spent"), F.min(F.struct("low", "event_time")).alias("low")
    )
    earlier = Window.partitionBy("event_user").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("earned") - F.col("spent")).over(earlier), F.lit(0))
    lows = days.select("event_user", "earned", "spent", F.struct((opening + F.col("low.low")).alias("low"), "low.event_time").alias("low"))
    totals = lows.groupBy("event_user").agg(F.sum("earned").alias("earned"), F.sum("spent").alias("spent"), F.min("low").alias("low"))
    return totals.select(
        "event_user", "earned", "spent", (F.col("earned") - F.col("spent")).alias("closing"),
        F.least(F.col("low.low"), F.lit(0)).cast("long").alias("lowest"),
        F.when(F.col("low.low") < 0, F.col("low.event_time")).alias("lowest_time"),
    )


#: The tables of a player's timeline.
TIMELINE_TABLES = ("payments", "attempts", "currency_stream", "cash_earned", "cash_spent", "raw_events")
HOUR_MILLIS = 3_600_000
#: Players with more rows than this have their timelines cut into hours.
BUSY_ROWS = 100_000


def player_timelines(tables: Mapping[str, DataFrame], players: Collection[int] | None = None) -> DataFrame:
    """Everything that players did, paid and received, each row with their level and spending at that moment.

    `tables` holds the TIMELINE_TABLES by name. Their columns stay as they are, with NULLs where a
    table lacks one; `source` names the table. Repeated deliveries count once and rows without a
    player are left out. `level_then` is the level last attempted and `gross_then` the sum of all
    prices paid, both up to and including the row's millisecond. `players` picks some players.

    Partitions follow each other by player and time, and so do the rows in them. One shuffle and one
    sort serve the removal of repeats, the running values and this order. A very active player may
    span several partitions: each of their hours begins with a row that carries the values so far.
    """
    chosen = F.col("event_user").isNotNull() if players is None else F.col("event_user").isin(list(players))
    every = None
    for name in TIMELINE_TABLES:
        rows = tables[name].where(chosen).withColumn("source", F.lit(name))
        every = rows if every is None else every.unionByName(rows, allowMissingColumns=True)
    busy = F.broadcast(every.groupBy("event_user").count().where(F.col("count") > BUSY_ROWS).select("event_user", F.lit(True).alias("_busy")))
    hour = floor_div("event_time", HOUR_MILLIS)
    last_level = F.max(F.when(F.col("level").isNotNull(), F.struct("event_time", "level")))

    levels = tables["attempts"].where(chosen).select("event_user", "event_time", "level")
    paid = tables["payments"].where(chosen).distinct().select("event_user", "event_time", "offer_price")
    times = every.select("event_user", "event_time")
    marks = times.unionByName(levels, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True).join(busy, "event_user")
    hours = marks.groupBy("event_user", hour.alias("_hour")).agg(last_level.alias("_level"), F.sum("offer_price").alias("_gross"))
    earlier = Window.partitionBy("event_user").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.select(
        "event_user", "_hour", (F.col("_hour") * HOUR_MILLIS).alias("event_time"), F.max("_level").over(earlier).alias("_level"), F.sum("_gross").over(earlier).alias("_gross")
    )

    cut = every.join(busy, "event_user", "left").withColumn("_hour", F.when(F.col("_busy"), hour).otherwise(F.lit(0).cast("long"))).drop("_busy")
    dealt = cut.unionByName(opening, allowMissingColumns=True).repartitionByRange("event_user", "_hour")
    # Both windows begin with the same columns, so the rows are sorted once.
    first = ["event_user", "_hour", "event_time"]
    repeats = Window.partitionBy(*first, "source", *[c for c in every.columns if c not in (*first, "source")]).orderBy("source")
    once = dealt.withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1")
    # The window's default frame takes in all rows of the same millisecond.
    upto = Window.partitionBy("event_user", "_hour").orderBy("event_time")
    known = once.withColumns({
        "_near": last_level.over(upto), "_carried": F.max("_level").over(upto), "_paid": F.sum("offer_price").over(upto), "_before": F.max("_gross").over(upto),
    })
    none = F.lit(0).cast(GROSS_TYPE)
    return known.where("source is not null").sortWithinPartitions(*first).select(
        "event_user", "event_time", "source", "day", "offer_price", "name", "level", "currency", "item", "quantity", "amount", "free_cash",
        "event_id", "event_type", "parameters", F.coalesce("_near.level", "_carried.level").alias("level_then"),
        (F.coalesce("_paid", none) + F.coalesce("_before", none)).cast(GROSS_TYPE).alias("gross_then"),
    )


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names, for the default range
# 2023-05-01 .. 2023-05-31: every event is joined with all candidate rows and the nearest is kept.

REVENUE_BY_LEVEL_SQL = (
    "WITH p AS (SELECT row_number() OVER () AS id, * FROM payments WHERE day BETWEEN 1682899200 AND 1685491200), "
    "m AS (SELECT p.*, a.level, row_number() OVER (PARTITION BY p.id ORDER BY a.event_time DESC, a.level DESC) AS n "
    "FROM p LEFT JOIN attempts a ON a.event_user = p.event_user AND a.level IS NOT NULL AND a.event_time <= p.event_time) "
    "SELECT level, COUNT(*) AS payments, COUNT(DISTINCT event_user) AS payers, CAST(SUM(offer_price) AS DECIMAL(38, 2)) AS gross, "
    "CAST(CAST(SUM(offer_price) AS DECIMAL(30, 2)) * 0.66 AS DECIMAL(38, 4)) AS net FROM m WHERE n = 1 GROUP BY level"
)
BOOSTS_PER_LEVEL_SQL = (
    "WITH u AS (SELECT row_number() OVER () AS id, event_user, event_time, CASE WHEN lower(item) LIKE '%unlimited%' THEN 1 ELSE quantity END AS worth "
    "FROM currency_stream WHERE currency = 'BoostOut' AND event_user IS NOT NULL), "
    "m AS (SELECT u.id, u.worth, a.level, a.day, row_number() OVER (PARTITION BY u.id ORDER BY a.event_time, a.level DESC, a.day DESC) AS n "
    "FROM u JOIN attempts a ON a.event_user = u.event_user AND a.level IS NOT NULL AND a.event_time >= u.event_time), "
    "b AS (SELECT level, SUM(worth) AS boosts FROM m WHERE n = 1 AND day BETWEEN 1682899200 AND 1685491200 GROUP BY level), "
    "t AS (SELECT level, COUNT(*) AS attempts FROM attempts WHERE event_user IS NOT NULL AND level IS NOT NULL "
    "AND day BETWEEN 1682899200 AND 1685491200 GROUP BY level) "
    "SELECT t.level, attempts, CAST(COALESCE(boosts, 0) AS BIGINT) AS boosts_used, COALESCE(boosts, 0) / attempts AS boosts_per_attempt "
    "FROM t LEFT JOIN b ON t.level = b.level"
)
CASH_LEDGER_AUDIT_SQL = (
    "WITH c AS (SELECT event_user, event_time, amount AS e, 0 AS s FROM (SELECT DISTINCT * FROM cash_earned) WHERE amount IS NOT NULL "
    "UNION ALL SELECT event_user, event_time, 0, free_cash FROM (SELECT DISTINCT * FROM cash_spent) WHERE free_cash IS NOT NULL), "
    "t AS (SELECT event_user, event_time, SUM(e) AS e, SUM(s) AS s FROM c WHERE event_user IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, SUM(e - s) OVER (PARTITION BY event_user ORDER BY event_time) AS balance FROM t) "
    "SELECT event_user, CAST(SUM(e) AS BIGINT) AS earned, CAST(SUM(s) AS BIGINT) AS spent, CAST(SUM(e - s) AS BIGINT) AS closing, "
    "CAST(LEAST(MIN(balance), 0) AS BIGINT) AS lowest, "
    "CASE WHEN MIN(balance) < 0 THEN arg_min(event_time, (balance, event_time)) END AS lowest_time FROM r GROUP BY event_user"
)
PLAYER_TIMELINES_SQL = (
    "WITH e AS ("
    + " UNION ALL BY NAME ".join(f"SELECT DISTINCT *, '{name}' AS source FROM {name} WHERE event_user IS NOT NULL" for name in TIMELINE_TABLES)
    + ") SELECT event_user, event_time, source, day, offer_price, name, level, currency, item, quantity, amount, free_cash, event_id, event_type, parameters, "
    "arg_max(level, event_time::HUGEINT * 10000000000 + level) FILTER (WHERE level IS NOT NULL) OVER w AS level_then, "
    "CAST(COALESCE(SUM(offer_price) OVER w, 0) AS DECIMAL(38, 2)) AS gross_then FROM e WINDOW w AS (PARTITION BY event_user ORDER BY event_time)"
)
