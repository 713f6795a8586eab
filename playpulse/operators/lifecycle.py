"""Where players stand: weekly growth, profiles as of a date, the risk of leaving and what they will pay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import DEFAULT_SHARE, GROSS_TYPE
from playpulse.functions.time import DAY_SECONDS as D
from playpulse.functions.time import (
    DateRange,
    as_range,
    date_of_seconds,
    day_number_of_millis,
    day_number_of_seconds,
    epoch_seconds,
    floor_div,
)
from playpulse.operators.gameplay import ALL_COMPLETIONS


def player_growth_weekly(player_days: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per whole week, Monday to Sunday, of the range: active players by where they came from, and those lost.

    Active players are new, retained from the week before, or returned after a longer break. Weeks
    without activity have zeros; a week that ends after the last activity in the table is left out.
    """
    rng = as_range(rng)
    # Week w begins on day number 7 w - 3, a Monday.
    first, last = -(-(rng.start_s // D + 3) // 7), (rng.end_s // D + 4) // 7
    day = day_number_of_millis("last_active")
    weeks = player_days.where("event_user is not null and last_active is not null").select("event_user", floor_div(day + 3, 7).alias("w")).distinct()
    by_player = Window.partitionBy("event_user").orderBy("w")
    seen = weeks.select("w", F.lag("w").over(by_player).alias("before"), F.lead("w").over(by_player).alias("next"))
    marks = seen.select(
        F.inline(
            F.array(
                F.struct("w", F.when(F.col("before").isNull(), "new").when(F.col("before") == F.col("w") - 1, "retained").otherwise("returned").alias("kind")),
                F.struct((F.col("w") + 1).alias("w"), F.when(F.coalesce(F.col("next") != F.col("w") + 1, F.lit(True)), "lost").alias("kind")),
            )
        )
    )
    counts = marks.where(F.col("w").between(first, last - 1)).groupBy("w").agg(
        *[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in ("new", "retained", "returned", "lost")]
    )
    ends = player_days.agg(F.max(day)).scalar()
    calendar = player_days.sparkSession.range(first, max(first, last)).select(F.col("id").alias("w")).where(F.col("w") * 7 + 3 <= ends)
    n = {k: F.coalesce(k, F.lit(0)) for k in ("new", "retained", "returned", "lost")}
    return calendar.join(counts, "w", "left").select(
        date_of_seconds((F.col("w") * 7 - 3) * D).alias("week"), (n["new"] + n["retained"] + n["returned"]).alias("active"),
        n["new"].alias("new_players"), n["retained"].alias("retained"), n["returned"].alias("returned"), n["lost"].alias("lost"),
    ).orderBy("week")


def player_lifetime_curve(player_days: DataFrame, rng: DateRange | None = None, gap: int = 14) -> DataFrame:
    """The share of the range's new players still playing after each number of days.

    A player has left once `gap` days have passed without them. Those who still play were only
    followed until `gap` days before the last activity in the table, so they count among the
    players at risk up to that time and never among the leavers (the Kaplan-Meier estimate).

    Players shrink to one row each, and then to one row per number of days.
    """
    rng = as_range(rng)
    day = day_number_of_millis("last_active")
    players = player_days.where("event_user is not null").groupBy("event_user").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    cutoff = player_days.where("event_user is not null").agg(F.max(day) - gap).scalar()
    followed = players.where(F.col("first").between(rng.start_s // D, rng.end_s // D)).withColumn("cutoff", cutoff).where("first <= cutoff")
    times = followed.groupBy((F.least("last", "cutoff") - F.col("first")).alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count(F.when(F.col("last") <= F.col("cutoff"), 1)).alias("leavers")
    )
    every = times.agg(F.max("days").alias("most")).where("most is not null").select(F.explode(F.expr("sequence(0, most)")).alias("days"))
    none = F.lit(0).cast("long")
    counts = every.join(times, "days", "left").select("days", F.coalesce("ended", none).alias("ended"), F.coalesce("leavers", none).alias("leavers"))
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("ended").over(later))
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(
        F.col("days").cast("int").alias("days"), "at_risk", "leavers", F.product(1 - F.col("leavers") / F.col("at_risk")).over(upto).alias("still_active")
    ).orderBy("days")


def player_profiles(
    player_days: DataFrame, attempts: DataFrame, payments: DataFrame, currency_stream: DataFrame,
    cash_earned: DataFrame, cash_spent: DataFrame, as_of: str | None = None,
) -> DataFrame:
    """One row per player seen in any table by `as_of`: activity, progress, spending, boosters and cash.

    Every table is reduced to the columns of the profile before one shared grouping, which sums
    on the map side first.
    """
    until = F.col("day") <= epoch_seconds(as_of or "2023-05-31")
    active = player_days.where(until).select("event_user", day_number_of_millis("last_active").alias("date")).distinct()
    unlimited = F.coalesce(F.lower("item").contains("unlimited"), F.lit(False))
    one = F.lit(1)
    parts = [
        active.select("event_user", "date"),
        attempts.where(until).select("event_user", one.alias("attempt"), F.when(F.col("name").isin(list(ALL_COMPLETIONS)), F.col("level")).alias("level")),
        payments.where(until).select("event_user", one.alias("payment"), "offer_price"),
        currency_stream.where(until).select("event_user", F.when(F.col("currency") == "BoostOut", F.when(unlimited, one).otherwise(F.col("quantity"))).alias("boosts")),
        cash_earned.where(until).select("event_user", F.col("amount").alias("earned")),
        cash_spent.where(until).select("event_user", F.col("free_cash").alias("spent")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.where("event_user is not null").groupBy("event_user").agg(
        date_of_seconds(F.min("date") * D).alias("first_day"), date_of_seconds(F.max("date") * D).alias("last_day"), F.count("date").alias("active_days"),
        F.count("attempt").alias("attempts"), F.max("level").alias("top_level"), F.count("payment").alias("payments"),
        F.coalesce(F.sum("offer_price"), F.lit(0)).cast(GROSS_TYPE).alias("gross"), total("boosts").alias("boosts_used"),
        total("earned").alias("cash_earned"), total("spent").alias("cash_spent"),
    )


# ---------------------------------------------------------------- risk of leaving

#: Days without activity that count as leaving, and days back within which a player is still active.
LEAVE_DAYS, RECENT_DAYS = 14, 7
#: Weeks between the dates that the model learns from, and their number.
LEARNING_DATES = 4
FEATURES = ("idle", "idle_first", "days_7", "days_14", "days_28", "age", "attempts", "payments")


def _known(rows: DataFrame, time: str, now: int, *columns: str) -> DataFrame:
    """Rows of players that had happened and been filed by day number `now`, with both dates as day numbers."""
    dated = rows.where("event_user is not null").select(
        "event_user", day_number_of_millis(time).alias("date"), day_number_of_seconds("day").alias("filed"), *columns
    )
    return dated.where((F.col("date") <= now) & (F.col("filed") <= now))


def _standing(days: DataFrame, attempts: DataFrame, payments: DataFrame, dates: list[int]) -> DataFrame:
    """Features of every player recently active on each of `dates` (day numbers), from what was filed by then."""
    at = F.explode(F.array(*[F.lit(d) for d in dates])).alias("at")
    back = F.col("at") - F.col("date")
    within = lambda n: F.count(F.when(back < n, F.lit(1))).cast("double")
    seen = (
        days.groupBy("event_user", "date").agg(F.min("filed").alias("filed")).select("*", at)
        .where((F.col("date") <= F.col("at")) & (F.col("filed") <= F.col("at")))
        .groupBy("event_user", "at")
        .agg(
            F.min(back).cast("double").alias("idle"), F.log1p(F.max(back)).alias("age"),
            within(7).alias("days_7"), within(14).alias("days_14"), within(28).alias("days_28"),
        )
        .where(F.col("idle") < RECENT_DAYS).withColumn("idle_first", (F.col("idle") == 0).cast("double"))
    )

    def recent(rows: DataFrame, name: str, n: int) -> DataFrame:
        daily = rows.groupBy("event_user", "date", "filed").agg(F.count("*").alias("n")).select("*", at)
        known = (F.col("filed") <= F.col("at")) & back.between(0, n - 1)
        return daily.where(known).groupBy("event_user", "at").agg(F.log1p(F.sum("n")).alias(name))

    keys = ["event_user", "at"]
    return seen.join(recent(attempts, "attempts", 14), keys, "left").join(recent(payments, "payments", 60), keys, "left").fillna(0.0)


@dataclass
class ChurnModel:
    """A fitted model with its quality on held-out players; None where there was nothing to learn from."""

    model: PipelineModel | None
    area_under_roc: float | None


def churn_risk_scores(player_days: DataFrame, attempts: DataFrame, payments: DataFrame, as_of: str | None = None) -> tuple[DataFrame, ChurnModel]:
    """The chance of each recently active player to stay away for the 14 days after `as_of`, and the model.

    Only rows that had happened and been filed by `as_of` are used. The model learns from the same
    players' standing on earlier dates whose 14 days had ended by then; a tenth of the players is
    held out to measure it on. Without any such history every player gets 0.5.
    """
    now = epoch_seconds(as_of or "2023-05-22") // D
    days, tries, paid = _known(player_days, "last_active", now), _known(attempts, "event_time", now), _known(payments, "event_time", now)
    dates = [now - LEAVE_DAYS - 7 * i for i in range(LEARNING_DATES)]
    standing = _standing(days, tries, paid, [*dates, now])
    later = days.select("event_user", "date").distinct().select("*", F.explode(F.array(*[F.lit(d) for d in dates])).alias("at"))
    stayed = later.where((F.col("date") - F.col("at")).between(1, LEAVE_DAYS)).select("event_user", "at").distinct().withColumn("stayed", F.lit(True))
    labelled = (
        standing.where(F.col("at") < now).join(stayed, ["event_user", "at"], "left")
        .withColumn("left", F.when(F.col("stayed"), 0.0).otherwise(1.0)).checkpoint()
    )
    held_out = F.pmod(F.xxhash64("event_user"), F.lit(10)) == 0
    scored = standing.where(F.col("at") == now)
    learned = labelled.where(~held_out)
    if learned.select("left").distinct().count() < 2:
        return scored.select("event_user", F.lit(0.5).alias("churn_probability")), ChurnModel(None, None)
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(labelCol="left", regParam=0.001, maxIter=50)]
    model = Pipeline(stages=steps).fit(learned)
    tested = labelled.where(held_out)
    area = BinaryClassificationEvaluator(labelCol="left").evaluate(model.transform(tested)) if tested.select("left").distinct().count() == 2 else None
    chance = vector_to_array("probability")[1].alias("churn_probability")
    return model.transform(scored).select("event_user", chance), ChurnModel(model, area)


# ---------------------------------------------------------------- revenue to come

#: Days ahead that a player's revenue is forecast for.
VALUE_DAYS = 28
VALUE_FEATURES = ("idle", "days_7", "days_28", "attempts", "payments", "gross_14", "gross", "payer")


@dataclass
class ValueModel:
    """A fitted model and how it did on held-out players; None where there was nothing to learn from.

    `top_share` is the part of their revenue that came from the tenth with the highest forecasts,
    `expected` and `revenue` are the sums forecast and paid.
    """

    model: PipelineModel | None
    top_share: float | None = None
    expected: float | None = None
    revenue: float | None = None


def player_value_forecast(player_days: DataFrame, attempts: DataFrame, payments: DataFrame, as_of: str | None = None) -> tuple[DataFrame, ValueModel]:
    """Net revenue to expect from each recently active player in the 28 days after `as_of`, and the model.

    Only rows that had happened and been filed by `as_of` are used. The model learns from players'
    standing on earlier dates whose 28 days had ended by then. It is a log-linear one whose
    forecasts add up to the revenue it learned from; a tenth of the players is held out to measure
    it on. Without any earlier revenue every forecast is 0.
    """
    now = epoch_seconds(as_of or "2023-05-08") // D
    days, tries, paid = _known(player_days, "last_active", now), _known(attempts, "event_time", now), _known(payments, "event_time", now, "offer_price")
    dates = [now - VALUE_DAYS - 7 * i for i in range(3)]
    keys = ["event_user", "at"]
    spent = paid.groupBy("event_user", "date", "filed").agg(F.sum("offer_price").cast("double").alias("price")).select(
        "*", F.explode(F.array(*[F.lit(d) for d in [*dates, now]])).alias("at")
    )
    back = F.col("at") - F.col("date")
    amount = lambda when: F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.sum(F.when(when, F.col("price"))), F.lit(0.0))))
    before = spent.where((back >= 0) & (F.col("filed") <= F.col("at"))).groupBy(*keys).agg(
        amount(back < 14).alias("gross_14"), amount(F.lit(True)).alias("gross"), F.lit(1.0).alias("payer")
    )
    after = spent.where(back.between(-VALUE_DAYS, -1)).groupBy(*keys).agg((F.sum("price") * float(DEFAULT_SHARE)).alias("revenue"))
    standing = _standing(days, tries, paid, [*dates, now]).join(before, keys, "left").fillna(0.0)
    labelled = standing.where(F.col("at") < now).join(after, keys, "left").fillna(0.0).checkpoint()
    held_out = F.pmod(F.xxhash64("event_user"), F.lit(10)) == 0
    scored, learned = standing.where(F.col("at") == now), labelled.where(~held_out)
    if not learned.agg(F.sum("revenue")).first()[0]:
        return scored.select("event_user", F.lit(0.0).alias("expected_revenue")), ValueModel(None)
    fit = GeneralizedLinearRegression(family="poisson", link="log", labelCol="revenue", regParam=0.01, maxIter=100)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(VALUE_FEATURES), outputCol="features"), fit]).fit(learned)
    tested = model.transform(labelled.where(held_out)).select("prediction", "revenue")
    limit = F.lit(tested.agg(F.percentile_approx("prediction", 0.9, 10_000)).first()[0])
    top, expected, revenue = tested.agg(F.sum(F.when(F.col("prediction") >= limit, F.col("revenue"))), F.sum("prediction"), F.sum("revenue")).first()
    quality = ValueModel(model, (top or 0.0) / revenue if revenue else None, expected, revenue)
    return model.transform(scored).select("event_user", F.col("prediction").alias("expected_revenue")), quality


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names: weeks of the default
# range 2023-05-01 .. 2023-05-31, and profiles as of 2023-05-31.

PLAYER_GROWTH_WEEKLY_SQL = (
    "WITH a AS (SELECT DISTINCT event_user AS u, CAST(date_trunc('week', to_timestamp(last_active / 1000) AT TIME ZONE 'UTC') AS DATE) AS w "
    "FROM player_days WHERE event_user IS NOT NULL), "
    "k AS (SELECT DATE '2023-05-01' + 7 * CAST(i AS INTEGER) AS week FROM range(4) t(i)) "
    "SELECT week, (SELECT COUNT(*) FROM a WHERE w = week) AS active, "
    "(SELECT COUNT(*) FROM a WHERE w = week AND u NOT IN (SELECT u FROM a WHERE w < week)) AS new_players, "
    "(SELECT COUNT(*) FROM a WHERE w = week AND u IN (SELECT u FROM a WHERE w = week - 7)) AS retained, "
    "(SELECT COUNT(*) FROM a WHERE w = week AND u IN (SELECT u FROM a WHERE w < week - 7) AND u NOT IN (SELECT u FROM a WHERE w = week - 7)) AS returned, "
    "(SELECT COUNT(*) FROM a WHERE w = week - 7 AND u NOT IN (SELECT u FROM a WHERE w = week)) AS lost FROM k ORDER BY week"
)
PLAYER_LIFETIME_CURVE_SQL = (
    "WITH p AS (SELECT event_user, floor(MIN(last_active) / 86400000) AS f, floor(MAX(last_active) / 86400000) AS l FROM player_days "
    "WHERE event_user IS NOT NULL GROUP BY 1), k AS (SELECT MAX(l) - 14 AS c FROM p), "
    "t AS (SELECT LEAST(l, c) - f AS d, l <= c AS gone FROM p, k WHERE f BETWEEN 19478 AND 19508 AND f <= c), "
    "n AS (SELECT i AS days, (SELECT COUNT(*) FROM t WHERE d >= i) AS at_risk, (SELECT COUNT(*) FROM t WHERE d = i AND gone) AS leavers "
    "FROM range(200) r(i)) SELECT CAST(days AS INTEGER) AS days, at_risk, leavers, "
    "product(1 - leavers / at_risk) OVER (ORDER BY days) AS still_active FROM n WHERE at_risk > 0 ORDER BY days"
)
_OF = "FROM {} WHERE day <= 1685491200 AND event_user IS NOT NULL"
PLAYER_PROFILES_SQL = (
    "WITH d AS (SELECT event_user, CAST(to_timestamp(last_active / 1000) AT TIME ZONE 'UTC' AS DATE) AS d " + _OF.format("player_days") + "), "
    "pd AS (SELECT event_user, MIN(d) AS first_day, MAX(d) AS last_day, COUNT(DISTINCT d) AS active_days FROM d GROUP BY 1), "
    "tr AS (SELECT event_user, COUNT(*) AS attempts, MAX(level) FILTER (WHERE name IN ('Level.Complete', 'Chains.Level.Complete', 'Level.LevelComplete')) "
    "AS top_level " + _OF.format("attempts") + " GROUP BY 1), "
    "py AS (SELECT event_user, COUNT(*) AS payments, SUM(offer_price) AS gross " + _OF.format("payments") + " GROUP BY 1), "
    "cs AS (SELECT event_user, SUM(CASE WHEN currency <> 'BoostOut' THEN 0 WHEN lower(item) LIKE '%unlimited%' THEN 1 ELSE quantity END) AS boosts "
    + _OF.format("currency_stream") + " GROUP BY 1), "
    "ce AS (SELECT event_user, SUM(amount) AS earned " + _OF.format("cash_earned") + " GROUP BY 1), "
    "sp AS (SELECT event_user, SUM(free_cash) AS spent " + _OF.format("cash_spent") + " GROUP BY 1) "
    "SELECT event_user, first_day, last_day, COALESCE(active_days, 0) AS active_days, COALESCE(attempts, 0) AS attempts, top_level, "
    "COALESCE(payments, 0) AS payments, CAST(COALESCE(gross, 0) AS DECIMAL(38, 2)) AS gross, CAST(COALESCE(boosts, 0) AS BIGINT) AS boosts_used, "
    "CAST(COALESCE(earned, 0) AS BIGINT) AS cash_earned, CAST(COALESCE(spent, 0) AS BIGINT) AS cash_spent "
    "FROM pd FULL JOIN tr USING (event_user) FULL JOIN py USING (event_user) FULL JOIN cs USING (event_user) "
    "FULL JOIN ce USING (event_user) FULL JOIN sp USING (event_user)"
)
