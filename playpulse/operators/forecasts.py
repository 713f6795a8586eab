"""Daily net revenue for the days ahead, with a range learned from past forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.numeric import DEFAULT_SHARE
from playpulse.functions.time import DAY_SECONDS, date_of_seconds, day_number_of_seconds, epoch_seconds

#: Days ahead, days back that a forecast averages, and the fewest of them for a forecast that is tested.
AHEAD, BACK, FEWEST = 14, 28, 14
#: How many average days the few past days of one weekday are weighed against.
CAUTION = 28


def daily_revenue(payments: DataFrame, now: int) -> DataFrame:
    """(date, revenue) for every day number from the first payment to `now`, with 0 where nobody paid."""
    known = payments.where(F.col("day") <= now * DAY_SECONDS).groupBy(day_number_of_seconds("day").alias("date")).agg(
        (F.coalesce(F.sum("offer_price"), F.lit(0)).cast("double") * float(DEFAULT_SHARE)).alias("revenue")
    )
    every = known.agg(F.coalesce(F.min("date"), F.lit(now)).alias("first")).select(F.explode(F.sequence("first", F.lit(now).cast("long"))).alias("date"))
    return every.join(known, "date", "left").fillna(0.0)


def forecasts_from_every_day(daily: DataFrame, now: int) -> DataFrame:
    """(made, date, revenue): the forecasts that each day up to `now` would have made for the days after it.

    A forecast is the mean of the last 28 days, moved towards that of their days with the same weekday.
    """
    made = F.explode(F.sequence("date", F.least(F.col("date") + BACK - 1, F.lit(now)))).alias("made")
    weekdays = daily.select(made, F.pmod("date", F.lit(7)).alias("weekday"), "revenue").groupBy("made", "weekday").agg(
        F.sum("revenue").alias("sum"), F.count(F.lit(1)).alias("n")
    )
    means = weekdays.groupBy("made").agg((F.sum("sum") / F.sum("n")).alias("mean"), F.sum("n").alias("days"))
    ahead = F.explode(F.sequence(F.col("made") + 1, F.col("made") + AHEAD)).alias("date")
    wanted = means.where((F.col("days") >= FEWEST) | (F.col("made") == now)).select("*", ahead).withColumn("weekday", F.pmod("date", F.lit(7)))
    none = F.lit(0)
    own = (F.coalesce("sum", none) + CAUTION * F.col("mean")) / (F.coalesce("n", none) + CAUTION)
    return wanted.join(weekdays, ["made", "weekday"], "left").select("made", "date", own.alias("revenue"))


def revenue_forecast_daily(payments: DataFrame, as_of: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Net revenue of the 14 days after `as_of` with a range for 8 of 10 cases, and the past errors behind it.

    Days are storage days, and only those up to `as_of` are read. The range holds the middle 80 % of
    the ratios of real to forecast revenue, over all forecasts that the days before would have made.
    Without a past forecast to learn from it reaches from 0 to twice the forecast.

    Payments shrink to one row per day before anything else happens.
    """
    now = epoch_seconds(as_of or "2023-05-22") // DAY_SECONDS
    daily = daily_revenue(payments, now)
    every = forecasts_from_every_day(daily, now)
    errors = every.join(daily.withColumnRenamed("revenue", "real"), "date").select(
        date_of_seconds(F.col("made") * DAY_SECONDS).alias("made"), date_of_seconds(F.col("date") * DAY_SECONDS).alias("period"), "revenue", "real"
    )
    ratio = F.when(F.col("revenue") > 0, F.col("real") / F.col("revenue"))
    bounds = errors.agg(F.percentile(ratio, F.array(F.lit(0.1), F.lit(0.9)))).scalar()
    return every.where(F.col("made") == now).withColumn("bounds", F.coalesce(bounds, F.array(F.lit(0.0), F.lit(2.0)))).select(
        date_of_seconds(F.col("date") * DAY_SECONDS).alias("period"), "revenue",
        (F.col("revenue") * F.least(F.col("bounds")[0], F.lit(1.0))).alias("low"), (F.col("revenue") * F.greatest(F.col("bounds")[1], F.lit(1.0))).alias("high"),
    ).orderBy("period"), errors
