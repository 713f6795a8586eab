"""Economy: boosters, in-game cash and coins per day.

Every series filters on the storage `day` and groups by the UTC date of
`event_time`; sums skip NULLs and are NULL when no value remains. Nothing is
zero-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.payload import (
    COIN_CURRENCIES,
    is_currency_grant,
    payload_cost,
    payload_currency,
)
from playpulse.functions.time import date_of_millis_sql, DateRange, as_range, date_of_millis

# Movement codes of boosters granted and consumed; the `.Unlimited` codes count as one.
BOOST_IN = "BoostIn"
BOOST_OUT = "BoostOut"
UNLIMITED_SUFFIX = ".Unlimited"
# An item whose lower-cased name contains this is an unlimited booster.
UNLIMITED_ITEM_LIKE = "%unlimited%"


def _series(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("period"))


def in_range(df: DataFrame, rng: DateRange | None = None) -> DataFrame:
    rng = as_range(rng)
    return df.where(F.col("day").between(rng.start_s, rng.end_s))


def daily_sum_unordered(df: DataFrame, rng: DateRange | None, keep: Column | None, value: Column, name: str) -> DataFrame:
    """Sum `value` per UTC date of event_time over rows of the range that satisfy `keep`."""
    kept = in_range(df, rng)
    if keep is not None:
        kept = kept.where(keep)
    return kept.groupBy(date_of_millis("event_time").alias("period")).agg(F.sum(value).cast("long").alias(name))


def currency_rule(code: str) -> tuple[Column, Column]:
    """(keep, value) of the movement-code rule: `code` and `code.Unlimited`, the latter counting one."""
    unlimited = code + UNLIMITED_SUFFIX
    currency = F.col("currency")
    keep = currency.isin(code, unlimited)
    value = F.when(currency == unlimited, F.lit(1).cast("long")).otherwise(F.col("quantity"))
    return keep, value


def item_rule_value() -> Column:
    """1 for an item named unlimited (any case), else the quantity; a NULL item takes the quantity."""
    return F.when(F.lower(F.col("item")).like(UNLIMITED_ITEM_LIKE), F.lit(1).cast("long")).otherwise(
        F.col("quantity")
    )


def boosts_by_currency_unordered(currency_stream: DataFrame, rng: DateRange | None, code: str, name: str) -> DataFrame:
    keep, value = currency_rule(code)
    return daily_sum_unordered(currency_stream, rng, keep, value, name)


def boosts_by_item_unordered(currency_stream: DataFrame, rng: DateRange | None, code: str, name: str) -> DataFrame:
    return daily_sum_unordered(currency_stream, rng, F.col("currency") == code, item_rule_value(), name)


def boost_flows_by_currency_unordered(currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per date, boosters granted and consumed under the movement-code rule, in one pass."""
    keep_in, value_in = currency_rule(BOOST_IN)
    keep_out, value_out = currency_rule(BOOST_OUT)
    kept = in_range(currency_stream, rng).where(keep_in | keep_out)
    return kept.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.sum(F.when(keep_in, value_in)).cast("long").alias("boosts_received"),
        F.sum(F.when(keep_out, value_out)).cast("long").alias("boosts_used"),
    )


def boost_flows_by_item_unordered(currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per date, boosters granted and consumed under the item-name rule, in one pass."""
    currency = F.col("currency")
    kept = in_range(currency_stream, rng).where(currency.isin(BOOST_IN, BOOST_OUT))
    value = item_rule_value()
    return kept.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.sum(F.when(currency == BOOST_IN, value)).cast("long").alias("boosts_received"),
        F.sum(F.when(currency == BOOST_OUT, value)).cast("long").alias("boosts_used"),
    )


def boosts_received_by_currency(currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Boosters granted per day; a `BoostIn.Unlimited` movement counts as one."""
    return _series(boosts_by_currency_unordered(currency_stream, rng, BOOST_IN, "boosts_received"))


def boosts_used_by_currency(currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Boosters consumed per day; a `BoostOut.Unlimited` movement counts as one."""
    return _series(boosts_by_currency_unordered(currency_stream, rng, BOOST_OUT, "boosts_used"))


def boosts_received_by_item(currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Boosters granted per day (`BoostIn` only); an unlimited item counts as one."""
    return _series(boosts_by_item_unordered(currency_stream, rng, BOOST_IN, "boosts_received"))


def boosts_used_by_item(currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Boosters consumed per day (`BoostOut` only); an unlimited item counts as one."""
    return _series(boosts_by_item_unordered(currency_stream, rng, BOOST_OUT, "boosts_used"))


def booster_flow_by_item(currency_stream: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per date and exact item: boosters granted and consumed under the item-name rule."""
    currency = F.col("currency")
    kept = in_range(currency_stream, rng).where(currency.isin(BOOST_IN, BOOST_OUT))
    value = item_rule_value()
    flow = kept.groupBy(date_of_millis("event_time").alias("period"), "item").agg(
        F.sum(F.when(currency == BOOST_IN, value)).cast("long").alias("received"),
        F.sum(F.when(currency == BOOST_OUT, value)).cast("long").alias("used"),
    )
    return flow.orderBy(F.asc_nulls_last("period"), F.asc_nulls_last("item"))


def cash_earned_unordered(cash_earned: DataFrame, rng: DateRange | None = None) -> DataFrame:
    return daily_sum_unordered(cash_earned, rng, None, F.col("amount"), "cash_earned")


def cash_spent_unordered(cash_spent: DataFrame, rng: DateRange | None = None) -> DataFrame:
    return daily_sum_unordered(cash_spent, rng, None, F.col("free_cash"), "cash_spent")


def cash_earned_daily(cash_earned: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """In-game cash credited per day."""
    return _series(cash_earned_unordered(cash_earned, rng))


def cash_spent_daily(cash_spent: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Free in-game cash debited per day (the `free_cash` part of each debit)."""
    return _series(cash_spent_unordered(cash_spent, rng))


def purchases_in_range(raw_events: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Raw events of the range whose type is exactly `purchase`."""
    return in_range(raw_events, rng).where(F.col("event_type") == "purchase")


def coins_earned_unordered(raw_events: DataFrame, rng: DateRange | None = None) -> DataFrame:
    kept = purchases_in_range(raw_events, rng).where(is_currency_grant())
    return kept.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.sum(payload_cost()).cast("long").alias("coins_earned")
    )


def coins_spent_unordered(raw_events: DataFrame, rng: DateRange | None = None, currencies=COIN_CURRENCIES) -> DataFrame:
    kept = purchases_in_range(raw_events, rng).where(payload_currency().isin(list(currencies)))
    return kept.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.sum(payload_cost()).cast("long").alias("coins_spent")
    )


def coin_flows_unordered(raw_events: DataFrame, rng: DateRange | None = None, currencies=COIN_CURRENCIES) -> DataFrame:
    """Per date, coins earned and spent, in one pass over the purchase events."""
    grant = is_currency_grant()
    paid_in_coins = payload_currency().isin(list(currencies))
    kept = purchases_in_range(raw_events, rng).where(grant | paid_in_coins)
    cost = payload_cost()
    return kept.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.sum(F.when(grant, cost)).cast("long").alias("coins_earned"),
        F.sum(F.when(paid_in_coins, cost)).cast("long").alias("coins_spent"),
    )


def coins_earned_daily(raw_events: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Cost of purchase events that record a currency grant, summed per day."""
    return _series(coins_earned_unordered(raw_events, rng))


def coins_spent_daily(raw_events: DataFrame, rng: DateRange | None = None, currencies=COIN_CURRENCIES) -> DataFrame:
    """Cost of purchase events paid in the coin currencies, summed per day."""
    return _series(coins_spent_unordered(raw_events, rng, currencies))


def coins_flow_by_currency(raw_events: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per date and payload currency: purchase events and their summed cost."""
    kept = purchases_in_range(raw_events, rng)
    flow = kept.groupBy(date_of_millis("event_time").alias("period"), payload_currency().alias("currency")).agg(
        F.count("*").alias("events"), F.sum(payload_cost()).cast("long").alias("cost_sum")
    )
    return flow.orderBy(F.asc_nulls_last("period"), F.asc_nulls_last("currency"))


def payload_cost_quality(raw_events: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per date: purchase events, and how many carry a readable cost."""
    kept = purchases_in_range(raw_events, rng)
    quality = kept.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.count("*").alias("purchases"), F.count(payload_cost()).alias("readable")
    )
    return _series(quality.withColumn("unreadable", F.col("purchases") - F.col("readable")))


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names, for
# the default range 2023-05-01 .. 2023-05-31.

_IN_RANGE = "day BETWEEN 1682899200 AND 1685491200"
_P_MS = date_of_millis_sql("event_time")
COST_SQL = "TRY_CAST(regexp_extract(parameters, '\"cost\":([0-9]*)', 1) AS INTEGER)"
CURRENCY_SQL = (
    "(CASE WHEN regexp_matches(parameters, '\"currency\":\"([^/\"]*?)\"') "
    "THEN regexp_extract(parameters, '\"currency\":\"([^/\"]*?)\"', 1) END)"
)
GRANT_SQL = "lower(parameters) LIKE '%currency_given%'"
_PURCHASES = f"{_IN_RANGE} AND event_type = 'purchase'"


def _daily_sum_sql(table: str, value: str, where: str, name: str) -> str:
    return (
        f"SELECT {_P_MS} AS period, CAST(SUM({value}) AS BIGINT) AS {name} FROM {table} "
        f"WHERE {_IN_RANGE}{where} GROUP BY 1"
    )


BOOSTS_RECEIVED_BY_CURRENCY_BODY_SQL = _daily_sum_sql(
    "currency_stream",
    "CASE WHEN currency = 'BoostIn.Unlimited' THEN 1 ELSE quantity END",
    " AND currency IN ('BoostIn', 'BoostIn.Unlimited')",
    "boosts_received",
)
BOOSTS_USED_BY_CURRENCY_BODY_SQL = _daily_sum_sql(
    "currency_stream",
    "CASE WHEN currency = 'BoostOut.Unlimited' THEN 1 ELSE quantity END",
    " AND currency IN ('BoostOut', 'BoostOut.Unlimited')",
    "boosts_used",
)
_ITEM_RULE = "CASE WHEN lower(item) LIKE '%unlimited%' THEN 1 ELSE quantity END"
BOOSTS_RECEIVED_BY_ITEM_BODY_SQL = _daily_sum_sql("currency_stream", _ITEM_RULE, " AND currency = 'BoostIn'", "boosts_received")
BOOSTS_USED_BY_ITEM_BODY_SQL = _daily_sum_sql("currency_stream", _ITEM_RULE, " AND currency = 'BoostOut'", "boosts_used")
CASH_EARNED_DAILY_BODY_SQL = _daily_sum_sql("cash_earned", "amount", "", "cash_earned")
CASH_SPENT_DAILY_BODY_SQL = _daily_sum_sql("cash_spent", "free_cash", "", "cash_spent")
COINS_EARNED_DAILY_BODY_SQL = _daily_sum_sql(
    "raw_events", COST_SQL, f" AND event_type = 'purchase' AND {GRANT_SQL}", "coins_earned"
)
COINS_SPENT_DAILY_BODY_SQL = _daily_sum_sql(
    "raw_events",
    COST_SQL,
    " AND event_type = 'purchase' AND regexp_extract(parameters, '\"currency\":\"([^/\"]*?)\"', 1) IN ('Coins', 'RealCoins')",
    "coins_spent",
)
BOOSTS_RECEIVED_BY_CURRENCY_SQL = BOOSTS_RECEIVED_BY_CURRENCY_BODY_SQL + " ORDER BY period"
BOOSTS_USED_BY_CURRENCY_SQL = BOOSTS_USED_BY_CURRENCY_BODY_SQL + " ORDER BY period"
BOOSTS_RECEIVED_BY_ITEM_SQL = BOOSTS_RECEIVED_BY_ITEM_BODY_SQL + " ORDER BY period"
BOOSTS_USED_BY_ITEM_SQL = BOOSTS_USED_BY_ITEM_BODY_SQL + " ORDER BY period"
CASH_EARNED_DAILY_SQL = CASH_EARNED_DAILY_BODY_SQL + " ORDER BY period"
CASH_SPENT_DAILY_SQL = CASH_SPENT_DAILY_BODY_SQL + " ORDER BY period"
COINS_EARNED_DAILY_SQL = COINS_EARNED_DAILY_BODY_SQL + " ORDER BY period"
COINS_SPENT_DAILY_SQL = COINS_SPENT_DAILY_BODY_SQL + " ORDER BY period"
BOOSTER_FLOW_BY_ITEM_SQL = (
    f"SELECT {_P_MS} AS period, item, "
    f"CAST(SUM(CASE WHEN currency = 'BoostIn' THEN {_ITEM_RULE} END) AS BIGINT) AS received, "
    f"CAST(SUM(CASE WHEN currency = 'BoostOut' THEN {_ITEM_RULE} END) AS BIGINT) AS used "
    f"FROM currency_stream WHERE {_IN_RANGE} AND currency IN ('BoostIn', 'BoostOut') GROUP BY 1, 2 ORDER BY period, item"
)
COINS_FLOW_BY_CURRENCY_SQL = (
    f"SELECT {_P_MS} AS period, {CURRENCY_SQL} AS currency, COUNT(*) AS events, "
    f"CAST(SUM({COST_SQL}) AS BIGINT) AS cost_sum FROM raw_events WHERE {_PURCHASES} "
    "GROUP BY 1, 2 ORDER BY period, currency"
)
PAYLOAD_COST_QUALITY_SQL = (
    f"SELECT {_P_MS} AS period, COUNT(*) AS purchases, COUNT({COST_SQL}) AS readable, "
    f"COUNT(*) - COUNT({COST_SQL}) AS unreadable FROM raw_events WHERE {_PURCHASES} GROUP BY 1 ORDER BY period"
)
