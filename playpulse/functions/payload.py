"""Reading fields out of the JSON-like `parameters` text of raw events.

Payloads are matched as text, not parsed: the first `"cost":` at any depth wins
and must be followed directly by digits, and the currency is the first quoted
value directly after `"currency":` that holds no slash. These are the rules the
coin metrics are defined by; a JSON parser answers differently on spaced,
quoted, negative or nested values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits directly after the first "cost": in the payload.
COST_PATTERN = r'"cost":([0-9]*)'
# First quoted value directly after "currency": that holds no slash.
CURRENCY_PATTERN = r'"currency":"([^/"]*?)"'
# A currency grant, matched on the lower-cased payload; `_` is a one-character wildcard.
GRANT_LIKE = "%currency_given%"

# Currencies whose purchases count as coins spent.
COIN_CURRENCIES = ("Coins", "RealCoins")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_cost(parameters: Column | str = "parameters") -> Column:
    """The cost as a 32-bit integer (widened to bigint); NULL when unreadable or too large."""
    digits = F.regexp_extract(_col(parameters), COST_PATTERN, 1)
    return digits.try_cast("int").cast("long")


def payload_currency(parameters: Column | str = "parameters") -> Column:
    """The payload currency; NULL when absent or unreadable."""
    p = _col(parameters)
    return F.when(p.rlike(CURRENCY_PATTERN), F.regexp_extract(p, CURRENCY_PATTERN, 1))


def is_currency_grant(parameters: Column | str = "parameters") -> Column:
    """True when the lower-cased payload matches the currency-grant pattern."""
    return F.lower(_col(parameters)).like(GRANT_LIKE)
