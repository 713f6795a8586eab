"""Small hand-made telemetry tables with known answers (range 2023-05-01 .. 2023-05-03).

Rows are written as `MM-DD [HH:MM[:SS[.fff]]]` in 2023, UTC, and converted to
epochs on load. All players, prices and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from playpulse.functions.time import DateRange
from playpulse.sources.schemas import SCHEMAS

RANGE = DateRange.of("2023-05-01", "2023-05-03")


def ms(text: str) -> int:
    """Epoch milliseconds of 'MM-DD[ HH:MM[:SS[.fff]]]' in 2023, UTC."""
    date, _, clock = text.strip().partition(" ")
    month, day = (int(x) for x in date.split("-"))
    hh = mm = ss = 0
    frac = 0
    if clock:
        parts = clock.split(":")
        hh, mm = int(parts[0]), int(parts[1])
        if len(parts) > 2:
            sec, _, f = parts[2].partition(".")
            ss = int(sec)
            frac = int((f + "000")[:3]) if f else 0
    t = dt.datetime(2023, month, day, hh, mm, ss, tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1000 + frac


def sec(text: str) -> int:
    return ms(text) // 1000


def _user(v: str):
    return None if v.strip() == "NULL" else int(v)


PLAYER_SNAPSHOTS = [
    (1, "05-02", "05-01 10:00"),
    (2, "05-02", "05-01 00:00"),
    (3, "05-02", "05-01 23:59:59.500"),
    (4, "05-02", "04-02 00:00"),
    (1, "05-03", "05-02 23:59:59"),
    (2, "05-03", "05-01 00:00"),
    (3, "05-03", "05-01 23:59:59.500"),
    (4, "05-03", "04-02 00:00"),
    (1, "05-04", "05-02 23:59:59"),
    (2, "05-04", "05-03 08:00"),
    (3, "05-04", "05-01 23:59:59.500"),
    (4, "05-04", "04-02 00:00"),
    (5, "05-04", "05-03 12:00"),
]
PLAYER_DAYS = [
    ("4", "04-02", "04-02 00:00"),
    ("1", "05-01", "05-01 10:00"),
    ("2", "05-01", "05-01 00:00"),
    ("3", "05-01", "05-01 23:59:59.500"),
    ("1", "05-02", "05-02 23:59:59"),
    ("2", "05-03", "05-03 08:00"),
    ("5", "05-03", "05-03 12:00"),
    ("5", "05-03", "05-03 12:00"),
    ("NULL", "05-03", "05-03 13:00"),
    ("6", "05-04", "05-03 22:00"),
]
PAYMENTS = [
    (1, "05-01", "4.99"),
    (1, "05-01", "0.99"),
    (2, "05-01", "9.99"),
    (2, "05-03", "0.25"),
    (3, "05-04", "99.99"),
]
ATTEMPTS = [
    (1, "05-01", "04-30 23:50", "Level.Complete", 9),
    (1, "05-01", "05-01 10:00", "Level.Complete", 1),
    (1, "05-01", "05-01 10:05", "Chains.Level.Complete", 1),
    (1, "05-01", "05-01 10:10", "Level.LevelComplete", 2),
    (2, "05-01", "05-01 11:00", "Level.Complete", None),
    (2, "05-01", "05-01 11:30", "Level.LevelComplete", 3),
    (2, "05-01", "05-01 11:40", "Level.LevelComplete", 3),
    (3, "05-01", "05-01 12:00", "Level.Fail", 7),
    (3, "05-01", "05-01 12:05", "Level.Fail", 7),
    (2, "05-04", "05-03 23:55", "Level.LevelComplete", 4),
]
CURRENCY_STREAM = [
    ("05-01", "05-01 10:00", "BoostIn", "Hammer", 3),
    ("05-01", "05-01 10:01", "BoostIn.Unlimited", "Bomb", 3600),
    ("05-01", "05-01 10:02", "BoostIn", "Bomb_UNLIMITED", 1800),
    ("05-01", "05-01 10:03", "BoostIn", None, 2),
    ("05-02", "05-02 09:00", "BoostOut", "Hammer", 2),
    ("05-02", "05-02 09:01", "BoostOut.Unlimited", "Bomb", None),
    ("05-02", "05-02 09:02", "BoostOut", "unlimitedLives", 60),
    ("05-03", "05-03 09:00", "BoostOut", "Hammer", None),
    ("05-03", "05-03 09:01", "boostin", "Hammer", 5),
]
CASH_EARNED = [
    ("05-01", "05-01 10:00", 100),
    ("05-02", "05-01 23:59", 50),
    ("05-03", "05-03 10:00", None),
    ("05-04", "05-03 23:59", 70),
]
CASH_SPENT = [
    ("05-01", "05-01 10:00", 30),
    ("05-01", "05-01 11:00", None),
    ("05-03", "05-03 23:59:59.999", 0),
]
RAW_EVENTS = [
    ("05-01", "05-01 10:00", "purchase", '{"reason":"Currency_Given","currency":"Gems","cost":100}'),
    ("05-01", "05-01 10:01", "purchase", '{"reason":"currency_given","currency":"Coins","cost":20}'),
    ("05-01", "05-01 10:02", "purchase", '{"reason":"currency-given","cost":3}'),
    ("05-01", "05-01 10:03", "purchase", '{"currency":"RealCoins","cost":12.75}'),
    ("05-02", "05-02 10:00", "purchase", '{"currency":"Coins","cost": 5}'),
    ("05-02", "05-02 10:01", "purchase", '{"currency":"Coins","cost":-5}'),
    ("05-02", "05-02 10:02", "purchase", '{"currency":"Coins","cost":"5"}'),
    ("05-03", "05-03 10:00", "purchase", '{"currency":"Coins","offer":{"cost":7},"cost":9}'),
    ("05-03", "05-03 10:01", "purchase", '{"currency":"coins","cost":40}'),
    ("05-03", "05-03 10:02", "login", '{"currency":"Coins","cost":50}'),
]


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    rows = {
        "player_snapshots": [(u, sec(h), ms(la)) for u, h, la in PLAYER_SNAPSHOTS],
        "player_days": [(_user(u), sec(d), ms(la)) for u, d, la in PLAYER_DAYS],
        "payments": [(u, sec(d), ms(d), Decimal(p)) for u, d, p in PAYMENTS],
        "attempts": [(u, sec(d), ms(t), n, lv) for u, d, t, n, lv in ATTEMPTS],
        "currency_stream": [(7, sec(d), ms(t), c, i, q) for d, t, c, i, q in CURRENCY_STREAM],
        "cash_earned": [(7, sec(d), ms(t), a) for d, t, a in CASH_EARNED],
        "cash_spent": [(7, sec(d), ms(t), 100, f) for d, t, f in CASH_SPENT],
        "raw_events": [(i + 1, 7, sec(d), ms(t), e, p) for i, (d, t, e, p) in enumerate(RAW_EVENTS)],
    }
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
