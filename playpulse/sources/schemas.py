"""Declared schemas of the telemetry tables.

Every table is read with its schema rather than inferred, so that partition
columns keep their bigint type (epoch arithmetic on an inferred int overflows)
and a file with a drifting footer cannot change a metric's types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLAYER_DAYS = _schema(("event_user", LongType()), ("day", LongType()), ("last_active", LongType()))
PLAYER_SNAPSHOTS = _schema(("event_user", LongType()), ("hour", LongType()), ("last_active", LongType()))
PAYMENTS = _schema(
    ("event_user", LongType()),
    ("day", LongType()),
    ("event_time", LongType()),
    ("offer_price", DecimalType(18, 2)),
)
ATTEMPTS = _schema(
    ("event_user", LongType()),
    ("day", LongType()),
    ("event_time", LongType()),
    ("name", StringType()),
    ("level", IntegerType()),
)
CURRENCY_STREAM = _schema(
    ("event_user", LongType()),
    ("day", LongType()),
    ("event_time", LongType()),
    ("currency", StringType()),
    ("item", StringType()),
    ("quantity", LongType()),
)
CASH_EARNED = _schema(
    ("event_user", LongType()),
    ("day", LongType()),
    ("event_time", LongType()),
    ("amount", LongType()),
)
CASH_SPENT = _schema(
    ("event_user", LongType()),
    ("day", LongType()),
    ("event_time", LongType()),
    ("amount", LongType()),
    ("free_cash", LongType()),
)
RAW_EVENTS = _schema(
    ("event_id", LongType()),
    ("event_user", LongType()),
    ("day", LongType()),
    ("event_time", LongType()),
    ("event_type", StringType()),
    ("parameters", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "player_days": PLAYER_DAYS,
    "player_snapshots": PLAYER_SNAPSHOTS,
    "payments": PAYMENTS,
    "attempts": ATTEMPTS,
    "currency_stream": CURRENCY_STREAM,
    "cash_earned": CASH_EARNED,
    "cash_spent": CASH_SPENT,
    "raw_events": RAW_EVENTS,
}

# The column each table is filed under: the storage day, or the snapshot stamp.
STORAGE_COLUMN = {name: ("hour" if name == "player_snapshots" else "day") for name in SCHEMAS}
