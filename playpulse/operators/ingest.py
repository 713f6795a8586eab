"""Validation and de-duplication of raw client events.

A raw event is invalid when its id, storage day or event time is NULL, when the
storage day is not a UTC midnight, or when it was filed before it happened
(storage day earlier than the midnight of its event time). Late filing is
valid. Repeated deliveries are exact copies sharing an event_id; one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.time import DAY_SECONDS as D, midnight_of_millis
from playpulse.sources.schemas import RAW_EVENTS

RAW_EVENT_COLUMNS = RAW_EVENTS.fieldNames()


def invalid_event() -> Column:
    """True for rows that must be quarantined (never NULL)."""
    day = F.col("day")
    broken = (
        F.col("event_id").isNull()
        | day.isNull()
        | F.col("event_time").isNull()
        | (F.pmod(day, F.lit(D)) != 0)
        | (day < midnight_of_millis("event_time"))
    )
    return F.coalesce(broken, F.lit(True))


def quarantined_events(raw_events: DataFrame) -> DataFrame:
    return raw_events.where(invalid_event()).select(*RAW_EVENT_COLUMNS)


def clean_events(raw_events: DataFrame) -> DataFrame:
    """Valid events, one row per event_id, columns unchanged.

    Copies share their storage day, so de-duplicating on (day, event_id) keeps
    the same rows as on event_id while letting a day be processed alone.
    """
    valid = raw_events.where(~invalid_event()).select(*RAW_EVENT_COLUMNS)
    return valid.dropDuplicates(["day", "event_id"])


# ---------------------------------------------------------------- check SQL
# DuckDB statement over raw_events registered as a view: the clean events.

INGEST_RAW_EVENTS_SQL = (
    "SELECT DISTINCT event_id, event_user, day, event_time, event_type, parameters FROM raw_events "
    "WHERE event_id IS NOT NULL AND day IS NOT NULL AND event_time IS NOT NULL AND day % 86400 = 0 "
    "AND day >= CAST(floor(event_time / 86400000) AS BIGINT) * 86400"
)
