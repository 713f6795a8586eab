"""Data quality: late filing and basic row checks of the telemetry tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.time import (
    DAY_SECONDS as D,
    DateRange,
    as_range,
    date_of_seconds,
    date_of_seconds_sql,
    floor_div,
    midnight_of_millis,
)


@dataclass(frozen=True)
class TableChecks:
    """What the checks of one table look at."""

    name: str
    storage: str = "day"
    event_time: str | None = "event_time"
    measures: tuple[tuple[str, str], ...] = ()
    # Columns whose equality makes two rows copies (None: all columns).
    copy_key: tuple[str, ...] | None = None


TABLE_CHECKS: tuple[TableChecks, ...] = (
    TableChecks("player_days", event_time="last_active", measures=(("null_measure", "last_active"),)),
    TableChecks("player_snapshots", storage="hour", event_time=None, measures=(("null_measure", "last_active"),)),
    TableChecks("payments", measures=(("null_measure", "offer_price"),)),
    TableChecks("attempts", measures=(("null_measure", "level"),)),
    TableChecks("currency_stream", measures=(("null_measure", "quantity"),)),
    TableChecks("cash_earned", measures=(("null_measure", "amount"),)),
    TableChecks("cash_spent", measures=(("null_amount", "amount"), ("null_free_cash", "free_cash"))),
    # Rows of raw_events with equal event_id are copies of each other.
    TableChecks("raw_events", measures=(("null_measure", "parameters"),), copy_key=("event_id",)),
)

# Tables whose rows carry a storage day and an event time.
LATE_TABLES: tuple[tuple[str, str], ...] = tuple(
    (t.name, t.event_time) for t in TABLE_CHECKS if t.event_time is not None
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def check_table(df: DataFrame, spec: TableChecks) -> DataFrame:
    """One row per check of one table: (table_name, check_name, failing, total_rows).

    One pass: rows are grouped by the copy key, each group carrying its row
    count and its count of failing rows per check (a map-side partial
    aggregate), and the groups are then summed. A group of n rows holds n - 1
    repeats.
    """
    storage = F.col(spec.storage)
    conds = [
        ("null_user", F.col("event_user").isNull()),
        ("misaligned", F.pmod(storage, F.lit(D)) != 0),
    ]
    if spec.event_time is not None:
        midnight = midnight_of_millis(spec.event_time)
        conds += [("late", storage > midnight), ("early", storage < midnight)]
    conds += [(check_name, F.col(column).isNull()) for check_name, column in spec.measures]
    checks = [conds[0][0], "repeated", *[name for name, _ in conds[1:]]]

    key = list(spec.copy_key) if spec.copy_key else df.columns
    per_key = df.groupBy(*key).agg(
        F.count("*").alias("_n"), *[_count_if(cond).alias(name) for name, cond in conds]
    )
    zero = F.lit(0).cast("long")
    wide = per_key.agg(
        F.coalesce(F.sum("_n"), zero).alias("total_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), zero).alias("repeated"),
        *[F.coalesce(F.sum(name), zero).alias(name) for name, _ in conds],
    )
    stacked = wide.select(
        F.lit(spec.name).alias("table_name"),
        "total_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failing")) for c in checks])
        ).alias("c"),
    )
    return stacked.select("table_name", "c.check_name", "c.failing", F.col("total_rows").cast("long"))


def validate_game_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row checks of every telemetry table, one row per (table, check), failing 0 included."""
    parts = [check_table(tables[spec.name], spec) for spec in TABLE_CHECKS]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "check_name")


def late_arrival_summary(tables: dict[str, DataFrame], rng: DateRange | None = None) -> DataFrame:
    """Per table and storage day of the range: rows filed, rows filed late, largest lag in days."""
    rng = as_range(rng)
    parts = []
    for name, event_col in LATE_TABLES:
        day = F.col("day")
        kept = tables[name].where(day.between(rng.start_s, rng.end_s))
        lag = floor_div(day - midnight_of_millis(event_col), D)
        parts.append(
            kept.groupBy(date_of_seconds(day).alias("period")).agg(
                F.count("*").alias("filed"),
                _count_if(lag > 0).alias("late"),
                F.max(lag).alias("max_lag"),
            ).select(F.lit(name).alias("table_name"), "period", "filed", "late", "max_lag")
        )
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "period")


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names.


def _event_midnight_sql(col: str) -> str:
    return f"(CAST(floor(({col}) / 86400000) AS BIGINT) * 86400)"


def _late_sql(name: str, event_col: str) -> str:
    lag = f"CAST(floor((day - {_event_midnight_sql(event_col)}) / 86400) AS BIGINT)"
    return (
        f"SELECT '{name}' AS table_name, {date_of_seconds_sql('day')} AS period, COUNT(*) AS filed, "
        f"COUNT(*) FILTER (WHERE {lag} > 0) AS late, MAX({lag}) AS max_lag FROM {name} "
        "WHERE day BETWEEN 1682899200 AND 1685491200 GROUP BY 2"
    )


LATE_ARRIVAL_SUMMARY_SQL = (
    " UNION ALL ".join(_late_sql(name, col) for name, col in LATE_TABLES) + " ORDER BY table_name, period"
)


def _checks_sql(spec: TableChecks) -> str:
    total = f"(SELECT COUNT(*) FROM {spec.name})"
    rows = [
        ("null_user", f"(SELECT COUNT(*) FROM {spec.name} WHERE event_user IS NULL)"),
        ("repeated", f"({total} - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {spec.name})))"),
        ("misaligned", f"(SELECT COUNT(*) FROM {spec.name} WHERE {spec.storage} % 86400 <> 0)"),
    ]
    if spec.event_time is not None:
        mid = _event_midnight_sql(spec.event_time)
        rows.append(("late", f"(SELECT COUNT(*) FROM {spec.name} WHERE {spec.storage} > {mid})"))
        rows.append(("early", f"(SELECT COUNT(*) FROM {spec.name} WHERE {spec.storage} < {mid})"))
    for check_name, column in spec.measures:
        rows.append((check_name, f"(SELECT COUNT(*) FROM {spec.name} WHERE {column} IS NULL)"))
    return " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, '{c}' AS check_name, CAST({v} AS BIGINT) AS failing, "
        f"CAST({total} AS BIGINT) AS total_rows"
        for c, v in rows
    )


VALIDATE_GAME_TABLES_SQL = (
    " UNION ALL ".join(_checks_sql(spec) for spec in TABLE_CHECKS) + " ORDER BY table_name, check_name"
)
