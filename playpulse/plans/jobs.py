"""Batch jobs that write: ingest, table builders, merges, reports and backfills.

Every job takes the folder it reads tables from and the folder it writes to.
Reruns are safe: a job replaces everything it covers, merges go through a
durable staging copy, and the monthly backfill skips months that are already
complete.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.time import DAY_SECONDS, DateRange, as_range, date_of_seconds, epoch_seconds
from playpulse.operators import alerts, asof, combined, forecasts, ingest, lifecycle, players, quality, segments, suggestions
from playpulse.operators.monthly import monthly_totals
from playpulse.plans import storage
from playpulse.sources.schemas import RAW_EVENTS, SCHEMAS, STORAGE_COLUMN
from playpulse.sources.tables import GameTables, read_table, table_path

CLEAN_EVENTS = "raw_events_clean"
QUARANTINE = "raw_events_quarantine"


# ---------------------------------------------------------------- ingest


def ingest_raw_events(spark: SparkSession, source: str, out: str, days: list[str] | None = None) -> None:
    """Validate raw events, quarantine invalid rows and store clean events by storage day.

    With `days` (UTC dates) only those storage days are read and replaced;
    otherwise every day in the source is. Quarantined rows are kept apart,
    by storage day too.
    """
    raw = read_table(spark, source, "raw_events")
    covered = [epoch_seconds(d) for d in days or ()]
    if covered:
        raw = raw.where(F.col("day").isin(covered))
    for events, name in ((ingest.quarantined_events(raw), QUARANTINE), (ingest.clean_events(raw), CLEAN_EVENTS)):
        if covered:
            storage.overwrite_covered(events, table_path(out, name), "day", covered)
        else:
            storage.overwrite_table(events, table_path(out, name), "day")


def read_clean_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(RAW_EVENTS).parquet(table_path(out, CLEAN_EVENTS)).select(*RAW_EVENTS.fieldNames())


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(RAW_EVENTS).parquet(table_path(out, QUARANTINE)).select(*RAW_EVENTS.fieldNames())


# ---------------------------------------------------------------- player tables


def build_player_days(spark: SparkSession, source: str, out: str) -> None:
    """Derive player_days from raw events and write it partitioned by day."""
    derived = players.player_days_from_events(read_table(spark, source, "raw_events"))
    storage.overwrite_table(derived, table_path(out, "player_days"), "day")


def build_player_snapshots(spark: SparkSession, source: str, out: str, rng: DateRange | None = None) -> None:
    """Build the dense snapshots of a range and write them partitioned by hour.

    Rerunning a range replaces exactly that range's snapshots.
    """
    rng = as_range(rng)
    snaps = players.snapshots_from_player_days(read_table(spark, source, "player_days"), rng)
    stamps = range(rng.start_s + DAY_SECONDS, rng.end_s + DAY_SECONDS + 1, DAY_SECONDS)
    storage.overwrite_covered(snaps, table_path(out, "player_snapshots"), "hour", stamps)


def append_player_snapshot(
    spark: SparkSession, base: str, player_days: DataFrame, described: str | None = None
) -> int:
    """Append the next daily snapshot to `base`/player_snapshots; returns its stamp.

    The table at `base` must be a folder partitioned by hour. Rerunning for the
    same date replaces that snapshot instead of adding copies.
    """
    snaps = read_table(spark, base, "player_snapshots")
    # Two scalars steer the job: the latest stamp, and the latest stamp below the new one.
    latest = players.latest_hour_below(snaps, None).first()["hour"]
    n = players.snapshot_stamps(described, latest)
    h = players.latest_hour_below(snaps, n).first()["hour"]
    if h is None:
        raise ValueError("no snapshot older than the requested date exists")
    # Cut the lineage to the table being written before replacing a partition of it.
    new_rows = players.next_snapshot(snaps, player_days, n, h).checkpoint(eager=True)
    storage.overwrite_partitions(new_rows, table_path(base, "player_snapshots"), "hour")
    return n


def upsert_player_days(
    spark: SparkSession, target_base: str, events: DataFrame, staging: str | None = None
) -> None:
    """Merge raw events into the player_days table at `target_base`, in place.

    Only the day partitions the batch touches are read and replaced. After a
    stop, the next merge with the same `staging` folder (by default one beside
    the table) also brings in what the stopped one had merged.
    """
    target = table_path(target_base, "player_days")
    rows = players.player_days_from_events(events)
    storage.merge_partitions(spark, rows, target, staging or f"{target}_staging", "day", players.latest_per_day)


def batch_storage_days(raw_events: DataFrame, days: list[str] | None) -> DataFrame:
    """The raw events filed on `days` (UTC dates), default the latest storage day."""
    if days:
        return raw_events.where(F.col("day").isin([epoch_seconds(d) for d in days]))
    latest = raw_events.agg(F.max("day")).first()[0]
    return raw_events.where(F.col("day") == latest)


def adopt_player_days(spark: SparkSession, source: str, out: str) -> None:
    """Start a merge target at `out` from a player_days table: one row per (player, day).

    Repeated rows collapse and NULL players drop, the shape every later merge keeps.
    """
    path = table_path(out, "player_days")
    storage.overwrite_table(players.latest_per_day(read_table(spark, source, "player_days")), path, "day")
    storage.mark(spark, path, storage.COPIED_MARKER)


def carry_snapshot(spark: SparkSession, source: str, out: str, described: str | None = None) -> None:
    """Copy to `out` the one snapshot of `source` that the next one is carried forward from."""
    snaps = read_table(spark, source, "player_snapshots")
    below = None if described is None else players.snapshot_stamps(described, None)
    latest = players.latest_hour_below(snaps, below).first()["hour"]
    path = table_path(out, "player_snapshots")
    storage.overwrite_table(snaps.where(F.col("hour") == latest), path, "hour")
    storage.mark(spark, path, storage.COPIED_MARKER)


def has_copy(spark: SparkSession, out: str, name: str) -> bool:
    """True if a table was copied to `out` whole; a copy that was stopped half-way doesn't count."""
    return storage.is_marked(spark, table_path(out, name), storage.COPIED_MARKER)


# ---------------------------------------------------------------- reports


def _write_range(df: DataFrame, path: str, rng: DateRange) -> DataFrame:
    """Replace a range's rows of a report, of which there may be none, and return them read back."""
    own = range_path(path, rng)
    storage.overwrite(df, own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def range_path(path: str, rng: DateRange) -> str:
    return f"{path.rstrip('/')}/report_range={rng.label()}"


def kpi_daily_report(spark: SparkSession, source: str, out: str, profile: str, rng: DateRange | None = None) -> DataFrame:
    """Write each daily series and the joined report of a profile ('a' or 'b') for a range.

    Outputs are `<out>/series_<profile>_<columns>.parquet` (one per table pass)
    and `<out>/kpi_daily_report_<profile>.parquet`,
    partitioned by `report_range`; a rerun of the range overwrites them. The
    report is built from the written series, so each series is computed once.
    """
    rng = as_range(rng)
    t = GameTables(spark, source)
    if profile == "a":
        series = combined.report_a_series(
            t.player_snapshots, t.payments, t.attempts, t.currency_stream, t.cash_earned, t.cash_spent, rng
        )
        columns = combined.REPORT_A_COLUMNS
    elif profile == "b":
        series = combined.report_b_series(t.player_days, t.payments, t.attempts, t.currency_stream, t.raw_events, rng)
        columns = combined.REPORT_B_COLUMNS
    else:
        raise ValueError("profile must be 'a' or 'b'")
    groups = combined.series_groups(series, columns)

    def write_series(group: tuple[list[str], DataFrame]) -> dict[str, DataFrame]:
        cols, frame = group
        path = table_path(out, f"series_{profile}_{'_'.join(cols)}")
        return dict.fromkeys(cols, _write_range(frame.select("period", *cols), path, rng))

    # The series read different tables and are independent jobs: submit them together.
    with ThreadPoolExecutor(max_workers=len(groups)) as pool:
        written = {c: stored for part in pool.map(write_series, groups) for c, stored in part.items()}
    report = _write_range(combined.daily_report(written, columns), table_path(out, f"kpi_daily_report_{profile}"), rng)
    return report.orderBy(F.asc_nulls_last("period"))


def read_report(spark: SparkSession, path: str, rng: DateRange) -> DataFrame:
    df = spark.read.parquet(range_path(path, rng))
    return df.orderBy(F.asc_nulls_last("period")) if "period" in df.columns else df


def kpi_range_summary(spark: SparkSession, source: str, out: str, profile: str, rng: DateRange | None = None) -> DataFrame:
    """Write a profile's one-row range summary, partitioned by `report_range`."""
    rng = as_range(rng)
    t = GameTables(spark, source)
    if profile == "a":
        row = combined.kpi_range_summary_a(t.player_snapshots, t.payments, rng)
    elif profile == "b":
        row = combined.kpi_range_summary_b(t.player_days, t.payments, rng)
    else:
        raise ValueError("profile must be 'a' or 'b'")
    return _write_range(row, table_path(out, f"kpi_range_summary_{profile}"), rng)


def kpi_monthly_backfill(spark: SparkSession, source: str, out: str, months: list[str] | None = None) -> DataFrame:
    """Recompute the second profile's monthly totals, one output partition per month.

    All unfinished months are computed in one pass. Months already complete in `out` are skipped, so after a stop a rerun does
    only the unfinished months; pass `months` (first dates, 'YYYY-MM-01') to
    recompute chosen months, which replaces them.
    """
    t = GameTables(spark, source)
    path = table_path(out, "kpi_monthly_backfill")
    if months is None:
        present = (
            t.player_days.select(F.trunc(date_of_seconds("day"), "month").alias("month"))
            .distinct()
            .orderBy("month")
        )
        done = set(_completed_months(spark, path))
        todo = [r["month"].isoformat() for r in present.collect() if r["month"] is not None]
        todo = [m for m in todo if m not in done]
    else:
        todo = list(months)
    if todo:
        totals = monthly_totals(t.player_days, t.payments, todo)
        storage.overwrite_partitions(totals.withColumn("month_key", F.col("month").cast("string")), path, "month_key")
    for month in todo:
        _mark_month(spark, path, month)
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], "month date, mau bigint, arpu double, arppu double")
    return spark.read.parquet(path).drop("month_key").orderBy("month")


def _marker_dir(path: str) -> str:
    return f"{path.rstrip('/')}_done"


def _completed_months(spark: SparkSession, path: str) -> list[str]:
    return [name.split("=", 1)[1] for name in storage.list_dirs(spark, _marker_dir(path)) if "=" in name]


def _mark_month(spark: SparkSession, path: str, month: str) -> None:
    marker = spark.createDataFrame([(month,)], "month string")
    marker.write.mode("overwrite").parquet(f"{_marker_dir(path)}/month={month}")


def kpi_alerts_daily(spark: SparkSession, source: str, out: str, rng: DateRange | None = None, days: int = 28, limit: float = 3) -> DataFrame:
    """Check the second profile's daily KPIs against their recent past and write the result of the range."""
    rng = as_range(rng)
    longer = DateRange(rng.start - timedelta(days=days), rng.end)
    checked = alerts.kpi_alerts_daily(kpi_daily_report(spark, source, out, "b", longer), rng, days, limit)
    return _write_range(checked, table_path(out, "kpi_alerts_daily"), rng).orderBy("period", "kpi")


# ---------------------------------------------------------------- players


def player_profiles(spark: SparkSession, source: str, out: str, as_of: str | None = None) -> DataFrame:
    """Write the player profiles of a date, replacing those of an earlier run for it."""
    as_of = as_of or "2023-05-31"
    t = GameTables(spark, source)
    profiles = lifecycle.player_profiles(t.player_days, t.attempts, t.payments, t.currency_stream, t.cash_earned, t.cash_spent, as_of)
    path = f"{table_path(out, 'player_profiles')}/as_of={as_of}"
    storage.overwrite(profiles, path)
    return spark.read.schema(profiles.schema).parquet(path)


def churn_risk_scores(spark: SparkSession, source: str, out: str, as_of: str | None = None) -> DataFrame:
    """Score the recently active players of a date; save the scores, the model and its quality."""
    as_of = as_of or "2023-05-22"
    t = GameTables(spark, source)
    storage.scratch_root(spark)
    scores, fitted = lifecycle.churn_risk_scores(t.player_days, t.attempts, t.payments, as_of)
    base = f"{out.rstrip('/')}/churn_risk/as_of={as_of}"
    if fitted.model is not None:
        fitted.model.write().overwrite().save(f"{base}/model")
    storage.overwrite(spark.createDataFrame([(fitted.area_under_roc,)], "area_under_roc double"), f"{base}/quality.parquet")
    storage.overwrite(scores, f"{base}/scores.parquet")
    return spark.read.schema(scores.schema).parquet(f"{base}/scores.parquet")


def player_value_forecast(spark: SparkSession, source: str, out: str, as_of: str | None = None) -> DataFrame:
    """Forecast what recently active players will pay; save the forecasts, the model and its quality."""
    as_of = as_of or "2023-05-08"
    t = GameTables(spark, source)
    storage.scratch_root(spark)
    values, fitted = lifecycle.player_value_forecast(t.player_days, t.attempts, t.payments, as_of)
    base = f"{out.rstrip('/')}/player_value/as_of={as_of}"
    if fitted.model is not None:
        fitted.model.write().overwrite().save(f"{base}/model")
    quality = [(fitted.top_share, fitted.expected, fitted.revenue)]
    storage.overwrite(spark.createDataFrame(quality, "top_share double, expected double, revenue double"), f"{base}/quality.parquet")
    return _write_and_read(values, f"{base}/forecasts.parquet")


def revenue_forecast_daily(spark: SparkSession, source: str, out: str, as_of: str | None = None) -> DataFrame:
    """Forecast the next 14 days' revenue; save the forecasts and the errors of past ones."""
    as_of = as_of or "2023-05-22"
    days, errors = forecasts.revenue_forecast_daily(read_table(spark, source, "payments"), as_of)
    base = f"{out.rstrip('/')}/revenue_forecast/as_of={as_of}"
    storage.overwrite(errors, f"{base}/errors.parquet")
    return _write_and_read(days, f"{base}/forecasts.parquet").orderBy("period")


def player_segments(spark: SparkSession, source: str, out: str, as_of: str | None = None, number: int = 5) -> DataFrame:
    """Put the players of a date into segments; save these, each one's size and mean figures, and their centres."""
    as_of = as_of or "2023-05-31"
    profiles = player_profiles(spark, source, out, as_of)
    fitted = segments.fit_segments(profiles, number)
    base = f"{out.rstrip('/')}/player_segments/as_of={as_of}"
    centres = [(i + 1, fitted.means, fitted.scales, c) for i, c in enumerate(fitted.centres)]
    storage.overwrite(spark.createDataFrame(centres, "segment int, means array<double>, scales array<double>, centre array<double>"), f"{base}/centres.parquet")
    placed = profiles.withColumn("segment", fitted.number())
    figures = placed.groupBy("segment").agg(F.count(F.lit(1)).alias("players"), *[F.avg(c).alias(c) for c in segments.MEASURES])
    storage.overwrite(figures, f"{base}/figures.parquet")
    return _write_and_read(placed.select("event_user", "segment"), f"{base}/players.parquet")


def read_segments(spark: SparkSession, out: str, as_of: str) -> segments.Segments:
    """The segments saved for a date, to put later players into them."""
    rows = spark.read.parquet(f"{out.rstrip('/')}/player_segments/as_of={as_of}/centres.parquet").orderBy("segment").collect()
    return segments.Segments(rows[0]["means"], rows[0]["scales"], [r["centre"] for r in rows])


def booster_suggestions(spark: SparkSession, source: str, out: str, as_of: str | None = None, top: int = 3) -> DataFrame:
    """Suggest boosters to each player; save the suggestions, what they were made from and how well they did."""
    as_of = as_of or "2023-05-22"
    storage.scratch_root(spark)
    suggested, taste = suggestions.booster_suggestions(read_table(spark, source, "currency_stream"), as_of, top)
    base = f"{out.rstrip('/')}/booster_suggestions/as_of={as_of}"
    storage.overwrite(taste.shares, f"{base}/shares.parquet")
    storage.overwrite(spark.createDataFrame([(taste.weight, taste.hit_rate)], "weight double, hit_rate double"), f"{base}/quality.parquet")
    return _write_and_read(suggested, f"{base}/suggestions.parquet")


def player_timelines(spark: SparkSession, source: str, out: str, chosen: Collection[int] | None = None) -> DataFrame:
    """Write the timelines of the chosen players, or of all, in order, so that a look at one player reads few files."""
    t = GameTables(spark, source)
    timelines = asof.player_timelines({name: t.table(name) for name in asof.TIMELINE_TABLES}, chosen)
    return _write_and_read(timelines, table_path(out, "player_timelines")).orderBy("event_user", "event_time")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    storage.overwrite(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def erase_players(spark: SparkSession, source: str, out: str, erased: Collection[int]) -> DataFrame:
    """Write a copy of every telemetry table without the given players; count the rows removed and kept.

    Rows without a player stay. Each copy is replaced as a whole, so a rerun after a stop leaves
    complete copies; `out` must not be `source`.
    """
    if out.rstrip("/") == source.rstrip("/"):
        raise ValueError("the copies need a folder of their own")
    theirs = F.coalesce(F.col("event_user").isin(list(erased)), F.lit(False))
    counts = []
    for name, column in STORAGE_COLUMN.items():
        table = read_table(spark, source, name)
        storage.overwrite_table(table.where(~theirs), table_path(out, name), column)
        copy = read_table(spark, out, name)
        if not copy.where(theirs).isEmpty():
            raise RuntimeError(f"{name} still has rows of erased players")
        kept = copy.count()
        counts.append((name, table.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


# ---------------------------------------------------------------- checks


def validate_game_tables(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Run the row checks of every telemetry table and write the report."""
    tables = {name: read_table(spark, source, name) for name in SCHEMAS}
    path = table_path(out, "validate_game_tables")
    storage.overwrite(quality.validate_game_tables(tables), path)
    return spark.read.parquet(path).orderBy("table_name", "check_name")
