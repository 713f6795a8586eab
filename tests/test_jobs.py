"""Reruns, resumes and merges of the batch jobs leave the outputs right."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playpulse.functions.time import DateRange
from playpulse.operators import ingest, players
from playpulse.operators.monthly import monthly_totals
from playpulse.plans import jobs, storage
from playpulse.plans import queries as q
from playpulse.sources.schemas import SCHEMAS
from playpulse.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows, folder, rows_of_spark


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="playpulse-job-")


@pytest.fixture(scope="module")
def base(data_root):
    return folder(data_root, "odd")


def test_ingest_rerun_and_day_rerun_replace_output(spark, base, out):
    jobs.ingest_raw_events(spark, base, out)
    first = rows_of_spark(jobs.read_clean_events(spark, out))
    jobs.ingest_raw_events(spark, base, out)
    jobs.ingest_raw_events(spark, base, out, days=["2023-05-10"])
    assert_same_rows(rows_of_spark(jobs.read_clean_events(spark, out)), first)
    ids = jobs.read_clean_events(spark, out).groupBy("event_id").count().where("count > 1").count()
    assert ids == 0
    quarantined = jobs.read_quarantine(spark, out).count()
    raw = read_table(spark, base, "raw_events")
    assert quarantined == raw.where(ingest.invalid_event()).count()


def test_snapshot_rebuild_replaces_the_range(spark, base, out):
    rng = DateRange.of("2023-05-01", "2023-05-05")
    jobs.build_player_snapshots(spark, base, out, rng)
    once = rows_of_spark(read_table(spark, out, "player_snapshots"))
    jobs.build_player_snapshots(spark, base, out, rng)
    assert_same_rows(rows_of_spark(read_table(spark, out, "player_snapshots")), once)


def test_appending_a_snapshot_twice_replaces_it(spark, base, out):
    jobs.build_player_snapshots(spark, base, out, DateRange.of("2023-05-01", "2023-05-05"))
    days = read_table(spark, base, "player_days")
    n1 = jobs.append_player_snapshot(spark, out, days)
    first = rows_of_spark(read_table(spark, out, "player_snapshots").where(F.col("hour") == n1))
    n2 = jobs.append_player_snapshot(spark, out, days, described="2023-05-06")
    assert n1 == n2
    again = rows_of_spark(read_table(spark, out, "player_snapshots").where(F.col("hour") == n1))
    assert_same_rows(again, first)
    # The appended snapshot equals a rebuild of that day.
    rebuilt = players.snapshots_from_player_days(days, DateRange.of("2023-05-06", "2023-05-06"))
    assert_same_rows(first, rows_of_spark(rebuilt))


def test_upsert_is_idempotent_and_order_free(spark, base):
    raw = read_table(spark, base, "raw_events")
    day1, day2 = 1683849600, 1683936000  # storage days 2023-05-12 and 2023-05-13
    b1, b2 = raw.where(F.col("day") == day1), raw.where(F.col("day") == day2)

    one_by_one = tempfile.mkdtemp(prefix="playpulse-upsert-")
    jobs.adopt_player_days(spark, base, one_by_one)
    jobs.upsert_player_days(spark, one_by_one, b1)
    jobs.upsert_player_days(spark, one_by_one, b2)
    jobs.upsert_player_days(spark, one_by_one, b2)

    together = tempfile.mkdtemp(prefix="playpulse-upsert-")
    jobs.adopt_player_days(spark, base, together)
    jobs.upsert_player_days(spark, together, b1.unionByName(b2))

    a = rows_of_spark(read_table(spark, one_by_one, "player_days"))
    b = rows_of_spark(read_table(spark, together, "player_days"))
    assert_same_rows(a, b)
    assert len({(r[0], r[1]) for r in a}) == len(a)


def _merged(spark, base, *batches):
    """The player_days table after merging events of some storage days, computed in one go."""
    raw = read_table(spark, base, "raw_events").where(F.col("day").isin(*batches))
    return rows_of_spark(players.merge_player_days(read_table(spark, base, "player_days"), raw))


def _events(spark, base, day):
    return read_table(spark, base, "raw_events").where(F.col("day") == day)


def test_upsert_after_a_stop_loses_neither_old_nor_new_merges(spark, base, monkeypatch):
    target = tempfile.mkdtemp(prefix="playpulse-upsert-")
    staging = f"{target}/_staging"
    jobs.adopt_player_days(spark, base, target)
    first, between, later = 1683849600, 1683936000, 1684022400

    def stop(*_):
        raise RuntimeError("stopped before the swap")

    with monkeypatch.context() as m:
        m.setattr(storage, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError):
            jobs.upsert_player_days(spark, target, _events(spark, base, first), staging=staging)
    # Another merge lands in between, with a staging folder of its own.
    jobs.upsert_player_days(spark, target, _events(spark, base, between), staging=f"{target}/_other")
    for day in (later, later):
        jobs.upsert_player_days(spark, target, _events(spark, base, day), staging=staging)
        assert_same_rows(rows_of_spark(read_table(spark, target, "player_days")), _merged(spark, base, first, between, later))


def test_upsert_redoes_a_first_copy_that_was_stopped(spark, base, out):
    whole = rows_of_spark(q.upsert_player_days(spark, base, tempfile.mkdtemp(prefix="playpulse-upsert-")))
    # A stopped copy: some partitions, no marker.
    part = read_table(spark, base, "player_days").limit(5)
    storage.overwrite_partitions(part, table_path(out, "player_days"), "day")
    assert_same_rows(rows_of_spark(q.upsert_player_days(spark, base, out)), whole)
    assert_same_rows(rows_of_spark(q.upsert_player_days(spark, base, out)), whole)


def test_append_copies_only_the_snapshot_it_carries(spark, base, out):
    new = rows_of_spark(q.append_player_snapshots(spark, base, out))
    hours = {r.hour for r in read_table(spark, out, "player_snapshots").select("hour").distinct().collect()}
    assert len(hours) == 2 and new and {r[1] for r in new} == {max(hours)}


def _folder_with(spark, base: str, **tables) -> str:
    """A folder of all tables of `base`, some of them replaced."""
    made = tempfile.mkdtemp(prefix="playpulse-tables-")
    for name in SCHEMAS:
        if name in tables:
            tables[name].write.parquet(table_path(made, name))
        else:
            os.symlink(table_path(base, name), table_path(made, name))
    return made


def test_corrected_day_leaves_no_stale_rows(spark, base, out):
    day = 1683676800
    raw = read_table(spark, base, "raw_events").where("event_id is not null")
    good = raw.where(F.col("day") == day).limit(1)
    bad = good.withColumn("event_time", F.col("event_time") + 9 * 86400_000)
    others = raw.where(F.col("day") != day)
    jobs.ingest_raw_events(spark, _folder_with(spark, base, raw_events=others.unionByName(bad)), out)
    assert jobs.read_quarantine(spark, out).where(F.col("day") == day).count() == 1
    jobs.ingest_raw_events(spark, _folder_with(spark, base, raw_events=others.unionByName(good)), out, days=["2023-05-10"])
    assert jobs.read_quarantine(spark, out).where(F.col("day") == day).count() == 0
    assert jobs.read_clean_events(spark, out).where(F.col("day") == day).count() == 1


@pytest.mark.parametrize("profile, table, column", [("a", "cash_earned", "cash_earned"), ("b", "payments", "arppu")])
def test_report_with_an_empty_table_has_nulls(spark, base, out, profile, table, column):
    made = _folder_with(spark, base, **{table: spark.createDataFrame([], SCHEMAS[table])})
    rows = jobs.kpi_daily_report(spark, made, out, profile).collect()
    assert rows and all(r[column] is None for r in rows) and any(r["dau"] for r in rows)
    assert jobs.kpi_daily_report(spark, made, out, profile, DateRange.of("2001-01-01", "2001-01-31")).count() == 0


def test_partitioned_writes_make_few_files(spark, base, out):
    jobs.build_player_days(spark, base, out)
    path = table_path(out, "player_days")
    days = [d for d in os.listdir(path) if d.startswith("day=")]
    files = [f for d in days for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")]
    assert len(days) > 50 and len(files) <= 2 * len(days)


def test_unfinished_months_take_one_scan(spark, base):
    totals = monthly_totals(read_table(spark, base, "player_days"), read_table(spark, base, "payments"), ["2023-03-01", "2023-04-01", "2023-05-01"])
    assert totals.count() == 3
    plan = totals._jdf.queryExecution().sparkPlan().toString()
    assert len([line for line in plan.splitlines() if "player_days.parquet" in line]) == 1


def test_monthly_backfill_resumes_with_unfinished_months(spark, base, out):
    partial = jobs.kpi_monthly_backfill(spark, base, out, months=["2023-04-01"])
    assert [r.month.isoformat() for r in partial.collect()] == ["2023-04-01"]
    resumed = rows_of_spark(jobs.kpi_monthly_backfill(spark, base, out))
    fresh = rows_of_spark(jobs.kpi_monthly_backfill(spark, base, tempfile.mkdtemp(prefix="playpulse-month-")))
    assert_same_rows(resumed, fresh)
    assert [r[0] for r in resumed] == sorted(r[0] for r in resumed)


def test_report_rerun_overwrites_the_range(spark, base, out):
    a = rows_of_spark(jobs.kpi_daily_report(spark, base, out, "b"))
    b = rows_of_spark(jobs.kpi_daily_report(spark, base, out, "b"))
    assert_same_rows(a, b)
    other = DateRange.of("2023-04-01", "2023-04-30")
    jobs.kpi_daily_report(spark, base, out, "b", other)
    assert_same_rows(rows_of_spark(jobs.read_report(spark, table_path(out, "kpi_daily_report_b"), DateRange.of("2023-05-01", "2023-05-31"))), a)
