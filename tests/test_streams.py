"""Streams end equal to the batch results, whatever the batches, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from playpulse.functions.time import ALL_DAYS, DateRange
from playpulse.operators import economy, ingest, monetization, players, sessions
from playpulse.plans import storage
from playpulse.sources.schemas import RAW_EVENTS
from playpulse.sources.tables import read_table
from playpulse.streaming import streams
from tests.conftest import assert_same_rows, folder, rows_of_spark


def _split_by_day(src_file: str, out_dir: str, name: str, days_from: int | None = None, days_to: int | None = None):
    """Write one Parquet file per storage day into `<out_dir>/<name>.parquet/`, in storage order."""
    table = pq.read_table(src_file)
    target = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    days = sorted(set(table.column("day").to_pylist()) - {None})
    for d in days:
        if days_from is not None and d < days_from:
            continue
        if days_to is not None and d > days_to:
            continue
        mask = [v == d for v in table.column("day").to_pylist()]
        pq.write_table(table.filter(mask), os.path.join(target, f"part-{d}.parquet"))
    return days


@pytest.fixture(scope="module")
def odd(data_root):
    return folder(data_root, "odd")


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max((int(f) for f in os.listdir(commits) if f.isdigit()))
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_stream_restart_and_replay(spark, odd):
    src = tempfile.mkdtemp(prefix="playpulse-src-")
    out = tempfile.mkdtemp(prefix="playpulse-stream-")
    days = _split_by_day(f"{odd}/raw_events.parquet", src, "raw_events", days_to=1683000000)
    streams.run_to_end(streams.start_ingest(spark, src, out, max_files_per_trigger=7))
    _split_by_day(f"{odd}/raw_events.parquet", src, "raw_events", days_from=1683000001)
    streams.run_to_end(streams.start_ingest(spark, src, out, max_files_per_trigger=9))
    _drop_last_commit(streams.checkpoint_of(out, "ingest"))
    streams.run_to_end(streams.start_ingest(spark, src, out, max_files_per_trigger=9))
    assert len(days) > 20
    expected = rows_of_spark(ingest.clean_events(read_table(spark, odd, "raw_events")))
    assert_same_rows(rows_of_spark(streams.read_ingested(spark, out)), expected)


def test_sessions_across_batches_restarts_and_replays(spark, odd):
    src = tempfile.mkdtemp(prefix="playpulse-src-")
    out = tempfile.mkdtemp(prefix="playpulse-stream-")
    _split_by_day(f"{odd}/raw_events.parquet", src, "raw_events", days_to=1683000000)
    run = lambda: streams.run_to_end(streams.start_ingest(spark, src, out, max_files_per_trigger=9, session_summaries=True))
    run()
    _split_by_day(f"{odd}/raw_events.parquet", src, "raw_events", days_from=1683000001)
    run()
    _drop_last_commit(streams.checkpoint_of(out, "ingest"))
    run()
    raw = read_table(spark, odd, "raw_events")
    for rng in (ALL_DAYS, DateRange.of("2023-05-03", "2023-05-09")):
        expected = rows_of_spark(sessions.session_length_daily(raw, rng))
        assert expected
        assert_same_rows(rows_of_spark(streams.read_session_lengths(spark, out, rng)), expected)


def test_player_days_stream_matches_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="playpulse-src-")
    out = tempfile.mkdtemp(prefix="playpulse-stream-")
    _split_by_day(f"{odd}/raw_events.parquet", src, "raw_events")
    streams.run_to_end(streams.start_player_days(spark, src, out, max_files_per_trigger=20))
    _drop_last_commit(streams.checkpoint_of(out, "player_days"))
    streams.run_to_end(streams.start_player_days(spark, src, out, max_files_per_trigger=20))
    expected = rows_of_spark(players.player_days_from_events(read_table(spark, odd, "raw_events")))
    assert_same_rows(rows_of_spark(read_table(spark, out, "player_days")), expected)


@pytest.mark.parametrize("job", ["dau_events", "coins_daily", "boosts_daily", "revenue_daily"])
def test_daily_aggregate_streams_restart_without_double_counting(spark, odd, job):
    table = streams.AGGREGATES[job][0]
    src = tempfile.mkdtemp(prefix="playpulse-src-")
    out = tempfile.mkdtemp(prefix="playpulse-stream-")
    _split_by_day(f"{odd}/{table}.parquet", src, table, days_to=1683000000)
    streams.run_to_end(streams.start_aggregate(spark, job, src, out, max_files_per_trigger=10))
    _split_by_day(f"{odd}/{table}.parquet", src, table, days_from=1683000001)
    streams.run_to_end(streams.start_aggregate(spark, job, src, out, max_files_per_trigger=10))
    _drop_last_commit(streams.checkpoint_of(out, job))
    streams.run_to_end(streams.start_aggregate(spark, job, src, out, max_files_per_trigger=10))
    got = rows_of_spark(streams.read_aggregate(spark, out, job))

    t = read_table(spark, odd, table)
    _, summarise, result = streams.AGGREGATES[job]
    batch = monetization.net_revenue_daily(t, ALL_DAYS) if job == "revenue_daily" else result(summarise(t)).orderBy("period")
    assert_same_rows(got, rows_of_spark(batch))
    if job == "coins_daily":
        earned = {r.period.isoformat(): r.coins_earned for r in economy.coins_earned_daily(t, ALL_DAYS).collect()}
        by_period = {r[0]: r[1] for r in got}
        for p, v in earned.items():
            assert by_period[p] == v


def test_scratch_root_is_the_session_checkpoint_folder(spark):
    root = storage.scratch_root(spark).removeprefix("file:")
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir").removeprefix("file:").rstrip("/")
    assert root.startswith(named)
    assert storage.fresh_dir(spark, "x") != storage.fresh_dir(spark, "x")


def test_a_late_batch_writes_only_the_dates_it_touches(spark):
    out = tempfile.mkdtemp(prefix="playpulse-stream-")
    day = 1683849600
    handle = streams.summary_batch(out, "dau_events", streams.active_players)
    events = lambda *rows: spark.createDataFrame([(i, u, day, d * 1000, "tap", None) for i, (u, d) in enumerate(rows)], RAW_EVENTS)
    handle(events((1, day), (2, day), (1, day + 86400)), 0)
    before = {f: os.path.getmtime(f) for f in _files(f"{out}/dau_events.parquet")}
    handle(events((3, day), (1, day)), 1)
    handle(events((3, day), (1, day)), 1)
    assert {f: t for f in before if (t := os.path.getmtime(f))} == before
    assert [r.dau for r in streams.read_aggregate(spark, out, "dau_events").collect()] == [3, 1]


def _files(folder: str) -> list[str]:
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


@pytest.mark.parametrize("job", ["ingest", "player_days"])
def test_batches_read_only_the_touched_days_of_their_target(spark, odd, job, monkeypatch):
    src = tempfile.mkdtemp(prefix="playpulse-src-")
    out = tempfile.mkdtemp(prefix="playpulse-stream-")
    _split_by_day(f"{odd}/raw_events.parquet", src, "raw_events", days_from=1683800000, days_to=1684100000)
    start = {"ingest": streams.start_ingest, "player_days": streams.start_player_days}[job]
    streams.run_to_end(start(spark, src, out))
    plans, write = [], storage._write

    def record(df, path, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, *rest)

    monkeypatch.setattr(storage, "_write", record)
    _split_by_day(f"{odd}/raw_events.parquet", src, "raw_events", days_from=1684100001, days_to=1684200000)
    streams.run_to_end(start(spark, src, out))
    name = {"ingest": streams.CLEAN, "player_days": "player_days"}[job]
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line and f"{name}.parquet" in line]
    assert scans and all("PartitionFilters: [" in s and "day" in s.split("PartitionFilters: [")[1].split("]")[0] and ("IN (" in s or "= 16" in s) for s in scans), scans
