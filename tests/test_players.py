"""Alerts, erasure and the risk of leaving, on small rows and on the test tables."""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from playpulse.functions.time import DateRange
from playpulse.operators import alerts, asof
from playpulse.plans import jobs
from playpulse.plans import queries as q
from playpulse.sources.schemas import ATTEMPTS, PAYMENTS, SCHEMAS
from playpulse.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows, folder, rows_of_spark


def test_alerts_flag_missing_and_far_off_days(spark):
    start = dt.date(2023, 5, 1)
    values = {i: 10.0 for i in range(-4, 0)} | {0: 10.0, 1: 11.0, 3: 10.5, 4: 99.0}
    report = spark.createDataFrame([(start + dt.timedelta(days=i), v, None) for i, v in values.items()], "period date, a double, b double")
    rng = DateRange(start, start + dt.timedelta(days=4))
    got = {(r.kpi, (r.period - start).days): r for r in alerts.kpi_alerts_daily(report, rng, days=4).collect()}
    assert len(got) == 10
    assert [got["a", i].alert for i in range(5)] == [False, True, True, False, True]
    assert got["a", 1].sd == 0 and got["a", 2].value is None
    past = [values[i] for i in (0, 1, 3)]
    assert got["a", 4].mean == pytest.approx(statistics.mean(past)) and got["a", 4].sd == pytest.approx(statistics.stdev(past))
    assert all(got["b", i].alert and got["b", i].mean is None and got["b", i].sd is None for i in range(5))


def test_erasing_players_keeps_all_other_rows(spark, data_root):
    base = folder(data_root, "odd")
    out, again = tempfile.mkdtemp(prefix="playpulse-erase-"), tempfile.mkdtemp(prefix="playpulse-erase-")
    counts = {r.table_name: r for r in jobs.erase_players(spark, base, out, [q.TEST_ACCOUNT]).collect()}
    assert set(counts) == set(SCHEMAS) and counts["player_days"].removed > 0
    for name in ("raw_events", "payments"):
        rest = read_table(spark, base, name).where(~F.coalesce(F.col("event_user") == q.TEST_ACCOUNT, F.lit(False)))
        assert_same_rows(rows_of_spark(read_table(spark, out, name)), rows_of_spark(rest))
        assert counts[name].kept == rest.count()
    assert all(r.removed == 0 for r in jobs.erase_players(spark, out, again, [q.TEST_ACCOUNT]).collect())
    with pytest.raises(ValueError):
        jobs.erase_players(spark, out, out, [1])


def test_churn_scores_use_only_what_was_known(spark, data_root):
    base = folder(data_root, "sf0.01")
    as_of, now = "2023-05-22", 1684713600
    full = {r.event_user: r.churn_probability for r in q.churn_risk_scores(spark, base).collect()}
    known = tempfile.mkdtemp(prefix="playpulse-known-")
    for name, time in (("player_days", "last_active"), ("attempts", "event_time"), ("payments", "event_time")):
        rows = read_table(spark, base, name).where((F.col("day") <= now) & (F.col(time) < (now + 86400) * 1000))
        rows.write.parquet(table_path(known, name))
    alone = {r.event_user: r.churn_probability for r in q.churn_risk_scores(spark, known, as_of=as_of).collect()}
    assert set(alone) == set(full) and all(abs(alone[u] - p) < 0.01 for u, p in full.items())

    after = read_table(spark, base, "player_days").where(F.col("last_active").between((now + 86400) * 1000, (now + 15 * 86400) * 1000 - 1))
    stayed = {r.event_user for r in after.select("event_user").distinct().collect()}
    gone, here = [p for u, p in full.items() if u not in stayed], [p for u, p in full.items() if u in stayed]
    ranks = sum((a > b) + (a == b) / 2 for a in gone for b in here) / (len(gone) * len(here))
    assert ranks >= 0.65
    assert abs(statistics.mean(full.values()) - len(gone) / len(full)) <= 0.1


def test_nearest_attempt_is_found_across_days(spark):
    day = 86400_000
    attempts = [(1, 0, 5 * day, "Level.Start", 3), (1, 0, 5 * day, "Level.Start", 4), (1, 0, 9 * day + 5, "Level.Fail", 7), (2, 0, 1, "Level.Start", None)]
    marks = spark.createDataFrame(attempts, ATTEMPTS).where("level is not null").groupBy("event_user", "event_time").agg(F.max("level").alias("mark"))
    times = [(1, 4 * day), (1, 5 * day), (1, 8 * day), (1, 9 * day + 4), (1, 9 * day + 5), (1, 30 * day), (2, 5), (None, 5 * day)]
    events = spark.createDataFrame([(u, i, t, None) for i, (u, t) in enumerate(times)], PAYMENTS)
    found = lambda ahead: [r.mark for r in asof.with_nearest(events, marks, ahead).orderBy("day").collect()]
    assert found(False) == [None, 4, 4, 4, 7, 7, None, None]
    assert found(True) == [4, 4, 7, 7, 7, None, None, None]
