"""Properties of the rewrites, checked against brute force on random small tables.

The tables are generated here: random players (some NULL), storage days that
need not be midnights, repeated rows and rows filed long after their activity.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playpulse.functions.time import DateRange
from playpulse.operators import approx, gameplay, monetization, players, sessions
from playpulse.sources.schemas import ATTEMPTS, PAYMENTS, PLAYER_DAYS, RAW_EVENTS

D = 86400
START = dt.date(2023, 5, 1)
S = 1682899200


def _brute_rolling(rows, rng: DateRange, days: int):
    points = sorted({d for _, d, _ in rows if d is not None and rng.start_s <= d <= rng.end_s})
    out = []
    for p in points:
        lo, hi = (p - (days - 1) * D) * 1000, (p + D) * 1000
        hits = [u for u, _, la in rows if la is not None and lo <= la < hi]
        if hits:
            out.append((p, len({u for u in hits if u is not None})))
    return out


row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.integers(-40, 12),
    st.integers(0, D * 1000 - 1),
    st.booleans(),
    st.integers(0, 3),
)


def test_snapshot_builder_laws(spark, data_root):
    df = spark.read.schema(PLAYER_DAYS).parquet(f"{data_root}/odd/player_days.parquet")
    rng = DateRange.of("2023-05-01", "2023-05-10")
    snaps = players.snapshots_from_player_days(df, rng).collect()
    assert all(r.last_active < r.hour * 1000 for r in snaps)
    by_player: dict[int, list] = {}
    for r in snaps:
        by_player.setdefault(r.event_user, []).append((r.hour, r.last_active))
    for hist in by_player.values():
        hist.sort()
        assert all(b[1] >= a[1] for a, b in zip(hist, hist[1:]))
        hours = [h for h, _ in hist]
        assert hours == list(range(hours[0], hours[-1] + D, D))
    assert len({(r.event_user, r.hour) for r in snaps}) == len(snaps)


@pytest.mark.parametrize("offsets", [[0, 3600], [0, 1, 2, 3, 4, 5]])
def test_approximate_rolling_count_on_storage_days_off_midnight(spark, offsets):
    rnd = random.Random(len(offsets))
    rows = []
    for i in range(3000):
        activity_day = S + rnd.randint(-35, 12) * D
        off = offsets[i % len(offsets)]
        rows.append((rnd.randint(1, 400), activity_day + off, activity_day * 1000 + rnd.randint(0, D * 1000 - 1)))
    rng = DateRange(START, START + dt.timedelta(days=11))
    df = spark.createDataFrame(rows, PLAYER_DAYS)
    brute = dict(_brute_rolling(rows, rng, 30))
    est = approx.mau_rolling_activity_approx(df, rng).collect()
    assert len(est) == len(brute)
    by_day = {}
    for p, v in brute.items():
        by_day.setdefault(p - p % D, []).append(v)
    for r in est:
        assert any(abs(r.mau - v) <= 0.05 * v for v in by_day[S + (r.period - START).days * D])


def _brute_retention(rows, rng: DateRange, after=(1, 7, 30)):
    days_of = {}
    for user, _, la in rows:
        if user is not None and la is not None:
            days_of.setdefault(user, set()).add(la // 1000 // D)
    out = {}
    last = max((max(days) for days in days_of.values()), default=0)
    for days in days_of.values():
        c = min(days)
        if rng.start_s // D <= c <= rng.end_s // D:
            counts = out.setdefault(c, [0] * (1 + len(after)))
            counts[0] += 1
            for i, k in enumerate(after):
                counts[1 + i] += (c + k) in days
    # Days after the last activity are still to come.
    return {c: [n[0], *(v if c + k <= last else None for k, v in zip(after, n[1:]))] for c, n in out.items()}


attempt_row = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)),
    st.integers(-2, 12),
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from([None, "Level.Complete", "Level.LevelComplete", "Level.Fail", "Level.Start"]),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(attempt_row, min_size=0, max_size=60))
def test_level_funnel_equals_brute_force(spark, raw):
    rng = DateRange(START, START + dt.timedelta(days=9))
    rows = [(user, S + d * D, (S + d * D) * 1000, name, level) for user, d, level, name in raw]
    done_names = set(gameplay.ALL_COMPLETIONS)
    per = {}
    for user, day, _, name, level in rows:
        if user is None or level is None or not rng.start_s <= day <= rng.end_s:
            continue
        per[(user, level)] = per.get((user, level), False) or name in done_names
    top = {}
    for user, level in per:
        top[user] = max(top.get(user, level), level)
    expected = {}
    for (user, level), completed in per.items():
        c = expected.setdefault(level, [0, 0, 0])
        c[0] += 1
        c[1] += completed
        c[2] += level == top[user] and not completed
    got = gameplay.level_funnel(spark.createDataFrame(rows, ATTEMPTS), rng).collect()
    assert {r.level: [r.players, r.completers, r.stuck] for r in got} == expected


payment_row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)), st.integers(-3, 45), st.one_of(st.none(), st.integers(0, 999))
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=30), st.lists(payment_row, min_size=0, max_size=40))
def test_payer_ltv_equals_brute_force(spark, raw_days, raw_pays):
    from decimal import Decimal

    days = [(u, S + d * D, (S + d * D) * 1000 + ms) for u, d, ms, _, _ in raw_days]
    pays = [(u, S + d * D, None, None if c is None else Decimal(c) / 100) for u, d, c in raw_pays]
    rng = DateRange(START, START + dt.timedelta(days=9))
    first = {}
    for u, _, la in days:
        if u is not None:
            first[u] = min(first.get(u, la // 1000 // D), la // 1000 // D)
    expected = {}
    for u, c in first.items():
        if rng.start_s // D <= c <= rng.end_s // D:
            e = expected.setdefault(c, [0, Decimal(0), Decimal(0), Decimal(0)])
            e[0] += 1
            for u2, day, _, price in pays:
                if u2 == u and price is not None:
                    lag = day // D - c
                    for i, k in enumerate((0, 7, 30)):
                        if 0 <= lag <= k:
                            e[1 + i] += price
    got = monetization.payer_ltv_cohort(
        spark.createDataFrame(days, PLAYER_DAYS), spark.createDataFrame(pays, PAYMENTS), rng
    ).collect()
    share = Decimal("0.66")
    last = max((day // D for _, day, _, _ in pays), default=0)
    assert {(r.period - START).days + S // D: [r.new_players, r.net_d0, r.net_d7, r.net_d30] for r in got} == {
        c: [e[0], *(g * share if c + k <= last else None for k, g in zip((0, 7, 30), e[1:]))] for c, e in expected.items()
    }
    for r in got:
        if r.net_d30 is None:
            assert r.ltv_d30 is None
            continue
        exact = r.net_d30 / r.new_players
        assert abs(r.ltv_d30 - float(exact)) <= 0.005 + 1e-9


event_row = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    st.integers(0, 3),
    st.one_of(st.none(), st.integers(0, 3 * 3600 * 1000)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(event_row, min_size=0, max_size=60), st.sampled_from([1000, 60_000, 30 * 60 * 1000]))
def test_sessions_match_spark_session_windows(spark, raw, gap_ms):
    from pyspark.sql import functions as F

    # Events cluster within a few hours of a few days, so gaps near the limit occur.
    rows = [(i, u, S + d * D, None if t is None else (S + d * D) * 1000 + t, "tap", None) for i, (u, d, t) in enumerate(raw)]
    df = spark.createDataFrame(rows, RAW_EVENTS)
    rng = DateRange(START, START + dt.timedelta(days=3))
    repeated = df.unionByName(df.where("event_id % 3 = 0"))
    got = sorted(tuple(r) for r in sessions.sessions(repeated, rng, gap_ms).collect())
    ts = F.timestamp_millis("event_time")
    windows = (
        df.where(F.col("event_user").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("event_user", F.session_window(ts, f"{gap_ms} milliseconds").alias("w"))
        .agg(F.min("event_time").alias("a"), F.max("event_time").alias("z"), F.count("*").alias("n"))
        .collect()
    )
    assert got == sorted((r.event_user, r.a, r.z, r.n) for r in windows)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(payment_row, min_size=0, max_size=40))
def test_spend_tiers_equal_brute_force(spark, raw_pays):
    from decimal import Decimal

    # Prices may be negative here, standing in for refunds, so the tier below every floor is exercised.
    pays = [(u, S + (d % 10) * D, None, None if c is None else Decimal(c - 100) / 10) for u, d, c in raw_pays]
    rng = DateRange(START, START + dt.timedelta(days=9))
    gross, count = {}, {}
    for u, _, _, price in pays:
        if u is not None and price is not None:
            gross[u] = gross.get(u, Decimal(0)) + price
            count[u] = count.get(u, 0) + 1
    floors = [Decimal(0), Decimal(5), Decimal(20), Decimal(100)]
    expected = {}
    for u, g in gross.items():
        at = [f for f in floors if f <= g]
        key = at[-1] if at else None
        e = expected.setdefault(key, [0, 0, Decimal(0)])
        e[0] += 1
        e[1] += count[u]
        e[2] += g
    got = monetization.payer_spend_tiers(spark.createDataFrame(pays, PAYMENTS), rng).collect()
    assert {r.tier_floor: [r.players, r.payments, r.gross] for r in got} == expected
    total = sum(gross.values(), Decimal(0))
    for r in got:
        if total:
            assert abs(r.gross_share - float(r.gross) / float(total)) < 1e-12


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(payment_row, min_size=0, max_size=40))
def test_new_payers_equal_brute_force(spark, raw_pays):
    from decimal import Decimal

    pays = [(u, S + (d - 20) * D, None, None if c is None else Decimal(c) / 100) for u, d, c in raw_pays]
    rng = DateRange(START, START + dt.timedelta(days=9))
    first = {}
    for u, day, _, _ in pays:
        if u is not None:
            first[u] = min(first.get(u, day), day)
    expected = {}
    for u, day in first.items():
        if rng.start_s <= day <= rng.end_s:
            prices = [p for u2, d2, _, p in pays if u2 == u and d2 == day and p is not None]
            e = expected.setdefault(day, [0, None])
            e[0] += 1
            if prices:
                e[1] = (e[1] or Decimal(0)) + sum(prices, Decimal(0))
    got = monetization.new_payers_daily(spark.createDataFrame(pays, PAYMENTS), rng).collect()
    assert {S + (r.period - START).days * D: [r.new_payers, r.first_gross] for r in got} == expected


def test_sessions_are_not_cut_at_the_ends_of_the_range(spark):
    minute = 60_000
    around_midnight = [(S * 1000 + m * minute) for m in (-20, -5, 10, 25)]
    rows = [(i, 1, (t // 1000 // D) * D, t, "tap", None) for i, t in enumerate(around_midnight)]
    df = spark.createDataFrame(rows, RAW_EVENTS)
    before = DateRange(START - dt.timedelta(days=1), START - dt.timedelta(days=1))
    assert [tuple(r) for r in sessions.sessions(df, before).collect()] == [(1, around_midnight[0], around_midnight[-1], 4)]
    assert sessions.sessions(df, DateRange(START, START)).count() == 0


def test_approximate_rolling_count_with_many_storage_day_offsets(spark):
    # Storage days at eight different offsets from midnight, players active all through.
    rows = [(u, S + d * D + (d % 8) * 3600, (S + ((u * 7 + d) % 20) * D + u % D) * 1000) for d in range(16) for u in range(1, 120)]
    df = spark.createDataFrame(rows, PLAYER_DAYS)
    rng = DateRange(START, START + dt.timedelta(days=16))
    for days in (3, 30):
        brute = _brute_rolling(rows, rng, days)
        exact = sorted(v for _, v in (brute.items() if isinstance(brute, dict) else brute))
        est = sorted(r.mau for r in approx.mau_rolling_activity_approx(df, rng, days).collect())
        assert len(est) == len(exact)
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(est, exact))


def test_approximate_daily_counts_are_close_to_exact_ones(spark):
    from decimal import Decimal

    pays = [(u % 300, S + d * D, None, Decimal("1.50")) for d in range(3) for u in range(400 * (d + 1))]
    df = spark.createDataFrame(pays, PAYMENTS)
    exact = {r.period: r for r in monetization.net_revenue_daily(df, DateRange(START, START + dt.timedelta(days=5))).collect()}
    got = approx.arppu_daily_approx(df, DateRange(START, START + dt.timedelta(days=5))).collect()
    assert {r.period for r in got} == set(exact)
    for r in got:
        want = float(exact[r.period].net) / exact[r.period].payers
        assert abs(r.arppu - want) <= 0.05 * want
    events = spark.createDataFrame([(i, i % (200 * (d + 1)), S + d * D, (S + d * D) * 1000, "tap", None) for d in range(3) for i in range(900)], RAW_EVENTS)
    dau = {(r.period - START).days: r.dau for r in approx.dau_events_approx(events).collect()}
    assert all(abs(dau[d] - 200 * (d + 1)) <= 10 * (d + 1) for d in range(3))


def test_revenue_per_player_is_rounded_once_for_any_share(spark):
    from decimal import Decimal

    pays = spark.createDataFrame([(1, S, None, Decimal("0.05"))], PAYMENTS)
    days = spark.createDataFrame([(1, S, S * 1000)], PLAYER_DAYS)
    rng = DateRange(START, START)
    for share, expected in (("0.6999", 0.03), ("0.7", 0.04), ("0.69999999", 0.03), ("1", 0.05)):
        assert monetization.arpu_total_activity(days, pays, rng, share).first().arpu == expected
        assert monetization.arppu_total(pays, rng, share).first().arppu == expected
