"""Forecasts, segments and suggestions against plain versions of their rules, on rows made up here."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from playpulse.operators import forecasts, lifecycle, segments, suggestions
from playpulse.plans import jobs, storage
from playpulse.plans import queries as q
from tests.conftest import DATA_FOLDERS, folder

DAY = 86_400


def number(day: str) -> int:
    return (date.fromisoformat(day) - date(1970, 1, 1)).days


# ---------------------------------------------------------------- revenue per day

PAYMENTS = "event_user long, day long, event_time long, offer_price decimal(18,2)"


def plain_forecast(revenue: dict[int, float], made: int, ahead: int) -> float:
    past = [d for d in range(max(min(revenue), made - 27), made + 1)]
    mean = sum(revenue.get(d, 0.0) for d in past) / len(past)
    alike = [revenue.get(d, 0.0) for d in past if (d - made - ahead) % 7 == 0]
    return (sum(alike) + forecasts.CAUTION * mean) / (len(alike) + forecasts.CAUTION)


def test_revenue_forecast_equals_a_plain_one(spark):
    r, now = random.Random(1), number("2023-05-10")
    rows = [(1, d * DAY, d * DAY * 1000, r.choice([None, Decimal(r.randint(0, 900)) / 100])) for d in range(now - 45, now + 20) for _ in range(r.randint(0, 5))]
    rows.append((None, (now - 46) * DAY, 0, Decimal(5)))
    revenue = Counter({now - 46: 0.0})
    for _, day, _, price in rows:
        revenue[day // DAY] += 0.66 * float(price or 0)
    got, errors = forecasts.revenue_forecast_daily(spark.createDataFrame(rows, PAYMENTS), "2023-05-10")
    got = [tuple(x) for x in got.collect()]
    ratios = [revenue[o + h] / plain_forecast(revenue, o, h) for o in range(now - 46 + 13, now) for h in range(1, 15) if o + h <= now]
    low, high = np.quantile(ratios, [0.1, 0.9])
    assert [x[0].toordinal() - date(1970, 1, 1).toordinal() for x in got] == list(range(now + 1, now + 15))
    for h, (_, mean, a, b) in enumerate(got, 1):
        assert mean == pytest.approx(plain_forecast(revenue, now, h))
        assert (a, b) == (pytest.approx(mean * min(low, 1)), pytest.approx(mean * max(high, 1)))
    assert errors.count() == len(ratios)
    known = [x for x in rows if x[1] <= now * DAY]
    assert [tuple(x) for x in forecasts.revenue_forecast_daily(spark.createDataFrame(known, PAYMENTS), "2023-05-10")[0].collect()] == got


def test_revenue_forecast_without_payments_is_zero(spark):
    got = forecasts.revenue_forecast_daily(spark.createDataFrame([], PAYMENTS), "2023-05-10")[0].collect()
    assert len(got) == 14 and all(tuple(x)[1:] == (0.0, 0.0, 0.0) for x in got)


# ---------------------------------------------------------------- revenue per player


def test_player_values_find_steady_payers(spark):
    storage.scratch_root(spark)
    r, now = random.Random(2), number("2023-05-08")
    days, paid = [], []
    for user in range(600):
        for d in range(now - 49, now + 29):
            if r.random() < 0.4:
                days.append((user, d * DAY, d * DAY * 1000 + 5))
                if user % 10 == 0 and r.random() < 0.5:
                    paid.append((user, d * DAY, d * DAY * 1000 + 5, Decimal(2 + user % 7)))
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    activity, attempts = "event_user long, day long, last_active long", table([], "event_user long, day long, event_time long, name string, level int")
    values, model = lifecycle.player_value_forecast(table(days, activity), attempts, table(paid, PAYMENTS), "2023-05-08")
    got = dict(map(tuple, values.collect()))
    assert set(got) == {u for u, d, _ in days if now - 6 <= d // DAY <= now} and min(got.values()) >= 0 and model.top_share > 0.5
    real = Counter()
    for user, day, _, price in paid:
        real[user] += 0.66 * float(price) * (now < day // DAY <= now + 28) * (user in got)
    top = sorted(got, key=got.get, reverse=True)[: len(got) // 10]
    assert sum(real[u] for u in top) > 0.5 * real.total() and 0.5 < sum(got.values()) / real.total() < 2
    known = [[x for x in rows if x[1] <= now * DAY] for rows in (days, paid)]
    again, _ = lifecycle.player_value_forecast(table(known[0], activity), attempts, table(known[1], PAYMENTS), "2023-05-08")
    assert all(abs(v - got[u]) < 0.01 for u, v in again.collect())
    free, none = lifecycle.player_value_forecast(table(days, activity), attempts, table([], PAYMENTS), "2023-05-08")
    assert none.model is None and {v for _, v in free.collect()} == {0.0}


# ---------------------------------------------------------------- segments

PROFILE = "event_user long, active_days long, attempts long, payments long, gross decimal(38,2), boosts_used long, cash_earned long, cash_spent long"


def spread(points: np.ndarray, own: np.ndarray) -> float:
    return sum(((points[own == i] - points[own == i].mean(0)) ** 2).sum() for i in set(own.tolist()))


def test_segments_are_as_tight_as_the_best_split(spark):
    r = random.Random(3)
    for _ in range(3):
        rows = [(u, r.randint(1, 60), r.randint(0, 99), r.randint(0, 3), Decimal(r.randint(0, 50)), r.randint(-5, 99), 7, r.randint(0, 9)) for u in range(8)]
        rows += [(8 + u, *rows[u][1:]) for u in range(3)]
        df = spark.createDataFrame(rows, PROFILE)
        fitted = segments.fit_segments(df, 3)
        got = dict(map(tuple, df.select("event_user", fitted.number()).collect()))
        x = np.log1p(np.maximum(np.array([[float(v) for v in row[1:]] for row in rows]), 0))
        x = (x - x.mean(0)) / np.where(x.std(0) > 1e-9, x.std(0), np.inf)
        best = min(spread(x, np.array([*own, *own[:3]])) for own in itertools.product(range(3), repeat=8))
        assert spread(x, np.array([got[row[0]] for row in rows])) <= best / 0.95
        assert all(got[u] == got[8 + u] for u in range(3))
        gross = [np.mean([float(row[4]) for row in rows if got[row[0]] == n]) for n in sorted(set(got.values()))]
        assert gross == sorted(gross, reverse=True)
        turned = spark.createDataFrame(rows[::-1], PROFILE).repartition(3)
        assert dict(map(tuple, turned.select("event_user", segments.fit_segments(turned, 3).number()).collect())) == got


def test_segments_of_few_or_no_players(spark):
    same = spark.createDataFrame([(u, 1, 1, 0, Decimal(0), 0, 0, 0) for u in range(4)], PROFILE)
    assert {x[0] for x in same.select(segments.fit_segments(same).number()).collect()} == {1}
    assert len(segments.fit_segments(same.limit(0)).centres) == 1


def test_saved_segments_place_players_alike(spark, data_root, tmp_path):
    got = jobs.player_segments(spark, folder(data_root, "sf0.01"), str(tmp_path))
    profiles = spark.read.parquet(f"{tmp_path}/player_profiles.parquet/as_of=2023-05-31")
    again = profiles.select("event_user", jobs.read_segments(spark, str(tmp_path), "2023-05-31").number())
    assert set(map(tuple, got.collect())) == set(map(tuple, again.collect()))


# ---------------------------------------------------------------- boosters


def test_suggestions_equal_a_plain_ranking(spark):
    storage.scratch_root(spark)
    r, now = random.Random(4), number("2023-05-22")
    rows = []
    for user in range(80):
        liked = r.sample("ABCDEFG", 2)
        for _ in range(r.choice([1, 3, 40])):
            day = now - r.randint(-10, 40)
            rows.append((user, (day + (r.random() < 0.1)) * DAY, day * DAY * 1000, "BoostOut", r.choice([*liked, *liked, *"ABBCCCC"]), 1))
    odd = [(None, 0, 0, "BoostOut", "A", 1), (3, 0, 0, "BoostOut", None, 1), (3, 0, 0, "boostout", "Z", 1), (500, 0, 0, "BoostIn", "A", 1)]
    schema = "event_user long, day long, event_time long, currency string, item string, quantity long"
    got, taste = suggestions.booster_suggestions(spark.createDataFrame(rows + odd, schema), "2023-05-22")
    known = [x for x in rows if x[1] <= now * DAY and x[2] < (now + 1) * DAY * 1000]
    uses, share = Counter((x[0], x[4]) for x in known), Counter(x[4] for x in known)
    wanted = set()
    for user in {x[0] for x in known}:
        order = sorted(share, key=lambda i: (-(uses[user, i] + taste.weight * (share[i] / len(known))), -share[i], i))
        wanted |= {(user, n, i) for n, i in enumerate(order[:3], 1)}
    assert set(map(tuple, got.collect())) == wanted and 0 < taste.hit_rate <= 1
    assert set(map(tuple, suggestions.booster_suggestions(spark.createDataFrame(known, schema), "2023-05-22")[0].collect())) == wanted
    assert suggestions.booster_suggestions(spark.createDataFrame(odd, schema), "1969-12-31")[0].count() == 0


# ---------------------------------------------------------------- all of them on the test tables


@pytest.mark.parametrize("name", DATA_FOLDERS)
def test_forecasts_on_the_test_tables(spark, data_root, name):
    base = folder(data_root, name)
    values = q.player_value_forecast(spark, base).collect()
    assert values and all(x.expected_revenue >= 0 for x in values) and len({x.event_user for x in values}) == len(values)
    days = q.revenue_forecast_daily(spark, base).collect()
    assert len(days) == 14 and all(0 <= x.low <= x.revenue <= x.high for x in days)
    assert {x.segment for x in q.player_segments(spark, base).collect()} == {1, 2, 3, 4, 5}
    assert {x["rank"] for x in q.booster_suggestions(spark, base).collect()} == {1, 2, 3}


def test_a_timeline_is_the_same_alone(spark, data_root):
    base = folder(data_root, "odd")
    every = q.player_timelines(spark, base).collect()
    chosen = sorted({x.event_user for x in every})[:2]
    assert Counter(q.player_timelines(spark, base, players=chosen).collect()) == Counter(x for x in every if x.event_user in chosen)
    assert [(x.event_user, x.event_time) for x in every] == sorted((x.event_user, x.event_time) for x in every)
