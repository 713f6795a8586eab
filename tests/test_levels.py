"""Level difficulty: the exact test against plain fractions, ratings against a plain fit."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from playpulse.operators import levels
from playpulse.plans import queries as q
from tests.conftest import DATA_FOLDERS, folder


def plain_p(done_1, tried_1, done_2, tried_2):
    chance = lambda x: Fraction(comb(tried_1, x) * comb(tried_2, done_1 + done_2 - x), comb(tried_1 + tried_2, done_1 + done_2))
    every = [chance(x) for x in range(max(0, done_1 + done_2 - tried_2), min(tried_1, done_1 + done_2) + 1)]
    return float(sum(c for c in every if c <= chance(done_1) * (1 + Fraction(1, 10**7))))


def test_p_values_equal_exact_fractions():
    r = random.Random(1)
    for most in (3, 12, 300):
        for _ in range(150):
            a, b = r.randint(1, most), r.randint(1, most)
            row = r.randint(0, a), a, r.randint(0, b), b
            assert levels.fisher_p_value(*row) == pytest.approx(plain_p(*row), rel=1e-9)
            assert levels.fisher_p_value(*row) == levels.fisher_p_value(*row[2:], *row[:2])
    assert levels.fisher_p_value(500_000_000, 10**9, 500_040_000, 10**9) == pytest.approx(0.0736, abs=1e-3)
    assert levels.fisher_p_value(0, 10**9, 10**9, 10**9) == 0


def test_level_shifts_of_small_rows(spark):
    day = lambda d: 1682899200 + 86400 * (d - 1)
    rows = [(1, day(d), n, 7) for d in (1, 15) for n in ["Level.Complete"] * 20 + ["Level.Fail"] * 2]
    rows += [(1, day(16), n, 7) for n in ["Level.Fail"] * 30 + [None]] + [(1, day(31), "Level.LevelComplete", 7), (1, day(3), "Level.Fail", 8), (1, day(20), "Level.Fail", None)]
    rows += [(None, day(d), "level.complete", 9) for d in (2, 20, 32)]
    df = spark.createDataFrame(rows, "event_user long, day long, name string, level int")
    got = {x.level: x for x in levels.level_difficulty_shift(df).collect()}
    assert set(got) == {7, 9}
    assert tuple(got[7])[1:7] == (44, 40, 40 / 44, 32, 1, 1 / 32) and got[7].moved
    assert got[7].p_value == pytest.approx(plain_p(40, 44, 1, 32)) and got[7].q_value == pytest.approx(2 * got[7].p_value)
    assert tuple(got[9])[1:] == (1, 0, 0.0, 1, 0, 0.0, 1.0, 1.0, False)
    assert levels.level_difficulty_shift(df.limit(0)).count() == 0


def plain_ratings(rows):
    """Newton's method over all values at once."""
    users, known = (sorted({x[i] for x in rows}) for i in (0, 1))
    a = np.zeros((len(rows), 1 + len(users) + len(known)))
    for i, (u, l, _) in enumerate(rows):
        a[i, [0, 1 + users.index(u)]], a[i, 1 + len(users) + known.index(l)] = 1, -1
    done, x = np.array([d for *_, d in rows], float), np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ x))
        x += np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.eye(len(x)), a.T @ (done - p) - x)
    rate = lambda v: 1 / (1 + np.exp(-v))
    return {("player", u): rate(x[0] + x[1 + i]) for i, u in enumerate(users)} | {("level", l): rate(x[0] - x[1 + len(users) + i]) for i, l in enumerate(known)}


def test_ratings_equal_a_plain_fit(spark):
    r = random.Random(2)
    rows = []
    for u in range(60):
        for _ in range(r.choice([1, 5, 60])):
            level = min(12, int(r.expovariate(0.3)))
            rows.append((u, level, r.random() < 1 / (1 + np.exp(-(1 + u / 30 - level / 3)))))
    rows += [(99, 3, True)] * 3000
    named = [(u, 1682899200, "Level.Complete" if d else "Level.Fail", l) for u, l, d in rows] + [(None, 1682899200, "Level.Complete", 3), (5, 1682899200, "Level.Complete", None)]
    df = spark.createDataFrame(named, "event_user long, day long, name string, level int")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {(x.kind, x.id): x for x in levels.level_skill_ratings(df.repartition(3)).collect()}
    wanted = plain_ratings(rows)
    assert set(got) == set(wanted) and all(abs(got[k].fair_rate - v) < 1e-3 * v for k, v in wanted.items())
    assert (got["player", 99].attempts, got["player", 99].completions) == (3000, 3000)
    assert levels.level_skill_ratings(df.limit(0)).count() == 0


@pytest.mark.parametrize("name", DATA_FOLDERS)
def test_levels_on_the_test_tables(spark, data_root, name):
    base = folder(data_root, name)
    shifts = q.level_difficulty_shift(spark, base).collect()
    ratings = q.level_skill_ratings(spark, base).collect()
    assert shifts and all(0 <= x.p_value <= x.q_value <= 1 for x in shifts)
    assert {x.level for x in shifts} <= {x.id for x in ratings if x.kind == "level"} and all(0 < x.fair_rate < 1 for x in ratings)


def test_progress_chances_of_small_rows(spark):
    day = lambda d: 1682899200 + 86400 * (d - 1)
    rows = [(1, day(1), "x", 1), (1, day(2), "x", 3), (2, day(3), "x", 1), (3, day(30), "x", 2), (3, day(30), "x", 2), (4, day(1), "x", 2), (4, day(31), "x", 4)]
    rows += [(None, day(1), "x", 9), (5, day(1), "x", None), (6, day(40), "x", 7)]
    df = spark.createDataFrame(rows, "event_user long, day long, name string, level int")
    got = [tuple(r) for r in levels.level_progress_chances(df, ahead=2).collect()]
    assert got == [(1, 2, 1, 0, 0.5, 0.5), (2, 3, 0, 1, 1.0, 0.5), (3, 2, 1, 0, 0.5, None), (4, 1, 0, 1, None, None)]
    assert levels.level_progress_chances(df.limit(0)).count() == 0
