"""Groups of similar players, found by k-means on their profiles and the same on every run."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns of a player profile that describe a player.
MEASURES = ("active_days", "attempts", "payments", "gross", "boosts_used", "cash_earned", "cash_spent")
#: Players that the search for first centres looks at, and the number of its tries.
SAMPLE, TRIES = 20_000, 30
#: The centres stand still when none moves further than this; passes over all players at most.
STILL, PASSES = 1e-4, 100


@dataclass
class Segments:
    """Fitted segments: how measures are scaled, and each segment's centre in order of its number."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def number(self) -> Column:
        """The segment of a profile; it may be one that the segments weren't fitted on."""
        return _nearest(_scaled(self.means, self.scales), self.centres) + 1


def _logs() -> list[Column]:
    return [F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(c).cast("double"), F.lit(0.0)))) for c in MEASURES]


def _scaled(means: list[float], scales: list[float]) -> list[Column]:
    return [(x - m) * s for x, m, s in zip(_logs(), means, scales)]


def _nearest(point: list[Column], centres: list[list[float]]) -> Column:
    def distance(centre: list[float]) -> Column:
        parts = [(x - c) * (x - c) for x, c in zip(point, centre)]
        return sum(parts[1:], parts[0])

    return F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]))["i"]


def first_centres(points: np.ndarray, segments: int) -> np.ndarray:
    """The best centres of several seeded tries, each from far-apart points to the nearest optimum."""
    best, random = (np.inf, points[:1]), np.random.default_rng(1)
    away = lambda centres: ((points[:, None] - centres) ** 2).sum(2)
    for _ in range(TRIES):
        centres = points[[random.integers(len(points))]]
        while len(centres) < segments and (far := away(centres).min(1)).sum() > 0:
            centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
        for _ in range(PASSES):
            own = away(centres).argmin(1)
            moved = np.array([points[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)])
            done, centres = np.abs(moved - centres).max() < STILL, moved
            if done:
                break
        spread = away(centres).min(1).sum()
        if spread < best[0] * (1 - 1e-9):
            best = spread, centres
    return best[1]


def fit_segments(profiles: DataFrame, segments: int = 5) -> Segments:
    """Split players into segments with a small spread around their centres, numbered by falling mean gross.

    Measures count by their logarithm, scaled to a mean of 0 and a deviation of 1. First centres
    come from the SAMPLE players with the smallest hash of their id, a choice that the order of rows
    can't change; passes over all players then move them until they stand still. Players with equal
    measures always share a segment. Fewer different players than segments give fewer segments.
    """
    logs = _logs()
    stats = profiles.agg(*[f(x) for x in logs for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    if stats[0] is None:
        return Segments([0.0] * len(MEASURES), [0.0] * len(MEASURES), [[0.0] * len(MEASURES)])
    means = [stats[4 * i] for i in range(len(MEASURES))]
    scales = [0.0 if stats[4 * i + 2] == stats[4 * i + 3] else 1 / stats[4 * i + 1] for i in range(len(MEASURES))]
    point = _scaled(means, scales)
    sample = profiles.select(F.xxhash64("event_user").alias("h"), "event_user", F.array(*point).alias("p")).orderBy("h", "event_user").limit(SAMPLE)
    centres = first_centres(np.array([r["p"] for r in sample.collect()]), segments)
    for _ in range(PASSES):
        sums = profiles.groupBy(_nearest(point, centres.tolist()).alias("i")).agg(*[F.avg(x) for x in point], F.avg("gross").cast("double"))
        rows = {r[0]: r[1:] for r in sums.collect()}
        moved = np.array([rows[i][:-1] if i in rows else c for i, c in enumerate(centres)])
        if np.abs(moved - centres).max() < STILL:
            break
        centres = moved
    order = sorted(range(len(centres)), key=lambda i: (-rows[i][-1] if i in rows else 1.0, *centres[i]))
    return Segments(means, scales, centres[order].tolist())
