"""How hard levels are: shifts between two ranges, ratings that allow for who plays a level, and chances to get further."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.time import DAY_SECONDS, DateRange, as_range
from playpulse.operators.gameplay import ALL_COMPLETIONS, attempts_in_range

# ---------------------------------------------------------------- shifts

BEFORE, AFTER = DateRange.of("2023-05-01", "2023-05-15"), DateRange.of("2023-05-16", "2023-05-31")


def fisher_p_value(done_1: int, tried_1: int, done_2: int, tried_2: int) -> float:
    """Fisher's exact two-sided test of two shares: the chance of a table no likelier than this one.

    Only tables within 40 standard deviations of the likeliest one are added up; all others have a
    chance below the smallest double. So the work grows with the square root of the counts.
    """
    if (tried_1, done_1) > (tried_2, done_2):  # the same sum, rounded alike, whichever range comes first
        done_1, tried_1, done_2, tried_2 = done_2, tried_2, done_1, tried_1
    total, done = tried_1 + tried_2, done_1 + done_2
    low, high = max(0, done - tried_2), min(done, tried_1)
    mode = min(max((tried_1 + 1) * (done + 1) // (total + 2), low), high)
    spread = (tried_1 / total * tried_2 / total * done * (total - done) / max(1, total - 1)) ** 0.5
    reach = int(40 * spread) + 800
    first, last = max(low, mode - reach), min(high, mode + reach)
    if not first <= done_1 <= last:
        return 0.0
    x = np.arange(first, last, dtype=np.float64)
    steps = np.log((done - x) / (x + 1)) + np.log((tried_1 - x) / (tried_2 - done + x + 1))
    logs = np.append(0.0, np.cumsum(steps))
    chances = np.exp(logs - logs[mode - first])
    return float(min(1.0, chances[chances <= chances[done_1 - first] * (1 + 1e-7)].sum() / chances.sum()))


def level_difficulty_shift(attempts: DataFrame, before: DateRange | None = None, after: DateRange | None = None, limit: float = 0.05) -> DataFrame:
    """Levels attempted in both ranges, with their completion rates and whether the rate really moved.

    The test is Fisher's exact one. With many levels some differ by chance, so `q_value` is the
    share of false alarms among all levels with a p-value as small (Benjamini and Hochberg), and a
    level moved if it is no more than `limit`. Attempts without a level are left out; repeated rows
    count again. Attempts shrink to one row per level before anything else happens.
    """
    ranges = {"before": as_range(before or BEFORE), "after": as_range(after or AFTER)}
    done, counts = F.col("name").isin(list(ALL_COMPLETIONS)), []
    for name, rng in ranges.items():
        inside = F.col("day").between(rng.start_s, rng.end_s)
        counts += [F.count(F.when(inside, 1)).alias(f"attempts_{name}"), F.count(F.when(inside & done, 1)).alias(f"completions_{name}")]
    days = [F.col("day").between(r.start_s, r.end_s) for r in ranges.values()]
    levels = attempts.where(F.col("level").isNotNull() & (days[0] | days[1])).groupBy("level").agg(*counts)
    both = levels.where("attempts_before > 0 and attempts_after > 0")

    def test(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series([fisher_p_value(*row) for row in zip(*(s.tolist() for s in (a, b, c, d)))], dtype="float64")

    names = ["completions_before", "attempts_before", "completions_after", "attempts_after"]
    tested = both.withColumn("p_value", F.pandas_udf(test, "double")(*names))
    # One row per level from here on.
    place = F.row_number().over(Window.orderBy("p_value", "level"))
    ranked = tested.withColumn("_q", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy()) / place)
    down = Window.orderBy(F.desc("p_value"), F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    return ranked.withColumn("q_value", F.least(F.lit(1.0), F.min("_q").over(down))).select(
        "level", "attempts_before", "completions_before", (F.col("completions_before") / F.col("attempts_before")).alias("rate_before"),
        "attempts_after", "completions_after", (F.col("completions_after") / F.col("attempts_after")).alias("rate_after"),
        "p_value", "q_value", (F.col("q_value") <= limit).alias("moved"),
    ).orderBy("level")


# ---------------------------------------------------------------- ratings

#: Largest error of a rating, and steps of the search at most.
PRECISION, STEPS = 3e-4, 200


def _ratings(tried: np.ndarray, done: np.ndarray, player: np.ndarray, players: int, ease: np.ndarray) -> np.ndarray:
    """The most likely skill of each player, given how easy each of their levels is."""
    skill = np.zeros(players)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(skill[player] + ease)))
        slope = np.bincount(player, done - tried * chance, players) - skill
        step = np.clip(slope / (1 + np.bincount(player, tried * chance * (1 - chance), players)), -1, 1)
        skill += step
        if not len(step) or np.abs(step).max() < 1e-9:
            break
    return skill


def _flat(batch: pd.DataFrame, known: np.ndarray) -> tuple[np.ndarray, ...]:
    player = np.repeat(np.arange(len(batch)), batch["levels"].map(len))
    column = lambda c, kind: np.concatenate([np.zeros(0, kind), *batch[c]]).astype(kind)
    return player, np.searchsorted(known, column("levels", np.int64)), column("tried", float), column("done", float)


def _slopes(known: np.ndarray, base: float, hard: np.ndarray):
    """What each level's attempts say about its difficulty, with every player's skill fitted to it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slope, bend, value = np.zeros(len(known)), np.zeros(len(known)), 0.0
        for batch in batches:
            player, level, tried, done = _flat(batch, known)
            ease = base - hard[level]
            skill = _ratings(tried, done, player, len(batch), ease)
            odds = skill[player] + ease
            chance = 1 / (1 + np.exp(-odds))
            slope += np.bincount(level, done - tried * chance, len(known))
            bend += np.bincount(level, tried * chance * (1 - chance), len(known))
            value += float((tried * np.logaddexp(0, odds) - done * odds).sum() + (skill**2).sum() / 2)
        yield pd.DataFrame({"at": np.arange(len(known) + 1), "slope": np.append(slope, value), "bend": np.append(bend, 0.0)})

    return run


def _fit(histories: DataFrame, known: np.ndarray) -> tuple[float, np.ndarray]:
    """The base rate and the difficulties, by a quasi-Newton search with one pass over the players a step.

    Skills are fitted anew in every pass, so the search runs over the levels alone. The penalty
    bends the target by at least 1 in every direction, so no value is further off than the slope is long.
    """

    def target(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = histories.mapInPandas(_slopes(known, x[0], x[1:]), "at long, slope double, bend double").groupBy("at").agg(F.sum("slope"), F.sum("bend"))
        rows = np.array(sorted(map(tuple, sums.collect())))
        slope, bend = rows[:-1, 1], rows[:-1, 2]
        return rows[-1, 1] + (x @ x) / 2, x + np.append(-slope.sum(), slope), 1 + np.append(bend.sum(), bend)

    x = np.zeros(len(known) + 1)
    value, slope, bend = target(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        if np.linalg.norm(slope) <= PRECISION:
            break
        way, weights = slope.copy(), []
        for s, y in reversed(past):
            weights.append((s @ way) / (s @ y))
            way -= weights[-1] * y
        way /= bend
        for (s, y), w in zip(past, reversed(weights)):
            way += (w - (y @ way) / (s @ y)) * s
        size = 1.0
        while True:
            new = x - size * way
            new_value, new_slope, new_bend = target(new)
            if new_value <= value - 1e-4 * size * (way @ slope) + 1e-12 * abs(value) or size < 1e-6:
                break
            size /= 2
        if (new - x) @ (new_slope - slope) > 0:
            past = [*past[-9:], (new - x, new_slope - slope)]
        x, value, slope, bend = new, new_value, new_slope, new_bend
    return float(x[0]), x[1:]


def level_skill_ratings(attempts: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Fair completion rates: of each level for an average player, and of each player on an average level.

    An attempt succeeds with the chance 1 / (1 + exp(-(b + skill - difficulty))). All values are
    fitted together, each with a penalty of half its square, so rare players and levels stay near the
    average. Attempts without a player or a level are left out; repeated rows count again.

    A player's attempts shrink to one entry per level. Difficulties, one number per level of the
    game, are the only thing that the driver holds.
    """
    done = F.col("name").isin(list(ALL_COMPLETIONS))
    kept = attempts_in_range(attempts, rng).where("event_user is not null and level is not null")
    pairs = kept.groupBy("event_user", "level").agg(F.count(F.lit(1)).alias("tried"), F.count(F.when(done, 1)).alias("done"))
    histories = pairs.groupBy("event_user").agg(F.collect_list(F.struct("level", "tried", "done")).alias("h")).select(
        "event_user", F.col("h.level").alias("levels"), F.col("h.tried").alias("tried"), F.col("h.done").alias("done")
    ).checkpoint()
    levels = histories.select(F.explode(F.arrays_zip("levels", "tried", "done")).alias("h")).groupBy(F.col("h.levels").cast("long").alias("id")).agg(
        F.sum("h.tried").alias("attempts"), F.sum("h.done").alias("completions")
    )
    known = np.array(sorted(r[0] for r in levels.select("id").collect()), np.int64)
    base, hard = _fit(histories, known) if len(known) else (0.0, np.zeros(0))

    def rate_players(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            player, level, tried, done = _flat(batch, known)
            skill = _ratings(tried, done, player, len(batch), base - hard[level])
            yield pd.DataFrame({
                "kind": "player", "id": batch["event_user"], "attempts": np.bincount(player, tried, len(batch)).astype(np.int64),
                "completions": np.bincount(player, done, len(batch)).astype(np.int64), "fair_rate": 1 / (1 + np.exp(-(base + skill))),
            })

    def rate_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = hard[np.searchsorted(known, batch["id"])]
            yield batch.assign(kind="level", fair_rate=1 / (1 + np.exp(-(base - own))))[["kind", "id", "attempts", "completions", "fair_rate"]]

    schema = "kind string, id long, attempts long, completions long, fair_rate double"
    return histories.mapInPandas(rate_players, schema).unionByName(levels.mapInPandas(rate_levels, schema))


# ---------------------------------------------------------------- progress


def level_progress_chances(attempts: DataFrame, rng: DateRange | None = None, ahead: int = 10, quiet_days: int = 14) -> DataFrame:
    """Per level: the chance to move on to a higher one, and to ever get `ahead` levels further.

    A player passes through all levels between the lowest and the highest that they attempted in
    the range. On the highest they have stopped if they attempted nothing in its last `quiet_days`
    days, and are undecided otherwise; `moves_on` is the share among players whose outcome is known.
    `reaches_ahead` is the product of these shares over the levels on the way, so players who are
    still on their way count as far as they have come. It is null where a share on the way is
    unknown or nobody has attempted a level that high. Rows without a player or level are left out.

    Each player shrinks to one row, and these to one row per level; only the levels meet in one window.
    """
    rng = as_range(rng)
    kept = attempts_in_range(attempts, rng).where(F.col("event_user").isNotNull() & F.col("level").isNotNull())
    paths = kept.groupBy("event_user").agg(F.min("level").alias("low"), F.max("level").alias("high"), F.max("day").alias("last"))
    quiet = (F.col("last") <= rng.end_s - quiet_days * DAY_SECONDS).cast("long")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    step = lambda level, entered, stopped, undecided: F.struct(
        F.col(level).alias("level"), entered.alias("entered"), stopped.alias("stopped"), undecided.alias("undecided")
    )
    ends = paths.select(F.inline(F.array(step("low", one, none, none), step("high", none, quiet, one - quiet))))
    passed = kept.select("level").distinct().select(F.inline(F.array(step("level", none, none, none))))
    levels = ends.unionByName(passed).groupBy("level").agg(*[F.sum(c).alias(c) for c in ("entered", "stopped", "undecided")])
    upwards = Window.orderBy("level")
    left = F.col("stopped") + F.col("undecided")
    present = F.sum("entered").over(upwards) - F.sum(left).over(upwards) + left
    shares = levels.select("level", present.alias("players"), "stopped", "undecided").withColumn(
        "moves_on", F.try_divide(F.col("players") - F.col("stopped") - F.col("undecided"), F.col("players") - F.col("undecided"))
    )
    way = upwards.rangeBetween(0, ahead - 1)
    known = F.count("moves_on").over(way) == F.count("*").over(way)
    top = F.max("level").over(Window.partitionBy())
    return shares.withColumn("reaches_ahead", F.when(known & (F.col("level") + ahead <= top), F.product("moves_on").over(way))).orderBy("level")


# DuckDB statement over attempts registered as a view, for the default range 2023-05-01 .. 2023-05-31.
LEVEL_PROGRESS_CHANCES_SQL = (
    "WITH k AS (SELECT * FROM attempts WHERE day BETWEEN 1682899200 AND 1685491200 AND event_user IS NOT NULL AND level IS NOT NULL), "
    "p AS (SELECT event_user, MIN(level) AS low, MAX(level) AS high, MAX(day) <= 1685491200 - 14 * 86400 AS quiet FROM k GROUP BY 1), "
    "c AS (SELECT level, COUNT(*) AS players, COUNT(*) FILTER (WHERE level = high AND quiet) AS stopped, "
    "COUNT(*) FILTER (WHERE level = high AND NOT quiet) AS undecided "
    "FROM (SELECT DISTINCT level FROM k) JOIN p ON level BETWEEN low AND high GROUP BY 1), "
    "s AS (SELECT *, (players - stopped - undecided) / NULLIF(players - undecided, 0) AS moves_on FROM c), "
    "w AS (SELECT a.level, CASE WHEN COUNT(*) = COUNT(b.moves_on) THEN PRODUCT(b.moves_on) END AS chance "
    "FROM s a JOIN s b ON b.level BETWEEN a.level AND a.level + 9 GROUP BY 1) "
    "SELECT s.*, CASE WHEN level + 10 <= (SELECT MAX(level) FROM k) THEN chance END AS reaches_ahead "
    "FROM s JOIN w USING (level) ORDER BY level"
)
