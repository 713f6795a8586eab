"""Approximate nearest neighbours by largest inner product, with one pruned graph per shard.

Vectors are dealt into shards of bounded size and similar length. In each shard a directed graph is grown: a greedy
search from a central vector proposes neighbours for every vector, and robust pruning keeps those
that aren't better reached through a closer one, with a relaxed rule that leaves some longer edges
to travel by. Queries walk each shard's graph with a beam, and the shards' finds are merged.

One more coordinate turns inner products into distances: it lifts every stored vector to the
length of the longest in its shard, so that the nearest stored vector is the one with the largest
product. Lengths in a shard differ by a factor of two at most, or single precision would hide the
shorter vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.scratch import keep
from playpulse.llm.vectors import dimension, matrix, usable

#: Vectors in a shard, edges of a vector, and vectors that a query keeps in view (half as many
#: while the graph is built).
SHARD_ROWS = 16_384
DEGREE = 32
BEAM = 128
#: An edge is pruned if a kept neighbour is this many times closer to its end. The first pass
#: over the graph uses 1.
RELAXED = 1.2
#: Queries that one task answers on one shard, and vectors handled in one numpy step.
QUERY_ROWS = 16_384
STEP = 512
#: How often reverse edges are added in one pass over a shard.
BACK_STEPS = 2


def _squares(a: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", a, a)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int, wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for many queries at once. Returns the closest points found and their distances.

    In each step every query opens the `wide` closest points that it hasn't opened yet, until all
    points in its beam are open. Missing points are -1.
    """
    count, norms = len(queries), _squares(points)
    ids = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf, np.float32)
    ids[:, 0], far[:, 0] = start, norms[start] - 2 * queries @ points[start]
    opened = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(points)), bool)
    seen[:, start] = True
    active = np.arange(count)
    while len(active):
        waiting = np.where(opened[active], np.inf, far[active])
        pick = np.argpartition(waiting, min(wide, beam) - 1, axis=1)[:, :wide]
        live = np.take_along_axis(waiting, pick, 1) < np.inf
        going = live.any(axis=1)
        active, pick, live = active[going], pick[going], live[going]
        if not len(active):
            break
        opened[active[:, None], pick] |= live
        near = np.where(live[:, :, None], edges[ids[active[:, None], pick]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        fresh = (near >= 0) & ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        row, at = np.nonzero(fresh)
        seen[active[row], near[row, at]] = True
        cost = np.full(near.shape, np.inf, np.float32)
        cost[row, at] = norms[near[row, at]] - 2 * np.einsum("ij,ij->i", points[near[row, at]], queries[active[row]])
        all_far = np.concatenate([far[active], cost], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[active] = np.take_along_axis(all_far, best, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), best, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], np.zeros(near.shape, bool)], axis=1), best, 1)
    order = np.argsort(far, axis=1, kind="stable")
    far = np.take_along_axis(far, order, 1)
    return np.where(np.isfinite(far), np.take_along_axis(ids, order, 1), -1), far


def prune(points: np.ndarray, owners: np.ndarray, near: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Robust pruning for many vectors at once: up to `degree` diverse neighbours out of `near`.

    The closest candidate is kept, and those that it is `relaxed` times closer to than the owner
    is are dropped; then the closest of the rest, and so on. -1 marks missing neighbours.
    """
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == owners[:, None]] = -1
    rows = points[near]
    far = np.where(near >= 0, _squares(rows - points[owners][:, None]), np.inf)
    lengths = _squares(rows)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * rows @ rows.transpose(0, 2, 1)
    kept = np.full((len(owners), degree), -1)
    line = np.arange(len(owners))
    open_ = far.copy()
    for k in range(degree):
        best = open_.argmin(axis=1)
        found = open_[line, best] < np.inf
        if not found.any():
            break
        kept[found, k] = near[line, best][found]
        open_[(relaxed**2 * between[line, best] <= far) & found[:, None]] = np.inf
        open_[line, best] = np.inf
    return kept


def _link_back(points: np.ndarray, edges: np.ndarray, owners: np.ndarray, degree: int, relaxed: float) -> None:
    """Propose the reverse of every edge of `owners`, the shortest first, and prune the vectors with proposals again."""
    source, target = np.repeat(owners, degree), edges[owners].ravel()
    source, target = source[target >= 0], target[target >= 0]
    known = (edges[target] == source[:, None]).any(axis=1)
    source, target = source[~known], target[~known]
    by = np.lexsort((_squares(points[source] - points[target]), target))
    source, target = source[by], target[by]
    places = np.arange(len(target)) - np.searchsorted(target, target)
    source, target, places = (x[places < degree] for x in (source, target, places))
    changed, line = np.unique(target, return_inverse=True)
    proposed = np.full((len(changed), degree), -1)
    proposed[line, places] = source
    for part in range(0, len(changed), STEP):
        some = slice(part, part + STEP)
        edges[changed[some]] = prune(points, changed[some], np.concatenate([edges[changed[some]], proposed[some]], axis=1), degree, relaxed)


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED, seed: int = 1) -> tuple[np.ndarray, int]:
    """The edges of a graph over `points`, and the vector where searches start."""
    count = len(points)
    start = int(_squares(points - points.mean(axis=0)).argmin())
    dice = np.random.default_rng(seed)
    edges = dice.integers(0, count, (count, degree))
    edges[edges == np.arange(count)[:, None]] = -1
    group = max(STEP, -(-count // BACK_STEPS))
    for factor in (1.0, relaxed):
        order = dice.permutation(count)
        for at in range(0, count, group):
            owners = order[at : at + group]
            for some in np.split(owners, range(STEP, len(owners), STEP)):
                found, _ = beam_search(points, edges, start, points[some], beam)
                edges[some] = prune(points, some, np.concatenate([found, edges[some]], axis=1), degree, factor)
            _link_back(points, edges, owners, degree, factor)
    return edges, start


def _octave(vectors: pd.Series) -> pd.Series:
    """The power of two that is closest to each vector's length, without overflow."""
    if not len(vectors):
        return pd.Series([], dtype="int32")
    rows = matrix(vectors)
    most = np.abs(rows).max(axis=1, keepdims=True)
    return pd.Series(np.rint(np.log2(most[:, 0]) + np.log2(_squares(rows / most)) / 2).astype(np.int32))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(_squares(vectors))[:, None]


def _lift(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max()
    squares = _squares(vectors)
    lifted = np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1)
    return (lifted / np.sqrt(squares.max())).astype(np.float32)


def _build(degree: int, beam: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        edges, start = build_graph(_lift(matrix(shard["embedding"])), degree, beam)
        return shard.assign(place=range(len(shard)), edges=list(edges.astype(np.int32)), start=start)

    return run


def _search(beam: int, most: int):
    def run(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        shard = shard.sort_values("place", ignore_index=True)
        vectors, questions = matrix(shard["embedding"]), matrix(asked["embedding"])
        points, edges = _lift(vectors), np.array(shard["edges"].tolist())
        names, ids, out = asked["query_id"].to_numpy(), shard["id"].to_numpy(), []
        for at in range(0, len(questions), STEP):
            some = questions[at : at + STEP]
            level = np.pad(_unit(some), ((0, 0), (0, 1))).astype(np.float32)
            found, _ = beam_search(points, edges, int(shard["start"].iloc[0]), level, beam)
            row, column = np.nonzero(found >= 0)
            hit = found[row, column]
            score = np.einsum("ij,ij->i", vectors[hit], some[row])
            order = np.lexsort((ids[hit], -score, row))
            row, hit, score = row[order], hit[order], score[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < most
            out.append(pd.DataFrame({"query_id": names[at + row[top]], "id": ids[hit[top]], "score": score[top]}))
        return pd.concat(out)

    return run


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int = 20, shard_rows: int = SHARD_ROWS, degree: int = DEGREE, beam: int = BEAM
) -> DataFrame:
    """The `count` vectors with the largest inner product with each query, itself left out.

    `vectors` and `queries` have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id. Vectors that are
    null, zero, of an unusual length or hold null or non-finite components take no part, neither
    as candidates nor as queries. Equal vectors share one place in the graph, so a vector that
    fills a third of the table costs no more than any other.
    """
    rows = vectors.select(vectors["vec_id"].alias("vec_id"), vectors["embedding"].alias("embedding")).where(usable(F.col("embedding")))
    size = dimension(rows, "embedding")
    rows = rows.where(F.size("embedding") == size)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    members = keep(
        rows.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
        .select("vec_id", "embedding", "place", F.min("vec_id").over(Window.partitionBy("embedding")).alias("id")),
        "vector-members",
    )
    distinct = members.where("place = 1").select("id", "embedding", F.pandas_udf(_octave, "int")("embedding").alias("octave"))
    shards, dealt = 0, []
    for octave, held in distinct.groupBy("octave").count().orderBy("octave").collect():
        dealt.append((octave, shards, -(-held // shard_rows)))
        shards += dealt[-1][2]
    shards = max(1, shards)
    dealt = vectors.sparkSession.createDataFrame(dealt, "octave int, start long, parts long")
    graphs = keep(
        distinct.join(F.broadcast(dealt), "octave").select("id", "embedding", (F.col("start") + F.pmod(F.xxhash64("id"), "parts")).alias("shard"))
        .groupBy("shard").applyInPandas(_build(degree, beam // 2), "id long, embedding array<double>, shard long, place int, edges array<int>, start int"),
        "vector-graphs",
    )
    asked = queries.select(queries["vec_id"].alias("query_id"), queries["embedding"].alias("embedding")).where(usable(F.col("embedding")))
    asked = asked.where(F.size("embedding") == size).distinct()
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    served = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = served.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(_search(beam, count + 1), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(members.select("id", "vec_id"), "id").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
