"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Iterative quantisation learns rotations after which the signs of a vector's coordinates make a
balanced binary code that keeps angles. Each code is cut into substrings, and each substring
indexes a table, so two codes that differ in few bits meet in at least one. Vectors that meet are
compared on their original coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.components import connected_components
from playpulse.llm.scratch import keep
from playpulse.llm.vectors import dimension, matrix, usable

#: Vectors that the rotations are learned from at most, drawn by a hash of their id.
TRAINING_ROWS = 20_000
#: The part of near copies that may share no table entry.
MISSED = 0.001
#: Bits in a key at most, and what keeping a vector in one more table costs, counted in comparisons.
MOST_BITS, ENTRY_COST = 24, 40
#: Vectors of one table entry that are compared in one step. Larger entries are cut into blocks.
BLOCK = 2048


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation of centred vectors that brings them close to the corners of the cube."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    start, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))
    projected, turn = sample @ axes, start
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def plan_keys(centred: np.ndarray, rows: int, least_cosine: float) -> tuple[int, int]:
    """The number of tables, and of bits in their keys, for centred unit vectors and `rows` rows of a label.

    The closer vectors lie to their mean, the wider is the angle between near copies as seen from
    it, and the more of their bits differ. Of all numbers of bits, each with as many tables as it
    needs to miss no more than MISSED, the cheapest is taken. So keys grow longer with the table,
    and the vectors compared with each one stay few.
    """
    distance = max(float(np.quantile(np.linalg.norm(centred, axis=1), 0.1)), 1e-6)
    differ = 2 * np.arcsin(min(1.0, np.sqrt((1 - least_cosine) / 2) / distance)) / np.pi
    bits = np.arange(1, MOST_BITS + 1)
    tables = np.ceil(np.log(MISSED) / np.log1p(-np.maximum((1 - min(differ, 0.5)) ** bits, 1e-12)))
    best = int(np.argmin(tables * (ENTRY_COST + rows / 2.0**bits)))
    return int(tables[best]), int(bits[best])


def _codes(mean: np.ndarray, rotations: list[np.ndarray], tables: int, bits: int):
    weights = 1 << np.arange(bits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = matrix(batch["embedding"])
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                signs = np.concatenate([(unit - mean) @ r > 0 for r in rotations], axis=1)[:, : tables * bits]
                yield batch.assign(codes=list((signs.reshape(len(batch), tables, bits) @ weights).astype(np.int32)))

    return run


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a square table of links, the smallest row that it is connected with."""
    least = np.arange(len(linked))
    while True:
        new = np.where(linked, least[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(least, new)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _compare(least_cosine: float):
    """Links within each table entry. Every pair counts in the first table that it shares."""

    def entry(rows: pd.DataFrame) -> pd.DataFrame | None:
        table, first, second = (int(rows[c].iloc[0]) for c in ("table", "first", "second"))
        unit = matrix(rows["embedding"])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        if first != second:
            linked &= rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()[None, :]
        if not linked.any():
            return None
        a, b = np.nonzero(linked)
        codes = np.array(rows["codes"].tolist())
        new = np.ones(len(a), bool)
        for t in range(table):
            new &= codes[a, t] != codes[b, t]
        links = np.bincount(a[new], rows["copies"].to_numpy()[b[new]], len(rows)).astype(np.int64)
        ids = rows["id"].to_numpy()
        found = pd.DataFrame({"id": ids, "links": links, "to": ids[_components(linked)]})
        return found[linked.any(axis=1)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, names = None, ["label", "table", "code", "first", "second"]
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rest[names].to_numpy()
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = [entry(rest.iloc[a:b]) for a, b in zip([0, *edges[:-1]], edges) if b - a > 1]
            yield from (f for f in found if f is not None)
            rest = rest.iloc[edges[-1] :].reset_index(drop=True) if len(edges) else rest
        if rest is not None and len(rest) > 1 and (last := entry(rest)) is not None:
            yield last

    return run


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least `least_cosine`.

    `vectors` has vec_id, embedding and label. Returns one row per input row: vec_id, n_links
    (other rows linked directly), component_id (the smallest vec_id that links lead to) and kept
    (whether that is the row's own). Rows without a label, and vectors that are null, zero, of an
    unusual length or hold null or non-finite components, are linked with nothing.

    Equal vectors count as one, with their number of copies.
    """
    rows = vectors.select(vectors["vec_id"].alias("vec_id"), vectors["embedding"].alias("embedding"), vectors["label"].alias("label"))
    valid = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    size = dimension(valid, "embedding")
    distinct = keep(
        valid.where(F.size("embedding") == size).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    total = distinct.count()
    drawn = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1, TRAINING_ROWS / max(1, total))))
    sample = matrix(drawn.select("id", "embedding").limit(2 * TRAINING_ROWS).toPandas().sort_values("id")["embedding"])
    if total:
        sample = sample if len(sample) else np.eye(size)
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        mean = sample.mean(axis=0)
        largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
        tables, bits = plan_keys(sample - mean, largest, least_cosine)
        rotations = [learn_rotation(sample - mean, seed) for seed in range(-(-tables * bits // size))]
    else:
        tables, bits, mean, rotations = 1, 1, np.zeros(1), [np.zeros((1, 1))]
    coded = keep(distinct.mapInPandas(_codes(mean, rotations, tables, bits), "label int, embedding array<double>, id long, copies long, codes array<int>"), "codes")

    keys = coded.select("id", "label", F.posexplode("codes").alias("table", "code"))
    entry = ["label", "table", "code"]
    shared = keys.groupBy(*entry).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    met = keys.join(shared, entry).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "id", *entry, "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    steps = [*entry, "first", "second"]
    compared = met.join(coded.select("id", "embedding", "copies", "codes"), "id").repartition(*steps).sortWithinPartitions(*steps)
    found = keep(compared.mapInPandas(_compare(least_cosine), "id long, links long, to long"), "vector-links")

    groups = connected_components(found.select("id", "to").distinct())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        rows.join(named, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
