"""Near-duplicate texts by MinHash with tensored banding.

Each text's shingle set is reduced to two small collections of hashes, `left` and `right`, each
hash made of a few minhashes. Every pair of one left and one right hash is the key of a table, so
2 x `halves` hashes serve halves x halves tables, and the number of minhashes grows with the square
root of the number of tables. Texts that share a key are compared on their full shingle sets.

Each text is compared with the first one of its table entries. Where that leaves an entry in several
groups, its texts are compared with all others that can be as much alike: two sets that overlap enough
share one of their rarest shingles, so only texts that do are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.components import connected_components
from playpulse.llm.scratch import keep
from playpulse.llm.words import encode, mix, shingle_sets

#: Hashes on each side, and minhashes in each. Two texts that are 80 % alike share one of the
#: 10 x 10 keys with a chance of 99.8 %, two that are 20 % alike with one of 0.6 %.
HALVES = 10
MINHASHES = 3
#: Texts at most, about, that tell which shingles are common, and common shingles remembered. They
#: decide how many texts are compared, not which links are found.
SAMPLE_TEXTS = 20_000
COMMON = 1 << 20


def _signatures(width: int, halves: int, minhashes: int):
    factors = np.random.default_rng(5).integers(1, 1 << 63, (2 * halves * minhashes, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    least = np.full((len(factors), 1), np.iinfo(np.uint64).max, np.uint64)
                    for at in range(0, len(shingles), 4096):
                        least = np.minimum(least, (shingles[at : at + 4096] * factors).min(axis=1, keepdims=True))
                    key = np.zeros(2 * halves, np.uint64)
                    for column in least.reshape(2 * halves, minhashes).T:
                        key = mix(key * np.uint64(3) + column)
                    keys.append(key.view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            yield pd.DataFrame(
                {"id": batch["id"], "n_shingles": sizes, "digest": digests, "left": [k[:halves] for k in keys], "right": [k[halves:] for k in keys]}
            )

    return run


def _shingles(text: str | None, width: int) -> set:
    words = encode(text).split()
    return set(zip(*(words[i:] for i in range(width)))) if len(words) >= width else {tuple(words)} if words else set()


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, ours = None, set()
        for batch in batches:
            alike = []
            for b, text_b, text_a in zip(batch["b"], batch["text_b"], batch["text_a"]):
                if b != last:
                    last, ours = b, _shingles(text_b, width)
                theirs = _shingles(text_a, width)
                both = len(ours & theirs)
                alike.append(100 * both >= percent * (len(ours) + len(theirs) - both))
            yield batch.loc[alike, ["a", "b"]]

    return run


def candidates(sets: DataFrame) -> DataFrame:
    """Texts that share a key: `a`, and the first text of their table entry `b`."""
    left = sets.select("id", "right", F.posexplode("left").alias("i", "l"))
    keys = left.select("id", "i", "l", F.posexplode("right").alias("j", "r")).select("id", F.xxhash64("i", "l", "j", "r").alias("key"))
    return keys.select(F.col("id").alias("a"), F.min("id").over(Window.partitionBy("key")).alias("b")).where("a <> b").distinct()


def _all_shingles(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"shingle": np.concatenate(list(shingle_sets(batch["text"], width))).view(np.int64)})

    return run


def _rarest(width: int, percent: int, common: np.ndarray, counts: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found = [], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(batch["text"], width):
                shingles = shingles.view(np.int64)
                at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                # Shingles come in the order of their hashes, which decides between equally common ones.
                order = np.argsort(np.where(common[at] == shingles, counts[at], 0), kind="stable")
                sizes.append(len(shingles))
                found.append(shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]])
            kept = np.array([len(f) for f in found[1:]], np.int64)
            row = np.repeat(np.arange(len(kept)), kept)
            size = np.array(sizes, np.int64)[row]
            place = np.arange(len(row)) - np.repeat(np.cumsum(kept) - kept, kept)
            yield pd.DataFrame({"shingle": np.concatenate(found), "id": batch["id"].to_numpy()[row], "size": size, "rest": size - place})

    return run


def rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each text, of which two texts that are `percent` alike share one.

    Rarer ones come first in an order that all texts follow. `size` counts a text's shingles and
    `rest` those from this one on, so texts whose first shared shingle it is have no more than the
    smaller `rest` in common.
    """
    share = min(1, SAMPLE_TEXTS / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * share)).select("text")
    often = drawn.mapInPandas(_all_shingles(width), "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    often = often.where("n > 2").orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas().sort_values("shingle")
    common, counts = (often[c].to_numpy(np.int64) if len(often) else np.zeros(1, np.int64) for c in ("shingle", "n"))
    return texts.select("id", "text").mapInPandas(_rarest(width, percent, common, counts), "shingle long, id long, size long, rest long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, halves: int = HALVES, minhashes: int = MINHASHES) -> DataFrame:
    """Group texts whose sets of `width`-word shingles overlap by at least `percent` of their union.

    `documents` has doc_id and text. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept (whether that is the row's
    own). A text with fewer words than `width` has one shingle, all its words; a text without
    words, or a null one, has none and is linked with nothing.

    Texts with equal sets count as one from the start, so a large group of copies costs no more
    than its rows. All texts of a table entry that links don't join otherwise are compared.
    """
    texts = documents.select(documents["doc_id"].alias("id"), documents["text"].alias("text"))
    signed = keep(
        texts.mapInPandas(_signatures(width, halves, minhashes), "id long, n_shingles long, digest binary, left array<long>, right array<long>"),
        "shingle-sets",
    )
    sets = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("left").alias("left"), F.first("right").alias("right"))
    found = keep(candidates(sets), "candidates")
    named = found.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # How many texts have candidates depends on the data, so none of these joins may broadcast.
    compared = keep(texts.join(named.hint("merge"), "id"), "compared-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        a = compared.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        b = compared.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        return pairs.join(a.hint("merge"), "a").join(b.hint("merge"), "b").select("a", "b", "text_a", "text_b").mapInPandas(_confirm(width, percent), "a long, b long")

    links = keep(confirm(found), "links")
    groups = connected_components(links)

    def grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
        joined = rows.join(groups.hint("merge"), F.col("id") == F.col("node"), "left")
        return joined.select(*rows.columns, F.coalesce("component", "id").alias("component"))

    # Texts that met the same first text but aren't in one group yet.
    met = grouped(found.select(F.col("a").alias("id"), "b"), groups)
    apart = met.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("b")
    open_texts = keep(compared.join(met.join(apart.hint("merge"), "b").select("id").distinct().hint("merge"), "id"), "open-texts")
    rare = grouped(rare_shingles(open_texts, width, percent), groups)
    same = Window.partitionBy("shingle")
    shared = keep(
        rare.withColumn("first", F.min(F.struct("id", "size", "rest", "component")).over(same))
        .withColumn("last", F.max("component").over(same)).withColumn("least", F.min("component").over(same))
        .where("least <> last").select("shingle", "id", "size", "rest", "component", "first"),
        "shared-shingles",
    )
    # Again with the first text of each shingle, which joins most of those alike, then all with all.
    enough = f"{100 + percent} * least({{0}}rest, {{1}}rest) >= {percent} * ({{0}}size + {{1}}size)"
    tried = keep(
        shared.where("component <> first.component").where(enough.format("", "first.")).select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct(),
        "first-pairs",
    )
    links = keep(links.unionByName(confirm(tried)), "links")
    groups = connected_components(links)
    shared = grouped(shared.select("shingle", "id", "size", "rest"), groups)
    pairs = (
        shared.alias("x").join(shared.where(f"{100 + percent} * rest >= {2 * percent} * size").alias("y").hint("merge"), "shingle")
        .where("x.component <> y.component and (x.size > y.size or x.size = y.size and x.id > y.id)").where(enough.format("x.", "y."))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    )
    pairs = pairs.join(tried.unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b"))).hint("merge"), ["a", "b"], "left_anti")
    groups = connected_components(links.unionByName(confirm(pairs)))
    named = sets.select("digest", "id").join(groups, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (
        signed.select("id", "n_shingles", "digest").join(named, "digest", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
