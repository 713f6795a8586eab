"""Spelling variants: words one letter apart, grouped round the most common spelling.

The vocabulary is searched with a bit-sliced index. For each position and letter, one bit per word
tells whether the word has that letter there. Reading a word letter by letter, a few operations on
whole rows of bits keep the words that agree so far, and those that agree but for one replaced,
added or missing letter, for which the positions are shifted by one.

Two words that are one letter apart share the first or the second half of the shorter one, so words
are indexed together with those that share a half, in tables of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.scratch import keep

#: What words are made of, once A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Entries of a table on average, and at most: larger ones are cut into blocks that are compared in pairs.
TABLE_WORDS, BLOCK_WORDS = 4096, 16_384
#: Distinct words that a task counts before it passes them on, and words looked up in one step.
HELD_WORDS, STEP = 1_000_000, 1024


def _count(pattern: re.Pattern):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if isinstance(text, str):
                    found.update(pattern.findall(text.encode("utf-8", "replace").lower().decode()))
            if len(found) > HELD_WORDS:
                yield pd.DataFrame(found.items(), columns=["word", "n"])
                found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    return run


def count_words(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of at least `shortest` letters that occur `least` times or more: word, n.

    A word is a run of letters as long as possible. Only A-Z are lower-cased; null texts have none.
    """
    found = documents.select("text").mapInPandas(_count(re.compile(f"[{LETTERS}]{{{shortest},}}")), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def one_apart(queries: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which words differ by exactly one letter added, missing or replaced from each query.

    `queries` are letter numbers of equal length; `words` are padded with -1 and one letter longer.
    Returns a table of truth values, one row per query.
    """
    length, width = queries.shape[1], -(-len(words) // 64) * 8
    letters = int(max(queries.max(), words.max())) + 1

    def packed(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), width), np.uint8)
        bits = np.packbits(rows, axis=1, bitorder="little")
        out[:, : bits.shape[1]] = bits
        return out.view(np.uint64)

    numbers = np.arange(letters)[:, None]
    before, here = None, packed(words[:, 0][None, :] == numbers)
    every = np.full((len(queries), width // 8), ~np.uint64(0))
    same, added, replaced, missing = every, every, np.zeros_like(every), np.zeros_like(every)
    for i in range(length):
        after = packed(words[:, i + 1][None, :] == numbers)
        letter = queries[:, i]
        fits = here[letter]
        missing = same if before is None else (missing & before[letter]) | same
        replaced = (replaced & fits) | (same & ~fits)
        same = same & fits
        added = (added & after[letter]) | same
        before, here = here, after
    sizes = packed(lengths[None, :] == np.array([[length - 1], [length], [length + 1]]))
    found = (missing & sizes[0]) | (replaced & sizes[1]) | (added & sizes[2])
    return np.unpackbits(found.view(np.uint8), axis=1, count=len(words), bitorder="little").astype(bool)


def _search(table: pd.DataFrame) -> pd.DataFrame:
    """Per asking word of one table: how many words are near by the half that it shares here, and the best."""
    table = table.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, size = table["word"].to_numpy(), table["size"].to_numpy()
    half, shared, second = table["half"].to_numpy(), table["shared"].to_numpy(), table["second"].to_numpy(bool)
    first = pd.factorize(pd.Series([w[: m // 2] for w, m in zip(words, shared)], dtype=object))[0]
    asks, told, letters = table["asks"].to_numpy(bool), table["told"].to_numpy(bool), {}
    pairs = [np.zeros((2, 0), np.int64)]
    for length in np.unique(size[asks]).tolist():
        mine, others = np.flatnonzero(asks & (size == length)), np.flatnonzero(told & (abs(size - length) <= 1))
        if not len(others):
            continue
        matrix = np.full((len(others), length + 1), -1)
        for row, i in enumerate(others.tolist()):
            matrix[row, : size[i]] = [letters.setdefault(c, len(letters)) for c in words[i]]
        for at in range(0, len(mine), STEP):
            some = mine[at : at + STEP]
            asked = np.array([[letters.setdefault(c, len(letters)) for c in words[i]] for i in some.tolist()])
            q, w = np.nonzero(one_apart(asked, matrix, size[others]))
            pairs.append(np.stack([some[q], others[w]]))
    a, b = np.concatenate(pairs, axis=1)
    # A pair that shares both halves counts where it shares the first one.
    here = (half[a] == half[b]) & (shared[a] == np.minimum(size[a], size[b])) & ~(second[a] & (first[a] == first[b]))
    a, b = a[here], b[here]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    start = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.zeros(0, np.int64)
    return pd.DataFrame({
        "word": words[a[start]], "n_near": np.diff(np.append(start, len(a))), "form_n": table["n"].to_numpy()[b[start]], "form": words[b[start]],
    })


def near_words(words: DataFrame) -> DataFrame:
    """Words that have others one letter apart: word, n_near (their number), form and form_n (the most common one).

    `words` has word and n, each word once. Equally common words come in code-point order.
    """
    size = F.length("word")
    tables = max(1, round(words.count() * 4 / TABLE_WORDS))
    halves = words.select("word", "n", size.alias("size"), F.explode(F.array(size, size - 1)).alias("shared"))
    halves = halves.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("second"))
    cut = F.floor(F.col("shared") / 2).cast("int")
    text = F.when(F.col("second"), F.expr("right(word, shared - int(floor(shared / 2)))")).otherwise(F.substring("word", F.lit(1), cut))
    halves = keep(halves.withColumn("half", F.xxhash64("shared", "second", text)).withColumn("table", F.pmod("half", F.lit(tables))), "word-halves")
    held = halves.groupBy("table").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("blocks"))
    placed = halves.join(held, "table").withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = placed.select("*", F.explode(F.expr(
        "if(own = other, array(struct(own as asking, own as asked, true as asks, true as told)), "
        "array(struct(own as asking, other as asked, true as asks, false as told), struct(other as asking, own as asked, false as asks, true as told)))"
    )).alias("m")).select("word", "n", "size", "shared", "second", "half", "table", "m.*")
    found = met.groupBy("table", "asking", "asked").applyInPandas(_search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def follow(links: DataFrame) -> DataFrame:
    """Where the links from each word end: word, root. `links` has word and form, without circles.

    Each round doubles the number of links followed.
    """
    ends = keep(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = keep(ends.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        ends = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return ends


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Group the words of `text` by spelling.

    Returns one row per word (see `count_words`): word, n, n_near (other words one letter apart),
    form (the most common of them, if it is at least `times` as common as the word; else null),
    form_n, and root (where following forms ends; the word itself if it has none). Repeated rows
    count again; an empty table has no words.
    """
    words = keep(count_words(documents, shortest, least), "words")
    near = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= times * F.col("n")
    named = keep(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")
    ), "near-words")
    roots = follow(named.where("form is not null"))
    return named.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
