"""Collocations: phrases whose words stand together more often than chance, by prefix-free parsing.

Texts are cut into chunks at places that their words choose: wherever the hash of the last few words
hits a target, a chunk ends, and the next one begins with those same words. Repeated text therefore
gives repeated chunks, which are stored once with their number. All counting happens inside the
distinct chunks, weighted by that number. Neighbouring chunks share just so many words that every
phrase lies whole in one of them, and a phrase that lies in the shared words counts in the later one.

Phrases are counted by growing length. Only those whose shorter parts are frequent can be frequent,
so a table of bits from the length before rules most others out. What is left is counted as text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.hash_filter import HashFilter, deal, frequent, in_steps, part_power, slices, totals
from playpulse.llm.scratch import keep
from playpulse.llm.words import CHUNK_BYTES, Words, chunks, hash_words, mix

#: One in so many places ends a chunk.
CHUNK_WORDS = 64
#: Bytes of text or chunks that a task counts before it passes the sums on.
STEP_BYTES = 3 << 20
#: A part that makes up at least one in so many words is looked up in a broadcast table, which
#: holds no more than that many phrases of each length.
HEAVY = 10_000
UNKNOWN_LANGUAGE = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_APART = _BREAKS.copy()
_APART[[*b" \t"]] = True


def _parse(most: int, chunk_words: int):
    shared = most - 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_steps(batches, "text", STEP_BYTES):
            found: Counter = Counter()
            langs = iter(batch["lang"])
            for part in chunks(batch["text"]):
                words = hash_words(part, _APART)
                window = np.zeros(max(0, len(words.hashes) - shared + 1), np.uint64)
                for i in range(shared):
                    window = mix(window * np.uint64(3) + words.hashes[i : i + len(window)])
                ends = np.flatnonzero(window % np.uint64(chunk_words) == 0) + shared  # after the window's last word
                data, starts, stops = words.data.tobytes(), words.starts, words.ends
                # `langs` comes last: zip takes one from every iterator before the one that ends.
                for a, b, lang in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), langs):
                    if a == b:
                        continue
                    cuts = ends[np.searchsorted(ends, a + shared, "right") : np.searchsorted(ends, b)]
                    begins = [int(starts[a]), *starts[cuts - shared].tolist()]
                    for x, y in zip(begins, stops[cuts - 1].tolist()):
                        found[lang, False, data[x:y]] += 1
                    found[lang, True, data[begins[-1] : int(stops[b - 1])]] += 1
            rows = [(*key, n) for key, n in found.items()]
            yield pd.DataFrame(rows, columns=["lang", "closing", "chunk", "n"])

    return run


def dictionary(documents: DataFrame, most: int) -> DataFrame:
    """The distinct chunks of all texts with the number of their occurrences.

    `closing` chunks end their text; the last `most` - 1 words of all others begin the next chunk.
    """
    texts = documents.select(F.coalesce(documents["lang"], F.lit(UNKNOWN_LANGUAGE)).alias("lang"), documents["text"].alias("text"))
    parsed = texts.mapInPandas(_parse(most, CHUNK_WORDS), "lang string, closing boolean, chunk binary, n long")
    return parsed.groupBy("lang", "closing", "chunk").agg(F.sum("n").alias("n"))


class _Phrases:
    """The phrases in some chunks: their hashes by length, and which of them count here."""

    def __init__(self, batch: pd.DataFrame, most: int) -> None:
        self.words: Words = hash_words(batch["chunk"].tolist(), _APART)
        bounds, starts = self.words.bounds, self.words.starts
        held = np.diff(bounds)
        self.row = np.repeat(np.arange(len(batch)), held)
        self.weight = batch["n"].to_numpy(np.int64)[self.row]
        place = np.arange(len(self.row)) - bounds[:-1][self.row]
        shared = np.where(batch["closing"].to_numpy(bool), 0, most - 1)
        self.own = place < (held - shared)[self.row]
        breaks = np.cumsum(_BREAKS[self.words.data])[starts]
        self.follows = np.append(False, (self.row[1:] == self.row[:-1]) & (breaks[1:] == breaks[:-1])) if len(starts) else np.zeros(0, bool)
        which, names = pd.factorize(batch["lang"])
        seeds = np.frombuffer(b"".join(blake2b(n.encode(), digest_size=8).digest() for n in names), np.uint64)
        self.hashes = [mix(self.words.hashes + seeds[which][self.row])]
        self.whole = [np.ones(len(self.row), bool)]

    def grow(self, known: HashFilter) -> None:
        """Phrases of one more word, if both parts that lack one word are known to be frequent."""
        n = len(self.hashes)
        last, whole = self.hashes[-1], self.whole[-1] & known.has(self.hashes[-1])
        size = max(0, len(self.row) - n)
        longer = np.zeros(len(self.row), np.uint64)
        longer[:size] = mix(last[:size] * np.uint64(3) + self.words.hashes[n:])
        there = np.zeros(len(self.row), bool)
        there[:size] = whole[:size] & whole[1 : 1 + size] & self.follows[n:]
        self.hashes.append(longer)
        self.whole.append(there)


def _count_hashes(most: int, filters, power: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_steps(batches, "chunk", STEP_BYTES):
            found, weights = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for piece in slices(batch, "chunk", CHUNK_BYTES):
                phrases = _Phrases(piece, most)
                for known in filters.value:
                    phrases.grow(known)
                some = phrases.whole[-1] & phrases.own
                found.append(phrases.hashes[-1][some])
                weights.append(phrases.weight[some])
            hashes, counts, _ = totals(np.concatenate(found), np.concatenate(weights))
            counts = np.minimum(counts, 0xFFFFFFFF).astype("<u4")
            rows = [(part, slots, counts[at].tobytes()) for part, at, slots in deal(hashes, power)]
            yield pd.DataFrame(rows, columns=["part", "slots", "counts"])

    return run


def _count_texts(most: int, filters):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_steps(batches, "chunk", STEP_BYTES):
            data, size, words, found = [], 0, [], [[] for _ in range(most)]
            for piece in slices(batch, "chunk", CHUNK_BYTES):
                phrases = _Phrases(piece, most)
                words.append(np.bincount(phrases.row, phrases.weight * phrases.own, len(piece)).astype(np.int64))
                for n, known in enumerate(filters.value):
                    some = np.flatnonzero(phrases.whole[-1] & phrases.own & known.has(phrases.hashes[-1]))
                    places = size + phrases.words.starts[some], size + phrases.words.ends[some + n]
                    found[n].append((phrases.hashes[-1][some], phrases.weight[some], *places, piece.index[phrases.row[some]]))
                    if n + 1 < most:
                        phrases.grow(known)
                data.append(phrases.words.data.tobytes())
                size += len(data[-1])
            if not data:
                continue
            text, langs = b"".join(data), batch["lang"].to_numpy()
            sums = pd.Series(np.concatenate(words)).groupby(langs).sum()
            yield pd.DataFrame({"lang": sums.index, "phrase": "", "words": 0, "n": sums.to_numpy()})
            for n, parts in enumerate(found, 1):
                hashes, weights, starts, ends, rows = map(np.concatenate, zip(*parts))
                _, counts, first = totals(hashes, weights)
                phrase = [b" ".join(text[a:b].split()).decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pd.DataFrame({"lang": langs[rows[first]], "phrase": phrase, "words": n, "n": counts})

    return run


def phrase_counts(documents: DataFrame, most: int = 3, least: int = 10) -> DataFrame:
    """Phrases of up to `most` words that occur at least `least` times in texts of one language.

    Returns lang, phrase, words and n. The empty phrase, with no words, has the number of all words
    of the language. Texts end phrases, and so do . , ; : ! ? and line ends.
    """
    power = part_power(documents)
    stored = keep(dictionary(documents, most), "phrase-chunks")
    share = documents.sparkSession.sparkContext.broadcast
    filters: list[HashFilter] = []
    for _ in range(most):
        packed = stored.mapInPandas(_count_hashes(most, share(filters), power), "part int, slots binary, counts binary")
        filters.append(frequent(packed, power, least))
    counted = stored.mapInPandas(_count_texts(most, share(filters)), "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _with_count(rows: DataFrame, part: str, name: str, counts: DataFrame, heavy: DataFrame) -> DataFrame:
    """Add the count of the phrase in column `part`. Very frequent ones don't go through a shuffle."""
    named = lambda table: table.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    tried = rows.join(F.broadcast(named(heavy)), ["lang", part], "left")
    rest = tried.where(F.col(name).isNull()).drop(name).join(named(counts).hint("merge"), ["lang", part])
    return tried.where(F.col(name).isNotNull()).unionByName(rest)


def collocations(documents: DataFrame, most: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of two to `most` words of each language whose words stand together most often.

    `documents` has text and lang; a null text is empty, a null lang `und`. Only A-Z are
    lower-cased. A phrase is cut in two after its first words. With a, l and r occurrences of the
    whole, the first and the second part, the cut scores floor(1,000,000 a² / (l r)), and the
    phrase has its lowest score (ties: the earliest cut). A phrase is left out if a longer one that
    contains it occurs at least `share` % as often. Returns lang, rank, phrase, a, l, r, n (all words
    of the language) and score. Repeated rows count again; an empty table gives no phrases.
    """
    counts = keep(phrase_counts(documents, most, least), "phrase-counts")
    words = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    every = words.agg(F.sum("all_words")).first()[0] or 0
    heavy = counts.where((F.col("words") > 0) & (F.col("words") < most) & (F.col("n") * HEAVY >= every))
    longer = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) as first", "substring_index(phrase, ' ', k - words) as rest"
    )
    cuts = _with_count(_with_count(cuts, "first", "l", counts, heavy), "rest", "r", counts, heavy)
    wide = "cast({} as decimal(16,0))".format
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = (
        longer.where("words >= 3").withColumn("w", F.split("phrase", " "))
        .select("lang", "a", F.explode(F.expr(
            "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))"
        )).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    )
    kept = scored.join(inner.hint("merge"), ["lang", "phrase"], "left").where(F.expr(f"within is null or 100 * within < {share} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"
    )
