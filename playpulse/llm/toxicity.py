"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A sentence's chance of being toxic is a logistic function of its words and their stems, the first
few bytes, since insults inflect. A document is toxic if any
sentence is, so its chance is the noisy-or of its sentences' chances, with a leak for labels that
no sentence explains. Training sees document labels only, yet learns which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.words import NO_LETTER, Words, chunks, hash_words

#: The chance from which a document counts as toxic.
TOXIC = 0.3
#: Labelled documents that a model learns from at most, drawn by a hash of their id.
TRAINING_ROWS = 6_000
#: Bytes of a word that make its stems.
STEMS = (4, 6)
#: A word or stem takes part if this many training documents have it and if it is this much more
#: frequent, as a log ratio, in toxic ones.
LEAST_DOCUMENTS = 4
LEAST_ODDS = 1.0
#: Least log odds of a label that no sentence explains.
LEAST_LEAK = float(np.log(0.01 / 0.99))
#: Log-likelihood that a unit of weight has to earn. A word seen in a few mislabelled documents
#: doesn't; the leak explains those.
PENALTY = 0.3

_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True


@dataclass
class ToxicityModel:
    """Words and stems that count, as sorted 32-bit hashes, with their weights. All others weigh 0."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.weights[at], 0.0) if len(self.words) else np.zeros(len(hashes))


def _parts(words: Words) -> np.ndarray:
    """Hashes of every word and its stems, one after the other: PARTS for each word."""
    columns = [words.hashes, *(words.stems(size) + np.uint64(size) for size in STEMS)]
    return (np.stack(columns, axis=1).ravel() >> np.uint64(32)).astype(np.uint32)


PARTS = 1 + len(STEMS)


def _sentences(words: Words) -> np.ndarray:
    """Index of the first word of each sentence; a text's first word starts one too."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    stops = np.cumsum(_STOP[words.data], dtype=np.int64)[words.starts]
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return np.flatnonzero(np.diff(stops, prepend=-1) | np.diff(text, prepend=-1))


def _log_clean(model: ToxicityModel, hashes: np.ndarray, sentences: np.ndarray) -> np.ndarray:
    """Per sentence, the log of the chance that it isn't toxic."""
    if not len(sentences):
        return np.zeros(0)
    return -np.logaddexp(0, np.add.reduceat(model.weigh(hashes), sentences * PARTS) + model.bias)


def score_texts(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Each whole text's chance of being labelled toxic; a null or empty text has the leak alone."""
    out = []
    for part in chunks(texts):
        words = hash_words(part, NO_LETTER)
        sentences = _sentences(words)
        logs = np.concatenate([[0.0], np.cumsum(_log_clean(model, _parts(words), sentences))])
        ends = np.searchsorted(sentences, words.bounds)
        out.append(1 - (1 - model.leak) * np.exp(np.minimum(0, logs[ends[1:]] - logs[ends[:-1]])))
    return np.concatenate(out) if out else np.zeros(0)


def fit(features: list[np.ndarray], sentences: list[np.ndarray], toxic: np.ndarray, rounds: int = 150) -> ToxicityModel:
    """Maximise the likelihood of document labels, with a penalty on large weights.

    `features` has the hashed words and stems of each document, `sentences` the indices at which
    its sentences start. Without any toxic or any clean document the model scores every text alike.
    """
    rate = float(toxic.mean()) if len(toxic) else 0.0
    model = ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -np.inf, rate)
    kept = [i for i, f in enumerate(features) if len(f)]
    if not 0 < rate < 1 or not kept:
        return model
    document = np.concatenate([np.full(len(sentences[i]), n) for n, i in enumerate(kept)])
    y = toxic[kept].astype(bool)
    once = [np.unique(features[i]) for i in kept]
    names, seen = np.unique(np.concatenate(once), return_counts=True)
    names, seen = names[seen >= LEAST_DOCUMENTS], seen[seen >= LEAST_DOCUMENTS]
    if not len(names) or y.all() or not y.any():
        return model
    bad = np.concatenate([u for u, t in zip(once, y) if t])
    at = np.minimum(np.searchsorted(names, bad), len(names) - 1)
    bad = np.bincount(at[names[at] == bad], minlength=len(names))

    # Start from each word's own log odds: from 0, words that share documents with a word found
    # earlier would never be learned.
    odds = np.log((bad + 0.5) / (y.sum() + 1)) - np.log((seen - bad + 0.5) / ((~y).sum() + 1))
    names, odds = names[odds >= LEAST_ODDS], odds[odds >= LEAST_ODDS]
    if not len(names):
        return model
    found, count = [], 0
    for i in kept:
        at = np.minimum(np.searchsorted(names, features[i]), len(names) - 1)
        used = np.flatnonzero(names[at] == features[i])
        found.append((at[used], count + np.searchsorted(sentences[i], used, "right") - 1))
        count += len(sentences[i])
    words, sentence = (np.concatenate(part) for part in zip(*found))
    theta = np.append(odds, [0.0, 0.0])
    theta[-2], theta[-1] = -6.0, np.log(0.02 / 0.98)  # bias of a sentence, log odds of the leak
    speed, scale = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        raw = np.bincount(sentence, theta[words], count) + theta[-2]
        chance = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        leak = 1 / (1 + np.exp(-theta[-1]))
        clean = (1 - leak) * np.exp(-np.bincount(document, np.logaddexp(0, raw), len(kept)))
        pull = np.where(y, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[document] * chance
        gradient = np.concatenate([np.bincount(words, slope[sentence], len(names)), [slope.sum(), (pull * leak).sum()]])
        gradient[:-2] += PENALTY * np.sign(theta[:-2])
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        theta -= 0.15 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-3)
        theta[:-2] = np.maximum(theta[:-2], 0)  # no word makes an insult harmless
        theta[-1] = max(theta[-1], LEAST_LEAK)
    counts = np.abs(theta[:-2]) >= 0.5
    return ToxicityModel(names[counts], theta[:-2][counts], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1]))))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = hash_words(next(chunks([text])), NO_LETTER)
            rows.append((_parts(words).tobytes(), (_sentences(words) * PARTS).astype(np.int32).tobytes()))
        yield pd.DataFrame({"toxic": batch["toxic"], "words": [r[0] for r in rows], "sentences": [r[1] for r in rows]})


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from `labelled` (doc_id, text, toxic 0/1). Rows without a label are left out.

    At most `rows` documents are used, so that the model is fitted on the driver whatever the
    size of the corpus.
    """
    known = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    total = known.count()
    if total > rows:
        share = int((1 << 30) * rows / total)
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    found = known.mapInPandas(_features, "toxic int, words binary, sentences binary").limit(rows + rows // 10).collect()
    found.sort(key=lambda r: (r[1], r[0]))  # the sum of the same numbers in the same order
    return fit([np.frombuffer(r[1], np.uint32) for r in found], [np.frombuffer(r[2], np.int32) for r in found], np.array([r[0] for r in found]))


def chance(text: Column, model: ToxicityModel) -> Column:
    """Each text's chance of being labelled toxic, as a column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(shared.value, texts.tolist()))

    return run(text)


def offending_sentences(documents: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The sentences that make documents toxic: doc_id, start and end (in UTF-8 bytes), score.

    A sentence runs from its first word to the end of its last. Only those with a chance of at
    least `least` are returned; null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = hash_words(next(chunks([text])), NO_LETTER)
                sentences = _sentences(words)
                chance = 1 - np.exp(_log_clean(shared.value, _parts(words), sentences))
                last = np.append(sentences[1:], len(words.starts)) - 1
                hit = np.flatnonzero(chance >= least)
                if len(hit):
                    yield pd.DataFrame({"doc_id": doc_id, "start": words.starts[sentences[hit]] - 1, "end": words.ends[last[hit]] - 1, "score": chance[hit]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, start long, end long, score double")
