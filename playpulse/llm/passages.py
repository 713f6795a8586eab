"""Passages that repeat across documents, found with a logarithmic family of suffix arrays.

Every batch of documents gets a sparse suffix array: sorted 32-bit fingerprints of how suffixes
begin, at places that the text itself chooses. Any `length` equal bytes choose the same place, so
no match that long is missed. The new array is scanned side by side with the arrays of earlier
batches, which tells the beginnings that occur in several texts. Then arrays of equal rank merge, so
that n batches leave at most log2(n) arrays, and every entry is rewritten at most log2(n) times.

Shared beginnings only propose matches. The text round them is gathered by beginning, and every
string of `length` bytes in it is compared with the same string in other documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.hash_filter import HashFilter, deal, frequent, in_steps, pack, part_power, slice_of, totals, unpack
from playpulse.llm.scratch import keep
from playpulse.llm.words import hash_places, mix
from playpulse.plans.storage import is_complete, list_dirs

#: Bytes whose hash chooses a place, a third of the length of a match at most.
BEGINNING = 16
_PLACE = np.uint64(0xFFFFFFFF)
#: Bytes of text that one numpy step handles. A longer text makes a step of its own.
CHUNK_BYTES = 1 << 18
#: Bytes of text that a task handles in one step, and strings compared in one.
STEP_BYTES, STEP = 1 << 21, 1 << 15


#: Tasks that compare text, for each part of the suffix arrays; a power of two.
FINER = 3
#: What tells a span: its document's id, a hash of the text, and the bytes from start to stop.
SPAN = ["doc", "mark", "start", "stop"]


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    part: list[bytes] = []
    size = 0
    for text in texts:
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if part and size + len(data) > CHUNK_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield part


@dataclass
class _Stretches:
    """Neighbouring strings that choose the same suffix: one entry for each such stretch."""

    text: np.ndarray  # the text's number
    first: np.ndarray  # where the first string begins
    strings: np.ndarray
    chosen: np.ndarray  # a hash of the bytes at the chosen place
    keys: np.ndarray  # fingerprints of the suffixes that begin there and a little before
    there: np.ndarray  # which of them lie within the text


def _stretches(texts: list[bytes], data: np.ndarray, length: int) -> _Stretches:
    """Each string of `length` bytes chooses the place inside it where the bytes have the smallest hash.

    Besides those bytes, an equal string elsewhere shares at least half of the others before or
    after them. So one of two longer suffixes, from a little before the place or from the place
    itself, occurs in both texts.
    """
    size = min(BEGINNING, length // 3)
    more = -(-(length - size) // 2)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts, strings = np.cumsum(sizes) - sizes, sizes - length + 1
    named = np.flatnonzero(strings > 0)
    if not len(named):
        none = np.zeros(0, np.int64)
        return _Stretches(none, none, none, none.astype(np.uint64), np.zeros((2, 0), np.uint64), np.zeros((2, 0), bool))
    starts, strings = starts[named], strings[named]
    hashes = hash_places(data, size)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes, the first place
    width, done = length - size + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    edge = np.zeros(len(least) + 1, np.int8)
    edge[starts] += 1
    edge[starts + strings] -= 1
    valid = np.cumsum(edge[:-1], dtype=np.int8) > 0
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    at = np.searchsorted(starts, first, "right") - 1
    stop = np.minimum(np.append(first[1:], len(least)), (starts + strings)[at])
    place = (least[first] & _PLACE).astype(np.int64)
    suffix = np.stack([place, place - more])
    there = np.stack([place + size + more < (starts + strings)[at] + length, place - more >= starts[at]])
    keys = hash_places(data, size + more)[np.where(there, suffix, 0)]
    return _Stretches(named[at], first, stop - first, hashes[place], keys, there)


def _arrays(length: int, power: int):
    """The suffix arrays of some texts by part, with the number of texts (2 for more) at each entry."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_steps(batches, "text", STEP_BYTES):
            found, owners, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
            for part in _chunks(batch["text"]):
                own = _stretches(part, np.frombuffer(b"".join(part), np.uint8), length)
                found.append(own.keys[own.there])
                owners.append(np.broadcast_to(own.text, own.there.shape)[own.there] + before)
                before += len(part)
            keys, owner = np.concatenate(found), np.concatenate(owners)
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            once = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
            keys, texts, _ = totals(keys[once], np.ones(int(once.sum()), np.int64))
            texts = np.minimum(texts, 2).astype(np.uint8)
            rows = [(part, slots, texts[at].tobytes()) for part, at, slots in deal(keys, power)]
            yield pd.DataFrame(rows, columns=["part", "slots", "texts"])

    return run


def _scan(rows: pd.DataFrame) -> pd.DataFrame:
    """Scan a batch's array of one part with those of all levels, and merge it with the levels it absorbs."""

    def joined(some: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        slots, texts = unpack(some["slots"]), np.frombuffer(b"".join(some["texts"]), np.uint8)
        slots, texts, _ = totals(slots, texts.astype(np.int64))
        return slots, texts

    new, _ = joined(rows[rows["role"] == "new"])
    slots, texts = joined(rows)
    shared = slots[texts > 1]
    level, _ = joined(rows[rows["role"] != "read"])
    return pd.DataFrame({
        "part": rows["part"].iloc[:1], "slots": [pack(level)], "texts": [np.ones(len(level), np.uint8).tobytes()],
        "shared": [pack(shared[np.isin(shared, new, assume_unique=True)])],
    })


class SuffixLevels:
    """Suffix arrays of all batches added so far, in a folder that later sessions can go on with.

    After n batches there is one live array for each binary digit 1 of n, written with the batch
    whose number has only that digit and the higher ones. `power` sets the number of parts, 2 to
    the power of it, and stays the same for a folder.
    """

    columns = "part int, slots binary, texts binary, shared binary"

    def __init__(self, spark: SparkSession, folder: str, power: int, length: int = 50) -> None:
        self.spark, self.folder, self.power, self.length = spark, folder.rstrip("/"), power, length

    def _written(self) -> list[str]:
        """The array written with each batch, in order. A stopped run leaves one that isn't complete."""
        found: dict[int, str] = {}
        for name in sorted(list_dirs(self.spark, self.folder)):
            if is_complete(self.spark, f"{self.folder}/{name}"):
                found.setdefault(int(name.partition("-")[0]), f"{self.folder}/{name}")
        return [found[n] for n in sorted(found)]

    def add(self, documents: DataFrame) -> None:
        """Index the texts of a batch and note which beginnings they share, with each other or with earlier ones."""
        written = self._written()
        count = len(written)
        rows = documents.select("text").mapInPandas(_arrays(self.length, self.power), "part int, slots binary, texts binary").withColumn("role", F.lit("new"))
        merging = True
        for rank in range(count.bit_length()):
            if count >> rank & 1:
                level = self.spark.read.schema(self.columns).parquet(written[(count >> rank << rank) - 1])
                rows = rows.unionByName(level.select("part", "slots", "texts", F.lit("merge" if merging else "read").alias("role")))
            else:
                merging = False
        out = f"{self.folder}/{count + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows.groupBy("part").applyInPandas(_scan, self.columns).write.parquet(out)

    def shared(self) -> HashFilter:
        """The beginnings that occur in several texts of all batches."""
        power = self.power

        def bits(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [slice_of(unpack(rows["shared"]), power)]})

        written = self._written()
        if not written:
            return HashFilter([], power)
        every = self.spark.read.schema(self.columns).parquet(*written).select("part", "shared")
        return HashFilter(every.groupBy("part").applyInPandas(bits, "part int, bits binary").collect(), power)


def _propose(length: int, power: int, known):
    """Text round shared beginnings, for comparison; and spans that another text of the step already explains."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_steps(batches, "text", STEP_BYTES):
            found, before = [], 0
            for part in _chunks(batch["text"]):
                joined = b"".join(part)
                own = _stretches(part, np.frombuffer(joined, np.uint8), length)
                some = (known.value.has(own.keys) & own.there).any(axis=0)
                chosen, text, first, strings = mix(own.chosen[some]), own.text[some], own.first[some], own.strings[some]
                begin = np.cumsum([0, *map(len, part)])[text]
                pieces = [joined[a:b] for a, b in zip(first.tolist(), (first + strings + length - 1).tolist())]
                found.append(pd.DataFrame({"part": (chosen >> np.uint64(64 - power - FINER)).astype(np.int32), "text": text + before, "start": first - begin, "piece": pieces}))
                before += len(part)
            rows = pd.concat(found, ignore_index=True)
            rows["doc"], rows["mark"] = (batch[c].to_numpy()[rows["text"]] for c in ("doc", "mark"))
            rows["stop"] = rows["start"] + rows["piece"].map(len).astype(np.int64)
            rows = rows.drop(columns="text").drop_duplicates(["doc", "mark", "start"])
            least = rows.groupby(pd.factorize(rows["piece"])[0])["doc"].transform("min")
            rows["piece"] = rows["piece"].where(rows["doc"] == least, None)
            # Explained spans that follow each other in a text become one.
            open_, apart = rows["piece"].notna().to_numpy(), (rows[["doc", "mark"]].diff() != 0).any(axis=1).to_numpy()
            new = open_ | apart | np.append(True, open_[:-1])[: len(rows)] | (rows["start"] > rows["stop"].shift()).to_numpy()
            stops = rows["stop"].to_numpy()[np.append(np.flatnonzero(new)[1:], len(rows)) - 1] if len(rows) else []
            rows = rows[new].assign(stop=stops).sort_values("part", kind="stable")
            parts, spans, pieces = rows["part"].to_numpy(), [rows[c].to_numpy("<i8") for c in SPAN], rows["piece"].tolist()
            asking = rows["piece"].notna().to_numpy()
            edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])).tolist() if len(parts) else []
            yield pd.DataFrame([
                (parts[a], *(s[a:b].tobytes() for s in spans), asking[a:b].tobytes(), b"".join(filter(None, pieces[a:b])))
                for a, b in zip(edges, [*edges[1:], len(parts)])
            ], columns=["part", *SPAN, "open", "pieces"])

    return run


def _compare(length: int):
    """Spans of strings that also begin in a document with a smaller id."""

    def run(packed: pd.DataFrame) -> pd.DataFrame:
        rows = pd.DataFrame({c: np.frombuffer(b"".join(packed[c]), "<i8") for c in SPAN})
        open_ = np.frombuffer(b"".join(packed["open"]), bool)
        done, rows = rows[~open_], rows[open_]
        if len(rows) < 2:
            return done
        sizes = (rows["stop"] - rows["start"]).to_numpy()
        data = np.frombuffer(b"".join(packed["pieces"]), np.uint8)
        strings = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), strings)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        place = (np.cumsum(sizes) - sizes)[row] + offset
        doc = rows["doc"].to_numpy()[row]
        hashes = hash_places(data, length)[place]
        order = np.lexsort((doc, hashes))
        new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]  # the same string in the smallest document
        later = doc[order] > doc[first]
        order, first = order[later], first[later]
        views, repeated = np.lib.stride_tricks.sliding_window_view(data, length), np.zeros(len(row), bool)
        for at in range(0, len(order), STEP):
            some, others = order[at : at + STEP], first[at : at + STEP]
            repeated[some] = (views[place[some]] == views[place[others]]).all(axis=1)
        breaks = np.append(True, row[1:] != row[:-1])
        begin = np.flatnonzero(repeated & (breaks | ~np.append(False, repeated[:-1])))
        end = np.flatnonzero(repeated & (np.append(breaks[1:], True) | ~np.append(repeated[1:], False)))
        own = rows.iloc[row[begin]]
        start = own["start"].to_numpy()
        found = pd.DataFrame({"doc": own["doc"], "mark": own["mark"], "start": start + offset[begin], "stop": start + offset[end] + length})
        return pd.concat([done, found], ignore_index=True)

    return run


def _packed_marks(power: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.unique(batch["mark"].to_numpy(np.int64).view(np.uint64))
            rows = [(part, slots, np.ones(at.stop - at.start, "<u4").tobytes()) for part, at, slots in deal(marks, power)]
            yield pd.DataFrame(rows, columns=["part", "slots", "counts"])

    return run


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_steps(batches, "text", STEP_BYTES):
        rows = []
        for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
            data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
            spans = merge_spans(zip(starts, stops)) if starts is not None else []
            edges = [0, *(e for s in spans for e in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), [{"start": a, "stop": b} for a, b in spans], kept))
        yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(("n_bytes", "spans", "kept"), map(list, zip(*rows)) if rows else ([], [], [])))})


def _with_spans(named, wanted: bool):
    """The texts whose hash is among those with spans, or else the others, which are whole already."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen = (b[named.value.has(b["mark"].to_numpy(np.int64).view(np.uint64)) == wanted] for b in batches)
        yield from chosen if wanted else _cut(b.assign(starts=None, stops=None) for b in chosen)

    return run


def remove_repeats(documents: DataFrame, folder: str, length: int = 50, batches: int = 3) -> DataFrame:
    """Remove every byte that lies in a string of `length` bytes which also begins in a document with a smaller id.

    `documents` has doc_id and text, taken as UTF-8; null texts are empty. Returns one row per input
    row: doc_id, n_bytes, spans (the removed runs of bytes, in order) and kept (the bytes left,
    joined). Strings are judged on the input. Rows with one id don't remove each other's text; rows
    without an id come after all others.

    The texts enter the suffix arrays in `folder`, which must be new or empty, in `batches`.
    """
    rows = documents.select(
        documents["doc_id"].alias("doc_id"), documents["text"].alias("text"),
        F.coalesce(documents["doc_id"], F.lit((1 << 63) - 1)).cast("long").alias("doc"), F.xxhash64(documents["text"]).alias("mark"),
    )
    spark = documents.sparkSession
    levels = SuffixLevels(spark, folder, part_power(rows), length)
    for n in range(batches):
        levels.add(rows.where(F.pmod("mark", F.lit(batches)) == n))
    known = spark.sparkContext.broadcast(levels.shared())
    proposed = rows.select("doc", "mark", "text").mapInPandas(
        _propose(length, levels.power, known), "part int, doc binary, mark binary, start binary, stop binary, open binary, pieces binary"
    )
    # Few parts a task, so that none sorts much text.
    spans = proposed.repartition(1 << (levels.power + FINER - 2), "part").groupBy("part").applyInPandas(_compare(length), "doc long, mark long, start long, stop long")
    spans = keep(spans.groupBy("doc", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")), "repeated-spans")
    # Only texts that have spans need to meet them; the others never leave their task.
    named = spark.sparkContext.broadcast(frequent(spans.select("mark").mapInPandas(_packed_marks(levels.power), "part int, slots binary, counts binary"), levels.power, 1))
    columns = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    touched = rows.mapInPandas(_with_spans(named, True), rows.schema).join(spans.hint("merge"), ["doc", "mark"], "left")
    whole = rows.mapInPandas(_with_spans(named, False), columns)
    return touched.select("doc_id", "text", "starts", "stops").mapInPandas(_cut, columns).unionByName(whole)
