"""Packing documents into training sequences: best fit, improved by swaps.

Documents are tokenised and cut only if they are longer than a sequence. Pieces are placed by best
fit, then a local search empties the least filled sequences: it moves pieces to others, gives two
for one, or one for one, always so that the sum of squared fills grows. Random groups of pieces
are packed side by side; each wastes about one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.scratch import keep
from playpulse.llm.tokens import word_encoder

SEQUENCE = 2048
#: Pieces that are packed together in one task, on average.
GROUP_PIECES = 50_000


class _Shelf:
    """Entries by size, with a bit mask that finds the smallest size of at least n."""

    def __init__(self) -> None:
        self.at: dict[int, dict] = {}
        self.mask = 0

    def add(self, size: int, entry) -> None:
        self.at.setdefault(size, {})[entry] = None
        self.mask |= 1 << size

    def drop(self, size: int, entry) -> None:
        del self.at[size][entry]
        if not self.at[size]:
            self.mask &= ~(1 << size)

    def from_size(self, least: int) -> Iterator[tuple[int, list]]:
        rest = self.mask >> least
        while rest:
            size = least + (rest & -rest).bit_length() - 1
            yield size, self.at[size]
            rest &= rest - 1


class _Bins:
    """Sequences being filled, indexed by their free space and by what swapping a piece out frees."""

    def __init__(self, sizes: list[int], capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []
        self.spaces, self.swaps = _Shelf(), _Shelf()

    def shelve(self, b: int, on: bool) -> None:
        if free := self.free[b]:
            (self.spaces.add if on else self.spaces.drop)(free, b)
            for i in self.items[b]:
                (self.swaps.add if on else self.swaps.drop)(free + self.sizes[i], (b, i))

    def change(self, b: int, out: tuple[int, ...] = (), into: tuple[int, ...] = (), shelved: bool = True) -> None:
        """Take pieces out of a bin and put others in. A bin that isn't shelved is no target."""
        if shelved:
            self.shelve(b, False)
        for i in out:
            self.items[b].remove(i)
        self.items[b].extend(into)
        self.free[b] += sum(self.sizes[i] for i in out) - sum(self.sizes[i] for i in into)
        if shelved:
            self.shelve(b, True)

    def best_fit(self, i: int) -> None:
        for _, bins in self.spaces.from_size(self.sizes[i]):
            return self.change(next(iter(bins)), into=(i,))
        self.items.append([i])
        self.free.append(self.capacity - self.sizes[i])
        self.shelve(len(self.items) - 1, True)

    def _step(self, a: int) -> bool:
        """One exchange that takes pieces or space from bin `a` and fills another bin further."""
        own = sorted(self.items[a], key=lambda i: -self.sizes[i])
        fill = self.capacity - self.free[a]
        for i in own:
            for _, bins in self.spaces.from_size(self.sizes[i]):
                self.change(next(iter(bins)), into=(i,))
                self.change(a, out=(i,), shelved=False)
                return True
        pairs = [(own[x], own[y]) for x in range(min(len(own), 8)) for y in range(x + 1, min(len(own), 8))]
        for given in [*pairs, *((i,) for i in own)]:
            size = sum(self.sizes[i] for i in given)
            for _, found in self.swaps.from_size(size):
                b, other = next(iter(found))
                gain = size - self.sizes[other]
                if gain <= 0:
                    break  # what is left would fill no bin further
                if self.capacity - self.free[b] + gain > fill:
                    self.change(b, out=(other,), into=given)
                    self.change(a, out=given, into=(other,), shelved=False)
                    return True
        return False

    def improve(self) -> None:
        """Try to empty every underfull bin, the emptiest first."""
        for a in sorted((b for b, free in enumerate(self.free) if free), key=lambda b: (-self.free[b], b)):
            if not self.free[a]:
                continue
            self.shelve(a, False)
            while self.items[a] and self._step(a):
                pass
            if self.items[a]:
                self.shelve(a, True)


def pack(sizes: list[int], capacity: int = SEQUENCE) -> list[list[int]]:
    """Place pieces of the given sizes into as few bins as the search finds. No piece may exceed `capacity`."""
    bins = _Bins(sizes, capacity)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins.best_fit(i)
    bins.improve()
    return [b for b in bins.items if b]


def cut_documents(documents: DataFrame, tokenizer: str, end: int = 0, capacity: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut those longer than a sequence.

    Each document is its ids and then `end`. Returns doc_id, piece, start, length, ids_crc32, and
    on request the ids themselves as little-endian unsigned 32-bit numbers. A null text is empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, close, step = word_encoder(tokenizer), end.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, coded in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                ids = coded + close
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc_id, at // step, at // 4, len(part) // 4, crc32(part), *([part] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInPandas(run, schema)


def _place(capacity: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sizes, sequence, offset = group["length"].tolist(), [0] * len(group), [0] * len(group)
        for n, items in enumerate(pack(sizes, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = n, at
                at += sizes[i]
        first = int(group["part"].iloc[0]) << 32
        return group.drop(columns="part").assign(sequence_id=[first + s for s in sequence], offset=offset)

    return run


def pack_documents(documents: DataFrame, tokenizer: str, end: int = 0, capacity: int = SEQUENCE) -> DataFrame:
    """The sequence and the place of every document piece.

    Returns the columns of `cut_documents` with sequence_id and offset; the pieces of a sequence
    follow each other without gaps. An empty table gives an empty result; repeated rows are packed
    as often as they occur.
    """
    pieces = keep(cut_documents(documents, tokenizer, end, capacity), "token-pieces")
    parts = max(1, round(pieces.count() / GROUP_PIECES))
    return (
        pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
        .groupBy("part").applyInPandas(_place(capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
