"""Which 64-bit hashes occur often enough, as a table of bits of bounded size.

Tasks send sorted hashes packed by part, where a part is a range of hashes. One task per part adds
them up and returns its slice of the table. The table never misses a hash that qualifies; it may
also hold some that don't, so what passes it is checked again by whoever asks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose hashes share a part; powers of two of the least and the most parts.
PART_BYTES = 1 << 23
PARTS = (4, 22)
#: Bits for each part and for the whole table, as powers of two: 64 MB at most.
PART_BITS, TABLE_BITS = 20, 29


def part_power(texts: DataFrame, column: str = "text") -> int:
    """The power of two of the number of parts that suits these texts."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return min(max(PARTS[0], (size // PART_BYTES).bit_length()), PARTS[1])


def pack(slots: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as their differences, lowest bytes first, so that they compress well."""
    return np.diff(slots, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: Iterable[bytes]) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    parts = [np.cumsum(np.frombuffer(p, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32) for p in packed]
    return np.concatenate([np.zeros(0, np.uint32), *parts])


def deal(hashes: np.ndarray, power: int) -> Iterator[tuple[int, slice, bytes]]:
    """Cut sorted hashes by part: the part, its slice, and 32 bits of each hash below the part's own, packed."""
    parts = hashes >> np.uint64(64 - power)
    slots = (hashes >> np.uint64(32 - power)).astype(np.uint32)
    edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else []
    for a, b in zip(edges, [*edges[1:], len(parts)]):
        yield int(parts[a]), slice(a, b), pack(slots[a:b])


def totals(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the sum of each one's weights, and where it stands first."""
    if not len(hashes):
        return hashes, weights, np.zeros(0, np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[first], np.add.reduceat(weights[order], first), order[first]


class HashFilter:
    """A table of bits, addressed by the leading bits of a hash."""

    def __init__(self, rows: list, power: int) -> None:
        self.bits = min(power + PART_BITS, TABLE_BITS)
        self.table = np.zeros(1 << (self.bits - 3), np.uint8)
        size = len(self.table) >> power
        for part, packed in rows:
            self.table[part * size : (part + 1) * size] = np.frombuffer(packed, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.bits)
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def slice_of(slots: np.ndarray, power: int) -> bytes:
    """A part's slice of the table, with the bits of some slots set."""
    own = min(PART_BITS, TABLE_BITS - power)
    bits = np.zeros(1 << own, np.uint8)
    bits[slots >> np.uint32(32 - own)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def frequent(packed: DataFrame, power: int, least: int) -> HashFilter:
    """The hashes whose counts reach `least`. `packed`: part int, slots binary, counts binary."""

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        slots, counts, _ = totals(unpack(rows["slots"]), np.frombuffer(b"".join(rows["counts"]), "<u4").astype(np.int64))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [slice_of(slots[counts >= least], power)]})

    return HashFilter(packed.groupBy("part").applyInPandas(add_up, "part int, bits binary").collect(), power)


def slices(batch: pd.DataFrame, column: str, size: int) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows whose texts have about `size` bytes; a longer one stands alone."""
    step = np.cumsum([len(t) if isinstance(t, (str, bytes)) else 0 for t in batch[column]]) // size
    edges = [0, *(np.flatnonzero(step[1:] != step[:-1]) + 1).tolist(), len(batch)]
    for a, b in zip(edges, edges[1:]):
        yield batch.iloc[a:b]


def in_steps(batches: Iterable[pd.DataFrame], column: str, size: int) -> Iterator[pd.DataFrame]:
    """Cut and join batches so that each has texts of about `size` bytes, whatever their number."""
    waiting, held = [], 0
    for batch in batches:
        for piece in slices(batch, column, size):
            waiting.append(piece)
            held += sum(len(t) for t in piece[column] if isinstance(t, (str, bytes)))
            if held >= size:
                yield pd.concat(waiting, ignore_index=True)
                waiting, held = [], 0
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
