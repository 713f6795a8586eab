"""Vectorised word hashing for whole batches of texts.

A word is a run of bytes that are not ASCII white space; A-Z are lower-cased first. Texts are
handled as UTF-8 bytes, so every script works and only ASCII letters change case. Null texts
count as empty. All hashes are 64-bit, alike in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes hashed in one numpy call. A longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Which bytes part words: white space only, or everything but letters and digits. Bytes of
#: other scripts count as letters.
SPACE = _SPACE
NO_LETTER = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, CHUNK_BYTES + 1)
            self.up, self.down = self._of(_BASE, size), self._of(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down

    @staticmethod
    def _of(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_POWERS = _Powers()


@dataclass
class Words:
    """The words of a chunk of texts: `hashes[bounds[i]:bounds[i + 1]]` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    values: np.ndarray  # what each byte adds to the hash of its word

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the first `size` bytes of every word; of the whole word if it is shorter."""
        if not len(self.starts):
            return self.hashes
        edges = np.stack([self.starts, np.minimum(self.starts + size, self.ends)], axis=1).ravel()
        return mix(np.add.reduceat(self.values, edges)[::2] * _POWERS.get(len(self.data))[1][self.starts])


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text, with ASCII letters in lower case."""
    return text.encode("utf-8", "surrogatepass").lower() if isinstance(text, str) else b""


def hash_words(texts: Sequence[bytes], apart: np.ndarray = SPACE) -> Words:
    """Hash every word of some lower-cased texts in a handful of numpy passes."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = apart[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.searchsorted(starts, np.concatenate([[1], 1 + np.cumsum(sizes)]))
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds, starts, ends, data, np.zeros(0, np.uint64))
    up, down = _POWERS.get(len(data))
    values = np.where(apart, np.uint64(0), _BYTE)[data] * up[: len(data)]
    return Words(mix(np.add.reduceat(values, starts) * down[starts]), bounds, starts, ends, data, values)


def hash_places(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` bytes that begin at each place of `data`."""
    up, down = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: max(0, len(sums) - size)])


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Lower-cased UTF-8 texts in runs of about CHUNK_BYTES."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        data = encode(text)
        if part and size + len(data) > CHUNK_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield part


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for part in chunks(texts):
        words = hash_words(part)
        hashes, bounds = words.hashes, words.bounds
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for i in range(width):
            runs = mix(runs * np.uint64(3) + hashes[i : i + len(runs)])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole * np.uint64(5) + h)
                yield whole
            else:
                yield np.zeros(0, np.uint64)
