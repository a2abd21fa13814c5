"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes; one longer text is taken alone.
CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POSITIONS = 64
_TABLE = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 1 << 64, size=_POSITIONS * 256, dtype=np.uint64
)


@dataclass
class Words:
    """Words of a slice of texts: ``data[starts[i]:ends[i]]`` is word i; text t has words
    ``first[t]`` up to ``first[t + 1]``. ``bounds`` holds the byte range of each text."""

    at: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text within the slice."""
        return np.repeat(np.arange(len(self)), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string array and the offsets of its texts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts that hold about ``limit`` bytes each, whole texts only."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(n, max(to, at + 1))
        yield at, to
        at = to


def split_words(texts: pa.Array, limit: int = CHUNK_BYTES, plain: np.ndarray | None = None) -> Iterator[Words]:
    """The words of every text, a bounded number of bytes at a time.

    ``plain`` replaces each byte by its entry first, for instance capitals by small letters.
    """
    data, offsets = text_bytes(texts)
    for at, to in slices(offsets, limit):
        bounds = offsets[at : to + 1] - offsets[at]
        own = data[offsets[at] : offsets[to]]
        own = own if plain is None else plain[own]
        solid = ~_SPACE[own]
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        before[bounds[:-1][bounds[:-1] < len(own)]] = False
        starts = np.flatnonzero(solid & ~before)
        after = np.empty_like(solid)
        after[-1:] = False
        after[:-1] = solid[1:]
        lasts = bounds[1:] - 1
        after[lasts[lasts >= 0]] = False
        ends = np.flatnonzero(solid & ~after) + 1
        yield Words(at, own, bounds, starts, ends, np.searchsorted(starts, bounds))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every text, process and machine."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    held = words.data[np.repeat(words.starts, lengths) + place]
    terms = _TABLE[(place & (_POSITIONS - 1)) * 256 + held]
    if int(lengths.max()) > _POSITIONS:
        terms = terms * ((place // _POSITIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return mix(np.add.reduceat(terms, begins) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes (runs may cross texts)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, power, step, factor = None, hashes, 1, np.uint64(factor | 1)
    done, left = 0, size
    with np.errstate(over="ignore"):
        # Doubling: power holds the hash of runs of length `step`.
        while left:
            if left & 1:
                part = power[done : done + n]
                out = part if out is None else out * _power(factor, step) + part
                done += step
            left >>= 1
            if left:
                power = power[: len(power) - step] * _power(factor, step) + power[step:]
                step *= 2
    return mix(out)


def _power(factor: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(factor), exponent, 1 << 64))


def windows_within(words: Words, size: int) -> np.ndarray:
    """Positions of the words at which a run of ``size`` words of one text starts."""
    n = len(words.starts) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], words.counts())[:n]
    return np.flatnonzero(np.arange(n) + size <= last)
