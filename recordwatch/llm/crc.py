"""CRC-32 of many byte runs at once, and of runs joined together, as numpy arrays.

The checksum is linear: that of A followed by B is that of A moved on by B's length, combined
with that of B by exclusive or. Moving on by n bytes is done one base-256 digit of n at a time.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

BYTES = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
# Bytes looked at together.
CHUNK = 1 << 22


def _apply(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` through the linear map whose images of each byte in each place are in ``table``."""
    out = table[0][values & 255]
    for place in (1, 2, 3):
        out = out ^ table[place][(values >> np.uint32(8 * place)) & 255]
    return out


@lru_cache
def _moves(digit: int) -> np.ndarray:
    """Maps that move a checksum on by 0 to 255 times 256**digit bytes."""
    places = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    if digit:
        before = _moves(digit - 1)
        one = _apply(before[1], before[255])
    else:
        feedback = BYTES ^ BYTES[0]
        one = feedback[places & 255] ^ (places >> np.uint32(8))
    out = [places]
    for _ in range(255):
        out.append(_apply(one, out[-1]))
    return np.stack(out)


def moved(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Checksums moved on by ``by`` bytes each."""
    out, digit = values.copy(), 0
    while len(by) and int(by.max()) >> (8 * digit):
        step, table = (by >> (8 * digit)) & 255, _moves(digit)
        some = np.flatnonzero(step)
        step, held = step[some], out[some]
        new = table[step, 0, held & 255]
        for place in (1, 2, 3):
            new = new ^ table[step, place, (held >> np.uint32(8 * place)) & 255]
        out[some] = new
        digit += 1
    return out


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[starts[i]:ends[i]]``; none of the runs is empty."""
    out, lengths = np.zeros(len(starts), np.uint32), ends - starts
    upto, at = np.cumsum(lengths), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + CHUNK, side="right")))
        n = lengths[at:to]
        first = np.cumsum(n) - n
        left = np.repeat(first + n - 1, n) - np.arange(int(n.sum()))
        held = data[np.repeat(ends[at:to] - 1, n) - left]
        out[at:to] = np.bitwise_xor.reduceat(moved(BYTES[held], left), first)
        at = to
    return out
