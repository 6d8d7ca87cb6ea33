"""Word hashes of whole batches of texts, computed on the bytes of the batch."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 22

# ASCII letters and digits make words, as does every byte of a longer UTF-8 character.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.arange(256) >= 128
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread what distinguishes hashes over all their bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _block_words(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = IN_WORD[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | first[1:]
    end[:-1] &= ~inside[1:] | first[1:]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[: len(data)], out=sums[1:])
    back = _powers(pow(BASE, -1, 1 << 64), size)
    return mixed((sums[end] - sums[start]) * back[start]), start, end


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts with 64-bit offsets: each word's 64-bit hash, its first byte and its end within
    all texts together, and the number of the first word of each text, then of all words.

    Letters A to Z count as lower case.
    """
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        while end < len(data) and IN_WORD[data[end]] and not first[end]:
            end += 1
        hashes, a, b = _block_words(data[at:end], first[at:end])
        found.append((hashes, a + at, b + at))
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    hashes, start, end = (np.concatenate(x) for x in zip(*found))
    return hashes, start, end, np.searchsorted(start, bounds)
