"""Sets of word shingles as 64-bit hashes, computed for whole batches of texts at once.

Words are runs of anything but ASCII white space, with A to Z taken as lower
case.  A text with fewer words than a shingle has its whole sequence as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random number for every byte; capitals have that of their small letter, blanks 0."""
    value = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    value[65:91] = value[97:123]
    value[list(_BLANKS)] = 0
    return value


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_upto(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between calls."""
    while len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            step = np.uint64(pow(base, len(_powers[i]), 1 << 64))
            _powers[i] = np.append(_powers[i], _powers[i] * step)
    return _powers


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``size`` bytes, single longer texts included; nulls become empty."""
    texts = pc.fill_null(texts, "")
    at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = int(at[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(at, done + size, side="right")))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, where each begins and the last ends) of an array without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    edges = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    return data, edges - edges[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of all texts, edges of each text among them) of an array without nulls."""
    data, edges = text_bytes(texts)
    value = _byte_values()[data]
    word = value != 0
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = edges[:-1][edges[:-1] < len(data)]
    begins[first] = word[first]
    begins = np.flatnonzero(begins)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    up, down = _powers_upto(len(data))
    hashes = mixed(np.add.reduceat(value * up[:len(data)], begins) * down[begins])
    return hashes, np.searchsorted(begins, edges)


def shingle_hashes(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Hashes of all shingles of one sequence of word hashes, in order, repeated ones included."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    return mixed(out)


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, as signed numbers in unsigned order."""
    for part in chunks(texts):
        words, edges = word_hashes(part)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield np.unique(shingle_hashes(words[a:b], size))
