"""Words of many texts at once: positions and 64-bit hashes as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters.  All functions
work on the UTF-8 bytes of an Arrow string column, so no text becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SOLID = np.ones(256, bool)
_SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: One random 64-bit value per byte and an odd base make up the polynomial hash of a word.
_VALUES = np.random.RandomState(7).randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text hashed at a time, so that the arrays stay in the CPU's cache; a longer text is taken alone.
SLICE_BYTES = 256 << 10


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        out = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each, null texts being empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold at most ``limit`` bytes, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte run: a polynomial, taken from running sums over all bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data)), out=sums[1:])
    inverse = powers(len(data) + 1, pow(_BASE, -1, 2**64))
    return mix((sums[starts + lengths] - sums[starts]) * inverse[starts])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, solid_bytes: np.ndarray = _SOLID):
    """Start, length and hash of every word, and the index of each text's first word.

    ``lower`` folds A-Z before hashing.  ``solid_bytes`` says which of the 256 byte values words
    are made of.  The last array has one entry more than texts.
    """
    if lower:
        data = _LOWER[data]
    solid = solid_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(solid) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(solid) else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends - starts, hash_runs(data, starts, ends - starts), np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive word hashes; the caller drops windows over text ends."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k: k + len(out)]
    return mix(out)
