"""Vectorised passes over Arrow text columns: documents as bytes, their words, and span fingerprints.

Texts are handled a few hundred kilobytes at a time, so the memory of a task depends on its
longest single text and not on how many texts it holds.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Gives freed memory back to the system; only GNU's C library has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 15
#: An odd multiplier has an inverse modulo 2**64, so the hash of any span follows from two prefix hashes.
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the multiplier and of its inverse."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        steps = np.full(size, MULTIPLIER, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of a byte array, the empty one included."""
    powers, _ = _tables(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= powers[: len(data)]
    np.cumsum(terms, out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the byte spans [start, end); equal bytes give equal fingerprints anywhere."""
    _, inverses = _tables(len(prefixes) - 1)
    return mix((prefixes[ends] - prefixes[starts]) * inverses[starts])


@dataclass
class Chunk:
    """Consecutive texts of one column: rows [first, last), their bytes, and where each text begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into runs of whole texts of about ``limit`` bytes and at most 32,768 rows. Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = min(n, i + CHUNK_ROWS, max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1))
        yield Chunk(i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j
    # Python workers live on after a task and would keep what it has freed.
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Digits, letters and every byte of a non-ASCII character belong to words.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


@dataclass
class Words:
    """Words of a chunk: byte spans, fingerprints of the lower-cased bytes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index in the chunk of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(chunk: Chunk) -> Words:
    """Runs of digits, letters (A-Z as a-z) and non-ASCII characters; none crosses into the next text."""
    data = LOWER[chunk.data]
    inside = IN_WORD[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    before = np.zeros(n, bool)
    after = np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before &= ~edge[:-1]
    after &= ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, chunk.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words, and the text of each. A shorter text, if it has words, is one run."""
    n, first = len(found.hashes), found.first
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = found.text_of()
    left = first[text + 1] - np.arange(n)
    width = np.minimum(left, size)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        rolled = np.zeros(n, np.uint64)
        rolled[: n - k] = found.hashes[k:] * np.uint64(pow(MULTIPLIER, k + 2, 1 << 64))
        total += np.where(width > k, rolled, np.uint64(0))
    keep = (left >= size) | ((np.diff(first)[text] < size) & (first[text] == np.arange(n)))
    return mix(total[keep]), text[keep]
