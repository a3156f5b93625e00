"""Vectorised words and hashes over Arrow columns of text.

A text column is walked in chunks of about a megabyte of UTF-8, so that working
arrays stay small however many rows a batch has.  A text is never split between
chunks; one longer than a chunk makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = (1 << 20) - 1  # one less, so that its tables of powers have 2**20 entries
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class Chunk:
    """Consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i`` of the column."""

    first: int
    bounds: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def chunks(column: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 14) -> Iterator[Chunk]:
    """The texts of a string column as byte chunks of at most ``rows`` texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        last = min(last, row + rows)
        yield Chunk(row, ends[row : last + 1] - ends[row], data[ends[row] : ends[last]])
        row = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    return _powers(1 << max(20, (int(size) - 1).bit_length()))


@dataclass
class Words:
    """Words of a chunk: byte span, hash of the lower-cased word, and per text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(chunk: Chunk, breaks: np.ndarray = SPACE) -> Words:
    """Runs of bytes not in ``breaks`` (space, tab, LF, VT, FF, CR), with A-Z lower-cased for the hash."""
    data, n = chunk.data, len(chunk.data)
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = chunk.bounds[1:-1]
    cuts = cuts[cuts < n]
    opens[cuts] = inside[cuts]
    start = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    closes[before] = inside[before]
    end = np.flatnonzero(closes) + 1
    up, down = powers(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data]] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(start, end, hashes, np.searchsorted(start, chunk.bounds))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and per text the range of its runs.

    A text with fewer words has one shingle, the whole sequence; a text without
    words has none.
    """
    counts = np.diff(w.bounds)
    n_out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n_out)])
    first = np.repeat(w.bounds[:-1] - bounds[:-1], n_out) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, size), n_out)
    out = length.astype(np.uint64)
    padded = np.concatenate([w.hashes, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        out = np.where(k < length, mix(out * np.uint64(_BASE) + padded[first + k]), out)
    return out, bounds
