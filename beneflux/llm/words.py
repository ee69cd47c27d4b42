"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Texts are cut at ASCII white space (space and the control characters tab to
carriage return).  Every word gets a 64-bit hash of its bytes with A-Z folded
to a-z, so that equal words can be found without making Python strings.  The
work is done half a megabyte at a time, which bounds the memory of a task
whatever the size of an Arrow batch; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES, CHUNK_ROWS = 1 << 19, 1_000

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES[FOLD]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so equal stays equal and unequal unequal)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Chunk:
    """Some whole texts: rows ``first`` to ``first + len(offsets) - 1`` of the column."""

    first: int
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # where each text begins in data, and the end

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a chunk in order; ``of_row[r]:of_row[r + 1]`` are those of its row r."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    of_row: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    for begin in range(0, len(texts), CHUNK_ROWS):
        part = pc.fill_null(texts.slice(begin, CHUNK_ROWS).cast(pa.large_string()), "")
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(part):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield Chunk(begin + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty span; with ``fold``, A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(CHUNK_BYTES * 2, 1 << int(len(data)).bit_length())
    sums = (_FOLDED_VALUES if fold else _BYTE_VALUES)[data]
    sums *= _powers(_BASE, size)[: len(data)]
    np.cumsum(sums, out=sums)
    hashes = sums[ends - 1]
    hashes -= np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes *= _powers(_BASE_INVERSE, size)[starts]
    return mix(hashes)


def split(chunk: Chunk, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of a chunk with their hashes."""
    b, n = chunk.data, len(chunk.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(chunk.offsets), np.int64))
    inside = ~separators[b]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = chunk.offsets[1:] > chunk.offsets[:-1]
    at, to = chunk.offsets[:-1][full], chunk.offsets[1:][full] - 1
    begin[at], end[to] = inside[at], inside[to]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(starts, ends, span_hashes(b, starts, ends, fold=True), np.searchsorted(starts, chunk.offsets))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``length`` words of each row, sorted within the row.

    A row with fewer words has its whole sequence as one shingle; a row without
    words has none.  Returns the hashes of all rows and where each row begins.
    """
    h, of_row = words.hashes, words.of_row
    rows = len(of_row) - 1
    counts = np.diff(of_row)
    number = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(rows), number)
    at = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + of_row[:-1][row]
    left = of_row[1:][row] - at
    out = np.zeros(len(row), np.uint64)
    for k in range(length):
        here = left > k
        out = np.where(here, mix(out + h[np.minimum(at + k, max(len(h) - 1, 0))] + np.uint64(k + 1)), out) if len(h) else out
    order = np.lexsort((out, row)) if rows > 1 else np.argsort(out)
    out = out[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    kept = np.bincount(row[new], minlength=rows) if len(out) else np.zeros(rows, np.int64)
    return out[new], np.concatenate([[0], np.cumsum(kept)])
