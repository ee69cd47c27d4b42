"""Token ids of whole texts, encoding every distinct word only once per Python worker.

A text is cut where no token can reach across, the pieces are looked up by
hash, and only pieces not seen before go to the tokenizer.  The ids of a text
are then put together from those of its pieces, so they equal the ids of the
text encoded as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from beneflux.llm.words import Chunk, WHITE_SPACE, span_hashes

REMEMBERED_WORDS = 400_000  # bounds the memory of a worker; the words are forgotten beyond it
ENCODED_WORDS = 5_000  # words given to the tokenizer at a time


class WordIds:
    """Ids of text pieces, remembered between the batches that a worker gets."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED_WORDS):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [x for i in range(0, len(words), ENCODED_WORDS) for x in self.encode(words[i : i + ENCODED_WORDS])]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(flat), np.uint32)])
        self.pool[self.used : self.used + len(flat)] = flat
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.lengths = np.insert(self.lengths, at, lengths[order])

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given pieces, one after the other, and the number of ids of each piece."""
        codes, hashes = pd.factorize(span_hashes(data, starts, ends))
        if len(self.hashes) > self.remembered:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            example = np.zeros(len(hashes), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            text = data.tobytes()
            self._learn(hashes[new], [text[starts[i] : ends[i]].decode() for i in example[new]])
            at = np.searchsorted(self.hashes, hashes)
        first, lengths = self.starts[at][codes], self.lengths[at][codes]
        index = np.arange(int(lengths.sum())) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
        return self.pool[index], lengths


def word_cuts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that start at text starts and at each space between two characters that are not white space.

    White space beyond ASCII takes two or three bytes that begin with one of
    four values; next to such bytes nothing is cut.
    """
    b, offsets = chunk.data, chunk.offsets
    n = len(b)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        wide = np.isin(b, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
        before, after = WHITE_SPACE[b], WHITE_SPACE[b] | wide
        before[1:] |= wide[:-1]
        before[2:] |= wide[:-2]
        cut[1 : n - 1] = (b[1:-1] == 0x20) & ~before[:-2] & ~after[2:]
        last = offsets[1:-1] - 1
        cut[last[last > 0]] = False  # a space that ends a text
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut[:n])
    return starts, np.append(starts[1:], n) if len(starts) else starts


def text_ids(chunk: Chunk, words: WordIds, cuts=word_cuts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a chunk, and where those of each text begin (with the end)."""
    starts, ends = cuts(chunk)
    ids, lengths = words.look_up(chunk.data, starts, ends) if len(starts) else (np.zeros(0, np.uint32), starts)
    before = np.concatenate([[0], np.cumsum(lengths)])
    return ids, before[np.searchsorted(starts, chunk.offsets)]
