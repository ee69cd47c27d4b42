"""Periodic runs of words: stretches such as "buy now buy now buy now" that loops and templates leave in a text.

A run is a stretch of words with smallest period q, at least 2q words long,
that no neighbouring word continues.  Its words from the first and from the
q-th on are two equal stretches that can be extended neither to the left nor
to the right: a maximal pair.  So runs are found among the maximal pairs of a
text.  Its suffixes are sorted, and the intervals of suffixes that share words
are closed from the deepest up, as in a tree.  Each interval holds the places
where its words stand, told apart by the word to their left.  Where two
intervals meet, places of different left words make a maximal pair; it is a
run if the places are no further apart than the words they share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beneflux.llm.words import Chunk, chunks, mix, span_hashes, split

LEAST_WORDS = 12  # words of the shortest run

Run = tuple[int, int, int]  # start, length, period

RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in an order that keeps those with equal beginnings together, and the place of each in it.

    Takes numbers from 0 of which the last is unique.  The compared length
    doubles each time, and only suffixes that are still tied are sorted again.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    place = np.zeros(n, np.int64)
    slots, key, length = np.arange(n), codes[order], 0
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        place[order[slots]] = first
        alone = new & np.append(new[1:], True)
        slots, length = slots[~alone], max(1, 2 * length)
        tied = order[slots]
        key = place[tied] * n + place[tied + length] if len(tied) else tied
        by_key = np.argsort(key, kind="stable")
        order[slots], key = tied[by_key], key[by_key]
    return order, place


def shared_words(words: list[int], order: list[int], place: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in the order."""
    out, shared = [0] * len(words), 0
    for i, at in enumerate(place):
        if not at:
            shared = 0
            continue
        j = order[at - 1]
        while words[i + shared] == words[j + shared]:
            shared += 1
        out[at] = shared
        if shared:
            shared -= 1
    return out


class _Pairs:
    """Maximal pairs whose distance makes them runs, gathered while intervals are joined."""

    def __init__(self, left: list[int], least: int):
        self.left, self.least = left, least
        self.periods: dict[tuple[int, int], int] = {}

    def join(self, a: list[int], b: list[int], shared: int) -> list[int]:
        """The places of two intervals that share ``shared`` words, in order; notes the runs between them.

        Only the nearest places matter: a pair with another place in between
        has a multiple of the smallest period.  The smaller list goes into the
        larger, so a place is moved only a logarithmic number of times.
        """
        if len(a) < len(b):
            a, b = b, a
        left, at = self.left, [bisect_left(a, x) for x in b]
        for x, k in zip(b, at, strict=True):
            for y in a[max(k - 1, 0) : k + 1]:
                period = abs(x - y)
                if period <= shared and period + shared >= self.least and left[x] != left[y]:
                    run = (min(x, y), period + shared)
                    self.periods[run] = min(period, self.periods.get(run, period))
        if len(b) * 8 > len(a):
            return sorted(a + b)
        for k, x in zip(reversed(at), reversed(b), strict=True):
            a.insert(k, x)
        return a


def runs_of_words(codes: np.ndarray, least: int = LEAST_WORDS) -> list[Run]:
    """All runs of at least ``least`` words, by start and period; equal words have equal codes.

    The last code must be unique; texts may follow each other if no two of
    them have a code in common.
    """
    order, place = suffix_order(codes)
    words, order, place = codes.tolist(), order.tolist(), place.tolist()
    shared = shared_words(words, order, place)
    pairs, fewest = _Pairs([-1, *words[:-1]], least), -(-least // 2)
    open_: list[tuple[int, list[int]]] = []  # intervals that more places may join, by the words they share
    places = [order[0]]
    for at, common in zip([*order[1:], -1], [*shared[1:], 0], strict=True):
        while open_ and open_[-1][0] >= max(common, fewest):
            depth, before = open_.pop()
            places = pairs.join(before, places, depth)
        if common >= fewest:
            open_.append((common, places))
        places = [at]
    return sorted((start, length, period) for (start, length), period in pairs.periods.items())


def _repeating_rows(hashes: np.ndarray, row: np.ndarray, length: int) -> np.ndarray:
    """Rows that hold some ``length`` words twice; only they can hold runs of twice that length."""
    if len(hashes) <= length:
        return row[:0]
    window = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        window = mix(window + hashes[k : k + len(window)])
    whole = row[: len(window)] == row[length - 1 :]
    return np.unique(row[: len(window)][whole][pd.Series(window[whole]).duplicated().to_numpy()])


def find_runs(texts: pa.Array, least: int = LEAST_WORDS) -> Iterator[tuple[Chunk, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: itself, word starts and ends, the first word of each row, and its runs.

    Runs are rows (row, start, length, period), counted in words of the row.
    """
    for chunk in chunks(texts):
        words = split(chunk)
        row = np.repeat(np.arange(chunk.rows), np.diff(words.of_row))
        hashes = mix(span_hashes(chunk.data, words.starts, words.ends) + row.astype(np.uint64))
        chosen = _repeating_rows(hashes, row, -(-least // 2))
        found = np.zeros((0, 4), np.int64)
        if len(chosen):
            here = np.isin(row, chosen)
            ends = np.cumsum(np.diff(words.of_row)[chosen])
            codes = np.insert(pd.factorize(hashes[here])[0], ends, len(hashes) + np.arange(len(chosen)))
            codes = pd.factorize(codes)[0]
            first = np.concatenate([[0], ends[:-1] + np.arange(1, len(chosen))])
            runs = np.array(runs_of_words(codes, least), np.int64).reshape(-1, 3)
            of = np.searchsorted(first, runs[:, 0], "right") - 1
            found = np.column_stack([chosen[of], runs[:, 0] - first[of], runs[:, 1], runs[:, 2]])
            found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
        yield chunk, words.starts, words.ends, words.of_row, found


def _joined_words(chunk: Chunk, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, of_row: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    row = np.repeat(np.arange(chunk.rows), np.diff(of_row))[kept]
    if not len(row):
        return pa.array([""] * chunk.rows)
    starts, size = starts[kept], (ends - starts)[kept] + 1
    last = np.append(row[1:] != row[:-1], True)
    size = size - last
    to = np.cumsum(size) - size
    data = chunk.data.take(np.arange(int(size.sum())) + np.repeat(starts - to, size), mode="clip")
    data[(to + size - 1)[~last]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, size, chunk.rows))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(chunk.rows, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """Runs of a text, and the text with one period left of each.

    A struct of ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``: the words that remain, joined by one space.
    Words are parted by ASCII white space and compared as they are written.  A
    null or empty text has no runs and an empty rest.
    """

    @F.arrow_udf(f"struct<runs:{RUN_TYPE},collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        numbers, runs, rests = [np.zeros(1, np.int64)], [np.zeros((0, 4), np.int64)], []
        for chunk, starts, ends, of_row, found in find_runs(texts, least):
            change = np.zeros(len(starts) + 1, np.int64)
            begin = of_row[found[:, 0]] + found[:, 1]
            np.add.at(change, begin + found[:, 3], 1)
            np.add.at(change, begin + found[:, 2], -1)
            rests.append(_joined_words(chunk, starts, ends, np.cumsum(change[:-1]) == 0, of_row))
            numbers.append(np.bincount(found[:, 0], minlength=chunk.rows))
            runs.append(found)
        each = np.concatenate(runs)
        fields = pa.StructArray.from_arrays([pa.array(each[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(numbers)), pa.int32()), fields)
        rest = pa.concat_arrays(rests) if rests else pa.array([], pa.string())
        return pa.StructArray.from_arrays([lists, rest], ["runs", "collapsed"])

    return find(text)


def without_loops(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """All rows, with one period left of each periodic run in their texts.

    Texts without runs stay exactly as they are, nulls included; in the others
    one space stands between words.
    """
    found = docs.withColumn("_found", periodic_runs(F.col(f"`{text}`"), least))
    rest = F.when(F.size("_found.runs") > 0, F.col("_found.collapsed")).otherwise(F.col(f"`{text}`"))
    return found.withColumn(text, rest).drop("_found")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text): how many runs it has, the longest, and digests of all runs and of the rest.

    Of equally long runs the first counts, then the one with the smallest
    period; without runs its four columns are null.  Repeated rows are each
    judged on their own.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    first = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    longest = found.withColumn("_longest", first)
    start, length, period = F.col("_longest.start"), -F.col("_longest.less"), F.col("_longest.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
