"""Collocations: phrases whose words stand together more often than chance would have it.

Each task counts the phrases of its texts in a HAT-trie: a shallow trie over
words whose leaves are hash tables of the words that follow.  A table that
grows too large bursts into one table for each next word.  When the trie holds
too many phrases, its largest subtrees leave it as sorted runs, and the runs of all
tasks are merged by their first words.  So neither the texts of a task nor the number of
phrases is bounded by its memory.

A phrase can be frequent only if all shorter ones inside it are.  So words,
then pairs, then longer phrases are first summed by hash, in a table of fixed
size, and only phrases whose parts have large enough sums go on to the next
size and at last into the trie.  Phrases that share a place with frequent ones
are counted for nothing; none is missed, however full the table gets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.llm.tables import numbered, saved
from beneflux.llm.words import FOLD, chunks, mix, split

LEAST_TIMES = 100  # a phrase that occurs less often is no candidate
LONGEST = 5  # words of a phrase
BURST = 4_096  # phrases in a hash table before it is dealt out over their next word
HELD = 400_000  # phrases in the trie of a task before its largest subtrees are written out
MAP_BITS = 1 << 25  # places of the table of sums; a map of the large ones takes 4 MB
BLOCK = 1 << 14  # places that are added up at a time
TALLIED = 1 << 21  # places that a task sums before it hands them to Spark
PARTS = 4_096  # partitions of phrases by their first two words, in which runs are merged

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True


class _Branch(dict):
    """Subtrees by their next word; every other node is a hash table from phrase to count."""


class PhraseTrie:
    """Counts of phrases (words joined by spaces) by language.

    Tables burst only down to ``depth`` words.
    """

    def __init__(self, depth: int = 2, burst: int = BURST):
        self.depth, self.burst = depth, burst
        self.root, self.held = _Branch(), 0

    def add(self, language: str, phrases: Iterable[bytes]) -> None:
        """Count each of the phrases once more."""
        root, burst = self.root, self.burst
        root.setdefault(language, {})
        for rest in phrases:
            above, word, depth = root, language, 0
            node = root[language]
            while type(node) is _Branch:
                above, depth = node, depth + 1
                word, _, rest = rest.partition(b" ")
                node = above.get(word)
                if node is None:
                    node = above[word] = {}
            times = node.get(rest)
            if times:
                node[rest] = times + 1
                continue
            node[rest] = 1
            self.held += 1
            if len(node) > burst and depth < self.depth:
                above[word] = branch = _Branch()
                for phrase, times in node.items():
                    word, _, rest = phrase.partition(b" ")
                    branch.setdefault(word, {})[rest] = times

    def spilled(self, left: int = 0) -> Iterator[tuple[str, bytes, int]]:
        """Take out the largest subtrees until at most ``left`` phrases are held; each comes in sorted order."""
        subtrees = []
        for language, node in self.root.items():
            below = node if type(node) is _Branch else {b"": node}
            subtrees += [(_size(child), language, word) for word, child in below.items()]
        for size, language, word in sorted(subtrees, key=lambda s: -s[0]):
            if self.held <= left:
                return
            node = self.root[language]
            taken = node.pop(word) if type(node) is _Branch else self.root.pop(language)
            self.held -= size
            yield from ((language, phrase, times) for phrase, times in _in_order(taken, word))


def _size(node: dict) -> int:
    return sum(map(_size, node.values())) if type(node) is _Branch else len(node)


def _in_order(node: dict, before: bytes) -> Iterator[tuple[bytes, int]]:
    for rest in sorted(node):
        phrase = before + b" " + rest if before and rest else before or rest
        if type(node) is _Branch:
            yield from _in_order(node[rest], phrase)
        else:
            yield phrase, node[rest]


@dataclass
class _Texts:
    """The words of some texts, and which neighbours stand in one piece."""

    chunk: Chunk
    words: Words
    row: np.ndarray
    joined: np.ndarray

    def phrases(self, maps: Sequence[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size: whether a phrase that may be frequent begins at a word, and its place in the table of sums.

        The maps tell the frequent places of phrases of one word, of two, and so on.
        """
        h = codes = self.words.hashes
        open_ = np.ones(len(h), bool)
        for size in range(1, longest + 1):
            if size > 1:
                codes = mix(codes[:-1] * np.uint64(31) + h[size - 1 :])
                open_ = open_[:-1] & open_[1:] & self.joined[: len(codes)]
            places = codes % np.uint64(MAP_BITS)
            if size <= len(maps):
                open_ = open_ & _in_map(maps[size - 1], places)
            yield open_, places


def _words_of(texts: pa.Array) -> Iterator[_Texts]:
    for chunk in chunks(texts):
        words = split(chunk, SEPARATORS)
        if len(words.starts):
            row = np.repeat(np.arange(chunk.rows), np.diff(words.of_row))
            breaks = np.concatenate([[0], np.cumsum(BREAKS[chunk.data])])
            joined = (breaks[words.ends[:-1]] == breaks[words.starts[1:]]) & (row[1:] == row[:-1])
            yield _Texts(chunk, words, row, joined)


def _in_map(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (bits[codes >> np.uint64(6)] >> (codes & np.uint64(63))) & np.uint64(1) == 1


def frequent_places(texts: DataFrame, size: int, least: int, known: Broadcast) -> np.ndarray:
    """A map of the places whose phrases of ``size`` words occur ``least`` times or more together.

    ``known`` has the maps of all smaller sizes.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        new, waiting = [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            found, each = np.unique(np.concatenate([places, *new]), return_inverse=True)
            return found, np.bincount(each, np.concatenate([times, np.ones(waiting)])).astype(np.int64)

        def blocks() -> pa.RecordBatch:
            first = np.flatnonzero(np.diff(places // BLOCK, prepend=-1))
            packed = [
                pa.array([part.tobytes() for part in np.split(column, first[1:])] if len(first) else [], pa.binary())
                for column in ((places % BLOCK).astype("<u2"), times.astype("<u8"))
            ]
            return pa.RecordBatch.from_arrays([pa.array(places[first] // BLOCK), *packed], ["block", "places", "times"])

        for batch in batches:
            for some in _words_of(batch.column(0)):
                *_, (open_, codes) = some.phrases(known.value, size)
                new.append(codes[open_].astype(np.int64))
                waiting += len(new[-1])
                if waiting > TALLIED:
                    places, times = summed()
                    new, waiting = [], 0
                    if len(places) > TALLIED:
                        yield blocks()
                        places, times = places[:0], times[:0]
        places, times = summed()
        yield blocks()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = -1, np.zeros(BLOCK, np.int64)

        def found() -> pa.RecordBatch:
            large = np.packbits(sums >= least, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([large])], ["block", "bits"])

        for batch in batches:
            for at, places, times in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if at != block:
                    if block >= 0:
                        yield found()
                    block, sums = at, np.zeros(BLOCK, np.int64)
                sums[np.frombuffer(places, "<u2")] += np.frombuffer(times, "<i8")
        if block >= 0:
            yield found()

    tallied = texts.select("text").mapInArrow(tally, "block long, places binary, times binary")
    rows = tallied.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block long, bits binary").collect()
    out = np.zeros(MAP_BITS // 64, np.uint64)  # the rows are parts of this map
    for row in rows:
        out[row.block * BLOCK // 64 : (row.block + 1) * BLOCK // 64] = np.frombuffer(row.bits, np.uint64)
    return out


def phrases_of_texts(texts: pa.Array, longest: int, maps: Sequence[np.ndarray]) -> Iterator[tuple[int, int, list[bytes]]]:
    """Row number, number of all words, and phrases of each text that has words.

    Phrases have up to ``longest`` words, and all their parts are in the maps
    of frequent places; they come in lower case and with single spaces.
    """
    for some in _words_of(texts):
        chunk, starts, ends, row = some.chunk, some.words.starts, some.words.ends, some.row
        of_size = [np.flatnonzero(open_) for open_, _ in some.phrases(maps, longest)]
        first = np.concatenate(of_size)
        size = np.repeat(np.arange(longest), list(map(len, of_size)))
        order = np.argsort(first, kind="stable")
        first, last = first[order], (first + size)[order]
        wide = np.concatenate([[0], np.cumsum((starts[1:] - ends[:-1] > 1) | (chunk.data[ends[:-1]] == 0x09))])
        text = FOLD[chunk.data].tobytes()
        phrases = [text[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
        for i in np.flatnonzero(wide[last] > wide[first]).tolist():
            phrases[i] = b" ".join(phrases[i].split())
        bounds = np.searchsorted(row[first], np.arange(chunk.rows + 1)).tolist()
        for r, number in enumerate(np.diff(some.words.of_row).tolist()):
            if number:
                yield chunk.first + r, number, phrases[bounds[r] : bounds[r + 1]]


def _part(phrase: bytes) -> int:
    """The partition of all phrases that begin with the same two words."""
    return crc32(b" ".join(phrase.split(b" ", 2)[:2])) % PARTS


def count_phrases(texts: DataFrame, longest: int, least: int, known: Broadcast) -> DataFrame:
    """How often each phrase occurs in each language, if ``least`` times or more: a table (lang, phrase, times).

    Takes columns lang and text, and the maps of frequent places of all smaller
    sizes.  The empty phrase stands for all words of the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, total = PhraseTrie(), Counter()

        def runs(counts: Iterable[tuple[str, bytes, int]]) -> pa.RecordBatch:
            found: dict[tuple[str, int], tuple[list[bytes], list[int]]] = {}
            for language, phrase, times in counts:
                phrases, number = found.setdefault((language, _part(phrase)), ([], []))
                phrases.append(phrase)
                number.append(times)
            rows = [(*key, b"\n".join(phrases), np.array(times, "<i8").tobytes()) for key, (phrases, times) in found.items()]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.string(), pa.int64(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "part", "phrases", "times"])

        for batch in batches:
            languages = batch.column(0).to_pylist()
            for row, number, phrases in phrases_of_texts(batch.column(1), longest, known.value):
                total[languages[row]] += number
                trie.add(languages[row], phrases)
                if trie.held > HELD:
                    yield runs(trie.spilled(HELD // 4))
        yield runs(trie.spilled())
        yield runs((language, b"", number) for language, number in total.items())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sums = None, Counter()

        def found() -> pa.RecordBatch:
            kept = [(phrase, times) for phrase, times in sums.items() if times >= least or not phrase]
            return pa.RecordBatch.from_arrays(
                [pa.array([at[0]] * len(kept), pa.string()), pa.array([p for p, _ in kept], pa.binary()).cast(pa.string()), pa.array([n for _, n in kept], pa.int64())],
                ["lang", "phrase", "times"],
            )

        for batch in batches:
            for language, part, phrases, times in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (language, part) != at:
                    if at:
                        yield found()
                    at, sums = (language, part), Counter()
                for phrase, number in zip(phrases.split(b"\n"), np.frombuffer(times, "<i8").tolist(), strict=True):
                    sums[phrase] += number
        if at:
            yield found()

    runs = texts.select("lang", "text").mapInArrow(count, "lang string, part long, phrases binary, times binary")
    return runs.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(merge, "lang string, phrase string, times long")


def _score(together: str, words: str, left: str, right: str) -> Column:
    """floor(1000 * together * words / (left * right)), exact for counts up to the range of decimals."""
    a, n, l, r = (f"CAST({c} AS DECIMAL(19,0))" for c in (together, words, left, right))
    return F.expr(f"CAST(CAST(1000 AS DECIMAL(4,0)) * ({a} * {n}) div ({l} * {r}) AS BIGINT)")


def _words(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("_words", start, length), " ")


def collocations(
    docs: DataFrame, language: str = "lang", text: str = "text", least: int = LEAST_TIMES, top: int = 2000, covered: int = 100
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts are cut into pieces at stops and line ends, and pieces into words at
    spaces and tabs; A-Z count as a-z.  Candidates are phrases of two to five
    words that occur ``least`` times or more, overlaps included.  Cut in two,
    a phrase scores 1000 * a * n / (l * r), where a, l and r are the numbers
    of times that the phrase and its parts occur and n is the number of words
    of the language; the cut with the lowest score counts, of equal ones the
    first.  A candidate goes if a longer one holds it and occurs at least
    ``covered`` percent as often.  Equal scores are ordered by a and then by
    phrase.  A null language is ``und``; null and empty texts have no words;
    repeated rows count each time.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(f"`{language}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    maps: list[np.ndarray] = []
    for size in range(1, LONGEST):
        maps.append(frequent_places(texts, size, least, context.broadcast(maps)))
    counted = saved(count_phrases(texts, LONGEST, least, context.broadcast(maps)), "phrases")
    totals = counted.where("phrase = ''").select("lang", F.col("times").alias("n"))
    parts = counted.where("phrase <> ''").withColumn("_words", F.split("phrase", " ")).withColumn("_size", F.size("_words"))
    candidates = parts.where("_size > 1")

    cuts = candidates.select(
        "lang", "phrase", F.col("times").alias("a"), "_words", "_size", F.explode(F.sequence(F.lit(1), F.col("_size") - 1)).alias("cut")
    ).select("lang", "phrase", "a", "cut", _words(F.lit(1), F.col("cut")).alias("first"), _words(F.col("cut") + 1, F.col("_size")).alias("rest"))
    of = lambda part, times: parts.select("lang", F.col("phrase").alias(part), F.col("times").alias(times))
    scored = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(_score("a", "n", "l", "r").alias("score"), "cut", "a", "l", "r", "n")).alias("s"))

    sizes = F.filter(F.sequence(F.lit(2), F.lit(LONGEST - 1)), lambda k: k < F.col("_size"))
    inside = F.flatten(F.transform(sizes, lambda k: F.transform(F.sequence(F.lit(1), F.col("_size") - k + 1), lambda i: _words(i, k))))
    held = candidates.where("_size > 2").select("lang", "times", F.explode(inside).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("times").alias("within"))
    open_ = lowest.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < covered * F.col("s.a"), F.lit(True)))

    rows = numbered(open_.select("lang", "phrase", "s.*"), [F.col("lang"), F.desc("score"), F.desc("a"), F.col("phrase")], "_row")
    first = rows.groupBy("lang").agg(F.min("_row").alias("_first"))
    ranked = rows.join(first, "lang").withColumn("rank", F.col("_row") - F.col("_first") + 1).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
