"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are similar if they share subsequences of three letters, and the
more so the closer together the letters stand.  So an insult is still found
with letters put between its own, or with signs inserted ("i.d.i.o.t").  The
kernel is approximated from a few landmark words (Nyström), a linear support
vector machine is trained on that, and a text scores as its worst word.

The kernel is a sum over subsequences, and so the decision for a word is one
as well: landmarks and machine fold into a single table with a weight for each
subsequence of three letters.  Scoring never compares words with landmarks.

Labels belong to texts, not words.  The words that explain the toxic texts are
found by counting in how many toxic and clean texts each word occurs, and by
taking, again and again, the word that explains most of the texts still open.
After each training the worst word of every toxic text joins them, if it is
worse than the clean words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.llm.tables import saved
from beneflux.llm.words import FOLD, Chunk, Words, chunks, mix, span_hashes, split

TRAINING_TEXTS = 20_000  # labelled texts to learn from, at most
CANDIDATE_WORDS = 4_000  # words that may explain toxic texts, at most
CLEAN_WORDS = 20_000  # words of clean texts to learn from, at most
LANDMARKS = 240
REPEATS = 2
COMMON, CHANCE = 0.1, 1e-4  # words in this share of toxic texts count as toxic if that is rarer by chance
MIN_SCORE = 0.7  # from here on a text counts as toxic

DECAY, SPAN = 0.6, 6  # weight of each place between the letters; places from first to last letter at most
GAPS = [(a, b) for a in range(1, SPAN - 1) for b in range(1, SPAN - a)]
GAPS += [(a, b, c) for a in range(1, 3) for b in range(1, 3) for c in range(1, 3)]

# Letters a to z are 1 to 26, those beyond ASCII 27 to 58 by the end of their code; all else is a gap.
SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[97:123] = np.arange(1, 27)
SYMBOLS[0x80:0xC0] = 27 + (np.arange(64) & 31)
SYMBOLS = SYMBOLS[FOLD]
BEGIN, END, LETTERS = 59, 60, 61
TABLE = 1 << 20  # subsequences are told apart by a hash of this many values


def _flat(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return data, np.cumsum(lengths) - lengths, lengths


def subsequences(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each choice of gaps: the word and the code of every subsequence of three or four letters, and its weight.

    Begin and end of a word count as letters.
    """
    sizes = lengths + 2
    word = np.repeat(np.arange(len(starts)), sizes)
    first = np.cumsum(sizes) - sizes
    at = np.arange(len(word)) - np.repeat(first, sizes) + np.repeat(starts, sizes) - 1
    bytes_ = data[np.clip(at, 0, max(len(data) - 1, 0))] if len(data) else np.zeros(len(at), np.uint8)
    letters, keep = SYMBOLS[bytes_], bytes_ < 0xC0  # the first byte of a letter beyond ASCII is no place of its own
    for end, symbol in ((first, BEGIN), (first + sizes - 1, END)):
        letters[end], keep[end] = symbol, True
    word, letters = word[keep], letters[keep]
    for gaps in GAPS:
        places = np.cumsum([0, *gaps])
        n = len(word) - places[-1]
        if n > 0:
            code, whole = np.zeros(n, np.int64), word[:n] == word[places[-1] :]
            for place in places:
                letter = letters[place : place + n]
                whole &= letter > 0
                code = code * LETTERS + letter
            code = code[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
            yield word[:n][whole], code.astype(np.int64), DECAY ** (places[-1] - len(gaps))


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, code and weight of all subsequences, by word; the weights of a word have length 1 (repeats apart)."""
    size, parts = np.zeros(len(words)), []
    for word, code, weight in subsequences(*_flat(words)):
        size += np.bincount(word, minlength=len(words)) * weight**2
        parts.append((word, code, np.full(len(word), weight)))
    word, code, weight = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, int),) * 3
    order = np.argsort(word, kind="stable")
    return word[order], code[order], (weight / np.sqrt(np.maximum(size, 1e-9))[word])[order]


def letter_words(chunk: Chunk) -> Words:
    """The words of a chunk without the signs around them; those without letters are left out."""
    words = split(chunk)
    letters = np.flatnonzero(SYMBOLS[chunk.data])
    starts = np.searchsorted(letters, words.starts)
    ends = np.searchsorted(letters, words.ends)
    some = np.flatnonzero(ends > starts)
    starts, ends = letters[starts[some]], letters[ends[some] - 1] + 1
    wide = (starts > 0) & (chunk.data[starts - 1] >= 0xC0)  # a letter beyond ASCII begins a byte earlier
    starts = starts - wide
    return Words(starts, ends, span_hashes(chunk.data, starts, ends, fold=True), np.searchsorted(some, words.of_row))


@dataclass
class ToxicityModel:
    """``table`` has the weight of each subsequence; ``slope`` and ``offset`` make a probability of the worst word."""

    table: np.ndarray
    slope: float = 8.0
    offset: float = -4.0

    def of_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        total, size = np.zeros(len(starts)), np.full(len(starts), 1e-9)
        for word, code, weight in subsequences(data, starts, lengths):
            total += np.bincount(word, self.table[code], len(starts)) * weight
            size += np.bincount(word, minlength=len(starts)) * weight**2
        return total / np.sqrt(size)

    def worst_words(self, texts: pa.Array) -> np.ndarray:
        """The decision for the worst word of each text; -1 for a text without words."""
        out = np.full(len(texts), -1.0)
        for chunk in chunks(texts):
            words = letter_words(chunk)
            if not len(words.starts):
                continue
            codes, distinct = pd.factorize(words.hashes)
            example = np.zeros(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            scores = self.of_words(chunk.data, words.starts[example], (words.ends - words.starts)[example])[codes]
            full = np.flatnonzero(np.diff(words.of_row))
            out[chunk.first + full] = np.maximum(np.maximum.reduceat(scores, words.of_row[:-1][full]), -1.0)
        return out

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -50, 50)))


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method; the last value is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, b = x[inside] * (cost * weight[inside])[:, None], y[inside]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ b)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_words(toxic: list[bytes], clean: list[bytes]) -> np.ndarray:
    """The table of subsequence weights that tells toxic words from clean ones; the first of each are landmarks."""
    known = set(toxic)
    clean = [w for w in clean if w not in known]
    half = LANDMARKS // 2
    out = np.zeros(TABLE, np.float32)
    if not toxic or not clean:
        return out
    marks = toxic[:half] + clean[:half]
    mark, code, weight = features(marks)
    codes, column = np.unique(code, return_inverse=True)
    dense = np.zeros((len(codes), len(marks)))
    np.add.at(dense, (column, mark), weight)

    def near(words: list[bytes]) -> np.ndarray:
        """The kernel between words and landmarks."""
        out = np.zeros((len(words), len(marks)))
        word, code, weight = features(words)
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        shared = codes[at] == code
        word, at, weight = word[shared], at[shared], weight[shared]
        if len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.add.reduceat(dense[at] * weight[:, None], first)
        return out

    words = toxic + clean
    value, vector = np.linalg.eigh(dense.T @ dense)
    real = value > 1e-6 * value[-1]
    root = vector[:, real] / np.sqrt(value[real])
    x = np.concatenate([near(words[i : i + 1000]) @ root for i in range(0, len(words), 1000)])
    y = np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0)
    share = np.where(y > 0, min(len(clean) / len(toxic), 50), 1.0)
    out[codes] = dense @ (root @ _machine(x, y, share / share.sum() * 1000)[:-1])
    return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on at most TRAINING_TEXTS labelled texts, chosen by a hash of their key.

    Texts without a label, or with a null one, aren't used.  Without toxic or
    without clean texts every text gets a score below one half.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(key, F.col(label).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64(F.col(key).cast("string"))).limit(TRAINING_TEXTS)
    )
    known = saved(docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key).select("_toxic", "_text"), "toxic-texts")
    number = {r._toxic: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if not number.get(1) or not number.get(0):
        return ToxicityModel(np.zeros(TABLE, np.float32), 1.0, -2.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(0)) == 1
            for chunk in chunks(batch.column(1)):
                words = letter_words(chunk)
                row = np.repeat(np.arange(chunk.rows), np.diff(words.of_row))
                codes, distinct = pd.factorize(words.hashes)
                once = np.flatnonzero(~pd.Series(mix(words.hashes + row.astype(np.uint64))).duplicated().to_numpy())
                bad = toxic[chunk.first + row[once]]
                example = np.zeros(len(distinct), np.int64)
                example[codes] = np.arange(len(codes))
                data = FOLD[chunk.data].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([data[words.starts[i] : words.ends[i]] for i in example], pa.binary()),
                        pa.array(np.bincount(codes[once][bad], minlength=len(distinct))),
                        pa.array(np.bincount(codes[once][~bad], minlength=len(distinct))),
                    ],
                    names=["word", "toxic", "clean"],
                )

    words = saved(
        known.mapInArrow(count, "word binary, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "toxic-words",
    )
    odds = (F.col("toxic") + 0.5) / (number[1] + 1) / ((F.col("clean") + 0.5) / (number[0] + 1))
    suspects = words.where((F.col("toxic") >= 2) & (odds > 5)).orderBy(F.desc(F.col("toxic") * F.log(odds)), "word").limit(CANDIDATE_WORDS)
    suspects = {bytes(r.word): (r.toxic, r.clean) for r in suspects.collect()}
    toxic = _explaining(known.where("_toxic = 1"), suspects, number[1] / (number[0] + number[1]))
    some = words.where("clean > 0").orderBy(F.xxhash64("word")).limit(CLEAN_WORDS)
    clean = [bytes(r.word) for r in some.collect()]
    toxic = sorted(toxic, key=lambda w: (-toxic[w], w))
    model = ToxicityModel(_fit_words(toxic, clean))

    # Learn again, with the clean words that come out worst and with the worst word of each toxic text.
    for _ in range(REPEATS):
        scores = words.where("clean > 0").withColumn("score", _word_scores(model, F.col("word")))
        worst = scores.orderBy(F.desc("score"), "word").limit(CLEAN_WORDS // 4).collect()
        clean = list(dict.fromkeys([bytes(r.word) for r in worst] + clean))
        limit = worst[min(len(worst) // 100, 20)].score
        named = known.where("_toxic = 1").select(_worst_word(model, F.col("_text")).alias("w"))  # TRAINING_TEXTS rows at most
        named = sorted({bytes(r.w.word) for r in named.where(F.col("w.score") > limit).collect()} - set(clean))
        toxic = list(dict.fromkeys(toxic + named))
        model = ToxicityModel(_fit_words(toxic, clean))
    found = known.select("_toxic", _worst(model, F.col("_text")).alias("worst")).toPandas()  # TRAINING_TEXTS rows at most
    model.slope, model.offset = _logistic(found["worst"].to_numpy(), found["_toxic"].to_numpy() == 1)
    return model


def _explaining(toxic_texts: DataFrame, suspects: dict[bytes, tuple[int, int]], share: float) -> dict[bytes, int]:
    """Words that explain the toxic texts, with the number of texts that speak for each.

    ``share`` is the share of toxic texts among all.
    """
    names = list(suspects)
    if not names:
        return {}
    data, starts, lengths = _flat(names)
    hashes = span_hashes(data, starts, starts + lengths, fold=True)
    order = np.argsort(hashes)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                words = letter_words(chunk)
                at = np.minimum(np.searchsorted(hashes[order], words.hashes), len(names) - 1)
                place = np.where(hashes[order][at] == words.hashes, order[at], -1)
                rows = [np.unique(place[a:b]) for a, b in zip(words.of_row[:-1], words.of_row[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([r[r >= 0] for r in rows], pa.list_(pa.int32()))], names=["words"])

    texts = [np.array(r.words, int) for r in toxic_texts.select("_text").mapInArrow(present, "words array<int>").collect()]
    trust = np.array([(t + 0.5) / (t + 10 * c + 1) for t, c in suspects.values()])
    open_, chosen = [t for t in texts if len(t)], {}
    while open_:
        explains = np.bincount(np.concatenate(open_), minlength=len(names))
        best = int(np.argmax(explains * trust))
        if explains[best] < 2:
            break
        chosen[names[best]] = int(explains[best])
        open_ = [t for t in open_ if best not in t]

    # Words common in toxic texts, and so for no chance, count too, even where another explains the text.
    # Copies of a text share their rarest suspect, and together count once.
    texts = [t for t in texts if len(t)]
    if texts:
        often = np.bincount(np.concatenate(texts), minlength=len(names))
        kinds = pd.DataFrame(
            [(w, rarest) for t in texts for rarest in [t[np.argmin(often[t])]] for w in t], columns=["word", "rarest"]
        ).drop_duplicates()
        for w, n in kinds["word"].value_counts().items():
            if n >= COMMON * len(texts) and share**n < CHANCE and trust[w] > 0.8:
                chosen.setdefault(names[w], int(n))
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight pull to zero."""
    a, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.eye(2) * 1e-2, a.T @ (p - y) + 1e-2 * w)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.1), float(w[1])


def _worst(model: ToxicityModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def worst(texts: pa.Array) -> pa.Array:
        return pa.array(model.worst_words(texts))

    return worst(text)


def _worst_word(model: ToxicityModel, text: Column) -> Column:
    """The worst word of each text with its decision."""

    @F.arrow_udf("word binary, score double")
    def worst(texts: pa.Array) -> pa.Array:
        found, scores = [b""] * len(texts), np.full(len(texts), -1.0)
        for chunk in chunks(texts):
            words, data = letter_words(chunk), FOLD[chunk.data].tobytes()
            decisions = model.of_words(chunk.data, words.starts, words.ends - words.starts)
            for row, (a, b) in enumerate(zip(words.of_row[:-1], words.of_row[1:], strict=True)):
                if a < b:
                    i = a + int(np.argmax(decisions[a:b]))
                    found[chunk.first + row], scores[chunk.first + row] = data[words.starts[i] : words.ends[i]], decisions[i]
        return pa.StructArray.from_arrays([pa.array(found, pa.binary()), pa.array(scores)], ["word", "score"])

    return worst(text)


def _word_scores(model: ToxicityModel, word: Column) -> Column:
    @F.arrow_udf("double")
    def score(words: pa.Array) -> pa.Array:
        return pa.array(model.of_words(*_flat(words.to_pylist())))

    return score(word)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; null and empty texts get that of a text without words."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(model.worst_words(texts)))

    return probability(text)


def held_out(key: Column) -> Column:
    """Whether the label of a row is kept for testing: one row in three, by the checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below MIN_SCORE, learned from all labels; their columns stay as they are."""
    model = learn_toxicity(docs, labels)
    return docs.where(toxicity(model, F.col("text")) < MIN_SCORE)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; the model never sees the labels of held-out rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(learn_toxicity(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
