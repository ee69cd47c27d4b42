"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

Emails, IP addresses, payment cards and phone numbers with a country code are
found by patterns and checks.  The random field labels every word with a digit
or an at sign.  Neighbouring words share a potential, and so do repeated or
similar words however far apart, such as a phone number once with and once
without its country code.  Messages are passed until the labels of a document
agree.  Its words that then almost surely are personal data join the found ones.

The field is trained on a bounded sample of the same texts, with the patterns
as teachers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.llm.words import chunks, split

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 5_000  # texts that the field is trained on, at most
SURE = 0.95  # probability from which a word counts as personal data
ROUNDS = 12  # of message passing

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
NO_LETTER = re.compile(r"[\W_]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check that the last digit of a payment card's number makes."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of all personal data found by patterns, by kind and start; linear in the length of the text."""
    out, free, last = [], 0, 0
    if "@" in text:
        for at in re.finditer("@", text):
            before = text[max(free, last) : at.start()]
            last = at.end()
            if (start := len(before.rstrip(LOCAL))) < len(before) and (domain := DOMAIN.match(text, at.start())):
                out.append(("email", at.start() - len(before) + start, domain.end()))
                free = domain.end()
    out += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NO_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            out.append(("card", m.start(), m.end()))
    out += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return out


def marked_words(texts: pa.Array) -> Iterator[tuple[int, str, list[tuple[int, int]]]]:
    """Each text with an at sign or digit, its place in the column, and where its words with one are (code points)."""
    marks = np.zeros(256, bool)
    marks[[64, *range(48, 58)]] = True
    for chunk in chunks(texts):
        words = split(chunk)
        if not len(words.starts):
            continue
        sofar = np.concatenate([[0], np.cumsum(marks[chunk.data], dtype=np.int64)])
        marked = np.flatnonzero(sofar[words.ends] > sofar[words.starts])
        if not len(marked):
            continue
        points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80, dtype=np.int64)])
        bounds = np.searchsorted(marked, words.of_row)
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            own, first = marked[bounds[row] : bounds[row + 1]], chunk.offsets[row]
            text = chunk.data[first : chunk.offsets[row + 1]].tobytes().decode()
            at = [(points[words.starts[own]] - points[first]).tolist(), (points[words.ends[own]] - points[first]).tolist()]
            yield chunk.first + row, text, list(zip(*at, strict=True))


def word_features(word: str, before: str) -> list[float]:
    """The form of a word, and of the marked word right before it."""
    digits = len(NO_DIGIT.sub("", word))
    parts = word.strip(".,;:()").split(".")
    octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    name, at, domain = word.partition("@")
    return [
        1.0, bool(at), bool(name and at and "." in domain.strip(".")), octets, word[:1] == "+", "(" in word, "-" in word,
        digits < 3, 3 <= digits <= 4, 5 <= digits <= 8, 9 <= digits <= 12, 13 <= digits <= 19, digits > 19,
        13 <= digits <= 19 and passes_luhn(NO_DIGIT.sub("", word)), any(c.isalpha() for c in word), before[:1] == "+", "(" in before,
    ]


@dataclass
class Field:
    """Weights of the features for each label (none, then KINDS), and potentials of neighbours and of similar words."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, features: np.ndarray, chain: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Label probabilities of the words of a document, by loopy belief propagation over both kinds of links."""
        own = np.exp(np.clip(features @ self.weights, -30, 30))
        own /= own.sum(1, keepdims=True)
        links = np.concatenate([chain, skip])
        if not len(links):
            return own
        potential = np.concatenate([np.broadcast_to(self.chain, (len(chain), 5, 5)), np.broadcast_to(self.skip, (len(skip), 5, 5))])
        source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))  # the message the other way
        message = np.full((len(source), 5), 0.2)
        for _ in range(ROUNDS):
            total = np.log(own)
            np.add.at(total, target, np.log(message))
            sent = total[source] - np.log(message[back])
            sent = np.einsum("ei,eij->ej", np.exp(sent - sent.max(1, keepdims=True)), potential)
            message = 0.5 * message + 0.5 * np.maximum(sent / sent.sum(1, keepdims=True), 1e-12)
        total = np.log(own)
        np.add.at(total, target, np.log(message))
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def document_graph(text: str, at: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the marked words, links between neighbours, and links to the last similar word.

    Words are similar if they have the same letters and digits, or end in the
    same seven digits.
    """
    features, chain, skip, seen = [], [], [], {}
    before, end = "", -2
    for i, (start, stop) in enumerate(at):
        near = start - end == 1
        word = text[start:stop]
        features.append(word_features(word, before if near else ""))
        if near:
            chain.append((i - 1, i))
        digits = NO_DIGIT.sub("", word)
        for name in {NO_LETTER.sub("", word).lower(), digits[-7:]}:
            if len(name) >= 7:
                if name in seen and seen[name] != i:
                    skip.append((seen[name], i))
                seen[name] = i
        before, end = word, stop
    pairs = lambda x: np.array(x, int).reshape(-1, 2)
    return np.array(features, float), pairs(chain), pairs(skip)


def taught_labels(at: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """The label of each marked word by the patterns: that of a span that it overlaps, else 0."""
    labels = np.zeros(len(at), int)
    starts = np.array([a for a, _ in at])
    ends = np.array([b for _, b in at])
    for kind, start, end in reversed(spans):
        labels[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = KINDS.index(kind) + 1
    return labels


def train_field(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Field:
    """Learn from at most TRAINING_TEXTS texts, chosen by a hash of their key, as the patterns label them."""
    chosen = docs.select(key).dropna().orderBy(F.xxhash64(key)).limit(TRAINING_TEXTS)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, pairs = [np.zeros((0, 17))], [np.zeros(0, int)], np.zeros((2, 5, 5), int)
            for _, content, at in marked_words(batch.column(0)):
                features, chain, skip = document_graph(content, at)
                labels = taught_labels(at, pattern_spans(content))
                x.append(features)
                y.append(labels)
                for n, links in enumerate((chain, skip)):
                    np.add.at(pairs[n], (labels[links[:, 0]], labels[links[:, 1]]), 1)
            # equal words are counted, which leaves a few hundred rows however long the texts are
            rows, number = np.unique(np.column_stack([np.concatenate(x), np.concatenate(y)]), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows.ravel()], pa.list_(pa.float64())), pa.array([number], pa.list_(pa.int64())), pa.array([pairs.ravel()], pa.list_(pa.int64()))],
                names=["rows", "number", "pairs"],
            )

    known = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key).select("_text")
    parts = known.mapInArrow(label, "rows array<double>, number array<long>, pairs array<long>").collect()
    rows = np.concatenate([np.array(p.rows).reshape(-1, 18) for p in parts] or [np.zeros((0, 18))])
    number = np.concatenate([np.array(p.number) for p in parts] or [np.zeros(0)])
    pairs = sum((np.array(p.pairs).reshape(2, 5, 5) for p in parts), np.zeros((2, 5, 5)))
    x, y = rows[:, :17], np.eye(5)[rows[:, 17].astype(int)]
    weights = np.zeros((17, 5))
    weights[0, 0] = 1.0  # without examples no word is personal data
    scale = max(number.sum(), 1)
    for _ in range(1500 if len(x) else 0):
        p = np.exp(x @ weights - (x @ weights).max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        weights -= 2.0 * (x.T @ ((p - y) * number[:, None]) / scale + 1e-5 * weights)

    def potential(count: np.ndarray, same: float) -> np.ndarray:
        """How much more often two labels meet than by chance; few examples leave it near ``same`` on the diagonal."""
        count = count + count.T + np.eye(5) * same + 0.5
        return np.clip(count * count.sum() / np.outer(count.sum(0), count.sum(1)), 0.02, 50)

    return Field(weights, potential(pairs[0], 2.0), potential(pairs[1], 20.0))


def find_private(field: Field, texts: pa.Array) -> list[tuple[list[Span], list[Span]]]:
    """For each whole text the spans by patterns and those that the field adds, each by kind and start."""
    out: list[tuple[list[Span], list[Span]]] = [([], [])] * len(texts)
    for row, text, at in marked_words(texts):
        base = pattern_spans(text)
        added: list[Span] = []
        open_ = taught_labels(at, base) == 0
        if open_.any():
            chances = field.probabilities(*document_graph(text, at))
            label = chances[:, 1:].argmax(1)
            sure = np.flatnonzero(open_ & (chances[:, 1:].max(1) >= SURE))
            for i in sure.tolist():
                start, end = at[i]
                word = text[start:end]
                start, end = start + len(word) - len(word.lstrip(".,;:([\"'")), end - len(word) + len(word.rstrip(".,;:)]\"'"))
                kind = KINDS[label[i]]
                if added and added[-1][0] == kind and i and at[i - 1][1] + 1 == at[i][0] and i - 1 in sure:
                    added[-1] = (kind, added[-1][1], end)
                elif start < end:
                    added.append((kind, start, end))
        out[row] = (base, sorted(added, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def private_spans(field: Field, text: Column) -> Column:
    """A list of (kind, start, end, base) for each text; base tells spans found by patterns."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [
            sorted([(*s, True) for s in base] + [(*s, False) for s in added], key=lambda s: (KINDS.index(s[0]), s[1]))
            for base, added in find_private(field, texts)
        ]
        names = ("kind", "start", "end", "base")
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        return pa.array([[dict(zip(names, s, strict=True)) for s in row] for row in rows], pa.list_(kind))

    return spans(text)


def redacted(field: Field, text: Column) -> Column:
    """The text with each span of personal data replaced by its kind, such as [EMAIL]; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for row, (base, added) in enumerate(find_private(field, texts)):
            if base or added:
                parts, at = [], 0
                for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += [out[row][at:start], f"[{kind.upper()}]"]
                    at = max(at, end)
                out[row] = "".join(parts) + out[row][at:]
        return pa.array(out, pa.string())

    return redact(text)


def without_private(docs: DataFrame) -> DataFrame:
    """All documents with their personal data replaced; n_chars is the new length."""
    return docs.withColumn("text", redacted(train_field(docs), F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: numbers and a digest of the spans by patterns, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", private_spans(train_field(docs), F.col("text")).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["base"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[number(kind) for kind in KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
