"""Text quality from the document itself and from the site that it comes from.

A logistic classifier reads the form of a text: capitals, signs, repeats.  Its
probabilities are summed by host and by path within a host, and each sum is
shrunk toward the level above (empirical Bayes): a path with few documents
takes after its host, a host with few after all documents.  How strongly is
estimated from how much the groups of a level really differ.  The posterior of
a document's path then replaces the overall prior in its own probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.llm.words import chunks, span_hashes, split

TRAINING_TEXTS = 20_000  # labelled texts to learn from, at most
MIN_QUALITY = 0.5  # documents below are rejected
PRIOR_RANGE = (2.0, 10_000.0)  # weight of a level's prior, in documents

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, [33, 44, 46, 58, 59, 63, 39, 34, 45, 40, 41])
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP
_MARK = _BYTES == 33
_LINE_END = _BYTES == 10

FEATURES = (
    "capitals", "digits", "signs", "stops", "exclamation marks", "repeats of the last word", "distinct words",
    "words without letters", "capital words", "word length", "log of words", "repeated lines",
)


def form_of_texts(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; zeros for an empty or null one."""
    out = np.zeros((len(texts), len(FEATURES)))
    for chunk in chunks(texts):
        words = split(chunk)
        n = np.diff(words.of_row)
        size, some = np.maximum(np.diff(chunk.offsets), 1), np.maximum(n, 1)

        def share(flags: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return (total[bounds[1:]] - total[bounds[:-1]]) / of

        b, rows = chunk.data, slice(chunk.first, chunk.first + chunk.rows)
        for i, kind in enumerate((_UPPER, _DIGIT, _SIGN, _STOP, _MARK)):
            out[rows, i] = share(kind[b], chunk.offsets, size)
        if not len(words.starts):
            continue
        row = np.repeat(np.arange(chunk.rows), n)
        same = np.zeros(len(row), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
        again = pd.Series(words.hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated().to_numpy()
        first, second = b[words.starts], b[np.minimum(words.starts + 1, len(b) - 1)]
        letters = np.concatenate([[0], np.cumsum(_LETTER[b], dtype=np.int64)])
        lengths = words.ends - words.starts
        out[rows, 5] = share(same, words.of_row, some)
        out[rows, 6] = share(~again, words.of_row, some) * np.log1p(n)
        out[rows, 7] = share(letters[words.ends] == letters[words.starts], words.of_row, some)
        out[rows, 8] = share(_UPPER[first] & _UPPER[second] & (lengths > 1), words.of_row, some)
        out[rows, 9] = share(lengths, words.of_row, some)
        out[rows, 10] = np.log1p(n)
        end = np.unique(np.concatenate([np.flatnonzero(_LINE_END[b]) + 1, chunk.offsets[1:][size > 0]]))
        end = end[end > 0]
        start = np.concatenate([[0], end[:-1]])
        of_line = np.searchsorted(chunk.offsets, start, "right") - 1
        lines = pd.Series(span_hashes(b, start, end) + of_line.astype(np.uint64))
        repeated = np.bincount(of_line, np.where(lines.duplicated().to_numpy(), end - start, 0), chunk.rows)
        out[rows, 11] = repeated[: chunk.rows] / size
    return out


@dataclass
class QualityModel:
    """Logistic classifier over the features, their squares and square roots."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_wide((features - self.mean) / self.scale) @ self.weights, -30, 30)))


def _wide(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -8, 8)
    return np.column_stack([x, np.sqrt(np.abs(x)) * np.sign(x), np.minimum(x * x, 16), np.ones(len(x))])


def fit_form(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit by Newton's method with ridge; the labels' share of good texts becomes the prior."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = _wide((features - mean) / scale)
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - good) + ridge @ w)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, scale, w, float((good.sum() + 1) / (len(good) + 2)))


def learn_form(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on at most TRAINING_TEXTS labelled texts, chosen by a hash of their key; null labels aren't used.

    Without labels of both kinds every text gets the prior.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(key, F.col(label).cast("int").alias("_good"))
        .orderBy(F.xxhash64(F.col(key).cast("string"))).limit(TRAINING_TEXTS)
    )

    @F.arrow_udf("array<double>")
    def form(texts: pa.Array) -> pa.Array:
        return pa.array(list(form_of_texts(texts)), pa.list_(pa.float64()))

    known = docs.select(key, text).join(F.broadcast(chosen), key).select("_good", form(F.col(text)).alias("form"))
    rows = known.collect()  # TRAINING_TEXTS rows of a few numbers at most
    good = np.array([r._good == 1 for r in rows], float)
    if not 0 < good.sum() < len(good):
        n = len(FEATURES)
        prior = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(n), np.ones(n), np.append(np.zeros(3 * n), np.log(prior / (1 - prior))), prior)
    return fit_form(np.array([r.form for r in rows]), good)


def form_quality(model: QualityModel, text: Column) -> Column:
    """Probability that a whole text is good, from its form alone."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(form_of_texts(texts)))

    return probability(text)


def _prior_weight(between: float, mean: float) -> float:
    """Documents that a level's mean counts for, from the variance of true rates between its groups."""
    return float(np.clip(mean * (1 - mean) / between - 1 if between > 0 else PRIOR_RANGE[1], *PRIOR_RANGE))


def site_posteriors(evidence: DataFrame) -> tuple[DataFrame, float]:
    """Shrunk rates of all paths of a table with columns host, path and p, and the overall rate.

    Returns host, path, n, total, host_rate, path_rate and the weight of the
    host's rate in that of its paths.  Rows are summed before they are
    shuffled, so a host may hold any share of them.
    """
    paths = evidence.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("total"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("total").alias("host_total"))
    both = paths.join(hosts, paths.host.eqNullSafe(hosts.host)).drop(hosts.host)

    def spread(rate: Column, above: Column, n: Column) -> Column:
        """What the rates of groups differ beyond chance, weighted by their documents."""
        return F.sum(n * (F.pow(rate - above, 2) - above * (1 - above) / n)) / F.sum(n)

    overall = hosts.agg(F.sum("host_total") / F.sum("host_n")).first()[0]
    overall = min(max(float(overall if overall is not None else 0.5), 1e-6), 1 - 1e-6)
    mean = F.lit(overall)
    of_hosts = hosts.agg(spread(F.col("host_total") / F.col("host_n"), mean, F.col("host_n"))).first()[0] or 0.0
    of_paths = both.agg(spread(F.col("total") / F.col("n"), F.col("host_total") / F.col("host_n"), F.col("n"))).first()[0] or 0.0
    host_weight, path_weight = _prior_weight(of_hosts, overall), _prior_weight(of_paths, overall)
    rates = both.withColumn("host_rate", (F.col("host_total") + mean * host_weight) / (F.col("host_n") + host_weight))
    return rates.select(
        "host", "path", "n", "total", "host_rate",
        ((F.col("total") + F.col("host_rate") * path_weight) / (F.col("n") + path_weight)).alias("path_rate"),
        F.lit(path_weight).alias("weight"),
    ), overall


def with_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, text: str = "text") -> DataFrame:
    """All rows with a struct ``_quality``: form, host_rate, path_rate and the combined quality.

    A document's own evidence is taken out of its path's sum first.  Rows
    with a null host or path form groups of their own.
    """
    rows = docs.withColumn("_site", F.struct(host.alias("host"), path.alias("path"), form_quality(model, F.col(text)).alias("p")))
    sites, overall = site_posteriors(docs.select(host.alias("host"), path.alias("path"), form_quality(model, F.col(text)).alias("p")))
    sites = sites.select(F.struct(*sites.columns).alias("_rates"))
    joined = rows.join(
        sites, F.col("_site.host").eqNullSafe(F.col("_rates.host")) & F.col("_site.path").eqNullSafe(F.col("_rates.path")), "left"
    )
    p, r = F.col("_site.p"), F.col("_rates")
    others = (r["total"] - p + r["host_rate"] * r["weight"]) / (r["n"] - 1 + r["weight"])

    def odds(x: Column | float) -> Column:
        x = F.least(F.greatest(x if isinstance(x, Column) else F.lit(x), F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(x / (1 - x))

    combined = 1 / (1 + F.exp(-(odds(p) + odds(others) - odds(overall))))
    quality = F.struct(p.alias("form"), r["host_rate"].alias("host_rate"), r["path_rate"].alias("path_rate"), combined.alias("quality"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], quality.alias("_quality"))


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source (the host) and by language within it (the path)."""
    return with_quality(docs, learn_form(docs, labels), F.col("source"), F.col("lang"))


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality is at least MIN_QUALITY; their columns stay as they are."""
    return _judged(docs, labels).where(F.col("_quality.quality") >= MIN_QUALITY).drop("_quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, with what it is made of, and whether they are kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "text")
    judged = _judged(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "_quality.*", (F.col("_quality.quality") >= MIN_QUALITY).alias("kept"))


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each source and of each language within it, shrunk toward the level above; n counts its documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_form(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    sites, _ = site_posteriors(docs.select(F.col("source").alias("host"), F.col("lang").alias("path"), form_quality(model, F.col("text")).alias("p")))
    return sites.select("host", "path", "n", "host_rate", "path_rate")
