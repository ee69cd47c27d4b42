import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from beneflux.llm.repeats import find_runs, periodic_runs, run_digests, runs_of_words, without_loops
from pyspark.sql import functions as F


def runs_by_trying_all(words, least):
    """Every stretch with every period, extended as far as it goes."""
    n, out = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            if length >= max(least, 2 * q):
                out.setdefault((i, length), q)  # the smallest period comes first
            i = end + 1
    return sorted((s, length, q) for (s, length), q in out.items())


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_those_found_by_trying_all(seed):
    rnd = random.Random(seed)
    words = [rnd.randrange(1 + seed % 4) for _ in range(rnd.randrange(80))]
    if seed % 2:  # a loop inside other words
        words += [rnd.randrange(3) for _ in range(rnd.randrange(1, 6))] * rnd.randrange(2, 9) + words[:9]
    for least in (2, 5, 12):
        codes = np.array([*words, 99])
        assert runs_of_words(np.unique(codes, return_inverse=True)[1], least) == runs_by_trying_all(words, least)


def test_each_text_has_its_own_runs():
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice("ab") for _ in range(rnd.randrange(50))) for _ in range(300)] + ["x " * 9, "x " * 9, None, ""]
    got = {i: [] for i in range(len(texts))}
    for chunk, *_, found in find_runs(pa.array(texts)):
        for row, *run in found.tolist():
            got[chunk.first + row].append(tuple(run))
    assert got == {i: runs_by_trying_all((t or "").split(), 12) for i, t in enumerate(texts)}


def test_many_places_of_one_phrase():
    """A phrase that stands in thousands of places must not be compared with itself pair by pair."""
    codes = np.concatenate([np.append(np.arange(8), 100 + k) for k in range(20_000)])
    assert runs_of_words(np.append(codes, 50), 12) == []


def test_digests_and_rest(spark):
    loop = "go on " * 7
    texts = [None, "", "  ", "one two", f"Start {loop}end", "a\tb\n" * 6 + "É", "x " * 500, "Go on go on " * 4, "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    rows = {r.doc_id: r for r in run_digests(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = "".join(c if c not in "\t\n" else " " for c in text or "").split()
        runs, dropped = runs_by_trying_all(words, 12), set()
        for s, length, q in runs:
            dropped |= set(range(s + q, s + length))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        r = rows[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == sha("".join(f"{a},{b},{c}\n" for a, b, c in runs))
        assert r.collapsed_sha256 == sha(" ".join(w for k, w in enumerate(words) if k not in dropped))
    assert run_digests(docs.limit(0)).count() == 0


def test_other_texts_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a  b\n"), (2, None), (3, "well " + "no way " * 6)], "id long, text string").withColumn("runs", F.lit(5))
    assert [tuple(r) for r in without_loops(docs).orderBy("id").collect()] == [(1, "a  b\n", 5), (2, None, 5), (3, "well no way", 5)]
    assert docs.select(periodic_runs(F.col("text"), 100).alias("f")).where("size(f.runs) > 0").count() == 0
