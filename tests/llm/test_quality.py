import random

import pytest
from pyspark.sql import functions as F

from beneflux.llm.quality import learn_form, site_posteriors, site_quality, with_quality, without_poor


def documents(n=400):
    """Made-up texts: every fifth is shouted junk."""
    rnd = random.Random(2)
    for i in range(n):
        words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(10, 60))]
        text = " ".join(w.upper() + "!!" for w in words) if i % 5 == 0 else " ".join(words).capitalize() + "."
        yield i, text, "a.org" if i % 3 else None, "/x", i


def test_junk_goes_and_good_documents_stay(spark):
    rows = list(documents())
    docs = spark.createDataFrame([*rows, (900, None, "b.org", "/x", 1), (901, "", "b.org", "/y", 1)], "doc_id long, text string, source string, lang string, p long")
    labels = spark.createDataFrame([(r[0], int(r[0] % 5 > 0)) for r in rows if r[0] % 2], "doc_id long, quality int")
    kept = without_poor(docs, labels)
    assert kept.columns == docs.columns
    kept = {r.doc_id for r in kept.collect()} - {900, 901}
    assert kept == {r[0] for r in rows if r[0] % 5}


def test_small_sites_take_after_the_level_above(spark):
    rows = [("big", "/a", 0.9)] * 400 + [("big", "/b", 0.1)] + [("bad", "/c", 0.2)] * 300 + [(None, None, 0.5)]
    sites, overall = site_posteriors(spark.createDataFrame(rows, "host string, path string, p double"))
    sites = {(r.host, r.path): r for r in sites.collect()}
    assert overall == pytest.approx(sum(r[2] for r in rows) / len(rows))
    assert len(sites) == 4
    assert sites["big", "/a"].path_rate == pytest.approx(0.9, abs=0.02)
    assert 0.1 < sites["big", "/b"].path_rate < sites["big", "/b"].host_rate


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en")], "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert with_quality(docs, learn_form(docs, none), F.col("source"), F.col("lang")).count() == 1
    assert without_poor(docs.limit(0), none).count() == 0


def test_every_site_has_one_rate(spark, data_dir):
    sites = site_quality(spark, f"{data_dir}/sf0.001").collect()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert {(r.host, r.path): r.n for r in sites} == {(r.source, r.lang): r["count"] for r in docs.groupBy("source", "lang").count().collect()}
    assert all(0 < r.path_rate < 1 and 0 < r.host_rate < 1 for r in sites)
