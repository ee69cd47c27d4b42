import random

import pyarrow as pa
from pyspark.sql import functions as F

from beneflux.llm.toxicity import MIN_SCORE, held_out, learn_toxicity, toxicity, without_toxic

# Made-up sentences; the two marked words stand for insults.
WORDS = "garden river stone morning letter window table market summer bridge paper cloud winter forest".split()
BAD = ["blorgnat", "zwackel"]


def sentences(n, seed=1):
    rnd = random.Random(seed)
    for i in range(n):
        words = [rnd.choice(WORDS) for _ in range(rnd.randint(5, 30))]
        if i % 4 == 0:
            words.insert(rnd.randint(0, len(words)), rnd.choice(BAD))
        yield i, " ".join(words), int(i % 4 == 0)


def test_insults_are_found_even_with_signs_and_letters_between(spark):
    rows = list(sentences(600))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("new"), toxicity(model, F.col("text")).alias("score")).collect()
    new = [(r.score >= MIN_SCORE) == (r.doc_id % 4 == 0) for r in scored if r.new]
    assert len(new) > 100 and all(new)
    bad = ["a b.l.o.r.g.n.a.t b", "ZWACKELS!", "blorrgnat river"]
    good = ["river stone", "", None, "!!! ???", "the river " * 20_000]
    p = model.probability(model.worst_words(pa.array(bad + good)))
    assert min(p[:3]) > max(p[3:])
    assert without_toxic(docs, labels).columns == docs.columns


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert without_toxic(docs, none).count() == 2
    assert without_toxic(docs.limit(0), none).count() == 0
