import random
import re

import pytest

from beneflux.llm.components import components
from beneflux.llm.forest import near_duplicates, without_near_duplicates


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def classes_by_all_pairs(rows, words, percent):
    sets = {i: shingle_set(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_documents(seed):
    """Groups of copies with a few words changed, single documents, and odd ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    texts = ["", None, " \n ", "one", "One", "two words", "x " * 3000]
    for size in (1, 2, 3, 40, 300):
        base = [word() for _ in range(rnd.randint(60, 150))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rnd.randint(0, 7)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
    texts += [" ".join(word() for _ in range(50)) for _ in range(60)]
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_classes_are_those_of_all_pairs(spark, words, percent):
    rows = made_up_documents(words)
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, node int, a int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=words, percent=percent).collect()}
    assert got == classes_by_all_pairs(rows, words, percent)


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (2, None, "z"), (4, None, "z")], "doc_id long, text string, source string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_keep_their_own_texts(spark):
    one, other = " ".join("abcdefghijklmnopqrst"), " ".join("0123456789abcdef")
    rows = [(7, one), (7, other), (8, one + " u"), (9, other + " g")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(7, 7), (7, 7), (8, 7), (9, 7)]


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(4)
    nodes = [rnd.getrandbits(62) for _ in range(300)]
    links = list(zip(nodes[:99], nodes[1:100], strict=True)) + [(nodes[100], n) for n in nodes[101:200]] + [(n, n) for n in nodes[200:]]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[n] for n in nodes[:100]}) == len({roots[n] for n in nodes[100:200]}) == 1
    assert roots[nodes[0]] != roots[nodes[100]]
