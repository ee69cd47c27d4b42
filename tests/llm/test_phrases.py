import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from beneflux.llm import phrases
from beneflux.llm.phrases import PhraseTrie, collocations


def collocations_by_definition(rows, least, top, covered):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang, tuple(words[i : i + k])] += 1
    found = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    out = {}
    for (lang, phrase), a in found.items():
        text = " " + " ".join(phrase) + " "
        if any(g == lang and len(q) > len(phrase) and text in f" {' '.join(q)} " and 100 * b >= covered * a for (g, q), b in found.items()):
            continue
        score, cut = min((1000 * a * total[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        l, r = counts[lang, phrase[:cut]], counts[lang, phrase[cut:]]
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r, total[lang]))
    return {
        (lang, i + 1, p.decode(), -a, l, r, n, -s) for lang, rows in out.items() for i, (s, a, p, l, r, n) in enumerate(sorted(rows)[:top])
    }


@pytest.mark.parametrize("least, top, covered", [(3, 50, 100), (5, 10_000, 60)])
def test_collocations_equal_their_definition(spark, least, top, covered):
    rnd = random.Random(least)
    words = ["The", "the", "ein", "é", "Éa", "x-1", "new", "york", "city", "of", "a"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " ?"]
    rows = [(rnd.choice(["en", "de", None]), "".join(rnd.choice(words) + rnd.choice(marks) for _ in range(rnd.randrange(60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " . "), ("fr", "once")] + [("en", "New York City Hall of fame")] * 9
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int").repartition(5)
    got = [tuple(r) for r in collocations(docs, least=least, top=top, covered=covered).collect()]
    assert len(got) == len(set(got)) and set(got) == collocations_by_definition(rows, least, top, covered)
    assert collocations(docs.limit(0), least=least).count() == 0


def test_trie_counts_right_through_bursts_and_spills():
    rnd = random.Random(2)
    some = [b" ".join(rnd.choice([b"a", b"b", b"cc", b"d"]) for _ in range(rnd.randrange(1, 6))) for _ in range(5_000)]
    trie, got, want = PhraseTrie(2, burst=7), Counter(), Counter(some)
    for i in range(0, len(some), 100):
        trie.add("en" if i % 200 else "fr", some[i : i + 100])
        if trie.held > 300:
            for _, phrase, times in trie.spilled(100):
                got[phrase] += times
            assert trie.held <= 100
    last = [*trie.spilled()]
    for _, phrase, times in last:
        got[phrase] += times
    assert got == want and trie.held == 0


def test_only_phrases_of_known_words_and_pairs_are_counted():
    texts = pa.array(["A b  c. d e", None, "x"])
    every = np.full(phrases.MAP_BITS // 64, 2**64 - 1, np.uint64)
    none = np.zeros_like(every)
    assert [*phrases.phrases_of_texts(texts, 3, [every, every])] == [
        (0, 5, [b"a", b"a b", b"a b c", b"b", b"b c", b"c", b"d", b"d e", b"e"]), (2, 1, [b"x"])
    ]
    assert [*phrases.phrases_of_texts(texts, 3, [every, none])] == [(0, 5, [b"a", b"b", b"c", b"d", b"e"]), (2, 1, [b"x"])]
    assert [*phrases.phrases_of_texts(texts, 3, [none])] == [(0, 5, []), (2, 1, [])]


def test_score_is_exact_beyond_64_bits(spark):
    a, n, l, r = 10**12 + 7, 2 * 10**13 + 1, 3 * 10**12 + 11, 10**12 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").select(phrases._score("a", "n", "l", "r")).first()
    assert row[0] == 1000 * a * n // (l * r)
