import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from beneflux.llm.packing import fewest_bins, pack_texts, plan_bins, token_pieces


def used(plan, size):
    out = np.zeros(size + 1, int)
    for times, whole in plan:
        assert sum(k * n for k, n in whole.items()) <= size
        for k, n in whole.items():
            out[k] += times * n
    return out


def fewest_by_trying_all(items, size):
    """Smallest number of bins, found by putting every item into every bin."""
    for bins in range(1, len(items) + 1):
        for where in product(range(bins), repeat=len(items) - 1):
            if max(np.bincount([0, *where], items, bins)) <= size:
                return bins
    return 0


@pytest.mark.parametrize("seed", range(12))
def test_plan_is_optimal_for_few_pieces(seed):
    rnd = random.Random(seed)
    items = [rnd.randint(1, 12) for _ in range(7)]
    counts = np.bincount(items, minlength=13)
    plan = plan_bins(counts, 12)
    assert (used(plan, 12) == counts).all()
    assert sum(n for n, _ in plan) == fewest_by_trying_all(items, 12) >= fewest_bins(counts, 12)


def test_many_pieces_reach_the_lower_bound():
    rng = np.random.default_rng(1)
    lengths = np.minimum(2048, rng.lognormal(6, 1, 200_000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=2049)
    plan = plan_bins(counts, 2048)
    assert (used(plan, 2048) == counts).all()
    assert sum(n for n, _ in plan) <= fewest_bins(counts, 2048) * 1.0005 + 1


def test_pieces_fill_sequences_without_gaps(spark):
    texts = ["", None, " ", "a", "  b  c \n d", "naïve café  x   y", "it's <|endoftext|> 12 34", "word " * 5000, "x" * 9000, "same text"]
    texts += ["same text"] * 5 + ["é " * n for n in range(30)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_texts(docs, 64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64)))
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
            assert r.length == 64 or r.piece == 0
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_pieces_carry_their_ids(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    rows = token_pieces(docs, "doc_id", size=3, with_ids=True).collect()
    assert [len(r.ids) for r in sorted(rows, key=lambda r: r.piece)] == [2, 3]


def test_no_documents(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
