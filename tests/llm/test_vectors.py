import numpy as np
import pyarrow as pa
import pytest

from beneflux.llm.neighbours import nearest_vectors
from beneflux.llm.projections import near_duplicate_vectors


def made_up_vectors(kind):
    """Random vectors, groups of near and exact copies of different lengths, and odd ones."""
    rng = np.random.default_rng(3)
    rows = [rng.standard_normal(16) for _ in range(500)]
    for size in (2, 5, 700):
        centre = rng.standard_normal(16)
        rows += [(centre + rng.standard_normal(16) * 0.25) * rng.uniform(0.1, 9) for _ in range(size)]
    rows += [rows[0]] * 3
    values = [[float(np.dtype(kind).type(v)) for v in r] for r in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    return [(i, v, 1) for i, v in enumerate(values + odd)]


def usable(rows):
    return [(i, np.array(v)) for i, v, _ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_are_those_of_all_pairs(spark, kind):
    rows = made_up_vectors("f4" if kind == "float" else "f8")
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, size int").repartition(4)
    ids, x = zip(*usable(rows), strict=True)
    x = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    assert len(got) == len(rows)
    for n, i in enumerate(ids):
        assert got[i].n_links == linked[n].sum() - 1
        reached = {n}
        while len(more := set(np.flatnonzero(linked[list(reached)].any(0)).tolist())) > len(reached):
            reached = more
        assert got[i].component_id == ids[min(reached)]
    assert all(got[i].n_links == 0 and got[i].kept for i in set(got) - set(ids))


def test_rows_that_repeat_a_key_are_one_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (3, [0.0, 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (3, 0, 3)]


def wrong_in_a_crowd(spark):
    """Wrong link counts among made-up vectors with cosines of about 0.8, between which pairs of about 0.91 are hidden."""
    rng = np.random.default_rng(5)
    n, pairs, size = 12_000, 800, 128
    centre = np.eye(size)[0]

    def across(number):
        x = rng.standard_normal((number, size)) * (1 - centre)
        return x / np.linalg.norm(x, axis=1)[:, None]

    own = across(n)
    own[n - pairs :] = 0.55 * own[:pairs] + (1 - 0.55**2) ** 0.5 * across(pairs)
    x = 0.8**0.5 * centre + 0.2**0.5 * own
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = np.concatenate([(x[i : i + 2000] @ x.T >= 0.9).sum(1) - 1 for i in range(0, n, 2000)])
    assert links.sum() > pairs
    table = pa.table({"vec_id": np.arange(n), "embedding": pa.ListArray.from_arrays(np.arange(n + 1, dtype="i4") * size, x.ravel())})
    got = near_duplicate_vectors(spark.createDataFrame(table).repartition(8)).select("vec_id", "n_links").toArrow().sort_by("vec_id")
    return np.flatnonzero(np.asarray(got["n_links"]) != links).tolist()


def test_links_within_a_crowd_are_found(spark):
    assert wrong_in_a_crowd(spark) == []


def test_links_within_a_crowd_are_found_after_passes(spark, monkeypatch):
    monkeypatch.setattr("beneflux.llm.projections.BLOCK", 512)  # so that crowded vectors get more passes
    assert wrong_in_a_crowd(spark) == []


def test_nearest_are_those_of_all_pairs(spark):
    rows = made_up_vectors("f4")
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, size int").repartition(4)
    ids, x = zip(*usable(rows), strict=True)
    x, hits, asked = np.array(x), 0, 0
    got = nearest_vectors(df, "vec_id % 20 = 0").toPandas()
    for n, i in enumerate(ids):
        own = got[got.query_id == i].sort_values("rank")
        if i % 20:
            assert own.empty
            continue
        score = x @ x[n]
        score[n] = -np.inf
        best = np.lexsort((ids, -score))[:20]
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, [x[ids.index(v)] @ x[n] for v in own.vec_id])
        assert (np.diff(own.score) <= 0).all()
        hits, asked = hits + len({ids[b] for b in best} & set(own.vec_id)), asked + 20
    assert hits / asked >= 0.9


def test_tables_without_usable_vectors(spark):
    for df in (spark.createDataFrame([], "vec_id long, embedding array<float>"), spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")):
        assert near_duplicate_vectors(df).count() == df.count()
        assert nearest_vectors(df, "vec_id % 20 = 0").count() == 0


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    got = nearest_vectors(df, "vec_id % 20 = 0").orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
