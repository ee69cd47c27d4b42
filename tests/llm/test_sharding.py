import numpy as np
import pytest

from beneflux.llm.sharding import position_of, row_at, shuffle_into_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_positions_are_a_permutation_and_can_be_undone(rows):
    place = position_of(np.arange(rows), rows, seed=3)
    assert sorted(place) == list(range(rows))
    assert (row_at(place, rows, seed=3) == np.arange(rows)).all()


def test_shards_are_even_and_reproducible(spark):
    rows = [(i, "x" * (i % 7), i) for i in range(101)] + [(None, None, 1), (5, None, 2), (5, "", 2)]
    df = spark.createDataFrame(rows, "id long, text string, slot long")
    first = shuffle_into_shards(df, "id", 4).collect()
    again = shuffle_into_shards(df.repartition(7), "id", 4).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == 104
    for shard in range(4):
        assert sorted(r.slot for r in first if r.shard == shard) == list(range(26))


def test_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "id long"), "id", 4).collect() == []
