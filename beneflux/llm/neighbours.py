"""Nearest neighbours by largest inner product, scanning only as many dimensions as needed.

One more component gives all vectors the same length, after which the largest
inner product is the smallest distance.  All vectors are turned at random, so
that any few of their components tell much of a distance, and dealt to lists by
their nearest centre.  A query looks into the lists with the nearest centres.
There it adds up distances by blocks of components, and after each block gives
up the candidates whose part of the distance shows, by a test with a bounded
error, that they can't be among the nearest.  What remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beneflux.llm.tables import saved
from beneflux.llm.vectors import comparable, matrix, stored_kind

SAMPLE = 20_000  # vectors that centres are fitted on, and that set the number of lists to look into
CENTRES = 1_024  # at most; fewer for small tables
RECALL = 0.97  # share of nearest neighbours that the lists looked into hold, measured on the sample
SLACK = 2.1  # deviations by which a partial distance must exceed the limit before a candidate is given up
STEP = 16  # components added at a time
FIRST = 64  # vectors of a list whose distance is computed in full
ROWS, QUERIES = 4_096, 512  # vectors and queries that meet in one group


@dataclass
class Index:
    """Longest length of a vector, random turn, centres of the lists and how many of these to look into."""

    longest: float
    turn: np.ndarray
    centres: np.ndarray
    probes: int

    def rows(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))
        return np.column_stack([x, rest]) @ self.turn

    def queries(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.zeros(len(x))]) @ self.turn

    def lists(self, x: np.ndarray, number: int) -> np.ndarray:
        """The nearest centres of each turned vector."""
        far = (self.centres**2).sum(1) - 2 * x @ self.centres.T
        return np.argpartition(far, min(number, far.shape[1]) - 1, axis=1)[:, :number]


def fit_index(sample: np.ndarray, longest: float, rows: int, nearest: int) -> Index:
    """Centres by k-means, and as many lists per query as RECALL needs for queries from the sample."""
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
    number = int(np.clip(rows**0.5 / 2, 1, min(CENTRES, len(sample))))
    index = Index(longest, turn, np.zeros((1, len(turn))), 1)
    x = index.rows(sample)
    index.centres = x[rng.choice(len(x), number, replace=False)]
    for _ in range(8):
        own = index.lists(x, 1)[:, 0]
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, x)
        size = np.bincount(own, minlength=number)
        index.centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], index.centres)
    own = index.lists(x, 1)[:, 0]
    asked = rng.choice(len(sample), min(200, len(sample)), replace=False)
    score = sample[asked] @ sample.T
    score[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-score, axis=1)[:, : min(nearest, len(sample) - 1)]
    q = index.queries(sample[asked])
    order = np.argsort((index.centres**2).sum(1) - 2 * q @ index.centres.T, axis=1)
    rank = np.argsort(order, axis=1)[np.arange(len(asked))[:, None], own[best]]
    index.probes = int(np.quantile(rank, RECALL)) + 1 if rank.size else number
    return index


def scan(query: np.ndarray, rows: np.ndarray, nearest: int) -> np.ndarray:
    """Places of the rows that may be among the nearest to one query, by distance over growing parts.

    The limit is the distance of the worst of the nearest found so far; the
    rows come in runs, so that later ones meet a tight limit.
    """
    size = rows.shape[1]
    first = ((rows[:FIRST] - query) ** 2).sum(1)  # in full, to have a limit for the others
    limit = np.partition(first, nearest - 1)[nearest - 1] if len(first) >= nearest else np.inf
    kept, far = [np.arange(len(first))], [first]
    for start in range(FIRST, len(rows), 1024):
        alive = np.arange(start, min(start + 1024, len(rows)))
        part = np.zeros(len(alive))
        for d in range(0, size, STEP):
            part = part + ((rows[alive, d : d + STEP] - query[d : d + STEP]) ** 2).sum(1)
            done = min(d + STEP, size)
            allowed = limit * (done / size) * (1 + SLACK / done**0.5) ** 2 if done < size else limit * (1 + 1e-9)
            hopeful = part <= allowed
            alive, part = alive[hopeful], part[hopeful]
        kept.append(alive)
        far.append(part)
        best = np.concatenate(far)
        if len(best) >= nearest:
            limit = np.partition(best, nearest - 1)[nearest - 1]
    found, far_ = np.concatenate(kept), np.concatenate(far)
    return found[far_ <= limit * (1 + 1e-9)] if limit < np.inf else found


def nearest_vectors(vectors: DataFrame, asks: str, nearest: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The rows with the largest inner product for each row that meets the condition ``asks``.

    Returns query_id, rank from 1, ``key`` and score, computed in doubles on
    the vectors as they are; ties go to the smaller key.  A row is no neighbour
    of its own.  Vectors that are null or zero, or hold null or non-finite
    components, take no part; nor do those whose length isn't the usual one.
    """
    kind = stored_kind(vectors, vector)
    found = saved(comparable(vectors, key, vector), "vectors")
    sizes = found.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    type_ = vectors.schema[key].dataType.simpleString()
    schema = f"query_id {type_}, `{key}` {type_}, score double"
    if sizes is None:
        return found.sparkSession.createDataFrame([], f"query_id {type_}, rank int, `{key}` {type_}, score double")
    found = found.where(F.col("size") == sizes["size"])

    @F.arrow_udf("double")
    def length(column: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(matrix(column, kind), axis=1))

    longest = found.agg(F.max(length("vector"))).first()[0]
    sample = found.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    index = found.sparkSession.sparkContext.broadcast(fit_index(matrix(sample, kind), longest, sizes["count"], nearest))  # CENTRES vectors at most

    def deal(asked: bool):
        def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(1), kind) if len(batch) else None
                if x is None:
                    continue
                i = index.value
                lists = i.lists(i.queries(x), i.probes) if asked else i.lists(i.rows(x), 1)
                row = pa.array(np.repeat(np.arange(len(x)), lists.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(lists.ravel().astype(np.int32)), batch.column(0).take(row), batch.column(1).take(row)], names=["list", "key", "vector"])

        return to_lists

    columns = f"list int, key {type_}, vector binary"
    queries = found.withColumnRenamed("key", key).where(asks).select(key, "vector").mapInArrow(deal(True), columns)
    rows = found.select("key", "vector").mapInArrow(deal(False), columns)
    count = lambda df, name, most: df.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    blocks = count(rows, "row_blocks", ROWS).join(count(queries, "query_blocks", QUERIES), "list")
    own = lambda name: F.pmod(F.xxhash64("key", F.lit(2)), name).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    queries = queries.join(blocks, "list").select("list", "key", "vector", own("query_blocks").alias("i"), every("row_blocks").alias("j"))
    rows = rows.join(blocks, "list").select("list", "key", "vector", every("query_blocks").alias("i"), own("row_blocks").alias("j"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked, keys, scores = [], [], []
        if len(queries) and len(rows):
            i = index.value
            q, x = matrix(queries["vector"], kind), matrix(rows["vector"], kind)
            turned_q, turned = i.queries(q), i.rows(x)
            names, owners = rows["key"].combine_chunks(), queries["key"].to_pylist()
            order = np.asarray(names)
            for n, owner in enumerate(owners):
                near = scan(turned_q[n], turned, nearest + 1)  # one more, as the query may be among them
                near = near[order[near] != owner]
                score = (x[near] * q[n]).sum(1)
                best = np.lexsort((order[near], -score))[:nearest]
                asked += [owner] * len(best)
                keys.append(order[near[best]])
                scores.append(score[best])
        both = rows.schema.field("key").type
        return pa.table(
            {"query_id": pa.array(asked, both), key: pa.array(np.concatenate(keys) if keys else [], both), "score": pa.array(np.concatenate(scores) if scores else [], pa.float64())}
        )

    place = ("list", "i", "j")
    near = queries.groupBy(*place).cogroup(rows.groupBy(*place)).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return near.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")
