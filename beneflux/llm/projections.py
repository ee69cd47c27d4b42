"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a string of hash bits, the sides of random planes
that it lies on, and sorts all vectors by it.  Similar vectors agree in most
bits, and so stand close together in some pass.  Vectors within a bounded
window are compared exactly, and the pairs found in all passes are joined to
classes.

Where vectors are crowded, many share long strings, and a pass brings fewer
similar ones together.  So each vector keeps count of how likely its passes
have missed a link.  Those not yet sure get more passes, or are all compared
with each other once only few are left.

All links of a vector lie within its class.  They are counted there in blocks
of bounded size, so no pairs are ever listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.llm.components import closest_links, components
from beneflux.llm.tables import saved
from beneflux.llm.vectors import comparable, matrix, stored_kind

WINDOW = 512  # vectors compared at once; windows overlap by half
BLOCK = 2048  # vectors of either side when all are compared
BITS = 64
SAMPLE = 1024  # vectors that show where others are crowded
TRIALS = 4
MISSED = 1e-5  # how often a pair at the limit may miss each other in all passes


def passes_for(rows: int, least: float) -> int:
    """Passes after which a pair of this cosine was within half a window but for MISSED cases, if vectors are spread evenly."""
    same = 1 - math.acos(least) / math.pi  # chance that a random plane has both on one side
    together = same ** min(max(1.0, math.log2(max(rows, 2) / (WINDOW / 2))), BITS)
    return max(4, math.ceil(math.log(MISSED) / math.log1p(-together)))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _planes(size: int, turn: int) -> np.ndarray:
    return np.random.default_rng([size, turn]).standard_normal((size, BITS))


def meetings(block: np.ndarray, middle: slice, planes: np.ndarray, sample: np.ndarray, least: float) -> np.ndarray:
    """For vectors in the middle of a sorted block, the share of trial partners at the limit of similarity that lie in the block too.

    All vectors that share more leading bits with one than the ends of the
    block do are in the block.  The partners lie towards the nearest vectors of
    a sample that aren't linked to it, so that they are in the same crowd.
    """
    x, others = block[middle], sample @ planes
    along, ends = x @ planes, block[[0, -1]] @ planes > 0
    side = along > 0
    first, last = side != ends[0], side != ends[1]
    needed = np.arange(BITS) <= np.maximum(first.argmax(1), last.argmax(1))[:, None]
    likeness = x @ sample.T
    likeness[likeness >= least] = -1
    trials = min(TRIALS, len(sample))
    nearest = np.argpartition(likeness, -trials, axis=1)[:, -trials:]
    met = np.zeros(len(x))
    for towards in nearest.T:
        cosine = likeness[np.arange(len(x)), towards][:, None]
        step = math.sqrt(1 - least**2) / np.sqrt(np.maximum(1 - cosine**2, 1e-12))
        partner = (least - step * cosine) * along + step * others[towards]
        met += (((partner > 0) == side) | ~needed).all(1) & (cosine[:, 0] > -1)
    return np.where(first.any(1) & last.any(1), met / TRIALS, 0)


def window_links(vectors: DataFrame, kind: str, turns: range, least: float) -> DataFrame:
    """Linked pairs (a, b) of nodes that join all vectors linked within a window of any pass.

    Other rows have no b, and say how likely a pass brought a together with a
    vector at the limit of similarity.
    """
    some = vectors.orderBy(F.xxhash64("node", F.lit(4))).limit(SAMPLE).select("size", "vector").toArrow()
    sizes = np.asarray(some["size"])
    samples = {n: _unit(matrix(some["vector"].filter(pa.array(sizes == n)), kind)) for n in np.unique(sizes).tolist()}
    shared = vectors.sparkSession.sparkContext.broadcast(samples)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch.column(1))
            for n in np.unique(size).tolist():
                rows = pa.array(np.flatnonzero(size == n))
                x = _unit(matrix(batch.column(2).take(rows), kind))
                for turn in turns:
                    bits = np.packbits(x @ _planes(n, turn) > 0, axis=1).tobytes()
                    order = [n.to_bytes(4) + turn.to_bytes(4) + bits[i : i + BITS // 8] for i in range(0, len(bits), BITS // 8)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(order, pa.binary()), batch.column(0).take(rows), batch.column(2).take(rows)], names=["place", "node", "vector"]
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in chain(batches, [None]):
            new = [pa.Table.from_batches([batch])] if batch is not None else []
            rows = pa.concat_tables(([held] if held is not None else []) + new) if new or held is not None else None
            if rows is None or not len(rows):
                continue
            rows = rows.combine_chunks()
            place, node, vector = (rows[c].combine_chunks() for c in ("place", "node", "vector"))
            node = np.asarray(node)
            turn = np.array([p[:8] for p in place.to_pylist()])  # length and pass
            cuts = [0, *(np.flatnonzero(turn[1:] != turn[:-1]) + 1).tolist(), len(node)]
            left, right, inner, met, hold = [], [], [], [], len(node)
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                x = _unit(matrix(vector.slice(start, end - start), kind))
                planes = _planes(x.shape[1], int.from_bytes(turn[start][4:].ljust(4, b"\0")))
                at = 0
                while end - start - at > (WINDOW if end == len(node) and batch is not None else 1):
                    block = x[at : at + WINDOW]
                    i, j = closest_links(block @ block.T, least)
                    left.append(node[start + at + i])
                    right.append(node[start + at + j])
                    middle = slice(WINDOW // 4, WINDOW * 3 // 4)  # each vector is in the middle of one window
                    inner.append(node[start + at : start + at + len(block)][middle])
                    sample = shared.value.get(x.shape[1])
                    met.append(meetings(block, middle, planes, sample, least) if sample is not None else np.zeros(len(inner[-1])))
                    if at + WINDOW >= end - start:
                        break
                    at += WINDOW // 2
                hold = start + at
            held = rows.slice(hold) if batch is not None else None
            if left:
                a, b, c = np.concatenate(left), np.concatenate(right), np.concatenate(inner)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.float64())], names=["a", "b", "met"])
                yield pa.RecordBatch.from_arrays([pa.array(c), pa.nulls(len(c), pa.int64()), pa.array(np.concatenate(met))], names=["a", "b", "met"])

    placed = vectors.select("node", "size", "vector").mapInArrow(hashed, "place binary, node long, vector binary")
    return placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node").mapInArrow(compare, "a long, b long, met double")


def joining(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The linked rows and columns of a matrix, each followed by one row that all of its component share."""
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked = linked[np.ix_(rows, columns)]
    name, of_column, changed = np.arange(len(rows)), columns, len(rows) > 0
    while changed:
        of_column = np.where(linked, name[:, None], len(rows)).min(0)
        new = np.where(linked, of_column, len(rows)).min(1)
        new = new[new]
        name, changed = new, (new != name).any()
    return rows, rows[name], columns, rows[of_column] if len(rows) else columns


def all_links(vectors: DataFrame, rows: int, kind: str, least: float) -> DataFrame:
    """Pairs (a, b) of nodes that join all linked vectors; blocks of them are compared with each other."""
    last = max(0, math.ceil(rows / BLOCK) - 1)
    cut = vectors.select("size", "node", "vector", F.pmod(F.xxhash64("node", F.lit(3)), F.lit(last + 1)).cast("int").alias("own"))
    one = cut.select("size", "node", "vector", F.col("own").alias("i"), F.explode(F.sequence("own", F.lit(last))).alias("j"))
    other = cut.select("size", "node", "vector", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"))

    def compare(one: pa.Table, other: pa.Table) -> pa.Table:
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(one) and len(other):
            x, y = (_unit(matrix(t["vector"], kind)) for t in (one, other))
            left, right = np.asarray(one["node"]), np.asarray(other["node"])
            row, of_row, column, of_column = joining((x @ y.T >= least) & (left[:, None] != right))
            a, b = np.concatenate([left[row], right[column]]), np.concatenate([left[of_row], left[of_column]])
        return pa.table({"a": a, "b": b})

    keys = ("size", "i", "j")
    return one.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInArrow(compare, "a long, b long")


def joining_links(vectors: DataFrame, rows: int, kind: str, least: float) -> DataFrame:
    """Pairs (a, b) of nodes that join all linked vectors, but for MISSED of those at the limit.

    A link is found if either of its ends has had enough passes, so vectors
    that are sure leave, and the others go on among themselves: in more passes,
    or each with all others once they are so few that passes copy them more
    often.
    """
    wanted = -math.log(MISSED)
    left, found = vectors.select("node", "size", "vector", F.lit(0.0).alias("sure")), []
    turn, passes = 0, passes_for(rows, least)
    while not found or rows > passes * BLOCK:
        links = saved(window_links(left, kind, range(turn, turn + passes), least), "window-links")
        found.append(links.where("b is not null").select("a", "b"))
        gained = links.where("b is null").groupBy(F.col("a").alias("node")).agg((F.sum("met") / passes).alias("met"))
        gain = -passes * F.log1p(-F.least(F.coalesce("met", F.lit(0.0)), F.lit(1 - 1e-9)))  # of the chance to miss it every time
        left = left.join(gained, "node", "left").withColumn("gained", gain).drop("met")
        left = saved(left.withColumn("sure", F.col("sure") + F.col("gained")).where(F.col("sure") < wanted), "unsure-vectors")
        rounds = (F.lit(wanted) - F.col("sure")) / F.greatest("gained", F.lit(1e-9))
        rows, more = left.agg(F.count("*"), F.percentile_approx(rounds, 0.9)).first()
        left, turn, passes = left.drop("gained"), turn + passes, max(4, math.ceil(passes * (more or 0)))
    links = all_links(left, rows, kind, least)
    for others in found:
        links = links.unionByName(others)
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def link_counts(members: DataFrame, kind: str, least: float) -> DataFrame:
    """For each (node, root, size, vector) the number of other vectors of its class linked to it.

    A class is cut into blocks by hash; each block meets every block of its
    class once, and only counts leave the comparison.
    """
    blocks = members.groupBy("root", "size").agg(F.ceil(F.count("*") / WINDOW).cast("int").alias("blocks"))
    rows = saved(members.join(blocks, ["root", "size"]).withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")), "class-blocks")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = rows.select("root", "size", "node", "vector", F.col("own").alias("i"), every.alias("j"))
    other = rows.select("root", "size", "node", "vector", every.alias("i"), F.col("own").alias("j"))

    def count(one: pa.Table, other: pa.Table) -> pa.Table:
        number = np.zeros(len(one), np.int64)
        if len(one) and len(other):
            x, y = (_unit(matrix(t["vector"], kind)) for t in (one, other))
            linked = (x @ y.T) >= least
            linked &= np.asarray(one["node"])[:, None] != np.asarray(other["node"])
            number = linked.sum(1)
        return pa.table({"node": one["node"], "n": pa.array(number, pa.int64())})

    keys = ("root", "size", "i", "j")
    counts = one.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInArrow(count, "node long, n long")
    return counts.groupBy("node").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Vectors linked by a cosine of at least ``least``, and the classes that links make.

    Returns a row per vector: ``key``, n_links, component_id (the smallest key
    that links lead to) and kept (whether that is its own).  Vectors that are
    null or zero, or hold null or non-finite components, have no links; nor do
    vectors of different lengths among each other.  Rows that repeat a key
    stay, but count as one vector.
    """
    kind = stored_kind(vectors, vector)
    found = saved(comparable(vectors, key, vector).dropDuplicates(["key"]).withColumn("node", F.xxhash64("key")), "vectors")
    classes = components(joining_links(found, found.count(), kind, least))
    members = saved(found.join(classes, "node"), "members")
    smallest = members.groupBy("root").agg(F.min("key").alias("component_id"))
    named = members.select("key", "node", "root").join(smallest, "root").join(link_counts(members, kind, least), "node")
    own = F.col(f"`{key}`")
    out = vectors.select(own).join(named.select("key", "n_links", "component_id"), own == F.col("key"), "left")
    out = out.select(own, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", own).alias("component_id"))
    return out.withColumn("kept", own.eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all embeddings with a cosine of at least 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
