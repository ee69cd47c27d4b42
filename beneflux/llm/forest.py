"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each document becomes the set of its word shingles, and a signature of 128
minima under random orders of all shingles.  Several sorted orders of the
signatures, each by other places of them, bring documents side by side whose
signatures begin alike; the longer the common beginning, the closer they stand.
So dense regions are searched deep and sparse ones shallow, without a depth to
choose.  Neighbours whose signatures agree well enough are candidates, and
links are confirmed on the full shingle sets.  Documents with equal sets are
one node throughout, however many they are.

Where a region has more documents than a window, a second look compares those
that are still apart with all others of their region, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.llm.components import closest_links, components
from beneflux.llm.tables import saved
from beneflux.llm.words import chunks, mix, shingles, split

TREES, DEPTH = 16, 8  # sorted orders, and the minima that each sorts by
SIGNATURE = TREES * DEPTH
SHALLOW = 3  # minima that neighbours have in common at least
WINDOW = 256  # neighbours compared at once; windows overlap by half

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(12).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64)


def least_agreement(percent: int) -> float:
    """Share of equal minima that a pair of this similarity misses once in 30,000 times (four deviations)."""
    s = percent / 100
    return s - 4 * (s * (1 - s) / SIGNATURE) ** 0.5


def fingerprints(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each set of shingles; equal sets have equal ones."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return mix(total[starts[1:]] - total[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each non-empty set the last byte of each of its minima."""
    out = np.empty((len(starts) - 1, SIGNATURE), np.uint8)
    for k in range(SIGNATURE):
        out[:, k] = mix(np.minimum.reduceat(hashes * _MULTIPLIERS[k] + _SHIFTS[k], starts[:-1])) & np.uint64(255)
    return out


def sketches(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """For each row: key, n_shingles, the fingerprint of its set (node) and its signature; null for an empty set."""
    kind = docs.schema[key]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                hashes, starts = shingles(split(chunk), words)
                n = np.diff(starts)
                full = np.flatnonzero(n)
                node, signature = fingerprints(hashes, starts), np.full(chunk.rows, None, object)
                if len(full):
                    signature[full] = [row.tobytes() for row in signatures(hashes, np.append(starts[:-1][full], len(hashes)))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.rows),
                        pa.array(n.astype(np.int64)),
                        pa.array(node, mask=n == 0),
                        pa.array(signature, pa.binary()),
                    ],
                    names=[kind.name, "n_shingles", "node", "signature"],
                )

    schema = f"`{key}` {kind.dataType.simpleString()}, n_shingles long, node long, signature binary"
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(sketch, schema)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    data = np.frombuffer(column.buffers()[2], np.uint8)
    first = int(np.frombuffer(column.buffers()[1], np.int32 if pa.types.is_binary(column.type) else np.int64)[column.offset])
    return data[first : first + len(column) * width].reshape(-1, width)


def agreement(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal minima of all pairs of two blocks of signatures."""
    return np.stack([(row == other).mean(1) for row in one])


def neighbours(nodes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of nodes that stand together in one of the sorted orders and agree well enough.

    Within a window only the pairs of a spanning forest through the closest
    are given: links between these join what all pairs would.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, node, signature = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros((0, SIGNATURE), np.uint8)
        for batch in chain(batches, [None]):
            if batch is not None:
                tree = np.concatenate([tree, np.asarray(batch.column(0))])
                node = np.concatenate([node, np.asarray(batch.column(1))])
                signature = np.concatenate([signature, _matrix(batch.column(2), SIGNATURE)])
            if not len(node):
                continue
            begin = signature[np.arange(len(node))[:, None], tree[:, None] * DEPTH + np.arange(SHALLOW)]
            new = np.flatnonzero((tree[1:] != tree[:-1]) | (begin[1:] != begin[:-1]).any(1)) + 1
            starts, ends = np.append(0, new), np.append(new, len(node))
            hold = len(node)
            if batch is not None:  # the last region may go on in the next batch
                hold, starts, ends = starts[-1], starts[:-1], ends[:-1]
                while len(node) - hold > WINDOW:
                    starts, ends = np.append(starts, hold), np.append(ends, hold + WINDOW)
                    hold += WINDOW // 2
            left, right = [], []
            for start, end in zip(*(x[ends - starts > 1].tolist() for x in (starts, ends)), strict=True):
                for at in range(start, max(end - WINDOW // 2, start + 1), WINDOW // 2):
                    block = signature[at : min(at + WINDOW, end)]
                    i, j = closest_links(agreement(block, block), least)
                    left.append(node[at + i])
                    right.append(node[at + j])
            tree, node, signature = tree[hold:], node[hold:], signature[hold:]
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    trees = F.explode(F.lit(list(range(TREES))).cast("array<int>"))
    rows = nodes.select(trees.alias("tree"), "node", "signature")
    order = [F.col("tree"), F.expr(f"substring(signature, tree * {DEPTH} + 1, {DEPTH})"), F.col("node")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long").distinct()


def shingle_sets(nodes: np.ndarray, texts: pa.Array, words: int) -> dict[int, np.ndarray]:
    """The shingle set of each node; a text that doesn't belong to its node, as with repeated document ids, is passed over."""
    out: dict[int, np.ndarray] = {}
    left = np.arange(len(nodes))
    while len(left):  # once, but for nodes with several texts
        distinct, first = np.unique(nodes[left], return_index=True)
        for chunk in chunks(texts.take(pa.array(left[first]))):
            hashes, starts = shingles(split(chunk), words)
            own = fingerprints(hashes, starts) == distinct[chunk.first : chunk.first + chunk.rows]
            for row in np.flatnonzero(own).tolist():
                out[int(distinct[chunk.first + row])] = hashes[starts[row] : starts[row + 1]]
        left = np.delete(left, first)
        left = left[~np.isin(nodes[left], np.fromiter(out, np.int64, len(out)))]
    return out


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least this Jaccard similarity; ``texts`` has node and text."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            one, other = shingle_sets(a, batch.column(2), words), shingle_sets(b, batch.column(3), words)
            alike = np.zeros(len(a), bool)
            for row, (i, j) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
                x, y = one.get(i), other.get(j)
                if x is not None and y is not None and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    alike[row] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays([pa.array(a[alike]), pa.array(b[alike])], names=["a", "b"])

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(confirm, "a long, b long")


def links_across(texts: DataFrame, regions: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes of a region that are in different classes so far.

    ``regions`` and ``classes`` have (node, root), ``texts`` node and text.
    Outside the largest class of a region, every node is compared on full
    sets with all nodes of its region, in blocks of bounded size whatever the
    size of the region.  Only links leave a comparison, one for each node and
    class that it reaches.
    """
    members = (
        regions.select("node", F.col("root").alias("region"))
        .join(classes.select("node", F.col("root").alias("class")), "node", "left")
        .select("node", "region", F.coalesce("class", "node").alias("class"))
    )
    sizes = members.groupBy("region", "class").agg(F.count("*").alias("n"))
    apart = (
        sizes.groupBy("region").agg(F.sum("n").alias("size"), F.count("*").alias("classes"), F.max(F.struct("n", "class")).alias("main"))
        .where("classes > 1 and size > 2")
        .select(
            F.col("region").alias("of"), F.col("main.class").alias("main"),
            F.ceil(F.col("size") / WINDOW).cast("int").alias("blocks"),
            F.ceil((F.col("size") - F.col("main.n")) / WINDOW).cast("int").alias("stray_blocks"),
        )
    )
    open_ = saved(members.join(apart, F.col("region") == F.col("of")).join(texts, "node"), "apart")
    block = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    stray = open_.where(F.col("class") != F.col("main")).select("region", "class", "node", "text", block("stray_blocks").alias("i"), every("blocks").alias("j"))
    other = open_.select("region", "class", "node", "text", every("stray_blocks").alias("i"), block("blocks").alias("j"))

    def compare(strays: pa.Table, others: pa.Table) -> pa.Table:
        a, b = [], []
        if len(strays) and len(others):
            one, many = (shingle_sets(np.asarray(t["node"]), t["text"].combine_chunks(), words) for t in (strays, others))
            class_of = dict(zip(strays["node"].to_pylist() + others["node"].to_pylist(), strays["class"].to_pylist() + others["class"].to_pylist(), strict=True))
            names = np.array(list(many))
            if len(names):
                sizes, owners = np.array([len(x) for x in many.values()]), np.array([class_of[n] for n in many])
                everything, starts = np.concatenate(list(many.values())), np.cumsum(sizes) - sizes
                for node, own in one.items():
                    at = np.minimum(np.searchsorted(own, everything), len(own) - 1)
                    shared = np.add.reduceat((own[at] == everything).astype(np.int64), starts)
                    linked = (100 * shared >= percent * (len(own) + sizes - shared)) & (owners != class_of[node])
                    reached = np.unique(owners[linked], return_index=True)[1]
                    a += [node] * len(reached)
                    b += names[linked][reached].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ("region", "i", "j")
    return stray.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` over shingles of ``words`` words.

    Returns a row per document: ``key``, n_shingles, component_id (the smallest
    key that links lead to) and kept (whether that is its own).  A null or
    blank text has no shingles and no links.
    """
    least = least_agreement(percent)
    known = saved(sketches(docs, key, text, words), "sketches")
    nodes = saved(
        known.where("node is not null").groupBy("node").agg(F.min(F.col(f"`{key}`")).alias("key"), F.first("signature").alias("signature")), "nodes"
    )
    pairs = saved(neighbours(nodes, least), "neighbours")
    regions = components(pairs)
    wanted = regions.select("node").join(nodes.select("node", "key"), "node")
    texts = saved(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(wanted, "key").select("node", "text"), "texts")
    links = saved(confirmed(pairs, texts, words, percent), "links")
    classes = components(links.unionByName(links_across(texts, regions, components(links), words, percent)))
    named = nodes.select("node", "key").join(classes, "node", "left").select("node", "key", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("key").alias("component_id"))
    named = named.join(smallest, "root").select("node", "component_id")
    own = F.col(f"`{key}`")
    out = known.join(named, "node", "left").select(own, "n_shingles", F.coalesce("component_id", own).alias("component_id"))
    return out.withColumn("kept", own.eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates (five words, 0.8), the one with the smallest id.

    Rows that share the id of a document share its fate.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of all documents linked by 85 percent of their shingles of three words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
