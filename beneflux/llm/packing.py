"""Packing of documents into as few token sequences of a fixed size as possible.

Only lengths matter for a packing, and there are at most as many different
lengths as a sequence has places.  So the bins are planned on the driver from
the number of pieces of each length, whatever the number of documents, and
every piece then finds its place from its rank among the pieces of its length.

The plan is made by bin completion: take the largest piece left, list the
undominated ways to fill the rest of its sequence, and follow the one that
wastes least.  Branches whose waste shows that they cannot beat the best plan
so far are pruned; that plan is at first the one of best fit.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beneflux.llm.tables import numbered, saved
from beneflux.llm.tokens import WordIds, text_ids
from beneflux.llm.words import chunks

SEQUENCE_TOKENS = 2048
SEARCH_STEPS = 20_000  # fillings tried; the best plan found by then is kept

Pattern = tuple[int, dict[int, int]]  # how many bins, and how many pieces of each length in one


def fewest_bins(counts: np.ndarray, size: int) -> int:
    """A lower bound on the bins: no two pieces over half a bin share one, and small ones fill gaps at best."""
    lengths = np.arange(size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    best = math.ceil(total[-1] / size)
    half = size // 2
    for small in range(half + 1):  # pieces of at least this length count
        large = number[-1] - number[size - small]
        medium, medium_total = number[size - small] - number[half], total[size - small] - total[half]
        rest = total[half] - (total[small - 1] if small else 0)
        best = max(best, large + medium + max(0, math.ceil((rest - (medium * size - medium_total)) / size)))
    return int(best)


def _largest_up_to(counts: np.ndarray) -> np.ndarray:
    """For each room, the largest length with pieces left that fits; 0 if none does."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _best_fit(counts: np.ndarray, room: int) -> dict[int, int]:
    """Fill the room with the largest piece that fits, again and again."""
    left, fits, out = counts.copy(), _largest_up_to(counts), {}
    while room and (piece := int(fits[room])):
        n = min(room // piece, int(left[piece]))
        out[piece] = n
        left[piece] -= n
        room -= n * piece
        fits = np.where(fits == piece, fits[piece - 1], fits) if not left[piece] else fits
    return out


def _fillings(counts: np.ndarray, room: int, most: int = 4) -> list[dict[int, int]]:
    """Undominated fillings of the room, the least waste first, then the fewest pieces.

    A filling is dominated if one of its pieces could be exchanged for a
    larger one that is left, or two of them for one of their joint length.
    """
    fits = _largest_up_to(counts)
    found = [_best_fit(counts, room)]
    first = np.flatnonzero(counts[: room + 1])[::-1]
    if len(first):
        second = fits[room - first]
        twice = (second == first) & (counts[first] < 2)
        second = np.where(twice, fits[np.maximum(second - 1, 0)], second)
        for i in np.argsort(room - first - second, kind="stable")[:most]:
            pair: dict[int, int] = {}
            for piece in (int(first[i]), int(second[i])):
                if piece:
                    pair[piece] = pair.get(piece, 0) + 1
            found.append(pair)
        if room - max(first + second) > 0:
            for a in first[first <= room // 2][:32]:
                left = counts.copy()
                left[a] -= 1
                rest = _best_fit(left, room - int(a))
                found.append(rest | {int(a): rest.get(int(a), 0) + 1})
    out, seen = [], set()
    for filling in found:
        waste = room - sum(k * n for k, n in filling.items())
        pieces = [k for k, n in filling.items() for _ in range(min(n, 2))]
        larger = any(fits[min(k + waste, room)] > k and fits[min(k + waste, room)] not in filling for k in filling)
        joint = any(
            counts[a + b] and a + b not in filling for i, a in enumerate(pieces[:8]) for b in pieces[i + 1 : 8] if a + b <= room
        )
        if (key := tuple(sorted(filling.items()))) not in seen:
            seen.add(key)
            out.append((waste, larger or joint, sum(filling.values()), filling))
    kept = [x for x in out if not x[1]] or out
    return [x[3] for x in sorted(kept, key=lambda x: (x[0], x[2]))[:most]]


def plan_bins(counts: np.ndarray, size: int, steps: int = SEARCH_STEPS) -> list[Pattern]:
    """Bins for ``counts[n]`` pieces of each length n from 1 to ``size``, by bin completion.

    Each filling is used for as many bins at once as there are pieces for it.
    """
    counts = np.asarray(counts, np.int64).copy()
    total, least = int((counts * np.arange(size + 1)).sum()), fewest_bins(counts, size)

    def bins(largest: int, filling: dict[int, int], left: np.ndarray) -> Pattern:
        whole = filling | {largest: filling.get(largest, 0) + 1}
        return min(int(left[k]) // n for k, n in whole.items()), whole

    def dive(left: np.ndarray) -> list[Pattern]:
        plan, left = [], left.copy()
        while left.any():
            largest = int(np.flatnonzero(left)[-1])
            left[largest] -= 1
            filling = _best_fit(left, size - largest)
            left[largest] += 1
            plan.append(bins(largest, filling, left))
            for k, n in plan[-1][1].items():
                left[k] -= n * plan[-1][0]
        return plan

    best = dive(counts)
    fewest = sum(n for n, _ in best)
    plan: list[Pattern] = []
    # each level: pieces left before it, waste before it, and the fillings still to try
    levels: list[tuple[np.ndarray, int, Iterator[dict[int, int]]]] = []

    def enter(left: np.ndarray, waste: int) -> None:
        largest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[largest] -= 1
        levels.append((left, waste, iter(_fillings(rest, size - largest))))

    if total:
        enter(counts, 0)
    while levels and fewest > least and steps > 0:
        left, waste, fillings = levels[-1]
        del plan[len(levels) - 1 :]
        filling = next(fillings, None)
        if filling is None:
            levels.pop()
            continue
        steps -= 1
        times, whole = bins(int(np.flatnonzero(left)[-1]), filling, left)
        waste += times * (size - sum(k * n for k, n in whole.items()))
        if total + waste > (fewest - 1) * size:
            continue  # even without further waste it would need as many bins
        after = left.copy()
        for k, n in whole.items():
            after[k] -= n * times
        plan.append((times, whole))
        if after.any():
            enter(after, waste)
        else:
            best, fewest = list(plan), sum(n for n, _ in plan)
    return best


def pack(pieces: DataFrame, length: str, order: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; offsets leave no gaps.

    ``length`` names the column of lengths from 1 to ``size``; ``order`` names
    columns that tell pieces of the same length apart.  Columns of the two
    added names are replaced.  No pieces give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    ranked = numbered(pieces, [F.col(length), *map(F.col, order)], "_rank")
    counts = np.zeros(size + 1, np.int64)
    for n, rows in ranked.groupBy(length).count().collect():  # at most one row for each length
        if not 1 <= n <= size:
            raise ValueError(f"a piece has length {n}, outside 1 to {size}")
        counts[n] = rows
    taken = np.cumsum(counts) - counts  # rank of the first piece of each length
    runs, bin_ = [], 0
    for times, whole in plan_bins(counts, size):
        offset = 0
        for n, each in sorted(whole.items(), reverse=True):
            runs.append((taken[n], n, each, bin_, offset))
            taken[n] += times * each
            offset += n * each
        bin_ += times
    start, width, each, first, base = np.array(sorted(runs) or [(0, 1, 1, 0, 0)], np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series) -> pd.DataFrame:
        r = rank.to_numpy()
        at = np.searchsorted(start, r, "right") - 1
        k = r - start[at]
        return pd.DataFrame({"sequence_id": first[at] + k // each[at], "offset": base[at] + k % each[at] * width[at]})

    return ranked.withColumn("_place", place("_rank")).select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.*")


@lru_cache(maxsize=1)
def _words(tokenizer_json: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread takes memory
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
    return WordIds(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def token_pieces(
    docs: DataFrame, key: str, text: str = "text", tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Token ids of every text, an end id 0 after each, cut into pieces of at most ``size``.

    Only longer texts are cut; their first piece takes what the full ones
    leave.  A null text counts as empty and is a piece of its end id alone.
    ``tokenizer`` is a byte-level BPE file of the tokenizers library, at first
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.  Returns ``key``,
    piece, start, length and ids_crc32, and the ids themselves if wanted.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # one tokenizer file, a few MB
    fields = [docs.schema[key], *(T.StructField(n, T.LongType()) for n in ("piece", "start", "length", "ids_crc32"))]
    schema = T.StructType(fields + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(vocabulary.value)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids, bounds = text_ids(chunk, words)
                lengths = np.diff(bounds) + 1
                number = -(-lengths // size)
                row = np.repeat(np.arange(chunk.rows), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                short = (lengths - (number - 1) * size)[row]
                start = np.where(piece == 0, 0, short + (piece - 1) * size)
                length = np.where(piece == 0, short, size)
                with_end = np.insert(ids, bounds[1:], 0)
                begin = bounds[:-1][row] + row + start
                data = with_end.astype("<u4", copy=False)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                columns = [batch.column(0).take(pa.array(row + chunk.first)), *map(pa.array, (piece, start, length)), pa.array(crc, pa.int64())]
                if with_ids:
                    order = pa.array(np.concatenate([begin, [len(data)]]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(order, pa.array(data.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(cut, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in as few sequences of 2,048 tokens as found."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_texts(docs: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents (columns doc_id, text) with their places in the packed sequences."""
    pieces = saved(token_pieces(docs, "doc_id", size=size), "token-pieces")
    return pack(pieces, "length", ["doc_id", "piece", "ids_crc32"], size)
