"""SentencePiece encoding and decoding with the tokenizers library.

A SentencePiece model file is read without the library that made it: its
vocabulary, scores, normaliser and settings are rebuilt as a tokenizer of the
tokenizers library, which encodes batches on several threads.  Before a job
starts, both libraries encode a small sample, and differing ids stop it.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from beneflux.llm.tokens import WordIds, text_ids
from beneflux.llm.words import Chunk, chunks

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)
ROWS = 1_000  # texts encoded at a time
COMPARED_TEXTS, COMPARED_CHARS = 100, 20_000  # texts that both libraries encode before a job, and their length at most


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


@dataclass
class PieceModel:
    """What a model file says: pieces with scores and kinds, and how texts are prepared."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    unigram: bool = True
    byte_fallback: bool = False
    char_map: bytes = b""
    add_prefix: bool = True
    collapse_spaces: bool = True

    @property
    def cut_words(self) -> bool:
        """Whether words can be encoded alone: nothing is normalised and no piece has a space after another character."""
        return not self.char_map and not self.collapse_spaces and not any(SPACE in p.lstrip(SPACE) for p, _, _ in self.pieces)


def read_model(data: bytes) -> PieceModel:
    """Parse a SentencePiece model file."""
    out = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            out.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            out.unigram, out.byte_fallback = trainer.get(3, 1) == 1, bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            out.char_map, out.add_prefix, out.collapse_spaces = rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return out


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same encoder in the tokenizers library.  Texts need ``prepared`` first."""
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.unigram:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    else:
        ids = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        usable = {p: s for p, s, kind in model.pieces if kind in (NORMAL, USER)}
        merges = [
            (-score, ids[piece], piece[:cut], piece[cut:])
            for piece, score in usable.items() for cut in range(1, len(piece)) if piece[:cut] in usable and piece[cut:] in usable
        ]
        pairs = [(a, b) for _, _, a, b in sorted(merges)]
        core = models.BPE(ids, pairs, unk_token=model.pieces[unknown][0] if unknown is not None else None, fuse_unk=True, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    rules = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.collapse_spaces:
        rules += [normalizers.Replace(Regex(" {2,}"), " ")]
    if rules:
        tokenizer.normalizer = normalizers.Sequence(rules)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(SPACE, prepend_scheme="never", split=False)
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER])
    return tokenizer


def prepared(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Texts with the leading space that the model expects; null and empty texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if model.collapse_spaces:
        texts = pc.utf8_trim(texts, " ")
    if model.add_prefix:
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    return texts


def _space_cuts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of text that start at text starts and at each space after another character."""
    b, n = chunk.data, len(chunk.data)
    cut = np.zeros(n + 1, bool)
    cut[1:n] = (b[1:] == 0x20) & (b[:-1] != 0x20)
    cut[chunk.offsets[:-1][chunk.offsets[:-1] < chunk.offsets[1:]]] = True
    starts = np.flatnonzero(cut[:n])
    return starts, np.append(starts[1:], n) if len(starts) else starts


def _whole_texts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    full = chunk.offsets[:-1] < chunk.offsets[1:]
    return chunk.offsets[:-1][full], chunk.offsets[1:][full]


@lru_cache(maxsize=1)
def _encoder(data: bytes) -> tuple[PieceModel, WordIds]:
    model = read_model(data)
    tokenizer = build_tokenizer(model)
    return model, WordIds(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def encode(data: bytes, texts: pa.Array) -> pa.Array:
    """Ids of each text, by the model file with these bytes."""
    model, words = _encoder(data)
    lists = []
    for chunk in chunks(prepared(model, texts)):
        ids, bounds = text_ids(chunk, words, _space_cuts if model.cut_words else _whole_texts)
        lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _piece_bytes(data: bytes) -> tuple[PieceModel, np.ndarray, np.ndarray]:
    model = read_model(data)
    pieces = [
        bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else b" \xe2\x81\x87 " if kind == UNKNOWN else p.replace(SPACE, " ").encode()
        for p, _, kind in model.pieces
    ]
    return model, np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])


def decode(data: bytes, ids: pa.Array) -> pa.Array:
    """The text of each list of ids; null gives null.

    Bytes that are no UTF-8 give replacement characters, and the model's mark
    for a space comes back as a space.
    """
    model, pool, starts = _piece_bytes(data)
    out: list[str | None] = []
    for row in ids:
        if not row.is_valid:
            out.append(None)
            continue
        i = row.values.to_numpy()
        lengths = starts[i + 1] - starts[i]
        at = np.arange(int(lengths.sum())) + np.repeat(starts[i] - (np.cumsum(lengths) - lengths), lengths)
        text = pool[at].tobytes().decode(errors="replace")
        out.append(text[1:] if model.add_prefix and text[:1] == " " else text)
    return pa.array(out, pa.string())


def check_parity(data: bytes, texts: list[str]) -> None:
    """Raise ValueError if the sentencepiece library gives other ids for a text."""
    import sentencepiece

    expected = sentencepiece.SentencePieceProcessor(model_proto=data).encode(texts)
    for text, ours, theirs in zip(texts, encode(data, pa.array(texts, pa.string())).to_pylist(), expected, strict=True):
        if ours != theirs:
            raise ValueError(f"the rebuilt tokenizer differs from the model on {text[:80]!r}")


def restored_pieces(docs: DataFrame, key: str, text: str = "text", model_file: str | None = None) -> DataFrame:
    """The ids of each whole text, and whether decoding gives the text back (columns ``key``, ids and restored).

    ``model_file`` is a SentencePiece model, at first ``piece_bpe_32k.model``
    in the folder TOKENIZER_DIR.  A null or empty text has no ids.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    sample = docs.select(F.substring(F.col(f"`{text}`"), 1, COMPARED_CHARS)).dropna().limit(COMPARED_TEXTS).collect()
    check_parity(data, [r[0] for r in sample])
    shared = docs.sparkSession.sparkContext.broadcast(data)  # one model file, under a MB

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                ids = encode(shared.value, part.column(1))
                same = pc.equal(decode(shared.value, ids), pc.fill_null(part.column(1).cast(pa.string()), ""))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, same], names=[key, "ids", "restored"])

    schema = T.StructType([docs.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(both_ways, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding gives their texts back."""
    return restored_pieces(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
