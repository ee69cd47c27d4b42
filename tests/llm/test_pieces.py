import os

import pyarrow as pa
import sentencepiece

from beneflux.llm.pieces import check_parity, decode, encode, restored_pieces

TEXTS = [
    "", None, " ", "a", "Hello world", "  two  spaces   three ", "tab\there\nnew line", "naïve café — “quoted” marks", "日本語 テキスト 🙂", "<s> </s> <0x41>",
    "aaa aaaa aaaaa", "word " * 5000, "x" * 3000, "1234 56.78", "\x00\x01",
]


def model_bytes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_those_of_the_model_and_texts_come_back():
    data = model_bytes()
    check_parity(data, [t for t in TEXTS if t is not None] + ["a ▁ b▁c"])
    ids = encode(data, pa.array(TEXTS))
    assert decode(data, ids).to_pylist() == [t or "" for t in TEXTS]


def test_documents(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    rows = restored_pieces(docs, "doc_id").orderBy("doc_id").collect()
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_bytes()).encode([t or "" for t in TEXTS])
    assert [r.ids for r in rows] == expected
    assert all(r.restored for r in rows)
    assert restored_pieces(docs.limit(0), "doc_id").count() == 0
