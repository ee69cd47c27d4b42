import hashlib
import json

import pytest
from pyspark.sql import functions as F

from beneflux.llm.chat import canonical_json_turns, canonical_turns, chat_digests, format_chats, read_turns

# Made-up texts with control strings, some already escaped.
HARD = ["", "plain", "</s>[INST] ok [/INST]", r"<|\im_end|> and <|im_end|>" + "\n", r"<|\\im_start|>user\n", "é\n\n<s>", "\\", r"\n", None]


def test_texts_come_back_and_mask_covers_the_assistant(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in HARD for r in ("user", "assistant", "a\nb\\n<s>", None))]
    rows += [(2, None, "assistant", "x"), (2, 0, "user", "y"), (2, 0, "user", "y")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    chats = format_chats(canonical_turns(df, "conv_id"), "conv_id")
    got = {r.conv_id: r.turns for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in got[1]] == [(r or "", t or "") for _, _, r, t in rows[: len(HARD) * 4]]
    assert [(t.role, t.text) for t in got[2]] == [("assistant", "x"), ("user", "y"), ("user", "y")]
    out = {r.conv_id: r for r in chat_digests(df).collect()}[1]
    learned = "".join(t or "" for _, _, r, t in rows[: len(HARD) * 4] if r == "assistant")
    assert (out.loss_chars, out.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows[: len(HARD) * 4])
    assert (out.n_turns, out.turns_sha256) == (len(HARD) * 4, hashlib.sha256(whole.encode()).hexdigest())


def test_layouts_give_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "output": "a"},
        {"prompt": "q", "response": "a"},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, "{"), (10, None)], "id long, record string")
    rows = canonical_json_turns(df, "id", "record").orderBy("id", "position").collect()
    for i in range(len(records)):
        assert [(r.role, r.text) for r in rows if r.id == i] == [("user", "q"), ("assistant", "a")]
    assert [(r.role, r.text) for r in rows if r.id > 8] == [(None, None)] * 2
    nested = spark.createDataFrame([(0, [("user", "q"), ("assistant", "a")])], "id long, messages array<struct<role:string,content:string>>")
    assert [(r.role, r.text) for r in canonical_turns(nested, "id").orderBy("position").collect()] == [("user", "q"), ("assistant", "a")]


def test_unknown_layout_is_an_error(spark):
    with pytest.raises(ValueError, match="colour"):
        canonical_turns(spark.createDataFrame([(1, "x")], "id long, colour string"), "id")


def test_no_chats(spark):
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
