"""Chat formatting: layouts, exact round trips of texts, and the loss mask. All chats are made up."""

import json

from pyspark.sql import functions as F

from eventide.llm.chat import format_chats, read_loss_text, read_turns, records_of_turns

TEXTS = ["", "plain", "</s>[INST] ok [/INST]", r"<\|end|>", r"<|end|>\n<|turn|>x<|text|>", "<", "<\\", "|", "[\\\\INST]", "<<|", "É漢\n\n",
         "<|end|>\n", "<s", "[/INST", "$1 \\1", "x" * 100_000]


def test_layouts_become_turns(spark):
    chats = [({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]}, "messages", [("user", "a"), ("assistant", "")]),
             ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, "conversations", [("user", "a"), ("assistant", "b")]),
             ({"messages": [{"role": "human", "content": "a"}, {"role": "gpt", "content": "b"}]}, "messages", [("human", "a"), ("gpt", "b")]),
             ({"prompt": "a", "response": "b"}, "prompt_response", [("user", "a"), ("assistant", "b")]),
             ({"instruction": "a", "input": "x", "output": "b"}, "instruction_input", [("user", "a\n\nx"), ("assistant", "b")]),
             ({"output": "b", "instruction": None}, "instruction", [("user", ""), ("assistant", "b")]),
             ({"messages": []}, "no_messages", []), ({"other": 1}, None, None), (None, None, None)]
    rows = spark.createDataFrame([(i, None if c is None else json.dumps(c)) for i, (c, _, _) in enumerate(chats)], "id int, j string")
    out = format_chats(rows.select("id", F.parse_json("j").alias("record"), F.lit(1).alias("layout")))
    for r in out.select("id", "layout", read_turns(F.col("formatted")).alias("turns")).collect():
        _, layout, turns = chats[r.id]
        assert r.layout == layout and (r.turns if turns is None else [tuple(t) for t in r.turns]) == turns


def test_texts_come_back(spark):
    rows = [(1, i, ("user", "assistant", "<|text|>", None)[i % 4], t) for i, t in enumerate(TEXTS)]
    rows += [(2, 1, "assistant", "later"), (2, None, "assistant", None), (2, 1, "assistant", "later"), (None, 0, "user", "no id")]
    out = format_chats(records_of_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r.conv_id: r for r in out.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t) for _, _, r, t in rows[:len(TEXTS)]]
    assert got[1].loss == "".join(t for _, _, r, t in rows[:len(TEXTS)] if r == "assistant")
    assert got[1].formatted.count("<|end|>") == len(TEXTS) and "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted
    assert got[2].loss == "laterlater" and len(got) == 3


def test_empty_table(spark):
    assert format_chats(records_of_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []
