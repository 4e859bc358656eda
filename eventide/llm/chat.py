"""Chat records of different layouts as training text with a loss mask.

A record's nested field names, without their types, are hashed; the hash
selects how its turns are read. Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import prepare

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What could pass for a control string of this or another common template, with
# any backslashes after its first character: escaping adds one, unescaping takes one.
_CONTROL = r"(\||/?s>|/?INST\])"
_TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """An example with the layout's fields, and SQL that reads its turns from ``record``."""

    example: str
    turns: str


def _pair(first: str, second: str) -> Layout:
    turns = ", ".join(f"named_struct('role', '{role}', 'text', variant_get(record, '$.{field}', 'string'))"
                      for role, field in (("user", first), ("assistant", second)))
    return Layout(f'{{"{first}":"","{second}":""}}', f"array({turns})")


def _list(field: str, role: str, text: str, named: str) -> Layout:
    items = f"variant_get(record, '$.{field}', 'array<struct<{role}: string, {text}: string>>')"
    return Layout(f'{{"{field}":[{{"{role}":"","{text}":""}}]}}',
                  f"transform({items}, m -> named_struct('role', {named}, 'text', m.{text}))")


LAYOUTS = {
    "messages": _list("messages", "role", "content", "m.role"),
    "conversations": _list("conversations", "`from`", "value",
                           "case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end"),
    "prompt_response": _pair("prompt", "response"),
    "prompt_completion": _pair("prompt", "completion"),
    "question_answer": _pair("question", "answer"),
    "instruction": _pair("instruction", "output"),
    "instruction_input": Layout(
        '{"instruction":"","input":"","output":""}',
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), "
        "nullif(variant_get(record, '$.input', 'string'), ''))), "
        "named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))"),
    "no_messages": Layout('{"messages":[]}', f"cast(array() as {_TURNS})"),
}


def fingerprint(record: Column) -> Column:
    """Hash of a record's nested field names; the types of plain values don't count."""
    fields = F.regexp_replace(F.schema_of_variant(record), r"\b[A-Z]+(\(\d+,\d+\))?(?=[,>]|$)", "")
    return F.xxhash64(fields)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_chats(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``layout``, ``segments`` and ``formatted`` to rows with a variant column of chat records.

    ``formatted`` is the training text: each turn's role and text between
    control strings, which are escaped inside roles and texts. ``segments`` is
    the same text in pieces (text, loss); loss marks what the model learns to
    say, the assistant's texts. Null roles and texts are empty. Records that
    are null or of an unknown layout get nulls. Columns with the added names
    are replaced.
    """
    prepare(records.sparkSession)
    plain = records.drop("layout", "segments", "formatted")
    found = plain.withColumn("_print", fingerprint(F.col(record_col)))
    layout = turns = F.lit(None)
    record = f"`{record_col}`"
    for name, known in LAYOUTS.items():
        same = F.col("_print") == fingerprint(F.parse_json(F.lit(known.example.replace("`", ""))))
        layout = F.when(same, name).otherwise(layout)
        turns = F.when(same, F.expr(known.turns.replace("(record,", f"({record},")).cast(_TURNS)).otherwise(turns)
    empty = lambda c: F.coalesce(c, F.lit(""))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN), escape(empty(t["role"])), F.lit(TEXT)), F.lit(False)),
        piece(escape(empty(t["text"])), empty(t["role"]) == "assistant"),
        piece(F.lit(END + "\n"), F.lit(False)))))
    return (found.withColumns({"layout": layout, "_turns": turns}).withColumn("segments", segments)
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")).drop("_print", "_turns"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    turns = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, TEXT, 1), len(TURN) + 1, 1 << 30)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def read_loss_text(segments: Column) -> Column:
    """All text that the loss mask covers."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def records_of_turns(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Gather rows of single turns as one record per conversation, in order.

    Turns with the same number follow by role and text. A conversation is one
    text in the end, so its rows come together; others don't join them.
    """
    turn = F.struct(F.col(order_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy(id_col).agg(messages.alias("messages")).select(
        id_col, F.to_variant_object(F.struct("messages")).alias("record"))
