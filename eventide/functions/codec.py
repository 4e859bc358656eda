"""JSON decoding and encoding of messages, as column expressions.

Bodies are parsed with ``from_json`` against a fixed schema whose fields are
all text, plus a corrupt-record column. A body that is not a JSON object
(truncated text, markup, a bare ``null``, an array) fills that column and is
flagged invalid instead of failing the job. Typed values are derived with
``try_cast``/``try_to_timestamp`` so one odd field never rejects its record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schemas import ENTITY_JSON, LOGIN_JSON

CORRUPT = "_corrupt_record"

# Login times are written by the producer's default date format, for
# example "Mar 2, 2026 3:04:05 PM": English month, 12-hour clock, UTC.
LOGIN_TIME_PATTERN = "MMM d, yyyy h:mm:ss a"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` as a JSON object into a struct with a corrupt-record field."""
    return F.from_json(text, _with_corrupt(schema),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def is_one_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object by the standard, with nothing after it.

    The parser stops at the end of the first value. Inside a list and inside an
    object, text after the value must go on as one or the other, and no text
    can do both.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_: string>>", strict)
    field = F.from_json(F.concat(F.lit('{"_":'), text, F.lit("}")), "_ struct<_: string>", {"mode": "PERMISSIVE", **strict})
    return (F.size(items) == 1) & F.get(items, F.lit(0)).isNotNull() & field["_"].isNotNull()


def decode_logins(messages: DataFrame, body: str = "body",
                  time_pattern: str = LOGIN_TIME_PATTERN) -> DataFrame:
    """Add ``is_valid`` and the typed login fields decoded from ``body``.

    Fields of an invalid body are null. ``age`` accepts a number or a quoted
    number; ``login_time`` is null when absent or not of ``time_pattern``.
    """
    j = F.col("__login")
    valid = is_json_object(j) & is_one_object(F.col(body))

    def field(expr: Column) -> Column:
        return F.when(valid, expr)

    return (messages.withColumn("__login", parse_json_object(F.col(body), LOGIN_JSON))
            .withColumn("is_valid", F.coalesce(valid, F.lit(False)))
            .withColumn("id", field(j["id"]))
            .withColumn("user_id", field(j["userId"]))
            .withColumn("address", field(j["address"]))
            .withColumn("login_time", field(F.try_to_timestamp(j["loginTime"], F.lit(time_pattern))))
            .withColumn("email", field(j["email"]))
            .withColumn("ip", field(j["ip"]))
            .withColumn("age", field(j["age"].try_cast("int")))
            .drop("__login"))


def decode_entities(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``is_valid`` and the entity fields decoded from the UTF-8 ``value``.

    A missing ``id`` takes the entity's default 0; a quoted id reads as its
    number. ``message`` and ``name`` keep their text exactly; a missing
    ``create_time`` is null. Fields of an invalid value are null.
    """
    j = F.col("__entity")
    text = F.col(value).cast("string")
    valid = is_json_object(j) & F.is_valid_utf8(text) & is_one_object(text)

    def field(expr: Column) -> Column:
        return F.when(valid, expr)

    return (messages.withColumn("__entity", parse_json_object(F.col(value).cast("string"), ENTITY_JSON))
            .withColumn("is_valid", F.coalesce(valid, F.lit(False)))
            .withColumn("id", field(F.coalesce(j["id"], F.lit("0")).try_cast("int")))
            .withColumn("message", field(j["message"]))
            .withColumn("name", field(j["name"]))
            .withColumn("create_time", field(j["create_time"].try_cast("long")))
            .drop("__entity"))


def encode_json(*cols: str) -> Column:
    """JSON text of an object with the non-null fields among ``cols``.

    ``to_json`` leaves out null fields and escapes quotes, backslashes and
    control characters, so parsing the text gives the values back.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def utf8(text: Column) -> Column:
    return F.encode(text, "UTF-8")
