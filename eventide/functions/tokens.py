"""Splitting lines into tokens the way a Java ``String.split`` does.

Java's ``split(regex)`` keeps leading and inner empty tokens but drops the
empty tokens at the end; an input that is entirely separators gives no tokens,
while an empty input gives one empty token. Spark's ``split`` keeps trailing
empty tokens, so the trailing separators are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single space character (U+0020).
SPACE = " "
# One ASCII white-space character: space, tab, line feed, vertical tab,
# form feed or carriage return. Other Unicode spaces are not separators.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def java_split(text: Column, separator: str = SPACE) -> Column:
    """Array of tokens of ``text`` split at each match of ``separator`` (a regex)."""
    trimmed = F.regexp_replace(text, f"(?:{separator})+\\z", "")
    return (F.when(text == F.lit(""), F.array(F.lit("")))
             .when(trimmed == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, separator)))
