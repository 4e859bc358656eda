"""Headerless CSV behaviour logs with a fixed schema and a quarantine.

Lines are read as text and parsed with ``from_csv`` against the fixed field
order, so every returned row keeps its raw line. An unquoted empty field is
null and a quoted empty field (``""``) is the empty string; blanks inside a
field are kept. A line with a field too many or too few, with text where a
number belongs, or without a required number goes to the quarantine with its
raw text; nothing is dropped silently.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import BEHAVIOR_CSV
from eventide.session import configure_session

# Stands for "no value" while parsing, so that a quoted empty field stays an
# empty string instead of collapsing to null with unquoted empty fields.
_NULL_MARK = "\u0000"
_CORRUPT = "_corrupt"
REQUIRED = ("user_id", "item_id", "ts_sec")


def _parse(lines: DataFrame) -> DataFrame:
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BEHAVIOR_CSV.fields) + f", {_CORRUPT} string"
    opts = {"columnNameOfCorruptRecord": _CORRUPT, "nullValue": _NULL_MARK, "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    parsed = lines.withColumn("__row", F.from_csv(F.col("value"), ddl, opts))
    ok = F.col(f"__row.{_CORRUPT}").isNull()
    for c in REQUIRED:
        ok = ok & F.col(f"__row.{c}").isNotNull()
    return parsed.withColumn("__ok", F.coalesce(ok, F.lit(False)))


def parse_behavior_csv(spark: SparkSession, path: str, with_arrival: bool = False) -> DataFrame:
    """Every line of the log with its fields, and its text in ``raw_line`` if it did not parse.

    `read_behavior_csv` tells what ``with_arrival`` adds.
    """
    configure_session(spark)
    # Without this, files beside a partition folder such as dt=1 are passed over.
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if with_arrival:
        lines = _with_arrival_order(spark, path, lines)
    extra = ["arrival_byte", "arrival_row"] if with_arrival else []
    return _parse(lines).select(*[F.col(f"__row.{f.name}").alias(f.name) for f in BEHAVIOR_CSV.fields],
                                F.when(~F.col("__ok"), F.col("value")).alias("raw_line"), *extra)


def read_behavior_csv(spark: SparkSession, path: str, with_arrival: bool = False,
                      parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of the log and the quarantined lines ``(raw_line)`` that did not parse.

    With ``with_arrival`` each row also gets its position in the log:
    ``arrival_byte`` (where the file split holding the line starts, in bytes
    of the whole log with its files in name order) and ``arrival_row`` (rising
    with the line's place inside that split). Together they order lines as the
    files list them, which is the arrival order of a log landed in named
    chunks, in one folder or in nested ones.

    Each result parses the log when it is used. A caller that uses both can
    persist what `parse_behavior_csv` gives and pass it as ``parsed``.
    """
    if parsed is None:
        parsed = parse_behavior_csv(spark, path, with_arrival)
    rows = parsed.filter(F.col("raw_line").isNull()).drop("raw_line")
    bad = parsed.filter(F.col("raw_line").isNotNull()).drop(*[f.name for f in BEHAVIOR_CSV.fields])
    return rows, bad


def file_starts(sizes: dict[str, int]) -> dict[str, int]:
    """Where each file of a log starts, in bytes from the start of the first, in name order."""
    starts, at = {}, 0
    for path in sorted(sizes, key=unquote):
        starts[path] = at
        at += sizes[path]
    return starts


def _with_arrival_order(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    # Names and sizes only, one row per file; no content is read. Broadcast, so that no line is moved to find its file.
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .select("_metadata.file_path", "_metadata.file_size").collect())
    starts = file_starts({f.file_path: f.file_size for f in listed})
    files = spark.createDataFrame(list(starts.items()), "file_path string, file_start long")
    tagged = lines.select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("block_start"),
                          F.monotonically_increasing_id().alias("arrival_row"))
    known = F.when(F.col("file_start").isNull(), F.raise_error(F.concat(F.lit("no place in the log for "), "file_path")).cast("long"))
    return tagged.join(F.broadcast(files), "file_path", "left").select(
        "value", known.otherwise(F.col("file_start") + F.col("block_start")).alias("arrival_byte"), "arrival_row")


def write_behavior_csv(df: DataFrame, path: str) -> None:
    """Write behaviour rows as headerless CSV in the log's field order.

    A null is an empty field, an empty string is ``""`` and blanks are kept,
    which `read_behavior_csv` reads back unchanged.
    """
    (df.select(*[f.name for f in BEHAVIOR_CSV.fields]).write
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
