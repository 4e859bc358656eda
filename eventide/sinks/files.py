"""Result tables: parquet by default, or the console on request.

By default an existing result is an error rather than being replaced; the
caller chooses another mode explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result(df: DataFrame, path: str | None = None, *, fmt: str = "parquet", mode: str = "errorifexists",
                 partition_by: list[str] | None = None) -> None:
    if fmt == "console":
        df.show(truncate=False)
        return
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
