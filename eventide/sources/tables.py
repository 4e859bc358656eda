"""Landed feeds stored as parquet tables, one folder or file per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import TABLES
from eventide.session import configure_session


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed feed with its fixed schema.

    Parquet keeps its own schema; the known schema is applied by casting so
    that a writer's small type differences (for example timestamps without a
    zone) never leak into the operators. Column pruning and filter pushdown
    still reach the scan because the casts are plain projections.
    """
    configure_session(spark)
    schema = TABLES[name]
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
