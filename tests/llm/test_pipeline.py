"""The corpus pipeline on landed tables: what each stage keeps and returns."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from eventide.llm.queries import read_corpus


def test_stages_on_odd_tables(spark, odd, scratch):
    docs = read_corpus(spark, odd, "documents")
    columns = docs.columns
    for number, (_, stage) in enumerate(STAGES):
        before = docs.count()
        mixed = [r.doc_id for r in docs.orderBy("_metadata.file_path", "_metadata.row_index").collect()]
        stage(spark, docs, odd).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(STAGES) - 1:
            assert docs.columns == columns and docs.count() > 0
        if number < 3:
            assert docs.count() < before
    assert docs.count() == before
    assert docs.agg({"n_tokens": "sum"}).first()[0] > 0
    # Token files keep the order of the mix, which isn't that of the ids.
    assert [r.doc_id for r in docs.orderBy("start").collect()] == mixed != sorted(mixed, key=lambda i: (i is not None, i))


def test_extra_columns_come_through(spark, odd, scratch):
    """Columns named like those that the operators add or use inside keep their values."""
    names = ["size", "target", "draws", "quality", "kept", "items", "n_hit", "_id", "_file", "_row", "component_id", "_others", "a.b"]
    docs = read_corpus(spark, odd, "documents").select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    columns = docs.columns
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, odd).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(STAGES) - 1:
            assert docs.columns == columns and docs.count() > 0
            assert all(r[n] is None if r.doc_id is None else r[n] == f"{n}{r.doc_id}" for r in docs.collect() for n in names)


def test_empty_tables_pass_all_stages(spark, odd, scratch):
    read_corpus(spark, odd, "documents").limit(0).write.parquet(f"{scratch}/start")
    docs = spark.read.parquet(f"{scratch}/start")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, odd).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.count() == 0
