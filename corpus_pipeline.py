"""Training corpus pipeline: from landed documents to mixed, coded token ids.

Every stage takes (spark, docs, base folder) and returns a DataFrame, which is
written as Parquet and reread as the next stage's docs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import find_benchmark_text
from eventide.llm.mixing import mix_sources, write_order
from eventide.llm.near_duplicates import drop_near_duplicates
from eventide.llm.quality import classify, train_text_model
from eventide.llm.queries import coded_documents, read_corpus
from eventide.session import scratch_root


#: Columns that the operators read. All others travel apart, so their names can't clash.
READ = ("doc_id", "text", "lang", "source")


def apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to the rows of ``docs`` and return their columns as they were."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    packed = docs.select(*[c for c in docs.columns if c in READ], F.struct(*others, F.lit(0).alias("")).alias("_others"))
    kept = change(packed)
    return kept.select(*[F.col(c) if c in READ else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects as poor or toxic.

    Null and empty texts are judged by their site and path; repeated rows stay or go together.
    """
    model = train_text_model(docs, read_corpus(spark, base_dir, "labels"))
    return apart(docs, lambda rows: classify(rows, model).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Null and empty texts are no copies of each other and stay; of repeated rows one stays.
    """
    return apart(docs, drop_near_duplicates)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Null and empty texts hold none and stay; repeated rows stay or go together.
    """
    benchmark = read_corpus(spark, base_dir, "benchmark")
    return apart(docs, lambda rows: find_benchmark_text(rows, benchmark).where("not contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop whole documents so that sources have their weights, in training order.

    A null source is a source of its own. Null and empty texts weigh nothing and go.
    """
    return apart(docs, lambda rows: write_order(mix_sources(rows, weights=(3, 1, 2), share=1.5, whole=True)))


def write_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the mix as coded token ids, in its order; return each document's place, length and checksum in the files.

    Null and empty texts become an end id alone; repeated rows are all written.
    """
    placed = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return coded_documents(spark, placed, order=("_file", "_row"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_to_weights),
    ("token-id files", write_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    folder = scratch_root(spark)
    docs = read_corpus(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
