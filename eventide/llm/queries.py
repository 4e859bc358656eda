"""Corpus operators applied to whole landed tables: (spark, base folder) -> result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chat import format_chats, read_loss_text, read_turns, records_of_turns
from eventide.llm.decontamination import find_benchmark_text
from eventide.llm.language_model import score_documents
from eventide.llm.licenses import scan_licenses
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.neighbours import nearest_vectors
from eventide.llm.prefix_trie import build_trie
from eventide.llm.quality import classify, train_text_model
from eventide.llm.session import prepare
from eventide.llm.token_files import read_token_files, write_token_files
from eventide.llm.top_products import top_products
from eventide.llm.url_filter import judge_urls
from eventide.llm.whitening import whiten
from eventide.session import scratch_root
from eventide.sources.tables import table_path


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(base_dir, name))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their three-word shingles."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"), words=3, percent=85)


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as coded token ids, read them back and give each one's place and checksum."""
    return coded_documents(spark, read_corpus(spark, base_dir, "documents"))


def coded_documents(spark: SparkSession, docs: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Write documents as token-id files in the shared scratch folder and read back what they hold."""
    path = f"{scratch_root(spark)}/token-ids"
    write_token_files(docs, path, tokenizer_json(), end_id=2, order=order)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenizer_json(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_text(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each document is good and that it is toxic, and whether it is kept."""
    docs, labels = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels")
    return classify(docs, train_text_model(docs, labels)).select("doc_id", "quality", "toxic", "kept")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    mixed = mix_sources(read_corpus(spark, base_dir, "documents"), weights=(3, 1, 2), share=1.5)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, draw: n + draw.words)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


#: The longest rule that fits a URL decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its host and path."""
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES.items()])
    rules = spark.range(1).select(F.inline(rows))
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of turns as training texts, read them back, and give sizes and digests."""
    formatted = format_chats(records_of_turns(conversations))
    turns, loss = read_turns(F.col("formatted")), read_loss_text(F.col("segments"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_corpus(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of the corpus, some of it held out."""
    return score_documents(read_corpus(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_corpus(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def embedding_steps(spark: SparkSession, base_dir: str, steps: int) -> DataFrame:
    """Embeddings in whole steps of 1/``steps``, without those that hold null or non-finite numbers."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    whole = F.transform("embedding", lambda x: F.floor(steps * x.cast("double")).cast("double"))
    return read_corpus(spark, base_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))


def largest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, in steps of 1/64."""
    vectors = embedding_steps(spark, base_dir, 64)
    return top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, in steps of 1/256."""
    return whiten(embedding_steps(spark, base_dir, 256), components=4)


def list_digests(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """SHA-256 of each key's distinct ids, ascending and joined by commas, as ``ids_sha256``.

    Ids are joined in pieces by range first, so a key with very many ids passes
    through its task as few long texts, one after another.
    """
    piece = F.array_join(F.transform(F.sort_array(F.collect_list(id_col)), lambda x: x.cast("string")), ",")
    pieces = rows.groupBy(key, F.floor(F.col(id_col) / 65536).alias("_range")).agg(piece.alias("_ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_pydict({key: pa.array([last], batch.schema.field(key).type), "ids_sha256": [state.hexdigest()]})
        last = state = None
        for batch in batches:
            for name, ids in zip(batch.column(key).to_pylist(), batch.column("_ids").to_pylist(), strict=True):
                if state and name == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    yield row()
                last, state = name, hashlib.sha256(ids.encode())
        if state:
            yield row()
    return (pieces.repartition(F.col(key)).sortWithinPartitions(key, "_range").select(key, "_ids")
            .mapInArrow(digest, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids_sha256 string"))


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """Every prefix that conversations start with, what it saves, and a digest of those that end there."""
    trie = build_trie(conversations)
    ends = list_digests(trie.ends, "node", "conv_id")
    return trie.nodes.join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
