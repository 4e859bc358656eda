"""Token-id files: documents as range-coded ids in a chosen order.

The files are Parquet, so Spark's committer decides what counts as written and
a repeated task leaves nothing twice. Each row is a segment: some whole
documents, their lengths, and their ids as independently coded, checksummed
blocks (see ``id_coder``).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.id_coder import CodedIds, decode_ids, encode_ids
from eventide.llm.session import prepare, release_memory

#: Bytes of text after which a segment ends; a long document makes a longer segment.
SEGMENT_BYTES = 5 << 20
#: Bytes of ids passed to Spark at once when files are read.
READ_BYTES = 16 << 20
#: Pieces remembered from one segment to the next before half of them are forgotten; those met last stay.
_CACHED_PIECES = 400_000
_SYMBOLS = string.punctuation.replace("'", "")
_PIECES_AT_ONCE = 10_000

_SEGMENT = ("part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, "
            "known binary, shares binary, followers binary, mix binary, words binary, checksums binary, payload binary")


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of values, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]


def _join(pieces: pa.Array, between: str) -> pa.StringScalar:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), between)[0]


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once while it is remembered.

    Texts are cut at spaces and line ends, and pieces before the symbols they
    end with. The tokenizer never looks across these places, so the ids are
    those of the whole text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Remembered pieces, when each was last met, and where its ids begin and how many they are.
        self.pieces, self.ids, self.calls = pa.array([], pa.string()), np.empty(0, "<u4"), 0
        self.met, self.starts, self.lengths = np.zeros((3, 0), np.int64)
        # Added tokens such as <|end|> hold symbols too; no cut may fall inside one.
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.held = {symbols for name in added if (symbols := name[len(name.rstrip(_SYMBOLS)):])}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values(), default=0) + 1, bool)
        if suffix:
            self.ends_word[[i for name, i in names.items() if name.endswith(suffix)]] = True

    def _learn(self, pieces: pa.Array, plain: bool) -> None:
        """Encode new pieces and remember them; ``plain`` ones are letters only."""
        for first in range(0, len(pieces), _PIECES_AT_ONCE):
            some = pieces.slice(first, _PIECES_AT_ONCE)
            ends = ()
            if plain:  # where the vocabulary marks the ends of words, they go as one text, which is faster
                ids = np.array(self.tokenizer.encode_batch_fast([_join(some, " ").as_py()], add_special_tokens=False)[0].ids, "<u4")
                ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(some):
                coded = self.tokenizer.encode(some.to_pylist(), is_pretokenized=True, add_special_tokens=False)
                ids = np.array(coded.ids, "<u4")
                ends = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(some)), "right")
            lengths = np.diff(ends, prepend=0)
            self.starts = np.concatenate([self.starts, len(self.ids) + ends - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        self.pieces = pa.concat_arrays([self.pieces, pieces])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of these distinct pieces is remembered, after encoding the new ones."""
        if len(self.pieces) > _CACHED_PIECES:
            kept = np.sort(np.argsort(-self.met, kind="stable")[:_CACHED_PIECES // 2])
            self.pieces = self.pieces.take(pa.array(kept))
            self.ids, self.lengths = _runs(self.ids, self.starts[kept], self.lengths[kept]), self.lengths[kept]
            self.starts, self.met = np.cumsum(self.lengths) - self.lengths, self.met[kept]
        # The hash table of these pieces is the smaller one.
        found = pc.fill_null(pc.index_in(self.pieces, pieces), -1).to_numpy()
        known, places = np.flatnonzero(found >= 0), np.full(len(pieces), -1)
        places[found[known]] = known
        plain = pc.utf8_is_alpha(pieces).to_numpy(zero_copy_only=False)
        for group in (True, False):
            new = np.flatnonzero((places < 0) & (plain == group))
            places[new] = len(self.pieces) + np.arange(len(new))
            self._learn(pieces.take(pa.array(new)), group)
        self.calls += 1
        self.met = np.concatenate([self.met, np.zeros(len(self.pieces) - len(self.met), np.int64)])
        self.met[places] = self.calls
        return places

    def _cut(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each piece without the symbols it ends with, and these symbols."""
        words = pc.utf8_rtrim(pieces, _SYMBOLS)
        lengths = pc.subtract(pc.binary_length(pieces), pc.binary_length(words)).to_numpy()
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(), dtype=np.int64)
        text = np.frombuffer(_join(pieces, "").as_buffer(), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        symbols = pa.Array.from_buffers(pa.string(), len(pieces), [
            None, pa.py_buffer(offsets), pa.py_buffer(_runs(text, ends - lengths, lengths))])
        cut = pc.utf8_is_alnum(pc.utf8_slice_codeunits(words, -1))
        for held in self.held:
            cut = pc.and_not(cut, pc.starts_with(symbols, held))
        return pc.if_else(cut, words, pieces), pc.if_else(cut, symbols, "")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each one has."""
        pieces = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        distinct = pieces.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._cut(distinct.dictionary)).dictionary_encode()
        # A word and its symbols for each distinct piece.
        places = self._places(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1).T
        ids = _runs(self.ids, self.starts[places.ravel()], self.lengths[places.ravel()])
        sizes = self.lengths[places].sum(1)
        coded = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
            None, pa.py_buffer(np.concatenate([[0], 4 * np.cumsum(sizes)])), pa.py_buffer(ids)]).take(distinct.indices)
        ends = np.cumsum(sizes[distinct.indices.to_numpy()])
        bounds = np.cumsum(pc.list_value_length(pieces).to_numpy())
        lengths = np.diff(ends[bounds - 1], prepend=0)
        return np.frombuffer(coded.buffers()[2], "<u4", lengths.sum()), lengths


@lru_cache(1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks of a worker, which keeps its pieces."""
    return PieceEncoder(tokenizer_json)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in portions of about ``SEGMENT_BYTES`` of text."""
    held, size = [], 0
    for batch in batches:
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            last = min(batch.num_rows, int(np.searchsorted(ends, SEGMENT_BYTES)) + 1)
            held.append(batch.slice(first, last - first))
            size, first = int(ends[last - 1]), last
            if size >= SEGMENT_BYTES:
                yield pa.concat_batches(held)
                held, ends, size = [], ends - size, 0
    if held:
        yield pa.concat_batches(held)


def _write(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        for segment, docs in enumerate(_portions(batches)):
            ids, lengths = encoder.encode(docs.column("text"))
            coded = encode_ids(np.insert(ids, np.cumsum(lengths), end_id))
            del ids
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()), "n_ids": [coded.count],
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs.column("id")),
                "lengths": pa.ListArray.from_arrays([0, len(docs)], pa.array(lengths + 1)),
                "known": [coded.ids], "shares": [coded.shares], "followers": [coded.followers], "mix": [coded.mix],
                "words": [coded.words], "checksums": [coded.checksums], "payload": [coded.payload]})
        release_memory()
    return run


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids = decode_ids(CodedIds(row.n_ids, row.known, row.shares, row.followers, row.mix, row.words, row.checksums, row.payload))
            lengths = np.asarray(row.lengths, np.int64)
            ends = np.cumsum(lengths)
            raw, docs = ids.astype("<u4").tobytes(), pd.Series(row.doc_ids, dtype="object")
            first = 0
            while first < len(ends):
                begin = ends[first] - lengths[first]
                last = max(first + 1, int(np.searchsorted(ends, begin + READ_BYTES // 4, "right")))
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in docs[first:last]], "Int64"),
                    "start": row.start + ends[first:last] - lengths[first:last], "n_tokens": lengths[first:last],
                    "ids": [raw[4 * (e - n):4 * e] for e, n in zip(ends[first:last], lengths[first:last], strict=True)]})
                first = last
    release_memory()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", order: Sequence[str] | None = None) -> None:
    """Encode every whole text and write the ids below ``path``, which must be new.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens never
    span white space, nor a letter or digit and a symbol but for "'"; it travels to the executors with the task. ``end_id`` is
    appended to each document. The files hold the documents in ascending
    ``order`` of these columns, by default id and text, nulls first. Null texts
    count as empty; repeated rows are all written; other columns are ignored.
    """
    prepare(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = {f"place{i}": F.col(name) for i, name in enumerate(order or ())}
    keys = list(places) or ["id", "text"]
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *[c.alias(k) for k, c in places.items()])
     .repartitionByRange(partitions, *(places or ["id"])).sortWithinPartitions(*keys).select("id", "text")
     .mapInArrow(_write(tokenizer_json, end_id), _SEGMENT)
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of token files back: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers. A damaged block raises an error.
    """
    segments = prepare(spark).read.schema(_SEGMENT).parquet(path)
    before = F.sum("n_ids").over(Window.orderBy("part", "segment")) - F.col("n_ids")
    starts = segments.select("part", "segment", before.alias("start"))
    # One small row for each of the segments, which hold millions of ids each.
    return segments.join(F.broadcast(starts), ["part", "segment"]).mapInPandas(
        _read, "doc_id long, start long, n_tokens long, ids binary")
