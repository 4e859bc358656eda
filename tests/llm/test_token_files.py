"""Token-id files: exact round trips and agreement with the tokenizer."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import id_coder, token_files
from eventide.llm.queries import tokenizer_json


@pytest.mark.parametrize("count,top", [(0, 5), (1, 1), (1, 2**32 - 1), (5, 3), (4096, 1), (4097, 50_000), (30_000, 300), (9_000, 2**32 - 1)])
def test_coder_round_trip(count, top):
    rng = np.random.default_rng(count)
    ids = (rng.zipf(1.2, count) % (top + 1)).astype(np.uint32)
    coded = id_coder.encode_ids(ids)
    assert (id_coder.decode_ids(coded) == ids).all()


def test_repetition_is_cheap_and_damage_is_found():
    ids = np.tile(np.arange(200, dtype=np.uint32) * 7, 300)
    coded = id_coder.encode_ids(ids)
    assert len(coded.payload) < len(ids) / 4
    bad = bytearray(coded.payload)
    bad[len(bad) // 2] ^= 255
    with pytest.raises(ValueError):
        id_coder.decode_ids(replace(coded, payload=bytes(bad)))


def test_repetition_far_apart_is_cheap():
    ids = np.tile(np.random.default_rng(1).permutation(3_000).astype(np.uint32), 20)
    coded = id_coder.encode_ids(ids)
    assert (id_coder.decode_ids(coded) == ids).all()
    assert sum(len(part) for part in vars(coded).values() if isinstance(part, bytes)) < len(ids) / 2


def test_files_hold_the_tokenizers_ids(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    texts = {1: "Hello, world! It's 2024.", 2: None, 3: "", 4: "  \n\n\t ", 5: "éÉ ß 漢字　仮名 x\x1cy\x85z",
             6: "<|endoftext|>a <|STARTOFTEXT|> <|endoftext|> b<|endoftext|>., c.<|startoftext|>", 7: "á ́b ȩ́", 8: "word " * 20_000, -3: "ΣΑΣ İi don't can'T"}
    rows = [(k, v, 0) for k, v in texts.items()] + [(None, "no id", 0), (1, texts[1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path = f"{scratch}/ids"
    token_files.write_token_files(docs, path, tokenizer_json(), end_id=2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_str(tokenizer_json()), 0
    assert [r.doc_id for r in got] == [None, -3, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens) == (at, len(want)), r.doc_id
        assert zlib.crc32(r.ids) == zlib.crc32(want.tobytes())
        at += len(want)


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "_CACHED_PIECES", 3)
    encoder, texts = token_files.PieceEncoder(tokenizer_json()), ["one, two. (three)", "two two one!", "", "four' five 6.7;", "one three"]
    for text in texts * 3:
        ids, lengths = encoder.encode(pa.array([text, None]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and lengths.tolist() == [len(ids), 0]


def test_new_words_of_many_texts_are_encoded_at_once():
    encoder = token_files.PieceEncoder(tokenizer_json())
    tokenizer, calls = encoder.tokenizer, []

    class Counted:
        def __getattr__(self, name):
            calls.append(name)
            return getattr(tokenizer, name)

    encoder.tokenizer = Counted()
    texts = [f"{'abcdefghij'[i % 10] * (1 + i // 10)} word, {i}" for i in range(300)]
    batches = [pa.RecordBatch.from_pydict({"id": [i], "text": [text]}) for i, text in enumerate(texts)]
    found = [encoder.encode(docs.column("text")) for docs in token_files._portions(iter(batches))]
    assert [i for ids, _ in found for i in ids] == [i for text in texts for i in tokenizer.encode(text, add_special_tokens=False).ids]
    assert len(calls) <= 3


def test_portions_keep_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_BYTES", 10)
    texts = ["abc", None, "", "defghijklmnopqrstuvwxyz", "12345", "67890", "x", None]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(some, pa.string())}) for some in (texts[:5], [], texts[5:])]
    portions = [part.column("text").to_pylist() for part in token_files._portions(iter(batches))]
    assert portions == [texts[:4], texts[4:6], texts[6:]]


def test_empty_table(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer_json(), 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []
