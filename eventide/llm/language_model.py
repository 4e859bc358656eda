"""Two-level hierarchical Pitman-Yor language model over a whole corpus.

Every word is a customer in the restaurant of its context, the word before it.
Each table there is a customer of the parent restaurant, which all contexts
share and which knows every word. Gibbs sweeps seat the customers
anew; the tables per word, averaged over sweeps, give the predictive
probabilities.

The corpus is cut into chunks. What travels are a chunk's distinct pairs of a
word and its context with their counts, never single tokens, so a pair as common
as "of the" is one entry per chunk. Pairs are dealt out by the hash of their
word, those of a frequent word by context as well, so that no task gets all of
it. A task seats its own words, with the tables of restaurants estimated from
its share; scores use the exact totals of all. Tasks send their sums by context
to where a context's sums are added up, and get the totals of their own contexts
back. Each pair's probability then returns to its chunk, where documents add up
those of their tokens. Pairs and documents are stored once, each where its own
step needs it, so later steps move only sums and probabilities.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import materialize, prepare, release_memory, store_by
from eventide.llm.shingles import mix64, words_of

#: A word is frequent from this share of all words on, so there are at most as many as its inverse.
FREQUENT = 1 / 8192
#: Words that one task counts and scores, about, and that are dealt out together.
TASK_WORDS = 3_000_000
CHUNK_WORDS = 4_000_000
DISCOUNT, STRENGTH = 0.8, 2.0            # of context restaurants
PARENT_DISCOUNT, PARENT_STRENGTH = 0.5, 1.0
SWEEPS, BURN_IN = 6, 2

END, START = (np.uint64(xxhash.xxh3_64_intdigest(b"\n" + name)) for name in (b"end", b"start"))


def tokens_of(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, then of its end."""
    words = words_of(text)
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found[-1] = END
    return found


def _pack(values: np.ndarray) -> bytes:
    """Compressed byte by byte: all first bytes, then all second ones, as high bytes hardly vary."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack_one(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _unpack(packed: pd.Series, kind: type) -> list[np.ndarray]:
    return [_unpack_one(b, kind) for b in packed]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
    ids, tokens, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"], batch["text"], strict=True):
            ids.append(doc_id)
            tokens.append(tokens_of(text))
            size += len(tokens[-1])
            if size >= CHUNK_WORDS:
                yield ids, tokens
                ids, tokens, size = [], [], 0
    if ids:
        yield ids, tokens


def _common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words that are frequent in a chunk, with their counts; all words as one row of word 0."""
    for _, tokens in _chunks(batches):
        words, counts = np.unique(np.concatenate(tokens), return_counts=True)
        total = counts.sum()
        often = counts >= FREQUENT * total
        yield pd.DataFrame({"word": np.append(words[often].view(np.int64), 0), "n": np.append(counts[often], total)})
        tokens.clear()
        del words, counts, often
        release_memory()


def _tokens_row(chunk: int, ids: list, held: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> dict:
    """A chunk's documents, with the places of their tokens' pairs in rising order, as differences."""
    doc = np.repeat(np.arange(len(ids), dtype=np.int64), sizes)
    places = (np.sort(doc << 32 | places) & 0xFFFFFFFF).astype(np.uint32)
    null = np.array([pd.isna(i) for i in ids])
    return {"task": -1 - chunk, "chunk": chunk, "tokens": _pack(np.diff(places, prepend=np.uint32(0))), "sizes": _pack(sizes), "held": _pack(held),
            "doc_ids": _pack(np.array([0 if n else int(i) for i, n in zip(ids, null, strict=True)], np.int64)), "nulls": _pack(null)}


def _dealt(chunk: int, ids: list, tokens: list[np.ndarray], frequent: np.ndarray, tasks: int) -> pd.DataFrame:
    """A chunk's distinct pairs by task, and its documents as a row of task -1 - chunk. Empties ``tokens``."""
    sizes = np.array([len(t) for t in tokens])
    held = np.array([not pd.isna(i) and zlib.crc32(str(int(i)).encode()) % 7 == 2 for i in ids])
    flat = np.concatenate(tokens)
    tokens.clear()
    known, word = np.unique(flat, return_inverse=True)
    del flat
    contexts = np.append(known, START)
    before = np.roll(word, 1)
    before[np.cumsum(sizes) - sizes] = len(known)
    before += word * len(contexts)
    del word
    pairs, pair = np.unique(before, return_inverse=True)
    del before
    counts = np.bincount(pair, np.repeat(~held, sizes), len(pairs)).astype(np.uint32)
    word, before = np.divmod(pairs, len(contexts))
    spread = np.where(np.isin(known, frequent)[word], contexts[before], np.uint64(0))
    task = (mix64(known[word] + spread) % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    rows = [_tokens_row(chunk, ids, held, sizes, place[pair])]
    numbers, first = np.unique(task[order], return_index=True)
    for number, part in zip(numbers, np.split(order, first[1:]), strict=True):
        own_words, own_word = np.unique(word[part], return_inverse=True)
        own_contexts, own_context = np.unique(before[part], return_inverse=True)
        rows.append({"task": number, "chunk": chunk, "known": _pack(known[own_words]), "word": _pack(own_word.astype(np.uint32)),
                     "contexts": _pack(contexts[own_contexts]), "context": _pack(own_context.astype(np.uint32)),
                     "counts": _pack(counts[part])})
    return pd.DataFrame(rows, columns=_DEALT_NAMES)


def _deal(frequent: np.ndarray, tasks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for ids, tokens in _chunks(batches):
            rows = _dealt(chunk, ids, tokens, frequent, tasks)
            release_memory()
            yield rows
            chunk += 1
    return run


def _tidy(work):
    """``work`` on two groups of rows, giving back the memory that it took."""
    def run(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = work(rows, others)
        release_memory()
        return found
    return run


_PAIRS = "task long, chunk long, known binary, word binary, contexts binary, context binary, counts binary"
_DEALT = _PAIRS + ", tokens binary, sizes binary, held binary, doc_ids binary, nulls binary"
_PAIRS_NAMES, _DEALT_NAMES = ([column.split()[0] for column in columns.split(", ")] for columns in (_PAIRS, _DEALT))


def _joined(known: pd.Series, places: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of several rows, and each pair's place among them."""
    lists = _unpack(known, np.uint64)
    values, place = np.unique(np.concatenate(lists), return_inverse=True)
    at = np.cumsum([0] + [len(some) for some in lists])
    return values, np.concatenate([place[p.astype(np.int64) + s] for p, s in zip(_unpack(places, np.uint32), at, strict=False)])


@dataclass
class Share:
    """One task's words: the cells (word, context) of all chunks' pairs."""

    words: np.ndarray      # distinct
    contexts: np.ndarray   # distinct
    cell: np.ndarray       # of each chunk's pairs
    cell_word: np.ndarray
    cell_context: np.ndarray
    counts: np.ndarray     # training tokens of each cell
    seed: int

    @classmethod
    def of(cls, rows: pd.DataFrame, seed: int) -> Share:
        words, word = _joined(rows["known"], rows["word"])
        contexts, context = _joined(rows["contexts"], rows["context"])
        cells, cell = np.unique(word * len(contexts) + context, return_inverse=True)
        counts = np.bincount(cell, np.concatenate(_unpack(rows["counts"], np.uint32)), len(cells)).astype(np.int64)
        return cls(words, contexts, cell, cells // len(contexts), cells % len(contexts), counts, seed)


def seat(counts: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating each cell's customers one by one.

    ``pull`` is the weight of a new table against the customers seated so far.
    From the 65th customer on, up to a sixteenth more sit down at a time.
    """
    tables = np.minimum(counts, 1).astype(np.float64)
    seated, open_ = 1, np.flatnonzero(counts > 1)
    while len(open_):
        step = max(1, seated // 64 * 4)
        more = np.minimum(step, counts[open_] - seated)
        new = pull[open_] / (pull[open_] + seated - DISCOUNT * tables[open_])
        tables[open_] += rng.random(len(open_)) < new if step == 1 else rng.binomial(more, new)
        seated += step
        open_ = open_[counts[open_] > seated]
    return tables


def average_tables(share: Share, tasks: int, frequent: np.ndarray, frequent_counts: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Tables of each cell, averaged over the sweeps after the burn-in; ``cells`` are those of each context in all tasks."""
    rng, used = np.random.default_rng(share.seed), np.flatnonzero(share.counts)
    counts, word, context = share.counts[used], share.cell_word[used], share.cell_context[used]
    # A frequent word's other contexts are with other tasks.
    scale = np.ones(len(share.words))
    place = np.searchsorted(frequent, share.words) % max(1, len(frequent))
    if len(frequent):
        often = frequent[place] == share.words
        own = np.bincount(word, counts, len(share.words))
        scale[often] = np.maximum(1, frequent_counts[place[often]] / np.maximum(1, own[often]))
    others = cells / np.maximum(1, np.bincount(context, minlength=len(cells)))
    tables, total = np.ones(len(used)), np.zeros(len(used))
    for sweep in range(SWEEPS):
        of_word = np.bincount(word, tables, len(share.words)) * scale
        parent = np.maximum(of_word - PARENT_DISCOUNT, 0.5) / (PARENT_STRENGTH + tables.sum() * tasks)
        of_context = np.bincount(context, tables, len(cells)) * others
        tables = seat(counts, (STRENGTH + DISCOUNT * of_context[context]) * parent[word], rng)
        if sweep >= BURN_IN:
            total += tables
    found = np.zeros(len(share.counts))
    found[used] = total / (SWEEPS - BURN_IN)
    return found


_SUMS = "task long, kind int, key long, n double, tables double, contexts binary, customers binary, seated binary"
_SUMS_NAMES = [column.split()[0] for column in _SUMS.split(", ")]
_TOTALS = "task long, key long, customers binary, seated binary"


def _by_key(contexts: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each context's sums are added up, and the contexts' order by that."""
    key = (mix64(contexts) % np.uint64(tasks)).astype(np.int64)
    return key, np.argsort(key, kind="stable")


def _by_context(share: Share, tasks: int, seated: np.ndarray) -> pd.DataFrame:
    """Customers and ``seated`` of each context, packed by where the context's sums are added up (kind 0)."""
    customers = np.bincount(share.cell_context, share.counts, len(share.contexts))
    seated = np.bincount(share.cell_context, seated, len(share.contexts))
    key, order = _by_key(share.contexts, tasks)
    keys, first = np.unique(key[order], return_index=True)
    return pd.DataFrame([(share.seed, 0, k, customers[p].sum(), seated[p].sum(), _pack(share.contexts[p]), _pack(customers[p]), _pack(seated[p]))
                         for k, p in zip(keys, np.split(order, first[1:]), strict=True)], columns=_SUMS_NAMES)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Replace each task's sums by the totals of all tasks, in the order in which it sent its contexts."""
    lists = _unpack(rows["contexts"], np.uint64)
    contexts, at = np.unique(np.concatenate(lists), return_inverse=True)
    ends = np.cumsum([len(some) for some in lists])[:-1]
    add = lambda name: np.bincount(at, np.concatenate(_unpack(rows[name], np.float64)), len(contexts))[at]
    totals = {name: [_pack(part) for part in np.split(add(name), ends)] for name in ("customers", "seated")}
    return pd.DataFrame({"task": rows["task"].to_numpy(), "key": rows["key"].to_numpy(), **totals})


def _totals(rows: pd.DataFrame, share: Share, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Customers and seated of a share's contexts, in their order."""
    rows, totals = rows.sort_values("key"), np.empty((2, len(share.contexts)))
    totals[:, _by_key(share.contexts, tasks)[1]] = [np.concatenate(_unpack(rows[name], np.float64)) for name in ("customers", "seated")]
    return totals[0], totals[1]


def _count_cells(tasks: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        share = Share.of(rows, int(rows["task"].iloc[0]))
        sums = _by_context(share, tasks, share.counts > 0)
        del share
        release_memory()
        return sums
    return run


def _count(tasks: int, frequent: np.ndarray, frequent_counts: np.ndarray):
    def run(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        """Customers and tables by context (kind 0), frequent word (1), and in all, of other words (2); tables by cell (3)."""
        share = Share.of(rows, int(rows["task"].iloc[0]))
        tables = average_tables(share, tasks, frequent, frequent_counts, _totals(totals, share, tasks)[1])
        often = np.isin(share.words, frequent)
        chosen = np.flatnonzero(share.counts * often[share.cell_word])
        keys, at = np.unique(np.searchsorted(frequent, share.words)[share.cell_word[chosen]], return_inverse=True)
        words = pd.DataFrame({"kind": 1, "key": keys, "n": np.bincount(at, share.counts[chosen], len(keys)),
                              "tables": np.bincount(at, tables[chosen], len(keys))})
        seen = np.bincount(share.cell_word, share.counts, len(share.words)) > 0
        rest = pd.DataFrame({"kind": [2, 3], "key": 0, "n": [float((~often & seen).sum()), 0.0], "tables": 0.0,
                             "seated": [None, _pack(tables.astype(np.float32))]})
        return pd.concat([_by_context(share, tasks, tables), words, rest]).assign(task=share.seed)[_SUMS_NAMES]
    return run


def _score(tasks: int, frequent: np.ndarray, shared):
    def run(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        word_counts, word_tables, distinct, all_tables = shared.value
        share, own = Share.of(rows, int(rows["task"].iloc[0])), totals["customers"].isna()
        tables = _unpack(totals.loc[own, "seated"], np.float32)[0].astype(np.float64)
        customers, tables_of = _totals(totals[~own], share, tasks)
        count = np.bincount(share.cell_word, share.counts, len(share.words))
        of_word = np.bincount(share.cell_word, tables, len(share.words))
        if len(frequent):
            place = np.searchsorted(frequent, share.words) % len(frequent)
            often = frequent[place] == share.words
            count[often], of_word[often] = word_counts[place[often]], word_tables[place[often]]
        parent = (of_word - PARENT_DISCOUNT * (count > 0)
                  + (PARENT_STRENGTH + PARENT_DISCOUNT * distinct) / (distinct + 1)) / (PARENT_STRENGTH + all_tables)
        context = share.cell_context
        chance = (share.counts - DISCOUNT * tables + (STRENGTH + DISCOUNT * tables_of[context]) * parent[share.cell_word]
                  ) / (STRENGTH + customers[context])
        chance, count = np.log10(chance).astype(np.float32), count[share.cell_word].astype(np.int64)
        ends = np.cumsum([len(_unpack_one(packed, np.uint32)) for packed in rows["word"]])[:-1]
        return pd.DataFrame({"home": -1 - rows["chunk"].to_numpy(), "task": share.seed,
                             "chance": [_pack(chance[part]) for part in np.split(share.cell, ends)],
                             "count": [_pack(count[part]) for part in np.split(share.cell, ends)]})
    return run


_SCORED = "home long, task long, chance binary, count binary"


def _sum_chunk(pairs: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """Scores of a chunk's documents from the probabilities of its pairs."""
    pairs, [docs] = pairs.sort_values("task"), docs.to_dict("records")
    chance, count = np.concatenate(_unpack(pairs["chance"], np.float32)), np.concatenate(_unpack(pairs["count"], np.int64))
    sizes, tokens = _unpack_one(docs["sizes"], np.int64), np.cumsum(_unpack_one(docs["tokens"], np.uint32), dtype=np.uint32)
    add = lambda values: np.add.reduceat(values[tokens], np.cumsum(sizes) - sizes)  # no document is without tokens
    return pd.DataFrame({
        "doc_id": pd.array(_unpack_one(docs["doc_ids"], np.int64), "Int64"), "held_out": _unpack_one(docs["held"], bool), "n_tokens": sizes,
        "n_known": add((count > 0).astype(np.int64)), "counts_score": add(np.log10(count + 1.0)),
        "score": add(chance.astype(np.float64))}).assign(doc_id=lambda d: d["doc_id"].mask(_unpack_one(docs["nulls"], bool)))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from most documents and give every document's log10 probability.

    Documents whose id, as text, has a crc32 of 2 modulo 7 are held out; the
    model learns from all others. Tokens are the words between ASCII white
    space, A-Z lower-cased, and one end. Returns a row per document: ``id_col``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model), ``score`` (this
    model) and ``perplexity`` (of this model, per token).

    Null and empty texts are one end. Rows with a null id are learned from;
    repeated rows are scored, and learned from, once each. Other columns are
    ignored. Equal inputs in equal partitions give equal scores.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    common = materialize(texts.mapInPandas(_common, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = (common.where("word = 0").first() or (0, 0))[1]
    rows = common.where((F.col("word") != 0) & (F.col("n") >= FREQUENT * total)).collect()
    frequent = np.array([row.word for row in rows], np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, often = frequent[order], np.array([row.n for row in rows], np.float64)[order]

    tasks = max(1, math.ceil(total / TASK_WORDS))
    chunks = store_by(texts.mapInPandas(_deal(frequent, tasks), _DEALT), "task", tasks)
    dealt = chunks.where("task >= 0").select(_PAIRS_NAMES)
    add_up = lambda sums: sums.where("kind = 0").groupBy("key").applyInPandas(_add_up, _TOTALS)
    with_totals = lambda totals: dealt.groupBy("task").cogroup(totals.groupBy("task"))
    cells = add_up(dealt.groupBy("task").applyInPandas(_count_cells(tasks), _SUMS))
    counted = materialize(with_totals(cells).applyInPandas(_tidy(_count(tasks, frequent, often)), _SUMS))
    sums = (counted.where("kind < 3").groupBy("kind", F.when(F.col("kind") == 1, F.col("key")).otherwise(0))
            .agg(F.sum("n"), F.sum("tables")).collect())
    totals = np.zeros((2, len(frequent)))  # by frequent word: customers, tables
    for kind, key, n, tables in sums:
        if kind == 1:
            totals[:, key] = n, tables
    distinct = sum(n for kind, _, n, _ in sums if kind == 2) + (totals[0] > 0).sum()
    trained, all_tables = (int(sum(r[2] for r in sums if r[0] == 0)), sum(r[3] for r in sums if r[0] == 0))

    shared = spark.sparkContext.broadcast((*totals, distinct, all_tables))
    known = add_up(counted).unionByName(counted.where("kind = 3").select("task", "key", "customers", "seated"))
    scored = with_totals(known).applyInPandas(_tidy(_score(tasks, frequent, shared)), _SCORED)
    documents = chunks.where("task < 0").select("task", "tokens", "sizes", "held", "doc_ids", "nulls")
    whole = scored.groupBy("home").cogroup(documents.groupBy("task")).applyInPandas(
        _tidy(_sum_chunk), "doc_id long, held_out boolean, n_tokens long, n_known long, counts_score double, score double")
    return whole.select(
        F.col("doc_id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("counts_score") - F.col("n_tokens") * math.log10(trained + distinct + 1)).alias("base_score"), "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
