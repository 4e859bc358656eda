"""Context-mixing range coder for sequences of token ids (numpy).

A first pass learns which id follows each id, and each pair of ids, most often.
What pays for its place is stored with the sequence, so that coding itself only
looks up and every block can be decoded on its own. Blocks are coded side by
side, one array element each, so the cost of Python is shared by all of them.

For each id, the order-2 and the order-1 context predict one id each. How often
such predictions held, by how far both contexts are to be trusted, sets their
shares of the interval; the rest belongs to the order-0 distribution of the ids
that neither predicted. The id's interval narrows the range coder's state.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK = 512
#: A prediction is stored if it holds so often: each takes a few bytes and saves about one each time.
_PAYS = 4
_STATES = 128        # trust in either context, 0 to 7, and whether both predict the same id
_LOW32 = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


@dataclass
class CodedIds:
    """Coded sequence: order-0 distribution, predictions and their shares, and per block a size, checksum and words."""

    count: int
    ids: bytes
    shares: bytes
    followers: bytes
    mix: bytes
    words: bytes
    checksums: bytes
    payload: bytes


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, all first bytes before all second ones, which compresses better."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _pair_bits(count: int) -> int:
    """Bits of an index into the order-2 predictions of a sequence."""
    return min(18, max(8, count.bit_length() - 3))


def _pair(one: np.ndarray, two: np.ndarray, bits: int) -> np.ndarray:
    """Place of the last id and the one before it among the order-2 predictions."""
    return (one * np.uint32(0x9E3779B1) + two * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _followers(contexts: np.ndarray, ranks: np.ndarray, size: int, bits: int) -> np.ndarray:
    """For each context the rank that follows it most often, times 8, plus 1 to 7 for how often; 0 if it doesn't pay."""
    pairs = np.sort(contexts.astype(np.int64) << bits | ranks)
    firsts = _changes(pairs)
    counts, pairs = np.diff(firsts, append=len(pairs)), pairs[firsts]
    found = pairs >> bits
    firsts = _changes(found)
    best = np.maximum.reduceat(counts << bits | pairs & (1 << bits) - 1, firsts)
    held, total = best >> bits, np.add.reduceat(counts, firsts)
    pays = held >= _PAYS
    table = np.zeros(size, np.uint32)
    table[found[firsts[pays]]] = ((best & (1 << bits) - 1) << 3 | 1 + held * 6 // total)[pays]
    return table


def _state(seen2: np.ndarray, seen1: np.ndarray) -> np.ndarray:
    """Which shares hold for these two predictions."""
    return (seen2 & 7) << 3 | seen1 & 7 | ((seen2 ^ seen1) < 8).astype(np.uint32) << 6


def _shares(counts: np.ndarray, bits: int) -> np.ndarray:
    """Counts of each row scaled to 2 ** bits in total, at least 1 each."""
    room = (1 << bits) - counts.shape[1]
    shares = (counts * (room / np.maximum(1, counts.sum(1, keepdims=True)))).astype(np.int64) + 1
    shares[np.arange(len(shares)), shares.argmax(1)] += (1 << bits) - shares.sum(1)
    return shares


def _bits(known: int) -> tuple[int, int]:
    """Bits of the order-0 shares and of the shares of the orders, 32 at most together."""
    fine = max(18, known.bit_length() + 1)
    return fine, min(12, 32 - fine)


def _renew(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose range is used up: their next word leaves, and the range widens."""
    due = np.flatnonzero(span <= _LOW32)
    part = low[due]
    # Where the range crosses a word's boundary, only the part before it stays.
    span[due] = np.minimum(span[due], (_LOW32 - (part & _LOW32)) + np.uint64(1)) << _32
    low[due] = part << _32
    return due, part >> _32


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, ascending, and the place of each id among them."""
    top = int(ids.max())
    if top > 4 * len(ids) + (1 << 16):
        known, ranks = np.unique(ids, return_inverse=True)
        return known, ranks.astype(np.uint32)
    met = np.zeros(top + 1, bool)
    met[ids] = True
    return np.flatnonzero(met), (np.cumsum(met, dtype=np.uint32) - np.uint32(1))[ids]


def _by_step(values: np.ndarray, blocks: int) -> np.ndarray:
    """One row for each place in a block, with one column for each block."""
    grid = np.zeros(blocks * BLOCK, values.dtype)
    grid[:len(values)] = values
    return np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)


def encode_ids(ids: np.ndarray) -> CodedIds:
    """Code ids (unsigned, up to 32 bits)."""
    count, blocks = len(ids), -(-len(ids) // BLOCK)
    if not count:
        return CodedIds(0, b"", b"", b"", b"", b"", b"", b"")
    known, ranks = _ranked(ids)
    fine, coarse = _bits(len(known))
    one, two = np.zeros((2, count), np.uint32)
    one[1:], two[2:] = ranks[:-1], ranks[:-2]
    one[::BLOCK] = two[::BLOCK] = two[1::BLOCK] = 0
    pair, bits = _pair(one, two, _pair_bits(count)), len(known).bit_length()
    singles, pairs = _followers(one, ranks, len(known), bits), _followers(pair, ranks, 1 << _pair_bits(count), bits)
    seen1, seen2 = singles[one], pairs[pair]
    state = _state(seen2, seen1)
    del one, two, pair
    # 0 where the order-2 prediction holds, 1 for order 1, 2 for neither.
    order = (seen2 >> 3 != ranks) * (np.uint8(1) + (seen1 >> 3 != ranks))
    del seen1, seen2
    at = state * np.uint32(3) + order
    mix = _shares(np.bincount(at, minlength=3 * _STATES).reshape(-1, 3), coarse)
    rest = np.flatnonzero(order == 2)
    shares = _shares(np.bincount(ranks[rest], minlength=len(known))[None], fine)[0]
    begin = ((np.cumsum(mix, 1) - mix).ravel() << fine).astype(np.uint32)[at]
    width = (mix.ravel() << fine).astype(np.uint32)[at]
    part, rank = mix.astype(np.uint32)[:, 2][state[rest]], ranks[rest]
    begin[rest] += part * (np.cumsum(shares) - shares).astype(np.uint32)[rank]
    width[rest] = part * shares.astype(np.uint32)[rank]
    del at, order, state, rest, part, rank, ranks
    begin, width = _by_step(begin, blocks), _by_step(width, blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
    out, sizes = np.empty((blocks, BLOCK + 4), np.uint32), np.zeros(blocks, np.int64)
    last, total = count - (blocks - 1) * BLOCK, np.uint64(fine + coarse)
    for t in range(min(BLOCK, count)):
        n = blocks - (t >= last)
        lo, sp = low[:n], span[:n]
        sp >>= total
        lo += sp * begin[t, :n]
        sp *= width[t, :n]
        due, word = _renew(lo, sp)
        out[due, sizes[due]] = word
        sizes[due] += 1
    for part in (low >> _32, low & _LOW32):
        out[np.arange(blocks), sizes] = part
        sizes += 1
    ids32 = np.ascontiguousarray(ids, "<u4")
    sums = [zlib.crc32(ids32[i:i + BLOCK]) for i in range(0, count, BLOCK)]
    return CodedIds(
        count, _pack(np.diff(known, prepend=0)), _pack(shares), _pack(np.concatenate([singles, pairs])), _pack(mix.ravel()),
        sizes.astype("<u4").tobytes(), np.array(sums, "<u4").tobytes(),
        out[np.arange(BLOCK + 4) < sizes[:, None]].astype("<u4").tobytes())


def decode_ids(coded: CodedIds) -> np.ndarray:
    """Ids of a coded sequence; raises ValueError if a block's checksum differs."""
    count, blocks = coded.count, -(-coded.count // BLOCK)
    if not count:
        return np.empty(0, np.uint32)
    known = np.cumsum(_unpack(coded.ids), dtype=np.uint32)
    shares, mix = _unpack(coded.shares), _unpack(coded.mix).reshape(-1, 3)
    fine, coarse = _bits(len(known))
    starts, rank_at = np.cumsum(shares, dtype=np.uint32) - shares, np.repeat(np.arange(len(known), dtype=np.uint32), shares)
    singles, pairs = np.split(_unpack(coded.followers), [len(known)])
    parts = mix.astype(np.int64)
    # Where the share of each order begins, and how wide it is.
    begins, widths = ((np.cumsum(parts, 1) - parts) << fine).ravel(), (parts << fine).ravel()
    sizes = np.frombuffer(coded.words, "<u4").astype(np.int64)
    words = np.concatenate([np.frombuffer(coded.payload, "<u4"), np.zeros(4, np.uint32)]).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    code = (words[at] << _32) | words[at + 1]
    at += 2
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
    one, two = np.zeros((2, blocks), np.uint32)
    grid = np.zeros((BLOCK, blocks), np.uint32)
    last, total, bits = count - (blocks - 1) * BLOCK, np.uint64(fine + coarse), _pair_bits(count)
    top = np.uint64((1 << fine + coarse) - 1)
    for t in range(min(BLOCK, count)):
        n = blocks - (t >= last)
        lo, sp, one, two = low[:n], span[:n], one[:n], two[:n]
        seen1, seen2 = singles.take(one, mode="clip"), pairs.take(_pair(one, two, bits), mode="clip")
        state = _state(seen2, seen1)
        sp >>= total
        place = np.minimum((code[:n] - lo) // sp, top).astype(np.int64)
        state *= np.uint32(3)
        miss2, miss = place >= begins.take(state + np.uint32(1), mode="clip"), place >= begins.take(state + np.uint32(2), mode="clip")
        order = state + miss2 + miss
        begin, width = begins.take(order, mode="clip"), widths.take(order, mode="clip")
        x = np.where(miss2, seen1, seen2) >> np.uint32(3)
        rest = np.flatnonzero(miss)
        first, part = begin.take(rest), width.take(rest) >> fine
        # Both numbers are small enough for this division to be exact.
        rank = x[rest] = rank_at.take(((place.take(rest) - first) / part).astype(np.int64), mode="clip")
        begin[rest] = first + part * starts.take(rank)
        width[rest] = part * shares.take(rank)
        lo += sp * begin.view(np.uint64)
        sp *= width.view(np.uint64)
        due, _ = _renew(lo, sp)
        code[due] = (code[due] << _32) | words[np.minimum(at[due], len(words) - 1)]
        at[due] += 1
        grid[t, :n] = x
        one, two = x, one
    ids = known[np.ascontiguousarray(grid.T).ravel()[:count]]
    for i, (start, due) in enumerate(zip(range(0, count, BLOCK), np.frombuffer(coded.checksums, "<u4"), strict=True)):
        if zlib.crc32(ids[start:start + BLOCK]) != due:
            raise ValueError(f"block {i} of a coded id sequence is damaged")
    return ids
