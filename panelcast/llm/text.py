"""Word, line and n-gram hashes of whole Arrow text columns in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z.  Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15
_EXACT_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]
_WORD_CODES = np.where(SPACE, np.uint64(0), _CODES)
_EXACT_WORD_CODES = np.where(SPACE, np.uint64(0), _EXACT_CODES)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least ``n`` of them."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A hash of the bytes from each start to its end; ``exact`` tells A-Z from a-z."""
    return _segment_hash(_EXACT_CODES if exact else _CODES, data, starts, ends)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def _segment_hash(codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends=None) -> np.ndarray:
    """The polynomial hash of each byte run, independent of its position."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    weighted = codes[data] * _power(_BASE, len(data))[: len(data)]
    if ends is None:  # everything between two starts that is no word has the code 0
        sums = np.add.reduceat(weighted, starts)
    else:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        sums = total[ends] - total[starts]
    return mix(sums * _power(pow(_BASE, -1, 2**64), len(data))[starts])


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``size`` bytes: first row, byte offsets of its texts, bytes.
    A null text counts as an empty one."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, bounds[first : last + 1] - bounds[first], data[bounds[first] : bounds[last]]
        first = last


def word_starts(bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Byte offsets at which words begin; no word runs over from one text to the next."""
    word = ~SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    start[heads] = word[heads]
    return np.flatnonzero(start)


def word_ends(bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Byte offsets just behind the words that begin at ``word_starts``."""
    word = ~SPACE[data]
    stop = word.copy()
    stop[:-1] &= ~word[1:]
    tails = bounds[1:][bounds[1:] > 0] - 1
    stop[tails] = word[tails]
    return np.flatnonzero(stop) + 1


def words(bounds: np.ndarray, data: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: its hash and byte offset; then the index of each text's first word (and the
    number of words at the end).  ``exact`` tells A-Z from a-z."""
    starts = word_starts(bounds, data)
    return _segment_hash(_EXACT_WORD_CODES if exact else _WORD_CODES, data, starts), starts, np.searchsorted(starts, bounds)


def grams(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the index of each run's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = hashes[:count].copy()
    for k in range(1, n):
        run = run * np.uint64(_BASE) + hashes[k : k + count]
    whole = np.ones(len(hashes) + n, bool)
    for k in range(1, n):
        whole[np.maximum(firsts[1:] - k, 0)] = False
    short = np.diff(firsts) < n - 1  # a text too short for one run ends before its own first word
    for first, last in zip(firsts[:-1][short], firsts[1:][short], strict=True):
        whole[first:last] = False
    at = np.flatnonzero(whole[:count])
    return mix(run[at]), at


def line_spans(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line starts and ends; then the index of each text's first line.  A text has one
    line more than it has line feeds."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([bounds[1:], feeds]), kind="stable")
    return starts, ends, np.searchsorted(feeds, bounds) + np.arange(len(bounds))


def ink(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which spans hold anything but white space, and where that starts and ends."""
    at = np.flatnonzero(~SPACE[data])
    a, b = np.searchsorted(at, starts), np.searchsorted(at, ends) - 1
    full = a <= b
    return full, at[a[full]], at[b[full]] + 1


def lines(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each line: a hash of its bytes without white space at either end, the number of code
    points hashed; then the index of each text's first line."""
    starts, ends, firsts = line_spans(bounds, data)
    begin, end, hashes = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), np.zeros(len(starts), np.uint64)
    full, begin_full, end_full = ink(data, starts, ends)
    begin[full], end[full] = begin_full, end_full
    hashes[full] = spans(data, begin_full, end_full)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return hashes, heads[end] - heads[begin], firsts
