"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

Sorted fingerprints form a binary trie: a node is a range of them that agree on their first bits.
The join walks pairs of nodes downwards, adds up the bits in which their paths differ, and leaves a
pair as soon as these are more than allowed.  Spark deals the walk over tasks by the top of the
trie: of four 16-bit pieces, two linked fingerprints agree on one at least, so each piece in turn
is moved to the top, and below each value of it lies a trie of its own.

Links only serve to join groups.  A walk therefore starts with one differing bit, then allows more,
and passes over pairs of nodes that lie in one group by then; it returns one link per fingerprint,
however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_digest

from panelcast.llm.components import connected_components
from panelcast.llm.store import prepare, written
from panelcast.llm.text import ranges

TOP = 16
HASH_SEED = 42
RUN_ROWS = 1 << 18
MOST_PAIRS = 1 << 21
LEAF_PAIRS = 64


def fingerprint(content: bytes, words: int = 3) -> int:
    """Bit k is set if it is set in over half the hashes of the text's runs of ``words`` words.

    A-Z count as a-z, runs are joined by blanks, and repeated ones count each time.  A shorter text
    is one run; one without words has the fingerprint 0."""
    found = content.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(found)) - 1
    runs = list(zip(starts[: len(found) - last].tolist(), ends[last:].tolist(), strict=True))
    total = np.zeros(64, np.int64)
    for k in range(0, len(runs), 1 << 16):
        hashes = b"".join([xxh64_digest(joined[a:b], HASH_SEED) for a, b in runs[k : k + (1 << 16)]])
        total += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(runs)).tobytes(), "big")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, most_bits: int = 3) -> DataFrame:
    """Documents grouped over links between fingerprints that differ in ``most_bits`` bits or fewer.

    Returns for each row doc_id, fingerprint (16 hex digits) and component_id (the smallest id that
    it reaches).  Null, empty and blank texts have the fingerprint 0 and are linked like any other.
    Rows without an id take part, but give no group its id."""
    if not 1 <= most_bits <= 64 // TOP - 1:
        raise ValueError("fingerprints that differ in more bits need not agree on a piece")
    spark = docs.sparkSession
    prepare(spark)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or b"", words) for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(source.mapInArrow(sign, "doc_id long, print long"), "fingerprints")
    groups = connected_components(written(_links(signed.select("print").distinct(), most_bits), "similar"))

    rows = signed.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = written(rows.groupBy("root").agg(F.min("doc_id").alias("component_id")), "groups")
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return rows.join(smallest, "root").select("doc_id", digits.alias("fingerprint"), "component_id")


def _links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints within ``most_bits`` bits of each other."""
    turned = F.explode(F.array(*[
        F.struct(F.lit(k).alias("turn"), F.shiftleft("print", k).bitwiseOR(F.shiftrightunsigned("print", 64 - k) if k else F.lit(0)).alias("path"))
        for k in range(0, 64, TOP)]))
    paths = prints.select(turned.alias("p")).select("p.turn", "p.path", F.shiftrightunsigned("p.path", 64 - TOP).alias("top"))
    dealt = paths.repartition("turn", "top").sortWithinPartitions("turn", "top", "path").select("turn", "path")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, path in _whole_tries(batches):
            root = linked(path, turn, most_bits)
            own = np.flatnonzero(root != np.arange(len(root)))
            k = turn[own].astype(np.uint64)
            back = [(x >> k) | np.where(k > 0, x << (np.uint64(64) - k), np.uint64(0)) for x in (path[own], path[root[own]])]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in back], ["a", "b"])

    return dealt.mapInArrow(join, "a long, b long")


def _whole_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows in runs of about RUN_ROWS; none ends within one value of the top piece."""
    turn, path = np.zeros(0, np.int32), np.zeros(0, np.uint64)
    for batch in batches:
        turn = np.concatenate([turn, batch.column("turn").to_numpy()])
        path = np.concatenate([path, batch.column("path").to_numpy().view(np.uint64)])
        if len(path) >= RUN_ROWS and len(cuts := _tries(turn, path)) > 1:
            yield turn[: cuts[-1]], path[: cuts[-1]]
            turn, path = turn[cuts[-1] :], path[cuts[-1] :]
    if len(path):
        yield turn, path


def _tries(turn: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Where each trie starts."""
    top = path >> np.uint64(64 - TOP)
    return np.flatnonzero(np.concatenate([[True], (turn[1:] != turn[:-1]) | (top[1:] != top[:-1])]))


def linked(path: np.ndarray, turn: np.ndarray, most_bits: int) -> np.ndarray:
    """The first of each fingerprint's group, by its place; ``path`` is sorted within each trie."""
    root = np.arange(len(path))
    starts = _tries(turn, path)
    ends = np.append(starts[1:], len(path))
    some = ends - starts > 1
    tops = np.stack([starts[some], ends[some], starts[some], ends[some], np.zeros(some.sum(), np.int64)])
    ones = {}
    for allowed in range(1, most_bits + 1):
        todo = [(63 - TOP, tops)]
        breaks = _breaks(root)
        while todo:
            bit, pairs = todo.pop()
            a, b, c, d, _ = pairs
            one_group = (root[a] == root[c]) & (breaks[a] == breaks[b - 1]) & (breaks[c] == breaks[d - 1])
            pairs = pairs[:, ~one_group]
            size = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
            small = size <= LEAF_PAIRS
            if small.any():
                x, y = _close(path, pairs[:, small], size[small], allowed)
                if _unite(root, x, y):
                    breaks = _breaks(root)
            pairs = pairs[:, ~small]
            if not pairs.shape[1]:
                continue
            if bit not in ones:
                ones[bit] = np.concatenate([[0], np.cumsum(path >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
            below = _children(pairs, ones[bit], allowed)
            pieces = -(-below.shape[1] * LEAF_PAIRS // MOST_PAIRS)
            todo += [(bit - 1, piece) for piece in np.array_split(below, max(pieces, 1), axis=1)]
    return root


def _children(pairs: np.ndarray, ones: np.ndarray, allowed: int) -> np.ndarray:
    """The pairs of nodes one bit further down that may still be near enough."""
    a, b, c, d, differ = pairs
    left, right = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
    same = a == c
    down = np.concatenate([
        np.stack([a, left, c, right, differ]), np.stack([left, b, right, d, differ]), np.stack([a, left, right, d, differ + 1]),
        np.stack([left, b, c, right, differ + 1])[:, ~same]], axis=1)
    return down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= allowed)]


def _close(path: np.ndarray, pairs: np.ndarray, size: np.ndarray, allowed: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints below small pairs of nodes that differ in ``allowed`` bits or fewer."""
    width = pairs[3] - pairs[2]
    k = ranges(np.zeros(len(size), np.int64), size)
    x, y = (np.repeat(pairs[0], size) + k // np.repeat(width, size), np.repeat(pairs[2], size) + k % np.repeat(width, size))
    near = (x < y) & (np.bitwise_count(path[x] ^ path[y]) <= allowed)
    return x[near], y[near]


def _unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> bool:
    """Join the groups of linked fingerprints in place; whether any were apart."""
    changed = False
    while len(x):
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            break
        x, y, a, b = (v[apart] for v in (x, y, a, b))
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]
        changed = True
    return changed


def _breaks(root: np.ndarray) -> np.ndarray:
    """A number that grows wherever two neighbours lie in different groups."""
    return np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
