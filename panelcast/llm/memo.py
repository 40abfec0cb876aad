"""Ids of text segments that tokenizers treat on their own, each distinct segment encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from panelcast.llm import text

MOST_IDS = 1 << 22


class Memo:
    """Remembers the ids of segments by their hash, from batch to batch of a Python worker.

    ``encode`` takes a list of byte strings and returns all their ids in one array and how many
    each has.  The memory is emptied when it holds ``MOST_IDS`` ids, so it has a largest size."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._keys, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments, one after the other, and the number of ids of each."""
        if len(self._ids) > MOST_IDS:
            self._clear()
        keys, at, inverse = np.unique(text.spans(data, starts, ends, exact=True), return_index=True, return_inverse=True)
        near = np.searchsorted(self._keys, keys)
        known = np.append(self._keys, np.uint64(0))[near] == keys
        known[near == len(self._keys)] = False
        slots = np.append(self._slots, np.int32(0))[near]
        new = np.flatnonzero(~known)
        if len(new):
            whole = data.tobytes()
            ids, counts = self._encode([whole[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
            slots[new] = np.arange(len(new)) + len(self._counts)
            self._keys, self._slots = (np.insert(x, near[new], y[new]) for x, y in ((self._keys, keys), (self._slots, slots)))
            self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate([self._counts, counts])
        firsts = np.cumsum(self._counts) - self._counts
        own = slots[inverse]
        return self._ids[text.ranges(firsts[own], self._counts[own])], self._counts[own]
