"""Fill-in-the-middle: documents cut in three at line ends and reordered around markers.

A batch of texts is one run of bytes, divided into blocks of a fixed size.  A Fenwick tree over the
blocks holds how many lines end in each and how many code points begin there.  To find the end of
the k-th line, a descent by halving steps picks the block, and only that block is looked at byte by
byte.  All cuts of a batch go down the tree together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelcast.llm import text
from panelcast.llm.store import prepare

BLOCK = 256
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


class LineTree:
    """Line ends and code points of texts that lie one after the other in ``data``.

    A line ends with its line feed, the last one of a text at the latest with the text."""

    def __init__(self, bounds: np.ndarray, data: np.ndarray):
        ends = data == 10
        ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
        blocks = -(-len(data) // BLOCK)
        marks = np.zeros((2, blocks * BLOCK), bool)
        marks[0, : len(data)], marks[1, : len(data)] = ends, (data & 0xC0) != 0x80
        self._marks = marks.reshape(2, blocks, BLOCK)
        self.lines = np.diff(np.concatenate([[0], np.cumsum(ends)])[bounds])
        self._tree = np.zeros((2, blocks + 1), np.int64)
        self._tree[:, 1:] = self._marks.sum(axis=2)
        step = 1
        while 2 * step <= blocks:
            self._tree[:, 2 * step :: 2 * step] += self._tree[:, step : blocks + 1 - step : 2 * step]
            step *= 2

    def line_end(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and code points up to the end of the ``rank``-th line of all; 0 is the start."""
        block, left, chars = np.zeros(len(rank), np.int64), rank.copy(), np.zeros(len(rank), np.int64)
        blocks = self._tree.shape[1] - 1
        step = 1 << max(blocks.bit_length() - 1, 0)
        while step:
            ahead = np.minimum(block + step, blocks)
            go = (block + step <= blocks) & (self._tree[0, ahead] < left)
            left, chars = left - go * self._tree[0, ahead], chars + go * self._tree[1, ahead]
            block += go * step
            step //= 2
        at, inside = np.zeros(len(rank), np.int64), np.flatnonzero(rank > 0)
        own = np.cumsum(self._marks[0, block[inside]], axis=1, dtype=np.int16)
        last = (own == left[inside, None]).argmax(axis=1)
        at[inside] = block[inside] * BLOCK + last + 1
        heads = self._marks[1, block[inside]] & (np.arange(BLOCK) <= last[:, None])
        chars[inside] += heads.sum(axis=1)
        return at, chars


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                   percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Each text with its middle moved to the end, so that a model learns to fill gaps.

    Returns for each row the id column and n (its number of lines), form, prefix_chars and
    middle_chars (code points; null for ``plain``) and output.  ``psm`` puts the prefix first, ``spm``
    (``spm_percent`` % of the moved texts) the suffix.  ``plain`` keeps the text as it is: the share
    beyond ``percent``, empty and null texts (output is an empty text), and texts that hold one of
    the markers.  All draws come from ``seed`` and the id alone, so equal ids are cut at equal
    draws, and rows without an id count as having an empty one.  A cut may fall on either end of
    the text; parts can be empty.
    """
    prepare(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])

    @F.arrow_udf(_SCHEMA)
    def reorder(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        h = drawn.values.to_numpy()[4 * drawn.offset : 4 * (drawn.offset + len(drawn))].reshape(-1, 4)
        n, starts, cuts = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.int64), []
        forms, outputs = [], []
        for first, bounds, data in text.chunks(texts):
            tree = LineTree(bounds, data)
            rows = slice(first, first + len(bounds) - 1)
            n[rows] = tree.lines
            before = np.cumsum(tree.lines) - tree.lines
            ends = np.sort(h[rows, :2] % (tree.lines[:, None] + 1), axis=1)
            (_, zero), (a, low), (b, high) = (tree.line_end(before + k) for k in (0, ends[:, 0], ends[:, 1]))
            starts[:, rows] = low - zero, high - low
            whole = data.tobytes()
            for k, (x, y, start, end) in enumerate(zip(a.tolist(), b.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
                own = whole[start:end]
                form = _form(own, h[k, 2] % 100 < percent, h[k, 3] % 100 < spm_percent)
                forms.append(form)
                outputs.append(_ordered(form, whole[start:x], whole[x:y], whole[y:end]) if form != "plain" else own)
        plain = np.array([f == "plain" for f in forms], bool)
        return pa.StructArray.from_arrays(
            [pa.array(n), pa.array(forms, pa.string()), pa.array(starts[0], mask=plain), pa.array(starts[1], mask=plain),
             pa.array(outputs, pa.binary()).cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(id_col), reorder(F.col(text_col), draws).alias("_cut")).select(id_col, "_cut.*")


def _form(own: bytes, moved: bool, suffix_first: bool) -> str:
    if not own or not moved or any(m.encode() in own for m in (PREFIX, SUFFIX, MIDDLE)):
        return "plain"
    return "spm" if suffix_first else "psm"


def _ordered(form: str, prefix: bytes, middle: bytes, suffix: bytes) -> bytes:
    p, s, m = PREFIX.encode() + prefix, SUFFIX.encode() + suffix, MIDDLE.encode() + middle
    return s + p + m if form == "spm" else p + s + m


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` was given, put together again from what it returned."""
    whole, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def part(after: str, before: str | None) -> Column:
        left = whole if before is None else F.substring_index(whole, before, 1)
        return F.substring_index(left, after, -1)

    middle = part(MIDDLE, None)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(whole))
