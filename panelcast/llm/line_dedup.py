"""Lines that many documents repeat.

Line hashes are range-partitioned by hash and document and sorted within each partition, so one
pass over the sorted rows sees each line's documents in order and a line that a third of all
documents share is spread over many tasks.  What comes back per document is a compressed bitmap of
the lines to keep; texts move only when the bitmaps are applied.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from panelcast.llm import text
from panelcast.llm.store import prepare, written

_RUN = "key long, docs long, doc_id long, version long, line int"


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 1,
                 min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """The lines to keep of every document that loses some.

    Lines are compared without white space at their ends and with A-Z as a-z.  One of at least
    ``min_chars`` code points that at least ``min_docs`` documents hold goes everywhere, or
    everywhere but at its first occurrence (``keep_first``: smallest id, then position).

    Returns doc_id, version (hash of the text, which tells rows with equal ids apart) and keep
    (a zlib-compressed bitmap, one bit a line, first line in the highest bit; lines beyond its end
    stay).  Rows with equal ids count as one document, and so do all rows without an id.
    """
    prepare(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"),
                         F.col(text_col).alias("text"))
    hashed = written(source.mapInArrow(_hasher(min_chars), "key long, doc_id long, version long, line int"), "lines")
    order = ["key", "doc_id", "version", "line"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (hashed.repartitionByRange(parts, "key", "doc_id").sortWithinPartitions(*order)
            .mapInArrow(_runs(min_docs), _RUN))
    first = F.min(F.struct("doc_id", "version", "line")).alias("first")
    repeated = runs.groupBy("key").agg(F.sum("docs").alias("docs"), first).where(F.col("docs") >= min_docs)
    dropped = hashed.join(repeated.select("key", "first"), "key")
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "version", "line").eqNullSafe(F.col("first")))
    return dropped.groupBy("doc_id", "version").agg(_pack(F.collect_set("line")).alias("keep"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that their bitmaps rule out, and with two more columns: n_lines
    (before) and n_dropped.  A null or empty text is one empty line; a text that loses nothing
    stays as it is."""
    doc, mark = docs.alias("doc"), bitmaps.alias("mark")
    match = (F.col(f"doc.{id_col}").cast("long").eqNullSafe(F.col("mark.doc_id"))
             & (F.xxhash64(f"doc.{text_col}") == F.col("mark.version")))
    joined = doc.join(mark, match, "left")
    kept = _filtered(F.col(f"doc.{text_col}"), F.col("mark.keep"))
    n_lines = F.size(F.split(F.coalesce(f"doc.{text_col}", F.lit("")), "\n", -1)).cast("long")
    rest = [F.col(f"doc.`{c}`") for c in docs.columns if c != text_col]
    parts = joined.select(*rest, kept.alias("_kept"), n_lines.alias("_lines"))
    own = [F.col("_kept.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return parts.select(*own, F.col("_lines").alias("n_lines"), F.col("_kept.n_dropped").alias("n_dropped"))


def _hasher(min_chars: int):
    def hashed(batches):
        for batch in batches:
            for first, bounds, data in text.chunks(batch.column("text")):
                keys, chars, firsts = text.lines(bounds, data)
                at = np.flatnonzero(chars >= min_chars)
                row = np.searchsorted(firsts, at, "right") - 1
                own = batch.slice(first).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at].view(np.int64)), own.column("doc_id"), own.column("version"),
                     pa.array((at - firsts[row]).astype(np.int32))], ["key", "doc_id", "version", "line"])

    return hashed


def _runs(min_docs: int):
    """How many documents each run of equal keys has, and its first row.  A run in the middle of a
    batch is whole and leaves only if it is long enough; the first and the last one may go on in
    the batch or partition beside it."""

    def scan(batches):
        last = None
        for batch in batches:
            if not len(batch):
                continue
            key = batch.column("key").to_numpy()
            doc = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            new_key = np.concatenate([[True], key[1:] != key[:-1]])
            new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
            new_doc[0] = (key[0], doc[0]) != last
            last = (key[-1], doc[-1])
            starts = np.flatnonzero(new_key)
            docs = np.add.reduceat(new_doc.astype(np.int64), starts)
            leaves = docs >= min_docs
            leaves[[0, -1]] = True
            yield (batch.take(pa.array(starts[leaves])).append_column("docs", pa.array(docs[leaves]))
                   .select(["key", "docs", "doc_id", "version", "line"]))

    return scan


@F.arrow_udf(BinaryType())
def _pack(lines: pa.Array) -> pa.Array:
    maps = []
    for dropped in lines:
        at = np.array(dropped.as_py())
        keep = np.ones((at.max() // 8 + 1) * 8, bool)
        keep[at] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(maps, pa.binary())


@F.arrow_udf(StructType().add("text", StringType()).add("n_dropped", LongType()))
def _filtered(texts: pa.Array, keep: pa.Array) -> pa.Array:
    marked = keep.is_valid()
    dropped, rest = np.zeros(len(texts), np.int64), []
    for k in np.flatnonzero(np.asarray(marked)):
        lines = (texts[k].as_py() or "").split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep[k].as_py()), np.uint8))
        stays = itertools.chain(bits, itertools.repeat(1))
        rest.append("\n".join(itertools.compress(lines, stays)))
        dropped[k] = len(bits) - bits.sum()
    texts = pc.replace_with_mask(texts, marked, pa.array(rest, texts.type))
    return pa.StructArray.from_arrays([texts, pa.array(dropped)], ["text", "n_dropped"])
