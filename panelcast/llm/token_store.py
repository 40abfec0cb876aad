"""Token ids on disk: one compressed entry per document and a dictionary that all entries share.

Documents lie in ascending order of id, in blocks.  A block holds the entries of some documents one
after the other and an index of their offsets, so a single short document can be read without its
neighbours.  Short documents repeat little within themselves; the shared zstandard dictionary,
trained on the id arrays of a sample, gives them the common id sequences of the whole corpus.

Layout of a store, all Parquet:

* ``dictionary``: its hash and bytes, one row.
* ``blocks``: part (ascending with the ids), start (ids before the block within its part),
  doc_ids, offsets (into data, one more than documents), counts (ids of each), dictionary (the
  hash of the one used) and data.  Entries are little-endian ids of 16 bits, or of 32 where the
  vocabulary needs them (``width``).
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from panelcast.llm import text
from panelcast.llm.memo import Memo
from panelcast.llm.store import prepare

CHUNK_BYTES = 1 << 21
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 4096, 1 << 16
_BLOCKS = ("part int, start long, doc_ids array<long>, offsets array<long>, counts array<int>, dictionary long, "
           "width int, data binary")
_workers = {}


def segments(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the text parts that byte-level BPE with the usual split pattern encodes on
    their own: white space with what follows it.  Behind characters that could be white space
    outside ASCII there is no cut."""
    space = text.SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(cut[:-1])
    wide = wide[data[wide - 1] >= 128]
    before = data[np.maximum(wide - 3, 0)]
    cut[wide[(data[np.maximum(wide - 2, 0)] == 0xC2) | ((before >= 0xE1) & (before <= 0xE3))]] = False
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
              id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts with a byte-level BPE of the tokenizers library and write them as a store.

    ``end_id`` is appended to each document.  A null text counts as an empty one; rows without an
    id come first, and rows with equal ids stand side by side in the order of their texts' hashes.
    The dictionary is trained on at most ``SAMPLE_DOCS`` different texts of up to ``SAMPLE_BYTES`` bytes.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                         F.xxhash64(text_col).alias("version"))
    short = source.where(F.octet_length("text").between(1, SAMPLE_BYTES))
    last = short.select("version").distinct().orderBy("version").limit(SAMPLE_DOCS).agg(F.max("version")).first()[0]
    some = short.where(F.col("version") <= F.lit(last)).dropDuplicates(["version"]).select("text")
    shared = _train(sorted(bytes(r.data) for r in some.mapInArrow(_serialized(tokenizer, end_id), "data binary").collect()))
    spark.createDataFrame([(_name(shared), shared)], "dictionary long, data binary").write.parquet(f"{path}/dictionary")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(parts, "doc_id", "version").sortWithinPartitions("doc_id", "version")
    packed = ordered.select("doc_id", "text").mapInArrow(_packer(tokenizer, end_id, spark.sparkContext.broadcast(shared)), _BLOCKS)
    packed.write.parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (the ids of all documents before it) and ids, as
    little-endian unsigned 32-bit integers in one binary value."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/dictionary").first().data))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.drop("part", "before").mapInArrow(_unpacker(shared), "doc_id long, start long, ids binary")


def _train(sample: list[bytes]) -> bytes:
    """A dictionary from serialized id arrays; an empty one if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _name(shared: bytes) -> int:
    return int(text.spans(np.frombuffer(shared, np.uint8), np.array([0]), np.array([len(shared)]), exact=True).view(np.int64)[0])


def _encoded(source: str, texts: pa.Array, end_id: int | None):
    """Runs of documents: the first row, all their ids and how many each has."""
    if source not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(source)

        def encode(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = [x.ids for x in tokenizer.encode_batch_fast([x.decode() for x in parts], add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for ids in found for i in ids), np.int32, counts.sum()), counts

        _workers[source] = Memo(encode), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    memo, width = _workers[source]
    for first, bounds, data in text.chunks(texts, CHUNK_BYTES):
        starts, ends = segments(bounds, data) if len(data) else (np.zeros(0, np.int64),) * 2
        ids, counts = memo.encode(data, starts, ends)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)]
        if end_id is not None:
            ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
        yield first, ids.astype(f"<u{width}"), ends, width


def _serialized(tokenizer, end_id):
    def serialize(batches):
        for batch in batches:
            for _, ids, ends, _ in _encoded(tokenizer.value, batch.column("text"), end_id):
                yield pa.RecordBatch.from_arrays([pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], ["data"])

    return serialize


def _packer(tokenizer, end_id, shared):
    def pack(batches):
        part, start, name = TaskContext.get().partitionId(), 0, _name(shared.value)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for first, ids, ends, width in _encoded(tokenizer.value, batch.column("text"), end_id):
                entries = [packer.compress(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                own = batch.column("doc_id").slice(first, len(entries))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start, "doc_ids": own.to_pylist(), "counts": np.diff(ends).tolist(),
                    "offsets": np.cumsum([0, *map(len, entries)]).tolist(), "dictionary": name, "width": width,
                    "data": b"".join(entries)}], _SCHEMA)
                start += len(ids)

    return pack


_SCHEMA = pa.schema({"part": pa.int32(), "start": pa.int64(), "doc_ids": pa.list_(pa.int64()),
                     "offsets": pa.list_(pa.int64()), "counts": pa.list_(pa.int32()), "dictionary": pa.int64(),
                     "width": pa.int32(), "data": pa.binary()})


def _unpacker(shared):
    def unpack(batches):
        name = _name(shared.value)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != name:
                    raise ValueError("a block was written with another dictionary")
                cuts, data = block["offsets"], block["data"]
                ids = [np.frombuffer(reader.decompress(data[a:b]), f"<u{block['width']}").astype("<u4").tobytes()
                       for a, b in zip(cuts[:-1], cuts[1:])]
                starts = block["start"] + np.cumsum(block["counts"]) - block["counts"]
                yield pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return unpack
