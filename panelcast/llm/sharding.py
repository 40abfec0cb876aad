"""Random shards of equal row counts by a two-pass external shuffle.

The first pass scatters rows over buckets by a seeded hash, so that each bucket fits in memory; the
second loads one bucket at a time, draws a Fisher-Yates permutation of its rows and writes them.
Buckets follow one another, which makes the whole order a uniform shuffle, and shards are equal
stretches of that order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

BUCKET_BYTES = 32 << 20


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Write all rows of ``docs`` as Parquet under ``path``, in folders shard=0, 1, ..., and return
    them as read from there.

    Row counts of shards differ by one at most.  Column slot numbers the rows of a shard from 0 in
    their shuffled order; columns of ``docs`` that are named shard or slot are replaced.  The result
    depends on the rows, the seed and the number of buckets alone.  Null ids and texts are values
    like any other.  Rows that agree in id and text share a bucket and may swap places.

    The driver keeps one number per bucket of about ``BUCKET_BYTES`` bytes.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot").withColumn("_draw", F.xxhash64(F.lit(seed), id_col, text_col))
    total = rows.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))).first()[0] or 0
    buckets = max(total // BUCKET_BYTES + 1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    sizes = np.zeros(buckets + 1, np.int64)
    for bucket, size in rows.groupBy("_bucket").count().toLocalIterator():
        sizes[bucket + 1] = size
    firsts = spark.sparkContext.broadcast(np.cumsum(sizes))

    def shuffle(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        first, count = int(firsts.value[key[0].as_py()]), int(firsts.value[-1])
        bucket = bucket.sort_by("_draw")
        order = np.random.default_rng([seed, first]).permutation(len(bucket))
        at = first + np.arange(len(bucket))
        shard = at * shards // count
        slot = at - (shard * count + shards - 1) // shards
        return (bucket.take(pa.array(order)).drop_columns(["_draw", "_bucket"])
                .append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(slot)))

    schema = StructType([*rows.drop("_draw", "_bucket").schema.fields]).add("shard", IntegerType()).add("slot", LongType())
    mixed = rows.groupBy("_bucket").applyInArrow(shuffle, schema)
    mixed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
