"""Session settings and intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import scratch_path, ship_package

BATCH_BYTES = 2 << 20


def prepare(spark: SparkSession) -> None:
    """Make the package known to Python workers, and bound the Arrow batches that they get by bytes:
    texts differ so much in length that a number of rows does not bound memory."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table written under the session's checkpoint folder.  Later
    jobs start from that table, also after the loss of executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
