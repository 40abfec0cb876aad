"""Locate and read the raw tables of a data folder."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.schemas import FIXED_SIZE, SCHEMAS


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` if present, else ``<root>/<name>`` (a folder)."""
    p = os.path.join(root, f"{name}.parquet")
    if os.path.exists(p) or "://" in root:
        return p
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema (no inference)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if name in FIXED_SIZE:
        # Fixed-size reference tables: broadcasting them never grows with data.
        df = F.broadcast(df)
    return df


def read_series(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Comma-separated files (or folders of them) with a header line as one table with the columns
    and types of ``schema``; order of files and rows does not matter.

    Paths that do not exist are skipped; if none does, this fails.  Quoted text may hold commas,
    doubled quotes and line breaks and comes back exactly; an empty cell is NULL, ``""`` is empty
    text.  See :func:`coerce` for cells that do not fit their type.  A header that differs from the
    schema fails.  One file is read by one task, since a quoted line break can lie anywhere."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    found = [p for p in paths if path_exists(spark, p)]
    if not found:
        raise FileNotFoundError(f"none of these exists: {', '.join(paths)}")
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    cells = spark.read.schema(text).csv(
        found, header=True, enforceSchema=False, multiLine=True, lineSep="\n", quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
        nullValue="\0", emptyValue="")  # an empty cell reads as the null value, a quoted one as the empty value
    return coerce(cells, schema)


def read_panel(spark: SparkSession, named_paths: dict, schema: T.StructType, key: str = "series_id") -> DataFrame:
    """Several named series as one table, the name of each in ``key``; missing files are skipped."""
    found = {name: path for name, path in named_paths.items() if path_exists(spark, path)}
    if not found:
        raise FileNotFoundError(f"none of these exists: {', '.join(named_paths.values())}")
    series = [read_series(spark, path, schema).withColumn(key, F.lit(name)) for name, path in found.items()]
    return reduce(DataFrame.unionByName, series)


def coerce(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns in the types of ``schema``.  A cell that does not fit, such as ``n/a`` or a NaN
    where a number belongs, becomes NULL; its row and its other cells stay."""
    def typed(f):
        value = F.col(f.name) if f.dataType == T.StringType() else F.col(f.name).try_cast(f.dataType)
        return F.nanvl(value, F.lit(None).cast(f.dataType)) if isinstance(f.dataType, T.FractionalType) and f.dataType.typeName() != "decimal" else value

    return cells.select(*[typed(f).alias(f.name) for f in schema])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder there, on any file system that it can read."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)
