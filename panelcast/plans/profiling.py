"""Data-quality profiles of each symbol's raw bar deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import norm_symbol
from panelcast.operators import profile as prof
from panelcast.sources.schemas import PRICE_BARS
from panelcast.sources.tables import read_table, table_path

KEYS = ["symbol"]
ROLES = prof.column_roles(PRICE_BARS, exclude=("symbol",))
VALUE_COLUMNS = [name for name, _, _ in ROLES]
NUMERIC = [name for name, _, role in ROLES if role == "numeric"]
CATEGORICAL = [name for name, _, role in ROLES if role == "categorical"]
RAW_COLUMNS = [f.name for f in PRICE_BARS.fields]


def raw_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Raw deliveries, repeats included, with the normalized symbol in
    ``symbol`` and the delivered one in ``raw_symbol``."""
    raw = read_table(spark, root, "price_bars")
    return raw.withColumnRenamed("symbol", "raw_symbol").withColumn("symbol", norm_symbol("raw_symbol"))


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of each column that the raw bars have (identifier, numeric, categorical)."""
    schema = spark.read.parquet(table_path(root, "price_bars")).schema
    rows = prof.column_roles(schema, exclude=("symbol",))
    return spark.createDataFrame(rows, "column_name string, position int, role string")


def missing_ratio(spark: SparkSession, root: str) -> DataFrame:
    return prof.missing_ratio(raw_by_symbol(spark, root), KEYS, VALUE_COLUMNS)


def duplicate_ratio(spark: SparkSession, root: str) -> DataFrame:
    row_cols = ["raw_symbol" if c == "symbol" else c for c in RAW_COLUMNS]
    return prof.duplicate_ratio(raw_by_symbol(spark, root), KEYS, row_cols).select(
        "symbol", "rows", "distinct_rows", "duplicate_ratio")


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return prof.iqr_outlier_table(raw_by_symbol(spark, root), KEYS, NUMERIC)


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return prof.zscore_shares(raw_by_symbol(spark, root), KEYS, NUMERIC)


def cardinality(spark: SparkSession, root: str) -> DataFrame:
    return prof.cardinality_table(raw_by_symbol(spark, root), KEYS, CATEGORICAL)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct trading dates and arrival times per symbol."""
    raw = raw_by_symbol(spark, root)
    return raw.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trade_date", 0.01).alias("approx_dates"),
        F.approx_count_distinct("received_at", 0.01).alias("approx_arrivals"))


def mean_abs_correlation(spark: SparkSession, root: str) -> DataFrame:
    return prof.mean_abs_correlation(raw_by_symbol(spark, root), KEYS, NUMERIC)


def chunked_profile(spark: SparkSession, root: str) -> DataFrame:
    order = ["received_at", "bar_id", "trade_date", "open", "high", "low", "close", "volume",
             "open_interest", "feed", "raw_symbol"]
    return prof.chunked_profile(raw_by_symbol(spark, root), KEYS, NUMERIC,
                                [F.col(c).asc_nulls_first() for c in order])


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    row_cols = ["raw_symbol" if c == "symbol" else c for c in RAW_COLUMNS]
    return prof.profile_table(raw_by_symbol(spark, root), KEYS, VALUE_COLUMNS, NUMERIC, CATEGORICAL, row_cols)


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

_RAW = """SELECT upper(trim(symbol)) AS sym, * FROM price_bars"""

MISSING_RATIO_SQL = f"""
SELECT sym AS symbol, count(*) AS rows,
  (count(*) FILTER (WHERE bar_id IS NULL) + count(*) FILTER (WHERE trade_date IS NULL)
   + count(*) FILTER (WHERE open IS NULL OR isnan(open)) + count(*) FILTER (WHERE high IS NULL OR isnan(high))
   + count(*) FILTER (WHERE low IS NULL OR isnan(low)) + count(*) FILTER (WHERE close IS NULL OR isnan(close))
   + count(*) FILTER (WHERE volume IS NULL) + count(*) FILTER (WHERE open_interest IS NULL)
   + count(*) FILTER (WHERE feed IS NULL) + count(*) FILTER (WHERE received_at IS NULL)) / (count(*) * 10.0)
  AS missing_ratio
FROM ({_RAW}) GROUP BY sym
"""

DUPLICATE_RATIO_SQL = f"""
WITH d AS (
  SELECT sym, count(*) AS c FROM ({_RAW})
  GROUP BY sym, bar_id, symbol, trade_date, open, high, low, close, volume, open_interest, feed, received_at)
SELECT sym AS symbol, sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(c) - count(*)) / sum(c) AS duplicate_ratio
FROM d GROUP BY sym
"""

_LONG = f"""
WITH r AS ({_RAW}), cols AS (SELECT unnest(['open','high','low','close','volume','open_interest']) AS c),
long AS (
  SELECT sym, c AS column_name,
    CASE c WHEN 'open' THEN CASE WHEN isnan(open) THEN NULL ELSE open END
           WHEN 'high' THEN CASE WHEN isnan(high) THEN NULL ELSE high END
           WHEN 'low' THEN CASE WHEN isnan(low) THEN NULL ELSE low END
           WHEN 'close' THEN CASE WHEN isnan(close) THEN NULL ELSE close END
           WHEN 'volume' THEN volume ELSE open_interest END AS v
  FROM r, cols)"""

IQR_OUTLIERS_SQL = f"""
{_LONG},
q AS (SELECT sym, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY ALL),
per AS (
  SELECT l.sym, l.column_name,
         count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers,
         count(*) AS rows
  FROM long l JOIN q ON l.sym = q.sym AND l.column_name = q.column_name GROUP BY ALL)
SELECT sym AS symbol, column_name, n_outliers, n_outliers / rows AS outlier_ratio FROM per
UNION ALL
SELECT sym, '*', sum(n_outliers)::BIGINT, sum(n_outliers) / (max(rows) * 6.0) FROM per GROUP BY sym
"""

ZSCORE_OUTLIERS_SQL = f"""
{_LONG},
m AS (SELECT sym, column_name, avg(v) AS mu, stddev_samp(v) AS s, count(*) AS rows FROM long GROUP BY ALL),
sh AS (
  SELECT l.sym, l.column_name,
    CASE WHEN max(s) IS NULL OR max(s) = 0 THEN 0.0
         ELSE count(*) FILTER (WHERE abs(v - mu) > 3 * s) / max(rows) END AS share
  FROM long l JOIN m ON l.sym = m.sym AND l.column_name = m.column_name GROUP BY ALL)
SELECT sym AS symbol, avg(share) AS zscore_ratio FROM sh GROUP BY sym
"""

CARDINALITY_SQL = f"""
WITH c AS (SELECT sym, count(DISTINCT feed) AS f, count(DISTINCT received_at) AS r FROM ({_RAW}) GROUP BY sym)
SELECT sym AS symbol, 'feed' AS column_name, f::DOUBLE AS distinct_values FROM c
UNION ALL SELECT sym, 'received_at', r::DOUBLE FROM c
UNION ALL SELECT sym, '*', (f + r) / 2.0 FROM c
"""
