"""Jobs of the daily feature table.

Each job reads the raw tables, ingests them and computes one block of the
daily features; ``integrated_daily_features`` puts every block on one row
per clean bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import calendar, indicators, macro, weather
from panelcast.operators.weekly import symbol_context
from panelcast.plans.bars import CLEAN_BARS_SQL, INGEST_WEATHER_SQL
from panelcast.sources import ingest
from panelcast.sources.tables import read_table

SCALED_COLUMNS = ["open", "high", "low", "close", "volume"]


def _bars(spark, root):
    return ingest.load_clean_bars(spark, root)


def log_returns_momentum(spark: SparkSession, root: str) -> DataFrame:
    return indicators.log_returns_momentum(_bars(spark, root))


def moving_averages_bollinger(spark: SparkSession, root: str) -> DataFrame:
    return indicators.moving_averages_bollinger(_bars(spark, root))


def ema_macd(spark: SparkSession, root: str) -> DataFrame:
    return indicators.recursive_indicators(_bars(spark, root)).select(
        "symbol", "trade_date", "ema_20", "macd", "macd_signal", "macd_hist")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return indicators.recursive_indicators(_bars(spark, root)).select("symbol", "trade_date", "rsi_14")


def _with_returns(bars: DataFrame) -> DataFrame:
    w = indicators.bar_window()
    prev = F.lag("close", 1).over(w)
    return bars.withColumn("log_return", F.when((F.col("close") > 0) & (prev > 0),
                                                F.log(F.col("close") / prev)))


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return indicators.realized_volatility(_with_returns(_bars(spark, root)))


def direction_labels(spark: SparkSession, root: str) -> DataFrame:
    return indicators.direction_labels(_bars(spark, root))


def soft_direction_label(spark: SparkSession, root: str) -> DataFrame:
    """How clearly each bar's price rises over the next seven bars, from 0 to 1."""
    return indicators.soft_direction_label(_bars(spark, root))


def embargo_split(spark: SparkSession, root: str) -> DataFrame:
    return indicators.embargo_roles(_bars(spark, root).select("symbol", "trade_date")).select(
        "symbol", "trade_date", "role")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return indicators.minmax_scale(indicators.embargo_roles(_bars(spark, root)), SCALED_COLUMNS)


def rolling_iqr_filter(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rolling_iqr_filter(_bars(spark, root))


def weather_rollups(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_rollups(ingest.load_clean_weather(spark, root))


def forward_fill_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.forward_fill_weather(ingest.load_clean_weather(spark, root))


def macro_asof_features(spark: SparkSession, root: str) -> DataFrame:
    return macro.macro_asof_features(_bars(spark, root), read_table(spark, root, "macro_daily"),
                                     read_table(spark, root, "cpi_monthly"))


def _bars_with_context(spark, root):
    ctx = symbol_context(read_table(spark, root, "instruments"), read_table(spark, root, "regions"))
    return _bars(spark, root).join(ctx, "symbol", "left")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_features(_bars_with_context(spark, root), read_table(spark, root, "crop_stages"))


def integrated_daily_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean bar: the bar, its price indicators, its region's
    weather rollups of that day, point-in-time macro values, calendar
    encodings and forward-return labels.

    Every block keyed by (symbol, trade_date) is computed from the same
    clean bars, so the joins between blocks are on the same key and keep
    one row per bar; the weather block joins on (region_id, day)."""
    bars = _bars_with_context(spark, root)
    keys = ["symbol", "trade_date"]
    w = indicators.bar_window()
    prev = F.lag("close", 1).over(w)
    # Window features over one spec: one shuffle and sort of the bars.
    windowed = (indicators.log_returns_momentum(bars)
                .join(indicators.moving_averages_bollinger(bars), keys)
                .join(indicators.realized_volatility(_with_returns(bars)).drop("hl_range_pct"), keys)
                .join(indicators.direction_labels(bars), keys))
    recursive = indicators.recursive_indicators(bars).drop("ema_12", "ema_26")
    roll = weather.weather_rollups(ingest.load_clean_weather(spark, root)).withColumnRenamed(
        "obs_date", "trade_date")
    mac = macro.macro_asof_features(bars, read_table(spark, root, "macro_daily"),
                                    read_table(spark, root, "cpi_monthly"))
    cal = calendar.calendar_features(bars, read_table(spark, root, "crop_stages"))
    base = bars.select("symbol", "trade_date", "region_id", "commodity", "open", "high", "low", "close",
                       "volume", "open_interest", "revisions",
                       (100.0 * (F.try_divide(F.col("close"), prev) - 1.0)).alias("pct_change"),
                       F.try_divide(F.col("high") - F.col("low"), F.col("close")).alias("hl_range_pct"))
    return (base.join(windowed, keys, "left")
            .join(recursive, keys, "left")
            .join(mac, keys, "left")
            .join(cal, keys, "left")
            .join(roll, ["region_id", "trade_date"], "left"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

LOG_RETURNS_MOMENTUM_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), l AS (
  SELECT symbol, trade_date, close,
    lag(close, 1) OVER w AS p1, lag(close, 5) OVER w AS p5, lag(close, 21) OVER w AS p21
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date,
  CASE WHEN close > 0 AND p1 > 0 THEN ln(close / p1) END AS log_return,
  CASE WHEN p5 <> 0 THEN close / p5 - 1 END AS momentum_1w,
  CASE WHEN p21 <> 0 THEN close / p21 - 1 END AS momentum_1m
FROM l
"""

MOVING_AVERAGES_BOLLINGER_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), m AS (
  SELECT symbol, trade_date,
    count(close) OVER w20 AS c20, avg(close) OVER w20 AS a20, stddev_samp(close) OVER w20 AS s20,
    count(close) OVER w50 AS c50, avg(close) OVER w50 AS a50
  FROM bars
  WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, trade_date,
  CASE WHEN c20 = 20 THEN a20 END AS sma_20, CASE WHEN c50 = 50 THEN a50 END AS sma_50,
  CASE WHEN c20 = 20 THEN a20 + 2 * s20 END AS bb_upper, CASE WHEN c20 = 20 THEN a20 END AS bb_middle,
  CASE WHEN c20 = 20 THEN a20 - 2 * s20 END AS bb_lower
FROM m
"""

REALIZED_VOLATILITY_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), r AS (
  SELECT *, CASE WHEN close > 0 AND lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) > 0
                 THEN ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)) END AS lr
  FROM bars), m AS (
  SELECT symbol, trade_date, high, low, close, volume,
    count(lr) OVER w5 AS c5, stddev_samp(lr) OVER w5 AS s5,
    count(lr) OVER w20 AS c20, stddev_samp(lr) OVER w20 AS s20,
    count(volume) OVER w20 AS cv, avg(volume) OVER w20 AS av
  FROM r
  WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, trade_date,
  CASE WHEN c5 = 5 THEN s5 * sqrt(252) END AS rv_5d,
  CASE WHEN c20 = 20 THEN s20 * sqrt(252) END AS rv_20d,
  (CASE WHEN c5 = 5 THEN s5 * sqrt(252) END) / ((CASE WHEN c20 = 20 THEN s20 * sqrt(252) END) + 1e-8) AS rv_ratio,
  CASE WHEN close <> 0 THEN (high - low) / close END AS hl_range_pct,
  CASE WHEN cv = 20 AND av <> 0 THEN volume / av END AS volume_ratio
FROM m
"""

DIRECTION_LABELS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), r AS (
  SELECT symbol, trade_date,
    CASE WHEN close <> 0 THEN lead(close, 7) OVER (PARTITION BY symbol ORDER BY trade_date) / close - 1 END AS r
  FROM bars)
SELECT symbol, trade_date,
  CASE WHEN r IS NULL THEN NULL WHEN r > 0.025 THEN 1 ELSE 0 END AS target_binary,
  CASE WHEN r IS NULL THEN NULL WHEN r < -0.025 THEN 0 WHEN r > 0.025 THEN 2 ELSE 1 END AS target_multiclass,
  CASE WHEN r IS NOT NULL THEN least(greatest(r, -0.30), 0.30) END AS target_reg
FROM r
"""

_ROLES = f"""
WITH bars AS ({CLEAN_BARS_SQL}), i AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS idx,
         count(*) OVER (PARTITION BY symbol) AS n FROM bars), r AS (
  SELECT *, CASE WHEN idx < floor(0.7 * n) - 7 THEN 'train'
                 WHEN idx >= floor(0.7 * n) AND idx < floor(0.8 * n) - 7 THEN 'validation'
                 WHEN idx >= floor(0.8 * n) THEN 'test' ELSE 'embargo' END AS role
  FROM i)"""

EMBARGO_SPLIT_SQL = _ROLES + "\nSELECT symbol, trade_date, role FROM r\n"

MINMAX_SCALE_SQL = _ROLES + """,
long AS (
  SELECT symbol, trade_date, role, c AS column_name,
    CASE c WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low WHEN 'close' THEN close
           ELSE CAST(volume AS DOUBLE) END AS x
  FROM r, (SELECT unnest(['open','high','low','close','volume']) AS c)),
f AS (
  SELECT *, min(x) FILTER (WHERE role = 'train') OVER p AS lo, max(x) FILTER (WHERE role = 'train') OVER p AS hi
  FROM long WINDOW p AS (PARTITION BY symbol, column_name))
SELECT symbol, trade_date, column_name,
  CASE WHEN x IS NULL OR lo IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS scaled
FROM f
"""

ROLLING_IQR_FILTER_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), q AS (
  SELECT symbol, trade_date, close,
    count(close) OVER w AS cnt,
    quantile_cont(close, 0.25) OVER w AS q1, quantile_cont(close, 0.75) OVER w AS q3
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)),
f AS (
  SELECT *, coalesce(cnt >= 60 AND (close < q1 - 3 * (q3 - q1) OR close > q3 + 3 * (q3 - q1)), false) AS removed
  FROM q)
SELECT symbol, trade_date, close,
  last_value(CASE WHEN NOT removed THEN close END IGNORE NULLS)
    OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filtered_close,
  removed
FROM f
"""

WEATHER_ROLLUPS_SQL = f"""
WITH w AS ({INGEST_WEATHER_SQL})
SELECT region_id, obs_date,
  avg(temperature_2m_max) OVER d7 AS temp_max_rolling_7d,
  avg(temperature_2m_max) OVER d14 AS temp_max_rolling_14d,
  sum(precipitation_sum) OVER d7 AS precip_sum_rolling_7d,
  sum(temperature_2m_max) OVER d30 AS temp_max_cumsum_30d,
  sum(precipitation_sum) OVER d30 AS precip_cumsum_30d,
  sum(et0_fao_evapotranspiration) OVER d30 AS et0_cumsum_30d,
  CAST(count(*) FILTER (WHERE precipitation_sum = 0) OVER d7 AS INTEGER) AS dry_days_7d
FROM w
WINDOW d7 AS (PARTITION BY region_id ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       d14 AS (PARTITION BY region_id ORDER BY obs_date RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW),
       d30 AS (PARTITION BY region_id ORDER BY obs_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""

FORWARD_FILL_WEATHER_SQL = f"""
WITH w AS ({INGEST_WEATHER_SQL}),
g AS (SELECT region_id, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
      FROM w GROUP BY region_id),
j AS (SELECT g.region_id, g.obs_date, w.temperature_2m_max AS t1, w.temperature_2m_min AS t2,
             w.precipitation_sum AS p, w.et0_fao_evapotranspiration AS e, w.obs_id IS NOT NULL AS has_row
      FROM g LEFT JOIN w ON g.region_id = w.region_id AND g.obs_date = w.obs_date),
f AS (SELECT *,
  last_value(t1 IGNORE NULLS) OVER x AS temperature_2m_max, last_value(t2 IGNORE NULLS) OVER x AS temperature_2m_min,
  last_value(p IGNORE NULLS) OVER x AS precipitation_sum, last_value(e IGNORE NULLS) OVER x AS et0_fao_evapotranspiration
  FROM j WINDOW x AS (PARTITION BY region_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT region_id, obs_date, temperature_2m_max, temperature_2m_min, precipitation_sum, et0_fao_evapotranspiration,
  NOT has_row OR (t1 IS NULL AND temperature_2m_max IS NOT NULL) OR (t2 IS NULL AND temperature_2m_min IS NOT NULL)
    OR (p IS NULL AND precipitation_sum IS NOT NULL) OR (e IS NULL AND et0_fao_evapotranspiration IS NOT NULL) AS filled
FROM f
"""

MACRO_ASOF_FEATURES_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
fx AS (
  SELECT b.symbol, b.trade_date, b.close,
    (SELECT usd_brl FROM macro_daily m WHERE m.obs_date <= b.trade_date AND m.usd_brl IS NOT NULL
     ORDER BY m.obs_date DESC LIMIT 1) AS usd_brl,
    (SELECT vix_close FROM macro_daily m WHERE m.obs_date <= b.trade_date AND m.vix_close IS NOT NULL
     ORDER BY m.obs_date DESC LIMIT 1) AS vix_close
  FROM bars b),
cpi AS (
  SELECT c.ref_month + INTERVAL 1 MONTH + INTERVAL 12 DAY AS visible_from,
    100 * (c.cpi_index / p.cpi_index - 1) AS cpi_mom_pct, 100 * (c.cpi_index / y.cpi_index - 1) AS cpi_yoy_pct
  FROM cpi_monthly c
  LEFT JOIN cpi_monthly p ON p.ref_month = c.ref_month - INTERVAL 1 MONTH
  LEFT JOIN cpi_monthly y ON y.ref_month = c.ref_month - INTERVAL 12 MONTH),
j AS (
  SELECT fx.*,
    (SELECT cpi_mom_pct FROM cpi WHERE visible_from <= fx.trade_date ORDER BY visible_from DESC LIMIT 1) AS cpi_mom_pct,
    (SELECT cpi_yoy_pct FROM cpi WHERE visible_from <= fx.trade_date ORDER BY visible_from DESC LIMIT 1) AS cpi_yoy_pct,
    lag(usd_brl) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_fx
  FROM fx)
SELECT symbol, trade_date, usd_brl, vix_close,
  CASE WHEN vix_close < 15 THEN 0 WHEN vix_close <= 25 THEN 1 WHEN vix_close IS NOT NULL THEN 2 END AS vix_regime,
  cpi_mom_pct, cpi_yoy_pct, close * usd_brl AS currency_adjusted_close,
  100 * (CASE WHEN usd_brl > 0 AND prev_fx > 0 THEN ln(usd_brl / prev_fx) END) - cpi_mom_pct AS inflation_pressure
FROM j
"""


# Columns of the daily feature table that are keys, labels or not numeric.
NOT_FEATURES = {"symbol", "trade_date", "region_id", "commodity", "stage_flags",
                "target_binary", "target_multiclass", "target_reg"}
NULL_RUNS = 5


def null_importance(spark: SparkSession, root: str) -> DataFrame:
    """Daily features whose forest importance for the clipped forward return
    beats their importance under shuffled labels in every one of five runs."""
    from panelcast.operators import importance
    from panelcast.session import checkpoint_root

    checkpoint_root(spark)
    table = integrated_daily_features(spark, root)
    numeric = [f.name for f in table.schema.fields
               if f.name not in NOT_FEATURES and f.dataType.typeName() in ("double", "integer", "long")]
    return importance.null_importance(spark, table, numeric, "target_reg", runs=NULL_RUNS)
