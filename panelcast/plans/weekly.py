"""Jobs of the weekly weather-price study.

All start from the weekly panel: weekly bars per symbol joined with the
weekly weather of the symbol's growing region and its crop-stage flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import symbol_root
from panelcast.operators import features, stats, weekly_features
from panelcast.operators.weekly import PANEL_COLUMNS, panel_as_known, weekly_panel as build_panel
from panelcast.plans.bars import CLEAN_BARS_SQL, INGEST_WEATHER_SQL
from panelcast.session import ensure_utc, materialize, scratch_path
from panelcast.sources import ingest, versioned
from panelcast.sources.tables import read_table


def panel(spark: SparkSession, root: str) -> DataFrame:
    return build_panel(ingest.load_clean_bars(spark, root), ingest.load_clean_weather(spark, root),
                       read_table(spark, root, "instruments"), read_table(spark, root, "regions"),
                       read_table(spark, root, "crop_stages"))


def weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel(spark, root).select(*PANEL_COLUMNS)


def weekly_panel_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The weekly panel without what was corrected or delivered after each week
    had ended, for training that must not see the future."""
    ensure_utc(spark)
    instruments, regions = read_table(spark, root, "instruments"), read_table(spark, root, "regions")
    return panel_as_known(ingest.valid_bars(read_table(spark, root, "price_bars"), instruments),
                          ingest.known_region_rows(read_table(spark, root, "weather_daily"), regions), instruments)


def integrated_weekly_features(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The weekly feature table of all symbols, written partitioned by symbol root as the next version
    of ``table`` (a fresh one under the checkpoint root by default)."""
    table = table or scratch_path(spark, "weekly-features")
    raw = {name: read_table(spark, root, name) for name in ("instruments", "regions", "crop_stages", "macro_daily", "cpi_monthly")}
    found = weekly_features.weekly_features(materialize(ingest.load_clean_bars(spark, root)),
                                            materialize(ingest.load_clean_weather(spark, root)), *raw.values())
    versioned.write_version(spark, found.withColumn("root", symbol_root("symbol")).hint("rebalance", "root"), table, partition_by=["root"])
    return versioned.read_latest(spark, table).select(*weekly_features.COLUMNS)


def lagged(spark: SparkSession, root: str) -> DataFrame:
    """The study frame: lagged_features rows with the panel's other columns."""
    return features.lagged_frame(panel(spark, root))


def lagged_features(spark: SparkSession, root: str) -> DataFrame:
    return lagged(spark, root).select(*features.LAGGED_COLUMNS)


def weather_buckets(spark: SparkSession, root: str) -> DataFrame:
    return features.weather_buckets(panel(spark, root)).select(
        "symbol", "week_end", "temp_bucket", "rain_bucket")


def _study(spark, root):
    return features.weather_buckets(lagged(spark, root))


def bucket_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.group_stats(_study(spark, root), ["symbol", "temp_bucket"])


def interaction_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.group_stats(_study(spark, root), ["symbol", "temp_bucket", "pollination"])


def scenario_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.scenario_stats(lagged(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.box_stats(_study(spark, root), ["symbol", "temp_bucket"])


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of daily percent change per symbol."""
    changes = features.price_changes(ingest.load_clean_bars(spark, root))
    return stats.approx_quartiles(changes, ["symbol"], "pct_change")


SPEARMAN_COLUMNS = ["change", "close", "temp_max", "precip", "et0", "dry_spell"]
LAG_DRIVERS = ["temp_max_lag_1", "temp_max_lag_2", "precip_lag_1", "precip_lag_2"]


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.spearman_pairs(lagged(spark, root), SPEARMAN_COLUMNS).select(
        "symbol", "col_a", "col_b", "n", "rho")


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.rank_correlations(spearman_matrix(spark, root), "change")


def lag_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.lag_correlations(lagged(spark, root), LAG_DRIVERS, "change").select(
        "symbol", "driver", "n", "rho", "t", "p_value")


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_pairs(ingest.load_clean_bars(spark, root),
                               ["open", "high", "low", "close", "volume", "open_interest"])


def weather_cross_correlation(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root)
    w = features.series_window(("symbol",), "week_end")
    p = p.withColumn("change", features.pct_change_expr("close", w))
    return stats.best_lag_correlation(p, "temp_max", "change", max_lag=52, min_rows=10)


def report_long(study: DataFrame) -> DataFrame:
    """Bucket, pollination, interaction and scenario summaries in one long
    table from a single aggregation: each row is expanded into the
    (section, label) cells it belongs to."""
    scen = [F.struct(F.lit("scenario").alias("section"), F.lit(name).alias("label"),
                     F.coalesce(pred, F.lit(False)).alias("m"))
            for name, pred in stats.weather_scenarios().items()]
    cells = [
        F.struct(F.lit("temperature").alias("section"), F.col("temp_bucket").alias("label"), F.lit(True).alias("m")),
        F.struct(F.lit("rain").alias("section"), F.col("rain_bucket").alias("label"), F.lit(True).alias("m")),
        F.struct(F.lit("pollination").alias("section"), F.col("pollination").cast("string").alias("label"),
                 F.lit(True).alias("m")),
        F.struct(F.lit("hot_pollination").alias("section"), F.lit("Hot,1").alias("label"),
                 ((F.col("temp_bucket") == "Hot") & (F.col("pollination") == 1)).alias("m")),
    ] + scen
    exploded = (study.select("symbol", "change", F.inline(F.array(*cells)))
                .where((F.col("section") == "scenario") | F.col("m")))
    return (exploded.groupBy("symbol", "section", "label")
            .agg(F.count_if("m").alias("n"),
                 F.avg(F.when(F.col("m"), F.col("change"))).alias("mean_change"),
                 F.stddev_samp(F.when(F.col("m"), F.col("change"))).alias("_std"))
            .select("symbol", "section", "label", "n", "mean_change",
                    F.when(F.col("section") != "scenario", F.col("_std")).alias("std_change")))


def weather_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: how weekly price change varies with temperature, rain and
    crop stage, as one long table of (section, label) summaries."""
    return report_long(_study(spark, root))


def supervised(spark: SparkSession, root: str) -> DataFrame:
    return features.supervised_frame(panel(spark, root))


def supervised_frame(spark: SparkSession, root: str) -> DataFrame:
    return supervised(spark, root)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return features.holdout_split(supervised(spark, root)).select("symbol", "week_end", "split", "pos")


def aligned_split(spark: SparkSession, root: str) -> DataFrame:
    return features.aligned_split(supervised(spark, root)).select("symbol", "week_end", "role", "scored_week")


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

WEEKLY_PANEL_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
weather AS ({INGEST_WEATHER_SQL}),
wb AS (
  SELECT symbol, trade_date + CAST((8 - isodow(trade_date)) % 7 AS INTEGER) AS week_end, *
  EXCLUDE (symbol) FROM bars),
weekly AS (
  SELECT symbol, week_end, first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY trade_date DESC) AS close, sum(volume) AS volume,
         CAST(count(*) AS INTEGER) AS n_days
  FROM wb GROUP BY symbol, week_end),
ww AS (
  SELECT region_id, obs_date + CAST((8 - isodow(obs_date)) % 7 AS INTEGER) AS week_end,
         avg(CAST(temperature_2m_max AS DECIMAL(24,8)))::DOUBLE AS temp_max,
         sum(CAST(precipitation_sum AS DECIMAL(24,8)))::DOUBLE AS precip,
         avg(CAST(et0_fao_evapotranspiration AS DECIMAL(24,8)))::DOUBLE AS et0,
         CAST(count(*) FILTER (WHERE precipitation_sum = 0) AS INTEGER) AS dry_spell
  FROM weather GROUP BY 1, 2),
ctx AS (
  SELECT i.symbol, i.region_id, i.commodity, r.hemisphere
  FROM instruments i LEFT JOIN regions r ON i.region_id = r.region_id),
st AS (
  SELECT crop, hemisphere, start_month * 100 + start_day AS s, end_month * 100 + end_day AS e
  FROM crop_stages WHERE stage IN ('pollination', 'flowering'))
SELECT w.symbol, w.week_end, w.open, w.high, w.low, w.close, w.volume, w.n_days,
       ww.temp_max, ww.precip, ww.et0, ww.dry_spell,
       CASE WHEN EXISTS (
         SELECT 1 FROM st WHERE st.crop = c.commodity AND st.hemisphere = c.hemisphere AND
           CASE WHEN st.s <= st.e
                THEN month(w.week_end) * 100 + day(w.week_end) BETWEEN st.s AND st.e
                ELSE month(w.week_end) * 100 + day(w.week_end) >= st.s
                     OR month(w.week_end) * 100 + day(w.week_end) <= st.e END)
       THEN 1 ELSE 0 END AS pollination
FROM weekly w LEFT JOIN ctx c ON w.symbol = c.symbol
LEFT JOIN ww ON ww.region_id = c.region_id AND ww.week_end = w.week_end
"""

LAGGED_STUDY_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}), l AS (
  SELECT *,
    CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE 100 * (close / lag(close) OVER w - 1) END AS change,
    lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
    lag(close, 3) OVER w AS close_lag_3, lag(temp_max, 1) OVER w AS temp_max_lag_1,
    lag(temp_max, 2) OVER w AS temp_max_lag_2, lag(precip, 1) OVER w AS precip_lag_1,
    lag(precip, 2) OVER w AS precip_lag_2
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY week_end))
SELECT * FROM l
WHERE change IS NOT NULL AND close IS NOT NULL AND temp_max IS NOT NULL AND precip IS NOT NULL
  AND et0 IS NOT NULL AND dry_spell IS NOT NULL AND close_lag_1 IS NOT NULL AND close_lag_2 IS NOT NULL
  AND close_lag_3 IS NOT NULL AND temp_max_lag_1 IS NOT NULL AND temp_max_lag_2 IS NOT NULL
  AND precip_lag_1 IS NOT NULL AND precip_lag_2 IS NOT NULL
"""

LAGGED_FEATURES_SQL = f"""
SELECT symbol, week_end, close, change, temp_max, precip, close_lag_1, close_lag_2, close_lag_3,
       temp_max_lag_1, temp_max_lag_2, precip_lag_1, precip_lag_2
FROM ({LAGGED_STUDY_SQL})
"""

_BUCKETS = """
  CASE WHEN temp_max IS NULL THEN NULL WHEN temp_max <= 15 THEN 'Cold' WHEN temp_max <= 25 THEN 'Mild'
       WHEN temp_max <= 32 THEN 'Warm' ELSE 'Hot' END AS temp_bucket,
  CASE WHEN precip IS NULL THEN NULL WHEN precip <= 5 THEN 'Very Dry' WHEN precip <= 25 THEN 'Dry'
       WHEN precip <= 45 THEN 'Normal' ELSE 'Wet' END AS rain_bucket"""

WEATHER_BUCKETS_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL})
SELECT symbol, week_end, {_BUCKETS} FROM p
"""

STUDY_SQL = f"""
SELECT *, {_BUCKETS} FROM ({LAGGED_STUDY_SQL})
"""

BUCKET_STATS_SQL = f"""
SELECT symbol, temp_bucket, count(*) AS n, avg(change) AS mean_change, stddev_samp(change) AS std_change
FROM ({STUDY_SQL}) GROUP BY symbol, temp_bucket
"""

INTERACTION_STATS_SQL = f"""
SELECT symbol, temp_bucket, pollination, count(*) AS n, avg(change) AS mean_change,
       stddev_samp(change) AS std_change
FROM ({STUDY_SQL}) GROUP BY symbol, temp_bucket, pollination
"""

SCENARIO_STATS_SQL = f"""
WITH s AS ({STUDY_SQL}), c AS (
  SELECT symbol, 'drought' AS scenario, coalesce(precip < 10 AND dry_spell > 2, false) AS m, change FROM s
  UNION ALL SELECT symbol, 'heavy_rain', coalesce(precip > 60, false), change FROM s
  UNION ALL SELECT symbol, 'ideal', coalesce(temp_max BETWEEN 20 AND 28 AND precip BETWEEN 20 AND 40, false),
                   change FROM s
  UNION ALL SELECT symbol, 'heat_stress', coalesce(temp_max > 32 AND pollination = 1, false), change FROM s)
SELECT symbol, scenario, count(*) FILTER (WHERE m) AS n, avg(change) FILTER (WHERE m) AS mean_change
FROM c GROUP BY symbol, scenario
"""

BOX_STATS_SQL = f"""
WITH s AS ({STUDY_SQL}), q AS (
  SELECT symbol, temp_bucket, quantile_cont(change, 0.25) AS q1, quantile_cont(change, 0.5) AS median,
         quantile_cont(change, 0.75) AS q3
  FROM s GROUP BY symbol, temp_bucket)
SELECT q.symbol, q.temp_bucket, q.q1, q.median, q.q3,
       min(change) FILTER (WHERE change >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(change) FILTER (WHERE change <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE change < q1 - 1.5 * (q3 - q1) OR change > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM s JOIN q ON s.symbol = q.symbol AND s.temp_bucket = q.temp_bucket
GROUP BY q.symbol, q.temp_bucket, q.q1, q.median, q.q3
"""

SUPERVISED_FRAME_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}), l AS (
  SELECT symbol, week_end, lead(week_end) OVER w AS target_week, lead(close) OVER w AS label,
    open, high, low, close, volume, temp_max, precip, et0, pollination,
    lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
    lag(close, 3) OVER w AS close_lag_3, lag(close, 4) OVER w AS close_lag_4,
    lag(temp_max, 1) OVER w AS temp_max_lag_1, lag(temp_max, 2) OVER w AS temp_max_lag_2,
    lag(precip, 1) OVER w AS precip_lag_1, lag(precip, 2) OVER w AS precip_lag_2,
    lag(et0, 1) OVER w AS et0_lag_1, lag(et0, 2) OVER w AS et0_lag_2,
    100 * (high - low) / nullif(open, 0) AS hl_pct
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY week_end))
SELECT * FROM l WHERE label IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL AND temp_max IS NOT NULL AND precip IS NOT NULL
  AND et0 IS NOT NULL AND pollination IS NOT NULL AND close_lag_1 IS NOT NULL AND close_lag_2 IS NOT NULL
  AND close_lag_3 IS NOT NULL AND close_lag_4 IS NOT NULL AND temp_max_lag_1 IS NOT NULL
  AND temp_max_lag_2 IS NOT NULL AND precip_lag_1 IS NOT NULL AND precip_lag_2 IS NOT NULL
  AND et0_lag_1 IS NOT NULL AND et0_lag_2 IS NOT NULL AND hl_pct IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT symbol, week_end,
  CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY week_end DESC) <= 20 THEN 'test' ELSE 'train' END
    AS split,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY week_end) - 1 AS BIGINT) AS pos
FROM ({SUPERVISED_FRAME_SQL})
"""

ALIGNED_SPLIT_SQL = f"""
WITH s AS (
  SELECT symbol, week_end, row_number() OVER (PARTITION BY symbol ORDER BY week_end) - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n, lead(week_end) OVER (PARTITION BY symbol ORDER BY week_end) AS nxt
  FROM ({SUPERVISED_FRAME_SQL}))
SELECT symbol, week_end,
  CASE WHEN i <= n - 22 THEN 'train' WHEN i <= n - 2 THEN 'test_features' ELSE 'holdout_last' END AS role,
  CASE WHEN i > n - 22 AND i <= n - 2 THEN nxt END AS scored_week
FROM s WHERE n >= 22
"""

_RANKED = """
  SELECT symbol, a AS col_a, b AS col_b, x, y,
    rank() OVER (PARTITION BY symbol, a, b ORDER BY x)
      + (count(*) OVER (PARTITION BY symbol, a, b, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY symbol, a, b ORDER BY y)
      + (count(*) OVER (PARTITION BY symbol, a, b, y) - 1) / 2.0 AS ry
  FROM long"""

SPEARMAN_MATRIX_SQL = f"""
WITH s AS ({LAGGED_STUDY_SQL}),
cols AS (SELECT unnest(['change','close','temp_max','precip','et0','dry_spell']) AS c),
long AS (
  SELECT symbol, ca.c AS a, cb.c AS b,
    CASE ca.c WHEN 'change' THEN change WHEN 'close' THEN close WHEN 'temp_max' THEN temp_max
      WHEN 'precip' THEN precip WHEN 'et0' THEN et0 ELSE dry_spell END AS x,
    CASE cb.c WHEN 'change' THEN change WHEN 'close' THEN close WHEN 'temp_max' THEN temp_max
      WHEN 'precip' THEN precip WHEN 'et0' THEN et0 ELSE dry_spell END AS y
  FROM s, cols ca, cols cb),
r AS ({_RANKED})
SELECT symbol, col_a, col_b, count(*) AS n,
  CASE WHEN regr_sxx(ry, rx) * regr_syy(ry, rx) > 0
       THEN regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)) END AS rho
FROM r WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY symbol, col_a, col_b
"""

TARGET_CORRELATIONS_SQL = f"""
SELECT symbol, col_a, rho,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY rho DESC NULLS LAST, col_a) AS INTEGER) AS position
FROM ({SPEARMAN_MATRIX_SQL}) WHERE col_b = 'change'
"""

PEARSON_MATRIX_SQL = f"""
WITH b AS (SELECT *, open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND open_interest IS NOT NULL AS complete FROM ({CLEAN_BARS_SQL})),
cols AS (SELECT * FROM (VALUES (1, 'open'), (2, 'high'), (3, 'low'), (4, 'close'), (5, 'volume'),
                               (6, 'open_interest')) t(i, c)),
long AS (
  SELECT symbol, ca.c AS col_a, cb.c AS col_b,
    CASE WHEN complete THEN CASE ca.c WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low
      WHEN 'close' THEN close WHEN 'volume' THEN volume ELSE open_interest END END AS x,
    CASE cb.c WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low WHEN 'close' THEN close
      WHEN 'volume' THEN volume ELSE open_interest END AS y
  FROM b, cols ca, cols cb WHERE ca.i < cb.i)
SELECT symbol, col_a, col_b, count(x) AS n,
  CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM long GROUP BY symbol, col_a, col_b
"""
