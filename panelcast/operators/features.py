"""Row-offset features and chronological splits over keyed series.

Every operator here uses one window spec per call, partitioned by the series
keys and ordered by time, so all lags of a call share one shuffle and one
sort.  Offsets count rows, not calendar time: a missing week is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import check_new_names, safe_div


def series_window(keys=("symbol",), ts: str = "week_end"):
    return Window.partitionBy(*keys).orderBy(ts)


def lag_columns(spec: dict, w) -> dict:
    """{col: offsets} → {col_lag_k: lag(col, k) over w}."""
    return {f"{c}_lag_{k}": F.lag(c, k).over(w) for c, ks in spec.items() for k in ks}


def add_lags(df: DataFrame, spec: dict, keys=("symbol",), ts: str = "week_end") -> DataFrame:
    """Add ``<col>_lag_<k>`` columns by row offset within each series."""
    cols = lag_columns(spec, series_window(keys, ts))
    check_new_names(df, cols)
    return df.withColumns(cols)


def pct_change_expr(c: str, w) -> Column:
    """100 (x / previous - 1); NULL for the first row, NULL operands or a
    previous value of 0 (no forward filling, no infinities)."""
    return 100.0 * (safe_div(F.col(c), F.lag(c, 1).over(w)) - 1.0)


def pct_change(df: DataFrame, col: str, out: str = "pct_change", keys=("symbol",),
               ts: str = "week_end") -> DataFrame:
    return df.withColumn(out, pct_change_expr(col, series_window(keys, ts)))


def difference(df: DataFrame, col: str, out: str = "diff1", keys=("symbol",),
               ts: str = "week_end") -> DataFrame:
    w = series_window(keys, ts)
    return df.withColumn(out, F.col(col) - F.lag(col, 1).over(w))


def price_changes(bars: DataFrame) -> DataFrame:
    """Percent change, first and second difference of the close per bar."""
    w = series_window(("symbol",), "trade_date")
    prev = F.lag("close", 1).over(w)
    prev2 = F.lag("close", 2).over(w)
    return bars.select("symbol", "trade_date", "close",
                       (100.0 * (safe_div(F.col("close"), prev) - 1.0)).alias("pct_change"),
                       (F.col("close") - prev).alias("diff1"),
                       ((F.col("close") - prev) - (prev - prev2)).alias("diff2"))


def time_index(df: DataFrame, keys=("symbol",), ts: str = "trade_date", out: str = "idx") -> DataFrame:
    """Number each series' rows from 0 in time order."""
    w = series_window(keys, ts)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("bigint"))


def series_extent(df: DataFrame, keys=("symbol",), ts: str = "trade_date") -> DataFrame:
    """Row count, first and last date and the calendar span per series."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(ts).alias("first_date"),
                 F.max(ts).alias("last_date"))
            .withColumn("calendar_days",
                        (F.datediff("last_date", "first_date") + 1).cast("int")))


def bar_shape(bars: DataFrame) -> DataFrame:
    """Range and shadows of a bar: H-L, 100(H-L)/O, 100(H-C)/C, 100(C-L)/C."""
    h, l, o, c = (F.col(x) for x in ("high", "low", "open", "close"))
    return bars.select("symbol", "trade_date",
                       (h - l).alias("hl_range"),
                       (100.0 * safe_div(h - l, o)).alias("hl_pct"),
                       (100.0 * safe_div(h - c, c)).alias("upper_pct"),
                       (100.0 * safe_div(c - l, c)).alias("lower_pct"))


def sampling_interval(df: DataFrame, keys=("symbol",), ts: str = "trade_date") -> DataFrame:
    """Median gap in seconds between sorted non-null dates (repeats give 0).

    Rows are counted per date first, so what is sorted is as long as the calendar."""
    dates = df.where(F.col(ts).isNotNull()).groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_n"))
    gap = F.datediff(F.col(ts), F.lag(ts, 1).over(series_window(keys, ts))).cast("double") * 86400.0
    gaps = dates.withColumn("_gap", gap).select(*keys, "_n", F.inline(F.array(
        F.struct(F.col("_gap"), F.lit(1).cast("bigint").alias("_times"), F.col("_n").alias("_dates")),
        F.struct(F.lit(0.0).alias("_gap"), (F.col("_n") - 1).alias("_times"), F.lit(0).cast("bigint").alias("_dates")))))
    return gaps.groupBy(*keys).agg(F.sum("_dates").alias("n_dates"),
                                   F.percentile("_gap", 0.5, F.col("_times")).alias("median_gap_s"))


# --------------------------------------------------------- weekly study frame

STUDY_LAGS = {"close": [1, 2, 3], "temp_max": [1, 2], "precip": [1, 2]}
LAGGED_COLUMNS = ["symbol", "week_end", "close", "change", "temp_max", "precip",
                  "close_lag_1", "close_lag_2", "close_lag_3", "temp_max_lag_1",
                  "temp_max_lag_2", "precip_lag_1", "precip_lag_2"]


def lagged_frame(panel: DataFrame) -> DataFrame:
    """Weekly change and lags of close, temperature and rain; rows with any
    NULL among them (or et0, dry_spell) are dropped.  Keeps the panel's
    other columns."""
    w = series_window(("symbol",), "week_end")
    cols = {"change": pct_change_expr("close", w), **lag_columns(STUDY_LAGS, w)}
    out = panel.withColumns(cols)
    required = [c for c in LAGGED_COLUMNS if c not in ("symbol", "week_end")] + ["et0", "dry_spell"]
    return out.na.drop("any", subset=required)


def bucket_expr(c: str, edges, labels) -> Column:
    """Right-closed bins with open ends: x <= e1 → labels[0], ..., else last.
    NULL stays NULL."""
    x = F.col(c)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for e, lab in zip(edges, labels):
        expr = expr.when(x <= e, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


TEMP_EDGES, TEMP_LABELS = [15, 25, 32], ["Cold", "Mild", "Warm", "Hot"]
RAIN_EDGES, RAIN_LABELS = [5, 25, 45], ["Very Dry", "Dry", "Normal", "Wet"]


def weather_buckets(panel: DataFrame) -> DataFrame:
    return panel.withColumns({
        "temp_bucket": bucket_expr("temp_max", TEMP_EDGES, TEMP_LABELS),
        "rain_bucket": bucket_expr("precip", RAIN_EDGES, RAIN_LABELS)})


# --------------------------------------------------------- supervised frame

SUPERVISED_LAGS = {"close": [1, 2, 3, 4], "temp_max": [1, 2], "precip": [1, 2], "et0": [1, 2]}
SUPERVISED_FEATURES = ["open", "high", "low", "close", "volume", "temp_max", "precip", "et0",
                       "pollination", "close_lag_1", "close_lag_2", "close_lag_3", "close_lag_4",
                       "temp_max_lag_1", "temp_max_lag_2", "precip_lag_1", "precip_lag_2",
                       "et0_lag_1", "et0_lag_2", "hl_pct"]
SUPERVISED_COLUMNS = ["symbol", "week_end", "target_week", "label"] + SUPERVISED_FEATURES


def supervised_rows(panel: DataFrame) -> DataFrame:
    """Every weekly row with its lagged features and, as label, the next row's
    close, in one window pass."""
    w = series_window(("symbol",), "week_end")
    cols = {"label": F.lead("close", 1).over(w), "target_week": F.lead("week_end", 1).over(w),
            **lag_columns(SUPERVISED_LAGS, w),
            "hl_pct": 100.0 * safe_div(F.col("high") - F.col("low"), F.col("open"))}
    return panel.withColumns(cols).select(*SUPERVISED_COLUMNS)


def supervised_frame(panel: DataFrame) -> DataFrame:
    """The rows of :func:`supervised_rows` that miss neither label nor feature."""
    return supervised_rows(panel).na.drop("any", subset=[*SUPERVISED_FEATURES, "label"])


def newest_rows(panel: DataFrame) -> DataFrame:
    """Each symbol's last weekly row with its features, complete or not."""
    last = F.max("week_end").over(Window.partitionBy("symbol"))
    return supervised_rows(panel).withColumn("_last", last).where(F.col("week_end") == F.col("_last")).drop("_last")


def holdout_split(frame: DataFrame, test_size: int = 20, keys=("symbol",), ts: str = "week_end") -> DataFrame:
    """The last ``test_size`` rows of each series are 'test', the rest
    'train'; ``pos`` is the 0-based position from the start."""
    w_desc = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    w_asc = series_window(keys, ts)
    return frame.withColumns({
        "split": F.when(F.row_number().over(w_desc) <= test_size, "test").otherwise("train"),
        "pos": (F.row_number().over(w_asc) - 1).cast("bigint")})


def aligned_split(frame: DataFrame, k: int = 20, keys=("symbol",), ts: str = "week_end") -> DataFrame:
    """Train rows 0..N-k-2, test features N-k-1..N-2 scored against the
    next row's date, and the last row held out; series with N < k+2 drop."""
    w = series_window(keys, ts)
    w_all = Window.partitionBy(*keys)
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(w_all)
    out = frame.withColumns({"_i": i, "_n": n, "_next": F.lead(ts, 1).over(w)})
    role = (F.when(F.col("_i") <= F.col("_n") - k - 2, "train")
            .when(F.col("_i") <= F.col("_n") - 2, "test_features").otherwise("holdout_last"))
    return (out.where(F.col("_n") >= k + 2)
            .withColumn("role", role)
            .withColumn("scored_week", F.when(F.col("role") == "test_features", F.col("_next")))
            .drop("_i", "_n", "_next"))
