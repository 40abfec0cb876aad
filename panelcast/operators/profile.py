"""Data-quality and shape profiles of a table, per group.

The profile of a group (a symbol's raw deliveries, a weekly series, ...) is
built from a handful of passes that all aggregate with map-side combining:

* one wide aggregate for counts, missing cells, distinct values and the
  co-moments of every numeric pair (complete rows only),
* one grouping on the full row for exact duplicates,
* one long (unpivoted) pass for interquartile fences.

Exact quartiles are found from counts per distinct value, slice by slice, so a
group of any size spreads over many tasks.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import nan_to_null, safe_div
from panelcast.operators.quantiles import exact_quantiles, positions
from panelcast.operators.stats import pearson_expr


def column_roles(schema: T.StructType, exclude=(), id_markers=("id", "date")) -> list[tuple[str, int, str]]:
    """(name, position, role) per column: a name containing an identifier
    marker is 'identifier', a numeric type 'numeric', anything else
    (timestamps included) 'categorical'.  Positions skip excluded columns."""
    out = []
    pos = 0
    for f in schema.fields:
        if f.name in exclude:
            continue
        name = f.name.lower()
        if any(m in name for m in id_markers):
            role = "identifier"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "categorical"
        out.append((f.name, pos, role))
        pos += 1
    return out


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dt = df.schema[c].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def missing_counts(df: DataFrame, keys, cols) -> DataFrame:
    """rows and missing cells (NULL or NaN) over ``cols`` per group."""
    missing = sum((F.count_if(is_missing(df, c)) for c in cols), F.lit(0))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing"))


def missing_ratio(df: DataFrame, keys, cols) -> DataFrame:
    m = missing_counts(df, keys, cols)
    return m.select(*keys, "rows",
                    F.coalesce(safe_div(F.col("missing"), F.col("rows") * len(cols)), F.lit(0.0))
                    .alias("missing_ratio"))


def duplicate_ratio(df: DataFrame, keys, row_cols) -> DataFrame:
    """(rows - distinct rows) / rows per group; rows compare on every column
    of ``row_cols``, NULLs equal.  The first grouping collapses copies with a
    partial aggregate, so a resend storm never gathers in one task."""
    per_row = df.groupBy(*keys, *row_cols).agg(F.count(F.lit(1)).alias("_c"))
    out = per_row.groupBy(*keys).agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.withColumn("duplicate_ratio",
                          F.coalesce(safe_div(F.col("rows") - F.col("distinct_rows"), F.col("rows")),
                                     F.lit(0.0)))


def unpivot_numeric(df: DataFrame, keys, cols, extra=()) -> DataFrame:
    """Long form (keys, column_name, value) with NaN as NULL."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols])
    return df.select(*keys, *extra, F.inline(entries))


def _outside(low, high, k: float) -> Column:
    spread = high - low
    return (F.col("value") < low - k * spread) | (F.col("value") > high + k * spread)


def iqr_outliers(df: DataFrame, keys, cols, k: float = 1.5) -> DataFrame:
    """Per group and column: values strictly outside [q1 - k IQR, q3 + k IQR]
    with exact interpolated quartiles of the non-null values.  Equal values
    are counted first, and no task needs all values of a group."""
    part = [*keys, "column_name"]
    counts = unpivot_numeric(df, keys, cols).groupBy(*part, "value").agg(F.count(F.lit(1)).alias("n"))
    fenced = counts.join(exact_quantiles(counts, part, [0.25, 0.75]), part, "left")
    outside = _outside(F.col("quantiles")[0], F.col("quantiles")[1], k)
    return fenced.groupBy(*part).agg(F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("n_outliers"))


def chunk_outliers(df: DataFrame, keys, cols, k: float = 1.5) -> DataFrame:
    """The same for groups of few rows each, whose values fit in one task."""
    part = [*keys, "column_name"]
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy(*part))
    fenced = unpivot_numeric(df, keys, cols).withColumn("_q", quartiles)
    return fenced.groupBy(*part).agg(F.count_if(_outside(F.col("_q")[0], F.col("_q")[1], k)).alias("n_outliers"))


def iqr_outlier_table(df: DataFrame, keys, cols, k: float = 1.5) -> DataFrame:
    """Per-column rows (n_outliers, n_outliers / rows) and a '*' row with all
    outliers / (rows x columns); NULLs stay in the denominators."""
    per_col = iqr_outliers(df, keys, cols, k)
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = per_col.groupBy(*keys).agg(F.sum("n_outliers").alias("n_outliers")) \
                   .withColumn("column_name", F.lit("*"))
    both = per_col.unionByName(total).join(rows, list(keys))
    denom = F.when(F.col("column_name") == "*", F.col("rows") * len(cols)).otherwise(F.col("rows"))
    return both.select(*keys, "column_name", "n_outliers",
                       F.coalesce(safe_div(F.col("n_outliers"), denom), F.lit(0.0)).alias("outlier_ratio"))


def zscore_shares(df: DataFrame, keys, cols, k: float = 3.0) -> DataFrame:
    """Per group: share of rows with |x - mean| > k s (sample s of the
    non-null values) for each column, over all rows; a column with s NULL or
    0 has share 0; zscore_ratio is the mean share.  Means and deviations are
    mergeable aggregates joined back by group key."""
    clean = df.select(*keys, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    moments = clean.groupBy(*keys).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    joined = clean.join(moments, list(keys))
    hits = [F.count_if((F.col(f"_s_{c}") > 0) & (F.abs(F.col(c) - F.col(f"_m_{c}")) > k * F.col(f"_s_{c}")))
            .alias(f"_h_{c}") for c in cols]
    agg = joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *hits)
    shares = [F.coalesce(safe_div(F.col(f"_h_{c}"), F.col("_rows")), F.lit(0.0)) for c in cols]
    return agg.select(*keys, (sum(shares, F.lit(0.0)) / len(cols)).alias("zscore_ratio"))


def distinct_counts(df: DataFrame, keys, cols, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per group and column (exact by default)."""
    fn = (lambda c: F.approx_count_distinct(c, rsd)) if approx else (lambda c: F.count_distinct(c))
    return df.groupBy(*keys).agg(*[fn(c).alias(c) for c in cols])


def cardinality_table(df: DataFrame, keys, cols) -> DataFrame:
    """One row per group and categorical column plus a '*' row with the mean
    (0 when there is no categorical column)."""
    wide = distinct_counts(df, keys, cols)
    mean = (sum((F.col(c) for c in cols), F.lit(0)) / len(cols)) if cols else F.lit(0.0)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_values"))
                        for c in cols],
                      F.struct(F.lit("*").alias("column_name"), mean.cast("double").alias("distinct_values")))
    return wide.select(*keys, F.inline(entries))


def correlation_aggs(cols, complete: Column | None = None) -> list[Column]:
    """Pearson r of every pair (i < j) as aggregate expressions; with
    ``complete`` only rows where it holds take part."""
    def v(c):
        x = nan_to_null(F.col(c).cast("double"))
        return x if complete is None else F.when(complete, x)
    return [pearson_expr(v(a), v(b)).alias(f"_r_{i}_{j}")
            for (i, a), (j, b) in itertools.combinations(list(enumerate(cols)), 2)]


def mean_abs_correlation_expr(n_cols: int) -> tuple[Column, Column]:
    """From the ``_r_i_j`` columns: the profiler's order-dependent mean (for
    each column, mean |r| with earlier columns; then mean of those) and the
    plain mean over pairs, skipping undefined r; 0 when nothing is defined."""
    per_col = []
    for j in range(1, n_cols):
        rs = [F.abs(F.col(f"_r_{i}_{j}")) for i in range(j)]
        cnt = sum((F.when(r.isNotNull(), 1).otherwise(0) for r in rs), F.lit(0))
        tot = sum((F.coalesce(r, F.lit(0.0)) for r in rs), F.lit(0.0))
        per_col.append(F.when(cnt > 0, tot / cnt))
    cnt = sum((F.when(m.isNotNull(), 1).otherwise(0) for m in per_col), F.lit(0))
    tot = sum((F.coalesce(m, F.lit(0.0)) for m in per_col), F.lit(0.0))
    avg_corr = F.when(cnt > 0, tot / cnt).otherwise(F.lit(0.0))
    pairs = [F.abs(F.col(f"_r_{i}_{j}")) for i, j in itertools.combinations(range(n_cols), 2)]
    pc = sum((F.when(r.isNotNull(), 1).otherwise(0) for r in pairs), F.lit(0))
    pt = sum((F.coalesce(r, F.lit(0.0)) for r in pairs), F.lit(0.0))
    pair_mean = F.when(pc > 0, pt / pc).otherwise(F.lit(0.0))
    return avg_corr, pair_mean


def complete_rows(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & nan_to_null(F.col(c).cast("double")).isNotNull()
    return cond


def mean_abs_correlation(df: DataFrame, keys, cols) -> DataFrame:
    wide = df.groupBy(*keys).agg(*correlation_aggs(cols, complete_rows(cols)))
    avg_corr, pair_mean = mean_abs_correlation_expr(len(cols))
    return wide.select(*keys, avg_corr.alias("avg_correlation"), pair_mean.alias("pair_mean"))


def chunk_partials(df: DataFrame, keys, cols, chunk_col: str) -> DataFrame:
    """Per group and chunk: rows, IQR outliers with the chunk's own fences,
    and the profiler's correlation with its weight (complete rows - 1).
    Partials of different chunks merge with :func:`merge_chunk_partials`."""
    outl = (chunk_outliers(df, [*keys, chunk_col], cols)
            .groupBy(*keys, chunk_col).agg(F.sum("n_outliers").alias("outliers")))
    comp = complete_rows(cols)
    per_chunk = df.groupBy(*keys, chunk_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(comp).alias("_complete"),
        *correlation_aggs(cols, comp))
    avg_corr, _ = mean_abs_correlation_expr(len(cols))
    per_chunk = per_chunk.select(*keys, chunk_col, "rows", (F.col("_complete") - 1).alias("weight"),
                                 avg_corr.alias("avg_correlation"))
    return per_chunk.join(outl, [*keys, chunk_col], "left").select(
        *keys, chunk_col, "rows", F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        "weight", "avg_correlation")


def merge_chunk_partials(partials: DataFrame, keys, n_cols: int) -> DataFrame:
    """Running totals over chunks: outlier share of all numeric cells and the
    chunk correlations averaged with weight complete rows - 1."""
    w = F.col("weight")
    merged = partials.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_chunks"), F.sum("rows").alias("rows"),
        F.sum("outliers").alias("_out"),
        F.sum(F.when(w > 0, w * F.col("avg_correlation"))).alias("_wsum"),
        F.sum(F.when(w > 0, w)).alias("_wtot"))
    return merged.select(
        *keys, "n_chunks", "rows",
        F.coalesce(safe_div(F.col("_out"), F.col("rows") * n_cols), F.lit(0.0)).alias("outlier_ratio"),
        F.coalesce(safe_div(F.col("_wsum"), F.col("_wtot")), F.lit(0.0)).alias("avg_correlation"))


def chunked_profile(df: DataFrame, keys, cols, order_cols, chunk_rows: int = 1000) -> DataFrame:
    """Outliers with fences per arrival chunk, and the profiler's correlation
    per chunk weighted by complete rows - 1, as a chunked reader computes them."""
    chunked = positions(df, keys, order_cols, "_at").withColumn("_chunk", F.floor(F.col("_at") / chunk_rows))
    return merge_chunk_partials(chunk_partials(chunked, keys, cols, "_chunk"), keys, len(cols)) \
        .select(*keys, "n_chunks", "outlier_ratio", "avg_correlation")


def profile_table(df: DataFrame, keys, value_cols, numeric_cols, categorical_cols, row_cols) -> DataFrame:
    """All indicators of a group in one row: counts, missing, duplicate and
    outlier ratios, mean cardinality, order-dependent mean correlation,
    feature diversity and rho (features / rows); a ratio with a zero
    denominator is 0."""
    n_num, n_cat = len(numeric_cols), len(categorical_cols)
    total = n_num + n_cat
    comp = complete_rows(numeric_cols)
    missing = sum((F.count_if(is_missing(df, c)) for c in value_cols), F.lit(0))
    wide = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), missing.alias("_missing"),
                                 *correlation_aggs(numeric_cols, comp))
    avg_corr, _ = mean_abs_correlation_expr(n_num)
    # Apart from the other sums, which would be kept for each distinct value.
    card = cardinality_table(df, keys, categorical_cols).where("column_name = '*'").select(
        *keys, F.col("distinct_values").alias("avg_cardinality"))
    base = wide.select(*keys, "rows",
                       F.coalesce(safe_div(F.col("_missing"), F.col("rows") * len(value_cols)), F.lit(0.0))
                       .alias("missing_ratio"),
                       avg_corr.alias("avg_correlation"))
    dup = duplicate_ratio(df, keys, row_cols).select(*keys, "duplicate_ratio")
    outl = (iqr_outliers(df, keys, numeric_cols).groupBy(*keys).agg(F.sum("n_outliers").alias("_out")))
    out = base.join(card, list(keys), "left").join(dup, list(keys), "left").join(outl, list(keys), "left")
    return out.select(
        *keys, "rows",
        F.lit(len(value_cols)).alias("n_cols"), F.lit(n_num).alias("n_numeric"),
        F.lit(n_cat).alias("n_categorical"), F.lit(total).alias("total_features"),
        "missing_ratio", F.coalesce("duplicate_ratio", F.lit(0.0)).alias("duplicate_ratio"),
        F.coalesce(safe_div(F.coalesce(F.col("_out"), F.lit(0)), F.col("rows") * n_num), F.lit(0.0))
        .alias("outlier_ratio"),
        "avg_cardinality", "avg_correlation",
        F.lit(n_num / total if total else 0.0).alias("feature_diversity"),
        F.coalesce(safe_div(F.lit(float(total)), F.col("rows")), F.lit(0.0)).alias("rho"))
