"""Grouped statistics and correlations over keyed series.

Correlations are built from ``regr_*`` aggregates (numerically stable,
mergeable partial states) and divided with ``try_divide``, so a constant
column gives NULL instead of an error.  Ranks for Spearman correlation are
average ranks: ``rank() + (ties - 1) / 2``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import safe_div
from panelcast.functions.numerics import t_two_sided_pvalue
from panelcast.session import ship_package


# ------------------------------------------------------------ grouped summaries

def group_stats(df: DataFrame, by, value: str = "change") -> DataFrame:
    """Rows, mean and sample standard deviation per group; empty groups are absent."""
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_change"),
                 F.stddev_samp(value).alias("std_change")))


def weather_scenarios() -> dict:
    """The four weather scenarios of the study (they may overlap)."""
    return {
        "drought": (F.col("precip") < 10) & (F.col("dry_spell") > 2),
        "heavy_rain": F.col("precip") > 60,
        "ideal": F.col("temp_max").between(20, 28) & F.col("precip").between(20, 40),
        "heat_stress": (F.col("temp_max") > 32) & (F.col("pollination") == 1),
    }


def scenario_stats(df: DataFrame, scenarios: dict | None = None, keys=("symbol",),
                   value: str = "change") -> DataFrame:
    """Count and mean per (possibly overlapping) scenario in one pass; every
    scenario gets a row, with n = 0 and a NULL mean when nothing matches."""
    scenarios = scenarios or weather_scenarios()
    aggs = []
    for name, pred in scenarios.items():
        hit = F.coalesce(pred, F.lit(False))
        aggs += [F.count_if(hit).alias(f"n__{name}"),
                 F.avg(F.when(hit, F.col(value))).alias(f"m__{name}")]
    wide = df.groupBy(*keys).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("scenario"), F.col(f"n__{name}").alias("n"),
                                 F.col(f"m__{name}").alias("mean_change"))
                        for name in scenarios])
    return wide.select(*keys, F.inline(entries))


def box_stats(df: DataFrame, by, value: str = "change", k: float = 1.5) -> DataFrame:
    """Quartiles (exact, interpolated), whiskers within k IQR and outliers.

    Quartiles are a window aggregate over the same partitioning as the final
    grouping, so the rows are shuffled once."""
    w = Window.partitionBy(*by)
    q = F.percentile(F.col("_v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    rows = df.select(*by, F.col(value).alias("_v")).withColumn("_q", q)
    lo_fence = F.col("_q")[0] - k * (F.col("_q")[2] - F.col("_q")[0])
    hi_fence = F.col("_q")[2] + k * (F.col("_q")[2] - F.col("_q")[0])
    out = (rows.groupBy(*by)
           .agg(F.first("_q").alias("_q"),
                F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_lo"),
                F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_hi"),
                F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).alias("n_outliers")))
    return out.select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"), "whisker_lo", "whisker_hi", "n_outliers")


def approx_quartiles(df: DataFrame, keys, value: str, accuracy: int = 10000) -> DataFrame:
    """n and approximate quartiles (rank error at most n/accuracy) per group.

    Uses mergeable quantile sketches, so a huge group costs a bounded sketch
    per partition instead of all its values in one buffer."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


# ------------------------------------------------------------------ correlation

def pearson_expr(x: Column, y: Column) -> Column:
    """Pearson r from stable co-moment aggregates; NULL for n < 2 or a
    constant side."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    den = F.sqrt(sxx * syy)
    return F.when(den > 0, safe_div(sxy, den))


def average_rank(value: str, keys) -> Column:
    """Average rank of ``value`` within its group (ties share the mean rank)."""
    w = Window.partitionBy(*keys).orderBy(value)
    ties = F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow))
    return F.rank().over(w) + (ties - 1) / 2.0


def spearman_pairs(df: DataFrame, cols, keys=("symbol",), pairs=None) -> DataFrame:
    """Spearman rho per key and ordered column pair (both directions and the
    diagonal by default), over the rows where all of ``cols`` are present.
    Each column is ranked once."""
    pairs = pairs or [(a, b) for a in cols for b in cols]
    ranked = df.select(*keys, *cols).na.drop("any", subset=list(cols))
    ranked = ranked.select(*keys, *[average_rank(c, keys).alias(c) for c in cols])
    unordered = {tuple(sorted(p)) for p in pairs}
    wide = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[
        pearson_expr(F.col(a), F.col(b)).alias(f"_{a}__{b}") for a, b in sorted(unordered)])
    entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col("_{}__{}".format(*sorted((a, b)))).alias("rho"))
               for a, b in pairs]
    return wide.select(*keys, "n", F.inline(F.array(*entries)))


def pearson_pairs(df: DataFrame, cols, keys=("symbol",), complete_rows: bool = True) -> DataFrame:
    """Pearson r per key and unordered pair (col_a before col_b in ``cols``).

    With ``complete_rows`` only rows where every column is present count; a key
    without any keeps its pairs, with n = 0 and a NULL r."""
    complete = F.lit(True)
    for c in cols if complete_rows else ():
        complete = complete & F.col(c).isNotNull()
    src = df.select(*keys, complete.alias("_complete"), *[F.when(complete, F.col(c)).alias(c) for c in cols])
    pairs = list(itertools.combinations(cols, 2))
    aggs = []
    for a, b in pairs:
        aggs.append(pearson_expr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r__{a}__{b}"))
        if not complete_rows:
            aggs.append(F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n__{a}__{b}"))
    wide = src.groupBy(*keys).agg(F.count_if("_complete").alias("_n"), *aggs)
    entries = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 (F.col("_n") if complete_rows else F.col(f"n__{a}__{b}")).alias("n"),
                                 F.col(f"r__{a}__{b}").alias("r")) for a, b in pairs])
    return wide.select(*keys, F.inline(entries))


def rank_correlations(spearman: DataFrame, target: str = "change", keys=("symbol",)) -> DataFrame:
    """Drivers ordered by signed rho with the target; NULLs last, ties by name."""
    w = Window.partitionBy(*keys).orderBy(F.col("rho").desc_nulls_last(), F.col("col_a"))
    return (spearman.where(F.col("col_b") == target)
            .select(*keys, "col_a", "rho", F.row_number().over(w).cast("int").alias("position")))


@F.pandas_udf(T.DoubleType())
def _t_pvalue_udf(t, df):
    return t_two_sided_pvalue(t, df)


def lag_correlations(frame: DataFrame, drivers, target: str = "change", keys=("symbol",)) -> DataFrame:
    """Spearman rho of each driver with the target, its t statistic and the
    two-sided p-value with n-2 degrees of freedom (NULL for n < 3 or a
    constant side; p = 0 when |rho| = 1)."""
    ship_package(frame.sparkSession)
    rho = spearman_pairs(frame, [target, *drivers], keys, pairs=[(d, target) for d in drivers])
    rho = rho.where(F.col("col_b") == target).select(*keys, F.col("col_a").alias("driver"), "n", "rho")
    ok = (F.col("n") >= 3) & F.col("rho").isNotNull()
    rho = rho.withColumn("rho", F.when(ok, F.col("rho")))
    t = F.when(F.abs(F.col("rho")) >= 1.0, F.signum("rho") * F.lit(float("inf"))).otherwise(
        F.col("rho") * F.sqrt((F.col("n") - 2) / (1.0 - F.col("rho") * F.col("rho"))))
    out = rho.withColumn("t", F.when(ok, t))
    return out.withColumn("p_value", F.when(F.col("t").isNull(), F.lit(None).cast("double"))
                          .when(F.abs(F.col("rho")) >= 1.0, F.lit(0.0))
                          .otherwise(_t_pvalue_udf(F.col("t"), (F.col("n") - 2).cast("double"))))


def best_lag_correlation(frame: DataFrame, x: str, y: str, max_lag: int = 52, min_rows: int = 10,
                         keys=("symbol",), ts: str = "week_end") -> DataFrame:
    """For k = 0..max_lag, r_k = Pearson(y, x lagged k rows); the k with the
    largest |r_k| (ties to smaller k), its r and rows used."""
    w = Window.partitionBy(*keys).orderBy(ts)
    lags = F.array(*[F.struct(F.lit(k).alias("k"), (F.col(x) if k == 0 else F.lag(x, k).over(w)).alias("xl"))
                     for k in range(max_lag + 1)])
    long = (frame.select(*keys, F.col(y).alias("_y"), lags.alias("_lags"))
            .select(*keys, "_y", F.inline("_lags"))
            .where(F.col("_y").isNotNull() & F.col("xl").isNotNull()))
    per_k = (long.groupBy(*keys, "k")
             .agg(F.count(F.lit(1)).alias("n"), pearson_expr(F.col("xl"), F.col("_y")).alias("r"))
             .withColumn("r", F.when(F.col("n") >= min_rows, F.col("r"))))
    best = (per_k.where(F.col("r").isNotNull()).groupBy(*keys)
            .agg(F.max_by(F.struct("k", "r", "n"),
                          F.struct(F.abs("r"), -F.col("k"))).alias("b")))
    all_keys = frame.select(*keys).distinct()
    return (all_keys.join(best, list(keys), "left")
            .select(*keys, F.col("b.k").cast("int").alias("best_lag"), F.col("b.r").alias("best_r"),
                    F.col("b.n").alias("n")))
