"""Calibration of the requirement coefficients as a parameter sweep.

Requirement j depends only on coefficient a_j, so instead of testing every
4-tuple against every context, each (requirement, a) pair is checked once
over the whole contexts table (one aggregate) and the passing values are
combined afterwards.  Coefficient values are held as integer hundredths so
that sums and orderings are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import clip01, logistic_prime, sech2, logistic
from panelcast.operators.profile import is_missing, zscore_shares
from panelcast.operators.recommend import CALIBRATION_EXPERTISE, REQUIREMENTS

# Candidate coefficient values in hundredths: 0.50, 0.55, ..., 0.95.
COEFFICIENT_GRID = tuple(range(50, 100, 5))
# Levels of the what-if grid for every context variable.
WHAT_IF_LEVELS = (0.05, 0.275, 0.5, 0.725, 0.95)
CONTEXT_COLUMNS = ("E", "V", "N", "G", "rho")


def calibration_context(series: DataFrame, keys, value_cols, numeric_cols, ts: str,
                        expertise=CALIBRATION_EXPERTISE) -> DataFrame:
    """Context per group as the calibration defines it, at several expertise
    levels: V = log10(max(n,1))/6, rho = p/n, N = 0.5 missing + 0.5 z-score
    share, G = 86400 / max(median gap s, 86400) (0.5 with fewer than two
    dates); all clipped to [0, 1]."""
    p = len(value_cols)
    missing = sum((F.count_if(is_missing(series, c)) for c in value_cols), F.lit(0))
    w = Window.partitionBy(*keys).orderBy(ts)
    gaps = series.withColumn("_gap", F.datediff(F.col(ts), F.lag(ts).over(w)).cast("double") * 86400.0)
    base = gaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), missing.alias("_miss"),
                                   F.count(ts).alias("_dates"), F.median("_gap").alias("_m"))
    z = zscore_shares(series, keys, numeric_cols)
    ctx = base.join(z, list(keys), "left")
    n = F.col("_n").cast("double")
    v = clip01(F.log10(F.greatest(n, F.lit(1.0))) / 6.0)
    rho = clip01(F.lit(float(p)) / n)
    miss = F.coalesce(F.try_divide(F.col("_miss"), n * p), F.lit(0.0))
    nn = clip01(0.5 * miss + 0.5 * F.coalesce(F.col("zscore_ratio"), F.lit(0.0)))
    g = F.when(F.col("_dates") < 2, F.lit(0.5)).otherwise(86400.0 / F.greatest(F.col("_m"), F.lit(86400.0)))
    levels = F.array(*[F.lit(float(e)) for e in expertise])
    return ctx.select(*keys, F.explode(levels).alias("E"), v.alias("V"), nn.alias("N"),
                      clip01(g).alias("G"), rho.alias("rho"))


def what_if_grid(spark, levels=WHAT_IF_LEVELS) -> DataFrame:
    """Every combination of the levels for (V, N, G, rho, E)."""
    k = len(levels)
    arr = F.array(*[F.lit(float(x)) for x in levels])
    idx = F.col("id")
    cols = {}
    for pos, name in enumerate(("V", "N", "G", "rho", "E")):
        cols[name] = arr[(F.floor(idx / (k ** (4 - pos))) % k).cast("int")]
    return spark.range(k ** 5).select(F.lit("grid").alias("origin"), *[cols[c].alias(c) for c in CONTEXT_COLUMNS])


def requirement_raw(req: str, a):
    """Raw value of one requirement for coefficient column/number a."""
    E, N, V, G, rho = (F.col(c) for c in ("E", "N", "V", "G", "rho"))
    if req == "interp":
        return a * (1 - logistic(10 * (E - 0.5))) + (1 - a) * rho
    if req == "robust":
        return a * logistic(12 * (N - 0.35)) + (1 - a) * F.tanh(2 * rho)
    if req == "scal":
        return a * F.tanh(3 * V) + (1 - a) * G
    return a * G + (1 - a) * E


def sensitivity_pair(req: str, a):
    """(primary, secondary) partial derivatives of a requirement."""
    E, N, V, G, rho = (F.col(c) for c in ("E", "N", "V", "G", "rho"))
    if req == "interp":
        return -10 * a * logistic_prime(10 * (E - 0.5)), 1 - a
    if req == "robust":
        return 12 * a * logistic_prime(12 * (N - 0.35)), 2 * (1 - a) * sech2(2 * rho)
    if req == "scal":
        return 3 * a * sech2(3 * V), 1 - a
    return a + 0 * G, 1 - a + 0 * E


def sensitivities(contexts: DataFrame, grid=COEFFICIENT_GRID) -> DataFrame:
    """One row per context, requirement and coefficient value with primary
    and secondary derivatives and the raw requirement value."""
    a = F.col("a")
    entries = []
    for req in REQUIREMENTS:
        prim, sec = sensitivity_pair(req, a)
        entries.append(F.struct(F.lit(req).alias("requirement"), prim.alias("primary"),
                                (sec + 0.0).alias("secondary"), requirement_raw(req, a).alias("raw")))
    values = F.array(*[F.lit(h / 100.0) for h in grid])
    with_a = contexts.select("*", F.explode(values).alias("a"))
    return with_a.select(*contexts.columns, F.inline(F.array(*entries)), "a")


def dominance_ratio(primary="primary", secondary="secondary"):
    p, s = F.abs(F.col(primary)), F.abs(F.col(secondary))
    return p / (p + s + 1e-12)


def dominance_check(sens: DataFrame, q: float = 0.95, threshold: float = 0.70) -> DataFrame:
    """Per (requirement, a): the q-quantile of the dominance ratio over all
    contexts (linear interpolation), whether it is above the threshold, and
    whether every raw requirement value lies in [0, 1]."""
    return (sens.groupBy("requirement", "a")
            .agg(F.percentile(dominance_ratio(), q).alias("q95"),
                 F.bool_and(F.col("raw").between(0.0, 1.0)).alias("in_bounds"))
            .withColumn("passes", F.col("q95") > threshold)
            .select("requirement", "a", "q95", "passes", "in_bounds"))


def coefficient_sweep(checks: DataFrame) -> DataFrame:
    """Feasible tuples (a1..a4): each coefficient passes dominance and
    bounds for its requirement; ordered by total, then a1..a4."""
    ok = checks.where(F.col("passes") & F.col("in_bounds")) \
               .withColumn("h", F.round(F.col("a") * 100).cast("int"))
    per_req = ok.groupBy().agg(*[F.sort_array(F.collect_list(F.when(F.col("requirement") == r, F.col("h"))))
                                 .alias(f"s{i + 1}") for i, r in enumerate(REQUIREMENTS)])
    tuples = (per_req.select(F.explode("s1").alias("h1"), "s2", "s3", "s4")
              .select("h1", F.explode("s2").alias("h2"), "s3", "s4")
              .select("h1", "h2", F.explode("s3").alias("h3"), "s4")
              .select("h1", "h2", "h3", F.explode("s4").alias("h4")))
    tot = F.col("h1") + F.col("h2") + F.col("h3") + F.col("h4")
    # The sweep space is the bounded coefficient grid (at most 10^4 tuples),
    # so a global ordering here never grows with the data.
    w = Window.orderBy(tot, "h1", "h2", "h3", "h4")
    return tuples.select(*[(F.col(f"h{i}") / 100.0).alias(f"a{i}") for i in range(1, 5)],
                         (tot / 100.0).alias("total"), F.row_number().over(w).cast("bigint").alias("position"),
                         tot.alias("_total_h"))


def identifiability(sweep: DataFrame, tolerance: float = 1.05) -> DataFrame:
    """Best tuple, feasible and near-optimal counts, and the spread of each
    coefficient over tuples with total <= tolerance x best total."""
    best = sweep.groupBy().agg(
        F.min_by(F.struct("a1", "a2", "a3", "a4"), "position").alias("b"),
        F.min("_total_h").alias("_best_h"), F.count(F.lit(1)).alias("n_feasible"))
    # ``best`` is a single row: attach it to every tuple of the bounded grid.
    joined = sweep.join(F.broadcast(best.select("_best_h")), how="inner", on=F.lit(True)) \
        .where(F.col("_total_h") * 100 <= F.col("_best_h") * int(round(tolerance * 100)))
    spread = joined.groupBy().agg(
        F.count(F.lit(1)).alias("n_near"),
        F.array(*[F.min(f"a{i}") for i in range(1, 5)]).alias("near_min"),
        F.array(*[F.max(f"a{i}") for i in range(1, 5)]).alias("near_max"),
        F.array(*[F.round(F.stddev_pop(f"a{i}"), 4) for i in range(1, 5)]).alias("near_std"))
    out = best.join(F.broadcast(spread), how="left", on=F.lit(True))
    has = F.col("n_feasible") > 0
    status = (F.when(~has, "NO_FEASIBLE").when(F.col("n_near") == 1, "STRONG")
              .when(F.exists("near_std", lambda s: s > 0.03), "WEAK").otherwise("STABLE"))
    return out.select(
        *[F.col(f"b.a{i}").alias(f"a{i}") for i in range(1, 5)], "n_feasible",
        F.when(has, F.col("n_near")).otherwise(F.lit(None)).cast("bigint").alias("n_near"),
        F.when(has, F.col("near_min")).alias("near_min"), F.when(has, F.col("near_max")).alias("near_max"),
        F.when(has, F.col("near_std")).alias("near_std"), status.alias("status"))
