"""Profiles, study statistics and calibration contexts of small tables with values worked out by hand."""

import datetime as dt

import pytest

from panelcast.operators import calibrate, profile, stats

WEEK = dt.date(2021, 1, 3)


def test_ratios_of_missing_and_repeated_rows(spark):
    rows = [("A", 1.0, None), ("A", 1.0, None), ("A", float("nan"), "x"), ("A", 2.0, "x"), ("B", 1.0, "y")]
    df = spark.createDataFrame(rows, "k string, x double, s string")
    assert {r.k: r.missing_ratio for r in profile.missing_ratio(df, ["k"], ["x", "s"]).collect()} == {"A": 3 / 8, "B": 0.0}
    assert {r.k: (r.rows, r.duplicate_ratio) for r in profile.duplicate_ratio(df, ["k"], ["x", "s"]).collect()} == {"A": (4, 0.25), "B": (1, 0.0)}
    found = {(r.k, r.column_name): r.distinct_values for r in profile.cardinality_table(df.selectExpr("*", "'c' AS c"), ["k"], ["s", "c"]).collect()}
    assert found == {("A", "s"): 1.0, ("A", "c"): 1.0, ("A", "*"): 1.0, ("B", "s"): 1.0, ("B", "c"): 1.0, ("B", "*"): 1.0}


def test_rows_beyond_three_deviations(spark):
    rows = [("A", 0.0, 1.0)] * 19 + [("A", 100.0, 1.0)] + [("B", 5.0, None)]
    found = profile.zscore_shares(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], ["x", "y"])
    assert {r.k: r.zscore_ratio for r in found.collect()} == {"A": pytest.approx(0.025), "B": 0.0}


def test_mean_correlation_depends_on_the_order_of_the_columns(spark):
    # x and y agree fully, z with neither: |r| of (x, y) is 1, of (x, z) and (y, z) 0
    rows = [("A", x, 2 * x, z) for x, z in ((1.0, 1.0), (2.0, 0.0), (3.0, 1.0))] + [("A", 9.0, None, 9.0)]
    found, = profile.mean_abs_correlation(spark.createDataFrame(rows, "k string, x double, y double, z double"), ["k"], ["x", "y", "z"]).collect()
    assert (found.avg_correlation, found.pair_mean) == (pytest.approx((1 + 0) / 2), pytest.approx(1 / 3))


def test_chunks_have_fences_of_their_own(spark):
    # 50 is usual in the second chunk of six rows, and 0 in the first; each chunk has one outlier
    values = [0.0, 1.0, 2.0, 3.0, 4.0, 50.0, 50.0, 51.0, 52.0, 53.0, 54.0, 0.0]
    df = spark.createDataFrame([("A", k, v, v) for k, v in enumerate(values)], "k string, at int, x double, y double")
    found, = profile.chunked_profile(df, ["k"], ["x", "y"], ["at"], chunk_rows=6).collect()
    assert (found.n_chunks, found.outlier_ratio, found.avg_correlation) == (2, pytest.approx(2 / 12), pytest.approx(1))
    whole, = profile.chunked_profile(df, ["k"], ["x", "y"], ["at"], chunk_rows=12).collect()
    assert (whole.n_chunks, whole.outlier_ratio) == (1, 0.0)


def test_profile_row(spark):
    rows = [("A", float(k), 2.0 * k, "u" if k < 3 else "v") for k in range(7)] + [("A", 100.0, None, None)] * 2
    df = spark.createDataFrame(rows, "k string, x double, y double, s string")
    found, = profile.profile_table(df, ["k"], ["x", "y", "s"], ["x", "y"], ["s"], ["x", "y", "s"]).collect()
    assert (found.rows, found.n_cols, found.n_numeric, found.n_categorical, found.total_features) == (9, 3, 2, 1, 3)
    assert found.missing_ratio == pytest.approx(4 / 27) and found.duplicate_ratio == pytest.approx(1 / 9)
    assert found.outlier_ratio == pytest.approx(2 / 18)
    assert (found.avg_cardinality, found.avg_correlation) == (2.0, pytest.approx(1))
    assert (found.feature_diversity, found.rho) == (pytest.approx(2 / 3), pytest.approx(1 / 3))


def test_scenarios_may_overlap_or_be_empty(spark):
    rows = [("A", 5.0, 3, 33.0, 1, 2.0), ("A", 5.0, 2, 33.0, 1, 4.0), ("A", 20.0, 0, 28.0, 0, -1.0), ("A", 60.0, 0, 30.0, 1, 9.0), ("A", None, 9, None, 1, 7.0)]
    df = spark.createDataFrame(rows, "symbol string, precip double, dry_spell int, temp_max double, pollination int, change double")
    found = {r.scenario: (r.n, r.mean_change) for r in stats.scenario_stats(df).collect()}
    assert found == {"drought": (1, 2.0), "heavy_rain": (0, None), "ideal": (1, -1.0), "heat_stress": (2, 3.0)}


def test_box_numbers(spark):
    df = spark.createDataFrame([("A", v) for v in (1.0, 2.0, 3.0, 4.0, 30.0, None)], "symbol string, change double")
    found, = stats.box_stats(df, ["symbol"]).collect()
    assert tuple(found) == ("A", 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_drivers_are_ranked_by_signed_correlation(spark):
    rows = [("A", "x", "change", -0.9), ("A", "y", "change", 0.2), ("A", "z", "change", None), ("A", "b", "change", 0.2), ("A", "x", "y", 1.0)]
    found = stats.rank_correlations(spark.createDataFrame(rows, "symbol string, col_a string, col_b string, rho double"))
    assert [r.col_a for r in found.orderBy("position").collect()] == ["b", "y", "x", "z"]


def test_lagged_driver_with_its_p_value(spark):
    rows = [("A", float(y), float(x), float(y), 1.0) for x, y in zip((1, 2, 3, 4), (2, 1, 4, 3))]
    df = spark.createDataFrame(rows, "symbol string, change double, x double, same double, flat double")
    found = {r.driver: r for r in stats.lag_correlations(df, ["x", "same", "flat"]).collect()}
    # rho = 1 - 6 * 4 / (4 * 15) = 0.6; with two degrees of freedom p = 1 - |t| / sqrt(t^2 + 2) = 1 - rho
    assert (found["x"].rho, found["x"].p_value) == (pytest.approx(0.6), pytest.approx(0.4))
    assert (found["same"].rho, found["same"].p_value) == (pytest.approx(1), pytest.approx(0, abs=1e-6))
    assert (found["flat"].rho, found["flat"].p_value) == (None, None)


def test_the_lag_that_was_put_in_is_found(spark):
    x = [float(k * k % 17) for k in range(40)]
    rows = [("A", WEEK + dt.timedelta(7 * k), x[k], -x[k - 3] if k >= 3 else None) for k in range(40)] + [("B", WEEK, 1.0, 1.0)]
    found = stats.best_lag_correlation(spark.createDataFrame(rows, "symbol string, week_end date, x double, y double"), "x", "y", max_lag=8)
    a, b = found.orderBy("symbol").collect()
    assert (a.best_lag, a.best_r, a.n) == (3, pytest.approx(-1), 37) and (b.best_lag, b.best_r) == (None, None)


def test_contexts_of_a_weekly_series(spark):
    rows = [("A", WEEK + dt.timedelta(7 * k), 1.0, None if k < 5 else 2.0) for k in range(10)] + [("B", WEEK, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, week_end date, x double, y double")
    found = calibrate.calibration_context(df, ["symbol"], ["x", "y"], ["x", "y"], "week_end", expertise=(0.1, 0.9))
    a, _, b, _ = found.orderBy("symbol", "E").collect()
    # log10(10) / 6; half of a quarter of missing cells; a day over a week; two columns over ten rows
    assert tuple(a) == ("A", 0.1, pytest.approx(1 / 6), pytest.approx(0.125), pytest.approx(1 / 7), pytest.approx(0.2))
    assert tuple(b) == ("B", 0.1, 0.0, 0.0, 0.5, 1.0)


def test_what_if_contexts_cover_every_combination(spark):
    grid = calibrate.what_if_grid(spark, (0.0, 1.0)).select("V", "N", "G", "rho", "E").collect()
    assert len(grid) == len(set(grid)) == 32


def test_profile_keeps_correlations_apart_from_distinct_values(spark):
    """Made-up rows; sums kept for each distinct value grow with the rows instead of the groups."""
    df = spark.range(8).selectExpr("'A' AS symbol", "id * 1.0D AS x", "id * id * 1.0D AS y", "id % 2 AS feed", "id % 4 AS at")
    out = profile.profile_table(df, ["symbol"], ["x", "y", "feed", "at"], ["x", "y"], ["feed", "at"], ["x", "y", "feed", "at"])
    assert out.first()["avg_cardinality"] == 3.0
    nodes = [n for n in out._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in n]
    assert any("regr_sxy" in n for n in nodes)
    assert not any("regr_sxy" in n and "gid" in n for n in nodes)
