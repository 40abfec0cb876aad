"""Labels, splits, metrics and correlations against values worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import features, forest, stats


def bars(spark, closes):
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame([("A", day + dt.timedelta(k), float(c)) for k, c in enumerate(closes)],
                                 "symbol string, trade_date date, close double")


def test_the_last_close_wins_ties(spark):
    rows = [("A", 2.0, 1.0, 2.0), ("A", 4.0, 2.0, 3.0), ("B", 5.0, 5.0, 5.0)]
    found = forest.compare_with_last_close(spark.createDataFrame(rows, "symbol string, label double, close double, prediction double"))
    a, b = found.orderBy("symbol").collect()
    assert (a.n, a.base_mae, a.forest_mae, a.base_r2, a.forest_r2, a.winner) == (2, 1.5, 0.5, -1.5, 0.5, "Random Forest")
    assert a.gain_pct == pytest.approx(100 * (1 - 0.2**0.5))
    assert (b.base_r2, b.forest_rmse, b.gain_pct, b.winner) == (1.0, 0.0, 0.0, "Last close")


def test_importance_adds_up_the_gains_of_all_trees(spark):
    nodes = [(0, 0, 1, 10.0, 3.0), (0, -1, -1, 5.0, -1.0), (1, 1, 1, 10.0, 1.0)]
    found = forest.impurity_importance(spark.createDataFrame(nodes, "feature int, left int, right int, cover double, gain double"), ["x", "y", "z"])
    assert [(r.feature, r.importance, r.rank) for r in found.orderBy("rank").collect()] == [("x", 0.75, 1), ("y", 0.25, 2), ("z", 0.0, 3)]


def test_repeated_dates_have_no_gap(spark):
    days = [("A", dt.date(2020, 1, d)) for d in (1, 1, 1, 2, 5)] + [("A", None), ("B", dt.date(2020, 1, 1))]
    found = features.sampling_interval(spark.createDataFrame(days, "symbol string, trade_date date")).orderBy("symbol").collect()
    assert [tuple(r) for r in found] == [("A", 5, 43200.0), ("B", 1, None)]


def test_tied_values_share_their_rank(spark):
    rows = spark.createDataFrame([("A", x, y) for x, y in [(1.0, 3.0), (1.0, 1.0), (1.0 + 1e-12, 2.0), (None, 9.0)]], "symbol string, x double, y double")
    found = {(r.col_a, r.col_b): (r.n, r.rho) for r in stats.spearman_pairs(rows, ["x", "y"]).collect()}
    assert found == {("x", "x"): (3, pytest.approx(1)), ("y", "y"): (3, pytest.approx(1)), ("x", "y"): (3, pytest.approx(0)), ("y", "x"): (3, pytest.approx(0))}


def test_constant_labels_have_no_spread(spark):
    rows = [("A", "test", 0.1, 0.1 + e) for e in [0.0, 1.0] * 7] + [("B", "test", 0.1, 0.1)] * 3
    found = forest.regression_metrics(spark.createDataFrame(rows, "symbol string, split string, label double, prediction double"))
    assert {r.symbol: r.r2 for r in found.collect()} == {"A": 0.0, "B": 1.0, "*": 0.0}


def test_a_symbol_without_complete_rows_keeps_its_pairs(spark):
    rows = [("A", 1.0, 2.0), ("A", 2.0, 4.0), ("A", 3.0, None), ("B", 1.0, None)]
    found = stats.pearson_pairs(spark.createDataFrame(rows, "symbol string, x double, y double"), ["x", "y"]).collect()
    assert sorted((r.symbol, r.n, r.r) for r in found) == [("A", 2, pytest.approx(1.0)), ("B", 0, None)]
