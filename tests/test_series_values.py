"""Row-offset features, splits, indicators and weather frames on small series with values worked out by hand."""

import datetime as dt
import math
import statistics

import pytest

from panelcast.operators import features, forest

DAY = dt.date(2021, 1, 1)


def series(spark, columns, start=DAY, step=1, symbol="A"):
    """One symbol's rows with a date every ``step`` days; the values of each column may hold None."""
    rows = [(symbol, start + dt.timedelta(step * k), *values) for k, values in enumerate(zip(*columns.values(), strict=True))]
    return spark.createDataFrame(rows, "symbol string, trade_date date, " + ", ".join(f"{c} double" for c in columns))


def column(df, name, ts="trade_date"):
    return [r[name] for r in df.orderBy("symbol", ts).collect()]


def near(values):
    return [None if v is None else pytest.approx(v) for v in values]


def test_changes_and_differences_need_their_earlier_rows(spark):
    bars = series(spark, {"close": [10.0, 12.0, 9.0, None, 5.0]})
    changes = features.price_changes(bars)
    assert column(changes, "pct_change") == near([None, 20.0, -25.0, None, None])
    assert column(changes, "diff1") == [None, 2.0, -3.0, None, None]
    assert column(changes, "diff2") == [None, None, -5.0, None, None]
    assert column(features.difference(bars, "close", ts="trade_date"), "diff1") == [None, 2.0, -3.0, None, None]


def test_bar_shape_is_relative_to_open_and_close(spark):
    bars = series(spark, {"open": [10.0, 0.0], "high": [12.0, 3.0], "low": [7.0, 1.0], "close": [8.0, 2.0]})
    first, second = features.bar_shape(bars).orderBy("trade_date").collect()
    assert tuple(first)[2:] == (5.0, 50.0, 50.0, 12.5)
    assert tuple(second)[2:] == (2.0, None, 50.0, 50.0)


def test_positions_and_extent_of_a_series(spark):
    bars = series(spark, {"close": [1.0, 2.0, 3.0]}, step=5).union(series(spark, {"close": [4.0]}, symbol="B"))
    assert column(features.time_index(bars), "idx") == [0, 1, 2, 0]
    extent = features.series_extent(bars).orderBy("symbol").collect()
    assert [tuple(r) for r in extent] == [("A", 3, DAY, DAY + dt.timedelta(10), 11), ("B", 1, DAY, DAY, 1)]


def test_supervised_rows_look_back_four_weeks_and_forward_one(spark):
    n = 8
    names = ("open", "high", "low", "close", "volume", "temp_max", "precip", "et0", "pollination")
    values = {c: [float(100 * k + i) for i in range(n)] for k, c in enumerate(names, 1)}
    values["temp_max"][7] = None
    panel = series(spark, values, step=7).withColumnRenamed("trade_date", "week_end")
    rows = features.supervised_frame(panel).orderBy("week_end").collect()
    assert [r.close for r in rows] == [404.0, 405.0, 406.0]  # four lags before, a label after
    assert [r.label for r in rows] == [405.0, 406.0, 407.0]
    assert rows[0].target_week == DAY + dt.timedelta(35)
    assert [rows[0][f"close_lag_{k}"] for k in (1, 2, 3, 4)] == [403.0, 402.0, 401.0, 400.0]
    assert (rows[0].precip_lag_2, rows[0].et0_lag_1, rows[0].temp_max_lag_1) == (702.0, 803.0, 603.0)
    assert rows[0].hl_pct == pytest.approx(100 * (204 - 304) / 104)
    newest, = features.newest_rows(panel).collect()
    assert (newest.close, newest.label, newest.temp_max, newest.close_lag_1) == (407.0, None, None, 406.0)


def test_splits_by_position(spark):
    frame = series(spark, {"close": [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]}, step=7).withColumnRenamed("trade_date", "week_end")
    held = features.holdout_split(frame, test_size=2)
    assert column(held, "split", "week_end") == ["train"] * 4 + ["test"] * 2
    assert column(held, "pos", "week_end") == list(range(6))
    aligned = features.aligned_split(frame, k=2)
    assert column(aligned, "role", "week_end") == ["train"] * 3 + ["test_features"] * 2 + ["holdout_last"]
    assert column(aligned, "scored_week", "week_end") == [None] * 3 + [DAY + dt.timedelta(28), DAY + dt.timedelta(35), None]
    assert features.aligned_split(frame, k=5).count() == 0


def test_error_band_is_the_mean_absolute_error_of_the_symbol(spark):
    found = forest.error_band(series(spark, {"label": [1.0, 2.0], "prediction": [2.0, 5.0]}), ts="trade_date")
    assert [tuple(r)[2:] for r in found.orderBy("trade_date").collect()] == [(2.0, 0.0, 4.0), (5.0, 3.0, 7.0)]


def observations(spark, rows):
    return spark.createDataFrame([(1, DAY + dt.timedelta(day), *values) for day, *values in rows], "region_id int, obs_date date, "
        "temperature_2m_max double, temperature_2m_min double, precipitation_sum double, et0_fao_evapotranspiration double")
