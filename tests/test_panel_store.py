"""Stored tables under new loads, and the panel as it was known at the time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcast.operators.weekly import PANEL_COLUMNS
from panelcast.plans import panel_store, weekly
from panelcast.sources.tables import read_table


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, small):
    """The raw tables of a few symbols of three roots."""
    names = ("price_bars", "weather_daily", "instruments", "regions", "crop_stages")
    bars, weather, instruments, regions, stages = (read_table(spark, small, n) for n in names)
    some = instruments.groupBy("root").agg(F.min("symbol").alias("symbol")).orderBy("root").limit(3)
    some = [r.symbol for r in some.collect()]
    return bars.where(F.upper(F.trim("symbol")).isin(some)).persist(), weather.persist(), instruments, regions, stages


def test_a_first_load_without_rows(spark, tables, workdir):
    bars, weather, *rest = tables
    assert not any(panel_store.apply_load(spark, workdir, bars.limit(0), weather.limit(0), *rest).values())
    assert panel_store.apply_load(spark, workdir, bars, weather.limit(0), *rest)["weekly_panel"]


def test_later_deliveries_change_the_final_close_only(spark):
    """Deliveries made up for the test: (id, day, close, arrival)."""
    at = lambda text: dt.datetime.fromisoformat(text)
    given = [(1, "2024-03-05", 10.0, "2024-03-05 20:00"), (2, "2024-03-06", 11.0, "2024-03-06 20:00"),
             (3, "2024-03-06", 12.0, "2024-03-11 23:59"), (4, "2024-03-06", 13.0, "2024-03-12 00:00"),
             (5, "2024-03-07", 14.0, "2024-03-20 00:00"), (6, "2024-03-13", 15.0, "2024-04-01 00:00")]
    bars = spark.createDataFrame([(i, "A", dt.date.fromisoformat(d), c, c + 1, c - 1, c, 5, at(t)) for i, d, c, t in given],
                                 "bar_id long, symbol string, trade_date date, open double, high double, low double, close double, volume long, received_at timestamp")
    weather = spark.createDataFrame(
        [(1, 7, dt.date(2024, 3, 5), 20.0, 0.0, None, at("2024-03-06 00:00")), (2, 7, dt.date(2024, 3, 5), 30.0, 1.0, 1.0, at("2024-03-12 00:00")),
         (3, 7, dt.date(2024, 3, 6), 22.0, None, None, at("2024-03-07 00:00"))],
        "obs_id long, region_id long, obs_date date, temperature_2m_max double, precipitation_sum double, et0_fao_evapotranspiration double, loaded_at timestamp")
    instruments = spark.createDataFrame([("A", 7)], "symbol string, region_id long")
    got = rows(weekly.panel_as_known(bars.union(bars), weather, instruments))
    assert got == [("A", dt.date(2024, 3, 11), 10.0, 13.0, 9.0, 12.0, 10, 2, 21.0, 0.0, None, 1, 14.0),
                   ("A", dt.date(2024, 3, 18), None, None, None, None, None, 0, None, None, None, None, 15.0)]


def test_the_panel_as_known_has_a_row_for_each_panel_row(spark, small):
    known = weekly.weekly_panel_as_known(spark, small).select("symbol", "week_end", F.col("final_close").alias("close"))
    assert rows(known) == rows(weekly.weekly_panel(spark, small).select("symbol", "week_end", "close"))
