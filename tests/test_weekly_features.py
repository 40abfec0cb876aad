"""The weekly feature table against its parts, pandas and its law on time."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import weekly_features as wf
from panelcast.operators.weekly import weekly_weather
from panelcast.plans import daily, weekly
from panelcast.sources import ingest
from panelcast.sources.tables import read_table


@pytest.fixture(scope="module")
def table(spark, small):
    return weekly.integrated_weekly_features(spark, small).orderBy("symbol", "week_end").toPandas()


def close_to(got, want):
    return np.allclose(got.astype(float), want.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_values_are_those_of_the_last_bar(spark, small, table):
    bars = daily.integrated_daily_features(spark, small).select(
        "symbol", "trade_date", "rsi_14", "macd", "sma_20", F.col("rv_20d").alias("volatility_20d"), "usd_brl", "vix_close",
        "cpi_yoy_pct", "cal_sin_week", "cal_cos_week").toPandas().sort_values("trade_date")
    bars["week_end"] = [d + dt.timedelta(-d.weekday() % 7) for d in bars["trade_date"]]
    want = bars.groupby(["symbol", "week_end"]).nth(-1).sort_values(["symbol", "week_end"]).reset_index(drop=True)
    assert list(want["week_end"]) == list(table["week_end"]) and list(want["symbol"]) == list(table["symbol"])
    for name in set(wf.FROM_LAST_BAR) - {"usd_rv_20d"}:
        assert close_to(table[name], want[name]), name
    rates = read_table(spark, small, "macro_daily").where("usd_brl IS NOT NULL").orderBy("obs_date").toPandas()
    rates["v"] = np.log(rates["usd_brl"] / rates["usd_brl"].shift()).rolling(20).std() * np.sqrt(252)
    found = [rates.loc[rates["obs_date"] <= d, "v"].iloc[-1:].sum(min_count=1) for d in want["trade_date"]]
    assert close_to(table["usd_rv_20d"], pd.Series(found)) and table["usd_rv_20d"].notna().any()


def test_weather_of_the_growing_time_and_labels(spark, small, table):
    context = {r.symbol: (r.region_id, wf.GROWTH_WEEKS.get(r.commodity)) for r in read_table(spark, small, "instruments").collect()}
    weather = {(r.region_id, r.week_end): r.precip for r in weekly_weather(ingest.load_clean_weather(spark, small)).collect()}
    assert any(weeks for _, weeks in context.values())
    want = [weather.get((region, week - dt.timedelta(weeks=weeks))) if weeks else None
            for (region, weeks), week in zip(map(context.get, table["symbol"]), table["week_end"])]
    assert close_to(table["precip_bio_lag"], pd.Series(want, dtype=float))
    for _, rows in table.groupby("symbol"):
        change = (rows["close"].shift(-1) / rows["close"] - 1).to_numpy()
        assert close_to(rows["target_reg"], pd.Series(np.clip(change, -0.3, 0.3)))
        n = len(rows)
        v, t = n * 70 // 100, n * 80 // 100
        assert list(rows["role"]) == ["train"] * (v - 1) + ["embargo"] + ["validation"] * (t - v - 1) + ["embargo"] + ["test"] * (n - t)


def test_the_future_changes_nothing(spark, small, table):
    end = dt.date(2024, 7, 1)  # a Monday
    bars = ingest.load_clean_bars(spark, small).where(F.col("trade_date") <= end)
    weather = ingest.load_clean_weather(spark, small).where(F.col("obs_date") <= end)
    instruments, regions, stages, rates, cpi = (
        read_table(spark, small, name) for name in ("instruments", "regions", "crop_stages", "macro_daily", "cpi_monthly"))
    early = wf.weekly_features(bars, weather, instruments, regions, stages, rates.where(F.col("obs_date") <= end),
                               cpi.where(F.col("ref_month") <= end)).orderBy("symbol", "week_end").toPandas()
    same = table[table["week_end"] <= end].reset_index(drop=True)
    assert len(early) == len(same) > 0
    for name in wf.COLUMNS[2:-4]:
        assert close_to(early[name], same[name]), name
