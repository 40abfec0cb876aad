"""The weekly feature table for forecasting models: each week with its weather, indicators, macro
values and labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import week_end
from panelcast.operators import calendar, indicators, macro
from panelcast.operators.weekly import PANEL_COLUMNS, symbol_context, weekly_panel, weekly_weather

# Weeks between the weather that shapes a harvest and its effect on the price.
GROWTH_WEEKS = {"coffee": 34, "corn": 9}
FROM_PANEL = ["symbol", "week_end", "close", "temp_max", "precip", "et0", "dry_spell", "pollination"]
FROM_LAST_BAR = ["rsi_14", "macd", "sma_20", "volatility_20d", "usd_brl", "usd_rv_20d", "vix_close", "cpi_yoy_pct",
                 "cal_sin_week", "cal_cos_week"]
COLUMNS = [*FROM_PANEL, *FROM_LAST_BAR, "temp_bio_lag", "precip_bio_lag", "target_binary", "target_multiclass", "target_reg", "role"]


def last_bars(bars: DataFrame) -> DataFrame:
    """Each week's latest bar with its trailing mean and volatility, in one window pass."""
    w = indicators.bar_window()
    returns = F.when((F.col("close") > 0) & (F.lag("close").over(w) > 0), F.log(F.col("close") / F.lag("close").over(w)))
    found = bars.withColumns({"_return": returns, "_next": F.lead("trade_date").over(w), "week_end": week_end("trade_date")}).withColumns({
        "sma_20": indicators.full_frame(F.avg("close"), "close", w, 20),
        "volatility_20d": indicators.full_frame(F.stddev_samp("_return"), "_return", w, 20) * math.sqrt(indicators.TRADING_DAYS)})
    return found.where(F.col("_next").isNull() | (F.col("_next") > F.col("week_end"))).drop("_return", "_next")


def currency_volatility(daily: DataFrame) -> DataFrame:
    """Annualized deviation of the last 20 log returns of the exchange rate, per day that has a rate.
    ``daily`` has a row per calendar day at most, so its single ordered window stays small."""
    w = Window.orderBy("obs_date")
    returns = daily.where("usd_brl IS NOT NULL").withColumn("_return", F.log(F.col("usd_brl") / F.lag("usd_brl").over(w)))
    return returns.select("obs_date", (indicators.full_frame(F.stddev_samp("_return"), "_return", w, 20)
                                       * math.sqrt(indicators.TRADING_DAYS)).alias("usd_rv_20d"))


def weekly_features(bars: DataFrame, weather: DataFrame, instruments: DataFrame, regions: DataFrame,
                    crop_stages: DataFrame, daily_macro: DataFrame, cpi: DataFrame) -> DataFrame:
    """One row per symbol and week with a bar.

    Indicators, macro and calendar values are those of the week's latest bar.  The _bio_lag columns
    hold the region's weather ``GROWTH_WEEKS`` earlier, NULL for other commodities.  Labels look at the
    next row's close; nothing else is dated after the week's end.  The last row before a change of role
    is left to the embargo, since its label reaches into the next role."""
    context = symbol_context(instruments, regions)
    latest = last_bars(bars)
    dates = macro.distinct_dates(latest)
    rates = macro.as_of_values(dates, currency_volatility(daily_macro), "obs_date", ["usd_rv_20d"]).withColumnRenamed("_d", "trade_date")
    day = ["symbol", "trade_date"]
    last = (latest.select(*day, "week_end", "sma_20", "volatility_20d")
            .join(indicators.recursive_indicators(bars).select(*day, "rsi_14", "macd"), day)
            .join(macro.macro_asof_features(latest, daily_macro, cpi).select(*day, "usd_brl", "vix_close", "cpi_yoy_pct"), day)
            .join(calendar.calendar_features(latest.join(context, "symbol", "left"), crop_stages).select(*day, "cal_sin_week", "cal_cos_week"), day)
            .join(rates, "trade_date", "left").select("symbol", "week_end", *FROM_LAST_BAR))

    weeks = F.create_map(*[F.lit(v) for pair in GROWTH_WEEKS.items() for v in pair])
    grown = context.select("symbol", "region_id", F.try_element_at(weeks, F.col("commodity")).alias("_weeks")).where("_weeks IS NOT NULL")
    earlier = grown.join(weekly_weather(weather), "region_id").select(
        "symbol", F.date_add("week_end", 7 * F.col("_weeks")).alias("week_end"),
        F.col("temp_max").alias("temp_bio_lag"), F.col("precip").alias("precip_bio_lag"))

    week = ["symbol", "week_end"]
    panel = weekly_panel(bars, weather, instruments, regions, crop_stages).select(*PANEL_COLUMNS)
    labels = indicators.direction_labels(panel, ts="week_end", horizon=1)
    return (indicators.embargo_roles(panel, ts="week_end", horizon=1).join(last, week).join(labels, week)
            .join(earlier, week, "left").select(*COLUMNS))
