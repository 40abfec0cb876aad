"""Weekly bars, weekly regional weather and the crop-stage flag.

Weeks end on Monday: a date belongs to the week whose Monday is on or after
it.  Bars are rolled up per (symbol, week) and weather per (region, week)
before they meet, so the join moves weekly rows, not daily ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import in_md_range, month_day, week_end

WEEKLY_BAR_COLUMNS = ["symbol", "week_end", "open", "high", "low", "close", "volume", "n_days"]
PANEL_COLUMNS = WEEKLY_BAR_COLUMNS + ["temp_max", "precip", "et0", "dry_spell", "pollination"]


def weekly_bars(bars: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Daily bars to weekly: open of the earliest day, max high, min low,
    close of the latest day, sum of volumes, number of bars."""
    return (bars.withColumn("week_end", week_end(date_col))
            .groupBy("symbol", "week_end")
            .agg(F.min_by("open", date_col).alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", date_col).alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("n_days")))


# Weekly weather is summed in exact decimal arithmetic: a floating-point sum
# depends on the order in which the shuffle delivers the days, and a week
# whose mean lies on a bucket edge would change buckets from run to run.
EXACT = "decimal(24,8)"


def exact_avg(c: str):
    return F.avg(F.col(c).cast(EXACT)).cast("double")


def exact_sum(c: str):
    return F.sum(F.col(c).cast(EXACT)).cast("double")


def weekly_weather(weather: DataFrame) -> DataFrame:
    """Per (region, week): mean max temperature, rain total, mean ET0 and
    days without rain; NULL values are skipped.  Values are rounded to 8
    decimals and summed exactly, so the result does not depend on row order."""
    return (weather.withColumn("week_end", week_end("obs_date"))
            .groupBy("region_id", "week_end")
            .agg(exact_avg("temperature_2m_max").alias("temp_max"),
                 exact_sum("precipitation_sum").alias("precip"),
                 exact_avg("et0_fao_evapotranspiration").alias("et0"),
                 F.count_if(F.col("precipitation_sum") == 0).cast("int").alias("dry_spell")))


def stage_ranges(crop_stages: DataFrame, stages=("pollination", "flowering")) -> DataFrame:
    """Per (crop, hemisphere): month-day ranges of the given stages.

    The crop calendar is a fixed-size table, so the result is broadcast."""
    ranges = (crop_stages.where(F.col("stage").isin(*stages))
              .groupBy(F.col("crop").alias("_stage_crop"), F.col("hemisphere").alias("_stage_hemi"))
              .agg(F.collect_list(F.struct(
                  (F.col("start_month") * 100 + F.col("start_day")).alias("s"),
                  (F.col("end_month") * 100 + F.col("end_day")).alias("e"))).alias("ranges")))
    return F.broadcast(ranges)


def symbol_context(instruments: DataFrame, regions: DataFrame) -> DataFrame:
    """symbol → region, commodity and hemisphere."""
    return (instruments.select("symbol", "region_id", "commodity")
            .join(regions.select("region_id", "hemisphere"), "region_id", "left"))


def stage_flag(date_col: str, ranges_col: str = "ranges"):
    md = month_day(date_col)
    return F.when(F.exists(F.coalesce(F.col(ranges_col), F.array()),
                           lambda r: in_md_range(md, r["s"], r["e"])), 1).otherwise(0)


def weekly_panel(bars: DataFrame, weather: DataFrame, instruments: DataFrame,
                 regions: DataFrame, crop_stages: DataFrame) -> DataFrame:
    """Weekly bars of each symbol with its region's weekly weather and the
    pollination/flowering flag of its commodity and hemisphere."""
    wk = weekly_bars(bars)
    ctx = symbol_context(instruments, regions)
    ww = weekly_weather(weather)
    ranges = stage_ranges(crop_stages)
    out = (wk.join(ctx, "symbol", "left")
           .join(ww, ["region_id", "week_end"], "left")
           .join(ranges, (F.col("commodity") == F.col("_stage_crop")) &
                 (F.col("hemisphere") == F.col("_stage_hemi")), "left"))
    return out.select(*WEEKLY_BAR_COLUMNS, "temp_max", "precip", "et0", "dry_spell",
                      stage_flag("week_end").alias("pollination"))


def panel_as_known(bars: DataFrame, weather: DataFrame, instruments: DataFrame) -> DataFrame:
    """Weekly bars and weather from what had arrived when each week ended.

    ``bars`` are valid deliveries with ``received_at`` and ``weather`` deliveries with ``loaded_at``.
    Only those that arrived by the end of the week's Monday count, the latest of a day among them;
    ``final_close`` comes from all deliveries.  A week whose bars all came later has n_days 0."""
    monday = F.date_add(F.col("week_end"), 1).cast("timestamp")
    bars = bars.withColumn("week_end", week_end("trade_date")).withColumn("known", F.col("received_at") < monday)
    values = "max_by(struct(open, high, low, close, volume), struct(received_at, bar_id))"
    days = bars.groupBy("symbol", "week_end", "trade_date").agg(
        F.expr(f"{values} FILTER (WHERE known)").alias("as_then"), F.expr("max_by(close, struct(received_at, bar_id))").alias("close"))
    weeks = days.groupBy("symbol", "week_end").agg(
        F.expr("min_by(as_then.open, trade_date) FILTER (WHERE as_then IS NOT NULL)").alias("open"),
        F.max("as_then.high").alias("high"), F.min("as_then.low").alias("low"),
        F.expr("max_by(as_then.close, trade_date) FILTER (WHERE as_then IS NOT NULL)").alias("close"),
        F.sum("as_then.volume").alias("volume"), F.count("as_then").cast("int").alias("n_days"),
        F.max_by("close", "trade_date").alias("final_close"))

    weather = weather.withColumn("week_end", week_end("obs_date")).where(F.col("loaded_at") < monday)
    latest = weather.groupBy("region_id", "obs_date").agg(F.max_by(
        F.struct("temperature_2m_max", F.when(F.col("precipitation_sum") >= 0, F.col("precipitation_sum")).alias("precipitation_sum"),
                 "et0_fao_evapotranspiration"), F.struct("loaded_at", "obs_id")).alias("k")).select("region_id", "obs_date", "k.*")
    known = weekly_weather(latest).withColumn("dry_spell", F.when(F.col("precip").isNotNull(), F.col("dry_spell")))
    return (weeks.join(instruments.select("symbol", "region_id"), "symbol", "left")
            .join(known, ["region_id", "week_end"], "left")
            .select(*WEEKLY_BAR_COLUMNS, "temp_max", "precip", "et0", "dry_spell", "final_close"))
