"""The weekly panel as stored tables that follow new loads of bars and weather.

A store is a folder with the tables ``bars`` (partitioned by symbol root), ``weather`` (by year),
``weekly_panel`` (by symbol root) and the quarantines ``rejected_bars`` and ``rejected_weather``.
A load is merged into bars and weather, and only the weeks in which it holds deliveries are computed
again.  Partitions that stay the same keep their files, and nothing is overwritten, so readers are
not disturbed.  A load that was stopped is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import norm_symbol, symbol_root, week_end
from panelcast.operators.weekly import PANEL_COLUMNS, weekly_panel as build_panel
from panelcast.session import materialize, scratch_path
from panelcast.sources import ingest, versioned
from panelcast.sources.tables import read_table

CUTOFF = "2025-01-01T00:00:00Z"


def touched_weeks(bars: DataFrame, weather: DataFrame, instruments: DataFrame) -> DataFrame:
    """The (symbol, week_end) in which a load holds any delivery, valid or not, for the symbol or for
    its growing region."""
    own = bars.select(norm_symbol("symbol").alias("symbol"), week_end("trade_date").alias("week_end")).distinct()
    regional = weather.select("region_id", week_end("obs_date").alias("week_end")).distinct()
    shared = instruments.select("symbol", "region_id").join(regional, "region_id").select("symbol", "week_end")
    return own.union(shared).where("week_end IS NOT NULL").distinct()


def apply_load(spark: SparkSession, store: str, bars: DataFrame, weather: DataFrame, instruments: DataFrame,
               regions: DataFrame, crop_stages: DataFrame) -> dict[str, list]:
    """Bring the tables of ``store`` up to date with a load of raw bars and weather.

    Returns the partitions written per table; a load that was applied before writes none."""
    written = {
        "rejected_bars": ingest.set_aside(spark, ingest.quarantine_bars(bars, instruments), f"{store}/rejected_bars"),
        "rejected_weather": ingest.set_aside(spark, ingest.quarantine_weather(weather, regions), f"{store}/rejected_weather"),
        "bars": ingest.merge_bars(spark, bars, instruments, f"{store}/bars"),
        "weather": ingest.merge_weather(spark, weather, regions, f"{store}/weather"),
    }
    touched = materialize(touched_weeks(bars, weather, instruments))
    roots = [r[0] for r in touched.select(symbol_root("symbol")).distinct().collect()]  # a few dozen
    years = [r[0] for r in touched.select(F.explode(F.array(F.year("week_end"), F.year(F.date_sub("week_end", 6))))).distinct().collect()]
    days = ingest.stored_bars(spark, f"{store}/bars", bars, instruments).where(F.col("root").isin(roots))
    days = days.withColumn("week_end", week_end("trade_date")).join(touched, ["symbol", "week_end"], "left_semi").drop("week_end")
    climate = ingest.stored_weather(spark, f"{store}/weather", weather, regions).where(F.col("year").isin(years))
    fresh = build_panel(days, ingest.weather_from_state(climate), instruments, regions, crop_stages).select(*PANEL_COLUMNS)

    panel = versioned.read_partitions(spark, f"{store}/weekly_panel")
    if panel is not None:
        panel = panel.where(F.col("root").isin(roots))
        fresh = fresh.unionByName(panel.select(*PANEL_COLUMNS).join(touched, ["symbol", "week_end"], "left_anti"))
    written["weekly_panel"] = versioned.write_changed(spark, fresh.withColumn("root", symbol_root("symbol")), panel,
                                                      f"{store}/weekly_panel", "root")
    return written


def weekly_panel_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored weekly panel after two loads: what arrived before 2025, and the rest.  ``touched``
    marks the weeks in which the second load holds deliveries."""
    store = store or scratch_path(spark, "panel-store")
    bars, weather = read_table(spark, root, "price_bars"), read_table(spark, root, "weather_daily")
    instruments, regions, stages = (read_table(spark, root, t) for t in ("instruments", "regions", "crop_stages"))
    early = lambda c: F.col(c) < F.lit(CUTOFF).cast("timestamp")
    apply_load(spark, store, bars.where(early("received_at")), weather.where(early("loaded_at")), instruments, regions, stages)
    late = bars.where(~early("received_at")), weather.where(~early("loaded_at"))
    apply_load(spark, store, *late, instruments, regions, stages)
    panel = versioned.read_partitions(spark, f"{store}/weekly_panel")
    if panel is None:
        panel = build_panel(ingest.clean_bars(bars, instruments), ingest.clean_weather(weather, regions), instruments, regions, stages)
    marks = touched_weeks(*late, instruments).withColumn("touched", F.lit(True))
    return panel.join(marks, ["symbol", "week_end"], "left").select(*PANEL_COLUMNS, F.coalesce("touched", F.lit(False)).alias("touched"))
