"""Validate raw deliveries and keep one current row per key.

Raw feeds resend rows, revise them later and deliver them late.  The current
row of a key is the valid delivery with the latest arrival time (ties to the
larger delivery id).  Every step is an aggregate with map-side combining, so
a resend storm or a hot key costs a partial aggregate, never a group that has
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null, norm_symbol, symbol_root
from panelcast.session import materialize
from panelcast.sources.tables import read_table
from panelcast.sources import versioned

BAR_PRICES = ["open", "high", "low", "close"]
BAR_KEEP = ["open", "high", "low", "close", "volume", "open_interest", "feed", "received_at", "bar_id"]
BAR_COLUMNS = ["symbol", "trade_date"] + BAR_KEEP + ["revisions"]

WEATHER_KEEP = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum",
                "et0_fao_evapotranspiration", "relative_humidity_mean", "station_count",
                "source", "loaded_at", "obs_id"]
WEATHER_COLUMNS = ["region_id", "obs_date"] + WEATHER_KEEP + ["deliveries"]


# ---------------------------------------------------------------- price bars

def bar_reject_reason(symbol_known: Column) -> Column:
    """The first failed validation rule of a raw bar, NULL when it passes.

    Expects NaN prices already turned into NULL."""
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    return (F.when(~symbol_known, F.lit("unknown_symbol"))
            .when(close.isNull(), F.lit("missing_close"))
            .when(close <= 0, F.lit("nonpositive_close"))
            .when(high.isNotNull() & low.isNotNull() & (high < low), F.lit("high_below_low")))


def checked_bars(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw bars with NaN prices as NULL, the normalized symbol in
    ``symbol_n`` and the first failed rule in ``reason``."""
    known = instruments.select(F.col("symbol").alias("_known_symbol")).dropDuplicates()
    bars = raw.withColumns({c: nan_to_null(c) for c in BAR_PRICES}) \
              .withColumn("symbol_n", norm_symbol("symbol"))
    bars = bars.join(known, bars["symbol_n"] == known["_known_symbol"], "left")
    return bars.withColumn("reason", bar_reject_reason(F.col("_known_symbol").isNotNull())) \
               .drop("_known_symbol")


def quarantine_bars(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every distinct rejected raw row with the first failed rule."""
    return (checked_bars(raw, instruments)
            .where(F.col("reason").isNotNull())
            .select("bar_id", "symbol", "trade_date", "received_at", "reason")
            .dropDuplicates())


def bar_state(valid: DataFrame) -> DataFrame:
    """Per (symbol, trade_date): the current row and the set of valid ids.

    ``valid`` has the normalized symbol in ``symbol``.  The result can be
    reduced again with more deliveries (see :func:`merge_bar_state`)."""
    return (valid.groupBy("symbol", "trade_date")
            .agg(F.max_by(F.struct(*BAR_KEEP), F.struct("received_at", "bar_id")).alias("k"),
                 F.collect_set("bar_id").alias("bar_ids"))
            .select("symbol", "trade_date", *[F.col(f"k.{c}").alias(c) for c in BAR_KEEP], "bar_ids"))


def merge_bar_state(state: DataFrame) -> DataFrame:
    """Reduce a union of bar states (and/or deliveries) to one row per key."""
    return (state.groupBy("symbol", "trade_date")
            .agg(F.max_by(F.struct(*BAR_KEEP), F.struct("received_at", "bar_id")).alias("k"),
                 F.array_distinct(F.flatten(F.collect_list("bar_ids"))).alias("bar_ids"))
            .select("symbol", "trade_date", *[F.col(f"k.{c}").alias(c) for c in BAR_KEEP], "bar_ids"))


def bars_from_state(state: DataFrame) -> DataFrame:
    return state.select("symbol", "trade_date", *BAR_KEEP,
                        F.array_size("bar_ids").cast("int").alias("revisions"))


def valid_bars(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Valid raw deliveries with the normalized symbol in ``symbol``."""
    return (checked_bars(raw, instruments)
            .where(F.col("reason").isNull())
            .withColumn("symbol", F.col("symbol_n"))
            .drop("symbol_n", "reason"))


def clean_bars(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """One current valid bar per (symbol, trade_date) with its revision count."""
    return bars_from_state(bar_state(valid_bars(raw, instruments)))


def load_clean_bars(spark, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "price_bars"), read_table(spark, root, "instruments"))


# ------------------------------------------------------------------- weather

def weather_state(rows: DataFrame) -> DataFrame:
    """Per (region_id, obs_date): the latest load and the set of delivery ids."""
    return (rows.groupBy("region_id", "obs_date")
            .agg(F.max_by(F.struct(*WEATHER_KEEP), F.struct("loaded_at", "obs_id")).alias("k"),
                 F.collect_set("obs_id").alias("obs_ids"))
            .select("region_id", "obs_date", *[F.col(f"k.{c}").alias(c) for c in WEATHER_KEEP],
                    "obs_ids"))


def merge_weather_state(state: DataFrame) -> DataFrame:
    return (state.groupBy("region_id", "obs_date")
            .agg(F.max_by(F.struct(*WEATHER_KEEP), F.struct("loaded_at", "obs_id")).alias("k"),
                 F.array_distinct(F.flatten(F.collect_list("obs_ids"))).alias("obs_ids"))
            .select("region_id", "obs_date", *[F.col(f"k.{c}").alias(c) for c in WEATHER_KEEP],
                    "obs_ids"))


def weather_from_state(state: DataFrame) -> DataFrame:
    """Observations with delivery counts; a negative precipitation becomes NULL."""
    out = state.select("region_id", "obs_date", *WEATHER_KEEP,
                       F.array_size("obs_ids").cast("int").alias("deliveries"))
    return out.withColumn("precipitation_sum",
                          F.when(F.col("precipitation_sum") < 0, F.lit(None).cast("double"))
                          .otherwise(F.col("precipitation_sum")))


def known_region_rows(raw: DataFrame, regions: DataFrame) -> DataFrame:
    return raw.join(regions.select("region_id").dropDuplicates(), "region_id", "left_semi")


def clean_weather(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """One current observation per (region_id, obs_date).

    Rows of unknown regions are dropped (see :func:`quarantine_weather`);
    a negative precipitation in the kept row becomes NULL."""
    return weather_from_state(weather_state(known_region_rows(raw, regions)))


def quarantine_weather(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct raw weather rows whose region is unknown."""
    known = regions.select("region_id").dropDuplicates()
    return raw.join(known, "region_id", "left_anti").dropDuplicates() \
              .withColumn("reason", F.lit("unknown_region"))


def load_clean_weather(spark, root: str) -> DataFrame:
    return clean_weather(read_table(spark, root, "weather_daily"), read_table(spark, root, "regions"))


# ------------------------------------------------------------------- tables

def _merge_into(spark, incoming: DataFrame, merge, ids: str, table: str, by: str, partition: Column) -> list:
    """Reduce new state together with the stored state of the partitions it falls in, and write those
    that change."""
    incoming = materialize(incoming.withColumn(by, partition))
    touched = [r[0] for r in incoming.select(by).distinct().collect()]  # roots or years, a few dozen
    stored = versioned.read_partitions(spark, table)
    if stored is not None:
        stored = stored.where(F.col(by).isin(touched))
        incoming = stored.unionByName(incoming)
    merged = merge(incoming.drop(by)).withColumn(ids, F.array_sort(ids)).withColumn(by, partition)
    return versioned.write_changed(spark, merged, stored, table, by)


def merge_bars(spark, raw: DataFrame, instruments: DataFrame, table: str) -> list:
    """Merge deliveries into a bars table that is partitioned by symbol root; returns the roots
    written.  Applying a delivery again writes nothing."""
    return _merge_into(spark, bar_state(valid_bars(raw, instruments)), merge_bar_state, "bar_ids", table,
                       "root", symbol_root("symbol"))


def merge_weather(spark, raw: DataFrame, regions: DataFrame, table: str) -> list:
    """Merge a weather load into a table that is partitioned by year; returns the years written."""
    return _merge_into(spark, weather_state(known_region_rows(raw, regions)), merge_weather_state, "obs_ids", table,
                       "year", F.year("obs_date"))


def set_aside(spark, rejected: DataFrame, table: str) -> list:
    """Add rejected rows to a quarantine table that is partitioned by reason, each of them once."""
    rejected = materialize(rejected)
    stored = versioned.read_partitions(spark, table)
    if stored is not None:
        stored = stored.where(F.col("reason").isin([r[0] for r in rejected.select("reason").distinct().collect()]))
        rejected = stored.unionByName(rejected).distinct()
    return versioned.write_changed(spark, rejected, stored, table, "reason")


def _rows(spark, table: str, empty: DataFrame) -> DataFrame:
    stored = versioned.read_partitions(spark, table)
    return empty.limit(0) if stored is None else stored.select(*empty.columns)


def stored_bars(spark, table: str, raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """The rows of a bars table, with the columns that deliveries like ``raw`` give."""
    return _rows(spark, table, bar_state(valid_bars(raw, instruments)).withColumn("root", symbol_root("symbol")))


def stored_weather(spark, table: str, raw: DataFrame, regions: DataFrame) -> DataFrame:
    return _rows(spark, table, weather_state(known_region_rows(raw, regions)).withColumn("year", F.year("obs_date")))
