"""Explicit schemas of the raw feeds.  Reading with these never infers types."""

from pyspark.sql import types as T

PRICE_BARS = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("open_interest", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("root", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("price_unit", T.StringType()),
    T.StructField("contract_size", T.DoubleType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("description", T.StringType()),
])

REGIONS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("hemisphere", T.StringType()),
    T.StructField("crop", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("harvested_area_ha", T.DoubleType()),
])

WEATHER_DAILY = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("temperature_2m_max", T.DoubleType()),
    T.StructField("temperature_2m_min", T.DoubleType()),
    T.StructField("precipitation_sum", T.DoubleType()),
    T.StructField("et0_fao_evapotranspiration", T.DoubleType()),
    T.StructField("relative_humidity_mean", T.DoubleType()),
    T.StructField("station_count", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MACRO_DAILY = T.StructType([
    T.StructField("obs_date", T.DateType()),
    T.StructField("usd_brl", T.DoubleType()),
    T.StructField("vix_close", T.DoubleType()),
])

CPI_MONTHLY = T.StructType([
    T.StructField("ref_month", T.DateType()),
    T.StructField("cpi_index", T.DoubleType()),
])

CROP_STAGES = T.StructType([
    T.StructField("stage_id", T.LongType()),
    T.StructField("crop", T.StringType()),
    T.StructField("hemisphere", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("start_month", T.IntegerType()),
    T.StructField("start_day", T.IntegerType()),
    T.StructField("end_month", T.IntegerType()),
    T.StructField("end_day", T.IntegerType()),
])

FUTURES_CONTRACTS = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("root", T.StringType()),
    T.StructField("delivery_month", T.DateType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("expires_on", T.DateType()),
])

CONTRACT_SETTLEMENTS = T.StructType([
    T.StructField("settlement_id", T.LongType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("open_interest", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS = {
    "price_bars": PRICE_BARS,
    "instruments": INSTRUMENTS,
    "regions": REGIONS,
    "weather_daily": WEATHER_DAILY,
    "macro_daily": MACRO_DAILY,
    "cpi_monthly": CPI_MONTHLY,
    "crop_stages": CROP_STAGES,
    "futures_contracts": FUTURES_CONTRACTS,
    "contract_settlements": CONTRACT_SETTLEMENTS,
}

# Tables whose size does not grow with the data; safe to broadcast.
FIXED_SIZE = {"macro_daily", "cpi_monthly", "crop_stages"}

BAR_NUMERIC = ["open", "high", "low", "close", "volume", "open_interest"]
BAR_VALUE_COLUMNS = [f.name for f in PRICE_BARS.fields if f.name != "symbol"]
