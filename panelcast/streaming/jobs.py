"""Streaming jobs over the raw bar deliveries.

Each job takes the data folder, an output folder (a fresh one under the
session's checkpoint root by default) and optionally a file limit per
micro-batch.  It processes everything available, stops, and returns the
current result read back from its table.  Running it again with the same
``out_dir`` resumes from the checkpoint: files already processed are not
read again, and only new files change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import norm_symbol, week_end
from panelcast.operators import profile as prof
from panelcast.operators.weekly import weekly_bars
from panelcast.plans import profiling
from panelcast.session import scratch_path
from panelcast.sources import ingest
from panelcast.sources.tables import read_table
from panelcast.streaming.sinks import (batch_log_writer, checkpoint_of, read_batches, read_current,
                                       run_available)
from panelcast.streaming.sources import table_stream

# A delivery more than this many days after the end of its trading day no
# longer changes the weekly bars.
WEEKLY_LATE_DAYS = 35


def _with_symbol(raw: DataFrame) -> DataFrame:
    return raw.withColumnRenamed("symbol", "raw_symbol").withColumn("symbol", norm_symbol("raw_symbol"))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


# ------------------------------------------------------------- profiles

PROFILE_SCHEMA = "symbol string, rows bigint, cells bigint, missing bigint"


def stream_profile(spark: SparkSession, root: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows, cells (rows x 10) and missing cells (NULL or NaN) per
    normalized symbol over every delivery, repeats included."""
    out = _out(spark, out_dir, "stream-profile")
    raw = _with_symbol(table_stream(spark, root, "price_bars", max_files_per_trigger))
    cols = profiling.VALUE_COLUMNS
    counts = prof.missing_counts(raw, ["symbol"], cols).select(
        "symbol", "rows", (F.col("rows") * len(cols)).alias("cells"), "missing")
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{out}/profile", ["symbol"])),
                  checkpoint_of(out, "profile"))
    return read_current(spark, f"{out}/profile", ["symbol"], PROFILE_SCHEMA)


def stream_duplicates(spark: SparkSession, root: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per symbol: rows, and rows that repeat an identical earlier row (all
    eleven delivered columns, NULLs equal).  State holds one count per
    distinct row, so the answer is exact for any batching."""
    out = _out(spark, out_dir, "stream-duplicates")
    raw = _with_symbol(table_stream(spark, root, "price_bars", max_files_per_trigger))
    row_cols = ["raw_symbol" if c == "symbol" else c for c in profiling.RAW_COLUMNS]
    per_row = raw.groupBy("symbol", *row_cols).agg(F.count(F.lit(1)).alias("copies"))
    run_available(per_row.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{out}/rows", ["symbol", *row_cols])),
                  checkpoint_of(out, "rows"))
    fields = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    schema = ", ".join(f"{c} {fields[c]}" for c in ["symbol", *row_cols]) + ", copies bigint"
    current = read_current(spark, f"{out}/rows", ["symbol", *row_cols], schema)
    return current.groupBy("symbol").agg(F.sum("copies").alias("rows"),
                                         (F.sum("copies") - F.count(F.lit(1))).alias("repeats"))


def stream_cardinality(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running exact count of distinct non-null feed names per symbol."""
    out = _out(spark, out_dir, "stream-cardinality")
    raw = _with_symbol(table_stream(spark, root, "price_bars", max_files_per_trigger))
    distinct = raw.where(F.col("feed").isNotNull()).select("symbol", "feed").dropDuplicates(["symbol", "feed"])
    counts = distinct.groupBy("symbol").agg(F.count(F.lit(1)).alias("distinct_feeds"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{out}/feeds", ["symbol"])),
                  checkpoint_of(out, "feeds"))
    return read_current(spark, f"{out}/feeds", ["symbol"], "symbol string, distinct_feeds bigint")


CHUNK_SCHEMA = ("symbol string, rows bigint, outliers bigint, weight bigint, "
                "avg_correlation double")


def stream_chunk_quality(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each micro-batch is a chunk: its outliers (fences from the chunk's own
    quartiles) and its mean absolute correlation per symbol are logged, and
    the running totals merge all chunks so far (outlier share of numeric
    cells; correlations weighted by complete rows - 1)."""
    out = _out(spark, out_dir, "stream-chunks")
    raw = _with_symbol(table_stream(spark, root, "price_bars", max_files_per_trigger))
    cols = profiling.NUMERIC
    log = batch_log_writer(f"{out}/chunks")

    def per_chunk(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_chunk", F.lit(batch_id)).persist()
        try:
            log(prof.chunk_partials(batch, ["symbol"], cols, "_chunk").drop("_chunk"), batch_id)
        finally:
            batch.unpersist()

    run_available(raw.writeStream.foreachBatch(per_chunk), checkpoint_of(out, "chunks"))
    partials = read_batches(spark, f"{out}/chunks", CHUNK_SCHEMA)
    return prof.merge_chunk_partials(partials, ["symbol"], len(cols))


# ----------------------------------------------------------- bar upserts

BAR_STATE_SCHEMA = ("symbol string, trade_date date, open double, high double, low double, "
                    "close double, volume bigint, open_interest bigint, feed string, "
                    "received_at timestamp, bar_id bigint, bar_ids array<bigint>")


def bars_upsert_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the clean bars table current from the delivery stream.

    Valid deliveries update a per (symbol, trade_date) aggregate in the
    state store: the row with the latest arrival (ties to the larger id)
    and the set of valid ids.  Every micro-batch writes the new value of
    each key it touched to the bars log; rejected deliveries go to a
    quarantine folder through the exactly-once file sink.  The current
    table equals the batch ingest for any batching and across restarts."""
    out = _out(spark, out_dir, "bars-upsert")
    raw = table_stream(spark, root, "price_bars", max_files_per_trigger)
    instruments = read_table(spark, root, "instruments")
    checked = ingest.checked_bars(raw, instruments)
    valid = checked.where(F.col("reason").isNull()).withColumn("symbol", F.col("symbol_n")) \
        .drop("symbol_n", "reason")
    state = ingest.bar_state(valid)
    log = batch_log_writer(f"{out}/bars", ["symbol", "trade_date"])
    run_available(state.writeStream.outputMode("update").foreachBatch(log), checkpoint_of(out, "bars"))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "bar_id", "symbol", "trade_date", "received_at", "reason")
    run_available(rejected.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out}/quarantine"), checkpoint_of(out, "quarantine"))
    current = read_current(spark, f"{out}/bars", ["symbol", "trade_date"], BAR_STATE_SCHEMA)
    return ingest.bars_from_state(current)


# ----------------------------------------------------------- weekly bars

WEEK_SCHEMA = ("symbol string, week_end date, open double, high double, low double, close double, "
               "volume bigint, n_days int")


def weekly_bars_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly bars per symbol (week ending Monday) kept current from the
    delivery stream.  Deliveries are validated as in the batch ingest; one
    arriving more than 35 days after the end of its trading day is ignored.
    Per (symbol, week) the state holds the current delivery of each of the
    seven days, so a correction replaces the day's bar instead of adding to
    it.  No week is ever closed: files may come in any order, and a backfill
    still reaches its week.  Updated weeks are written to the weekly table."""
    out = _out(spark, out_dir, "weekly-stream")
    raw = table_stream(spark, root, "price_bars", max_files_per_trigger)
    instruments = read_table(spark, root, "instruments")
    deadline = F.timestamp_add("DAY", F.lit(1 + WEEKLY_LATE_DAYS), F.col("trade_date").cast("timestamp"))
    valid = (ingest.valid_bars(raw, instruments).where(F.col("received_at") <= deadline)
             .withColumn("week_end", week_end("trade_date")))
    bar = F.struct("trade_date", "open", "high", "low", "close", "volume")
    days = [F.max_by(bar, F.when(F.date_diff("week_end", "trade_date") == k, F.struct("received_at", "bar_id")))
            for k in range(7)]
    weeks = valid.groupBy("symbol", "week_end").agg(F.array_compact(F.array(*days)).alias("days"))
    log = batch_log_writer(f"{out}/weekly", ["symbol", "week_end"])

    def roll_up(batch: DataFrame, batch_id: int) -> None:
        log(weekly_bars(batch.select("symbol", F.inline("days"))), batch_id)

    run_available(weeks.writeStream.outputMode("update").foreachBatch(roll_up), checkpoint_of(out, "weekly"))
    return read_current(spark, f"{out}/weekly", ["symbol", "week_end"], WEEK_SCHEMA)


# Reference SQL (DuckDB dialect) for the final state of the streams that have
# an exact batch answer, over the raw tables registered as views.

STREAM_PROFILE_SQL = """
SELECT upper(trim(symbol)) AS symbol, count(*) AS rows, count(*) * 10 AS cells,
  (count(*) FILTER (WHERE bar_id IS NULL) + count(*) FILTER (WHERE trade_date IS NULL)
   + count(*) FILTER (WHERE open IS NULL OR isnan(open)) + count(*) FILTER (WHERE high IS NULL OR isnan(high))
   + count(*) FILTER (WHERE low IS NULL OR isnan(low)) + count(*) FILTER (WHERE close IS NULL OR isnan(close))
   + count(*) FILTER (WHERE volume IS NULL) + count(*) FILTER (WHERE open_interest IS NULL)
   + count(*) FILTER (WHERE feed IS NULL) + count(*) FILTER (WHERE received_at IS NULL)) AS missing
FROM price_bars GROUP BY 1
"""

STREAM_DUPLICATES_SQL = """
WITH d AS (
  SELECT upper(trim(symbol)) AS sym, count(*) AS c FROM price_bars
  GROUP BY sym, bar_id, symbol, trade_date, open, high, low, close, volume, open_interest, feed, received_at)
SELECT sym AS symbol, sum(c)::BIGINT AS rows, (sum(c) - count(*))::BIGINT AS repeats FROM d GROUP BY sym
"""

STREAM_CARDINALITY_SQL = """
SELECT upper(trim(symbol)) AS symbol, count(DISTINCT feed) AS distinct_feeds
FROM price_bars WHERE feed IS NOT NULL GROUP BY 1
"""
