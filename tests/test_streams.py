"""Streaming jobs against their batch twins on handmade deliveries.

All rows below are made up for the test: a resend, a revision, a padded
lower-case symbol, rejected rows, a very late correction and a tie on
arrival time.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from panelcast.operators.weekly import weekly_bars
from panelcast.sources import ingest
from panelcast.sources.schemas import SCHEMAS
from panelcast.streaming import jobs


def ts(s):
    return dt.datetime.fromisoformat(s)


D = dt.date.fromisoformat
BATCHES = [
    [(1, "KRN-C1", D("2024-01-02"), 9.0, 10.5, 8.5, 10.0, 100, 5, "primary", ts("2024-01-02 22:00")),
     (1, "KRN-C1", D("2024-01-02"), 9.0, 10.5, 8.5, 10.0, 100, 5, "primary", ts("2024-01-02 22:00")),
     (3, " krn-c1", D("2024-01-03"), 10.0, 12.5, 9.5, 12.0, None, 6, "backup", ts("2024-01-03 22:00"))],
    [(2, "KRN-C1", D("2024-01-02"), 9.0, 10.5, 8.5, 11.0, 100, 5, "primary", ts("2024-01-05 08:00")),
     (4, "KRN-C1", D("2024-01-04"), 10.0, 11.0, 9.0, float("nan"), 50, 5, "primary", ts("2024-01-04 22:00")),
     (5, "KRN-C1", D("2024-01-05"), 10.0, 9.0, 11.0, 10.0, 50, 5, "primary", ts("2024-01-05 22:00")),
     (6, "XXX-C9", D("2024-01-05"), 10.0, 11.0, 9.0, 10.0, 50, 5, "vendor-x", ts("2024-01-05 22:00")),
     (8, "SOY-C2", D("2024-01-08"), 20.0, 21.0, 19.0, 20.5, 10, 1, "primary", ts("2024-01-08 22:00")),
     (9, "SOY-C2", D("2024-01-08"), 20.0, 21.0, 19.0, 20.7, 10, 1, "primary", ts("2024-01-08 22:00"))],
    [(7, "KRN-C1", D("2024-01-02"), 9.0, 10.5, 8.5, 13.0, 100, 5, "vendor-x", ts("2024-03-01 08:00")),
     (10, "SOY-C2", D("2024-03-01"), 21.0, 22.0, 20.0, 21.5, 12, 1, "primary", ts("2024-03-01 22:00"))],
]


@pytest.fixture()
def root(spark, workdir):
    inst = spark.createDataFrame(
        [(1, "KRN-C1", "KRN", "corn", "X", "USD", "c/bu", 50.0, 0.25, 1, D("2010-01-01"), None, None),
         (2, "SOY-C2", "SOY", "soy", "X", "USD", "c/bu", 50.0, 0.25, 1, D("2010-01-01"), None, None)],
        SCHEMAS["instruments"])
    inst.coalesce(1).write.parquet(os.path.join(workdir, "instruments.parquet"))
    return workdir


def deliver(spark, root, batch):
    spark.createDataFrame(batch, SCHEMAS["price_bars"]).coalesce(1).write.mode("append") \
        .parquet(os.path.join(root, "price_bars"))
    time.sleep(1.1)  # files are taken in modification order


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], SCHEMAS["price_bars"])


def rows_of(df, keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_bars_upsert_survives_restart_and_matches_batch(spark, root, workdir):
    out = os.path.join(workdir, "upsert")
    deliver(spark, root, BATCHES[0])
    first = jobs.bars_upsert_stream(spark, root, out_dir=out, max_files_per_trigger=1)
    assert first.count() == 2
    deliver(spark, root, BATCHES[1])
    deliver(spark, root, BATCHES[2])
    again = jobs.bars_upsert_stream(spark, root, out_dir=out, max_files_per_trigger=1)
    inst = spark.read.parquet(os.path.join(root, "instruments.parquet"))
    batch = ingest.clean_bars(all_rows(spark), inst)
    assert rows_of(again, ["symbol", "trade_date"]) == rows_of(batch.select(*again.columns),
                                                               ["symbol", "trade_date"])
    krn = again.where((F.col("symbol") == "KRN-C1") & (F.col("trade_date") == D("2024-01-02"))).first()
    assert krn["close"] == 13.0 and krn["revisions"] == 3
    assert again.where(F.col("symbol") == "SOY-C2").orderBy("trade_date").first()["bar_id"] == 9
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(r["reason"] for r in quarantine.collect()) == [
        "high_below_low", "missing_close", "unknown_symbol"]


def test_weekly_stream_ignores_too_late_corrections(spark, root, workdir):
    for b in BATCHES:
        deliver(spark, root, b)
    weeks = jobs.weekly_bars_stream(spark, root, out_dir=os.path.join(workdir, "wk"), max_files_per_trigger=1)
    inst = spark.read.parquet(os.path.join(root, "instruments.parquet"))
    kept = all_rows(spark).where(F.col("bar_id") != 7)  # 59 days after its trading day
    batch = weekly_bars(ingest.clean_bars(kept, inst))
    assert rows_of(weeks, ["symbol", "week_end"]) == rows_of(batch.select(*weeks.columns), ["symbol", "week_end"])


def test_weekly_stream_takes_files_in_any_order(spark, root, workdir):
    out = os.path.join(workdir, "wk")
    inst = spark.read.parquet(os.path.join(root, "instruments.parquet"))
    for b in (BATCHES[2], BATCHES[1], BATCHES[0]):
        deliver(spark, root, b)
        weeks = jobs.weekly_bars_stream(spark, root, out_dir=out, max_files_per_trigger=1)
    batch = weekly_bars(ingest.clean_bars(all_rows(spark).where(F.col("bar_id") != 7), inst))
    assert rows_of(weeks, ["symbol", "week_end"]) == rows_of(batch.select(*weeks.columns), ["symbol", "week_end"])


def test_profile_duplicates_and_feeds_match_batch(spark, root, workdir):
    for b in BATCHES:
        deliver(spark, root, b)
    prof = jobs.stream_profile(spark, root, out_dir=os.path.join(workdir, "p"), max_files_per_trigger=1)
    krn = prof.where(F.col("symbol") == "KRN-C1").first()
    assert (krn["rows"], krn["cells"], krn["missing"]) == (7, 70, 2)  # NaN close, NULL volume
    dup = jobs.stream_duplicates(spark, root, out_dir=os.path.join(workdir, "d"), max_files_per_trigger=1)
    assert {r["symbol"]: (r["rows"], r["repeats"]) for r in dup.collect()} == {
        "KRN-C1": (7, 1), "SOY-C2": (3, 0), "XXX-C9": (1, 0)}
    feeds = jobs.stream_cardinality(spark, root, out_dir=os.path.join(workdir, "f"), max_files_per_trigger=2)
    assert {r["symbol"]: r["distinct_feeds"] for r in feeds.collect()} == {
        "KRN-C1": 3, "SOY-C2": 1, "XXX-C9": 1}
    chunks = jobs.stream_chunk_quality(spark, root, out_dir=os.path.join(workdir, "c"), max_files_per_trigger=1)
    assert {r["symbol"]: r["rows"] for r in chunks.collect()}["KRN-C1"] == 7
