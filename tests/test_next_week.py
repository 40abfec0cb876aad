"""The coming week's forecast, on a panel made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.plans import forecasting, weekly


def test_the_panel_is_built_once_for_training_and_forecast(spark, workdir, monkeypatch):
    """Two series of 40 weeks; the newest week of the second one misses its rain."""
    weeks = spark.range(80).select(
        F.when(F.col("id") < 40, "AAA").otherwise("BBB").alias("symbol"),
        F.date_add(F.lit(dt.date(2020, 1, 5)), (F.col("id") % 40 * 7).cast("int")).alias("week_end"),
        *[(F.col("id") % 7 + 100.0).alias(c) for c in weekly.PANEL_COLUMNS if c not in ("symbol", "week_end", "precip")],
        F.when(F.col("id") != 79, F.col("id") % 5 + 0.5).alias("precip"))
    built = []
    monkeypatch.setattr(weekly, "panel", lambda *given: built.append(given) or weeks)
    found = forecasting.next_week_forecast(spark, workdir, f"{workdir}/forecast").orderBy("symbol").collect()
    assert len(built) == 1
    assert [(r.symbol, r.forecast_week, r.prediction is None) for r in found] == [
        ("AAA", dt.date(2020, 10, 11), False), ("BBB", dt.date(2020, 10, 11), True)]
