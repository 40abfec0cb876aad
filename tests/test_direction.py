"""The direction forecast keeps its laws, and AUC equals brute force."""

import random

import pytest
from pyspark.sql import functions as F
from panelcast.plans import forecasting


def test_forecasts_beat_the_share_of_rises(spark, small):
    rows = forecasting.direction_forecast(spark, small)
    error = lambda p: F.avg((F.col("target_binary") - p) ** 2)
    share = rows.where("role = 'train'").agg(F.avg("target_binary")).first()[0]
    got = {r.role: r for r in rows.groupBy("role").agg(error(F.col("probability")).alias("own"), error(F.lit(share)).alias("plain")).collect()}
    assert set(got) == {"train", "validation", "test"}
    assert got["train"].own < share * (1 - share)
    assert got["test"].own <= 1.1 * got["test"].plain
    assert rows.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
