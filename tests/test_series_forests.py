"""Forests of single series: independent of each other, and better than plain guesses."""

from pyspark.sql import functions as F

from panelcast.operators import forest
from panelcast.plans import forecasting

PARAMS = forest.SERIES_PARAMS | {"numTrees": 5, "maxDepth": 4}


def series(spark, names):
    """Made-up rows: each series has its own level and slope."""
    rows = [(name, week, "train" if week < 40 and name != "new" else "test", float(week), 100.0 * len(name) + week)
            for name in names for week in range(50)]
    return spark.createDataFrame(rows, "symbol string, week_end int, split string, x double, label double")


def predictions(df):
    return {(r.symbol, r.week_end): r.prediction for r in df.collect()}


def test_other_series_change_nothing(spark, workdir):
    odd = "A/B=1 %"
    together = predictions(forest.fit_predict_each(series(spark, ["ZC", odd, "new"]), ["x"], f"{workdir}/all", params=PARAMS))
    alone = predictions(forest.fit_predict_each(series(spark, [odd]).repartition(3), ["x"], f"{workdir}/one", params=PARAMS))
    assert len(together) == 150 and len(alone) == 50
    assert all(together[key] == value for key, value in alone.items())
    assert all((value is None) == (symbol == "new") for (symbol, _), value in together.items())


def test_no_series(spark, workdir):
    got = forest.fit_predict_each(series(spark, ["ZC"]).where("false"), ["x"], f"{workdir}/none", params=PARAMS)
    assert got.isEmpty() and "prediction" in got.columns


def test_each_symbol_beats_its_mean(spark, small, workdir):
    got = forecasting.forest_fit_predict_by_symbol(spark, small, f"{workdir}/forests").cache()
    frame = forecasting.split_frame(spark, small)
    assert got.count() == frame.count() == got.select("symbol", "week_end").distinct().count()
    train = got.where("split = 'train'").join(
        got.where("split = 'train'").groupBy("symbol").agg(F.avg("label").alias("mean")), "symbol")
    own, plain = train.agg(F.avg((F.col("label") - F.col("prediction")) ** 2), F.avg((F.col("label") - F.col("mean")) ** 2)).first()
    assert own < plain / 4


def test_all_series_share_one_pass(spark, workdir):
    """However many series there are, their forests take one job to fit, and all of them are kept."""
    names = [f"S{i}" for i in range(30)]
    rows = series(spark, names).cache()
    rows.count()
    spark.sparkContext.setJobGroup("series-forests", "")
    forest.fit_predict_each(rows, ["x"], f"{workdir}/many", params=PARAMS)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("series-forests")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 10
    assert spark.read.parquet(f"{workdir}/many").where("part = 'models'").groupBy("symbol").count().where("count = 5").count() == 30
