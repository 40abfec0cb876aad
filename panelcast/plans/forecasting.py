"""Forecasting jobs: the pooled regression forest of next week's close, its
evaluation, its comparison with the last close, and the coming week's forecast.

The weekly panel and supervised frame are computed from the raw tables and
materialized once per job with a reliable checkpoint in the session's
checkpoint folder, since several branches of a job read them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import direction, explain
from panelcast.operators import features as feat
from panelcast.operators import forest
from panelcast.plans import daily, weekly
from panelcast.session import materialize as session_materialize
from panelcast.session import scratch_path
from panelcast.sources import versioned

FEATURES = feat.SUPERVISED_FEATURES
TEST_WEEKS = 20


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate read several times (see
    :func:`panelcast.session.materialize`)."""
    return session_materialize(df)


def split_frame(spark: SparkSession, root: str) -> DataFrame:
    """Supervised rows with ``split`` (last 20 per symbol 'test') and ``pos``."""
    return feat.holdout_split(weekly.supervised(spark, root), TEST_WEEKS)


# ----------------------------------------------------------------- forest

# Forests saved by this application, by the rows they were made from: later jobs
# of the same run load the saved model instead of training it again.
_SAVED_FORESTS: dict = {}


def fit_forest(spark: SparkSession, frame: DataFrame, root: str, model_path: str | None = None):
    """Train the forest on the train rows and save it; returns (model, path).
    A forest already saved for the same rows in this application is loaded."""
    rows = frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*frame.columns))).first()
    key = (spark.sparkContext.applicationId, root, *rows)
    if model_path is None and key in _SAVED_FORESTS:
        path = _SAVED_FORESTS[key]
        return forest.load_model(path), path
    path = model_path or scratch_path(spark, "forest-model")
    model = forest.train_forest(frame.where(F.col("split") == "train"), FEATURES, path=path)
    _SAVED_FORESTS[key] = path
    return model, path


def forest_predictions(spark: SparkSession, root: str, model_path: str | None = None):
    frame = materialize(split_frame(spark, root))
    model, path = fit_forest(spark, frame, root, model_path)
    pred = forest.predict(model, frame, FEATURES)
    return frame, model, path, pred


def forest_fit_predict(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, pred = forest_predictions(spark, root)
    return pred.select("symbol", "week_end", "split", "label", "prediction")


def forest_fit_predict_by_symbol(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Next week's close from a forest of each symbol's own, for all its supervised rows.  Price levels
    differ widely between symbols, and a shared forest spends its splits on telling them apart.  Models
    and predictions are kept under ``store`` (a fresh folder under the checkpoint root by default)."""
    pred = forest.fit_predict_each(split_frame(spark, root), FEATURES, store or scratch_path(spark, "symbol-forests"))
    return pred.select("symbol", "week_end", "split", "label", "prediction")


def impurity_importance(spark: SparkSession, root: str) -> DataFrame:
    frame = materialize(split_frame(spark, root))
    _, path = fit_forest(spark, frame, root)
    return forest.impurity_importance(explain.forest_nodes(spark, path), FEATURES)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return forest.regression_metrics(forest_fit_predict(spark, root))


def error_band(spark: SparkSession, root: str) -> DataFrame:
    test = forest_fit_predict(spark, root).where(F.col("split") == "test")
    return forest.error_band(test)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    cols = [c for c in feat.SUPERVISED_COLUMNS if c not in ("symbol", "week_end", "target_week", "label")]
    return forest.standardize(split_frame(spark, root), cols)


def forest_last_close_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per symbol: whether the forest beats repeating the last close on the test weeks.  Written as a
    table under ``out_dir`` (a fresh folder under the checkpoint root by default)."""
    _, _, _, pred = forest_predictions(spark, root)
    compared = forest.compare_with_last_close(pred.where(F.col("split") == "test"))
    return _stored(spark, compared, out_dir or scratch_path(spark, "last-close-comparison"))


def next_week_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The coming week's close of every symbol, from its newest weekly row; NULL if that row misses
    a feature.  Written as a table like the comparison."""
    panel = materialize(weekly.weekly_panel(spark, root))
    model, _ = fit_forest(spark, materialize(feat.holdout_split(feat.supervised_frame(panel), TEST_WEEKS)), root)
    newest = feat.newest_rows(panel)
    complete = reduce(and_, [F.col(c).isNotNull() for c in FEATURES])
    scored = forest.predict(model, newest, FEATURES).select(
        "symbol", "week_end", F.date_add("week_end", 7).alias("forecast_week"), F.col("close").alias("last_close"),
        F.when(complete, F.col("prediction")).alias("prediction"))
    return _stored(spark, scored, out_dir or scratch_path(spark, "next-week-forecast"))


def _stored(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    versioned.write_version(spark, df, table)
    return versioned.read_latest(spark, table)


# --------------------------------------------------------------- direction

def direction_forecast(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """For each daily bar, the chance that the close seven bars later is more than 2.5 % higher.

    Trained on the train rows of all symbols; bars in a gap between two roles and bars without a
    later one are left out.  The fitted model and the table of forecasts are kept under ``store``."""
    store = store or scratch_path(spark, "direction")
    rows = daily.integrated_daily_features(spark, root).select("symbol", "trade_date", "target_binary", *direction.INPUTS)
    roles = daily.embargo_split(spark, root).where("role <> 'embargo'")
    rows = materialize(rows.where("target_binary IS NOT NULL").join(roles, ["symbol", "trade_date"]))
    model = direction.train_direction(rows.where("role = 'train'"))
    model.write().save(f"{store}/model")
    forecasts = direction.rise_probability(model, rows).select("symbol", "trade_date", "role", "target_binary", "probability")
    versioned.write_version(spark, forecasts, f"{store}/forecasts")
    return versioned.read_latest(spark, f"{store}/forecasts")


def direction_auc(spark: SparkSession, root: str) -> DataFrame:
    """How well the direction forecast separates rises from other bars, per symbol and role, and over
    all symbols ('*')."""
    rows = direction_forecast(spark, root).select(
        F.explode(F.array("symbol", F.lit("*"))).alias("symbol"), "role", "target_binary", "probability")
    return direction.auc(rows, ["symbol", "role"], "target_binary", "probability")
