"""Regression forest of next week's close, and its evaluation.

One forest is trained on the pooled train rows of all symbols; its trees grow
side by side on the executors and become an MLlib model.  Alternatively each
series gets a forest of its own, grown where the series is.  Evaluation is
plain aggregation over the prediction table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from panelcast.operators.forest_fit import fit_forest
from panelcast.session import scratch_path, ship_package

# Forest settings: 100 trees, depth at most 15, at least 5 rows per leaf,
# every feature considered at each split, seed 42.
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 15, "minInstancesPerNode": 5,
                 "featureSubsetStrategy": "all", "seed": 42, "subsamplingRate": 1.0, "bootstrap": True}

# The same forest for a single series.
SERIES_PARAMS = FOREST_PARAMS


def assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(
        df.withColumns({c: F.col(c).cast("double") for c in features}))


def train_forest(train: DataFrame, features, label: str = "label", params: dict | None = None, path: str | None = None):
    """Fit the forest on rows with the feature columns and ``label``; it is saved under ``path`` (a fresh
    folder under the checkpoint root by default)."""
    path = path or scratch_path(train.sparkSession, "forest-model")
    fit_forest(train, features, label, params or FOREST_PARAMS, path)
    return load_model(path)


def predict(model, df: DataFrame, features) -> DataFrame:
    return model.transform(assemble(df, features)).drop("features")


def fit_predict_each(frame: DataFrame, features, store: str, key: str = "symbol", ts: str = "week_end",
                     params: dict | None = None) -> DataFrame:
    """Fit a forest per series on its own 'train' rows and predict all its rows.

    A series has one row per week at most.  Its rows come together once; its trees grow there, in order of
    time, so a forest depends on nothing but its own series.

    ``store`` gets the forests (part=models, a row per tree with the arrays of its nodes) and the predictions
    (part=predictions).  A series without train rows gets no model and NULL predictions."""
    spark, params, features, given = frame.sparkSession, params or SERIES_PARAMS, list(features), frame.columns
    ship_package(spark)
    nodes = "tree int, left array<int>, right array<int>, feature array<int>, threshold array<double>, value array<double>"
    out = StructType([StructField(f.name, f.dataType) for f in frame.schema]  # a model's row has no values in them
                     + StructType.fromDDL(f"prediction double, part string, {nodes}").fields)
    kinds = to_arrow_schema(out)

    def fit(rows: pa.Table) -> pa.Table:
        from panelcast.functions import grow

        rows = rows.sort_by(ts)
        x = np.array([rows[c].cast("double").to_numpy() for c in features])
        train = np.flatnonzero(pc.equal(rows["split"], "train").fill_null(False).to_numpy())
        y, keys = rows["label"].cast("double").to_numpy()[train], rows["_key"].to_numpy()[train]
        cuts = [grow.cut_points(c[train]) for c in x]
        codes, models, total = grow.encode(x, cuts), [], np.zeros(len(rows))
        for tree in range(params["numTrees"] if len(train) else 0):
            drawn = grow.draws(keys, tree, params["seed"])
            drawn = drawn if drawn.any() else np.ones_like(drawn)
            own = drawn > 0
            found = grow.grow(codes[:, train[own]], y[own], drawn[own], params["maxDepth"], params["minInstancesPerNode"])
            value = found["total"] / found["weight"]
            total += value[grow.leaves(found, codes)]
            cut = [float(cuts[f][c]) if f >= 0 else 0.0 for f, c in zip(found["feature"], found["code"])]
            models.append({key: rows[key][0].as_py(), "part": "models", "tree": tree, "threshold": cut, "value": value,
                           **{c: found[c] for c in ("left", "right", "feature")}})
        columns = {c: rows[c] for c in given} | {"part": pa.array(["predictions"] * len(rows))}
        if models:
            columns["prediction"] = pa.array(total / len(models))
        scored = pa.table([columns[c].cast(t) if c in columns else pa.nulls(len(rows), t) for c, t in zip(kinds.names, kinds.types)], kinds.names)
        saved = pa.table([pa.array([m.get(c) for m in models], t) for c, t in zip(kinds.names, kinds.types)], kinds.names)
        return pa.concat_tables([scored, saved])

    cores = spark.sparkContext.defaultParallelism
    keyed = frame.withColumn("_key", F.xxhash64(key, ts)).repartition(4 * cores, key)
    keyed.groupBy(key).applyInArrow(fit, out).write.partitionBy("part").parquet(store)
    return spark.read.schema(out).parquet(store).where("part = 'predictions'").select(*given, "prediction")


def save_model(model, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str):
    return RandomForestRegressionModel.load(path)


def impurity_importance(nodes: DataFrame, features) -> DataFrame:
    """Variance reduction of all splits on each feature, over all trees, as a share of the total;
    rank 1 largest, ties by name.  ``nodes`` is the forest's node table."""
    names = F.array(*map(F.lit, features))
    used = nodes.where(F.col("left") >= 0).groupBy(F.get(names, F.col("feature")).alias("feature")).agg(
        F.sum(F.col("gain") * F.col("cover")).alias("_sum"))
    every = nodes.sparkSession.range(1).select(F.explode(names).alias("feature"))
    share = F.coalesce(F.try_divide(F.col("_sum"), F.sum("_sum").over(Window.partitionBy())), F.lit(0.0))
    return every.join(used, "feature", "left").select("feature", share.alias("importance")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def scores(label: str, prediction: str, prefix: str = "") -> list[F.Column]:
    """RMSE, MAE and R-squared as aggregates; for constant labels R-squared is
    1 without an error and 0 otherwise."""
    err = F.col(label) - F.col(prediction)
    sse, sst = F.sum(err * err), F.var_pop(label) * F.count(label)
    r2 = F.when(sst <= 0, F.when(sse == 0, 1.0).otherwise(0.0)).otherwise(1.0 - F.try_divide(sse, sst))
    return [F.sqrt(F.avg(err * err)).alias(f"{prefix}rmse"), F.avg(F.abs(err)).alias(f"{prefix}mae"), r2.alias(f"{prefix}r2")]


def regression_metrics(pred: DataFrame, keys=("symbol",), by=("split",), label: str = "label",
                       prediction: str = "prediction", all_label: str = "*") -> DataFrame:
    """n, RMSE, MAE and R-squared per key and split, plus the same over all
    keys per split under key ``all_label``."""
    found = [F.count(F.lit(1)).alias("n"), *scores(label, prediction)]
    # One pass, so that the rows are predicted once.
    rows = pred.select(*keys, *by, label, prediction).groupingSets([[*keys, *by], [*by]], *keys, *by)
    out = rows.agg(*found, F.grouping(keys[0]).alias("_all"))
    return out.select(*[F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col(k)).alias(k) for k in keys],
                      *by, "n", "rmse", "mae", "r2")


def error_band(pred: DataFrame, keys=("symbol",), ts: str = "week_end", label: str = "label",
               prediction: str = "prediction") -> DataFrame:
    """Each prediction with +/- the mean absolute error of its key."""
    mae = F.avg(F.abs(F.col(label) - F.col(prediction))).over(Window.partitionBy(*keys))
    return pred.withColumn("_mae", mae).select(
        *keys, ts, prediction, (F.col(prediction) - F.col("_mae")).alias("lower"),
        (F.col(prediction) + F.col("_mae")).alias("upper"))


def standardize(frame: DataFrame, features, keys=("symbol",), ts: str = "week_end",
                split: str = "split", fit_split: str = "train") -> DataFrame:
    """Long form (keys, ts, feature, value) with (x - mean) / scale from the
    fit rows of each key (population deviation; 1 when it is 0 or NULL).
    Keys without fit rows give no rows."""
    part = Window.partitionBy(*keys)
    fit = F.col(split) == fit_split
    stats = {}
    for c in features:
        x = F.col(c).cast("double")
        stats[f"_m_{c}"] = F.avg(F.when(fit, x)).over(part)
        stats[f"_s_{c}"] = F.stddev_pop(F.when(fit, x)).over(part)
    with_stats = frame.select(*keys, ts, split, *features).withColumns(stats) \
        .withColumn("_nfit", F.count_if(fit).over(part))
    entries = []
    for c in features:
        s = F.col(f"_s_{c}")
        scale = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        entries.append(F.struct(F.lit(c).alias("feature"),
                                ((F.col(c).cast("double") - F.col(f"_m_{c}")) / scale).alias("value")))
    return with_stats.where(F.col("_nfit") > 0).select(*keys, ts, F.inline(F.array(*entries)))


def compare_with_last_close(scored: DataFrame, keys=("symbol",), label: str = "label", last: str = "close",
                            prediction: str = "prediction") -> DataFrame:
    """Per key: errors of repeating the last close (base_) and of the forest (forest_), the forest's
    gain in percent of the base RMSE (0 if that is 0), and which of the two has the lower RMSE (ties
    to the last close)."""
    both = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *scores(label, last, "base_"),
                                     *scores(label, prediction, "forest_"))
    gain = F.coalesce(F.try_divide(100.0 * (F.col("base_rmse") - F.col("forest_rmse")), F.col("base_rmse")), F.lit(0.0))
    winner = F.when(F.col("forest_rmse") < F.col("base_rmse"), "Random Forest").otherwise("Last close")
    return both.withColumns({"gain_pct": gain, "winner": winner})
