"""Forests grown on the executors: the model that MLlib loads, whatever the size of the local parts."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators import forest

PARAMS = forest.FOREST_PARAMS | {"numTrees": 12, "maxDepth": 9}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with a step and a slope."""
    x = np.random.default_rng(3).normal(size=(2000, 2))
    y = 1000 + 50 * x[:, 0] + np.where(x[:, 1] > 0.5, 80.0, 0.0)
    return spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, label double").cache()


def error(model, rows):
    return forest.predict(model, rows, ["a", "b"]).agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]


def test_forest_does_not_depend_on_partitions(rows):
    one, other = (forest.train_forest(r, ["a", "b"], params=PARAMS).toDebugString.split("\n", 1)  # the first line names the model
                  for r in (rows.coalesce(1), rows.repartition(7)))
    assert one[1] == other[1]


def test_a_saved_forest_has_few_files(spark, rows, workdir):
    """However many trees there are, loading the forest opens a file per core at most."""
    params = PARAMS | {"numTrees": spark.sparkContext.defaultParallelism + 9}
    forest.train_forest(rows, ["a", "b"], params=params, path=f"{workdir}/few")
    assert len(list(Path(workdir, "few", "data").glob("*.parquet"))) <= spark.sparkContext.defaultParallelism


def test_trees_of_one_task_share_a_copy_of_the_rows(spark, rows, monkeypatch):
    """However many trees there are, the rows are copied twice per core at most."""
    most, deal, copies = 2 * spark.sparkContext.defaultParallelism, type(rows).repartitionById, []
    monkeypatch.setattr(type(rows), "repartitionById", lambda dealt, n, key: copies.append((n, dealt.count())) or deal(dealt, n, key))
    forest.train_forest(rows.coalesce(1), ["a", "b"], params=PARAMS | {"numTrees": most + 9})
    assert copies == [(most, most)]


def test_few_rows_give_whole_trees(rows):
    model = forest.train_forest(rows.limit(1), ["a", "b"], params=PARAMS)
    assert error(model, rows.limit(1)) == pytest.approx(0, abs=1e-9)
