"""What a trained model relies on, and whether a retrained one should replace it."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeboat.functions import round_half_up
from lifeboat.models.recipes import Recipe, recipe
from lifeboat.models.storage import load_model, save_model
from lifeboat.operators.features import feature_table, join_features_labels, label_projection
from lifeboat.operators.metrics import binary_report
from lifeboat.operators.passengers import COMPARED
from lifeboat.operators.split import TEST, key_hash_side
from lifeboat.plans.table_jobs import refresh_training_table
from lifeboat.plans.training_data import holdout_rows, training_rows
from lifeboat.plans.training_jobs import holdout_metrics, train_and_evaluate, train_and_evaluate_rows, trained_model_path
from lifeboat.session import work_dir
from lifeboat.sources.tables import passenger_train

PROMOTION_SCHEMA = "model string, n_test bigint, accuracy double, precision double, recall double, f1 double, kept boolean"


def _numbered(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` in a random order, with their place in it from 0 as ``at``.

    Only the sizes of the partitions are put in one order; there are few of them.
    """
    work_dir(rows.sparkSession)
    placed = rows.orderBy(F.rand(seed)).checkpoint().select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    starts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, on="part").withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def importance(model: PipelineModel, used: Recipe, raw: DataFrame, seed: int = 42) -> DataFrame:
    """Hold-out accuracy that ``model`` loses when one column of ``raw`` is shuffled.

    Rows stand in a random order, in which a column's values all move on by one
    random distance: every value is used once, on a random other row.
    """
    labels = label_projection(raw).filter(F.col("label").isNotNull())
    rows = join_features_labels(raw.withColumn("id", F.col("PassengerId")), labels)
    test = _numbered(rows.filter(key_hash_side(F.col("id")) == TEST).select("PassengerId", "label", *COMPARED), seed).checkpoint()
    n, rng = test.count(), random.Random(seed)
    tests = test.withColumn("column_name", F.lit(None).cast("string"))
    for name in COMPARED:
        distance = rng.randrange(1, n) if n > 1 else 0
        moved = test.select(((F.col("at") + distance) % max(n, 1)).alias("at"), name)
        tests = tests.unionByName(test.drop(name).join(moved, on="at").withColumn("column_name", F.lit(name)))
    scored = model.transform(feature_table(tests, carry=["label", "column_name"], mean_of=raw))
    pairs = scored.select("column_name", "label", round_half_up(used.prediction_col).alias("prediction"))
    found = {r["column_name"]: r["accuracy"] for r in binary_report(pairs, group=["column_name"]).collect()}
    whole = found.get(None)
    drop = lambda name: None if whole is None else whole - found[name]
    result = [(name, n, whole, found.get(name), drop(name)) for name in COMPARED]
    return raw.sparkSession.createDataFrame(result, "column_name string, n_test bigint, accuracy double, shuffled_accuracy double, accuracy_drop double")


def column_importance(spark: SparkSession, tables_dir: str, name: str = "GBT", seed: int = 42) -> DataFrame:
    """Which manifest columns the recipe ``name``, trained on the labelled table, relies on."""
    model = load_model(trained_model_path(spark, tables_dir, name))
    return importance(model, recipe(name), passenger_train(spark, tables_dir), seed)


def promote(name: str, refreshed: DataFrame, path: str) -> DataFrame:
    """Train recipe ``name`` on ``refreshed`` and save it at ``path`` only if it beats the model there.

    Both are measured on the hold-out passengers of ``refreshed``. The split
    depends on the key alone, so neither has seen them.
    """
    current, used = load_model(path), recipe(name)
    candidate, (_, _, *new) = train_and_evaluate_rows(refreshed, name, f"{path}-candidate")
    old = holdout_metrics(current.transform(holdout_rows(training_rows(refreshed))), used.prediction_col)
    better = new[1] is not None and new[1] > old[1]
    if better:
        save_model(candidate, path)
    return refreshed.sparkSession.createDataFrame([("current", *old, not better), ("candidate", *new, better)], PROMOTION_SCHEMA)


def retrain_and_promote(spark: SparkSession, tables_dir: str, name: str = "Logistic", save_name: str = "promoted") -> DataFrame:
    """Retrain after new labels have landed; the better model is stored under ``save_name``."""
    train_and_evaluate(spark, tables_dir, name, save_name)
    return promote(name, refresh_training_table(spark, tables_dir), work_dir(spark, "models", save_name))
