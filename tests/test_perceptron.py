"""A perceptron's steps are the same whether one task takes them all or each is a job over many."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lifeboat.models import perceptron
from lifeboat.models.counted_rows import counted


def test_steps_in_one_task_lead_where_steps_in_many_do(spark, monkeypatch):
    made = spark.range(600).select(*[(F.col("id") % 60 * n % (n + 1)).cast("double").alias(f"x{n}") for n in (3, 4, 5)], (F.col("id") % 7 % 2).alias("label"))
    rows = counted(VectorAssembler(inputCols=["x3", "x4", "x5"], outputCol="x").transform(made), "x", "label").repartition(3).cache()
    given = rows, "x", "label", [3, 3, 2], np.linspace(-1, 1, 20), 8, 1e-9
    tracker, group = spark.sparkContext.statusTracker(), "steps in one task"
    spark.sparkContext.setJobGroup(group, group)
    held, steps = perceptron.fitted_weights(*given)
    assert len(tracker.getJobIdsForGroup(group)) < steps
    spark.sparkContext.setJobGroup("steps in many", "steps in many")
    monkeypatch.setattr(perceptron, "HELD_ROWS", 0)
    spread, as_many = perceptron.fitted_weights(*given)
    assert steps == as_many and held == pytest.approx(spread, abs=1e-6)
