"""Fits read each different row once, and weigh it by how often it occurs."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lifeboat.models import recipes as R
from lifeboat.models import shared_fits
from lifeboat.models.counted_rows import COUNT, counted
from lifeboat.models.perceptron import loss


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up passengers: 40 different ones, the later ones more often.
    made = spark.range(40).select(
        *[((F.col("id") * (place + 3)) % (place + 4)).cast("double").alias(name) for place, name in enumerate(R.MLP.inputs)],
        ((F.col("id") * 7) % 5 < 2).cast("int").alias("label"),
        F.explode(F.sequence(F.lit(0), F.col("id"))).alias("copy"),
    )
    return R.MLP.assembler().transform(made).cache()


def test_equal_rows_are_counted(rows):
    found = counted(rows, R.MLP.features_col, "label")
    assert found.count() == rows.select(*R.MLP.inputs, "label").distinct().count() <= 40
    assert found.agg(F.sum(COUNT)).first()[0] == rows.count() == 820


@pytest.mark.parametrize("recipe", [R.GBT, R.MLP, R.LOGISTIC])
def test_more_copies_do_not_make_a_fit_read_more(rows, recipe, monkeypatch):
    sizes, count = [], shared_fits.counted
    monkeypatch.setattr(shared_fits, "counted", lambda *given: sizes.append((found := count(*given)).count()) or found)
    est = recipe.estimator().setFeaturesCol(R.MLP.features_col).setMaxIter(3)
    est = est.setLayers([7, 3, 2]) if recipe is R.MLP else est
    once, twice = est.fit(rows), est.fit(rows.union(rows))
    assert max(sizes) <= 40
    answers = [[r[0] for r in m.transform(rows).orderBy("copy", *R.MLP.inputs).select(vector_to_array(recipe.probability_col)[1]).collect()] for m in (once, twice)]
    assert answers[0] == pytest.approx(answers[1], abs=1e-6)


def test_the_loss_is_that_of_the_model(rows):
    model = R.MLP.estimator().setLayers([7, 3, 2]).setMaxIter(5).fit(rows)
    given = rows.select(vector_to_array(R.MLP.features_col), "label").collect()
    block = np.array([r[0] for r in given]), np.array([r[1] for r in given]), np.ones(len(given))
    weights = model.weights.toArray()
    value, *gradient = loss(weights, [7, 3, 2], block)
    right = model.transform(rows).select(F.sum(-F.log(F.get(vector_to_array(R.MLP.probability_col), F.col("label"))))).first()[0]
    assert value == pytest.approx(right)
    for place in range(len(weights)):
        step = np.eye(len(weights))[place] * 1e-5
        slope = (loss(weights + step, [7, 3, 2], block)[0] - loss(weights - step, [7, 3, 2], block)[0]) / 2e-5
        assert gradient[place] == pytest.approx(slope, abs=1e-3)
