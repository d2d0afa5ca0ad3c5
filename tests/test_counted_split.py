"""Tuning reads the rows once, and finds what Spark's own tuner finds on all of them."""

import pytest
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import functions as F

from lifeboat.models import recipes as R


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up passengers: 60 different ones, 20 times each.
    made = spark.range(1200, numPartitions=2).select(
        *[((F.col("id") % 60 * (place + 3)) % (place + 4)).cast("double").alias(name) for place, name in enumerate(R.LOGISTIC.inputs)],
        ((F.col("id") % 60 * 7) % 5 < 2).cast("int").alias("label"),
    )
    return R.LOGISTIC.assembler().transform(made).cache()


def test_counted_rows_are_tuned_like_all_rows(rows, monkeypatch):
    sizes, fit = [], R.SharedLogistic._fit
    monkeypatch.setattr(R.SharedLogistic, "_fit", lambda self, data: sizes.append(data.count()) or fit(self, data))
    tuner = R.LOGISTIC.tuner()
    found = tuner.fit(rows)
    assert max(sizes) <= 60
    right = TrainValidationSplit._fit(tuner, rows)
    assert found.validationMetrics == pytest.approx(right.validationMetrics)
    assert found.bestModel.coefficients.toArray() == pytest.approx(right.bestModel.coefficients.toArray(), abs=1e-6)
