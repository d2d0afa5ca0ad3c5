"""Metric values on small made-up prediction logs, computed by hand."""

import pytest

from lifeboat.operators import metrics
from lifeboat.schemas import PASSENGER_TRAIN, SCORED_ROWS


def _tables(spark, pairs, run="r1"):
    # Made-up logs: passenger i has label y and logged prediction p.
    train = [(i, y, 1, "A, Mr. B", "male", 1.0, 0, 0, "T", 1.0, None, "S") for i, (_, y) in enumerate(pairs)]
    logged = [(run, "GLM", i, p, None, None) for i, (p, _) in enumerate(pairs)]
    return spark.createDataFrame(logged, SCORED_ROWS), spark.createDataFrame(train, PASSENGER_TRAIN)


ORDINARY = [(1.0, 1)] * 3 + [(1.0, 0)] + [(0.0, 1)] * 2 + [(0.0, 0)] * 4


def test_ordinary_case(spark):
    scored, train = _tables(spark, ORDINARY)
    r = metrics.evaluation_report(metrics.confusion_by_run(scored, train)).first()
    assert (r.total, r.accuracy, r.precision, r.recall) == (10, 0.7, 0.75, 0.6)
    assert r.f1 == pytest.approx(2 / 3)
    w = metrics.weighted_f1(metrics.weighted_pairs(scored, train)).first()
    assert w.weighted_f1 == pytest.approx(0.696970, abs=1e-6)


def test_no_positive_prediction_gives_null_precision(spark):
    scored, train = _tables(spark, [(0.0, 1), (0.0, 1), (0.0, 0), (0.0, 0)])
    r = metrics.evaluation_report(metrics.confusion_by_run(scored, train)).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == (0.5, None, 0.0, 0.0)
    w = metrics.weighted_f1(metrics.weighted_pairs(scored, train)).first()
    assert w.weighted_f1 == pytest.approx(1 / 3)


def test_repeated_keys_multiply_without_emitting_pairs(spark):
    # Key 0 logged twice and labelled three times: six pairs.
    scored = spark.createDataFrame([("r", "GLM", 0, 1.0, None, None)] * 2, SCORED_ROWS)
    train = spark.createDataFrame([(0, 1, 1, "A", "male", 1.0, 0, 0, "T", 1.0, None, "S")] * 3, PASSENGER_TRAIN)
    c = metrics.confusion_by_run(scored, train).first()
    assert (c.total, c.good, c.tp) == (6, 6, 6)


def test_half_rounds_up(spark):
    scored, train = _tables(spark, [(0.5, 1), (-0.5, 0), (0.49, 0)])
    got = sorted(tuple(r) for r in metrics.scored_pairs(scored, train).select("prediction", "label").collect())
    assert got == [(0.0, 0.0), (0.0, 0.0), (1.0, 1.0)]


def test_binned_curve_is_exact_at_cut_points(spark):
    # 0.29 * 100 rounds below 29 in floating point; it must still pass the 0.29 cut.
    rows = [("r", "GLM", 0, 1.0, 0.29, None), ("r", "GLM", 1, 0.0, 0.3, None)]
    scored = spark.createDataFrame(rows, SCORED_ROWS)
    train = spark.createDataFrame(
        [(i, 1, 1, "A", "male", 1.0, 0, 0, "T", 1.0, None, "S") for i in range(2)], PASSENGER_TRAIN
    )
    import pyspark.sql.functions as F

    w = metrics.weighted_pairs(scored, train, score=F.col("probability"))
    curve = {round(r.threshold, 2): r for r in metrics.threshold_curve_binned(w).collect()}
    assert len(curve) == 101
    assert curve[0.29].tp == 2 and curve[0.3].tp == 1 and curve[0.31].tp == 0
    assert curve[0.31].precision is None and curve[0.0].recall == 1.0
    tps = [curve[k / 100].tp for k in range(101)]
    assert tps == sorted(tps, reverse=True)


def test_empty_hold_out_gives_null_metrics(spark):
    from lifeboat.operators.metrics import binary_report

    empty = spark.createDataFrame([], "prediction double, label int")
    r = binary_report(empty, group=[]).first()
    assert r.n == 0 and r.accuracy is None and r.precision is None
