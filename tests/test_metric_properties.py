"""Metric operators against brute-force Python on generated prediction logs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lifeboat.operators import metrics
from lifeboat.schemas import PASSENGER_TRAIN, SCORED_ROWS

PAIRS = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6), st.sampled_from([0.0, 1.0, None]),
              st.sampled_from([0.0, 0.29, 0.3, 0.5, 0.71, 1.0, None])),
    min_size=1, max_size=40,
)
LABELS = st.lists(st.tuples(st.integers(0, 6), st.sampled_from([0, 1, None])), min_size=1, max_size=20)


def brute(logged, labels):
    pairs = [(run, p, prob, y) for run, k, p, prob in logged for kk, y in labels if kk == k]
    out = {}
    for run in {p[0] for p in pairs}:
        ps = [(p, y) for r, p, _, y in pairs if r == run and p is not None and y is not None]
        if not ps:
            continue
        tp = sum(1 for p, y in ps if p == 1 and y == 1)
        fp = sum(1 for p, y in ps if p == 1 and y != 1)
        fn = sum(1 for p, y in ps if p != 1 and y == 1)
        f1s, total = 0.0, len(ps)
        for c in {y for _, y in ps}:
            n_true = sum(1 for _, y in ps if y == c)
            n_pred = sum(1 for p, _ in ps if p == c)
            hits = sum(1 for p, y in ps if p == c and y == c)
            pr = hits / n_pred if n_pred else 0.0
            rc = hits / n_true
            f1s += n_true / total * (0.0 if pr + rc == 0 else 2 * pr * rc / (pr + rc))
        probs = [(prob, y) for r, _, prob, y in pairs if r == run and prob is not None and y is not None]
        curve = {}
        for k in range(101):
            t = k / 100
            ctp = sum(1 for q, y in probs if q >= t and y == 1)
            cfp = sum(1 for q, y in probs if q >= t and y != 1)
            curve[k] = (ctp, cfp)
        out[run] = {
            "total": total,
            "accuracy": sum(1 for p, y in ps if p == y) / total,
            "precision": tp / (tp + fp) if tp + fp else None,
            "recall": tp / (tp + fn) if tp + fn else None,
            "weighted_f1": f1s,
            "curve": curve if probs else None,
        }
    return out


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-12))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PAIRS, LABELS)
def test_metrics_match_brute_force(spark, logged, labels):
    scored = spark.createDataFrame([(r, "m", k, p, prob, None) for r, k, p, prob in logged], SCORED_ROWS)
    train = spark.createDataFrame(
        [(k, y, 1, "A", "male", 1.0, 0, 0, "T", 1.0, None, "S") for k, y in labels], PASSENGER_TRAIN
    )
    want = brute(logged, labels)
    report = {r.run_id: r for r in metrics.evaluation_report(metrics.confusion_by_run(scored, train)).collect()}
    assert set(report) == set(want)
    wf1 = {r.run_id: r.weighted_f1 for r in metrics.weighted_f1(metrics.weighted_pairs(scored, train)).collect()}
    for run, w in want.items():
        r = report[run]
        assert r.total == w["total"] and close(r.accuracy, w["accuracy"])
        assert close(r.precision, w["precision"]) and close(r.recall, w["recall"])
        assert close(wf1[run], w["weighted_f1"])
    curve = metrics.threshold_curve_binned(metrics.weighted_pairs(scored, train, score=F.col("probability")))
    got = {(r.run_id, round(r.threshold * 100)): (r.tp, r.fp) for r in curve.collect()}
    for run, w in want.items():
        if w["curve"] is None:
            assert not any(key[0] == run for key in got)
        else:
            assert all(got[(run, k)] == v for k, v in w["curve"].items())
