"""Where logged runs err, the luck in their metrics, and what their probabilities mean."""

import math
import random
from bisect import bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lifeboat.operators import run_quality
from lifeboat.operators.split import key_hash_side
from lifeboat.plans import run_metrics
from tests.conftest import assert_same_rows, tables_dir


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return tables_dir(request.param)


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet")


def test_segments_match_sql(spark, root):
    assert_same_rows(run_metrics.accuracy_by_segment(spark, root), run_quality.ACCURACY_BY_SEGMENT_SQL, root)


def test_intervals_match_a_plain_bootstrap(spark):
    rng = random.Random(1)
    people = [(n, int(rng.random() < 0.4)) for n in range(400)]
    votes = [("good", n, float(label if rng.random() < 0.8 else 1 - label)) for n, label in people] + [("none", n, 0.0) for n in range(100)]
    train = spark.createDataFrame(people + people[:50], "PassengerId long, Survived int")
    scored = spark.createDataFrame(votes + votes[:70], "run_id string, PassengerId long, prediction double")
    found = {(r.run_id, r.metric): r for r in run_quality.metric_intervals(scored, train, resamples=4000).collect()}
    assert len(found) == 8 and found["none", "precision"][3:] == (None, None, None)
    assert found["none", "recall"][3:] == found["none", "f1"][3:] == (0.0, 0.0, 0.0)

    def metrics(sample):
        tp, fp, fn = (sum(pair == wanted for pair in sample) for wanted in ((1, 1), (1, 0), (0, 1)))
        right = sum(vote == label for vote, label in sample) / len(sample)
        return {"accuracy": right, "precision": tp / (tp + fp), "recall": tp / (tp + fn), "f1": 2 * tp / (2 * tp + fp + fn)}

    pairs = [(int(vote), people[n][1]) for run, n, vote in votes if run == "good"]
    drawn = [metrics(rng.choices(pairs, k=len(pairs))) for _ in range(2000)]
    for name, estimate in metrics(pairs).items():
        row, values = found["good", name], sorted(sample[name] for sample in drawn)
        assert row.passengers == 400 and row.estimate == pytest.approx(estimate) and row.low <= estimate <= row.high
        width = values[1950] - values[50]
        assert abs(row.low - values[50]) < width / 5 and abs(row.high - values[1950]) < width / 5


def rising(points):
    """The never-falling values with the least squared difference: blocks that fall are averaged."""
    blocks = []
    for x, total, n in sorted(points):
        blocks.append([total, n, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return [(x, total / n) for total, n, xs in blocks for x in xs]


def test_calibration_is_the_best_rising_function(spark, root):
    train, scored = table(spark, root, "passenger_train"), table(spark, root, "scored_rows")
    sides = {r[0]: r[1] for r in train.select("PassengerId", key_hash_side(F.col("PassengerId"))).collect()}
    labels, points = defaultdict(list), defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for key, label in train.select("PassengerId", "Survived").collect():
        labels[key] += [] if label is None else [label]
    rows = [r for r in scored.select("run_id", "PassengerId", "probability").collect() if r[2] is not None and r[2] == r[2]]
    for run_id, key, probability in rows:
        if sides.get(key) == "train" and labels[key]:
            points[run_id][probability][0] += sum(labels[key])
            points[run_id][probability][1] += len(labels[key])
    lines = {run_id: rising([(x, *sums) for x, sums in some.items()]) for run_id, some in points.items()}
    wanted = {}
    for run_id, key, probability in rows:
        if sides.get(key) == "test" and run_id in lines:
            line = lines[run_id]
            at = bisect_right(line, (probability, math.inf))
            (x, y), (x2, y2) = line[max(at - 1, 0)], line[min(at, len(line) - 1)]
            value = y if x == x2 or probability <= x else y + (y2 - y) * (probability - x) / (x2 - x)
            wanted[run_id, key, probability] = value
    found = {tuple(r)[:3]: r.calibrated for r in run_metrics.calibrate_scores(spark, root).collect()}
    assert found == pytest.approx(wanted, abs=1e-9)


def test_no_task_of_a_calibration_sorts_a_whole_run(spark, monkeypatch):
    sizes, fit = [], run_quality.IsotonicRegression.fit
    monkeypatch.setattr(run_quality, "FITTED_POINTS", 50, raising=False)
    monkeypatch.setattr(run_quality.IsotonicRegression, "fit", lambda self, rows: sizes.extend(rows.rdd.glom().map(len).collect()) or fit(self, rows))
    people = spark.range(1000).select(F.col("id").alias("PassengerId"), (F.col("id") % 3 % 2).cast("int").alias("Survived"))
    scored = people.select(F.lit("a").alias("run_id"), "PassengerId", (F.col("PassengerId") / 1000).alias("probability"))
    assert run_quality.calibrate_scores(scored.coalesce(1), people).count() > 0
    assert sum(sizes) > 600 and max(sizes) <= 100


def test_shift_is_close_to_the_exact_distance(spark, root):
    values = defaultdict(set)
    for run_id, key, probability in table(spark, root, "scored_rows").select("run_id", "PassengerId", "probability").collect():
        if probability is not None and probability == probability:
            values[run_id].add((probability, key))
    shares = {run_id: sorted(p for p, _ in some) for run_id, some in values.items()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in run_metrics.score_shift(spark, root).collect()}
    assert set(found) == set(combinations(sorted(shares), 2))
    for (a, b), (n_a, n_b, distance) in found.items():
        exact = max(abs(bisect_right(shares[a], cut) / n_a - bisect_right(shares[b], cut) / n_b) for cut in shares[a] + shares[b])
        assert (n_a, n_b) == (len(shares[a]), len(shares[b])) and abs(distance - exact) <= 0.01
