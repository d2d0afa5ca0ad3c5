"""How far a logged run can be trusted: where it errs, by how much luck, and what its probabilities mean."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.operators.features import FEATURE_TABLE_SQL, feature_table
from lifeboat.operators.metrics import label_counts
from lifeboat.operators.passengers import DEDUPE_PASSENGERS_SQL, resolve_repeats
from lifeboat.operators.run_comparison import clear_hits
from lifeboat.operators.split import TEST, TRAIN, key_hash_side

SEGMENT_FEATURES = ["pclass", "sex", "embarkedClass", "isAlone", "title"]
QUANTILES = 500  # steps of the distributions that are compared
FITTED_POINTS = 250_000  # that a task of an isotonic regression holds and sorts


def _known(probability: str = "probability") -> Column:
    return F.col(probability).isNotNull() & ~F.isnan(probability)


# --------------------------------------------------------------------------
# Accuracy by segment


def accuracy_by_segment(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Accuracy of each run for all combinations of the categorical features, any value (null) included.

    Passengers are counted per full combination first; the wider segments are sums of those counts.
    """
    features = feature_table(resolve_repeats(train)).select(F.col("id").alias("PassengerId"), *SEGMENT_FEATURES)
    hits = clear_hits(scored, train).join(features, on="PassengerId")
    counts = hits.groupBy("run_id", *SEGMENT_FEATURES).agg(F.count(F.lit(1)).alias("n"), F.sum("right").alias("right"))
    segments = (
        counts.cube("run_id", *SEGMENT_FEATURES)
        .agg(F.sum("n").alias("passengers"), (F.sum("right") / F.sum("n")).alias("accuracy"), F.grouping_id().alias("any"))
        .filter(F.col("any") < 1 << len(SEGMENT_FEATURES))  # the first bit stands for any run
    )
    everyone = F.when(F.col("any") == (1 << len(SEGMENT_FEATURES)) - 1, F.col("accuracy"))
    gap = F.col("accuracy") - F.max(everyone).over(Window.partitionBy("run_id"))
    return segments.select("run_id", *SEGMENT_FEATURES, "passengers", "accuracy", gap.alias("gap"))


# --------------------------------------------------------------------------
# Intervals of metrics


def _metrics(tp: np.ndarray, fp: np.ndarray, fn: np.ndarray, tn: np.ndarray) -> dict[str, np.ndarray]:
    with np.errstate(invalid="ignore"):
        return {
            "accuracy": (tp + tn) / (tp + fp + fn + tn),
            "precision": tp / (tp + fp),
            "recall": tp / (tp + fn),
            "f1": 2 * tp / (2 * tp + fp + fn),
        }


def metric_intervals(scored: DataFrame, train: DataFrame, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Each run's metrics with the 95% interval of their bootstrap distribution.

    The metrics depend only on how many passengers fall into each cell of the confusion
    matrix. Drawing a run's passengers anew therefore is one multinomial draw of those four
    numbers, and no resample reads the passengers again.
    """
    hit, survived = F.col("right") == 1, F.col("label") == 1
    cells = {"tp": hit & survived, "fp": ~hit & ~survived, "fn": ~hit & survived, "tn": hit & ~survived}
    counts = clear_hits(scored, train).groupBy("run_id").agg(*[F.count_if(cell).alias(name) for name, cell in cells.items()])

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for run_id, *cell in batch.itertuples(index=False):
                n = sum(cell)
                rng = np.random.default_rng([seed, zlib.crc32(run_id.encode())])
                drawn = _metrics(*rng.multinomial(n, np.array(cell) / n, resamples).T)
                for name, value in _metrics(*np.array(cell, float)).items():
                    found = drawn[name][~np.isnan(drawn[name])]
                    low, high = np.quantile(found, [0.025, 0.975]) if len(found) and value == value else (None, None)
                    row = (None, None, None) if low is None else (value, min(low, value), max(high, value))
                    rows.append((run_id, name, n, *row))
            yield pd.DataFrame(rows, columns=["run_id", "metric", "passengers", "estimate", "low", "high"])

    return counts.mapInPandas(intervals, "run_id string, metric string, passengers bigint, estimate double, low double, high double")


# --------------------------------------------------------------------------
# Probabilities


def calibrate_scores(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Probabilities of the hold-out passengers, corrected by what the others' showed.

    For each run an isotonic regression of the labels on the probabilities, over the passengers
    on the ``train`` side. Equal probabilities are counted together before the fit.
    """
    logged = scored.filter(_known()).select("run_id", "PassengerId", "probability")
    side = key_hash_side(F.col("PassengerId"))
    known = logged.filter(side == TRAIN).join(label_counts(train), on="PassengerId")
    total = F.sum("n_label").cast("double")
    seen = known.groupBy("run_id", "probability").agg((F.sum(F.col("label") * F.col("n_label")) / total).alias("label"), total.alias("weight")).persist()
    wanted = logged.filter(side == TEST).distinct().join(train.select("PassengerId").distinct(), on="PassengerId", how="left_semi")
    columns = ["run_id", "PassengerId", "probability"]
    result = wanted.limit(0).select(*columns, F.lit(0.0).alias("calibrated"))
    fit = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="weight", predictionCol="calibrated")
    for run_id, n in seen.groupBy("run_id").count().collect():
        # The regression keeps the number of partitions, and a cached table may have few large ones.
        model = fit.fit(seen.filter(F.col("run_id") == run_id).repartition(n // FITTED_POINTS + 1))
        result = result.union(model.transform(wanted.filter(F.col("run_id") == run_id)).select(*columns, "calibrated"))
    seen.unpersist()
    return result


def score_shift(scored: DataFrame) -> DataFrame:
    """The largest distance between the probability distributions of every two runs.

    Each run is summed up by mergeable quantile sketches, read at ``QUANTILES`` steps; a distance is
    exact but for two of these steps. Only the summaries are paired.
    """
    pairs = scored.filter(_known()).select("run_id", "PassengerId", "probability").distinct()
    steps = F.array(*[F.lit(step / QUANTILES) for step in range(1, QUANTILES + 1)])
    runs = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scores"), F.percentile_approx("probability", steps, F.lit(20 * QUANTILES)).alias("quantiles")
    )
    a, b = (runs.select(*[F.col(name).alias(f"{name}_{side}") for name in runs.columns]) for side in "ab")
    both = a.join(b, F.col("run_id_a") < F.col("run_id_b"))
    step = lambda side, weight: F.transform(f"quantiles_{side}", lambda cut: F.struct(cut.alias("cut"), F.lit(weight).alias("step")))
    key = ["run_id_a", "run_id_b", "scores_a", "scores_b"]
    cuts = both.select(*key, F.inline(F.concat(step("a", 1), step("b", -1)))).groupBy(*key, "cut").agg(F.sum("step").alias("step"))
    apart = F.abs(F.sum("step").over(Window.partitionBy("run_id_a", "run_id_b").orderBy("cut"))) / QUANTILES
    return cuts.withColumn("apart", apart).groupBy(*key).agg(F.max("apart").alias("distance")).withColumnsRenamed({"run_id_a": "run_a", "run_id_b": "run_b"}).select(
        "run_a", "run_b", "scores_a", "scores_b", "distance"
    )


ACCURACY_BY_SEGMENT_SQL = f"""
WITH deduped AS ({DEDUPE_PASSENGERS_SQL}),
f AS ({FEATURE_TABLE_SQL.replace("passenger_train", "deduped")}),
p AS (
  SELECT run_id, PassengerId, min(floor(prediction + 0.5)) AS prediction
  FROM scored_rows GROUP BY ALL HAVING count(DISTINCT floor(prediction + 0.5)) = 1
),
h AS (
  SELECT run_id, {", ".join(f"f.{name}" for name in SEGMENT_FEATURES)}, CAST(prediction = Survived AS INTEGER) AS hit
  FROM p JOIN deduped USING (PassengerId) JOIN f ON id = PassengerId
),
s AS (
  SELECT run_id, {", ".join(SEGMENT_FEATURES)}, count(*) AS passengers, avg(hit) AS accuracy
  FROM h GROUP BY run_id, CUBE ({", ".join(SEGMENT_FEATURES)})
)
SELECT s.*, accuracy - (SELECT avg(hit) FROM h WHERE h.run_id = s.run_id) AS gap FROM s
"""
