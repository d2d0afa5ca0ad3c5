"""Quality of logged scoring runs: ``scored_rows`` against the known labels.

All per-run metrics share one plan shape: labels collapsed to one row per
(key, label), logged rows joined to them carrying pair multiplicities, then a
partial/final aggregate per run. See ``lifeboat.operators.metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions import threshold_classify as _threshold, truncate_to_int
from lifeboat.operators import metrics, run_comparison, run_quality, votes
from lifeboat.sources.tables import passenger_train, scored_rows


def _confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_by_run(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))


def scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged prediction (rounded half up) paired with each label of its passenger."""
    return metrics.scored_pairs(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))


def correct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.correct_predictions(scored_pairs(spark, tables_dir))


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.prediction_counts(_confusion(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(_confusion(spark, tables_dir))


def precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.precision(_confusion(spark, tables_dir))


def recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.recall(_confusion(spark, tables_dir))


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1_score(_confusion(spark, tables_dir))


def confusion_matrix_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_confusion(spark, tables_dir))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of every logged run."""
    return metrics.evaluation_report(_confusion(spark, tables_dir))


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the accuracy of every two logged runs really differs on the passengers that both scored."""
    return run_comparison.compare_runs(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))


def accuracy_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For which groups of passengers each logged run is often wrong."""
    return run_quality.accuracy_by_segment(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Accuracy, precision, recall and F1 of each logged run with a 95% interval."""
    return run_quality.metric_intervals(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir), resamples, seed)


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's probabilities for hold-out passengers, corrected to match observed survival."""
    return run_quality.calibrate_scores(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))


def score_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the probabilities of every two logged runs differ as distributions."""
    return run_quality.score_shift(scored_rows(spark, tables_dir))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = metrics.weighted_pairs(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))
    return metrics.weighted_f1(w)


def metrics_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = metrics.weighted_pairs(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))
    return metrics.metrics_by_threshold(w)


def threshold_curve_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision/recall of each run's probabilities at the 101 cuts 0.00, 0.01, ..., 1.00."""
    w = metrics.weighted_pairs(
        scored_rows(spark, tables_dir), passenger_train(spark, tables_dir), score=F.col("probability")
    )
    return metrics.threshold_curve_binned(w, steps=100)


def threshold_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scored_rows(spark, tables_dir)
    return s.select("run_id", "PassengerId", "probability", _threshold("probability", 0.5).alias("predicted"))


def prediction_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged predictions in submission shape: key and integer class."""
    s = scored_rows(spark, tables_dir)
    return s.select("run_id", "PassengerId", truncate_to_int("prediction").alias("Survived"))


def vector_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.vector_stack(scored_rows(spark, tables_dir))


def vote_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes.vote_patterns(scored_rows(spark, tables_dir), passenger_train(spark, tables_dir))


THRESHOLD_CLASSIFY_SQL = """
SELECT run_id, PassengerId, probability, CAST(probability > 0.5 AS INTEGER) AS predicted FROM scored_rows
"""
PREDICTION_PROJECTION_SQL = """
SELECT run_id, PassengerId, CAST(trunc(prediction) AS INTEGER) AS Survived FROM scored_rows
"""
