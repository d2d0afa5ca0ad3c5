"""The v1 workflow: GLM on four mean-imputed features.

Training rows are the labelled table with its own means filled in (means
over all rows, label null or not), minus rows with a null label. Scoring
rows are filled with their own batch's means. Training accuracy cuts the
fitted probability at 0.5; the scoring step cuts the log-odds at 0.5 (a
probability of about 0.6225), as the v1 job does; both are kept.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat import presets
from lifeboat.functions import threshold_classify
from lifeboat.models.glm import LOG_ODDS_COL, PROBABILITY_COL, coefficients, fit_glm
from lifeboat.models.tuning import release, stable
from lifeboat.operators.impute import impute_mean, impute_with_means
from lifeboat.session import work_dir
from lifeboat.sources.csv_sink import read_submission, write_submission
from lifeboat.sources.tables import input_key, passenger_score, passenger_train


def glm_training_rows(raw: DataFrame) -> DataFrame:
    return impute_mean(raw).filter(F.col(presets.V1_LABEL).isNotNull())


def fitted_glm(raw: DataFrame) -> PipelineModel:
    """Fit on checkpointed, cached training rows: each IRLS iteration is a full pass."""
    rows = stable(glm_training_rows(raw))
    try:
        return fit_glm(rows)
    finally:
        release(rows)


def glm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the v1 GLM."""
    model = fitted_glm(passenger_train(spark, tables_dir))
    return spark.createDataFrame(coefficients(model), "term string, estimate double")


def score_glm(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Log-odds and probability for every row, features filled with the batch's own means."""
    filled = impute_with_means(raw, ["PassengerId"])
    return model.transform(filled).select("PassengerId", LOG_ODDS_COL, PROBABILITY_COL)


def glm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fitted_glm(passenger_train(spark, tables_dir))
    return score_glm(model, passenger_score(spark, tables_dir))


def training_accuracy(model: PipelineModel, raw: DataFrame) -> DataFrame:
    scored = model.transform(glm_training_rows(raw))
    hit = (threshold_classify(PROBABILITY_COL, presets.CLASS_THRESHOLD) == F.col(presets.V1_LABEL)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"))


def glm_training_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = passenger_train(spark, tables_dir)
    return training_accuracy(fitted_glm(raw), raw)


def glm_predictions(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """v1 submission rows: 1 when the log-odds is strictly above 0.5."""
    scored = score_glm(model, raw)
    return scored.select("PassengerId", threshold_classify(LOG_ODDS_COL, presets.CLASS_THRESHOLD).alias("Survived"))


def run_glm_baseline(train: DataFrame, score: DataFrame, out_dir: str) -> tuple[float, str]:
    """Fit, report training accuracy, write the submission; return (accuracy, path)."""
    model = fitted_glm(train)
    acc = training_accuracy(model, train).first()["accuracy"]
    path = write_submission(glm_predictions(model, score), out_dir)
    return acc, path


def glm_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole v1 job; returns the written submission rows. The training accuracy
    is written beside them, in ``GLM-accuracy``."""
    out = work_dir(spark, "exports", input_key(spark, tables_dir, "passenger_train", "passenger_score"), "GLM")
    accuracy, path = run_glm_baseline(passenger_train(spark, tables_dir), passenger_score(spark, tables_dir), out)
    spark.createDataFrame([(accuracy,)], "accuracy double").coalesce(1).write.mode("overwrite").parquet(f"{out}-accuracy")
    return read_submission(spark, path)
