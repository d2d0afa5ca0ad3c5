"""The v1 model: unpenalised binomial GLM with logit link and intercept.

Fitted by iteratively reweighted least squares (``GeneralizedLinearRegression``),
where each iteration is one distributed pass that aggregates the weighted
normal equations; only the small coefficient vector reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from lifeboat import presets

FEATURES_COL = "GLM-features"
PROBABILITY_COL = "probability"
LOG_ODDS_COL = "log_odds"


def glm_pipeline(features=presets.V1_FEATURES, label: str = presets.V1_LABEL) -> Pipeline:
    glm = GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        fitIntercept=True,
        regParam=0.0,
        maxIter=100,
        tol=1e-10,
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol=PROBABILITY_COL,
        linkPredictionCol=LOG_ODDS_COL,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL), glm])


def fit_glm(rows: DataFrame, features=presets.V1_FEATURES, label: str = presets.V1_LABEL) -> PipelineModel:
    """Fit on rows with a non-null label; features must be filled already."""
    labelled = rows.filter(rows[label].isNotNull()).withColumn(label, rows[label].cast("double"))
    return glm_pipeline(features, label).fit(labelled)


def coefficients(model: PipelineModel, features=presets.V1_FEATURES) -> list[tuple[str, float]]:
    glm = model.stages[-1]
    return [("intercept", float(glm.intercept))] + [
        (name, float(v)) for name, v in zip(features, glm.coefficients.toArray())
    ]
