"""Saving and loading fitted pipelines.

A saved pipeline begins with the derivation of its features, so it scores raw
passenger rows and needs nothing but its path. A saved stack also holds its
three base models.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from lifeboat.operators.features import feature_table


class PassengerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw passenger rows to the v2 feature table, with the age mean of the rows at hand.

    ``carry`` names further columns to keep.
    """

    carry = Param(Params._dummy(), "carry", "columns to keep beside the features", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, carry: list[str] | None = None):
        super().__init__()
        self._setDefault(carry=[])
        self.keep(carry or [])

    def keep(self, carry: list[str]) -> PassengerFeatures:
        return self._set(carry=carry)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feature_table(dataset, carry=self.getOrDefault(self.carry))


def save_model(model: PipelineModel, path: str) -> str:
    """Store ``model``, which scores feature tables, at ``path`` so that it scores raw
    passenger rows. Replaces what was there."""
    PipelineModel([PassengerFeatures(), *model.stages]).write().overwrite().save(path)
    return path


def load_scorer(path: str, carry: list[str] | None = None) -> PipelineModel:
    """Load a saved pipeline that scores raw passenger rows; a missing path raises.

    Rows with a ``NaN`` feature are scored too, while training rejects them.
    ``carry`` names columns of the rows to keep.
    """
    features, *stages = PipelineModel.load(path).stages
    return _lenient(PipelineModel([features.keep(carry or []), *stages]))


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline without its first stage, for rows that already are a feature table."""
    return PipelineModel(load_scorer(path).stages[1:])


def prediction_col(model: PipelineModel) -> str:
    """The column in which ``model`` gives its own answer: that of its last stage."""
    last = model.stages[-1]
    estimator = getattr(last, "bestModel", last)
    return estimator.getOrDefault("predictionCol") if estimator.hasParam("predictionCol") else "prediction"


def _lenient(model: PipelineModel) -> PipelineModel:
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            stage.setHandleInvalid("keep")
        elif isinstance(stage, PipelineModel):
            _lenient(stage)
    return model
