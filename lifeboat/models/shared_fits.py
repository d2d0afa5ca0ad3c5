"""Estimators that fit a whole grid of settings, but only once where settings give the same model.

They count equal rows before the fit (see ``counted_rows``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from multiprocessing.pool import ThreadPool
from threading import Lock

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.models.counted_rows import COUNT, counted, recounted
from lifeboat.models.perceptron import fitted_weights


class _Fits:
    """``(index, model)`` of each point of a grid; several threads may ask for the next at a time."""

    def __init__(self, model: Callable, n: int):
        self.model, self.places = model, iter(range(n))

    def __iter__(self) -> Iterator:
        return self

    def __next__(self) -> tuple:
        place = next(self.places)
        return place, self.model(place)


def _settings(estimator, point: dict) -> dict:
    return {param.name: value for param, value in estimator.copy(point).extractParamMap().items()}


def _fitted(estimator, rows: DataFrame, points: Sequence[dict], settings: list[dict], reuse: Callable) -> _Fits:
    """Models for ``points``; those with equal ``settings`` are fitted from the loosest to the strictest tolerance.

    A point gets the model of the one before it when ``reuse`` says that it would be the same.
    """
    keys = [str(sorted((name, value) for name, value in each.items() if name != "tol")) for each in settings]
    alike, locks, models = defaultdict(list), {key: Lock() for key in keys}, {}
    for place in sorted(range(len(points)), key=lambda place: -settings[place]["tol"]):
        alike[keys[place]].append(place)

    def model(wanted: int):
        last = None
        with locks[keys[wanted]]:
            for place in alike[keys[wanted]]:
                if place not in models:
                    same = last is not None and reuse(settings[last], settings[place], models[last])
                    models[place] = models[last] if same else estimator.fit(rows, points[place])
                if place == wanted:
                    return models[place]
                last = place

    return _Fits(model, len(points))


class _Counting:
    """Fits on counted rows, which weigh as much as the rows that they stand for."""

    def _counted(self, dataset: DataFrame) -> DataFrame:
        return counted(dataset, self.getFeaturesCol(), self.getLabelCol())

    def _fit(self, dataset: DataFrame):
        model = super(_Counting, self.copy({self.weightCol: COUNT}))._fit(self._counted(dataset))
        model.clear(model.weightCol)
        return model


class CountedTrees(_Counting, GBTClassifier):
    """Boosted trees on counted rows."""


class SharedLogistic(_Counting, LogisticRegression):
    """Without a penalty, neither its kind nor the scale that it is measured on has a part in the fit."""

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator:
        settings = [_settings(self, point) for point in paramMaps]
        for each in settings:
            if each["regParam"] == 0:
                del each["elasticNetParam"], each["standardization"]
        return _fitted(self.copy(), self._counted(dataset), paramMaps, settings, lambda last, this, model: last["tol"] == this["tol"])


class SharedPerceptron(_Counting, MultilayerPerceptronClassifier):
    """The tolerance only decides when a fit ends. One that went on to the last iteration allowed
    takes the same steps with any smaller tolerance.

    Spark's own fit knows no weights. It gives the first weights and makes the model of the last ones.
    """

    def _fit(self, dataset: DataFrame):
        rows = self._counted(dataset)
        still = self.copy({self.maxIter: 0})
        unfitted = MultilayerPerceptronClassifier._fit
        start = self.getInitialWeights() if self.isSet(self.initialWeights) else unfitted(still, rows).weights
        weights, steps = fitted_weights(
            rows, self.getFeaturesCol(), self.getLabelCol(), self.getLayers(), start.toArray(), self.getMaxIter(), self.getTol()
        )
        model = self._copyValues(unfitted(still.setInitialWeights(Vectors.dense(weights)), rows))
        model.steps = steps
        return model

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator:
        def reuse(last: dict, this: dict, model) -> bool:
            return last["tol"] == this["tol"] or model.steps >= this["maxIter"]

        return _fitted(self.copy(), self._counted(dataset), paramMaps, [_settings(self, point) for point in paramMaps], reuse)


class CountedSplit(TrainValidationSplit):
    """Deals the rows into the same two parts, but counts equal ones while it does so.

    All fits and all metrics then need one pass over the rows together.
    """

    def _fit(self, dataset: DataFrame) -> TrainValidationSplitModel:
        estimator, points = self.getEstimator(), self.getEstimatorParamMaps()
        columns = estimator.getFeaturesCol(), estimator.getLabelCol()
        dealt = dataset.select(*columns, (F.rand(self.getSeed()) >= self.getTrainRatio()).alias("held_out"))
        rows = counted(dealt, *columns, "held_out")
        unseen, whole = rows.filter("held_out"), recounted(rows, *columns)
        evaluator = self.getEvaluator().copy()
        evaluator.setWeightCol(COUNT)
        models = estimator.fitMultiple(rows.filter("NOT held_out"), points)
        in_thread = inheritable_thread_target(dataset.sparkSession)

        def measured(_: int) -> tuple[int, float]:
            place, model = next(models)
            return place, evaluator.evaluate(model.transform(unseen))

        with ThreadPool(min(self.getParallelism(), len(points)) + 1) as pool:
            # A single point is the best one, so its last fit needn't wait for the metric.
            only = pool.apply_async(in_thread(estimator.fit), (whole, points[0])) if len(points) == 1 else None
            metrics = [metric for _, metric in sorted(pool.map(in_thread(measured), range(len(points)), chunksize=1))]
            pick = np.argmax if evaluator.isLargerBetter() else np.argmin
            best = only.get() if only else estimator.fit(whole, points[pick(metrics)])
        return self._copyValues(TrainValidationSplitModel(best, metrics))
