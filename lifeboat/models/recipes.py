"""The four model recipes of the v2 workflow.

A recipe is a feature vector (slot order matters), an estimator with its
fixed parameters, and a tuning grid. Every recipe writes its own output
columns (``<name>-prediction``, ``<name>-rawPrediction``,
``<name>-probability``) so several models can score one table side by side,
which stacking needs. Category codes are plain numbers: no one-hot encoding,
indexing or scaling, as in the workflow being reproduced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder

from lifeboat import presets
from lifeboat.models.shared_fits import CountedSplit, CountedTrees, SharedLogistic, SharedPerceptron

SEED = 42
LABEL = "label"


@dataclass(frozen=True)
class Recipe:
    name: str
    inputs: Sequence[str]
    build: Callable[["Recipe"], object]
    grid: Callable[[object], list]
    max_iter: int
    params: dict = field(default_factory=dict)

    @property
    def features_col(self) -> str:
        return f"{self.name}-features"

    @property
    def prediction_col(self) -> str:
        return f"{self.name}-prediction"

    @property
    def raw_col(self) -> str:
        return f"{self.name}-rawPrediction"

    @property
    def probability_col(self) -> str:
        return f"{self.name}-probability"

    def estimator(self):
        est = self.build(self)
        est.setFeaturesCol(self.features_col).setLabelCol(LABEL).setPredictionCol(self.prediction_col)
        est.setRawPredictionCol(self.raw_col).setProbabilityCol(self.probability_col)
        return est

    def evaluator(self) -> MulticlassClassificationEvaluator:
        """Weighted F1, the tuning objective."""
        return MulticlassClassificationEvaluator(
            metricName="f1", labelCol=LABEL, predictionCol=self.prediction_col
        )

    def assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=list(self.inputs), outputCol=self.features_col, handleInvalid="error")

    def tuner(self, parallelism: int = 4, train_ratio: float = presets.TUNING_TRAIN_RATIO) -> CountedSplit:
        est = self.estimator()
        return CountedSplit(
            estimator=est,
            estimatorParamMaps=self.grid(est),
            evaluator=self.evaluator(),
            trainRatio=train_ratio,
            parallelism=parallelism,
            seed=SEED,
        )

    def pipeline(self, parallelism: int = 4) -> Pipeline:
        """Assembler plus tuned estimator: fitted, it scores feature-table rows directly."""
        return Pipeline(stages=[self.assembler(), self.tuner(parallelism)])


def _logistic(r: Recipe):
    return SharedLogistic(maxIter=r.max_iter)


def _logistic_grid(est):
    # The grid never sets regParam (default 0), so every point is the plain
    # maximum-likelihood fit; it is kept as the workflow defines it.
    return (
        ParamGridBuilder()
        .addGrid(est.standardization, [True, False])
        .addGrid(est.elasticNetParam, [0.25, 0.5, 0.75])
        .build()
    )


def _gbt(r: Recipe):
    return CountedTrees(maxIter=r.max_iter, seed=SEED)


def _gbt_grid(est):
    return ParamGridBuilder().addGrid(est.maxBins, [10]).addGrid(est.maxDepth, [3]).build()


def _mlp(r: Recipe):
    return SharedPerceptron(maxIter=r.max_iter, seed=SEED)


# Perceptron layouts: 7 inputs, four sigmoid hidden layers of equal width, 2 outputs.
MLP_LAYERS = [[7, 2, 2, 2, 2, 2], [7, 3, 3, 3, 3, 2], [7, 4, 4, 4, 4, 2], [7, 5, 5, 5, 5, 2]]
MLP_TOLS = [1e-6, 1e-8, 1e-12]
# Stacked perceptron layouts over the three votes.
STACK_LAYERS = [[3, 6, 2], [3, 6, 6, 2], [3, 4, 2], [3, 4, 4, 2]]


def _mlp_grid(est):
    return ParamGridBuilder().addGrid(est.tol, MLP_TOLS).addGrid(est.layers, MLP_LAYERS).build()


def _stack_grid(est):
    return ParamGridBuilder().addGrid(est.layers, STACK_LAYERS).build()


LOGISTIC = Recipe("Logistic", presets.VECTOR_LOGISTIC, _logistic, _logistic_grid, max_iter=100)
GBT = Recipe("GBT", presets.VECTOR_GBT, _gbt, _gbt_grid, max_iter=100)
MLP = Recipe("MLP", presets.VECTOR_MLP, _mlp, _mlp_grid, max_iter=200)
MULTI_MODELS = Recipe(
    "MultiModels",
    [f"{name}-prediction" for name in presets.VECTOR_STACK_RECIPES],
    _mlp,
    _stack_grid,
    max_iter=100,
)

RECIPES = {r.name: r for r in (LOGISTIC, GBT, MLP, MULTI_MODELS)}
BASE_RECIPES = [GBT, MLP, LOGISTIC]


def recipe(name: str) -> Recipe:
    try:
        return RECIPES[name]
    except KeyError:
        raise ValueError(f"unknown recipe {name!r}; known: {sorted(RECIPES)}") from None
