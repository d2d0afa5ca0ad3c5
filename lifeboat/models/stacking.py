"""A stacked model: three frozen base recipes and a perceptron on their votes.

The stack is one ``PipelineModel`` made only of built-in stages: the three
fitted base pipelines (each writes its own ``<name>-prediction``), an
assembler of the hard votes in ``[MLP, GBT, Logistic]`` order, and the tuned
meta perceptron. It saves and loads like any pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.models.recipes import BASE_RECIPES, MULTI_MODELS
from lifeboat.models.tuning import fit_recipe


def with_votes(base_models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Apply the base models in turn; each adds its own prediction columns."""
    for r in BASE_RECIPES:
        df = base_models[r.name].transform(df)
    return df


def fit_stack(base_models: Mapping[str, PipelineModel], rows: DataFrame, parallelism: int = 4) -> PipelineModel:
    """Fit the meta perceptron on the base votes of ``rows``; base models stay frozen.

    The votes are in-sample: the base models were fitted on these rows.
    """
    return stack_on_votes(base_models, with_votes(base_models, rows), parallelism)


def stack_on_votes(base_models: Mapping[str, PipelineModel], voted: DataFrame, parallelism: int = 4) -> PipelineModel:
    """Fit the meta perceptron on rows that already carry votes, and put it behind the base models."""
    meta = fit_recipe(MULTI_MODELS, voted, parallelism, always_tune=True)
    return PipelineModel(stages=[base_models[r.name] for r in BASE_RECIPES] + list(meta.stages))


def out_of_fold_votes(rows: DataFrame, folds: int, parallelism: int = 4) -> DataFrame:
    """Votes for each row from base models that were fitted without the rows of its ``fold``.

    ``fold`` runs from 0 to ``folds - 1``. The models of a fold are tuned without it too, so
    its labels have no part in its votes. Folds are fitted at the same time: each
    leaves executors idle between the many short steps of its fits.
    """

    def votes(fold: int) -> DataFrame:
        others = rows.filter(F.col("fold") != fold)
        models = {r.name: fit_recipe(r, others, parallelism) for r in BASE_RECIPES}
        return with_votes(models, rows.filter(F.col("fold") == fold)).select(*rows.columns, *MULTI_MODELS.inputs)

    with ThreadPool(folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(rows.sparkSession)(votes), range(folds)))


def meta_model(stack: PipelineModel) -> PipelineModel:
    """The assembler and tuned perceptron at the end of a stack."""
    return PipelineModel(stages=stack.stages[len(BASE_RECIPES):])
