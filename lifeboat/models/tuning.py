"""Fitting recipes and reporting their tuning grids.

Tuning is ``CountedSplit``: one seeded 80/20 split of the given
rows, every grid point fitted on the 80% side (in parallel, up to
``parallelism`` at once) and scored by weighted F1 on the 20% side, then the
best point refitted on all given rows. A one-point grid has nothing to
choose, so unless its validation metric is wanted the estimator is fitted
directly, saving a full fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame

from lifeboat.models.recipes import Recipe, recipe
from lifeboat.session import work_dir


def stable(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows checkpointed to the shared folder and cached.

    Iterative fits scan their input many times. The checkpoint computes the rows
    exactly once and cuts the lineage: a lost cached block is read again, not
    recomputed from the raw inputs, and Spark removes the copy when nothing refers
    to it any more. The rows keep their partitions, on which the tuner's
    inner split depends, unless the caller asks for a number of them. Call
    ``release`` when done.
    """
    work_dir(df.sparkSession)
    rows = (df.repartition(partitions) if partitions else df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return rows.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()


def release(df: DataFrame) -> None:
    df.unpersist()


def fit_recipe(recipe: Recipe, rows: DataFrame, parallelism: int = 4, always_tune: bool = False) -> PipelineModel:
    """Fit ``recipe`` (assembler + estimator, tuned over its grid) on ``rows``."""
    est = recipe.estimator()
    grid = recipe.grid(est)
    if len(grid) == 1 and not always_tune:
        stage = est.copy(grid[0])
        return Pipeline(stages=[recipe.assembler(), stage]).fit(rows)
    return recipe.pipeline(parallelism).fit(rows)


def multi_recipe_pipeline(names: list[str], parallelism: int = 4) -> Pipeline:
    """Several named recipes in one pipeline, fitted in order on one table.

    Each recipe assembles its own vector and writes its own columns; a final
    ``SQLTransformer`` copies the last recipe's prediction to ``prediction``.
    An unknown name raises before anything is fitted.
    """
    chosen = [recipe(n) for n in names]
    if not chosen:
        raise ValueError("no recipe named")
    stages = []
    for r in chosen:
        grid = r.grid(r.estimator())
        stages += [r.assembler(), r.estimator().copy(grid[0]) if len(grid) == 1 else r.tuner(parallelism)]
    last = chosen[-1].prediction_col
    stages.append(SQLTransformer(statement=f"SELECT *, `{last}` AS prediction FROM __THIS__"))
    return Pipeline(stages=stages)


def format_value(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        text = repr(v)
        if "e" in text:
            mantissa, exponent = text.split("e")
            text = f"{mantissa}e{int(exponent)}"
        return text
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(format_value(x) for x in v) + "]"
    return str(v)


def point_label(param_map: dict) -> str:
    """``name=value`` pairs sorted by name and joined by ``;``."""
    pairs = sorted((p.name, format_value(v)) for p, v in param_map.items())
    return ";".join(f"{k}={v}" for k, v in pairs)


def grid_rows(recipe: Recipe, model: PipelineModel) -> list[tuple[str, str, float, bool]]:
    """(recipe, point, validation metric, chosen) for every grid point of a tuned model."""
    tvs = model.stages[-1]
    if not isinstance(tvs, TrainValidationSplitModel):
        raise ValueError(f"{recipe.name} model was fitted without its tuner")
    maps = tvs.getEstimatorParamMaps()
    metrics = list(tvs.validationMetrics)
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    return [(recipe.name, point_label(m), float(v), i == best) for i, (m, v) in enumerate(zip(maps, metrics))]


def best_params(model: PipelineModel):
    """The fitted estimator model (inside a tuner or not) of a recipe pipeline."""
    last = model.stages[-1]
    return last.bestModel if isinstance(last, TrainValidationSplitModel) else last
