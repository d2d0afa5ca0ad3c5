"""Training, tuning, stacking and scoring jobs of the v2 workflow.

The work is all Spark: features and the split are DataFrame expressions,
fits are ``pyspark.ml`` estimators over training rows materialised once in
the shared folder and cached, and hold-out metrics are one aggregate over the scored rows. Only
aggregates and fitted parameters reach the driver, which assembles the small
report tables.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lifeboat.functions import round_half_up
from lifeboat.models import recipes as R
from lifeboat.models.glm import PROBABILITY_COL, fit_glm
from lifeboat.models.stacking import fit_stack, meta_model
from lifeboat.models.storage import load_model, load_scorer, prediction_col, save_model
from lifeboat.models.tuning import best_params, fit_recipe, grid_rows, multi_recipe_pipeline, release, stable
from lifeboat.operators.features import feature_table
from lifeboat.operators.metrics import binary_report
from lifeboat.operators.profile import sex_rule
from lifeboat.plans.training_data import V1_PREFIX, holdout_rows, fitting_rows, training_rows
from lifeboat.session import work_dir
from lifeboat.sources.csv_sink import read_submission, write_submission
from lifeboat.sources.tables import input_key, passenger_score, passenger_train

REPORT_SCHEMA = (
    "recipe string, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double"
)
GRID_SCHEMA = "recipe string, point string, metric double, chosen boolean"
STACK_FOLDER = "stack"
DEFAULT_PARALLELISM = 8


def side_counts(rows: DataFrame) -> dict[str, int]:
    return {r["side"]: r["count"] for r in rows.groupBy("side").count().collect()}


def holdout_metrics(scored: DataFrame, prediction_col: str) -> tuple:
    """(n, accuracy, precision, recall, f1) of a rounded prediction column against ``label``."""
    pairs = scored.select(round_half_up(prediction_col).alias("prediction"), "label")
    r = binary_report(pairs, group=[]).first()
    return (r["n"], r["accuracy"], r["precision"], r["recall"], r["f1"])


def holdout_metrics_by_recipe(scored: DataFrame, recipes: list[R.Recipe]) -> dict[str, tuple]:
    """``holdout_metrics`` of several recipes whose predictions stand side by side, in one pass."""
    votes = [F.struct(F.lit(r.name).alias("recipe"), round_half_up(r.prediction_col).alias("prediction")) for r in recipes]
    report = binary_report(scored.select("label", F.inline(F.array(*votes))), group=["recipe"]).collect()
    nothing = {r.name: (0, None, None, None, None) for r in recipes}
    return nothing | {r["recipe"]: (r["n"], r["accuracy"], r["precision"], r["recall"], r["f1"]) for r in report}


def model_rows(raw: DataFrame, recipes: list[R.Recipe]) -> DataFrame:
    """Training rows with only the features that ``recipes`` read."""
    known = training_rows(raw)
    inputs = dict.fromkeys(name for r in recipes for name in r.inputs if name in known.columns)
    return known.select("id", "label", "side", *(name for name in inputs if name != "id"))


def _report_row(name: str, n_train: int, metrics: tuple) -> tuple:
    n_test, acc, prec, rec, f1 = metrics
    return (name, n_train, n_test, acc, prec, rec, f1)


# --------------------------------------------------------------------------
# One recipe


def train_and_evaluate_rows(
    raw: DataFrame, recipe_name: str, model_path: str, parallelism: int = DEFAULT_PARALLELISM
) -> tuple[PipelineModel, tuple]:
    """Fit one recipe on the train side, save it, and measure it on the test side.

    The stacked recipe needs its base models; they are saved beside it.
    """
    recipe = R.recipe(recipe_name)
    if recipe.name == R.MULTI_MODELS.name:
        run = train_stack(raw, f"{model_path}-parts", parallelism)
        save_model(run.stack, model_path)
        report = raw.sparkSession.read.parquet(run.path("report"))
        return run.stack, tuple(report.filter(F.col("recipe") == recipe.name).first())
    rows = stable(model_rows(raw, [recipe]))
    try:
        counts = side_counts(rows)
        model = fit_recipe(recipe, fitting_rows(rows), parallelism)
        save_model(model, model_path)
        metrics = holdout_metrics(model.transform(holdout_rows(rows)), recipe.prediction_col)
    finally:
        release(rows)
    return model, _report_row(recipe.name, counts.get("train", 0), metrics)


def train_several_rows(raw: DataFrame, names: list[str], model_path: str) -> tuple[PipelineModel, tuple]:
    """Fit several recipes as one pipeline, save it, and measure its last one on the test side."""
    pipeline = multi_recipe_pipeline(names)
    rows = stable(model_rows(raw, [R.recipe(name) for name in names]))
    try:
        counts = side_counts(rows)
        model = pipeline.fit(fitting_rows(rows))
        save_model(model, model_path)
        metrics = holdout_metrics(model.transform(holdout_rows(rows)), "prediction")
    finally:
        release(rows)
    return model, _report_row(",".join(names), counts.get("train", 0), metrics)


def train_and_evaluate(
    spark: SparkSession, tables_dir: str, recipe: str = "Logistic", save_name: str = "model"
) -> DataFrame:
    """Train ``recipe`` on the labelled passengers, report hold-out metrics, save the model."""
    path = work_dir(spark, "models", save_name)
    _, row = train_and_evaluate_rows(passenger_train(spark, tables_dir), recipe, path)
    return spark.createDataFrame([row], REPORT_SCHEMA)


def _input_key(spark: SparkSession, tables_dir: str) -> str:
    return input_key(spark, tables_dir, "passenger_train")


def trained_model_path(spark: SparkSession, tables_dir: str, recipe: str = "Logistic") -> str:
    """Path of ``recipe`` trained as in ``train_and_evaluate`` on this folder's labelled table.

    Trains and saves it the first time; later calls on the same rows use the
    saved model. Its report is written last, and so marks a finished model.
    """
    path = work_dir(spark, "models", _input_key(spark, tables_dir), recipe)
    try:
        spark.read.parquet(f"{path}-report")
    except AnalysisException:
        _, row = train_and_evaluate_rows(passenger_train(spark, tables_dir), recipe, path)
        spark.createDataFrame([row], REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}-report")
    return path


# --------------------------------------------------------------------------
# The stacked ensemble


@dataclass
class StackRun:
    folder: str
    base: dict
    stack: PipelineModel

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)


def train_stack(raw: DataFrame, folder: str, parallelism: int = DEFAULT_PARALLELISM) -> StackRun:
    """Fit GBT, MLP and Logistic on the train side, then the perceptron on their votes.

    One shared split for all four fits. Saves each base model, the stack
    (holding its base models) as one pipeline, the hold-out report and the
    tuning grid of every recipe under ``folder``.
    """
    spark = raw.sparkSession
    rows = stable(model_rows(raw, R.BASE_RECIPES))
    try:
        counts = side_counts(rows)
        train, test = fitting_rows(rows), holdout_rows(rows)
        base, grid = {}, []
        # Fits are many short steps that leave most executors idle, so they run side by side.
        def fit(r: R.Recipe) -> PipelineModel:
            model = fit_recipe(r, train, parallelism, always_tune=True)
            save_model(model, os.path.join(folder, r.name))
            return model

        with ThreadPool(len(R.BASE_RECIPES)) as pool:
            models = pool.map(inheritable_thread_target(spark)(fit), R.BASE_RECIPES)
        for r, model in zip(R.BASE_RECIPES, models):
            base[r.name] = model
            grid += grid_rows(r, model)
        stack = fit_stack(base, train, parallelism)
        grid += grid_rows(R.MULTI_MODELS, meta_model(stack))
        save_model(stack, os.path.join(folder, STACK_FOLDER))
        measured = holdout_metrics_by_recipe(stack.transform(test), [*R.BASE_RECIPES, R.MULTI_MODELS])
        report = [_report_row(name, counts.get("train", 0), metrics) for name, metrics in measured.items()]
    finally:
        release(rows)
    spark.createDataFrame(grid, GRID_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "grid"))
    spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "report")
    )
    return StackRun(folder, base, stack)


def load_stack(spark: SparkSession, folder: str) -> StackRun:
    """A stack saved by ``train_stack``; raises when that run never finished.

    The report table is written last, so its presence marks a complete run.
    """
    spark.read.parquet(os.path.join(folder, "report"))
    base = {r.name: load_model(os.path.join(folder, r.name)) for r in R.BASE_RECIPES}
    return StackRun(folder, base, load_model(os.path.join(folder, STACK_FOLDER)))


def stack_for(spark: SparkSession, tables_dir: str) -> StackRun:
    """The stack trained on this folder's labelled table; trained on first use."""
    folder = work_dir(spark, "stacks", _input_key(spark, tables_dir))
    try:
        return load_stack(spark, folder)
    except AnalysisException:
        return train_stack(passenger_train(spark, tables_dir), folder)


def train_stacked_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of the three base models and the stack on one shared split."""
    run = stack_for(spark, tables_dir)
    return spark.read.parquet(run.path("report"))


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation weighted F1 of every grid point of every recipe, and the chosen point."""
    run = stack_for(spark, tables_dir)
    return spark.read.parquet(run.path("grid"))


def stacked_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stack's output for each distinct vote triple among the training rows."""
    run = stack_for(spark, tables_dir)
    train = fitting_rows(training_rows(passenger_train(spark, tables_dir)))
    scored = run.stack.transform(train)
    votes = [F.col(f"{name}-prediction") for name in ("MLP", "GBT", "Logistic")]
    return scored.groupBy(
        votes[0].alias("mlp_vote"), votes[1].alias("gbt_vote"), votes[2].alias("logistic_vote")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(R.MULTI_MODELS.prediction_col).alias("prediction"),
    )


def _fit_and_accuracy(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """The estimator model of recipe ``name`` fitted on the train side, and its hold-out accuracy.

    Only this recipe is trained; the stack's other models have no part in it.
    """
    path = trained_model_path(spark, tables_dir, name)
    return best_params(load_model(path)), spark.read.parquet(f"{path}-report").first()["accuracy"]


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the Logistic recipe fitted on the train side."""
    lr, _ = _fit_and_accuracy(spark, tables_dir, "Logistic")
    terms = [("intercept", float(lr.intercept))] + [
        (name, float(v)) for name, v in zip(R.LOGISTIC.inputs, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, estimate double")


def gbt_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the fitted boosted-tree model and its hold-out accuracy."""
    gbt, accuracy = _fit_and_accuracy(spark, tables_dir, "GBT")
    row = (
        "GBT",
        int(gbt.getNumTrees),
        int(gbt.getOrDefault("maxDepth")),
        int(gbt.getOrDefault("maxBins")),
        int(gbt.numFeatures),
        accuracy,
    )
    return spark.createDataFrame(
        [row], "recipe string, num_trees int, max_depth int, max_bins int, n_features int, holdout_accuracy double"
    )


def mlp_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen perceptron layout and tolerance, and its hold-out accuracy."""
    mlp, accuracy = _fit_and_accuracy(spark, tables_dir, "MLP")
    layers = "[" + ",".join(str(int(x)) for x in mlp.getLayers()) + "]"
    row = ("MLP", layers, float(mlp.getTol()), int(mlp.getMaxIter()), accuracy)
    return spark.createDataFrame(
        [row], "recipe string, layers string, tol double, max_iter int, holdout_accuracy double"
    )


def compare_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipe, the v1 GLM and two baselines on one shared split, ranked by accuracy."""
    run = stack_for(spark, tables_dir)
    raw = passenger_train(spark, tables_dir)
    rows = stable(training_rows(raw.withColumn("raw_sex", F.col("Sex")), with_v1=True, carry=["raw_sex"]))
    try:
        counts = side_counts(rows)
        n_train = counts.get("train", 0)
        train, test = fitting_rows(rows), holdout_rows(rows)
        v1_cols = [V1_PREFIX + c for c in ("Pclass", "Sex", "Age", "Fare")]
        glm = fit_glm(train, features=v1_cols, label="label")
        glm_pred = (F.col(PROBABILITY_COL) > F.lit(0.5)).cast("double")
        extra = [_report_row("GLM", n_train, holdout_metrics(glm.transform(test).withColumn("p", glm_pred), "p"))]
        majority = train.agg(F.avg(F.col("label").cast("double")).alias("rate")).first()["rate"]
        majority_class = 1.0 if majority is not None and majority > 0.5 else 0.0
        extra.append(
            _report_row(
                "majority", n_train, holdout_metrics(test.withColumn("p", F.lit(majority_class)), "p")
            )
        )
        rule = test.withColumn("p", sex_rule("raw_sex").cast("double"))
        extra.append(_report_row("sex_rule", n_train, holdout_metrics(rule, "p")))
    finally:
        release(rows)
    models = [tuple(r) for r in spark.read.parquet(run.path("report")).collect()]
    table = spark.createDataFrame(models + extra, REPORT_SCHEMA)
    # Seven rows: a global window is bounded by the number of recipes.
    rank = F.rank().over(Window.orderBy(F.col("accuracy").desc_nulls_last()))
    return table.withColumn("accuracy_rank", rank.cast("int"))


MULTI_RECIPES = ["GBT", "Logistic"]


def multi_model_fit(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Fit several recipes as one pipeline on the train side; score the hold-out rows.

    One row per hold-out row: key, label, each recipe's prediction and
    ``prediction`` (the last recipe's).
    """
    names = names or MULTI_RECIPES
    pipeline = multi_recipe_pipeline(names)
    rows = stable(training_rows(passenger_train(spark, tables_dir)))
    try:
        model = pipeline.fit(fitting_rows(rows))
    finally:
        release(rows)
    scored = model.transform(holdout_rows(training_rows(passenger_train(spark, tables_dir))))
    cols = [F.col(R.recipe(n).prediction_col).alias(f"{n.lower()}_prediction") for n in names]
    return scored.select("id", "label", *cols, "prediction")


# --------------------------------------------------------------------------
# Scoring with saved models


def score_saved(model_path: str, raw: DataFrame, column: str | None = None) -> DataFrame:
    """Score raw passenger rows with whichever model is saved at ``model_path``.

    The saved pipeline derives the features, with this input's own age mean. ``column``
    names another of its prediction columns, such as a base model's of a stack.
    """
    model = load_scorer(model_path)
    prediction = F.col(column or prediction_col(model)).alias("prediction")
    return model.transform(raw).select(F.col("id").alias("PassengerId"), prediction)


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-recipe predictions for every hold-out row."""
    model = load_model(trained_model_path(spark, tables_dir, "Logistic"))
    test = holdout_rows(training_rows(passenger_train(spark, tables_dir)))
    scored = model.transform(test)
    return scored.select("id", "label", F.col(R.LOGISTIC.prediction_col).alias("prediction"))


def scored_before_and_after(model: PipelineModel, path: str, raw: DataFrame) -> DataFrame:
    """Score raw passenger rows with ``model`` and with its copy saved at ``path``, side by side."""
    rows = raw.withColumn("passenger", F.struct("*"))
    before = model.transform(feature_table(rows, carry=["passenger"]))
    before = before.select("passenger.*", F.col(prediction_col(model)).alias("prediction_before"))
    loaded = load_scorer(path, carry=["prediction_before"])
    after = F.col(prediction_col(loaded)).alias("prediction_after")
    return loaded.transform(before).select(F.col("id").alias("PassengerId"), "prediction_before", after)


def model_save(spark: SparkSession, tables_dir: str, save_name: str = "model", recipe: str = "Logistic") -> DataFrame:
    """Fit ``recipe``, save it under ``save_name`` (overwriting), reload, and score the unlabelled rows both ways."""
    path = work_dir(spark, "models", _input_key(spark, tables_dir), save_name)
    model, _ = train_and_evaluate_rows(passenger_train(spark, tables_dir), recipe, path)
    return scored_before_and_after(model, path, passenger_score(spark, tables_dir))


def model_load(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the model saved at ``model_path``, of any recipe, and score the unlabelled passengers.

    A path without a model is an error. Without a path, the Logistic model of
    this folder's labelled table is used.
    """
    path = model_path or trained_model_path(spark, tables_dir, "Logistic")
    return score_saved(path, passenger_score(spark, tables_dir))


def export_predictions(model_path: str, raw: DataFrame, out_dir: str, column: str | None = None) -> str:
    """Score ``raw`` with the saved model (see ``score_saved``) and write the submission CSV folder."""
    scored = score_saved(model_path, raw, column)
    submission = scored.select("PassengerId", F.col("prediction").try_cast("int").alias("Survived"))
    return write_submission(submission, out_dir)


def predict_and_export(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Submission of the model saved at ``model_path`` for the unlabelled passengers (see ``model_load``)."""
    path = model_path or trained_model_path(spark, tables_dir, "Logistic")
    out = work_dir(spark, "exports", uuid.uuid4().hex)
    export_predictions(path, passenger_score(spark, tables_dir), out)
    return read_submission(spark, out)


def predict_stacked_and_export(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Submission of the stack saved at ``model_path`` for the unlabelled passengers (see ``model_load``)."""
    path = model_path or stack_for(spark, tables_dir).path(STACK_FOLDER)
    out = work_dir(spark, "exports", uuid.uuid4().hex)
    export_predictions(path, passenger_score(spark, tables_dir), out)
    return read_submission(spark, out)


def base_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes of the saved GBT, MLP and Logistic models for every unlabelled row."""
    run = stack_for(spark, tables_dir)
    df = feature_table(passenger_score(spark, tables_dir))
    for name in ("GBT", "MLP", "Logistic"):
        df = load_model(run.path(name)).transform(df)
    return df.select(
        F.col("id").alias("PassengerId"),
        F.col("GBT-prediction").alias("gbt_prediction"),
        F.col("MLP-prediction").alias("mlp_prediction"),
        F.col("Logistic-prediction").alias("logistic_prediction"),
    )
