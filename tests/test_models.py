"""Fitted models checked by the conditions their optimum must satisfy."""

import math
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lifeboat.models import recipes as R
from lifeboat.models.glm import LOG_ODDS_COL, PROBABILITY_COL, coefficients, fit_glm
from lifeboat.models.storage import load_model, load_scorer, prediction_col
from lifeboat.models.tuning import best_params, fit_recipe, format_value, multi_recipe_pipeline, point_label
from lifeboat.operators.split import key_hash_side, random_split
from lifeboat.plans import glm_jobs, training_jobs
from lifeboat.plans.training_data import holdout_rows, fitting_rows, training_rows
from lifeboat.sources.tables import passenger_train
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def raw(spark):
    return passenger_train(spark, tables_dir("sf0.001"))


def _score_equations(df, label, prob, features):
    """Mean of (label - p) * x for the intercept and every feature."""
    resid = F.col(label).cast("double") - F.col(prob)
    return df.agg(F.avg(resid).alias("intercept"), *[F.avg(resid * F.col(c)).alias(c) for c in features]).first()


def test_glm_score_equations_vanish(raw):
    rows = glm_jobs.glm_training_rows(raw)
    model = fit_glm(rows)
    eq = _score_equations(model.transform(rows), "Survived", PROBABILITY_COL, ["Pclass", "Sex", "Age", "Fare"])
    assert all(abs(v) < 1e-6 for v in eq), eq
    assert [t for t, _ in coefficients(model)] == ["intercept", "Pclass", "Sex", "Age", "Fare"]


def test_glm_with_one_binary_feature_fits_group_means(spark):
    # Made-up rows: one 0/1 feature; the fitted probability must be the group's label mean.
    rows = [(float(i % 2), 1 if (i % 2 == 1 and i % 3 != 0) or i % 5 == 0 else 0) for i in range(60)]
    df = spark.createDataFrame(rows, "x double, y int")
    model = fit_glm(df, features=["x"], label="y")
    got = model.transform(df.withColumn("y", F.col("y").cast("double"))).groupBy("x").agg(
        F.avg("y").alias("mean"), F.first(PROBABILITY_COL).alias("p")
    )
    for r in got.collect():
        assert r.p == pytest.approx(r.mean, abs=1e-9)


def test_link_and_response_cuts_differ(raw, spark):
    model = glm_jobs.fitted_glm(raw)
    scored = glm_jobs.score_glm(model, raw)
    by_link = scored.filter(F.col(LOG_ODDS_COL) > 0.5).count()
    by_prob = scored.filter(F.col(PROBABILITY_COL) > 1 / (1 + math.exp(-0.5))).count()
    assert by_link == by_prob
    assert scored.filter(F.col(PROBABILITY_COL) > 0.5).count() >= by_link


def test_logistic_recipe_is_the_unpenalised_fit(raw):
    rows = fitting_rows(training_rows(raw)).cache()
    model = fit_recipe(R.LOGISTIC, rows, parallelism=2)
    lr = best_params(model)
    assert lr.getOrDefault("regParam") == 0.0
    scored = model.transform(rows).withColumn("p1", vector_to_array(R.LOGISTIC.probability_col)[1])
    eq = _score_equations(scored, "label", "p1", list(R.LOGISTIC.inputs))
    assert all(abs(v) < 1e-3 for v in eq), eq


def test_key_hash_side_depends_on_key_only(spark):
    a = spark.range(0, 500).select(F.col("id"), key_hash_side(F.col("id")).alias("side"))
    b = spark.range(250, 300).select(F.col("id"), key_hash_side(F.col("id")).alias("side")).repartition(7)
    whole = {r.id: r.side for r in a.collect()}
    assert all(whole[r.id] == r.side for r in b.collect())
    share = sum(1 for s in whole.values() if s == "train") / len(whole)
    assert 0.6 < share < 0.8


def test_random_split_covers_input(raw):
    sides = random_split(raw.select("PassengerId"))
    n = raw.count()
    n_train = sides.filter("side = 'train'").count()
    assert sides.count() == n and sides.filter("side = 'test'").count() + n_train == n
    assert abs(n_train / n - 0.7) <= 4 * math.sqrt(0.21 / n)
    again = random_split(raw.select("PassengerId"))
    assert sorted(map(tuple, sides.collect())) == sorted(map(tuple, again.collect()))


def test_grid_points_are_labelled_as_written():
    est = R.MLP.estimator()
    labels = [point_label(m) for m in R.MLP.grid(est)]
    assert "layers=[7,2,2,2,2,2];tol=1e-6" in labels and len(set(labels)) == 12
    assert format_value(True) == "true" and format_value(0.25) == "0.25" and format_value(1e-12) == "1e-12"


def test_unknown_recipe_is_an_error():
    with pytest.raises(ValueError):
        R.recipe("Forest")


def test_saved_model_predicts_the_same(raw, tmp_path, spark):
    path = str(tmp_path / "model")
    model, row = training_jobs.train_and_evaluate_rows(raw, "Logistic", path)
    n_train, n_test = row[1], row[2]
    assert n_train + n_test == training_rows(raw).count()
    test = holdout_rows(training_rows(raw))
    before = model.transform(test).select("id", R.LOGISTIC.prediction_col)
    after = load_model(path).transform(test).select("id", R.LOGISTIC.prediction_col)
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    # Saving again under the same name replaces the model.
    training_jobs.train_and_evaluate_rows(raw.filter("PassengerId % 2 = 0"), "Logistic", path)
    assert load_model(path).stages[-1].uid != model.stages[-1].uid
    majority = test.agg(F.avg("label")).first()[0]
    assert row[3] > max(majority, 1 - majority)


def test_missing_model_path_is_an_error(tmp_path):
    with pytest.raises(Exception):
        load_model(str(tmp_path / "nothing-here"))


@pytest.fixture(scope="module")
def run(raw, tmp_path_factory):
    return training_jobs.train_stack(raw, str(tmp_path_factory.mktemp("stack")), parallelism=8)


def test_recipes_are_ranked_beside_baselines(spark, run, monkeypatch):
    monkeypatch.setattr(training_jobs, "stack_for", lambda *_: run)
    ranked = {r.recipe: r for r in training_jobs.compare_recipes(spark, tables_dir()).collect()}
    assert set(ranked) == {"GBT", "MLP", "Logistic", "MultiModels", "GLM", "majority", "sex_rule"}
    assert len({(r.n_train, r.n_test) for r in ranked.values()}) == 1
    assert all(ranked[name].accuracy > ranked["majority"].accuracy for name in ("GBT", "MLP", "Logistic", "MultiModels", "GLM"))
    assert all(r.accuracy_rank == 1 + sum(x.accuracy > r.accuracy for x in ranked.values()) for r in ranked.values())


def test_stack_answers_each_vote_once(spark, run, raw, monkeypatch):
    monkeypatch.setattr(training_jobs, "stack_for", lambda *_: run)
    rows = training_jobs.stacked_fit(spark, tables_dir()).collect()
    assert len({r[:3] for r in rows}) == len(rows) <= 8
    assert sum(r.n_rows for r in rows) == fitting_rows(training_rows(raw)).count()
    assert all(r.prediction == r.mlp_vote for r in rows if r.mlp_vote == r.gbt_vote == r.logistic_vote)


def test_stack_laws(raw, run, spark):
    report = {r.recipe: r for r in spark.read.parquet(run.path("report")).collect()}
    assert set(report) == {"GBT", "MLP", "Logistic", "MultiModels"}
    assert len({(r.n_train, r.n_test) for r in report.values()}) == 1
    grid = spark.read.parquet(run.path("grid"))
    counts = {r.recipe: (r.n, r.chosen) for r in grid.groupBy("recipe").agg(
        F.count("*").alias("n"), F.sum(F.col("chosen").cast("int")).alias("chosen")).collect()}
    assert counts == {"Logistic": (6, 1), "GBT": (1, 1), "MLP": (12, 1), "MultiModels": (4, 1)}
    best = grid.groupBy("recipe").agg(F.max("metric").alias("m")).join(grid.filter("chosen"), "recipe")
    assert all(r.m == r.metric for r in best.collect())
    test = holdout_rows(training_rows(raw))
    scored = load_model(run.path("stack")).transform(test)
    votes = ["MLP-prediction", "GBT-prediction", "Logistic-prediction"]
    per_vote = scored.groupBy(*votes).agg(F.countDistinct(R.MULTI_MODELS.prediction_col).alias("k"))
    assert per_vote.count() <= 8 and per_vote.filter("k > 1").count() == 0
    gbt = best_params(run.base["GBT"])
    assert gbt.getNumTrees == 100 and max(t.depth for t in gbt.trees) <= 3
    # Each base model's vote in the chain equals that model applied alone.
    for name in ("GBT", "MLP", "Logistic"):
        alone = load_model(run.path(name)).transform(test).select("id", f"{name}-prediction")
        chained = scored.select("id", f"{name}-prediction")
        assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, chained.collect()))


def test_multi_recipe_pipeline(raw):
    with pytest.raises(ValueError):
        multi_recipe_pipeline(["Logistic", "Forest"])
    rows = fitting_rows(training_rows(raw)).cache()
    scored = multi_recipe_pipeline(["MLP", "Logistic"], parallelism=8).fit(rows).transform(rows)
    assert scored.filter(F.col("prediction") != F.col(R.LOGISTIC.prediction_col)).count() == 0
    assert {R.MLP.prediction_col, R.LOGISTIC.prediction_col} <= set(scored.columns)
    assert scored.count() == rows.count()


def test_several_recipes_are_saved_as_one_pipeline(raw, tmp_path):
    path = str(tmp_path / "several")
    model, (name, _, n_test, accuracy, *_) = training_jobs.train_several_rows(raw, ["GBT", "Logistic"], path)
    test = holdout_rows(training_rows(raw))
    assert name == "GBT,Logistic" and n_test == test.count() and accuracy > 0.5
    assert prediction_col(load_model(path)) == "prediction"
    again = load_model(path).transform(test).select("id", "prediction").collect()
    assert sorted(again) == sorted(model.transform(test).select("id", "prediction").collect())


def test_glm_baseline_cuts_log_odds(raw, spark, tmp_path):
    score = spark.read.parquet(tables_dir("sf0.001") + "/passenger_score.parquet")
    acc, path = glm_jobs.run_glm_baseline(raw, score, str(tmp_path / "glm"))
    assert 0.5 < acc <= 1.0
    written = sorted(tuple(r) for r in spark.read.option("header", True).schema(
        "PassengerId bigint, Survived int").csv(path).collect())
    model = glm_jobs.fitted_glm(raw)
    expect = sorted((r.PassengerId, int(r.log_odds > 0.5)) for r in glm_jobs.score_glm(model, score).collect())
    assert written == expect


def test_a_named_model_is_loaded_and_scores_nan_rows(spark, tmp_path):
    raw = training_jobs.passenger_train(spark, tables_dir())
    path = str(tmp_path / "named")
    training_jobs.train_and_evaluate_rows(raw, "Logistic", path)
    odd = raw.drop("Survived").limit(5).withColumn("Age", F.lit(float("nan")))
    assert training_jobs.score_saved(path, odd).count() == 5
    assert training_jobs.model_load(spark, tables_dir(), model_path=path).count() > 0
    with pytest.raises(Exception):
        training_jobs.predict_and_export(spark, tables_dir(), model_path=str(tmp_path / "missing"))


def test_any_saved_model_gives_its_own_answer_for_raw_rows(spark, run, raw, tmp_path):
    score = training_jobs.passenger_score(spark, tables_dir())
    for name, fitted in [*run.base.items(), ("MultiModels", run.stack)]:
        path = run.path("stack" if name == "MultiModels" else name)
        assert prediction_col(load_scorer(path)) == f"{name}-prediction"
        both = training_jobs.scored_before_and_after(fitted, path, score)
        assert both.filter(~F.col("prediction_before").eqNullSafe(F.col("prediction_after"))).count() == 0
        wanted = sorted(map(tuple, both.select("PassengerId", "prediction_after").collect()))
        assert len(wanted) == score.count()
        assert sorted(map(tuple, training_jobs.model_load(spark, tables_dir(), path).collect())) == wanted
        exported = training_jobs.predict_and_export(spark, tables_dir(), path).collect()
        assert sorted(map(tuple, exported)) == [(key, int(answer)) for key, answer in wanted]


def test_ages_that_are_no_number_do_not_stop_training(spark, raw, tmp_path):
    odd = F.when(F.col("PassengerId") % 50 == 0, F.lit(float("nan"))).when(F.col("PassengerId") % 50 == 1, F.lit(float("inf")))
    rows = raw.withColumn("Age", odd.otherwise(F.col("Age")))
    missing = raw.withColumn("Age", F.when(F.col("PassengerId") % 50 > 1, F.col("Age")))
    _, report = training_jobs.train_and_evaluate_rows(rows, "Logistic", str(tmp_path / "odd"))
    assert report == training_jobs.train_and_evaluate_rows(missing, "Logistic", str(tmp_path / "missing"))[1]
