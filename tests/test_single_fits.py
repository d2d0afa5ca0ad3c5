"""Asking for one recipe's fit trains that recipe alone."""

from dataclasses import replace

import pytest

from lifeboat.plans import training_jobs
from lifeboat.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def passengers(spark, tmp_path_factory):
    # Made-up passengers: most women survive, most men don't.
    schema = TABLE_SCHEMAS["passenger_train"]
    made = {"Name": "Doe, Mr. A", "Ticket": "1", "Embarked": "S"}
    rows = []
    for n in range(200):
        woman = n % 2
        values = made | {"PassengerId": n, "Survived": int(n % 9 == 0) ^ woman, "Pclass": n % 3 + 1, "Sex": ("male", "female")[woman], "Age": float(n % 50 + 1)}
        rows.append(tuple(values.get(name) for name in schema.names))
    folder = tmp_path_factory.mktemp("passengers")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / "passenger_train.parquet"))
    return str(folder)


@pytest.fixture
def trained(monkeypatch):
    """The names of the recipes that are fitted, each in a few steps."""
    names, fit = [], training_jobs.fit_recipe

    def short(recipe, *given, **more):
        names.append(recipe.name)
        return fit(replace(recipe, max_iter=5), *given, **more)

    monkeypatch.setattr(training_jobs, "fit_recipe", short)
    return names


def test_trees_are_fitted_alone(spark, passengers, trained):
    row = training_jobs.gbt_fit(spark, passengers).first()
    assert trained == ["GBT"]
    assert row[:5] == ("GBT", 5, 3, 10, 7) and row.holdout_accuracy > 0.7


def test_the_logistic_model_is_fitted_alone(spark, passengers, trained):
    terms = {row.term: row.estimate for row in training_jobs.logistic_fit(spark, passengers).collect()}
    assert trained == ["Logistic"]
    assert list(terms) == ["intercept", "pclass", "sex", "age", "embarkedClass"] and terms["sex"] > 0
