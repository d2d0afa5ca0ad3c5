"""Hand-computed feature values on a few made-up passengers with odd values."""

import math

import pytest

from lifeboat.operators.features import feature_table
from lifeboat.operators.impute import impute_mean, impute_with_means
from lifeboat.schemas import PASSENGER_TRAIN

# Invented passengers: a quoted nickname, a missing age and fare, a zero age,
# a trailing-space cabin, an unknown port, a name without a title, a name
# without a space after the comma.
ROWS = [
    (1, 0, 3, "Ames, Mr. Al", "male", 20.0, 0, 0, "T1", 8.0, None, "S"),
    (2, 1, 1, 'Bell, Mrs. Bo "B"', "female", 40.0, 1, 0, "T2", 80.0, "C85", "C"),
    (3, 1, 3, "Cole, Mlle. Cy", "female", None, 0, 0, "T3", None, None, "Q"),
    (4, 1, 2, "Dunn, Master. Di", "male", 0.0, 1, 2, "T4", 24.0, "F G63", "S"),
    (5, 1, 1, "Eyre, the Countess. of", "female", 30.0, 0, 0, "T5", 88.0, "B77 ", None),
    (6, 0, 1, "Ford, Dona. Fi", None, 50.0, 0, 1, "T6", 0.0, "A1  A2", "X"),
    (7, 0, 3, "Gray Gil", "Male", None, 0, 0, "T7", 10.0, None, "q"),
    (8, 0, 2, "Hale,Mr. H. Ho", "male", 100.0, 2, 0, "T8", 14.0, "C23 C25 C27", "S"),
]

# Expected v2 columns: sex, age, fare, numberOfCabin, embarkedClass, family, isAlone, title.
V2 = {
    1: (0, 20, 8, 0, 1, 0, 1, 4),
    2: (1, 40, 80, 1, 2, 1, 0, 3),
    3: (1, 30, 0, 0, 0, 0, 1, 1),
    4: (0, 30, 24, 2, 1, 3, 0, 2),
    5: (1, 30, 88, 1, 2, 0, 1, 0),
    6: (1, 50, 0, 3, 2, 1, 0, 0),
    7: (1, 30, 10, 0, 2, 0, 1, 0),
    8: (0, 100, 14, 3, 1, 2, 0, 0),
}
# Expected v1 columns: Sex, Age, Fare.
V1 = {
    1: (1, 20, 8), 2: (0, 40, 80), 3: (0, 40, 32), 4: (1, 0, 24),
    5: (0, 30, 88), 6: (0.5, 50, 0), 7: (0.5, 40, 10), 8: (1, 100, 14),
}


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, PASSENGER_TRAIN)


def test_v2_features(edge):
    got = {
        r.id: (r.sex, r.age, r.fare, r.numberOfCabin, r.embarkedClass, r.family, r.isAlone, r.title)
        for r in feature_table(edge).collect()
    }
    assert got == {k: tuple(float(x) if i != 6 else x for i, x in enumerate(v)) for k, v in V2.items()}


def test_v1_imputation(edge):
    got = {r.PassengerId: (r.Sex, r.Age, r.Fare) for r in impute_mean(edge).collect()}
    for k, want in V1.items():
        assert all(math.isclose(a, b) for a, b in zip(got[k], want)), (k, got[k], want)


def test_frozen_means_do_not_depend_on_batch(edge, spark):
    score = edge.drop("Survived")
    whole = {r.PassengerId: tuple(r) for r in impute_with_means(score, ["PassengerId"], mean_source=edge).collect()}
    part = {
        r.PassengerId: tuple(r)
        for r in impute_with_means(score.filter("PassengerId > 4"), ["PassengerId"], mean_source=edge).collect()
    }
    assert all(whole[k] == v for k, v in part.items())


def test_nan_is_not_missing_for_v2_but_is_for_v1(spark):
    rows = [(1, 1, 1, "A, Mr. B", "male", float("nan"), 0, 0, "T", float("nan"), None, "S"),
            (2, 0, 2, "C, Mrs. D", "female", 10.0, 0, 0, "T", 5.0, None, "S")]
    df = spark.createDataFrame(rows, PASSENGER_TRAIN)
    v2 = {r.id: r for r in feature_table(df).collect()}
    assert math.isnan(v2[1].fare) and math.isnan(v2[1].age) and math.isnan(v2[2].age) is False
    v1 = {r.PassengerId: r for r in impute_mean(df).collect()}
    assert v1[1].Fare == 5.0 and v1[1].Age == 10.0
