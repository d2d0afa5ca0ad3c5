"""Gaps filled from similar passengers, against fits repeated row by row."""

import math

import numpy as np
import pytest

from lifeboat.functions import sex_code_v1, title_feature
from lifeboat.operators import similar
from lifeboat.sources.tables import passenger_train
from tests.conftest import tables_dir


def by_hand(values, titles):
    """Fill one column after the other by a least-squares fit on the rest, until nothing moves."""
    known = np.isfinite(values)
    used = [c for c in range(values.shape[1]) if known[:, c].any()]
    dummies = np.equal.outer(titles, sorted(set(titles))).astype(float)
    filled = np.where(known, values, 20.0)
    spread = [values[known[:, c], c].std() or 1 for c in used]
    for _ in range(1000):
        before = filled.copy()
        for c in used:
            rest = np.column_stack([dummies, *(filled[:, o] for o in used if o != c)])
            having = rest[known[:, c]]
            fit = np.linalg.lstsq(having.T @ having, having.T @ filled[known[:, c], c], rcond=1e-12)[0]
            filled[~known[:, c], c] = rest[~known[:, c]] @ fit
        if (np.abs(filled - before)[:, used] / spread).max() < 1e-7:
            break
    filled[:, [c for c in range(values.shape[1]) if c not in used]] = math.nan
    return filled


@pytest.mark.parametrize("folder,without", [("sf0.001", None), ("odd", None), ("odd", "Fare")])
def test_fills_match_repeated_fits(spark, folder, without):
    train = passenger_train(spark, tables_dir(folder))
    if without:
        train = train.withColumn(without, train[without] * float("nan"))
    rows = train.select("PassengerId", "Survived", *[sex_code_v1(c) if c == "Sex" else train[c].cast("double") for c in similar.COLUMNS], title_feature("Name")).collect()
    values = np.array([[math.nan if x is None else x for x in row[2:8]] for row in rows], float)
    wanted = sorted(zip([(r[0], r[1] is None, r[1] or 0) for r in rows], by_hand(values, [r[8] for r in rows]).tolist()), key=str)
    found = similar.impute_from_similar(train.repartition(3)).collect()
    found = [((r[0], r[1] is None, r[1] or 0), [math.nan if x is None else x for x in r[2:]]) for r in found]
    assert len(found) == len(wanted)
    order = lambda row: (row[0], [round(x, 3) if x == x else 0 for x in row[1]])
    for (key, got), (other, want) in zip(sorted(found, key=order), sorted(wanted, key=order)):
        assert key == other and got == pytest.approx(want, abs=2e-4, nan_ok=True)


def test_no_passengers(spark):
    assert similar.impute_from_similar(passenger_train(spark, tables_dir()).limit(0)).count() == 0
