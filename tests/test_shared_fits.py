"""Grids fitted together give the models that their points give one by one."""

import pytest

from lifeboat.models import recipes as R
from lifeboat.models.shared_fits import SharedLogistic, SharedPerceptron
from lifeboat.plans.training_data import fitting_rows, training_rows
from lifeboat.sources.tables import passenger_train
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def rows(spark):
    return fitting_rows(training_rows(passenger_train(spark, tables_dir("sf0.001")))).coalesce(1).cache()


def counted(monkeypatch, kind):
    fits, fit = [], kind._fit
    monkeypatch.setattr(kind, "_fit", lambda self, data: fits.append(self) or fit(self, data))
    return fits


def test_unpenalised_logistic_points_are_one_fit(rows, monkeypatch):
    fits = counted(monkeypatch, SharedLogistic)
    est, data = R.LOGISTIC.estimator(), R.LOGISTIC.assembler().transform(rows)
    points = R.LOGISTIC.grid(est)
    found = dict(est.fitMultiple(data, points))
    assert sorted(found) == list(range(len(points))) and len(fits) == 1
    for place in (0, len(points) - 1):
        alone = est.fit(data, points[place])
        assert found[place].coefficients.toArray() == pytest.approx(alone.coefficients.toArray(), abs=1e-9)
    penalised = [{**point, est.regParam: 0.1} for point in points]
    fits.clear()
    assert len(dict(est.fitMultiple(data, penalised))) == len(fits) == len(points)


@pytest.mark.parametrize("most, loose, fitted", [(5, 1e-6, 1), (300, 1e-2, 2)])
def test_a_perceptron_is_fitted_again_only_if_the_tolerance_ended_it(rows, monkeypatch, most, loose, fitted):
    fits = counted(monkeypatch, SharedPerceptron)
    est, data = R.MLP.estimator().setLayers([7, 2, 2]).setMaxIter(most), R.MLP.assembler().transform(rows)
    points = [{est.tol: 1e-12}, {est.tol: loose}]
    found = dict(est.fitMultiple(data, points))
    assert len(fits) == fitted
    for place, point in enumerate(points):
        assert found[place].weights.toArray() == pytest.approx(est.fit(data, point).weights.toArray(), abs=1e-6)
