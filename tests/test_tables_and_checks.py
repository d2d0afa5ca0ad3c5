"""Cleaning, merging and comparing passenger tables; what models rely on. Records are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from lifeboat.operators import passengers, run_comparison
from lifeboat.operators.repeats import repeat_rows
from lifeboat.plans import model_checks, run_metrics, table_jobs
from lifeboat.schemas import PASSENGER_TRAIN
from lifeboat.sources.column_types import infer_types, read_by_name
from tests.conftest import assert_same_rows, normalized, tables_dir

CASES = [
    (table_jobs.dedupe_passengers, passengers.DEDUPE_PASSENGERS_SQL),
    (table_jobs.travel_group_features, passengers.TRAVEL_GROUP_FEATURES_SQL),
    (run_metrics.compare_runs, run_comparison.COMPARE_RUNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def passenger(key, survived, name="n", fare=None):
    return (key, survived, 3, name, None, None, 0, 0, "t", fare, None, None)


def test_passengers_without_a_clear_label_are_set_aside(spark):
    rows = [passenger(1, 1), passenger(1, 0), passenger(2, None), passenger(3, 1, "b"), passenger(3, None, "a", 1.0), passenger(3, 1, "b", float("nan"))]
    found = {r.PassengerId: (r.status, r.reason, r.Name, r.Fare) for r in passengers.resolve_repeats(spark.createDataFrame(rows, PASSENGER_TRAIN)).collect()}
    assert found.pop(3)[:3] == ("clean", None, "b")
    assert found == {1: ("set_aside", "conflicting labels", None, None), 2: ("set_aside", "no label", None, None)}


def test_a_file_sent_again_keeps_a_later_correction(spark):
    train = spark.createDataFrame([passenger(1, 0), passenger(2, 0), passenger(2, 0)], PASSENGER_TRAIN)
    day = lambda n: datetime.datetime(2020, 1, n)
    landed = [(*passenger(1, 1, "first"), "a", 2, day(1)), (*passenger(1, None, "corrected"), "b", 2, day(2)), (*passenger(1, 1, "first"), "a_resent", 2, day(3)), (*passenger(None, 1), "a", 3, day(1))]
    files = spark.createDataFrame(landed, f"{PASSENGER_TRAIN.toDDL()}, file_name string, line_no long, landed_at timestamp")
    merged = passengers.merge_landed(train, files)
    assert sorted((r.PassengerId, r.Survived, r.Name) for r in merged.collect()) == [(1, None, "corrected"), (2, 0, "n"), (2, 0, "n")]
    assert normalized(passengers.merge_landed(merged, files).collect()) == normalized(merged.collect())


def test_merged_table_has_every_passenger(spark):
    root = tables_dir("sf0.001")
    merged = table_jobs.refresh_training_table(spark, root)
    old = spark.read.parquet(f"{root}/passenger_train.parquet")
    assert merged.columns == old.columns
    assert old.select("PassengerId").subtract(merged.select("PassengerId")).isEmpty()
    assert merged.count() > old.count()


def test_types_of_csv_columns(spark):
    files = {
        "a": ['﻿i,"b,x",d,s,none', '1,5000000000,.5,30d,NA', '+2,-1,NaN, 5,', 'NA,7,1e3,"",'],
        "b": ["d,i", "1,2147483648", "2"],
        "c": ["only,header"],
    }
    rows = [(name, n, line, datetime.datetime(2020, 1, 1)) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp")
    assert sorted(map(tuple, infer_types(lines).collect())) == [
        ("a", 1, "i", "int", 2),
        ("a", 2, "b,x", "bigint", 3),
        ("a", 3, "d", "double", 3),
        ("a", 4, "s", "string", 3),
        ("a", 5, "none", "string", 0),
        ("b", 1, "d", "int", 2),
        ("b", 2, "i", "bigint", 1),
        ("c", 1, "only", "string", 0),
        ("c", 2, "header", "string", 0),
    ]
    read = read_by_name(lines.filter("file_name <> 'c'"), ["i", "d"], {"d": "string"})
    assert read.dtypes[2:] == [("i", "bigint"), ("d", "string")]
    assert {(r.file_name, r.line_no, r.i, r.d) for r in read.collect()} == {("a", 2, 1, ".5"), ("a", 3, 2, "NaN"), ("a", 4, None, "1e3"), ("b", 2, 2147483648, "1"), ("b", 3, None, "2")}


def test_rows_are_repeated_in_chunks(spark):
    rows = spark.createDataFrame([(1, 25_001), (2, 1), (3, 0)], "id long, n long")
    assert {r.id: r["count"] for r in repeat_rows(rows, "n").groupBy("id").count().collect()} == {1: 25_001, 2: 1}


def test_shuffled_columns_cost_accuracy_only_where_used(spark):
    found = {r.column_name: r for r in model_checks.column_importance(spark, tables_dir("sf0.001"), "Logistic").collect()}
    assert all(found[c].accuracy_drop == 0 for c in ("Ticket", "Fare", "Name", "SibSp", "Parch", "Cabin"))
    assert found["Sex"].accuracy_drop > 0 and len({(r.n_test, r.accuracy) for r in found.values()}) == 1


def test_numbered_rows_have_each_place_once(spark):
    found = model_checks._numbered(spark.range(1000), 1).collect()
    assert sorted(r.at for r in found) == list(range(1000)) and {r.id for r in found} == set(range(1000))


def test_only_a_better_model_is_promoted(spark):
    old, new = model_checks.retrain_and_promote(spark, tables_dir("sf0.001")).collect()
    assert (old.model, new.model) == ("current", "candidate") and old.n_test == new.n_test
    assert new.kept == (new.accuracy > old.accuracy) and old.kept != new.kept
