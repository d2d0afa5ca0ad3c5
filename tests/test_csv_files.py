"""CSV files written by Spark read back unchanged; the command line runs end to end."""

import os

from pyspark.sql import functions as F

from lifeboat.__main__ import main
from lifeboat.schemas import PASSENGER_TRAIN
from lifeboat.sources.csv_files import csv_options, read_passengers_csv
from lifeboat.sources.csv_sink import read_submission
from lifeboat.sources.tables import passenger_train
from tests.conftest import normalized, tables_dir


def _multiset(df):
    return normalized([tuple(r) for r in df.collect()])


def test_passenger_csv_round_trip(spark, tmp_path):
    raw = passenger_train(spark, tables_dir("odd"))
    # Made-up extra rows for the test: a line break and doubled quotes inside a name, padded text.
    odd = spark.createDataFrame(
        [(9_000_000_001, 1, 2, 'Line, Mrs. A\r\nB "Bee"', " female ", float("nan"), None, 0, "T 1", None, "", "s")],
        PASSENGER_TRAIN,
    )
    data = raw.unionByName(odd)
    path = str(tmp_path / "csv")
    data.write.options(**csv_options()).csv(path)
    back = read_passengers_csv(spark, path)
    # Empty text is written as an empty field, which reads back as missing.
    expect = data.withColumn("Cabin", F.when(F.col("Cabin") != "", F.col("Cabin")))
    for c in ("Name", "Sex", "Ticket", "Embarked"):
        expect = expect.withColumn(c, F.when(F.col(c) != "", F.col(c)))
    assert _multiset(back) == _multiset(expect)


def test_column_subset_in_given_order(spark, tmp_path):
    path = str(tmp_path / "csv")
    passenger_train(spark, tables_dir("sf0.001")).write.options(**csv_options()).csv(path)
    v1 = read_passengers_csv(spark, path, columns=["Survived", "Pclass", "Sex", "Age", "Fare"])
    assert v1.columns == ["Survived", "Pclass", "Sex", "Age", "Fare"]


def test_command_line_train_and_predict(spark, tmp_path):
    d = tables_dir("sf0.001")
    model = str(tmp_path / "model")
    out = str(tmp_path / "out")
    main(["train", "--recipe", "Logistic", "--train", os.path.join(d, "passenger_train.parquet"), "--model", model])
    main(["predict", "--model", model, "--score", os.path.join(d, "passenger_score.parquet"), "--out", out])
    rows = read_submission(spark, out)
    assert rows.count() == spark.read.parquet(os.path.join(d, "passenger_score.parquet")).count()
    assert {r.Survived for r in rows.select("Survived").distinct().collect()} <= {0, 1}


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("Survived,PassengerId,Age,Extra\n1,77,NA,x\n0,78,30,y\n")
    df = read_passengers_csv(spark, str(tmp_path / "swapped.csv"), null_value="NA")
    assert [(r.PassengerId, r.Survived, r.Age, r.Name) for r in df.collect()] == [(77, 1, None, None), (78, 0, 30.0, None)]
