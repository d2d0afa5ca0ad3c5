import math
import os

import pytest

from lifeboat.plans import manifest_jobs
from lifeboat.sources import manifests as mf
from tests import csv_oracle
from tests.conftest import tables_dir


def _norm(v):
    if v == "":
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _rows(dicts, cols):
    return sorted((tuple(_norm(d[c]) for c in cols) for d in dicts), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_scan_matches_python_csv(spark, folder):
    root = tables_dir(folder)
    want = [
        {"file_name": f, **csv_oracle.typed(h, fs)}
        for f, start, h, fs in csv_oracle.records(os.path.join(root, "manifest_csv.parquet"))
    ]
    got = [r.asDict() for r in manifest_jobs.csv_scan(spark, root).collect()]
    cols = ["file_name"] + csv_oracle.COLUMNS
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_splits_good_and_bad(spark, folder, tmp_path):
    root = tables_dir(folder)
    all_records = list(csv_oracle.records(os.path.join(root, "manifest_csv.parquet")))
    want = [
        {"file_name": f, "line_no": start, **csv_oracle.typed(h, fs)}
        for f, start, h, fs in all_records
        if not csv_oracle.is_bad(h, fs)
    ]
    lines = spark.read.parquet(os.path.join(root, "manifest_csv.parquet"))
    good, bad = manifest_jobs.ingest_manifests(lines, str(tmp_path / "out"))
    got = [r.asDict() for r in manifest_jobs.read_good_records(spark, good).collect()]
    cols = ["file_name", "line_no"] + csv_oracle.COLUMNS
    assert _rows(got, cols) == _rows(want, cols)
    n_bad = spark.read.parquet(bad).count()
    assert len(got) + n_bad == len(all_records)


def test_multiline_and_quotes(spark):
    # Made-up manifest lines for the test: a quoted name over two lines,
    # doubled quotes, a blank line, a short record and a BOM before the header.
    rows = [
        ("f/manifest_test_1.csv", 1, "﻿PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
        ("f/manifest_test_1.csv", 2, '1,3,"Ames, Mr.'),
        ("f/manifest_test_1.csv", 3, 'Al ""Big""",male,20,0,0,T1,NaN,,S'),
        ("f/manifest_test_1.csv", 4, ""),
        ("f/manifest_test_1.csv", 5, "2,1,Bell,female,abc,0,0,T2,8, C85 ,Q"),
        ("f/manifest_test_1.csv", 6, "3,1,Cole"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = mf.parsed_records(lines).withColumn("reason", mf.bad_reason())
    out = {r.line_no: r for r in mf.typed_records(parsed).join(parsed.select("line_no", "reason"), "line_no").collect()}
    assert sorted(out) == [2, 5, 6]
    assert out[2].Name == 'Ames, Mr.\r\nAl "Big"'
    assert math.isnan(out[2].Fare) and out[2].Cabin is None and out[2].reason is None
    assert out[5].Age is None and out[5].reason == "not_double:Age" and out[5].Cabin == " C85 "
    assert out[6].reason == "field_count" and out[6].Sex is None


def test_missing_column_is_an_error(spark):
    rows = [("manifest_train_1.csv", 1, "PassengerId,Pclass"), ("manifest_train_1.csv", 2, "1,3")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="Survived missing"):
        manifest_jobs.scan_columns(lines, ["Survived", "Pclass"]).collect()


def test_impute_per_file_uses_each_files_own_means(spark):
    root = tables_dir("sf0.001")
    recs = [
        (f, start, csv_oracle.typed(h, fs))
        for f, start, h, fs in csv_oracle.records(os.path.join(root, "manifest_csv.parquet"))
        if "manifest_test_" in f and not csv_oracle.is_bad(h, fs)
    ]

    def code(sex):
        return {"male": 1.0, "female": 0.0}.get(sex)

    def known(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v))

    per_file = {}
    for f, _, t in recs:
        vals = per_file.setdefault(f, {"Pclass": [], "Sex": [], "Age": [], "Fare": []})
        for c, v in (("Pclass", t["Pclass"]), ("Sex", code(t["Sex"])), ("Age", t["Age"]), ("Fare", t["Fare"])):
            if known(v):
                vals[c].append(float(v))
    want = {}
    for f, start, t in recs:
        means = {c: (sum(v) / len(v) if v else None) for c, v in per_file[f].items()}
        row = []
        for c, v in (("Pclass", t["Pclass"]), ("Sex", code(t["Sex"])), ("Age", t["Age"]), ("Fare", t["Fare"])):
            row.append(round(float(v), 6) if known(v) else (None if means[c] is None else round(means[c], 6)))
        want[(f, start)] = (t["PassengerId"], *row)
    got = {
        (r.file_name, r.line_no): (
            r.PassengerId, *[None if x is None else round(x, 6) for x in (r.Pclass, r.Sex, r.Age, r.Fare)]
        )
        for r in manifest_jobs.impute_per_file(spark, root).collect()
    }
    assert got == want


def test_scan_columns_keeps_order_and_na(spark):
    root = tables_dir("sf0.001")
    cols = ["Survived", "Pclass", "Sex", "Age", "Fare"]
    want = []
    for f, _, h, fs in csv_oracle.records(os.path.join(root, "manifest_csv.parquet")):
        if "manifest_train_" not in f:
            continue
        t = csv_oracle.typed(h, fs)
        if "Sex" in h and h.index("Sex") < len(fs) and fs[h.index("Sex")] == "NA":
            t["Sex"] = None
        want.append({c: t[c] for c in cols})
    got = manifest_jobs.scan_columns(spark.read.parquet(os.path.join(root, "manifest_csv.parquet")), cols)
    assert got.columns == cols
    assert _rows([r.asDict() for r in got.collect()], cols) == _rows(want, cols)


def test_na_text_is_missing(spark):
    # Made-up lines for the test.
    rows = [("manifest_train_9.csv", 1, "Survived,Pclass,Sex,Age,Fare"), ("manifest_train_9.csv", 2, "1,NA,NA,NA,3.5")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    r = manifest_jobs.scan_columns(lines, ["Fare", "Sex", "Age"]).first()
    assert tuple(r) == (3.5, None, None)


def test_unclosed_quote_keeps_later_records(spark):
    # Made-up file for the test: line 2 opens a quote that never closes.
    rows = [
        ("f/manifest_test_2.csv", 1, "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
        ("f/manifest_test_2.csv", 2, '1,3,"Ames, Mr. Al,male,20,0,0,T1,8,,S'),
        ("f/manifest_test_2.csv", 3, "2,1,Bell,female,40,0,0,T2,80,,C"),
        ("f/manifest_test_2.csv", 4, "3,2,Cole,female,30,0,0,T3,10,,Q"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    recs = {r.line_no: r for r in mf.assemble_records(lines).collect()}
    assert sorted(recs) == [1, 2, 3, 4]
    good = {r.line_no for r in manifest_jobs.good_records(lines).collect()}
    assert good == {3, 4}
