"""Quotes in landed manifest lines: no record is lost, whatever the quotes do. The lines are made up."""

import csv
import io
import random

import pytest

from lifeboat.plans import manifest_jobs
from lifeboat.sources import manifests


def table(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_stray_quotes_open_nothing(spark):
    lines = ["PassengerId,Name,Age", '1,Ames 6" Al,3', "2,Bo,4", '3,Cy 7" Di,30d', '4,"Ed\n', 'Flo",5', '"5",Gus,6']
    parsed = manifests.parsed_records(table(spark, {"f": [x.rstrip("\n") for x in lines]}))
    found = manifests.typed_records(parsed.withColumn("reason", manifests.bad_reason())).collect()
    assert {(r.PassengerId, r.Name, r.Age) for r in found} == {(1, 'Ames 6" Al', 3), (2, "Bo", 4), (3, 'Cy 7" Di', None), (4, "Ed\r\nFlo", 5), (5, "Gus", 6)}
    assert [r.line_no for r in parsed.filter(manifests.bad_reason().isNotNull()).collect()] == [4]


def test_quoted_and_wide_headers(spark):
    wide = [f"c{i}" for i in range(39)] + ["Embarked"]
    files = {"quoted": ['"PassengerId","Sex"', '7,"male"'], "wide": [",".join(wide), ",".join(["x"] * 39 + ["S"])]}
    found = manifest_jobs.scan_manifests(table(spark, files)).collect()
    assert {(r.file_name, r.PassengerId, r.Sex, r.Embarked) for r in found} == {("quoted", 7, "male", None), ("wide", None, None, "S")}


@pytest.mark.parametrize("block", [3, 100_000])
def test_records_start_where_a_csv_reader_starts_them(spark, monkeypatch, block):
    monkeypatch.setattr(manifests, "LINES_PER_BLOCK", block)
    rng = random.Random(12)
    pieces = ["a", '"', '""', ",", '"b"', ' "c', "d,", ',"e', '",']
    files = {f"f{n}": ["h"] + ["".join(rng.choices(pieces, k=rng.randrange(1, 5))) for _ in range(12)] + ['z"', "end"] for n in range(60)}
    found = {}
    for r in manifests.assemble_records(table(spark, files)).collect():
        found.setdefault(r.file_name, []).append((r.line_no, r.record.count("\r\n") + 1))
    for name, lines in files.items():
        reader, starts, at = csv.reader(io.StringIO("\r\n".join(lines), newline="")), [], 0
        for _ in reader:
            starts.append((at + 1, reader.line_num - at))
            at = reader.line_num
        start, size = starts[-1]
        if size > 1 and lines[-1] == "end":  # never closed: each line stands alone
            starts[-1:] = [(start + i, 1) for i in range(size)]
        assert sorted(found[name]) == starts, lines


def test_headers_of_any_shape_keep_all_columns(spark):
    names = ["\"line", "break\""] + [f'"c,{i}"' for i in range(20)] + ["PassengerId", "Embarked"]
    head = ",".join(names[2:])
    files = {
        "broken": [names[0], names[1] + "," + head, ",".join(["x"] * 21 + ["7", '"S'] ), 'T"'],
        "blank": ['"', "", '",PassengerId', ",8"],
        "alone": ["PassengerId"],
    }
    found = manifest_jobs.scan_manifests(table(spark, files)).collect()
    assert {(r.file_name, r.line_no, r.PassengerId, r.Embarked) for r in found} == {("broken", 3, 7, "S\r\nT"), ("blank", 4, 8, None)}


def test_lines_are_read_once_after_the_records_that_span_several(spark, tmp_path):
    table(spark, {"f": ["PassengerId,Name", '1,"Al', 'Bo"', "2,Cy"]}).write.parquet(str(tmp_path / "lines"))
    plan = manifest_jobs.scan_manifests(spark.read.parquet(str(tmp_path / "lines")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
