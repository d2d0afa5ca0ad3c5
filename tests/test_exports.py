"""Submission folders: one file when asked, overwrite on rewrite, nothing lost."""

import glob
import os

from lifeboat.plans import export_jobs
from lifeboat.sources.csv_sink import read_submission, write_submission
from lifeboat.sources.tables import scored_rows
from tests.conftest import normalized, tables_dir


def test_single_file_round_trip_and_overwrite(spark, tmp_path):
    scored = scored_rows(spark, tables_dir("odd"))
    rows = export_jobs.run_submission(scored, export_jobs.SINK_RUN)
    out = str(tmp_path / "sub")
    write_submission(rows.limit(5), out, single_file=True)
    write_submission(rows, out, single_file=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert fh.readline().strip() == "PassengerId,Survived"
    back = read_submission(spark, out)
    assert normalized([tuple(r) for r in back.collect()]) == normalized([tuple(r) for r in rows.collect()])


def test_sex_rule_submission(spark):
    got = export_jobs.sex_rule_predictions(spark, tables_dir("sf0.001"))
    assert got.columns == ["PassengerId", "Survived"]
    assert got.count() == spark.read.parquet(os.path.join(tables_dir("sf0.001"), "passenger_score.parquet")).count()
