"""Submission files: logged or rule-based predictions written as CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions import truncate_to_int
from lifeboat.operators.profile import sex_rule_predictions as _sex_rule
from lifeboat.session import work_dir
from lifeboat.sources.csv_sink import read_submission, write_submission
from lifeboat.sources.tables import input_key, passenger_score, scored_rows

SINK_RUN = "run-0214-gbt-a"


def run_submission(scored: DataFrame, run_id: str) -> DataFrame:
    """One logged run's predictions in submission shape."""
    rows = scored.filter(F.col("run_id") == F.lit(run_id))
    return rows.select("PassengerId", truncate_to_int("prediction").alias("Survived"))


def prediction_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one run's submission as a single headed CSV file and read it back."""
    out = work_dir(spark, "exports", input_key(spark, tables_dir, "scored_rows"), SINK_RUN)
    write_submission(run_submission(scored_rows(spark, tables_dir), SINK_RUN), out, single_file=True)
    return read_submission(spark, out)


def sex_rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sample submission (female -> 1) for the unlabelled passengers; read it back."""
    out = work_dir(spark, "exports", input_key(spark, tables_dir, "passenger_score"), "sex_rule")
    write_submission(_sex_rule(passenger_score(spark, tables_dir)), out)
    return read_submission(spark, out)


PREDICTION_SINK_SQL = f"""
SELECT PassengerId, CAST(trunc(prediction) AS INTEGER) AS Survived FROM scored_rows WHERE run_id = '{SINK_RUN}'
"""
