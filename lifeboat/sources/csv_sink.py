"""Submission CSV folders: ``PassengerId,Survived`` with a header.

Writing replaces earlier output in the folder. By default the write is
parallel (one part file per partition); ``single_file=True`` coalesces to
one part for consumers that need exactly one file, which funnels the final
write through one task and should be reserved for small outputs. White space
is written as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBMISSION_SCHEMA = "PassengerId bigint, Survived int"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}


def write_submission(df: DataFrame, path: str, single_file: bool = False) -> str:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(SUBMISSION_SCHEMA).csv(path)
