"""Jobs over landed manifest CSV files (``manifest_csv``: one row per physical line)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators import impute
from lifeboat.session import work_dir
from lifeboat.sources import manifests as mf
from lifeboat.sources.tables import input_key, manifest_lines

GOOD = "good"
QUARANTINED = "quarantined"
V1_TRAINING_COLUMNS = ["Survived", "Pclass", "Sex", "Age", "Fare"]


def scan_manifests(lines: DataFrame, sep: str = ",", null_texts: Sequence[str] = ()) -> DataFrame:
    """Every data record of every file as typed passenger columns (lenient).

    Fields map to the file's own header by position; missing trailing
    fields are null, extra ones dropped, text that does not parse as its
    column's type is null, ``NaN`` is NaN.
    """
    return mf.typed_records(mf.parsed_records(lines, sep), null_texts)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of all landed files, resent copies included."""
    return scan_manifests(manifest_lines(spark, tables_dir)).drop("line_no")


def scan_columns(lines: DataFrame, columns: Sequence[str], kind: str = "train") -> DataFrame:
    """Records of ``manifest_<kind>_*`` files, only ``columns`` in the order given.

    The text ``NA`` is null too. A requested column missing from a file's
    header fails the job (``raise_error`` is evaluated on the executors, so
    no extra pass is needed to check the headers).
    """
    parsed = mf.parsed_records(lines.filter(mf.file_kind(kind)))
    out = []
    for c in columns:
        missing = F.col("positions")[c] == F.lit(0)
        error = F.raise_error(F.concat(F.lit(f"column {c} missing in "), F.col("file_name")))
        out.append(F.when(missing, error).otherwise(mf.typed_field(c, ["NA"])).alias(c))
    return parsed.select(*out)


def csv_scan_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The v1 training frame read from the labelled manifest files."""
    return scan_columns(manifest_lines(spark, tables_dir), V1_TRAINING_COLUMNS)


def ingest_manifests(lines: DataFrame, out_dir: str, sep: str = ",") -> tuple[str, str]:
    """Parse, validate and write records; return (good table path, quarantine path).

    One pass writes one parquet dataset partitioned by ``status``: good
    records carry the typed columns, quarantined ones their reason, raw
    fields and whole text. The two partitions are the good table and the quarantine table.
    A record is quarantined when its field count differs from its header's,
    or a non-empty integer or number field does not parse.
    """
    parsed = mf.parsed_records(lines, sep).withColumn("reason", mf.bad_reason())
    status = F.when(F.col("reason").isNull(), F.lit(GOOD)).otherwise(F.lit(QUARANTINED))
    rows = parsed.select(
        "file_name",
        "line_no",
        *[F.when(F.col("reason").isNull(), mf.typed_field(c)).alias(c) for c in mf.RECORD_COLUMNS],
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("fields")).alias("raw_fields"),
        F.when(F.col("reason").isNotNull(), F.col("record")).alias("raw_record"),
        status.alias("status"),
    )
    rows.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return os.path.join(out_dir, f"status={GOOD}"), os.path.join(out_dir, f"status={QUARANTINED}")


def read_good_records(spark: SparkSession, good_path: str) -> DataFrame:
    return spark.read.parquet(good_path).select("file_name", "line_no", *mf.RECORD_COLUMNS)


def csv_ingest_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed file into a good table and a quarantine table; return the good one."""
    out = work_dir(spark, "manifest_ingest", input_key(spark, tables_dir, "manifest_csv"))
    good, _ = ingest_manifests(manifest_lines(spark, tables_dir), out)
    return read_good_records(spark, good)


def good_records(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Typed records that pass validation, without writing anything."""
    parsed = mf.parsed_records(lines, sep).filter(mf.bad_reason().isNull())
    return mf.typed_records(parsed)


def impute_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 features of each landed scoring file, gaps filled with that file's own means."""
    test_lines = manifest_lines(spark, tables_dir).filter(mf.file_kind("test"))
    return impute.impute_per_group(good_records(test_lines), "file_name", ["line_no", "PassengerId"])
