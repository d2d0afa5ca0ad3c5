"""Jobs that prepare the passenger tables before training: cleaning, merging, companions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators import passengers, similar
from lifeboat.plans.manifest_jobs import ingest_manifests, read_good_records
from lifeboat.schemas import PASSENGER_TRAIN
from lifeboat.session import work_dir
from lifeboat.sources import manifests as mf
from lifeboat.sources.column_types import infer_types
from lifeboat.sources.tables import input_key, manifest_lines, passenger_score, passenger_train


def dedupe_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with one row per passenger. Passengers without one clear
    label are written beside it, with the reason, in the ``status=set_aside`` part."""
    out = work_dir(spark, "clean_passengers", input_key(spark, tables_dir, "passenger_train"))
    passengers.resolve_repeats(passenger_train(spark, tables_dir)).write.mode("overwrite").partitionBy("status").parquet(out)
    rows = spark.read.schema(f"{PASSENGER_TRAIN.toDDL()}, status string").parquet(out)
    return rows.filter(F.col("status") == passengers.CLEAN).drop("status")


def refresh_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table with the latest landed record of every passenger, written for the next training.

    Landed records that don't fit go to quarantine with their file, line and reason.
    """
    out = work_dir(spark, "refreshed", input_key(spark, tables_dir, "passenger_train", "manifest_csv"))
    lines = manifest_lines(spark, tables_dir).filter(mf.file_kind("train"))
    good, _ = ingest_manifests(lines, os.path.join(out, "landed"))
    arrivals = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    landed = read_good_records(spark, good).join(arrivals, on="file_name")
    merged = os.path.join(out, "passenger_train")
    passengers.merge_landed(passenger_train(spark, tables_dir), landed).write.mode("overwrite").parquet(merged)
    return spark.read.schema(PASSENGER_TRAIN).parquet(merged)


def travel_group_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket group size and known survivors among the others, for every passenger of both tables."""
    return passengers.companions(passenger_train(spark, tables_dir), passenger_score(spark, tables_dir))


def csv_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inferred type of every column of every landed file."""
    return infer_types(manifest_lines(spark, tables_dir))


def impute_from_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table's numeric columns with gaps filled from similar passengers."""
    return similar.impute_from_similar(passenger_train(spark, tables_dir))
