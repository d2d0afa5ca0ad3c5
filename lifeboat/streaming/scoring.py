"""Score unlabelled manifest files as they land with a saved model.

Each landed file is its own batch: features use that file's own age mean
(a per-file aggregate joined back on the file name), so a file's
predictions never depend on other files or on arrival order. Predictions are
written as one headed CSV folder per file under the micro-batch's folder.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lifeboat.operators.features import feature_table
from lifeboat.plans.manifest_jobs import good_records
from lifeboat.sources import manifests as mf
from lifeboat.sources.csv_sink import CSV_OPTIONS, SUBMISSION_SCHEMA


def score_records(records: DataFrame, model: PipelineModel, prediction_col: str) -> DataFrame:
    """``(file_name, PassengerId, Survived)`` for every one of ``records``, the typed records of whole files."""
    features = feature_table(records, carry=["file_name"], mean_by="file_name")
    scored = model.transform(features)
    return scored.select("file_name", F.col("id").alias("PassengerId"), F.col(prediction_col).try_cast("int").alias("Survived"))


def score_batch(batch: DataFrame, batch_id: int, model: PipelineModel, prediction_col: str, out_dir: str) -> None:
    """Score one micro-batch of whole files. Its lines and its records are each
    read more than once, so both are cached for the duration of the batch."""
    lines = batch.filter(mf.file_kind("test")).persist(StorageLevel.MEMORY_AND_DISK)
    records = good_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # a file's predictions go to one output file, or to several where they are many
        rows = score_records(records, model, prediction_col).hint("rebalance", "file_name")
        rows.write.mode("overwrite").partitionBy("file_name").options(**CSV_OPTIONS).csv(
            os.path.join(out_dir, f"batch_id={batch_id}")
        )
    finally:
        records.unpersist()
        lines.unpersist()


def start_manifest_scoring(
    lines: DataFrame,
    model: PipelineModel,
    prediction_col: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(
        lambda df, i: score_batch(df, i, model, prediction_col, out_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """Predictions written so far, with the file each came from."""
    df = spark.read.options(**CSV_OPTIONS).schema(SUBMISSION_SCHEMA).csv(out_dir)
    return df.select("file_name", "PassengerId", "Survived")
