"""Ingest manifest files as they land: good records to a table, bad ones to quarantine."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lifeboat.plans.manifest_jobs import GOOD, QUARANTINED, ingest_manifests
from lifeboat.sources import manifests as mf


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse and validate one micro-batch of whole files into ``out_dir/batch_id=<id>``.

    The batch is read several times (quote pairing, file ends, the lines
    themselves), so it is cached for the duration of the batch.
    """
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest_manifests(batch, os.path.join(out_dir, f"batch_id={batch_id}"))
    finally:
        batch.unpersist()


def start_manifest_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of manifest lines (see ``manifest_line_stream``)."""
    writer = lines.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str, status: str = GOOD) -> DataFrame:
    """The good (or quarantined) records written so far by the ingest stream."""
    df = spark.read.parquet(out_dir).filter(F.col("status") == F.lit(status))
    if status == QUARANTINED:
        return df.select("file_name", "line_no", "reason", "raw_fields")
    return df.select("file_name", "line_no", *mf.RECORD_COLUMNS)
