"""Per-run accuracy, precision, recall and F1, kept current as predictions stream in.

Logged rows join a static table of label counts per passenger (one row per
key and label), hash-partitioned by key with the session's shuffle partition
count and checkpointed: every micro-batch then shuffles only its new rows to meet
the written partitions, never the static side again, and Spark removes them once
the stream is gone. The confusion counts per run are a streaming aggregate whose running totals live in the checkpointed state store. Each
micro-batch writes the complete current table under its batch id; readers
take the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lifeboat.functions import round_half_up
from lifeboat.operators.metrics import confusion_aggregate, evaluation_report, label_counts
from lifeboat.session import work_dir


def running_confusion(scored: DataFrame, train: DataFrame) -> DataFrame:
    n = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(train.sparkSession)
    labels = label_counts(train).repartition(n, "PassengerId").checkpoint()
    logged = scored.select("run_id", "PassengerId", round_half_up("prediction").alias("score")).filter(
        F.col("score").isNotNull()
    )
    pairs = logged.join(labels, on="PassengerId", how="inner").select(
        "run_id", "score", "label", F.col("n_label").alias("w")
    )
    return confusion_aggregate(pairs)


def start_run_metrics(
    scored: DataFrame, train: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    agg = running_confusion(scored, train)
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, i: df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={i}")))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_run_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete metrics table written by the stream."""
    all_batches = spark.read.parquet(out_dir)
    latest = all_batches.agg(F.max("batch_id")).scalar()
    return evaluation_report(all_batches.filter(F.col("batch_id") == latest).drop("batch_id"))
