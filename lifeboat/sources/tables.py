"""Read the passenger tables from a folder of parquet files.

Each table is read with its explicit schema, so Spark plans column pruning
and filter pushdown against the parquet footer without an inference pass.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat import __version__
from lifeboat.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def passenger_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_train")


def passenger_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_score")


def manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_csv")


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_rows")


def input_key(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A short stable key for the contents of tables ``names`` of ``tables_dir``.

    Outputs derived from these tables are stored under this key, so a rerun
    on the same rows finds or replaces them, and changed rows (or another
    version of this library) never reuse them, also where a table was rewritten
    in place. Row hashes are combined in Spark, in any order.
    """
    marks = []
    for name in names:
        row = F.xxhash64(*TABLE_SCHEMAS[name].names)
        total = F.sum(row.cast("decimal(20,0)"))
        marks.append(read_table(spark, tables_dir, name).agg(F.count("*"), F.bit_xor(row), total).first())
    text = "\n".join([__version__, *names, *(str(tuple(mark)) for mark in marks)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]
