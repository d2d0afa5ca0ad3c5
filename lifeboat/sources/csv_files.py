"""Passenger CSV files on disk (or any Hadoop file system).

Files have a header; fields are separated by ``sep``, quoted with ``"``, a
doubled quote inside quotes is one quote, and (with ``multi_line``) a line
break inside quotes belongs to the field. Column types are explicit, so there
is no inference pass; only headers are read first. A multi-line file cannot be split between tasks;
with ``multi_line=False`` large files are read in parallel splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lifeboat.schemas import PASSENGER_SCORE, PASSENGER_TRAIN


def csv_options(sep: str = ",", multi_line: bool = True, null_value: str = "") -> dict:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "nullValue": null_value,
        "nanValue": "NaN",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_passengers_csv(
    spark: SparkSession,
    path: str,
    labelled: bool = True,
    sep: str = ",",
    multi_line: bool = True,
    columns: list[str] | None = None,
    null_value: str = "",
) -> DataFrame:
    """Read passenger CSV files with the labelled or unlabelled passenger schema.

    Columns are found by the names in the header, whatever their order; all files
    of one call need the same header. A column that it lacks is null.
    ``null_value`` (such as ``NA``) is read as a missing value.

    ``columns`` keeps only the named columns, in the order given (the v1
    scripts read four features and the label this way).
    """
    schema = PASSENGER_TRAIN if labelled else PASSENGER_SCORE
    reader = spark.read.options(**csv_options(sep, multi_line, null_value), enforceSchema="false")
    types = {field.name: field.dataType for field in schema}
    found = StructType([StructField(name, types.get(name, StringType())) for name in reader.csv(path).columns])
    named = reader.schema(found).csv(path)
    df = named.select(*[named[name] if name in found.names else F.lit(None).cast(kind).alias(name) for name, kind in types.items()])
    return df.select(*columns) if columns else df
