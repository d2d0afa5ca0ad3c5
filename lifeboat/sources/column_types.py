"""Column types of landed CSV files that come without a schema, and reading such files by header name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.sources import manifests as mf

MISSING = "NA"
TYPES = ["int", "bigint", "double", "string"]  # from narrow to wide
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^(?:NaN|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"


def _present(text: Column) -> Column:
    return F.when(text != MISSING, text)


def _narrowest(text: Column) -> Column:
    """The place in ``TYPES`` of the narrowest type that holds ``text``."""
    whole = text.rlike(INTEGER)
    fits = [whole & text.try_cast("int").isNotNull(), whole & text.try_cast("bigint").isNotNull(), text.rlike(DECIMAL)]
    return F.when(fits[0], 0).when(fits[1], 1).when(fits[2], 2).otherwise(3)


def infer_types(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``(file_name, position, column_name, inferred_type, filled)`` for each header column of each file.

    A type is the narrowest that holds every filled field of the column;
    fields that are absent, empty or ``NA`` don't count, and white space is never trimmed.
    """
    spanning = mf.spanning_records(lines, sep)
    headers = mf.file_headers(spanning, sep)
    columns = headers.select("file_name", F.posexplode("header").alias("at", "column_name"))
    fields = mf.parsed_records(lines, sep, spanning).select("file_name", F.posexplode(F.slice("fields", 1, F.col("n_header"))).alias("at", "text"))
    filled = fields.withColumn("text", _present(F.col("text"))).filter(F.col("text").isNotNull())
    found = filled.groupBy("file_name", "at").agg(F.max(_narrowest(F.col("text"))).alias("type"), F.count(F.lit(1)).alias("filled"))
    kind = F.get(F.array(*map(F.lit, TYPES)), F.coalesce("type", F.lit(len(TYPES) - 1)))
    return columns.join(found, on=["file_name", "at"], how="left").select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        "column_name",
        kind.alias("inferred_type"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
    )


def read_by_name(lines: DataFrame, columns: Sequence[str], types: Mapping[str, str] | None = None, sep: str = ",") -> DataFrame:
    """The records of all files with ``columns`` in the order given, wherever a file's header has them.

    A column that ``types`` doesn't name gets the widest type inferred in any
    file. Fields that are missing or don't parse are null.
    """
    types = dict(types or {})
    if unknown := [name for name in columns if name not in types]:
        inferred = infer_types(lines, sep).filter(F.col("column_name").isin(unknown) & (F.col("filled") > 0))
        place = F.array_position(F.array(*map(F.lit, TYPES)), F.col("inferred_type"))
        widest = inferred.groupBy("column_name").agg(F.max_by("inferred_type", place)).collect()
        types = dict.fromkeys(unknown, "string") | dict(map(tuple, widest)) | types
    text = lambda name: _present(F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1))
    return mf.parsed_records(lines, sep).select("file_name", "line_no", *[text(name).try_cast(types[name]).alias(name) for name in columns])
