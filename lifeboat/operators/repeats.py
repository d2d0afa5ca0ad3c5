"""Rows repeated by a count that they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_ARRAY = 10_000


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each of ``rows`` as often as its column ``times`` says, without that column.

    Copies are made in chunks, so memory doesn't grow with the count.
    """
    chunks = F.sequence(F.lit(0).cast("bigint"), F.col(times) - 1, F.lit(COPIES_PER_ARRAY).cast("bigint"))
    counted = rows.filter(F.col(times) > 0).select("*", F.explode(chunks).alias("__start"))
    left = F.least(F.col(times) - F.col("__start"), F.lit(COPIES_PER_ARRAY)).cast("int")
    return counted.select("*", F.explode(F.array_repeat(F.lit(0), left)).alias("__copy")).drop(times, "__start", "__copy")
