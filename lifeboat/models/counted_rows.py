"""Training rows with equal features and label, counted instead of repeated.

A model's loss is a sum over its rows, so a row that stands for n equal ones and weighs n gives
the same fit. Passengers differ in few ways that the recipes see (class, sex, age, port and
so on): however many there are, each step of a fit then reads some ten thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.operators.components import checkpointed

COUNT = "__rows"
TASK_ROWS = 50_000  # a fit takes hundreds of short steps, so fewer rows aren't worth a task of their own


def counted(rows: DataFrame, features: str, label: str, *more: str) -> DataFrame:
    """The distinct ``features``, ``label`` and ``more`` of ``rows`` in a fixed order, and how many rows have them.

    Rows that are counted already stay as they are.
    """
    if COUNT in rows.columns:
        return rows
    n = F.count(F.lit(1)).cast("double")
    return _settled(rows.groupBy(features, F.col(label).cast("double").alias(label), *more).agg(n.alias(COUNT)), features, label)


def recounted(rows: DataFrame, features: str, label: str) -> DataFrame:
    """``counted`` rows without their further columns."""
    return _settled(rows.groupBy(features, label).agg(F.sum(COUNT).alias(COUNT)), features, label)


def _settled(groups: DataFrame, features: str, label: str) -> DataFrame:
    groups = checkpointed(groups.sortWithinPartitions(F.hash(features), label, COUNT))
    return groups.coalesce(groups.count() // TASK_ROWS + 1)
