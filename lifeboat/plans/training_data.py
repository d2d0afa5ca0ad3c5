"""Labelled training rows shared by every training job.

Rows are the v2 feature table of the labelled table joined to its labels by
key (repeated keys multiply), rows with a null label dropped, each tagged
with its key-hash side. The same rows also carry the v1 features (filled
with means over all labelled rows), so the v1 GLM can be fitted on the very
same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.operators.features import feature_table, join_features_labels, label_projection
from lifeboat.operators.impute import v1_filled
from lifeboat.operators.split import TEST, TRAIN, key_hash_side

V1_PREFIX = "v1_"


def training_rows(raw: DataFrame, with_v1: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Feature rows with ``label`` (not null) and ``side``; optionally ``v1_*`` features.

    An age that is no number counts as missing: it would make the age mean one too,
    and no model can be fitted on such rows.

    ``carry`` names raw columns to keep on each row (under names that do not
    clash with the feature columns).
    """
    carry = list(carry)
    raw = raw.withColumn("Age", F.when(F.abs("Age") < float("inf"), F.col("Age")))
    source = raw
    if with_v1:
        filled = v1_filled(raw)
        source = raw.select("*", *[c.alias(V1_PREFIX + name) for name, c in filled.items()])
        carry += [V1_PREFIX + name for name in filled]
    features = feature_table(source, carry=carry)
    labels = label_projection(raw).filter(F.col("label").isNotNull())
    rows = join_features_labels(features, labels)
    return rows.withColumn("side", key_hash_side(F.col("id")))


def fitting_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("side") == F.lit(TRAIN))


def holdout_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("side") == F.lit(TEST))
