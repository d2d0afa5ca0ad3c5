"""Batch checks and baselines over the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifeboat.operators import profile
from lifeboat.sources.tables import passenger_score, passenger_train


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaN, zeros, range and mean of every raw numeric column, in one pass."""
    return profile.feature_profile(passenger_train(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.label_balance(passenger_train(spark, tables_dir))


def sex_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sex_rule_accuracy(passenger_train(spark, tables_dir))


def label_rate_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.label_rate_by_feature(passenger_train(spark, tables_dir))


def title_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.title_audit(passenger_train(spark, tables_dir))


def sex_rule_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the sample submission (female -> 1) for the unlabelled passengers."""
    return profile.sex_rule_predictions(passenger_score(spark, tables_dir))
