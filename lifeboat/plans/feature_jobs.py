"""Feature derivation jobs over ``passenger_train`` / ``passenger_score``.

Each job reads the raw table with its explicit schema and applies one
projection (plus at most one lazily merged aggregate for a mean), so Spark
prunes the parquet scan to the columns used and runs the row work in one
generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifeboat import functions as fn
from lifeboat import presets
from lifeboat.operators import features, impute, split
from lifeboat.sources.tables import passenger_score, passenger_train


def _per_row(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return passenger_train(spark, tables_dir).select("PassengerId", *cols)


def encode_category_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 sex code: male 1, female 0, anything else null."""
    return _per_row(spark, tables_dir, fn.sex_code_v1("Sex").alias("sex_code"))


def encode_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v2 sex code: male 0, everything else 1."""
    return _per_row(spark, tables_dir, fn.sex_code_v2("Sex").alias("sex"))


def encode_category_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port code: Q 0, S 1, anything else 2."""
    return _per_row(spark, tables_dir, fn.port_code("Embarked").alias("embarkedClass"))


def fill_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The v2 zero fill of class, age, relatives and fare."""
    return _per_row(spark, tables_dir, *[fn.fill_constant(c, 0.0).alias(c) for c in presets.V2_ZERO_FILL])


def family_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, fn.family_size("SibSp", "Parch").alias("family"))


def is_alone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, fn.is_alone(fn.family_size("SibSp", "Parch")).alias("isAlone"))


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, fn.token_count("Cabin").alias("numberOfCabin"))


def title_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, fn.title_extract("Name").alias("title"))


def title_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, fn.title_normalize(fn.title_extract("Name")).alias("title_group"))


def title_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_row(spark, tables_dir, fn.title_feature("Name").alias("title"))


def project_cast_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.project_cast_rename(passenger_train(spark, tables_dir))


def label_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.label_projection(passenger_train(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-column v2 feature table of all labelled rows."""
    return features.feature_table(passenger_train(spark, tables_dir))


def join_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.labelled_features(passenger_train(spark, tables_dir))


def vector_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.vector_columns(feature_table(spark, tables_dir), presets.VECTOR_LOGISTIC)


def vector_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.vector_columns(feature_table(spark, tables_dir), presets.VECTOR_GBT)


def vector_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.vector_columns(feature_table(spark, tables_dir), presets.VECTOR_MLP)


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.column_means(passenger_train(spark, tables_dir))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.impute_mean(passenger_train(spark, tables_dir))


def impute_sentinel_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.impute_sentinel_mean(passenger_train(spark, tables_dir))


def impute_with_frozen_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.impute_with_frozen_means(passenger_score(spark, tables_dir), passenger_train(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every distinct labelled key under the seed-42 key-hash split."""
    return split.split_sides(passenger_train(spark, tables_dir), "PassengerId")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every labelled row under the seeded random 70/30 split."""
    return split.random_split(passenger_train(spark, tables_dir).select("PassengerId"))


ENCODE_CATEGORY_NULLABLE_SQL = """
SELECT PassengerId, CASE WHEN Sex = 'male' THEN 1.0 WHEN Sex = 'female' THEN 0.0 END AS sex_code
FROM passenger_train
"""
ENCODE_BINARY_SQL = "SELECT PassengerId, CASE WHEN Sex = 'male' THEN 0.0 ELSE 1.0 END AS sex FROM passenger_train"
ENCODE_CATEGORY_DEFAULT_SQL = """
SELECT PassengerId, CASE WHEN Embarked = 'Q' THEN 0.0 WHEN Embarked = 'S' THEN 1.0 ELSE 2.0 END AS embarkedClass
FROM passenger_train
"""
FILL_CONSTANT_SQL = """
SELECT PassengerId, coalesce(CAST(Pclass AS DOUBLE), 0.0) AS Pclass, coalesce(Age, 0.0) AS Age,
  coalesce(CAST(SibSp AS DOUBLE), 0.0) AS SibSp, coalesce(CAST(Parch AS DOUBLE), 0.0) AS Parch,
  coalesce(Fare, 0.0) AS Fare
FROM passenger_train
"""
FAMILY_SIZE_SQL = """
SELECT PassengerId, coalesce(CAST(SibSp AS DOUBLE), 0.0) + coalesce(CAST(Parch AS DOUBLE), 0.0) AS family
FROM passenger_train
"""
IS_ALONE_SQL = """
SELECT PassengerId, CASE WHEN coalesce(SibSp, 0) + coalesce(Parch, 0) = 0 THEN 1 ELSE 0 END AS isAlone
FROM passenger_train
"""
TOKEN_COUNT_SQL = """
SELECT PassengerId,
  CASE WHEN Cabin IS NULL THEN 0.0 WHEN Cabin = '' THEN 1.0 WHEN rtrim(Cabin, ' ') = '' THEN 0.0
       ELSE CAST(len(string_split(rtrim(Cabin, ' '), ' ')) AS DOUBLE) END AS numberOfCabin
FROM passenger_train
"""
