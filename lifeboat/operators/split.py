"""Train/hold-out splits.

``key_hash_side`` is the reproducible split: a row's side is a pure function
of its key and the seed, so it never depends on partitioning, row order or the
other rows, and all rows of a repeated key land on the same side. It is a
plain projection (no shuffle, no sort). ``random_side`` is the random split of
the original training job: a Bernoulli draw per row, reproducible only for the
same data and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat import presets

TRAIN = "train"
TEST = "test"


def key_hash(key: Column, seed: int = presets.SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_hash_bucket(key: Column, seed: int = presets.SPLIT_SEED) -> Column:
    """The key's hash mod 100."""
    return key_hash(key, seed) % F.lit(100)


def key_hash_fold(key: Column, folds: int, seed: int = presets.SPLIT_SEED) -> Column:
    """One of ``folds`` groups, from the part of the key's hash that the side doesn't use."""
    return (F.floor(key_hash(key, seed) / F.lit(100)) % F.lit(folds)).cast("int")


def key_hash_side(
    key: Column,
    seed: int = presets.SPLIT_SEED,
    train_percent: int = presets.SPLIT_TRAIN_PERCENT,
) -> Column:
    """``'train'`` when the key's hash bucket is below ``train_percent``, else ``'test'``."""
    return F.when(key_hash_bucket(key, seed) < F.lit(train_percent), F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_sides(df: DataFrame, key: str = "PassengerId", seed: int = presets.SPLIT_SEED) -> DataFrame:
    """One row per distinct key with its side."""
    return df.select(key).distinct().select(F.col(key), key_hash_side(F.col(key), seed).alias("side"))


def random_side(seed: int = presets.SPLIT_SEED, train_fraction: float = 0.7) -> Column:
    """Bernoulli side per row, not tied to keys and not stratified."""
    return F.when(F.rand(seed) < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))


def random_split(df: DataFrame, seed: int = presets.SPLIT_SEED, train_fraction: float = 0.7) -> DataFrame:
    """``df`` with a ``side`` column from a seeded random draw; each row appears once."""
    return df.withColumn("side", random_side(seed, train_fraction))


TRAIN_TEST_SPLIT_SQL = """
SELECT PassengerId,
  CASE WHEN CAST('0x' || substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 70
       THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT PassengerId FROM passenger_train)
"""
