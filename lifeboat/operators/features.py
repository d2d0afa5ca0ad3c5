"""The v2 feature table, labels and model input vectors.

``feature_table`` is a single projection over the raw rows plus one lazily
evaluated aggregate (the age mean), so the whole derivation is one
whole-stage-codegen stage after the scan; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat import presets
from lifeboat.functions import (
    family_size,
    fill_constant,
    is_alone,
    port_code,
    sex_code_v2,
    title_feature,
    token_count,
)
from lifeboat.operators.impute import sentinel_mean_fill
from lifeboat.operators.repeats import repeat_rows

FEATURE_TABLE_COLUMNS = [
    "id", "pclass", "sex", "age", "sibsp", "parch", "fare", "cabin",
    "numberOfCabin", "embarked", "embarkedClass", "family", "isAlone", "title",
]


def project_cast_rename(df: DataFrame) -> DataFrame:
    """Keep the ten raw columns the models use, integers widened to double.

    The key keeps its own type (a wide key must not be narrowed); nulls and
    NaN stay as they are.
    """
    return df.select(
        F.col("PassengerId").alias("id"),
        F.col("Name").alias("name"),
        F.col("Pclass").cast("double").alias("pclass"),
        F.col("Sex").alias("sex"),
        F.col("Age").cast("double").alias("age"),
        F.col("SibSp").cast("double").alias("sibsp"),
        F.col("Parch").cast("double").alias("parch"),
        F.col("Fare").cast("double").alias("fare"),
        F.col("Cabin").alias("cabin"),
        F.col("Embarked").alias("embarked"),
    )


def label_projection(df: DataFrame) -> DataFrame:
    """Passenger key and label under model-facing names; null labels kept."""
    return df.select(F.col("PassengerId").alias("id"), F.col("Survived").alias("label"))


def feature_table(df: DataFrame, carry: Sequence[str] = (), mean_by: str | None = None, mean_of: DataFrame | None = None) -> DataFrame:
    """Raw passenger rows -> the 14-column v2 feature table, one row per input row.

    ``pclass``, ``sibsp``, ``parch`` and ``fare`` turn null into 0.0; the age
    fill is the v2 one (``sentinel_mean_fill``), whose mean belongs to this
    input only. ``carry`` names input columns to pass through unchanged after
    the features (a label, a file name). With ``mean_by`` the age mean is
    taken per value of that column (each landed file its own batch) through
    a grouped aggregate joined back on it, instead of over the whole input;
    with ``mean_of`` it is that table's age mean.
    """
    family = family_size("SibSp", "Parch")
    if mean_by is None:
        age = sentinel_mean_fill(F.col("Age"), df if mean_of is None else mean_of)
    else:
        zero_filled = F.coalesce(F.col("Age").cast("double"), F.lit(0.0))
        means = df.groupBy(mean_by).agg(F.avg(zero_filled).alias("__age_mean"))
        df = df.join(means, on=mean_by, how="left")
        age = F.when(zero_filled == F.lit(0.0), F.col("__age_mean")).otherwise(zero_filled)
    return df.select(
        F.col("PassengerId").alias("id"),
        fill_constant("Pclass").alias("pclass"),
        sex_code_v2("Sex").alias("sex"),
        age.alias("age"),
        fill_constant("SibSp").alias("sibsp"),
        fill_constant("Parch").alias("parch"),
        fill_constant("Fare").alias("fare"),
        F.col("Cabin").alias("cabin"),
        token_count("Cabin").alias("numberOfCabin"),
        F.col("Embarked").alias("embarked"),
        port_code("Embarked").alias("embarkedClass"),
        family.alias("family"),
        is_alone(family).alias("isAlone"),
        title_feature("Name").alias("title"),
        *[F.col(c) for c in carry],
    )


def join_features_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner equi-join on ``id``; repeated keys multiply, null labels stay.

    A key with k feature rows and m label rows gives k times m rows. The
    label side is first counted per (key, label), so it holds at most a few
    rows per key however often the key repeats; each feature row then joins
    those counts and is repeated ``count`` times locally. A hot key is never
    a many-to-many join: its feature rows stream through, and adaptive
    execution can split their partition while replicating the tiny label
    side. No join hint: both sides grow with the data.
    """
    counts = labels.groupBy("id", "label").agg(F.count(F.lit(1)).alias("__n"))
    joined = features.join(counts, on="id", how="inner")
    return repeat_rows(joined, "__n")


def labelled_features(raw: DataFrame) -> DataFrame:
    """Feature table of a labelled table joined to its own labels."""
    return join_features_labels(feature_table(raw), label_projection(raw))


def vector_columns(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Key and an ``array<double>`` of ``columns`` in slot order."""
    return df.select(
        F.col(key),
        F.array(*[F.col(c).cast("double") for c in columns]).alias("features"),
    )


FEATURE_ROWS_SQL = """
WITH r AS (
  SELECT *, coalesce(Age, 0.0) AS a0,
    coalesce(CAST(SibSp AS DOUBLE), 0.0) + coalesce(CAST(Parch AS DOUBLE), 0.0) AS fam,
    coalesce(nullif(lower(regexp_extract(Name, '([^ ]+)[.]', 1)), ''), 'rare') AS t0
  FROM passenger_train
),
m AS (SELECT avg(a0) AS mean_age FROM r),
f AS (
  SELECT
    PassengerId AS id,
    coalesce(CAST(Pclass AS DOUBLE), 0.0) AS pclass,
    CASE WHEN Sex = 'male' THEN 0.0 ELSE 1.0 END AS sex,
    CASE WHEN a0 = 0.0 THEN m.mean_age ELSE a0 END AS age,
    coalesce(CAST(SibSp AS DOUBLE), 0.0) AS sibsp,
    coalesce(CAST(Parch AS DOUBLE), 0.0) AS parch,
    coalesce(Fare, 0.0) AS fare,
    Cabin AS cabin,
    CASE WHEN Cabin IS NULL THEN 0.0
         WHEN Cabin = '' THEN 1.0
         WHEN rtrim(Cabin, ' ') = '' THEN 0.0
         ELSE CAST(len(string_split(rtrim(Cabin, ' '), ' ')) AS DOUBLE) END AS numberOfCabin,
    Embarked AS embarked,
    CASE WHEN Embarked = 'Q' THEN 0.0 WHEN Embarked = 'S' THEN 1.0 ELSE 2.0 END AS embarkedClass,
    fam AS family,
    CASE WHEN fam = 0.0 THEN 1 ELSE 0 END AS isAlone,
    CASE
      CASE WHEN t0 IN ('mme', 'mrs') THEN 'mme'
           WHEN t0 IN ('miss', 'mlle', 'ms') THEN 'ms'
           WHEN t0 IN ('dr', 'rev', 'lady', 'jonkheer', 'capt', 'col', 'countess', 'don', 'sir', 'major') THEN 'rare'
           ELSE t0 END
      WHEN 'rare' THEN 0.0 WHEN 'ms' THEN 1.0 WHEN 'master' THEN 2.0 WHEN 'mme' THEN 3.0 WHEN 'mr' THEN 4.0
      ELSE 0.0 END AS title
  FROM r, m
)
"""

FEATURE_TABLE_SQL = FEATURE_ROWS_SQL + "SELECT * FROM f"

JOIN_FEATURES_LABELS_SQL = (
    FEATURE_ROWS_SQL
    + "SELECT f.*, l.Survived AS label FROM f JOIN passenger_train l ON f.id = l.PassengerId"
)

PROJECT_CAST_RENAME_SQL = """
SELECT PassengerId AS id, Name AS name, CAST(Pclass AS DOUBLE) AS pclass, Sex AS sex,
  Age AS age, CAST(SibSp AS DOUBLE) AS sibsp, CAST(Parch AS DOUBLE) AS parch,
  Fare AS fare, Cabin AS cabin, Embarked AS embarked
FROM passenger_train
"""

LABEL_PROJECTION_SQL = "SELECT PassengerId AS id, Survived AS label FROM passenger_train"


def _vector_sql(columns: Sequence[str]) -> str:
    slots = ", ".join(f"CAST({c} AS DOUBLE)" for c in columns)
    return FEATURE_ROWS_SQL + f"SELECT id, [{slots}] AS features FROM f"


VECTOR_LOGISTIC_SQL = _vector_sql(presets.VECTOR_LOGISTIC)
VECTOR_GBT_SQL = _vector_sql(presets.VECTOR_GBT)
VECTOR_MLP_SQL = _vector_sql(presets.VECTOR_MLP)
