"""Mean imputation.

All means are computed lazily as scalar subqueries (``DataFrame.scalar``):
Spark runs one partial/final aggregate for them (it merges subqueries over the
same input into a single pass) and inlines the values into the projection.
Nothing is collected by hand and no join is needed to attach the means.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat import presets
from lifeboat.functions import missing_as_null, sex_code_v1


def v1_numeric_columns(df: DataFrame) -> dict[str, Column]:
    """The four v1 features as doubles, NaN turned into null.

    ``Sex`` becomes the v1 code (male 1, female 0, anything else null).
    """
    return {
        "Pclass": missing_as_null("Pclass"),
        "Sex": missing_as_null(sex_code_v1("Sex")),
        "Age": missing_as_null("Age"),
        "Fare": missing_as_null("Fare"),
    }


def column_means(df: DataFrame, columns: Mapping[str, Column] | None = None) -> DataFrame:
    """One row: the mean of each column over non-null, non-NaN values.

    ``columns`` maps output suffixes to expressions; by default the v1
    features. A column with no value gives null.
    """
    columns = dict(columns or v1_numeric_columns(df))
    return df.agg(*[F.avg(expr).alias(f"mean_{name.lower()}") for name, expr in columns.items()])


def _mean_scalars(source: DataFrame, columns: Mapping[str, Column]) -> dict[str, Column]:
    means = column_means(source, columns)
    return {name: means.select(f"mean_{name.lower()}").scalar() for name in columns}


def v1_filled(df: DataFrame, mean_source: DataFrame | None = None) -> dict[str, Column]:
    """The four v1 features of ``df`` as filled columns (null/NaN -> mean)."""
    features = v1_numeric_columns(df)
    source = df if mean_source is None else mean_source
    means = _mean_scalars(source, v1_numeric_columns(source))
    return {name: F.coalesce(expr, means[name]) for name, expr in features.items()}


def impute_with_means(
    df: DataFrame,
    keep: list[str],
    mean_source: DataFrame | None = None,
) -> DataFrame:
    """The v1 features of ``df``, gaps filled with means.

    Means come from ``mean_source`` (frozen training means) or, by default,
    from ``df`` itself, as the v1 workflow does for each batch. Zeros are
    values and stay; null and NaN become the mean.
    """
    features = v1_numeric_columns(df)
    if mean_source is None:
        means = _mean_scalars(df, features)
    else:
        means = _mean_scalars(mean_source, v1_numeric_columns(mean_source))
    filled = [F.coalesce(expr, means[name]).alias(name) for name, expr in features.items()]
    return df.select(*[F.col(c) for c in keep], *filled)


def impute_mean(df: DataFrame) -> DataFrame:
    """The v1 training frame: key, label and the four features, gaps filled with own means."""
    return impute_with_means(df, ["PassengerId", presets.V1_LABEL])


def impute_with_frozen_means(df: DataFrame, train: DataFrame) -> DataFrame:
    """Fill the v1 features of ``df`` with means frozen from ``train``.

    A row's output does not depend on the other rows of ``df``.
    """
    return impute_with_means(df, ["PassengerId"], mean_source=train)


def impute_per_group(df: DataFrame, group: str, keep: list[str]) -> DataFrame:
    """Fill the v1 features with the means of the row's own ``group`` (a file, a batch).

    Per-group means are a grouped aggregate (partial aggregation before the
    shuffle, one row per group after) joined back on the group key; adaptive
    execution broadcasts that small side or splits a skewed group's partition.
    """
    features = v1_numeric_columns(df)
    typed = df.select(*[F.col(c) for c in dict.fromkeys([group, *keep])],
                      *[expr.alias(name) for name, expr in features.items()])
    means = typed.groupBy(group).agg(*[F.avg(name).alias(f"__mean_{name}") for name in features])
    joined = typed.join(means, on=group, how="inner")
    return joined.select(
        *[F.col(c) for c in dict.fromkeys([group, *keep])],
        *[F.coalesce(F.col(name), F.col(f"__mean_{name}")).alias(name) for name in features],
    )


def sentinel_mean_fill(age: Column, df: DataFrame) -> Column:
    """The v2 age fill as a column over ``df``.

    Null becomes 0.0; the mean is taken over those zero-filled values (real
    zeros and former nulls both count as 0), and every 0.0 is replaced by it.
    A NaN age stays NaN and makes the mean NaN.
    """
    zero_filled = F.coalesce(age.cast("double"), F.lit(0.0))
    mean = df.agg(F.avg(zero_filled)).scalar()
    return F.when(zero_filled == F.lit(0.0), mean).otherwise(zero_filled)


def impute_sentinel_mean(df: DataFrame) -> DataFrame:
    """Key and the v2-filled age of every row."""
    return df.select("PassengerId", sentinel_mean_fill(F.col("Age"), df).alias("age"))


COLUMN_MEANS_SQL = """
SELECT
  avg(CASE WHEN isnan(CAST(Pclass AS DOUBLE)) THEN NULL ELSE CAST(Pclass AS DOUBLE) END) AS mean_pclass,
  avg(CASE WHEN Sex = 'male' THEN 1.0 WHEN Sex = 'female' THEN 0.0 END) AS mean_sex,
  avg(CASE WHEN isnan(Age) THEN NULL ELSE Age END) AS mean_age,
  avg(CASE WHEN isnan(Fare) THEN NULL ELSE Fare END) AS mean_fare
FROM passenger_train
"""

_V1_FILLED_SQL = """
WITH m AS ({means}),
f AS (
  SELECT *,
    CAST(Pclass AS DOUBLE) AS p,
    CASE WHEN Sex = 'male' THEN 1.0 WHEN Sex = 'female' THEN 0.0 END AS s,
    CASE WHEN isnan(Age) THEN NULL ELSE Age END AS a,
    CASE WHEN isnan(Fare) THEN NULL ELSE Fare END AS fa
  FROM {table}
)
SELECT {keep}
  coalesce(p, m.mean_pclass) AS Pclass,
  coalesce(s, m.mean_sex) AS Sex,
  coalesce(a, m.mean_age) AS Age,
  coalesce(fa, m.mean_fare) AS Fare
FROM f, m
"""

IMPUTE_MEAN_SQL = _V1_FILLED_SQL.format(
    means=COLUMN_MEANS_SQL, table="passenger_train", keep="PassengerId, Survived,"
)

IMPUTE_WITH_FROZEN_MEANS_SQL = _V1_FILLED_SQL.format(
    means=COLUMN_MEANS_SQL, table="passenger_score", keep="PassengerId,"
)

IMPUTE_SENTINEL_MEAN_SQL = """
WITH m AS (SELECT avg(coalesce(Age, 0.0)) AS mean_age FROM passenger_train)
SELECT PassengerId,
  CASE WHEN coalesce(Age, 0.0) = 0.0 THEN m.mean_age ELSE coalesce(Age, 0.0) END AS age
FROM passenger_train, m
"""
