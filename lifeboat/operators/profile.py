"""Data checks and simple baselines over passenger tables.

Every report here is one pass of partial aggregation followed by a small
final aggregate; wide reports are computed as many aggregate expressions in
a single ``agg`` and reshaped afterwards, never as one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.functions import title_code, title_extract, title_normalize
from lifeboat.operators.features import FEATURE_ROWS_SQL, feature_table

PROFILE_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
RATE_FEATURES = ["pclass", "sex", "embarkedClass", "isAlone", "numberOfCabin", "title"]


def feature_profile(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Per numeric column: rows, nulls, NaN, zeros, and min/max/mean of the known values."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        known = F.nanvl(v, F.lit(None).cast("double"))
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__n_rows"),
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(F.isnan(v)).alias(f"{c}__nans"),
            F.count_if(v == F.lit(0.0)).alias(f"{c}__zeros"),
            F.min(known).alias(f"{c}__min_value"),
            F.max(known).alias(f"{c}__max_value"),
            F.avg(known).alias(f"{c}__mean"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n_rows").alias("n_rows"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__nans").alias("nans"),
                F.col(f"{c}__zeros").alias("zeros"),
                F.col(f"{c}__min_value").alias("min_value"),
                F.col(f"{c}__max_value").alias("max_value"),
                F.col(f"{c}__mean").alias("mean"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def label_balance(df: DataFrame, label: str = "Survived") -> DataFrame:
    """Labelled rows, positives, positive rate and the majority-class rate."""
    labelled = df.filter(F.col(label).isNotNull())
    agg = labelled.agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col(label) == F.lit(1)).alias("positives")
    )
    rate = F.try_divide(F.col("positives").cast("double"), F.col("labelled"))
    return agg.select(
        "labelled", "positives", rate.alias("positive_rate"), F.greatest(rate, F.lit(1.0) - rate).alias("majority_rate")
    )


def sex_rule(sex: str = "Sex") -> Column:
    """The sample-answer rule: 1 when Sex is exactly 'female', else 0 (null included)."""
    return F.coalesce((F.col(sex) == F.lit("female")).cast("int"), F.lit(0))


def sex_rule_accuracy(df: DataFrame, label: str = "Survived") -> DataFrame:
    """Rows with a label and the share where the sex rule equals the label."""
    labelled = df.filter(F.col(label).isNotNull())
    return labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((sex_rule() == F.col(label)).cast("double")).alias("accuracy"),
    )


def sex_rule_predictions(df: DataFrame) -> DataFrame:
    """Submission rows predicted by the sex rule."""
    return df.select("PassengerId", sex_rule().alias("Survived"))


def label_rate_by_feature(df: DataFrame, features: Sequence[str] = RATE_FEATURES) -> DataFrame:
    """Survival rate per value of each categorical model feature.

    Features are derived for all rows (so the age mean covers every row) and
    carry each row's own label, so no join is needed; labelled rows are then
    unpivoted to (feature, value) and aggregated in one grouped pass.
    """
    ft = feature_table(df, carry=["Survived"])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = ft.filter(F.col("Survived").isNotNull()).select("Survived", F.inline(pairs))
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Survived") == F.lit(1)).alias("survivors"),
    ).select(
        "feature", "value", "n_rows", "survivors", F.try_divide(F.col("survivors").cast("double"), F.col("n_rows")).alias("rate")
    )


def title_audit(df: DataFrame) -> DataFrame:
    """Per extracted title: its group and code, rows, labelled rows and survivors."""
    t = df.select(title_extract("Name").alias("title"), "Survived")
    agg = t.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("Survived").alias("labelled"),
        F.count_if(F.col("Survived") == F.lit(1)).alias("survivors"),
    )
    group = title_normalize("title")
    return agg.select(
        "title", group.alias("title_group"), title_code(group).alias("code"), "n_rows", "labelled", "survivors"
    )


FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS nans,
  count(*) FILTER (WHERE CAST({c} AS DOUBLE) = 0) AS zeros,
  min(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END) AS min_value,
  max(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END) AS max_value,
  avg(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END) AS mean
FROM passenger_train"""
    for c in PROFILE_COLUMNS
)

LABEL_BALANCE_SQL = """
SELECT count(*) AS labelled, count(*) FILTER (WHERE Survived = 1) AS positives,
  (count(*) FILTER (WHERE Survived = 1)) / count(*) AS positive_rate,
  greatest((count(*) FILTER (WHERE Survived = 1)) / count(*),
           1 - (count(*) FILTER (WHERE Survived = 1)) / count(*)) AS majority_rate
FROM passenger_train WHERE Survived IS NOT NULL
"""

SEX_RULE_ACCURACY_SQL = """
SELECT count(*) AS n_rows,
  avg(CASE WHEN (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) = Survived THEN 1.0 ELSE 0.0 END) AS accuracy
FROM passenger_train WHERE Survived IS NOT NULL
"""

SEX_RULE_PREDICTIONS_SQL = """
SELECT PassengerId, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS Survived FROM passenger_score
"""

_TITLE_SQL = "coalesce(nullif(lower(regexp_extract(Name, '([^ ]+)[.]', 1)), ''), 'rare')"
_GROUP_SQL = """CASE WHEN title IN ('mme', 'mrs') THEN 'mme'
           WHEN title IN ('miss', 'mlle', 'ms') THEN 'ms'
           WHEN title IN ('dr', 'rev', 'lady', 'jonkheer', 'capt', 'col', 'countess', 'don', 'sir', 'major') THEN 'rare'
           ELSE title END"""
_CODE_SQL = """CASE title_group WHEN 'rare' THEN 0.0 WHEN 'ms' THEN 1.0 WHEN 'master' THEN 2.0
           WHEN 'mme' THEN 3.0 WHEN 'mr' THEN 4.0 ELSE 0.0 END"""

TITLE_EXTRACT_SQL = f"SELECT PassengerId, {_TITLE_SQL} AS title FROM passenger_train"
TITLE_NORMALIZE_SQL = f"SELECT PassengerId, {_GROUP_SQL} AS title_group FROM ({TITLE_EXTRACT_SQL})"
TITLE_ENCODE_SQL = f"SELECT PassengerId, {_CODE_SQL} AS title FROM ({TITLE_NORMALIZE_SQL})"

TITLE_AUDIT_SQL = f"""
WITH t AS (SELECT {_TITLE_SQL} AS title, Survived FROM passenger_train),
a AS (SELECT title, count(*) AS n_rows, count(Survived) AS labelled,
             count(*) FILTER (WHERE Survived = 1) AS survivors FROM t GROUP BY title),
g AS (SELECT *, {_GROUP_SQL} AS title_group FROM a)
SELECT title, title_group, {_CODE_SQL} AS code, n_rows, labelled, survivors FROM g
"""

LABEL_RATE_BY_FEATURE_SQL = FEATURE_ROWS_SQL.replace(
    "PassengerId AS id,", "PassengerId AS id, Survived AS __label,"
) + " UNION ALL ".join(
    f"""SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, count(*) AS n_rows,
  count(*) FILTER (WHERE __label = 1) AS survivors, (count(*) FILTER (WHERE __label = 1)) / count(*) AS rate
FROM f WHERE __label IS NOT NULL GROUP BY 2"""
    for f in RATE_FEATURES
)
