"""Per-passenger votes of logged base-model runs, the input of a stacked model.

One grouped pass by passenger collects, for each of the three runs, the
smallest and largest non-null prediction; a vote exists when they agree
(exactly one distinct value). Repeated identical log rows collapse in that
aggregate, so they never add rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Logged runs whose votes feed the stacked model, in vector slot order (MLP, GBT, Logistic).
STACK_RUNS = ["run-0215-mlp-a", "run-0214-gbt-a", "run-0214-logistic-a"]


def vote_columns(scored: DataFrame, runs: Sequence[str] = STACK_RUNS) -> DataFrame:
    """One row per passenger voted on by every run: key and one vote column per run."""
    pred = F.col("prediction")
    rows = scored.filter(F.col("run_id").isin(*runs) & pred.isNotNull())
    aggs = []
    for i, run in enumerate(runs):
        mine = F.when(F.col("run_id") == F.lit(run), pred)
        aggs += [F.min(mine).alias(f"lo{i}"), F.max(mine).alias(f"hi{i}")]
    per_key = rows.groupBy("PassengerId").agg(*aggs)
    votes = [F.when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.col(f"lo{i}")).alias(f"vote{i}") for i in range(len(runs))]
    voted = per_key.select("PassengerId", *votes)
    every = None
    for i in range(len(runs)):
        cond = F.col(f"vote{i}").isNotNull()
        every = cond if every is None else every & cond
    return voted.filter(every)


def vector_stack(scored: DataFrame, runs: Sequence[str] = STACK_RUNS) -> DataFrame:
    """Key and ``[MLP vote, GBT vote, Logistic vote]`` as ``array<double>``."""
    v = vote_columns(scored, runs)
    return v.select("PassengerId", F.array(*[F.col(f"vote{i}") for i in range(len(runs))]).alias("features"))


def passenger_labels(train: DataFrame) -> DataFrame:
    """One label per passenger whose labelled rows agree on exactly one value."""
    agg = train.filter(F.col("Survived").isNotNull()).groupBy("PassengerId").agg(
        F.min("Survived").alias("lo"), F.max("Survived").alias("hi")
    )
    return agg.filter(F.col("lo") == F.col("hi")).select("PassengerId", F.col("lo").alias("label"))


def vote_patterns(scored: DataFrame, train: DataFrame, runs: Sequence[str] = STACK_RUNS) -> DataFrame:
    """Passengers and survival rate per combination of the three votes (at most 8 rows)."""
    v = vote_columns(scored, runs).join(passenger_labels(train), on="PassengerId", how="inner")
    return v.groupBy(
        F.col("vote0").alias("mlp_vote"), F.col("vote1").alias("gbt_vote"), F.col("vote2").alias("logistic_vote")
    ).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("label") == F.lit(1)).alias("survivors"),
    ).withColumn("rate", F.try_divide(F.col("survivors").cast("double"), F.col("passengers")))


_VOTES_SQL = """
WITH v AS (
  SELECT PassengerId,
    CASE WHEN min(prediction) FILTER (WHERE run_id = 'run-0215-mlp-a') = max(prediction) FILTER (WHERE run_id = 'run-0215-mlp-a')
         THEN min(prediction) FILTER (WHERE run_id = 'run-0215-mlp-a') END AS v0,
    CASE WHEN min(prediction) FILTER (WHERE run_id = 'run-0214-gbt-a') = max(prediction) FILTER (WHERE run_id = 'run-0214-gbt-a')
         THEN min(prediction) FILTER (WHERE run_id = 'run-0214-gbt-a') END AS v1,
    CASE WHEN min(prediction) FILTER (WHERE run_id = 'run-0214-logistic-a') = max(prediction) FILTER (WHERE run_id = 'run-0214-logistic-a')
         THEN min(prediction) FILTER (WHERE run_id = 'run-0214-logistic-a') END AS v2
  FROM scored_rows WHERE prediction IS NOT NULL GROUP BY PassengerId
),
vv AS (SELECT * FROM v WHERE v0 IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL)
"""

VECTOR_STACK_SQL = _VOTES_SQL + "SELECT PassengerId, [v0, v1, v2] AS features FROM vv"

VOTE_PATTERNS_SQL = _VOTES_SQL + """,
l AS (SELECT PassengerId, min(Survived) AS label FROM passenger_train WHERE Survived IS NOT NULL
      GROUP BY PassengerId HAVING min(Survived) = max(Survived))
SELECT v0 AS mlp_vote, v1 AS gbt_vote, v2 AS logistic_vote, count(*) AS passengers,
  count(*) FILTER (WHERE label = 1) AS survivors,
  (count(*) FILTER (WHERE label = 1)) / count(*) AS rate
FROM vv JOIN l USING (PassengerId) GROUP BY v0, v1, v2
"""
