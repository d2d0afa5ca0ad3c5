"""Whether two scoring runs really differ, judged on the passengers that both scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.functions import round_half_up
from lifeboat.operators.passengers import clear_labels

#: Chi-squared with one degree of freedom at the 5% level.
CRITICAL_VALUE = 3.841459


def clear_hits(scored: DataFrame, train: DataFrame) -> DataFrame:
    """``(PassengerId, run_id, prediction, label, right)`` of the passengers with one clear label
    and one clear prediction in a run; ``right`` is 1 where they agree."""
    rows = scored.select("run_id", "PassengerId", round_half_up("prediction").alias("prediction"))
    clear = F.when(F.min("prediction") == F.max("prediction"), F.min("prediction")).alias("prediction")
    predicted = rows.groupBy("run_id", "PassengerId").agg(clear).filter(F.col("prediction").isNotNull())
    right = (F.col("prediction") == F.col("label")).cast("int").alias("right")
    return predicted.join(clear_labels(train), on="PassengerId").select("PassengerId", "run_id", "prediction", "label", right)


def compare_runs(scored: DataFrame, train: DataFrame) -> DataFrame:
    """McNemar's test for every two runs of ``scored`` that share passengers.

    Only passengers with one clear label and one clear prediction in a run count.
    Passengers with the same runs and the same hits are counted together before
    runs are paired, so the pairs grow with the runs and not with the passengers.
    """
    hits = clear_hits(scored, train).select("PassengerId", F.struct("run_id", "right").alias("hit"))
    patterns = hits.groupBy("PassengerId").agg(F.array_sort(F.collect_list("hit")).alias("hits")).groupBy("hits").agg(F.count(F.lit(1)).alias("n"))
    pairs = patterns.select("n", "hits", F.explode("hits").alias("a")).select("n", "a", F.explode("hits").alias("b")).filter("a.run_id < b.run_id")
    a, b, n = F.col("a.right"), F.col("b.right"), F.col("n")
    counts = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum(n).alias("passengers"),
        F.sum(n * a).alias("right_a"),
        F.sum(n * b).alias("right_b"),
        F.sum(n * a * (1 - b)).alias("a_only"),
        F.sum(n * b * (1 - a)).alias("b_only"),
    )
    lead = (F.col("a_only") - F.col("b_only")).cast("double")
    statistic = F.try_divide(lead * lead, F.col("a_only") + F.col("b_only"))
    return counts.select(
        "run_a",
        "run_b",
        "passengers",
        (F.col("right_a") / F.col("passengers")).alias("accuracy_a"),
        (F.col("right_b") / F.col("passengers")).alias("accuracy_b"),
        "a_only",
        "b_only",
        statistic.alias("statistic"),
        F.coalesce(statistic > CRITICAL_VALUE, F.lit(False)).alias("differs"),
    )


COMPARE_RUNS_SQL = """
WITH p AS (
  SELECT run_id, PassengerId, min(floor(prediction + 0.5)) AS prediction
  FROM scored_rows GROUP BY ALL HAVING count(DISTINCT floor(prediction + 0.5)) = 1
),
l AS (SELECT PassengerId, min(Survived) AS label FROM passenger_train GROUP BY PassengerId HAVING count(DISTINCT Survived) = 1),
h AS (SELECT run_id, PassengerId, CAST(prediction = label AS INTEGER) AS hit FROM p JOIN l USING (PassengerId)),
c AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS passengers, avg(a.hit) AS accuracy_a, avg(b.hit) AS accuracy_b,
    count(*) FILTER (WHERE a.hit > b.hit) AS a_only, count(*) FILTER (WHERE a.hit < b.hit) AS b_only
  FROM h a JOIN h b ON a.PassengerId = b.PassengerId AND a.run_id < b.run_id GROUP BY ALL
)
SELECT *, CASE WHEN a_only + b_only > 0 THEN (a_only - b_only) ** 2 / (a_only + b_only) END AS statistic,
  a_only + b_only > 0 AND (a_only - b_only) ** 2 > 3.841459 * (a_only + b_only) AS differs
FROM c
"""
