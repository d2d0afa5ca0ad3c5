"""Audits of landed files and logged runs, run before trusting their contents.

* ``resent_files``: landed files whose lines equal those of an earlier file
  (a delivery sent twice). Each file gets an order-independent fingerprint —
  its line count and the XOR of 64-bit hashes of ``(line_no, line)`` under two
  hash functions — built by a combinable aggregate, so no file's lines are
  ever gathered in one place. Files sharing a fingerprint are copies; the
  earliest landed is the original.
* ``quarantine_summary``: quarantined records per file kind and reason.
* ``run_summary``: per logged run, its size, repeats, gaps and time span.
* ``calibration_by_run``: per run and probability decile, the mean predicted
  probability against the observed survival rate.
* ``passenger_repeats``: labelled keys that occur more than once, and whether
  their rows disagree (a training table should be cleaned of those first).
* ``score_drift_by_run``: per run, the share of each categorical feature
  value among the passengers it scored against that share in the whole
  labelled table, to spot a run whose population differs from training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeboat.operators.features import FEATURE_ROWS_SQL, feature_table
from lifeboat.operators.metrics import weighted_pairs
from lifeboat.operators.profile import RATE_FEATURES
from lifeboat.sources import manifests as mf
from lifeboat.sources.tables import manifest_lines, passenger_train, scored_rows


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``(file_name, landed_at, n_lines, fp1, fp2)`` per landed file."""
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("fp1"),
        F.bit_xor(F.hash("line_no", "line").cast("bigint")).alias("fp2"),
    )


def copies(lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier file, with the original they copy."""
    fp = file_fingerprints(lines)
    key = ["n_lines", "fp1", "fp2"]
    first = fp.groupBy(*key).agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("copy_of"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return (
        fp.join(first.filter(F.col("n_copies") > 1), on=key, how="inner")
        .filter(F.col("file_name") != F.col("copy_of"))
        .select("file_name", "landed_at", "copy_of", "first_landed_at", "n_lines")
    )


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose lines repeat an earlier landed file exactly."""
    return copies(manifest_lines(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined manifest records per file kind and reason."""
    parsed = mf.parsed_records(manifest_lines(spark, tables_dir)).withColumn("reason", mf.bad_reason())
    kind = F.regexp_extract(F.col("file_name"), r"(^|/)manifest_([a-z]+)_[^/]*$", 2)
    bad = parsed.filter(F.col("reason").isNotNull())
    return bad.groupBy(kind.alias("file_kind"), "reason").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("file_name").alias("files")
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged run: rows, exact repeats, keys without a labelled passenger, nulls, time span."""
    logged = scored_rows(spark, tables_dir)
    known = passenger_train(spark, tables_dir).select("PassengerId").distinct().withColumn("__known", F.lit(True))
    per_row = logged.groupBy(*logged.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_run = per_row.join(known, on="PassengerId", how="left").groupBy("run_id").agg(
        F.min("model").alias("model"),
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - F.lit(1)).alias("repeated_rows"),
        F.sum(F.when(F.col("__known").isNull(), F.col("copies")).otherwise(F.lit(0))).alias("unmatched_rows"),
        F.sum(F.when(F.col("prediction").isNull(), F.col("copies")).otherwise(F.lit(0))).alias("null_predictions"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )
    return per_run.select(
        "run_id", "model", F.col("rows").cast("bigint"), F.col("repeated_rows").cast("bigint"),
        F.col("unmatched_rows").cast("bigint"), F.col("null_predictions").cast("bigint"),
        "first_scored_at", "last_scored_at",
    )


def calibration_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted probability and observed survival per run and probability decile.

    Pairs are weighted by label multiplicity (no pair explosion); deciles
    are ``floor(10 * p)`` with 1.0 in the top decile.
    """
    w = weighted_pairs(
        scored_rows(spark, tables_dir), passenger_train(spark, tables_dir), score=F.col("probability")
    )
    decile = F.least(F.floor(F.col("score") * F.lit(10)), F.lit(9)).cast("int")
    return w.groupBy("run_id", decile.alias("decile")).agg(
        F.sum("w").alias("pairs"),
        F.try_divide(F.sum(F.col("score") * F.col("w")), F.sum("w")).alias("mean_probability"),
        F.try_divide(
            F.sum(F.when(F.col("label") == F.lit(1.0), F.col("w")).otherwise(F.lit(0))).cast("double"), F.sum("w")
        ).alias("survival_rate"),
    )


def passenger_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled keys with more than one row: rows, distinct rows, and whether they conflict.

    Rows are first counted per distinct content (partial aggregation, so a
    hot key collapses early), then per key.
    """
    train = passenger_train(spark, tables_dir)
    per_row = train.groupBy(*train.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy("PassengerId").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("n_rows") > 1).withColumn("conflicting", F.col("distinct_rows") > 1)


def score_drift_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each feature value among a run's scored passengers against the labelled table.

    Features are the v2 codes of the labelled rows (age mean over all rows).
    A run's population is its distinct scored keys joined to every labelled
    row of the key. Both sides are unpivoted to (feature, value), the runs' only
    after their join, and aggregated in one grouped pass each; the two small results are joined.
    """
    ft = feature_table(passenger_train(spark, tables_dir))
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in RATE_FEATURES])
    table = ft.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("table_rows"))
    table_total = F.sum("table_rows").over(Window.partitionBy("feature"))
    table = table.select("feature", "value", (F.col("table_rows") / table_total).alias("table_share"))
    keys = scored_rows(spark, tables_dir).select("run_id", "PassengerId").distinct()
    scored = keys.join(ft.withColumnRenamed("id", "PassengerId"), on="PassengerId", how="inner")
    per_run = scored.select("run_id", F.inline(pairs)).groupBy("run_id", "feature", "value").agg(
        F.count(F.lit(1)).alias("run_rows")
    )
    run_total = F.sum("run_rows").over(Window.partitionBy("run_id", "feature"))
    per_run = per_run.select("run_id", "feature", "value", "run_rows", (F.col("run_rows") / run_total).alias("run_share"))
    return per_run.join(table, on=["feature", "value"], how="left").select(
        "run_id", "feature", "value", "run_rows", "run_share", F.coalesce("table_share", F.lit(0.0)).alias("table_share")
    )


CALIBRATION_BY_RUN_SQL = """
WITH p AS (
  SELECT s.run_id, s.probability, CAST(t.Survived AS DOUBLE) AS label
  FROM scored_rows s JOIN passenger_train t ON s.PassengerId = t.PassengerId
  WHERE s.probability IS NOT NULL AND t.Survived IS NOT NULL
)
SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS decile, count(*) AS pairs,
  avg(probability) AS mean_probability, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS survival_rate
FROM p GROUP BY 1, 2
"""

PASSENGER_REPEATS_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM passenger_train GROUP BY ALL)
SELECT PassengerId, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM r GROUP BY PassengerId HAVING sum(copies) > 1
"""

RESENT_FILES_SQL = """
WITH f AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM manifest_csv GROUP BY file_name
),
g AS (SELECT body, arg_min(file_name, (landed_at, file_name)) AS copy_of, min(landed_at) AS first_landed_at,
             count(*) AS n FROM f GROUP BY body)
SELECT f.file_name, f.landed_at, g.copy_of, g.first_landed_at, f.n_lines
FROM f JOIN g USING (body) WHERE g.n > 1 AND f.file_name <> g.copy_of
"""

RUN_SUMMARY_SQL = """
WITH k AS (SELECT DISTINCT PassengerId FROM passenger_train)
SELECT s.run_id, min(s.model) AS model, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scored_rows d WHERE d.run_id = s.run_id)) AS repeated_rows,
  count(*) FILTER (WHERE k.PassengerId IS NULL) AS unmatched_rows,
  count(*) FILTER (WHERE s.prediction IS NULL) AS null_predictions,
  min(s.scored_at) AS first_scored_at, max(s.scored_at) AS last_scored_at
FROM scored_rows s LEFT JOIN k ON s.PassengerId = k.PassengerId
GROUP BY s.run_id
"""

SCORE_DRIFT_BY_RUN_SQL = FEATURE_ROWS_SQL + """,
long AS (""" + " UNION ALL ".join(
    f"SELECT id AS PassengerId, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM f" for f in RATE_FEATURES
) + """),
t AS (SELECT feature, value, count(*) AS n FROM long GROUP BY ALL),
ts AS (SELECT feature, value, n / sum(n) OVER (PARTITION BY feature) AS table_share FROM t),
k AS (SELECT DISTINCT run_id, PassengerId FROM scored_rows),
rr AS (SELECT run_id, feature, value, count(*) AS run_rows FROM k JOIN long USING (PassengerId) GROUP BY ALL)
SELECT rr.run_id, rr.feature, rr.value, rr.run_rows,
  rr.run_rows / sum(rr.run_rows) OVER (PARTITION BY rr.run_id, rr.feature) AS run_share,
  coalesce(ts.table_share, 0.0) AS table_share
FROM rr LEFT JOIN ts USING (feature, value)
"""
