"""Classification metrics over (prediction, label) pairs.

Logged predictions (``scored_rows``) are matched to labels by passenger key;
repeats on either side multiply. The row-level operators (``scored_pairs``,
``correct_predictions``) emit every pair because that is their output. The
metric aggregates never do: labels are first collapsed to one row per
``(key, label)`` with a count, the logged rows join that small-per-key table,
and each joined row carries the pair multiplicity as a weight. A key repeated
many times therefore costs one row, not a cross product, and the final
per-run aggregation is partial (map-side) before its small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.functions import round_half_up
from lifeboat.operators.repeats import repeat_rows


def _count_if(cond: Column, weight: Column) -> Column:
    return F.sum(F.when(cond, weight).otherwise(F.lit(0))).cast("bigint")


def scored_pairs(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Every (logged prediction, label) pair of the same passenger.

    ``prediction`` is rounded half up, ``label`` is ``Survived``; both doubles,
    nulls kept. Unmatched keys drop. Labels are counted per (key, label)
    before the join and each logged row is repeated by that count, so a key
    repeated on both sides is not a many-to-many join.
    """
    labels = train.groupBy("PassengerId", F.col("Survived").cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    logged = scored.select("run_id", "PassengerId", round_half_up("prediction").alias("prediction"))
    joined = logged.join(labels, on="PassengerId", how="inner")
    return repeat_rows(joined, "__n").select("run_id", "PassengerId", "prediction", "label")


def correct_predictions(pairs: DataFrame) -> DataFrame:
    """Pairs with ``correct`` = 1 when prediction equals label, 0 when not, null when either is null."""
    return pairs.withColumn("correct", (F.col("prediction") == F.col("label")).cast("int"))


def label_counts(train: DataFrame, label: str = "Survived") -> DataFrame:
    """One row per (key, non-null label) with the number of rows carrying it."""
    return (
        train.filter(F.col(label).isNotNull())
        .groupBy("PassengerId", F.col(label).cast("double").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_label"))
    )


def weighted_pairs(
    scored: DataFrame,
    train: DataFrame,
    score: Column | None = None,
) -> DataFrame:
    """Logged rows with a non-null score joined to pre-counted labels.

    Output ``(run_id, score, label, w)``: ``w`` is how many label rows the
    logged row pairs with, so ``sum(w)`` over a run equals its pair count.
    """
    score = round_half_up("prediction") if score is None else score
    logged = scored.select("run_id", "PassengerId", score.alias("score")).filter(F.col("score").isNotNull())
    return logged.join(label_counts(train), on="PassengerId", how="inner").select(
        "run_id", "score", "label", F.col("n_label").alias("w")
    )


def confusion_by_run(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Per run: total pairs, correct pairs and the confusion counts (class 1 positive)."""
    return confusion_aggregate(weighted_pairs(scored, train))


def confusion_aggregate(p: DataFrame) -> DataFrame:
    """Confusion counts per run from weighted pairs; also valid as a streaming aggregate."""
    s, y, w = F.col("score"), F.col("label"), F.col("w")
    one, zero = F.lit(1.0), F.lit(0.0)
    return p.groupBy("run_id").agg(
        F.sum(w).cast("bigint").alias("total"),
        _count_if(s == y, w).alias("good"),
        _count_if((s == one) & (y == one), w).alias("tp"),
        _count_if((s == one) & (y != one), w).alias("fp"),
        _count_if((s != one) & (y == one), w).alias("fn"),
        _count_if((s != one) & (y != one), w).alias("tn"),
        _count_if((s == zero) & (y == zero), w).alias("tn_strict"),
        _count_if((s == zero) & (y == one), w).alias("fn_strict"),
        _count_if((s == one) & (y == zero), w).alias("fp_strict"),
    )


def prediction_counts(confusion: DataFrame) -> DataFrame:
    return confusion.select("run_id", "total", "good")


def accuracy(confusion: DataFrame) -> DataFrame:
    return confusion.select("run_id", F.try_divide(F.col("good").cast("double"), F.col("total")).alias("accuracy"))


def _precision(tp: Column, fp: Column) -> Column:
    return F.try_divide(tp.cast("double"), tp + fp)


def _recall(tp: Column, fn: Column) -> Column:
    return F.try_divide(tp.cast("double"), tp + fn)


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.try_divide((F.lit(2) * tp).cast("double"), F.lit(2) * tp + fp + fn)


def precision(confusion: DataFrame) -> DataFrame:
    return confusion.select("run_id", _precision(F.col("tp"), F.col("fp")).alias("precision"))


def recall(confusion: DataFrame) -> DataFrame:
    return confusion.select("run_id", _recall(F.col("tp"), F.col("fn")).alias("recall"))


def f1_score(confusion: DataFrame) -> DataFrame:
    return confusion.select("run_id", _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def confusion_matrix(confusion: DataFrame) -> DataFrame:
    """tp, fp, fn, tn per run, for 0/1 predictions and labels."""
    return confusion.select(
        "run_id", "tp", F.col("fp_strict").alias("fp"), F.col("fn_strict").alias("fn"), F.col("tn_strict").alias("tn")
    )


def evaluation_report(confusion: DataFrame) -> DataFrame:
    """Per run: pairs, accuracy, precision, recall and F1 of class 1 (null on 0/0)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion.select(
        "run_id",
        "total",
        F.try_divide(F.col("good").cast("double"), F.col("total")).alias("accuracy"),
        _precision(tp, fp).alias("precision"),
        _recall(tp, fn).alias("recall"),
        _f1(tp, fp, fn).alias("f1"),
    )


def binary_report(pairs: DataFrame, group: list[str], prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 from row-level pairs, per ``group``.

    Used on model output (one row per scored hold-out row); a single
    partial/final aggregate.
    """
    p, y = F.col(prediction), F.col(label).cast("double")
    one = F.lit(1.0)
    w = F.lit(1)
    agg = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(p == y, w).alias("good"),
        _count_if((p == one) & (y == one), w).alias("tp"),
        _count_if((p == one) & (y != one), w).alias("fp"),
        _count_if((p != one) & (y == one), w).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(
        *group,
        "n",
        F.try_divide(F.col("good").cast("double"), F.col("n")).alias("accuracy"),
        _precision(tp, fp).alias("precision"),
        _recall(tp, fn).alias("recall"),
        _f1(tp, fp, fn).alias("f1"),
    )


def weighted_f1(weighted: DataFrame, group: str = "run_id") -> DataFrame:
    """Per-class F1 weighted by class frequency among labels (the tuning objective).

    Pairs are first counted per score and label. Each count feeds two class rows:
    its label's (for the class's true count and hits) and its prediction's (for
    the class's predicted count). A class that only occurs as a prediction has weight 0.
    """
    counts = weighted.groupBy(group, "score", "label").agg(F.sum("w").alias("w"))
    s, y, w, none = F.col("score"), F.col("label"), F.col("w"), F.lit(0).cast("bigint")
    as_label = F.struct(y.alias("cls"), w.alias("n_true"), F.when(s == y, w).otherwise(none).alias("hits"), none.alias("n_pred"))
    as_prediction = F.struct(s.alias("cls"), none.alias("n_true"), none.alias("hits"), w.alias("n_pred"))
    per_class = counts.select(group, F.inline(F.array(as_label, as_prediction))).groupBy(group, "cls").agg(
        F.sum("n_true").alias("n_true"), F.sum("hits").alias("hits"), F.sum("n_pred").alias("n_pred")
    )
    prec = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("n_pred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("n_true")), F.lit(0.0))
    f1 = F.when(prec + rec == F.lit(0.0), F.lit(0.0)).otherwise(F.lit(2.0) * prec * rec / (prec + rec))
    return (
        per_class.filter(F.col("n_true") > 0)
        .groupBy(group)
        .agg(F.try_divide(F.sum(F.col("n_true") * f1), F.sum("n_true")).alias("weighted_f1"))
    )


def metrics_by_threshold(weighted: DataFrame, group: str = "run_id") -> DataFrame:
    """Precision, recall and F1 at each distinct score, ``score >= t`` positive.

    Pairs are reduced to one row per (run, distinct score) before the
    window, so the running sums see only distinct scores however many pairs
    a run has.
    """
    per_score = weighted.groupBy(group, "score").agg(
        F.sum(F.when(F.col("label") == F.lit(1.0), F.col("w")).otherwise(F.lit(0))).alias("pos"),
        F.sum(F.when(F.col("label") != F.lit(1.0), F.col("w")).otherwise(F.lit(0))).alias("neg"),
    )
    down = Window.partitionBy(group).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(group)
    tp = F.sum("pos").over(down)
    fp = F.sum("neg").over(down)
    all_pos = F.sum("pos").over(every)
    ranked = per_score.select(
        F.col(group), F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"), all_pos.alias("all_pos")
    )
    p = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    r = F.try_divide(F.col("tp").cast("double"), F.col("all_pos"))
    f1 = F.when(p + r == F.lit(0.0), F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))
    return ranked.select(group, "threshold", p.alias("precision"), r.alias("recall"), f1.alias("f1"))


def _highest_cut(prob: Column, steps: int) -> Column:
    """Largest k in [0, steps] with ``prob >= k/steps`` exactly; -1 when none.

    ``floor(prob * steps)`` can be off by one through rounding, so the
    neighbours are checked with the same double comparison the cut uses.
    """
    k = F.floor(prob * F.lit(steps)).cast("int")
    k = F.when(prob >= (k + 1) / F.lit(float(steps)), k + 1).otherwise(k)
    k = F.when(prob < k / F.lit(float(steps)), k - 1).otherwise(k)
    return F.greatest(F.least(k, F.lit(steps)), F.lit(-1))


def threshold_curve_binned(weighted: DataFrame, steps: int = 100, group: str = "run_id") -> DataFrame:
    """Precision and recall at the fixed cuts t = k/steps, k = 0..steps.

    Each pair is reduced to the highest cut it passes, counted per (run, cut);
    the counts at or above a cut add up to its tp and fp. The
    output has ``steps + 1`` rows per run whatever the data size.
    """
    s = F.col("score")
    cut = weighted.select(F.col(group), _highest_cut(s, steps).alias("k"), "label", "w")
    per_cut = cut.groupBy(group, "k").agg(
        F.sum(F.when(F.col("label") == F.lit(1.0), F.col("w")).otherwise(F.lit(0))).alias("pos"),
        F.sum(F.when(F.col("label") != F.lit(1.0), F.col("w")).otherwise(F.lit(0))).alias("neg"),
    )
    # At most ``steps + 2`` counts per run, so they fit in one row.
    runs = per_cut.groupBy(group).agg(F.sum("pos").alias("all_pos"), F.collect_list(F.struct("k", "pos", "neg")).alias("cuts"))
    grid = runs.select(group, "all_pos", "cuts", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    passed = F.filter("cuts", lambda c: c.k >= F.col("k"))
    total = lambda name: F.aggregate(passed, F.lit(0).cast("bigint"), lambda so_far, c: so_far + c[name])
    curve = grid.select(group, (F.col("k") / F.lit(float(steps))).alias("threshold"), total("pos").alias("tp"), total("neg").alias("fp"), "all_pos")
    return curve.select(
        group,
        "threshold",
        "tp",
        "fp",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("all_pos")).alias("recall"),
    )


# Oracle SQL: pairs are materialised row by row here, the plain definition.
SCORED_PAIRS_SQL = """
SELECT s.run_id, s.PassengerId, CAST(floor(s.prediction + 0.5) AS DOUBLE) AS prediction,
       CAST(t.Survived AS DOUBLE) AS label
FROM scored_rows s JOIN passenger_train t ON s.PassengerId = t.PassengerId
"""

CORRECT_PREDICTIONS_SQL = f"""
SELECT *, CAST(prediction = label AS INTEGER) AS correct FROM ({SCORED_PAIRS_SQL})
"""

_CONFUSION_SQL = f"""
WITH p AS (SELECT * FROM ({SCORED_PAIRS_SQL}) WHERE prediction IS NOT NULL AND label IS NOT NULL),
c AS (
  SELECT run_id, count(*) AS total,
    count(*) FILTER (WHERE prediction = label) AS good,
    count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
    count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn,
    count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn0,
    count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn0,
    count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp0
  FROM p GROUP BY run_id
)
"""

PREDICTION_COUNTS_SQL = _CONFUSION_SQL + "SELECT run_id, total, good FROM c"
ACCURACY_SQL = _CONFUSION_SQL + "SELECT run_id, good / total AS accuracy FROM c"
PRECISION_SQL = _CONFUSION_SQL + "SELECT run_id, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision FROM c"
RECALL_SQL = _CONFUSION_SQL + "SELECT run_id, CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall FROM c"
F1_SCORE_SQL = _CONFUSION_SQL + "SELECT run_id, CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c"
CONFUSION_MATRIX_BY_RUN_SQL = _CONFUSION_SQL + "SELECT run_id, tp, fp0 AS fp, fn0 AS fn, tn0 AS tn FROM c"
EVALUATION_REPORT_SQL = _CONFUSION_SQL + """
SELECT run_id, total, good / total AS accuracy,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

WEIGHTED_F1_SQL = f"""
WITH p AS (SELECT * FROM ({SCORED_PAIRS_SQL}) WHERE prediction IS NOT NULL AND label IS NOT NULL),
cls AS (SELECT DISTINCT run_id, label AS c FROM p),
s AS (
  SELECT cls.run_id, cls.c,
    (SELECT count(*) FROM p WHERE p.run_id = cls.run_id AND p.label = cls.c) AS n_true,
    (SELECT count(*) FROM p WHERE p.run_id = cls.run_id AND p.prediction = cls.c) AS n_pred,
    (SELECT count(*) FROM p WHERE p.run_id = cls.run_id AND p.label = cls.c AND p.prediction = cls.c) AS hits
  FROM cls
),
f AS (
  SELECT run_id, n_true,
    CASE WHEN n_pred = 0 THEN 0.0 ELSE hits / n_pred END AS pr,
    CASE WHEN n_true = 0 THEN 0.0 ELSE hits / n_true END AS rc
  FROM s
)
SELECT run_id,
  sum(n_true * CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END) / sum(n_true) AS weighted_f1
FROM f GROUP BY run_id
"""

METRICS_BY_THRESHOLD_SQL = f"""
WITH p AS (SELECT * FROM ({SCORED_PAIRS_SQL}) WHERE prediction IS NOT NULL AND label IS NOT NULL),
t AS (SELECT DISTINCT run_id, prediction AS threshold FROM p),
c AS (
  SELECT t.run_id, t.threshold,
    count(*) FILTER (WHERE p.prediction >= t.threshold AND p.label = 1) AS tp,
    count(*) FILTER (WHERE p.prediction >= t.threshold AND p.label <> 1) AS fp,
    count(*) FILTER (WHERE p.prediction < t.threshold AND p.label = 1) AS fn
  FROM t JOIN p ON p.run_id = t.run_id GROUP BY t.run_id, t.threshold
),
m AS (
  SELECT run_id, threshold,
    CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT run_id, threshold, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

THRESHOLD_CURVE_BINNED_SQL = """
WITH p AS (
  SELECT s.run_id, s.probability, CAST(t.Survived AS DOUBLE) AS label
  FROM scored_rows s JOIN passenger_train t ON s.PassengerId = t.PassengerId
  WHERE s.probability IS NOT NULL AND t.Survived IS NOT NULL
),
rk AS (SELECT run_id, unnest(range(0, 101)) AS k FROM (SELECT DISTINCT run_id FROM p))
SELECT rk.run_id, rk.k / 100 AS threshold,
  count(p.label) FILTER (WHERE p.probability >= rk.k / 100 AND p.label = 1) AS tp,
  count(p.label) FILTER (WHERE p.probability >= rk.k / 100 AND p.label <> 1) AS fp,
  CASE WHEN count(p.label) FILTER (WHERE p.probability >= rk.k / 100) = 0 THEN NULL
       ELSE (count(p.label) FILTER (WHERE p.probability >= rk.k / 100 AND p.label = 1))
            / (count(p.label) FILTER (WHERE p.probability >= rk.k / 100)) END AS precision,
  CASE WHEN count(p.label) FILTER (WHERE p.label = 1) = 0 THEN NULL
       ELSE (count(p.label) FILTER (WHERE p.probability >= rk.k / 100 AND p.label = 1))
            / (count(p.label) FILTER (WHERE p.label = 1)) END AS recall
FROM rk JOIN p ON p.run_id = rk.run_id
GROUP BY rk.run_id, rk.k
"""
