"""One key holding a third of all rows on both sides of a pairing."""

from pyspark.sql import functions as F

from lifeboat.operators import metrics
from lifeboat.operators.features import feature_table, join_features_labels, label_projection
from lifeboat.schemas import PASSENGER_TRAIN, SCORED_ROWS


def test_hot_key_pairs_and_counts(spark):
    hot, n_other = 7, 600
    # Made-up rows: key 7 appears 300 times in each table, other keys once.
    train_rows = [(hot, i % 2, 1, "A, Mr. B", "male", 30.0, 0, 0, "T", 1.0, None, "S") for i in range(300)]
    train_rows += [(1000 + i, i % 2, 2, "C, Mrs. D", "female", 20.0, 1, 0, "T", 2.0, None, "Q") for i in range(n_other)]
    logged = [("r", "m", hot, float(i % 2), 0.5, None) for i in range(300)]
    logged += [("r", "m", 1000 + i, 1.0, 0.9, None) for i in range(n_other)]
    train = spark.createDataFrame(train_rows, PASSENGER_TRAIN)
    scored = spark.createDataFrame(logged, SCORED_ROWS)

    c = metrics.confusion_by_run(scored, train).first()
    assert c.total == 300 * 300 + n_other
    # Hot key: 150 predictions of 1 and 150 of 0 against 150 labels of each.
    assert c.good == 150 * 150 * 2 + n_other // 2
    assert metrics.scored_pairs(scored, train).count() == 300 * 300 + n_other

    pairs = join_features_labels(feature_table(train), label_projection(train))
    per_key = pairs.groupBy("id").count().filter(F.col("id") == hot).first()["count"]
    assert per_key == 300 * 300
