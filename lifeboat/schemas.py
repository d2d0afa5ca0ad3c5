"""Explicit schemas of the tables the jobs read.

Reading with an explicit schema avoids an inference pass over the data and
makes a batch with an unexpected column type fail at read time.
"""

from pyspark.sql import types as T

PASSENGER_FEATURE_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
]

# Labelled passengers: the feature columns plus Survived, in manifest order.
PASSENGER_TRAIN = T.StructType(
    PASSENGER_FEATURE_FIELDS[:1]
    + [T.StructField("Survived", T.IntegerType())]
    + PASSENGER_FEATURE_FIELDS[1:]
)

# Unlabelled passengers to score.
PASSENGER_SCORE = T.StructType(PASSENGER_FEATURE_FIELDS)

# Landed CSV files, one row per physical line.
MANIFEST_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Predictions logged by scoring runs.
SCORED_ROWS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("PassengerId", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# Labels reported for logged predictions, days after them.
LABEL_REPORTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("PassengerId", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

# Typed passenger record parsed from a manifest file; Survived is null in
# files without that column.
MANIFEST_RECORD = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(PASSENGER_TRAIN.fields)
)

TABLE_SCHEMAS = {
    "passenger_train": PASSENGER_TRAIN,
    "passenger_score": PASSENGER_SCORE,
    "manifest_csv": MANIFEST_LINES,
    "scored_rows": SCORED_ROWS,
}
