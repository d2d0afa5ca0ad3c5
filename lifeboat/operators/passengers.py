"""One label, record or group per passenger, from tables that repeat passengers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.schemas import PASSENGER_TRAIN

COLUMNS = [field.name for field in PASSENGER_TRAIN]
COMPARED = [name for name in COLUMNS if name not in ("PassengerId", "Survived")]
NUMBERS = ["Age", "Fare"]
CLEAN, SET_ASIDE = "clean", "set_aside"


def _agreed_label() -> Column:
    """The label of a group of rows, null unless all labelled ones agree."""
    return F.when(F.min("Survived") == F.max("Survived"), F.min("Survived"))


def clear_labels(train: DataFrame) -> DataFrame:
    """``(PassengerId, label)`` of the passengers whose labelled rows agree."""
    return train.groupBy("PassengerId").agg(_agreed_label().alias("label")).filter(F.col("label").isNotNull())


def resolve_repeats(train: DataFrame) -> DataFrame:
    """One row per passenger: the fullest of its labelled rows, with ``status`` and ``reason``.

    Among equally full rows the smaller value in the first differing column
    wins, nulls last. Passengers without one clear label are set aside with the
    reason and no values. The best row is a plain minimum, so repeats collapse
    before the shuffle.
    """
    filled = [F.col(c).isNotNull() & ~F.isnan(c) if c in NUMBERS else F.col(c).isNotNull() for c in COMPARED]
    gaps = sum((F.when(f, 0).otherwise(1) for f in filled), F.lit(0))
    ordered = [part for c in COMPARED for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    row = F.when(F.col("Survived").isNotNull(), F.struct(gaps.alias("gaps"), *ordered))
    best = train.groupBy("PassengerId").agg(_agreed_label().alias("Survived"), F.min(row).alias("best"))
    clean = F.col("Survived").isNotNull()
    reason = F.when(F.col("best").isNull(), "no label").when(~clean, "conflicting labels")
    return best.select(
        "PassengerId",
        "Survived",
        *[F.when(clean, F.col("best")[c]).alias(c) for c in COMPARED],
        reason.alias("reason"),
        F.when(clean, CLEAN).otherwise(SET_ASIDE).alias("status"),
    )


def merge_landed(train: DataFrame, landed: DataFrame) -> DataFrame:
    """``train`` with every passenger's rows replaced by its latest record in ``landed``, if it has one.

    ``landed`` holds the same columns and where each record came from
    (``landed_at, file_name, line_no``). Equal records count once, at their first
    landing, so a file sent again doesn't undo a later correction.
    """
    landing = F.min(F.struct("landed_at", "file_name", "line_no")).alias("landing")
    once = landed.filter(F.col("PassengerId").isNotNull()).groupBy(*COLUMNS).agg(landing)
    values = F.struct(*[c for c in COLUMNS if c != "PassengerId"])
    latest = once.groupBy("PassengerId").agg(F.max_by(values, "landing").alias("values")).select("PassengerId", "values.*")
    others = train.join(latest.select("PassengerId"), on="PassengerId", how="left_anti")
    return others.select(*COLUMNS).unionByName(latest)


def companions(train: DataFrame, score: DataFrame) -> DataFrame:
    """Size of each passenger's ticket group, and how many of the others are known to have survived.

    Groups are counted first and joined back on the ticket, so a ticket that
    very many share is never gathered in one task.
    """
    key = ["PassengerId", "Ticket"]
    members = train.select(*key).union(score.select(*key)).distinct().join(clear_labels(train), on="PassengerId", how="left")
    survived = F.when(F.col("label") == 1, 1).otherwise(0)
    groups = members.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("group_size"), F.count("label").alias("known"), F.sum(survived).alias("surviving")
    )
    known = F.col("known") - F.when(F.col("label").isNotNull(), 1).otherwise(0)
    others = members.join(groups, on="Ticket").select(
        *key, "group_size", known.alias("known_others"), (F.col("surviving") - survived).alias("surviving_others")
    )
    return others.withColumn("others_rate", F.try_divide(F.col("surviving_others").cast("double"), F.col("known_others")))


_CLEAR_LABELS_SQL = """
SELECT PassengerId, min(Survived) AS label FROM passenger_train GROUP BY PassengerId HAVING count(DISTINCT Survived) = 1
"""

DEDUPE_PASSENGERS_SQL = f"""
WITH ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.PassengerId ORDER BY
    {" + ".join(f"CAST({c} IS NULL{f' OR isnan({c})' if c in NUMBERS else ''} AS INTEGER)" for c in COMPARED)},
    {", ".join(f"{c} ASC NULLS LAST" for c in COMPARED)}) AS place
  FROM passenger_train t JOIN ({_CLEAR_LABELS_SQL}) USING (PassengerId)
  WHERE t.Survived IS NOT NULL
)
SELECT {", ".join(COLUMNS)} FROM ranked WHERE place = 1
"""

TRAVEL_GROUP_FEATURES_SQL = f"""
WITH m AS (
  SELECT PassengerId, Ticket FROM passenger_train UNION SELECT PassengerId, Ticket FROM passenger_score
),
l AS (SELECT m.*, c.label FROM m LEFT JOIN ({_CLEAR_LABELS_SQL}) c USING (PassengerId)),
g AS (SELECT Ticket, count(*) AS n, count(label) AS known, count(*) FILTER (WHERE label = 1) AS surviving FROM l GROUP BY Ticket),
o AS (
  SELECT PassengerId, Ticket, n AS group_size, known - CAST(label IS NOT NULL AS INTEGER) AS known_others,
    surviving - CAST(coalesce(label = 1, false) AS INTEGER) AS surviving_others
  FROM l JOIN g USING (Ticket)
)
SELECT *, CASE WHEN known_others > 0 THEN surviving_others / known_others END AS others_rate FROM o
"""
