"""People registered more than once under misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.operators.components import checkpointed, connected_components

MOST_EDITS = 2
PARTS = MOST_EDITS + 1  # so many edits leave one of so many parts of a name as it is
BOOKING = ["Ticket", "Age", "Fare"]


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of one of the ``PARTS`` of a name of ``length`` characters."""
    start = F.floor(number * length / PARTS)
    return start, F.floor((number + 1) * length / PARTS) - start


def _written(names: DataFrame) -> DataFrame:
    """A row per part of each name, under a hash of the part, its number and the name's length."""
    start, size = _part(F.col("length"), F.col("number"))
    parts = names.filter(F.col("length") >= PARTS).withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return parts.select("person", "name", F.xxhash64("booking", "length", "number", F.col("name").substr(start + 1, size)).alias("key"))


def _looked_up(names: DataFrame) -> DataFrame:
    """The same hashes for those parts of equally long or shorter names that each name could have had.

    One part is left as it is with at most ``number`` edits before and ``MOST_EDITS - number`` after
    it, so it can't have moved further than that, neither from the name's start nor from its end.
    """
    shortest = F.greatest(F.col("length") - MOST_EDITS, F.lit(PARTS))
    others = names.filter(F.col("length") >= PARTS).withColumn("other", F.explode(F.sequence(shortest, "length")))
    parts = others.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    start, size = _part(F.col("other"), F.col("number"))
    longer, after = F.col("length") - F.col("other"), MOST_EDITS - F.col("number")
    starts = F.sequence(start + F.greatest(-F.col("number"), longer - after), start + F.least(F.col("number"), longer + after))
    moved = parts.withColumns({"size": size, "start": F.explode(starts)})
    inside = moved.filter((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("length")))
    return inside.select("person", "name", F.xxhash64("booking", "other", "number", F.col("name").substr(F.col("start") + 1, F.col("size"))).alias("key"))


def same_people(passengers: DataFrame) -> DataFrame:
    """``(PassengerId, person_id, members)`` for each distinct PassengerId of ``passengers``.

    Two ids are one person if they have rows with equal ticket, age and fare (also if
    missing) and names at most two edits apart, or if a chain of such links joins them.
    Case and outer white space don't count; a null name matches nothing. ``person_id`` is the
    person's smallest id, ``members`` the number of ids.

    Names are compared only if a third of one stands nearly in its place in the other, which two
    edits can't prevent, and only in bookings with several names. Equal names of one booking
    are one name to compare, so a ticket that very many share costs comparisons only between
    its similar names, and an id takes part in the search for chains only if it has several names.
    """
    name = F.regexp_replace(F.lower("Name"), r"(?U)^\s+|\s+$", "").alias("name")
    booking = F.xxhash64(*[F.col(c).isNull() for c in BOOKING], "Ticket", F.col("Age") + 0.0, F.col("Fare") + 0.0).alias("booking")
    rows = passengers.filter(F.col("PassengerId").isNotNull()).select("PassengerId", booking, name)
    names = checkpointed(rows.filter(F.col("name").isNotNull()).groupBy("booking", "name").agg(F.min("PassengerId").alias("person")))
    known = rows.join(names, ["booking", "name"], "left").groupBy("PassengerId").agg(F.collect_set("person").alias("people"))
    ids = checkpointed(known.select("PassengerId", F.coalesce(F.array_min("people"), "PassengerId").alias("person"), F.when(F.size("people") > 1, F.col("people")).alias("people")))
    same_id = ids.filter(F.col("people").isNotNull()).select(F.col("person").alias("a"), F.explode("people").alias("b"))
    several = names.groupBy("booking").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    compared = names.join(several, "booking", "left_semi").withColumn("length", F.length("name"))
    # Names too short to have parts are compared with all others that are nearly as short.
    short = compared.filter(F.col("length") < PARTS + MOST_EDITS).select("person", "name", F.xxhash64("booking").alias("key"))
    left, right = _written(compared).union(short), _looked_up(compared).union(short)
    pairs = left.join(right.withColumnsRenamed({"person": "b", "name": "other_name"}), "key").filter("person <> b")
    similar = pairs.filter(F.levenshtein("name", "other_name", MOST_EDITS) >= 0).select(F.col("person").alias("a"), "b")
    found = connected_components(same_id.union(similar)).distinct()
    people = checkpointed(ids.join(found, F.col("person") == F.col("node"), "left").select("PassengerId", F.coalesce("component", "person").alias("person_id")))
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("members")), "person_id").select("PassengerId", "person_id", "members")
