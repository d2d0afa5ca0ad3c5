"""Conversations rebuilt from messages that quote each other.

Replies repeat what they answer behind ``>`` marks. Quoted messages with all they quote
themselves, single passages and their lines are hashed and joined to the earlier messages
that wrote them. What the fewest messages wrote tells whom a message replies to. The
quotes themselves are then dropped. Everything runs as built-in expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.operators.components import checkpointed

MARKS = r"^((?:\s*>)+)"
ATTRIBUTION = r"^\s*On .+ wrote:\s*$"
MESSAGES_PER_SPAN = 10_000


def _pieces(messages: DataFrame) -> DataFrame:
    """All lines with a word, all passages (runs of such lines at one level), the whole
    message, and all blocks of quotes: runs of quoted lines, whatever their levels.

    Returns id, level (of quotation, 0 for own text), key, size. A block has the key of
    the whole message that it repeats with one more mark before each line.
    """

    def line(text: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(text, MARKS, 1), r"\s", ""))
        words = F.lower(F.trim(F.regexp_replace(F.regexp_replace(text, MARKS, ""), r"\s+", " ")))
        return F.struct(level.alias("level"), F.xxhash64(words).alias("key"), F.length(words).alias("size"))

    said = F.filter(F.split("text", "\n"), lambda x: ~F.regexp_replace(x, MARKS, "").rlike(ATTRIBUTION))
    lines = messages.select("id", F.filter(F.transform(said, line), lambda x: x.size > 0).alias("lines")).where(F.size("lines") > 0)
    first = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (F.get("lines", i).level != F.get("lines", i - 1).level))

    def passage(start: Column, place: Column) -> Column:
        run = F.slice("lines", start + 1, F.coalesce(F.get("first", place + 1), F.size("lines")) - start)
        size = F.aggregate(run, F.lit(0), lambda total, x: total + x.size)
        return F.struct(F.get("lines", start).level.alias("level"), F.xxhash64(F.transform(run, lambda x: x.key)).alias("key"), size.alias("size"))

    quoted = lambda i: F.coalesce(F.get("lines", i).level > 0, F.lit(False))
    begins = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: quoted(i) & ~quoted(i - 1))
    ends = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: quoted(i - 1) & ~quoted(i))

    def block(run: Column, level: int) -> Column:
        size = F.aggregate(run, F.lit(0), lambda total, x: total + x.size)
        key = F.xxhash64(F.transform(run, lambda x: F.struct((x.level - level).alias("level"), x.key)))
        return F.struct(F.lit(level).alias("level"), key.alias("key"), size.alias("size"))

    blocks = F.zip_with("begins", "ends", lambda begin, end: block(F.slice("lines", begin + 1, end - begin), 1))
    none = F.array().cast("array<int>")
    runs = lines.withColumns({"first": F.coalesce(first, none), "begins": F.coalesce(begins, none), "ends": F.coalesce(ends, none)})
    pieces = F.concat("lines", F.transform("first", passage), F.array(block(F.col("lines"), 0)), blocks)
    return runs.select("id", F.explode(pieces).alias("piece")).select("id", "piece.*")


def _latest_writers(pieces: DataFrame, span: Column) -> DataFrame:
    """The quoted ``pieces`` with ``writer``, the latest earlier message with that piece as own
    text, and ``writers``, the number of messages that have it so.

    A piece that very many messages hold is looked up in spans of message ids, and across spans only
    by each span's last writer, so no task gets all of its messages.
    """
    rows = pieces.groupBy("key", "id", "level").agg(F.max("size").alias("size")).withColumn("span", span)
    own = F.when(F.col("level") == 0, F.col("id"))
    spans = rows.groupBy("key", "span").agg(F.max(own).alias("last"), F.count(own).alias("n"))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    writers = F.sum("n").over(Window.partitionBy("key")).alias("writers")
    earlier = spans.select("key", "span", F.last("last", ignorenulls=True).over(before).alias("earlier"), writers)
    inside = Window.partitionBy("key", "span").orderBy("id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    nearest = rows.withColumn("near", F.last(own, ignorenulls=True).over(inside)).where("level > 0")
    return nearest.join(earlier, ["key", "span"]).withColumn("writer", F.coalesce("near", "earlier")).where("writer is not null")


def _roots(parents: DataFrame) -> DataFrame:
    """For each row of ``parents`` (id, up) the first message above it, and how many
    replies lie between. Each round doubles the distance that is looked up, for
    those rows that have not reached a first message."""
    known = checkpointed(parents.select("id", "up", F.lit(1).alias("depth"), F.lit(True).alias("moved")))
    while not (moving := known.where("moved")).isEmpty():
        above = known.select(F.col("id").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"))
        further = moving.drop("moved").join(above, "up", "left").select(
            "id", F.coalesce("higher", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")
        )
        known = checkpointed(further.union(known.where("not moved")))
    return known.drop("moved")


def conversations(messages: DataFrame) -> DataFrame:
    """Find out which of ``messages`` (message_id, text) reply to which.

    ``message_id`` must rise with time. Returns a row per row: conversation_id (the
    message_id that began it), depth (replies since then), message_id, parent_id and
    text, without quotes and the lines that announce them. Sorted by the first three,
    each reply comes after what it answers.

    Of all that the reply quotes at the outermost level that can be found, the piece with the
    fewest writers tells the parent, a longer one before a shorter; of several writers, the
    latest. A message without such quotes begins a conversation, as does one
    with a null text, which stays null. Rows without message_id have only their text.
    Repeated rows get equal results; other columns are ignored.
    """
    rows = messages.select(F.col("message_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    usable = rows.where("id is not null and text is not null")
    size = usable.agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).first()
    width = max(1, ((size["high"] or 0) - (size["low"] or 0)) * MESSAGES_PER_SPAN // max(size["n"], 1))
    pieces = checkpointed(_pieces(usable))
    written = _latest_writers(pieces, F.floor(F.col("id") / width))
    best = written.groupBy("id").agg(F.max(F.struct(-F.col("level"), -F.col("writers"), "size", "writer")).alias("best"))
    parents = checkpointed(best.select("id", F.col("best.writer").alias("up")))
    threads = parents.withColumnRenamed("up", "parent_id").join(_roots(parents), "id")
    own = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(MARKS) & ~line.rlike(ATTRIBUTION))
    return rows.join(threads, "id", "left").select(
        F.coalesce("up", "id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("id").alias("message_id"),
        "parent_id",
        F.trim(F.array_join(own, "\n"), F.lit("\n")).alias("text"),
    )
