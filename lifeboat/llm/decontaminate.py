"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes some words of a short window and ignores the others, at places
that fixed masks give, so that a replaced word spoils only part of the seeds
around it. Seeds of documents and benchmark items are joined to find where an item
may stand in a document; there all words of both are compared. Items too short for
a seed are looked for as a whole.
Everything runs as built-in expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.operators.components import checkpointed

MASKS = ("11011", "11101")  # 1: the word counts
SPAN = len(MASKS[0])
WHOLE_WORDS = 6  # items of up to so many words must occur whole
SHARED_PERCENT = 70
SHARED_WORDS = 20
BROADCAST_SEEDS = 1_000_000  # or places they lead to; about 40 MB in each executor

_PLACES = [[i for i, x in enumerate(mask) if x == "1"] for mask in MASKS]


def _hashed(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and the hashes of all words in order."""
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    words = F.transform(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return rows.select(key, words.alias("words"))


def _seeds(hashed: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """A row per window and mask: ``key``, seed, mask, at (the window's first word).

    ``lengths`` are those of short items: windows of so many words are hashed whole, and
    have the length as a negative mask.
    """

    def seed(mask: int) -> Column:
        return F.transform(
            F.slice("words", 1, F.size("words") - SPAN + 1),
            lambda _, i: F.xxhash64(F.lit(mask), *(F.get("words", i + place) for place in _PLACES[mask])),
        )

    def whole(length: int) -> Column:
        starts = F.slice("words", 1, F.greatest(F.size("words") - length + 1, F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(F.lit(-length), F.slice("words", i + 1, length)))

    spaced = [F.struct(F.lit(m).alias("mask"), F.when(F.size("words") >= SPAN, seed(m)).alias("seeds")) for m in range(len(MASKS))]
    short = [F.struct(F.lit(-length).alias("mask"), whole(length).alias("seeds")) for length in lengths]
    by_mask = hashed.select(key, F.explode(F.array(*spaced, *short)).alias("m"))
    return by_mask.select(key, "m.mask", F.posexplode("m.seeds").alias("at", "seed"))


def _stretch(equal: Column) -> Column:
    """The most equal words in a run of places of which ``SHARED_PERCENT`` are equal, from its start on."""
    gain, loss = 100 - SHARED_PERCENT, SHARED_PERCENT

    def further(so_far: Column, same: Column) -> Column:
        balance = so_far.balance + F.when(same, gain).otherwise(-loss)
        words = F.when(balance >= 0, so_far.words + same.cast("int")).otherwise(0)
        return F.struct(F.greatest(balance, F.lit(0)).alias("balance"), words.alias("words"), F.greatest(so_far.most, words).alias("most"))

    nothing = F.struct(*(F.lit(0).alias(name) for name in ("balance", "words", "most")))
    return F.aggregate(equal, nothing, further, lambda end: end.most)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items (item_id, text) that documents (doc_id, text) contain.

    Returns one row per document and item: doc_id, item_id, n_shared (words that
    both have at one alignment), item_words, starts_at (where the item would start
    in the document, counted in words; negative if its start is missing). Words are
    runs of letters and digits, in lower case. An item is contained if at least 70
    percent of its words are shared, or 20 words in a stretch of which 70 percent are
    shared; one of up to six words, if it occurs whole.

    Null texts contain nothing, null ids are left out, and items without words are nowhere. Repeated rows give the same result as one. Other
    columns are ignored.
    """
    items = _hashed(benchmark.where("item_id is not null"), "item_id").where(F.size("words") > 0).distinct()
    short = items.where(F.size("words") < SPAN)
    lengths = [n for (n,) in short.select(F.size("words")).distinct().collect()]
    whole = short.select("item_id", (-F.size("words")).alias("mask"), F.lit(0).alias("at"), F.xxhash64(-F.size("words"), "words").alias("seed"))
    seeds = _seeds(items, "item_id", []).union(whole).withColumnRenamed("at", "item_at").distinct()
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    usable = docs.where("doc_id is not null").select("doc_id", "text")
    hits = _seeds(_hashed(usable, "doc_id"), "doc_id", lengths).join(seeds, ["mask", "seed"])
    places = checkpointed(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("starts_at")).distinct())
    hit = places.select("doc_id").distinct()
    if places.count() <= BROADCAST_SEEDS:
        places, hit = F.broadcast(places), F.broadcast(hit)
    texts = _hashed(usable.join(hit, "doc_id", "left_semi"), "doc_id")
    pairs = texts.join(places, "doc_id").join(items.withColumnRenamed("words", "item"), "item_id")
    equal = F.transform("item", lambda word, i: F.coalesce(F.get("words", F.col("starts_at") + i) == word, F.lit(False)))
    shared = F.size(F.filter("equal", lambda same: same)).cast("long").alias("n_shared")
    compared = pairs.select("doc_id", "item_id", "starts_at", F.size("item").alias("item_words"), equal.alias("equal"))
    aligned = compared.select("doc_id", "item_id", "starts_at", "item_words", shared, _stretch(F.col("equal")).alias("stretch"))
    percent = F.when(F.col("item_words") <= WHOLE_WORDS, 100).otherwise(SHARED_PERCENT)
    enough = (100 * F.col("n_shared") >= percent * F.col("item_words")) | (F.col("stretch") >= SHARED_WORDS)
    best = F.max(F.struct("n_shared", -F.col("starts_at"), "item_words")).alias("best")
    found = aligned.where(enough).groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", "best.n_shared", "best.item_words", (-F.col("best.col2")).alias("starts_at"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows without doc_id stay."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
