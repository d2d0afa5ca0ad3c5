"""Quality rules whose limits follow each language and source.

How many symbols, marks or repeats are normal differs between languages and
sources, so limits come from quantile sketches of each (lang, source) instead of
fixed values. Everything runs as built-in expressions in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Measure:
    """A share of a text, and how much of it may be chance in a text of any length."""

    part: str
    whole: str
    chance: int


MEASURES = {
    "symbol_share": Measure("n_symbols", "n_characters", 1),
    "mark_share": Measure("n_marks", "n_characters", 1),
    "repeat_share": Measure("n_repeat_words", "n_words", 6),
    "dup_line_share": Measure("n_dup_lines", "n_lines", 1),
}
UPPER_TAIL = 0.9  # groups may hold up to a tenth of bad texts without raising their limits
TAIL_SPREADS = 4  # a limit lies so many times the distance from the median to the upper tail above that tail
LEAST_LIMIT = 0.01  # for groups where hardly any text has some
LEAST_DOCUMENTS = 100  # groups with fewer take their language's limits


def _repeated_words(windows: str, ordered: str) -> Column:
    """The number of words in windows that occur twice or more; ``ordered``
    holds the windows with their places, so equal ones stand side by side."""
    here = lambda s, i: (s.hash == F.get(ordered, i - 1).hash) | (s.hash == F.get(ordered, i + 1).hash)
    places = F.transform(F.filter(ordered, lambda s, i: F.coalesce(here(s, i), F.lit(False))), lambda s: F.array(s.at, s.at + 1, s.at + 2))
    return F.when(F.size(ordered) > 0, F.size(F.array_distinct(F.flatten(places)))).otherwise(0)


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) and a struct ``quality`` with each text's counts.

    Words are runs of characters other than space and ASCII control white space.
    Counts: n_words, word_chars (code points in words), n_symbols, n_marks
    (ASCII punctuation), n_lines (lines with a word), n_dup_lines (those equal to
    an earlier one), n_repeat_words (words in three-word windows that occur twice
    or more), n_characters. ``base_failed`` marks texts under 50 words or with more
    than half of their words in repeated windows. A null text counts as empty.
    A column named quality is replaced, all others stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.drop("quality").withColumn("_text", text).withColumn("_words", F.transform(F.filter(F.split("_text", SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_words") - 2, F.lit(0))
    windows = words.withColumn("_windows", F.transform(F.slice("_words", 1, last), lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
    some_repeat = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ready = windows.withColumn("_ordered", F.when(some_repeat, placed)).withColumn("_lines", lines)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace("_text", SPACE, "")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_marks": F.regexp_count("_text", F.lit(r"\p{Punct}")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(_repeated_words("_windows", "_ordered"), F.lit(0)),
        "n_characters": F.length("_text"),
    }
    counted = ready.withColumn("_counts", F.struct(*(c.cast("long").alias(name) for name, c in counts.items()))).drop("_text", "_words", "_windows", "_ordered", "_lines")
    # filters on a generated column can't be moved below it, where they would repeat the counting
    counted = counted.withColumn("quality", F.explode(F.array("_counts"))).drop("_counts")
    n, repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    return counted.withColumn("quality", F.col("quality").withField("base_failed", failed))


def _share(measure: Measure, less: int = 0) -> Column:
    return (F.col(f"quality.{measure.part}") - less) / F.greatest(F.col(f"quality.{measure.whole}"), F.lit(1))


def limits(measured: DataFrame) -> DataFrame:
    """The highest share that each (lang, source) of ``measured`` allows, per measure.

    Each task sketches its rows and the sketches merge, so a source of any size
    costs one sketch per task. Texts that fail the base rules don't count, unless
    a group has no others. Groups of under 100 texts take the merged sketches of
    their language.
    """
    sketches = [F.kll_sketch_agg_double(_share(m)).alias(name) for name, m in MEASURES.items()]
    usable = measured.where("not quality.base_failed")
    groups = usable.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches)
    merged = groups.groupBy(F.col("lang").alias("_lang")).agg(*(F.kll_merge_agg_double(name).alias(f"_{name}") for name in MEASURES))

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(name)).otherwise(F.col(f"_{name}"))
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, UPPER_TAIL))
        return F.greatest(high + TAIL_SPREADS * (high - middle), F.lit(LEAST_LIMIT)).alias(name)

    both = groups.join(merged, F.col("lang").eqNullSafe(F.col("_lang")))
    return both.select("lang", "source", F.struct(*(limit(name) for name in MEASURES)).alias("limits"))


def judged(measured: DataFrame, allowed: DataFrame) -> DataFrame:
    """``measured`` with ``quality.kept``: whether a text passes the base rules
    and all limits of its language and source. One symbol, mark or repeated line, or one
    window of three words that occurs twice, is never too much. Null languages and sources are
    groups like any other."""
    allowed = allowed.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for name, m in MEASURES.items():
        within &= _share(m, m.chance) <= F.col(f"_limits.{name}")
    kept = ~F.col("quality.base_failed") & F.coalesce(within, F.lit(True))
    return measured.join(allowed, same, "left").withColumn("quality", F.col("quality").withField("kept", kept)).drop("_lang", "_source", "_limits")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source, ...) that pass, unchanged.

    Texts are measured twice, once for the limits and once for the verdict, so
    they are never shuffled or stored in between.
    """
    measured = with_quality(docs)
    return judged(measured, limits(with_quality(docs.select("text", "lang", "source")))).where("quality.kept").select(docs.columns)
