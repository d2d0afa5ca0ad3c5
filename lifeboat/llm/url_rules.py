"""Blocking of pages by their URLs: listed rules first, then mined ones.

FP-growth finds combinations of URL tokens that go with rejected pages. A mined
rule is looked up by its rarest token, so a URL is compared only with the few
rules that could match it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.operators.components import checkpointed

LEAST_PAGES = 10
LEAST_CONFIDENCE = 0.6
BAD = "rejected"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]  # verdict, host, start of the path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def url_tokens(url: Column) -> Column:
    """The distinct parts of a URL, each with its kind: scheme, host labels, words
    of the path, and names in the query. Numbers in paths count as one token."""
    host, path = url_parts(url)
    tagged = lambda kind, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))
    words = F.transform(F.split(path, r"[/._-]+"), lambda x: F.when(x.rlike(r"^\d+$"), "0").otherwise(x))
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    scheme = F.array(F.coalesce(F.regexp_extract(url, r"^([^:/?#]*)://", 1), F.lit("")))
    return F.array_distinct(F.concat(tagged("scheme ", scheme), tagged("host ", F.split(host, r"\.")), tagged("path ", words), tagged("query ", names)))


def _alike(urls: DataFrame) -> DataFrame:
    """Tokens that can be in a rule, in groups that occur in the very same URLs: ``(name, members)``.

    ``urls`` has each URL once with its ``tokens`` and its number of rejected pages, ``bad``.
    To mining, such tokens are one; taken apart, all their combinations would be found.
    """
    seen = urls.select("bad", "url", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.sum("bad").alias("bad"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("url")).alias("mark"), F.bit_xor(F.xxhash64("url", F.lit(1))).alias("other_mark")
    )
    same = seen.where(F.col("bad") >= LEAST_PAGES).groupBy("n", "mark", "other_mark")
    return same.agg(F.min("token").alias("name"), F.collect_list("token").alias("members")).select("name", "members")


def _each_member(rules: DataFrame, groups: DataFrame) -> DataFrame:
    """``rules`` (tokens, confidence) over names of ``groups``, with every choice of their members."""
    members = rules.select("tokens", "confidence", F.explode("tokens").alias("name")).join(groups, "name")
    listed = members.groupBy("tokens", "confidence").agg(F.collect_list("members").alias("members"))
    start = F.array(F.array().cast("array<string>"))
    choices = F.aggregate("members", start, lambda made, some: F.flatten(F.transform(made, lambda x: F.transform(some, lambda y: F.array_append(x, y)))))
    return listed.select(F.explode(choices).alias("tokens"), "confidence").select(F.array_sort("tokens").alias("tokens"), "confidence")


def mined_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that go with rejection in ``labelled`` (url, rejected).

    Returns tokens, confidence, rare (the rule's rarest token). A rule needs
    ``LEAST_PAGES`` rejected pages, however many others there are, the least confidence, and
    more confidence than every shorter rule within it.
    """
    usable = labelled.where("url is not null and rejected is not null").select("url", "rejected")
    urls = usable.groupBy("url").agg(F.count_if("rejected").alias("bad")).withColumn("tokens", url_tokens(F.col("url")))
    groups = checkpointed(_alike(urls))
    names = groups.select("name", F.explode("members").alias("token"))
    found = urls.select("url", F.explode("tokens").alias("token")).join(names, "token").groupBy("url").agg(F.collect_set("name").alias("names"))
    none = F.array().cast("array<string>")
    items = F.concat(F.coalesce("names", none), F.when(F.col("rejected"), F.array(F.lit(BAD))).otherwise(none)).alias("items")
    baskets = checkpointed(usable.join(found, "url", "left").select(items))
    support = (LEAST_PAGES - 0.5) / max(baskets.count(), LEAST_PAGES)  # half a page less, as the product is rounded up
    model = FPGrowth(minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(F.array_sort("antecedent").alias("tokens"), "confidence")
    part = F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t)))
    weaker = rules.select("tokens", "confidence", part.alias("part")).join(rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("enough")), "part").where("enough >= confidence").select("tokens").distinct()
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("name"), "freq").join(names, "name").select("token", "freq")
    best = _each_member(rules.join(weaker, "tokens", "left_anti"), groups)
    tokens = best.select("tokens", "confidence", F.explode("tokens").alias("token"))
    rarest = F.min_by("token", F.struct("freq", "token")).alias("rare")
    return tokens.join(counts, "token").groupBy("tokens").agg(F.first("confidence").alias("confidence"), rarest)


def _listed(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest of ``rules`` that fits, as a struct of length, rule and verdict."""
    fits = [
        F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(start), F.struct(F.lit(len(site + start)).alias("length"), F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, site, start in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def judged_urls(pages: DataFrame, rules: list[Rule], mined: DataFrame) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the longest listed rule that fits, else null),
    verdict (that rule's; else block if a rule of ``mined`` matches, else allow)
    and mined_confidence (of the best mined rule, else null). A listed rule fits its
    host and all subdomains if the path starts with the rule's. A null URL, or one
    without ``://``, has an empty host and path. Each distinct URL is judged once, so repeated
    rows get equal verdicts.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    urls = pages.where("url is not null").select("url").distinct().withColumn("found", url_tokens(F.col("url")))
    matched = urls.withColumn("rare", F.explode("found")).join(mined, "rare").where(F.size(F.array_except("tokens", "found")) == 0)
    best = matched.groupBy("url").agg(F.max("confidence").alias("mined_confidence"))
    host, path = url_parts(F.col("url"))
    parts = pages.join(best, "url", "left").withColumns({"host": host, "path": path})
    fitting = parts.withColumn("fit", _listed(rules, F.col("host"), F.col("path")))
    by_method = F.when(F.col("mined_confidence").isNotNull(), "block").otherwise("allow")
    return fitting.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_method).alias("verdict"), "mined_confidence")
