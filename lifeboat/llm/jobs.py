"""The corpus operators over whole tables.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``labels``, ``benchmark`` and ``conversations`` as parquet.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm import alignment, best_fit, decontaminate, filter_audit, language_id, line_dedup, minhash, packing, pseudo_likelihood, quality_rules, url_rules, warc
from lifeboat.operators.components import checkpointed
from lifeboat.session import work_dir
from lifeboat.sources.tables import table_path

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by word shingles at least 85 percent alike."""
    return minhash.near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontaminate.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = checkpointed(quality_rules.with_quality(docs).drop("text"))
    verdicts = quality_rules.judged(measured, quality_rules.limits(measured))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select("doc_id", *(f"quality.{name}" for name in counts))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after lines of three or more documents were dropped from all but the last one."""
    cleaned = line_dedup.without_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def word_tokenizer() -> str:
    """The definition of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum for each piece."""
    pieces = packing.packed(table(spark, tables_dir, "documents"), word_tokenizer())
    length = (F.length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_tokenizer() -> str:
    """The definition of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def whole_document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences as possible, with a checksum for each piece."""
    pieces = best_fit.packed_whole(table(spark, tables_dir, "documents"), byte_tokenizer())
    length = (F.length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return alignment.aligned(table(spark, tables_dir, "documents"), byte_tokenizer(), model)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    return filter_audit.filter_orders(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, with digests of what was read."""
    folder = work_dir(spark, "archives", uuid.uuid4().hex)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = warc.read_archives(warc.write_archives(table(spark, tables_dir, "pages"), folder, date))
    size = F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes")
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest")
    return records.select("page_id", size, digest, "record_type", "refers_to")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl on, by listed rules and by rules mined from labels.

    The number in a page's URL is the id of the document made from it, whose label
    tells whether the page was worth it.
    """
    pages = table(spark, tables_dir, "pages")
    document = F.regexp_extract("url", r"/(\d{1,18})(?:\D|$)", 1).try_cast("long").alias("doc_id")
    rejected = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected")
    labelled = pages.select("url", document).join(table(spark, tables_dir, "labels"), "doc_id").select("url", rejected)
    return url_rules.judged_urls(pages, URL_RULES, url_rules.mined_rules(labelled))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = language_id.train(docs.where(~held_out).select("text", "lang"))
    found = language_id.with_language(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


def fluency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's words follow from those around them, by a model of all documents."""
    docs = table(spark, tables_dir, "documents")
    counts = pseudo_likelihood.word_counts(docs)
    frequent = pseudo_likelihood.frequent_words(counts)
    return pseudo_likelihood.scored(docs, counts, frequent, pseudo_likelihood.train(docs, frequent))
