"""Manifest CSV files stored as a table of physical lines.

Landed files arrive as rows ``(file_name, line_no, line, landed_at)``; a file
is its lines joined by CRLF in ``line_no`` order. This module turns such a
table into typed passenger records with Spark's own CSV parser (``from_csv``)
and keeps the physical line each record starts on, which a file-based CSV
reader cannot report.

A line break inside a quoted field joins lines to one record. A quote opens a
field only at the field's start, so whether a line ends inside quotes depends on
where it began. That is worked out for both cases from the line alone; the few
lines where it matters are then chained, first within blocks of lines and then
from block to block, so that a huge file is not one task. Only the lines of
multi-line records are regrouped, and kept aside with the headers; every other line
is a record as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.schemas import PASSENGER_TRAIN
from lifeboat.session import work_dir

QUOTE = '"'
CRLF = "\r\n"
BOM = "﻿"
LINES_PER_BLOCK = 100_000
# Fields parsed at least, so that surplus ones show beside a narrow header.
LEAST_FIELDS = 16
# Text that counts as a number; a cast alone would also take suffixes like ``30d``.
NUMBER = r"(?i)^\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)\s*$"
# Never matches real text, so only an empty unquoted field becomes null.
NO_NULL_TEXT = "\u0000"

INTEGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "SibSp", "Parch"]
NUMBER_COLUMNS = ["Age", "Fare"]
RECORD_COLUMNS = [f.name for f in PASSENGER_TRAIN.fields]
RECORD_TYPES = {f.name: f.dataType.simpleString() for f in PASSENGER_TRAIN.fields}


def _ends_inside(line: Column, inside: bool, sep: str) -> Column:
    """Whether a line ends within quotes, if it begins inside or outside of them."""
    quoted = '[^"]*+(?:""[^"]*+)*+'
    rest = f"(?:(?!{_literal_pattern(sep)}).)*+"
    field = f'(?:"{quoted}"{rest}|(?!"){rest})'
    fields = f"(?:{field}{_literal_pattern(sep)})*+"
    start = f'(?:{quoted}"{rest}{_literal_pattern(sep)}{fields}"{quoted}|{quoted})' if inside else f'{fields}"{quoted}'
    return line.rlike(f"(?s)^{start}$")


def _quote_states(lines: DataFrame, sep: str) -> DataFrame:
    """The lines that open or close a quoted field across lines: ``(file_name,
    line_no, block, opens)``."""
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BOM}", "")).otherwise(F.col("line"))
    quoted = lines.filter(F.col("line").contains(QUOTE)).select(
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"),
        # out of a generator, so that each pattern is matched only once for a line
        F.inline(F.array(F.struct(_ends_inside(line, False, sep).alias("from_outside"), _ends_inside(line, True, sep).alias("from_inside")))),
    )
    # Other lines end as they began. These end in one state whatever came
    # before (``fixed``), or swap the state.
    matter = quoted.filter(F.col("from_outside") | ~F.col("from_inside"))
    fixed = F.col("from_outside") == F.col("from_inside")
    so_far = Window.partitionBy("file_name", "block").orderBy("line_no")
    counted = matter.withColumn("swaps", F.sum(F.when(fixed, 0).otherwise(1)).over(so_far))
    last_fixed = F.last(F.when(fixed, F.struct(F.col("from_outside").cast("int").alias("state"), "swaps")), ignorenulls=True)
    chained = counted.withColumn("fixed", last_fixed.over(so_far))
    ends = chained.groupBy("file_name", "block").agg(F.max(F.struct("line_no", "swaps", "fixed")).alias("end"))
    # The same chain from block to block gives the state each block begins in.
    blocks = Window.partitionBy("file_name").orderBy("block")
    flips = F.when(F.col("end.fixed").isNull(), F.col("end.swaps")).otherwise(0)
    ends = ends.withColumn("flips", F.sum(flips).over(blocks))
    state = (F.col("end.fixed.state") + F.col("end.swaps") - F.col("end.fixed.swaps")) % 2
    known = F.last(F.when(F.col("end.fixed").isNotNull(), F.struct(state.alias("state"), "flips")), ignorenulls=True).over(blocks)
    ends = ends.withColumn("known", known)
    after = (F.coalesce("known.state", F.lit(0)) + F.col("flips") - F.coalesce("known.flips", F.lit(0))) % 2
    ends = ends.withColumn("after", after)
    begins = ends.select("file_name", "block", F.lag("after", 1, 0).over(blocks).alias("begin"))
    here = chained.join(begins, ["file_name", "block"])
    now = (F.coalesce("fixed.state", "begin") + F.col("swaps") - F.coalesce("fixed.swaps", F.lit(0))) % 2
    states = here.withColumn("now", now).withColumn("before", F.coalesce(F.lag("now").over(so_far), "begin"))
    return states.filter("now <> before").select("file_name", "line_no", "block", (F.col("now") == 1).alias("opens"))


def spanning_records(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``(file_name, line_no, record)`` for each file's header and all records of several lines.

    A record's text, its lines joined by CRLF, stands at the line it starts on; its
    other lines have none. These few rows are checkpointed, so that the
    bulk of the lines is read only once after them.
    """
    work_dir(lines.sparkSession)
    changes = _quote_states(lines.select("file_name", "line_no", "line"), sep).checkpoint()
    inside = Window.partitionBy("file_name", "block").orderBy("line_no")
    later = Window.partitionBy("file_name").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    closing = F.when(~F.col("opens"), F.col("line_no"))
    next_block = changes.groupBy("file_name", "block").agg(F.min(closing).alias("first")).select("file_name", "block", F.min("first").over(later).alias("later"))
    paired = changes.withColumn("close_line", F.lead("line_no").over(inside)).filter("opens").join(next_block, ["file_name", "block"])
    spans = paired.withColumn("close_line", F.coalesce("close_line", "later")).filter(F.col("close_line").isNotNull()).select(
        "file_name",
        F.col("line_no").alias("start_line"),
        F.explode(F.sequence(F.col("line_no"), F.col("close_line"))).alias("line_no"),
    )
    tagged = lines.join(spans, on=["file_name", "line_no"], how="left")
    parts = tagged.filter((F.col("line_no") == 1) | F.col("start_line").isNotNull()).groupBy("file_name", F.coalesce("start_line", "line_no"))
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda part: part["line"]), CRLF)
    first = F.col("parts")[0]["line_no"]
    rows = F.transform("parts", lambda part: F.struct(part["line_no"].alias("line_no"), F.when(part["line_no"] == first, text).alias("record")))
    return joined.select("file_name", F.inline(rows)).checkpoint()


def assemble_records(lines: DataFrame, sep: str = ",", spanning: DataFrame | None = None) -> DataFrame:
    """Physical lines -> ``(file_name, line_no, record)``, one row per CSV record.

    ``line_no`` is the line the record starts on; a multi-line record's text
    is its lines joined by CRLF. Header lines are kept (line 1); blank lines
    outside quotes come out as empty records. A quote left open at the end
    of a file closes nothing: each line from there on is a record by itself.
    ``spanning`` holds the ``spanning_records``, where the caller has them already.
    """
    known = (spanning_records(lines, sep) if spanning is None else spanning).withColumn("known", F.lit(True))
    record = F.when(F.col("known"), F.col("record")).otherwise(F.col("line")).alias("record")
    return lines.join(known, ["file_name", "line_no"], "left").select("file_name", "line_no", record).filter("record is not null")


def file_headers(records: DataFrame, sep: str) -> DataFrame:
    """``(file_name, header, positions)``: each file's column names, and where the
    passenger columns stand among them (from 1; 0 when absent)."""
    text = F.regexp_replace(F.col("record"), f"^{BOM}", "")
    mark = _literal_pattern(sep)
    field = f'(?s){mark}("[^"]*+(?:""[^"]*+)*+"|(?:(?!{mark}).)*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(field), F.lit(1))
    inner = lambda name: F.replace(F.regexp_extract(name, '(?s)^"(.*)"$', 1), F.lit('""'), F.lit(QUOTE))
    names = F.transform(fields, lambda name: F.when(name.startswith(QUOTE) & name.endswith(QUOTE), inner(name)).otherwise(name))
    named = records.filter(F.col("line_no") == F.lit(1)).select("file_name", names.alias("header"))
    places = F.struct(*[F.array_position("header", F.lit(c)).cast("int").alias(c) for c in RECORD_COLUMNS])
    return named.withColumn("positions", places)


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def field_count(record: Column, sep: str = ",") -> Column:
    """Number of fields: separators outside quoted sections, plus one."""
    start = f'(^|{_literal_pattern(sep)})"[^"]*+(?:""[^"]*+)*+"'
    unquoted = F.regexp_replace(record, start, "$1")
    seps = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit("")))
    return (seps / F.lit(len(sep))).cast("int") + F.lit(1)


def parse_fields(record: Column, sep: str, width: int) -> Column:
    """The record parsed by Spark's CSV parser into a struct of ``width`` strings.

    Quote ``"``, a doubled quote inside quotes is one quote, a line break
    inside quotes belongs to the field, nothing is trimmed, and only an empty
    unquoted field is null. Missing trailing fields are null.
    """
    schema = ", ".join(f"f{i} string" for i in range(width))
    options = {"sep": sep, "quote": QUOTE, "escape": QUOTE, "nullValue": NO_NULL_TEXT, "mode": "PERMISSIVE"}
    return F.from_csv(record, schema, options)


def fields_array(parsed: Column, width: int) -> Column:
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def parsed_records(lines: DataFrame, sep: str = ",", spanning: DataFrame | None = None) -> DataFrame:
    """Data records with their file's header, raw fields and field count.

    Output ``(file_name, line_no, record, header, positions, n_header, fields,
    n_fields)``; as many fields are parsed as the widest header has, or more. Header lines
    and blank lines are not records. The header table has one row per file; adaptive
    execution broadcasts it when small and otherwise shuffles both sides on the file
    name. ``spanning`` is as in ``assemble_records``.
    """
    spanning = spanning_records(lines, sep) if spanning is None else spanning
    records = assemble_records(lines, sep, spanning)
    headers = file_headers(spanning, sep)
    width = max(headers.agg(F.max(F.size("header"))).first()[0] or 0, LEAST_FIELDS)
    data = records.filter((F.col("line_no") != F.lit(1)) & (F.col("record") != F.lit("")))
    # The parse result comes out of a generator (``inline`` of a one-element
    # array). Filters on fields derived from it cannot be pushed below a
    # generator, so Catalyst never inlines the parser into each field
    # reference: the parser runs exactly once per record.
    joined = data.join(headers, on="file_name", how="inner")
    parsed = joined.select(
        "file_name",
        "line_no",
        "record",
        "header",
        "positions",
        F.inline(
            F.array(
                F.struct(
                    parse_fields(F.col("record"), sep, width).alias("parsed"),
                    field_count(F.col("record"), sep).alias("n_fields"),
                )
            )
        ),
    )
    return parsed.select(
        "file_name",
        "line_no",
        "record",
        "header",
        "positions",
        F.size("header").alias("n_header"),
        fields_array(F.col("parsed"), width).alias("fields"),
        "n_fields",
    )


def raw_field(name: str) -> Column:
    """The text of column ``name`` by its position in the record's header; null when absent."""
    return F.get("fields", F.col("positions")[name] - 1)


def _as_type(raw: Column, kind: str) -> Column:
    return F.when(raw.rlike(NUMBER), raw.try_cast(kind)) if kind == "double" else raw.try_cast(kind)


def typed_field(name: str, null_texts: Sequence[str] = ()) -> Column:
    """Column ``name`` cast to its record type; text that does not parse gives null."""
    raw = raw_field(name)
    for text in null_texts:
        raw = F.when(raw == F.lit(text), F.lit(None).cast("string")).otherwise(raw)
    kind = RECORD_TYPES[name]
    if kind == "string":
        return raw.alias(name)
    return _as_type(raw, kind).alias(name)


def _is_filled(raw: Column) -> Column:
    return raw.isNotNull() & (raw != F.lit(""))


def bad_reason(n_fields: Column | None = None) -> Column:
    """Why a parsed record does not fit the schema, or null when it does."""
    reason = F.when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
    for name in INTEGER_COLUMNS + NUMBER_COLUMNS:
        kind = RECORD_TYPES[name]
        raw = raw_field(name)
        reason = reason.when(_is_filled(raw) & _as_type(raw, kind).isNull(), F.lit(f"not_{kind}:{name}"))
    return reason


def typed_records(parsed: DataFrame, null_texts: Sequence[str] = ()) -> DataFrame:
    """``file_name``, ``line_no`` and the typed passenger columns of each record."""
    return parsed.select("file_name", "line_no", *[typed_field(c, null_texts) for c in RECORD_COLUMNS])


def file_kind(kind: str) -> Column:
    """True for files whose base name starts with ``manifest_<kind>_``."""
    return F.regexp_like(F.col("file_name"), F.lit(f"(^|/)manifest_{kind}_[^/]*$"))
