"""Brute-force manifest parsing with Python's csv module, for comparison."""

import csv
import io
from collections import defaultdict

import duckdb

INT_COLS = {"PassengerId", "Survived", "Pclass", "SibSp", "Parch"}
NUM_COLS = {"Age", "Fare"}
COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]


def _int(t):
    t = t.strip()
    if t[:1] in "+-":
        body = t[1:]
    else:
        body = t
    return int(t) if body.isdigit() else None


def _num(t):
    try:
        return float(t)
    except ValueError:
        return None


def records(parquet_path):
    """Yield (file_name, start_line, header, fields) for every data record."""
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{parquet_path}') ORDER BY file_name, line_no"
    ).fetchall()
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append(line)
    for f, lines in files.items():
        text = "\r\n".join(lines)
        if text.startswith("﻿"):
            text = text[1:]
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True)
        header = None
        consumed = 0
        for fields in reader:
            start = consumed + 1
            consumed = reader.line_num
            if header is None:
                header = fields
                continue
            if not fields:
                continue
            yield f, start, header, fields


def typed(header, fields):
    out = {}
    for c in COLUMNS:
        t = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
        if t is None or t == "":
            out[c] = None
        elif c in INT_COLS:
            out[c] = _int(t)
        elif c in NUM_COLS:
            out[c] = _num(t)
        else:
            out[c] = t
    return out


def is_bad(header, fields):
    if len(fields) != len(header):
        return True
    for c in header:
        t = fields[header.index(c)]
        if t == "":
            continue
        if c in INT_COLS and _int(t) is None:
            return True
        if c in NUM_COLS and _num(t) is None:
            return True
    return False
