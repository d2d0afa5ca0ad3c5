"""Manifest record assembly against Python's csv module on generated files."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lifeboat.sources import manifests as mf

FIELD = st.text(alphabet='ab ,"\n', max_size=6)
HEADER = ["PassengerId", "Name", "Sex", "Ticket"]


def _encode(field: str) -> str:
    if field == "" or not any(c in field for c in ',"\n'):
        return field
    return '"' + field.replace('"', '""') + '"'


def _physical_lines(records):
    text = "\r\n".join(",".join(_encode(f) for f in rec) for rec in [HEADER] + records)
    return text.replace("\r\n", "\n").split("\n")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=1, max_size=8))
def test_records_match_python_csv(spark, records):
    # Made-up files: fields with separators, quotes and line breaks, one or more lines each.
    lines = _physical_lines(records)
    rows = [("f/manifest_test_1.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in mf.parsed_records(df).collect()}

    reader = csv.reader(io.StringIO("\r\n".join(lines), newline=""))
    want, consumed = {}, 0
    for fields in reader:
        start = consumed + 1
        consumed = reader.line_num
        if start == 1 or not fields:
            continue
        want[start] = fields
    assert sorted(got) == sorted(want)
    for start, fields in want.items():
        r = got[start]
        assert r.n_fields == len(fields)
        parsed = [("" if v is None else v) for v in r.fields[: len(fields)]]
        assert parsed == [f.replace("\n", "\r\n") if "\n" in f and "\r\n" not in f else f for f in fields]
