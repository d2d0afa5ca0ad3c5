"""Text features against plain-Python definitions on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lifeboat import functions as fn
from lifeboat import presets

TEXT = st.text(alphabet="abcMrsDéøü .,\"'()", max_size=30)


def split_count(cabin):
    """Pieces of a split on single spaces, trailing empty pieces dropped; no match keeps the text."""
    if cabin is None:
        return 0.0
    if " " not in cabin:
        return 1.0
    parts = cabin.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return float(len(parts))


def title_of(name):
    if name is None:
        return "rare"
    m = re.search(r"([^ ]+)[.]", name)
    return m.group(1).lower() if m else "rare"


def code_of(name):
    t = title_of(name)
    for group, members in presets.TITLE_GROUPS.items():
        if t in members:
            t = group
            break
    return presets.TITLE_CODES.get(t, presets.TITLE_CODE_DEFAULT)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_token_count_and_titles(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = df.select("i", fn.token_count("s").alias("n"), fn.title_extract("s").alias("t"),
                    fn.title_feature("s").alias("c")).collect()
    for r in got:
        v = values[r.i]
        assert r.n == split_count(v), (v, r.n)
        assert r.t == title_of(v), (v, r.t)
        assert r.c == code_of(v), (v, r.c)
