import math
import os

import duckdb
import pytest

from lifeboat.session import local_session

TABLES = ["passenger_train", "passenger_score", "manifest_csv", "scored_rows"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="lifeboat-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_same_rows(df, sql: str, root: str):
    """Multiset equality; doubles may differ by summation order (relative 1e-9)."""
    got = [tuple(_plain(v) for v in r) for r in df.collect()]
    want, cols = duckdb_rows(sql, root)
    want = [tuple(_plain(v) for v in r) for r in want]
    assert df.columns == cols, (df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))

    def order(rows):
        keyed = [(tuple(_norm(v) for v in r), r) for r in rows]
        keyed.sort(key=lambda kr: tuple((x is None, str(x)) for x in kr[0]))
        return [r for _, r in keyed]

    for a, b in zip(order(got), order(want)):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
