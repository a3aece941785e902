import datetime
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest

from carlot.session import get_spark
from carlot.sources.tables import LISTING_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    s = get_spark("carlot-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="carlot-ckpt-"))
    yield s


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


_DUCK = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``."""
    if root not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in LISTING_TABLES:
            path = os.path.join(root, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[root] = con
    return _DUCK[root]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.12g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    return tuple((0, "") if x is None else (1, str(x)) for x in t)


def assert_same_rows(spark_df, sql: str, root: str, columns=None):
    """The Spark result and the DuckDB reference SQL hold the same multiset of rows."""
    columns = list(columns or spark_df.columns)
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]
    cur = duck(root).execute(sql)
    names = [d[0] for d in cur.description]
    missing = set(columns) - set(names)
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    for a, b in zip(g, w):
        for name, x, y in zip(columns, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (name, a, b)
            else:
                assert x == y, (name, a, b)
