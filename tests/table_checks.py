"""Comparing query results with SQL run in DuckDB."""

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from tessera.schema import SPECS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def odd_dir():
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else None


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for spec in SPECS.values():
        path = os.path.join(data_dir, f"{spec.name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (datetime, date, str, int, bool)) or v is None:
        return v
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_result, ordered=False):
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_result]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in a] == [tuple(_norm(v) for v in r) for r in b]
    else:
        ca, cb = normalized(a), normalized(b)
        if ca != cb:
            only_a = list((ca - cb).items())[:5]
            only_b = list((cb - ca).items())[:5]
            raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {only_a}; "
                                 f"only in SQL {only_b}")
