"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal
from importlib import resources

import duckdb

TABLES = ("export_rows", "mart_orders", "mart_payments", "mart_customers",
          "mart_products", "mart_shipping_methods")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return ("f", value)
    if isinstance(value, Decimal):
        return ("f", float(value))
    if isinstance(value, bool):
        return ("i", int(value))
    if isinstance(value, int):
        return ("f", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, dt.date):
        return ("d", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("s", str(value))


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(spark_df, con, sql: str, ordered: bool = False, float_rel: float = 1e-9) -> None:
    """Equal column names and equal rows (as a multiset unless ``ordered``)."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        same = all(_close(x, y, float_rel) for x, y in zip(a, b))
        assert same, f"row {i} differs:\nspark  {a}\nduckdb {b}"
