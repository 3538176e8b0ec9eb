"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("ledger_txs", "ledger_blocks", "ledger_contracts", "export_lines", "ledger_receipts", "ledger_traces")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("bool", str(v))
    if isinstance(v, decimal.Decimal):
        return ("int", str(int(v))) if v == v.to_integral_value() else ("float", float(v))
    if isinstance(v, int):
        return ("int", str(v))
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))





def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "float" or b[0] == "float":
        fa, fb = float(a[1]), float(b[1])
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif x[0] == "float":
            out.append((1, f"{float(x[1]):.6e}"))
        else:
            out.append((1, repr(x)))
    return tuple(out)


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9):
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in s_cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(root, sql)
    assert [c.lower() for c in d_cols] == [c.lower() for c in s_cols], (d_cols, s_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
