"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        # not equal to null, but to itself
        return "NaN" if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, sql: str, data_dir: str, check_names: bool = True) -> None:
    """The Spark DataFrame and the DuckDB query hold the same bag of rows."""
    con = duck_connect(data_dir)
    names, expected = duck_rows(con, sql)
    actual = spark_rows(df)
    if check_names:
        assert df.columns == names, f"columns {df.columns} != {names}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    if not actual:
        return
    # Floats are compared with a tolerance, so sort on the other columns first.
    float_cols = {
        i
        for i in range(len(names))
        if any(isinstance(r[i], float) for r in expected + actual)
    }

    def key(row):
        return _sort_key([v for i, v in enumerate(row) if i not in float_cols]) + tuple(
            (row[i] is None, row[i] == "NaN", round(row[i], 4) if row[i] not in (None, "NaN") else 0.0) for i in sorted(float_cols)
        )

    for a, e in zip(sorted(actual, key=key), sorted(expected, key=key)):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            assert _close(x, y), f"row {a} != expected {e}"
