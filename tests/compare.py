"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def assert_same(spark_df, data_dir: str, sql: str, float_tol: float = 1e-6) -> None:
    expected = duckdb_result(data_dir, sql)
    actual = spark_pandas(spark_df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = normalise(actual, cols), normalise(expected.astype(object).where(expected.notna(), None), cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_same_large(spark_df, data_dir: str, sql: str) -> None:
    """Multiset equality computed inside DuckDB (EXCEPT ALL both ways) for large results."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    actual = spark_df.toArrow()
    con.register("actual_rows", actual)
    con.execute(f"CREATE TEMP TABLE expected_rows AS {sql}")
    cols = ", ".join(f'"{c}"' for c in spark_df.columns)
    casted = ", ".join(
        f'CAST("{c}" AS TIMESTAMP) AS "{c}"' if str(actual.schema.field(c).type).startswith("timestamp")
        else f'"{c}"' for c in spark_df.columns)
    a = f"SELECT {casted} FROM actual_rows"
    e = f"SELECT {casted} FROM expected_rows"
    n_a = con.execute("SELECT count(*) FROM actual_rows").fetchall()[0][0]
    n_e = con.execute("SELECT count(*) FROM expected_rows").fetchall()[0][0]
    assert n_a == n_e, f"row count {n_a} != {n_e}"
    extra = con.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {e})").fetchall()[0][0]
    missing = con.execute(f"SELECT count(*) FROM ({e} EXCEPT ALL {a})").fetchall()[0][0]
    assert extra == 0 and missing == 0, (extra, missing, cols)
