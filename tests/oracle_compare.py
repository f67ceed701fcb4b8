"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("wiki_files", "passengers", "job_runs", "survey_raw", "survey_prep")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    exact = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row if not isinstance(v, float) or math.isnan(v))
    floats = tuple(v for v in row if isinstance(v, float) and not math.isnan(v))
    return exact, floats


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal as multisets; float columns equal within a tolerance."""
    if len(got) != len(want):
        return False
    key = lambda r: (tuple(str(x) for x in _split(r)[0]), _split(r)[1])
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        ea, fa = _split(a)
        eb, fb = _split(b)
        if ea != eb or len(fa) != len(fb):
            return False
        if not all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(fa, fb)):
            return False
    return True


def rows_of(spark_df) -> list[tuple]:
    columns = spark_df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(_norm(dict(zip(names, r))[c]) for c in columns) for r in rel.fetchall()]


def compare(spark_df, con, sql: str) -> tuple[list[tuple], list[tuple]]:
    got = rows_of(spark_df)
    return got, duck_rows(con, sql, spark_df.columns)
