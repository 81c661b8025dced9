"""Run a query's SQL on DuckDB over the same tables and compare rows with Spark."""

from __future__ import annotations

import math

import duckdb

TABLES = ["trips", "zone_lookup", "zone_file_lines", "task_history"]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
