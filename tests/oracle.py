"""Running a DuckDB statement over the stored tables, for comparison with a Spark job."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("patients", "sampled_pairs", "pair_labels", "pair_predictions", "model_runs", "match_lists", "match_runs",
          "rule_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in out), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols = df.columns
    got = rows_of_spark(df)
    exp = rows_of_duck(con, sql, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
