"""Compare query results with reference SQL over the same tables."""

import math
import os

import duckdb

TABLES = ["sketch_train", "sketch_test", "sketch_files", "sketch_embeddings", "test_embeddings",
          "model_logits", "run_registry", "run_predictions", "oof_predictions", "run_steps"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df, columns=None, places=6):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def sql_rows(con, sql, columns, places=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in res.fetchall()), key=repr)


def assert_matches_sql(df, root, sql, columns=None, places=6):
    columns = columns or df.columns
    got = rows_of(df, columns, places)
    want = sql_rows(duck(root), sql, columns, places)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
