"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["store_reviews", "app_catalog", "review_exports", "scored_reviews", "banks", "lexicon",
          "lemmas", "stop_words", "advice_rules", "review_themes"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (f"{x:.4f}" if isinstance(x, float) else str(x)))
                 for x in row)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list, list]:
    return df.columns, normalize([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> tuple[list, list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalize(cur.fetchall())


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, limit: int = 5, tol: float = 1e-6) -> str | None:
    """None when both sides agree (same columns, same bag of rows, floats
    within ``tol``); else a report."""
    scols, srows = spark_rows(spark_df)
    ocols, orows = sql_rows(con, sql)
    if scols != ocols:
        return f"columns differ: spark {scols} vs sql {ocols}"
    if len(srows) == len(orows) and all(_close(a, b, tol) for a, b in zip(srows, orows)):
        return None
    sset, oset = set(srows), set(orows)
    only_s = [r for r in srows if r not in oset][:limit]
    only_o = [r for r in orows if r not in sset][:limit]
    return (f"rows differ: spark {len(srows)} vs sql {len(orows)}\n"
            f"  only in spark: {only_s}\n  only in sql: {only_o}")
