"""Helpers that run a Spark query and reference SQL in DuckDB over the same Parquet tables
and compare the results as multisets (floats compared to a relative tolerance)."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "lca_filings", "employer_petitions", "oes_estimates", "apps", "categories",
    "app_categories", "key_benefits", "pricing_plans", "plan_features", "app_reviews",
    "listings", "listing_reviews", "customer", "orders", "lineitem", "nation", "region",
    "supplier", "part", "payment", "inventory",
]


def duck_connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalized_rows(df.collect())


def duck_rows(con, sql: str) -> list:
    return normalized_rows(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str, min_rows: int = 0) -> int:
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want, f"first difference: {next((a, b) for a, b in zip(got, want) if a != b)}"
    assert len(got) >= min_rows, f"only {len(got)} rows"
    return len(got)
