"""Comparing a Spark result with the rows a SQL statement gives in DuckDB over
the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "participants", "updrs_part1", "updrs_part2", "cognition_scores", "vital_signs", "parkinsonism_features",
    "ledd_meds", "concomitant_meds", "assay_results", "npx_results", "indication_codes", "indication_lexicon",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        return ("d", v.date().isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("n",)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return ("f", round(float(v), 6))
    except ImportError:
        pass
    return ("s", str(v))


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


# Nearly equal values can be rounded to neighbouring steps of 1e-6.
TOLERANCE = 1.001e-6


def _close(a, b):
    if a == b:
        return True
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == "f" and y[0] == "f" and abs(x[1] - y[1]) <= TOLERANCE * max(1.0, abs(x[1]), abs(y[1])):
            continue
        return False
    return True


def compare(df, folder: str, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows
    (same column names in order); otherwise a short description."""
    cols, rows = duckdb_rows(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = normalized([tuple(r) for r in df.collect()])
    want = normalized(rows)
    if len(got) != len(want):
        return f"row count spark {len(got)} sql {len(want)}"
    for g, w in zip(got, want):
        if not _close(g, w):
            return f"first difference: spark {g} sql {w}"
    return None
