"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "archive_registry",
    "place_observations",
    "coordinate_entries",
    "published_places",
    "manual_places",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    cols, expected = duck_rows(folder, sql)
    if list(spark_df.columns) != cols:
        return [f"columns differ: {spark_df.columns} vs {cols}"]
    got = canonical([tuple(r) for r in spark_df.collect()])
    want = canonical(expected)
    if got == want:
        return []
    gs, ws = set(got), set(want)
    notes = [f"rows: got {len(got)}, expected {len(want)}"]
    notes += [f"extra {r}" for r in list(gs - ws)[:limit]]
    notes += [f"missing {r}" for r in list(ws - gs)[:limit]]
    if gs == ws:
        notes.append("same distinct rows, different multiplicities")
    return notes
