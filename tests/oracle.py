"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "podium" / "plans" / "sql"
TABLES = ("game_events", "accounts", "banned_ids", "prize_schedule", "upload_files")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return v
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def oracle_rows(tables_dir: str, name: str):
    con = duck(tables_dir)
    return con.sql((SQL_DIR / f"{name}.sql").read_text()).fetchall()


def diff(spark_rows, duck_rows, limit: int = 5):
    a, b = bag(spark_rows), bag(duck_rows)
    return list((a - b).elements())[:limit], list((b - a).elements())[:limit], sum(a.values()), sum(b.values())
