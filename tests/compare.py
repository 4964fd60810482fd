"""Compare a Spark result with a DuckDB result as multisets of rows.

Both sides are taken as Python values (``collect`` and ``fetchall``), so a null
stays ``None`` and a NaN stays a float NaN whatever the column type.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

PROJECT_TABLES = ["tick_messages", "archived_ticks", "quote_snapshots", "minute_closes", "ticker_settings"]
SHARED_TABLES = ["events"]


def duck(tables_dir: str, tables=PROJECT_TABLES + SHARED_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection in UTC with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return fa == fb or abs(fa - fb) <= rel * max(abs(fa), abs(fb), 1e-300)
    return a == b


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    """Rows of ``sql`` with ``columns`` in that order."""
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql}) AS q").fetchall()


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Rows equal as multisets; doubles within ``rel``; NaN equals NaN."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(ra, rb) for ra, rb in zip(a, b) if not all(_close(x, y, rel) for x, y in zip(ra, rb))]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """The Spark frame equals the SQL result on the SQL's columns.

    Spark columns the SQL leaves out may only be binary payloads, which the
    SQL cannot render byte for byte. Returns the row count.
    """
    sql_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) AS q LIMIT 0").description]
    extra = [f for f in df.schema.fields if f.name not in sql_cols]
    assert all(f.dataType.typeName() == "binary" for f in extra), f"unchecked columns: {extra}"
    assert set(sql_cols) <= set(df.columns), f"missing columns: {set(sql_cols) - set(df.columns)}"
    got = [tuple(r) for r in df.select(*sql_cols).collect()]
    assert_same_rows(got, duck_rows(con, sql, sql_cols), rel)
    return len(got)
