"""Compare a Spark DataFrame with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_TABLES = ["tracking_events", "products_raw", "ip_locations", "currency_rates",
              "domain_countries", "event_arrivals"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str):
    """Rows with dates as day numbers and timestamps as epoch microseconds."""
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        q = '"' + name.replace('"', '""') + '"'
        t = str(typ)
        if t == "DATE":
            cols.append(f"({q} - DATE '1970-01-01')::BIGINT AS {q}")
        elif t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        else:
            cols.append(q)
    return rel.columns, rel.project(", ".join(cols)).fetchall()


def spark_rows(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name == "date":
            cols.append(F.unix_date(F.col(f.name)).cast("long").alias(f.name))
        elif name in ("timestamp", "timestamp_ntz"):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.columns, df.select(*cols).collect()


def _norm(v):
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)
    if isinstance(v, (list, tuple)):
        return str(v)
    if hasattr(v, "asDict"):
        return str(tuple(v))
    return v


def _key(row):
    """Numbers sort by nine digits first, so that rounding cannot reorder rows, then exact decimals."""
    out, exact = [], []
    for v in row:
        if isinstance(v, (float, decimal.Decimal)):
            out.append((2, "" if math.isnan(v) else f"{float(v):.9g}"))
            if isinstance(v, decimal.Decimal):
                exact.append(v)
        else:
            out.append((v is None, str(v)))
    return tuple(out), tuple(exact)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(df: DataFrame, con, sql: str) -> list[str]:
    """Differences between the two results as text (empty when they agree as multisets)."""
    ecols, erows = duck_rows(con, sql)
    acols, arows = spark_rows(df)
    problems = []
    if list(ecols) != list(acols):
        problems.append(f"columns differ: {ecols} vs {acols}")
    E = sorted((tuple(_norm(x) for x in r) for r in erows), key=_key)
    A = sorted((tuple(_norm(x) for x in r) for r in arows), key=_key)
    if len(E) != len(A):
        problems.append(f"row counts differ: duckdb {len(E)} vs spark {len(A)}")
    bad = [(e, a) for e, a in zip(E, A) if len(e) != len(a) or not all(map(_close, e, a))]
    for e, a in bad[:3]:
        problems.append(f"duckdb {str(e)[:300]}\n   spark  {str(a)[:300]}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems
