"""Helpers to compare a job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("infection_onsets", "icu_stays", "stay_hours", "admission_ages", "patient_info",
          "chart_readings", "infusions", "pressor_doses", "item_catalog", "item_labels")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def sql_rows(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in res.fetchall()]


def diff(spark_df, con, sql: str, digits: int = 9, columns=None):
    """(missing in Spark, extra in Spark) as Counters; both empty when the results agree."""
    cols = columns or spark_df.columns
    a = rows_of(spark_rows(spark_df, cols), digits)
    b = rows_of(sql_rows(con, sql, cols), digits)
    return b - a, a - b
