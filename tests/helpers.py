"""Helpers for tests: building messages and comparing results."""

from __future__ import annotations

import json

import duckdb
import numpy as np
import pandas as pd

from ordertide.functions.orders import MESSAGE_SCHEMA

TABLES = ["order_messages", "order_drafts", "key_candidates", "partition_routes", "topic_partitions",
          "producer_receipts", "consumer_offsets"]


def messages_df(spark, rows):
    """Messages from (key, value, partition, offset, send_time) tuples; text is UTF-8 encoded."""
    out = []
    for key, value, partition, offset, ts in rows:
        k = key.encode("utf-8") if isinstance(key, str) else key
        v = value.encode("utf-8") if isinstance(value, str) else value
        out.append((k, v, "orders", partition, offset, ts, 0))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def order_json(order_id, customer_id, amount, timestamp):
    return json.dumps({"order_id": order_id, "customer_id": customer_id, "amount": amount,
                       "timestamp": timestamp}, separators=(",", ":"))


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return df


def _sortable(series: pd.Series) -> bool:
    if series.dtype.kind == "f":
        return False
    sample = series.dropna()
    return sample.empty or not isinstance(sample.iloc[0], (bytes, bytearray))


def assert_same(spark_df, expected: pd.DataFrame):
    """Equal as multisets of rows, doubles to 1e-9 relative."""
    got = _normal(spark_df.toPandas())
    exp = _normal(expected)[list(got.columns)]
    sort_cols = [c for c in got.columns if _sortable(got[c])]
    got = got.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for c in got.columns:
        a, b = got[c], exp[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-6, equal_nan=True)
        else:
            ok = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)) \
                | (a.isna() & b.isna())
        assert bool(np.all(ok)), f"column {c} differs:\n{pd.DataFrame({'got': a[~ok], 'exp': b[~ok]}).head()}"
