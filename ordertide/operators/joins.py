"""Joins with a small side whose size is checked before it is broadcast, and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.session import run_folder

# Largest size in bytes of a lookup that is sent to every task.
BROADCAST_BYTES_LIMIT = 64 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Roughly what the rows take in memory: the bytes of their texts, and 16 for every value or array element."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    elements = [16 * F.greatest(F.size(c), F.lit(0)) for c, kind in df.dtypes if kind.startswith("array")]
    return df.agg(F.sum(sum(text + elements, F.lit(16 * len(df.columns))).cast("long"))).first()[0] or 0


def broadcast_if_small(small: DataFrame, limit: int = BROADCAST_BYTES_LIMIT) -> tuple[DataFrame, bool]:
    """The side marked for broadcast when it has at most ``limit`` bytes; a larger one is joined by shuffle."""
    if size_in_bytes(small) <= limit:
        return F.broadcast(small), True
    return small, False


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, for results that several steps need."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
