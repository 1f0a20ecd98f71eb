"""Redelivered copies.

Feeds redeliver rows: copies share the delivery sequence number and are equal
in every column.  Keeping one row per key is a hash aggregate on the key; the
projection is applied first so the shuffle carries only the needed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, key: str | list[str] = "seq",
                columns: list[str] | None = None) -> DataFrame:
    """One row per key value, after projecting to ``columns`` (default: all)."""
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*dict.fromkeys(keys + list(columns)))
    return df.dropDuplicates(keys)
