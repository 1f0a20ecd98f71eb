"""Groups of keys that share one entry of Spark's state store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A Python state function is called once for every group in a micro-batch.
GROUPS = 1 << 12


def hash_group(key: str, groups: int = GROUPS) -> Column:
    """The group of a key: few keys have one each, and many share the cost of a call."""
    return F.pmod(F.xxhash64(key), F.lit(groups)).alias("key_group")
