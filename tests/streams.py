"""Helpers that replay a table as a stream of several files, in seq order."""

import os
import tempfile

from pyspark.sql import functions as F


def split_by_seq(spark, folder, name, parts, order="seq"):
    """Write ``name`` as ``parts`` files ordered by ``order``; returns (folder, schema, writer).

    ``writer(i)`` writes part ``i`` into the folder, so a test can add input
    between two runs of a stream.
    """
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")

    def writer(i):
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(out, f"_tmp{i}"))
        src = [f for f in os.listdir(os.path.join(out, f"_tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, f"_tmp{i}", src), os.path.join(out, f"{name}-{i:03d}.parquet"))
    return out, df.schema, writer
