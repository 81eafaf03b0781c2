"""Row samples of source tables for column analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float = 0.05, cap: int = 100, seed: int = 42, preview: int = 5) -> DataFrame:
    """Bernoulli sample of ``fraction`` of the rows, at most ``cap``, first ``preview`` marked.

    Each row (repeated rows separately) is kept by a seeded random draw that does
    not depend on its content, so the same seed on the same files gives the same
    rows.  A table of at most ``cap`` rows is returned whole.  Only the
    capped sample (``cap`` rows) is ever brought into one task, to mark the
    preview rows.
    """
    small = df.limit(cap + 1).count() <= cap
    if small:
        ordered = df.withColumn("_order", F.monotonically_increasing_id().cast("double"))
    else:
        # The smallest draws are a random part of the sample, so the capped rows come from the whole table.
        ordered = df.withColumn("_order", F.rand(seed)).where(F.col("_order") < fraction).orderBy("_order").limit(cap)
    w = Window.partitionBy(F.lit(0)).orderBy("_order")
    return ordered.withColumn("is_preview", F.row_number().over(w) <= preview).drop("_order")
