"""The column profile job: profile many tables in one pass and write the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colscope.operators.profile import Tables, profile


def write_profile(spark: SparkSession, tables: Tables, path: str, k: int = 20) -> DataFrame:
    """Write one profile row per column to ``path``, partitioned by table name.

    Each source table is scanned once; the only shuffles are the value count and
    the per-column ranking.  The written table is read back, so callers work
    from storage rather than recomputing the profile.
    """
    result = profile(tables, k)
    result.write.partitionBy("table_name").parquet(path)
    return spark.read.parquet(path).select(*result.columns)
