"""Catalog search jobs: embed records and requests, answer requests, write hits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_embeddings(vectors: DataFrame, path: str) -> DataFrame:
    """Write vectors partitioned by kind (dataset, column, request) and read them back."""
    vectors.write.partitionBy("kind").parquet(path)
    return vectors.sparkSession.read.parquet(path).select(*vectors.columns)
