"""File sinks: write one named file per row from the executors.

Spark's own writers name their part files; metadata documents and review
reports need names that carry the table and the run time.  ``write_files``
writes each row's content to its own path from inside the tasks (through
``pyarrow.fs``, so local, HDFS and object-store paths work alike) and returns
one row per file with its size.  Rewriting a path in the same run replaces the
file, so a retried task leaves one file, not two.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def default_filesystem(spark: SparkSession) -> str:
    """Where Spark looks for paths that name no file system, such as ``hdfs://host:8020``."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")


def open_path(path: str, default: str = "file:///"):
    """The file system of ``path`` and the path on it; ``default`` serves paths that name none."""
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:") and not default.startswith("file:"):
        path = default.rstrip("/") + "/" + path.lstrip("/")
    path = re.sub(r"^file:/+", "/", path)
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _writer(default: str):
    def write(batches):
        for pdf in batches:
            sizes = []
            for path, content in zip(pdf["path"], pdf["content"]):
                filesystem, local = open_path(path, default)
                filesystem.create_dir(local.rsplit("/", 1)[0], recursive=True)
                data = content.encode("utf-8")
                with filesystem.open_output_stream(local) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf["path"], "bytes": pd.Series(sizes, dtype="int64")})

    return write


def write_files(rows: DataFrame) -> DataFrame:
    """Write ``content`` of each row to ``path``; returns ``(path, bytes)`` per file.

    The write happens when the result is evaluated; callers usually collect
    the (small) file listing or write it as a manifest.
    """
    return rows.select(F.col("path").cast("string"), F.col("content").cast("string")).mapInPandas(
        _writer(default_filesystem(rows.sparkSession)), "path string, bytes long"
    )
