"""Find the tables of a data lake folder from its file listing, without a metastore."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colscope.sources.sinks import default_filesystem, open_path


_ENTRY = "path string, name string, is_file boolean, modified long, bytes long"


def _list_folders(folders: DataFrame, default: str, recursive: bool) -> DataFrame:
    """Entries of each of ``folders`` (``path``, and its ``name`` below the root), listed by the executors."""

    def entries(batches):
        from pyarrow import fs

        for batch in batches:
            for path, name in zip(batch["path"], batch["name"]):
                filesystem, local = open_path(path, default)
                found = filesystem.get_file_info(fs.FileSelector(local, recursive=recursive, allow_not_found=True))
                below = [info.path[len(local.rstrip("/")) + 1 :] for info in found]
                yield pd.DataFrame(
                    {
                        "path": pd.Series([f"{path}/{each}" for each in below], dtype="object"),
                        "name": pd.Series([f"{name}/{each}".lstrip("/") for each in below], dtype="object"),
                        "is_file": pd.Series([info.is_file for info in found], dtype="bool"),
                        "modified": pd.Series([(info.mtime_ns or 0) // 1000 for info in found], dtype="int64"),
                        "bytes": pd.Series([info.size or 0 for info in found], dtype="int64"),
                    }
                )

    return folders.select("path", "name").mapInPandas(entries, _ENTRY)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, name, modified, bytes)`` of every file below ``folder``, empty ones too; contents aren't read.

    ``name`` is the path below the folder.  Files and folders whose names start with ``_`` or ``.`` don't
    count.  The first two levels of folders are listed one after the other, the rest by as many tasks as they hold folders.
    """
    default, tasks = default_filesystem(spark), spark.sparkContext.defaultParallelism
    level = spark.createDataFrame([(folder.rstrip("/"), "")], "path string, name string")
    files = []
    for recursive in (False, False, True):
        found = _list_folders(level, default, recursive).where(~F.col("name").rlike("(^|/)[_.]")).checkpoint()
        files.append(found.where("is_file"))
        level = found.where("not is_file").repartition(8 * tasks, "path")
    return reduce(DataFrame.unionByName, files).select("path", "name", F.timestamp_micros("modified").alias("modified"), "bytes")


def lake_tables(files: DataFrame) -> DataFrame:
    """The tables of a lake whose ``files`` are named ``table/part/file``, one row per table.

    ``months`` counts the parts of a table that hold files, one per month; the first and last
    change are those of its files.  ``latest`` marks the one table that changed last, ties to the smaller name.
    """
    path = F.split("name", "/")
    tables = (
        files.where(F.size(path) > 1)
        .groupBy(path[0].alias("table_name"), F.when(F.size(path) > 2, path[1]).alias("part"))
        .agg(F.min("modified").alias("first_change"), F.max("modified").alias("last_change"))
        .groupBy("table_name")
        .agg(F.count("part").alias("months"), F.min("first_change").alias("first_change"), F.max("last_change").alias("last_change"))
    )
    # One row per table by now.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("last_change").desc(), "table_name")
    return tables.select("table_name", "months", "first_change", "last_change", (F.row_number().over(order) == 1).alias("latest"))
