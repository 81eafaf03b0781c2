"""Read the Parquet tables a job works on."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The source tables that the profiling jobs describe.
SOURCE_TABLES = ("moves", "branches")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several tables into a ``{name: DataFrame}`` mapping, in the given order."""
    return {name: read_table(spark, base_dir, name) for name in names}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_stream(spark: SparkSession, path: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Read a Parquet table as a file stream, files of up to ``batch_bytes`` together per micro-batch.

    Every micro-batch looks up what earlier ones stored, so their number must not grow with that of
    the files.  A table stored as one file is streamed from its folder with a file-name filter, since
    a file stream watches folders.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxBytesPerTrigger", batch_bytes)
    folder, _, name = path.rstrip("/").rpartition("/")
    files = table.inputFiles()
    # The only file of a table is the table itself if it has the same name in the same folder.
    if len(files) == 1 and folder and unquote(files[0]).endswith(f"/{folder.rpartition('/')[2]}/{name}".replace("//", "/")):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
