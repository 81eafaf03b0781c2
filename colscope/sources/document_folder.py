"""Read a folder of metadata YAML files and keep an index of what they document."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.sources.documents import parse_documents
from colscope.sources.lake import list_files
from colscope.sources.sinks import default_filesystem, open_path
from colscope.sources.tables import read_if_exists

_FILE = ["doc_id", "modified", "bytes"]


def read_texts(files: DataFrame) -> DataFrame:
    """``files`` (with a ``path``) and their ``content``, or the ``failure`` that kept a file from being read as UTF-8 text."""
    default = default_filesystem(files.sparkSession)

    def read(batches):
        for batch in batches:
            contents, failures = [], []
            for path in batch["path"]:
                content = failure = None
                try:
                    filesystem, local = open_path(path, default)
                    with filesystem.open_input_stream(local) as source:
                        content = source.read().decode("utf-8")
                except UnicodeDecodeError:
                    failure = "not_utf8"
                except OSError as error:
                    failure = f"unreadable: {error}"
                contents.append(content)
                failures.append(failure)
            yield batch.assign(content=pd.Series(contents, dtype="object"), failure=pd.Series(failures, dtype="object"))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields)
    return files.mapInPandas(read, f"{fields}, content string, failure string")


def index_folder(spark: SparkSession, folder: str, index_dir: str) -> DataFrame:
    """Bring the index at ``index_dir`` up to date with the YAML files below ``folder`` and return its current rows.

    Only files that are new or have changed since the last run are opened.  A row tells a file's
    ``error`` (null: accepted), the table it documents and the columns it names, in order.  One bad file
    doesn't stop the others, and files that are gone leave the result.
    """
    files = list_files(spark, folder).where(F.col("name").rlike("[.]ya?ml$")).select("path", F.col("name").alias("doc_id"), "modified", "bytes")
    known = read_if_exists(spark, index_dir)
    new = files if known is None else files.join(known.select(_FILE), _FILE, "left_anti")
    read = read_texts(new).checkpoint()
    parsed = parse_documents(read.select("doc_id", "content", F.col("modified").alias("written_at")))
    named = F.filter("entries", lambda e: e["is_mapping"] & e["columnName"]["text"].isNotNull())
    names = F.array_distinct(F.transform(named, lambda e: e["columnName"]["text"]))
    facts = parsed.select(
        "doc_id", "error",
        F.when(F.col("error").isNull(), F.col("dataset.athenaTableName.text")).alias("athena_table_name"),
        F.coalesce(names, F.array().cast("array<string>")).alias("column_names"),
    )
    rows = read.select(*_FILE, "failure").join(facts, "doc_id").withColumn("error", F.coalesce("failure", "error")).drop("failure")
    rows.write.mode("append").parquet(index_dir)
    return spark.read.parquet(index_dir).join(files.select(_FILE), _FILE, "left_semi").dropDuplicates(_FILE)


def rejected_files(index: DataFrame) -> DataFrame:
    """Files that document nothing, with their error."""
    return index.where(F.col("error").isNotNull()).select("doc_id", "bytes", "error")


def documented_tables(index: DataFrame) -> DataFrame:
    """Per table the number and size of its accepted files, and the columns that the latest one covers.

    File names end in their time of writing, so the greatest name is the latest.  Files that name no table form one group.
    """
    latest = F.max(F.struct("doc_id", "column_names"))
    return index.where(F.col("error").isNull()).groupBy("athena_table_name").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"), latest["doc_id"].alias("current_doc"), latest["column_names"].alias("column_names")
    )
