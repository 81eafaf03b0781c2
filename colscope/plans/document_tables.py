"""Document chosen tables from their data and load the documents into a catalog."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.operators.catalog import latest_table
from colscope.operators.metadata import column_candidates
from colscope.plans.catalog_load import load_documents
from colscope.plans.generate import synthesize
from colscope.sources.documents import parse_documents
from colscope.sources.sinks import write_files

#: Tables documented at the same time.
AT_ONCE = 4


def choose_tables(table_catalog: DataFrame, database: str | None = None) -> list[str]:
    """Qualified names of all tables of ``database``, or of the latest changed table if none is named."""
    name = F.concat_ws(".", "database", "table_name").alias("name")
    if database is not None:
        return sorted(r["name"] for r in table_catalog.where(F.col("database") == database).select(name).distinct().collect())
    latest = latest_table(table_catalog).orderBy(F.col("last_change").desc(), "database").select(name).first()
    return [latest["name"]] if latest else []


def document_tables(
    spark: SparkSession, names: list[str], read: Callable[[str], DataFrame], catalog_dir: str, out_dir: str, run: str
) -> tuple[DataFrame, DataFrame]:
    """Write a document for each of the tables ``names`` and load it into the catalog at ``catalog_dir``.

    ``read`` gives the rows of a table by its qualified name.  Returns the tables' column
    records as the catalog holds them, and a status per table.  A table that fails is
    reported with its error and doesn't stop the others.  Records have ids made from their
    contents, so documenting an unchanged table again adds none.
    """

    def document(name: str) -> tuple[DataFrame | None, str | None]:
        table = name.rsplit(".", 1)[-1]
        try:
            return synthesize({table: read(name)}, {table: name}, samples=None).select("qualified", "yaml_text").checkpoint(), None
        except (PySparkException, Py4JJavaError) as error:
            return None, str(error).split("\n")[0]

    with ThreadPoolExecutor(AT_ONCE) as pool:
        results = dict(zip(names, pool.map(document, names)))
    statuses = spark.createDataFrame(
        [(name, "failed" if error else "documented", error) for name, (_, error) in results.items()],
        "qualified_name string, status string, error string",
    )
    empty = spark.createDataFrame([], "qualified string, yaml_text string")
    written = reduce(DataFrame.unionByName, [docs for docs, _ in results.values() if docs is not None], empty)
    folder = F.replace("qualified", F.lit("."), F.lit("/"))
    path = F.concat(F.lit(f"{out_dir}/"), folder, F.lit(f"/{run}.yaml"))
    written = written.select(path.alias("doc_id"), F.col("yaml_text").alias("content"), F.current_timestamp().alias("written_at"))
    write_files(written.select(F.col("doc_id").alias("path"), "content")).agg(F.count("*")).collect()
    parsed = parse_documents(written).checkpoint()
    load_documents(parsed, catalog_dir)
    records = spark.read.parquet(f"{catalog_dir}/columns")
    return records.join(column_candidates(parsed).select("object_id"), "object_id", "left_semi"), statuses
