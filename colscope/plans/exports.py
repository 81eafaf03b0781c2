"""Exports: metadata documents and review reports written as named files.

Files go to ``{out_dir}/{database}/{table}/``; names carry the table, the kind
of document and the run time, so two runs never overwrite each other and a
rewrite within one run replaces the file.
"""

from __future__ import annotations

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from colscope.operators.catalog import draft_documents
from colscope.operators.replies import synthesis_documents, validation_reports
from colscope.sources.sinks import write_files


def _run(written: DataFrame) -> None:
    """Evaluate a file write, bringing back only the file count and bytes."""
    written.agg(F.count(F.lit(1)), F.sum("bytes")).collect()


def _folder(out_dir: str) -> F.Column:
    return F.concat_ws("/", F.lit(out_dir.rstrip("/")), F.coalesce(F.col("database"), F.lit("_")), F.col("table"))


def export_synthesis(replies: DataFrame, out_dir: str, run: str) -> DataFrame:
    """Write every non-empty synthesized document; returns one row per synthesis reply."""
    docs = synthesis_documents(replies, run)
    files = docs.where("written").select(
        F.concat_ws("/", _folder(out_dir), F.col("document_name")).alias("path"), F.col("yaml_text").alias("content")
    )
    _run(write_files(files))
    return docs.select("reply_id", "database", "table", "yaml_text", "written")


def export_reports(replies: DataFrame, out_dir: str, run: str, run_time: str) -> DataFrame:
    """Write one JSON report per review reply; returns the report rows."""
    reports = validation_reports(replies, run)
    body = F.to_json(
        F.struct(
            F.col("table_name"),
            F.lit(run_time).alias("timestamp"),
            F.col("document_name").alias("yaml_file"),
            F.struct("validation_status", "overall_score", "next_action", "issue_count", "method").alias("validation"),
        ),
        {"ignoreNullFields": "false"},
    )
    db = F.when(F.instr("table_name", ".") > 0, F.substring_index("table_name", ".", 1))
    tbl = F.when(F.instr("table_name", ".") > 0, F.substring("table_name", F.instr("table_name", ".") + 1, 1 << 30)).otherwise(
        F.col("table_name")
    )
    files = reports.select(
        F.concat_ws(
            "/", F.lit(out_dir.rstrip("/")), F.coalesce(db, F.lit("_")), tbl,
            F.concat(tbl, F.lit(f"_validation_{run}_"), F.col("reply_id").cast("string"), F.lit(".json")),
        ).alias("path"),
        body.alias("content"),
    )
    _run(write_files(files))
    return reports.select("reply_id", "table_name", "validation_status", "overall_score", "next_action", "document_name")


@pandas_udf(T.StringType())
def _draft_yaml(database, table, comment, columns, types):
    import pandas as pd

    out = []
    for db, t, c, cols, tys in zip(database, table, comment, columns, types):
        qualified = f"{db}.{t}"
        doc = {
            "DatasetMetadata": {"tableName": t, "athenaTableName": qualified, "description": c if c is not None else ""},
            "Column": [
                {"columnName": n, "athenaDataType": ty, "parentAthenaTableName": qualified}
                for n, ty in zip(list(cols), list(tys))
            ],
        }
        out.append(yaml.safe_dump(doc, sort_keys=False, allow_unicode=True))
    return pd.Series(out, dtype="object")


def export_drafts(table_catalog: DataFrame, catalog_columns: DataFrame, out_dir: str, run: str) -> DataFrame:
    """Write one draft document per listed table; returns the draft rows."""
    drafts = draft_documents(table_catalog, catalog_columns)
    files = drafts.select(
        F.concat_ws(
            "/", F.lit(out_dir.rstrip("/")), "database", "table_name",
            F.concat(F.col("table_name"), F.lit(f"_draft_{run}.yaml")),
        ).alias("path"),
        _draft_yaml("database", "table_name", "comment", "columns", "data_types").alias("content"),
    )
    _run(write_files(files))
    return drafts.drop("data_types")
