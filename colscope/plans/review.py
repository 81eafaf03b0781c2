"""Offline review of final metadata documents, with one JSON report per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.operators.metadata import review_documents
from colscope.session import run_stamp
from colscope.sources.sinks import write_files

REVIEW_COLUMNS = [
    "doc_id", "yaml_valid", "required_present", "json_valid", "samples_listed",
    "score", "validation_status", "next_action", "ready",
]


def review_and_report(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Review every final document and write its report beside the others of this run."""
    reviews = review_documents(parsed).checkpoint()
    run = run_stamp()
    name = F.regexp_extract("doc_id", r"([^/]*)$", 1)
    body = F.to_json(
        F.struct(
            F.col("athena_table_name").alias("table_name"),
            F.lit(run).alias("timestamp"),
            name.alias("yaml_file"),
            F.struct(*REVIEW_COLUMNS[1:]).alias("validation"),
        ),
        {"ignoreNullFields": "false"},
    )
    files = reviews.select(
        F.concat_ws("/", F.lit(out_dir.rstrip("/")), F.concat(F.regexp_replace(name, r"\.ya?ml$", ""), F.lit("_review.json"))).alias("path"),
        body.alias("content"),
    )
    write_files(files).agg(F.count(F.lit(1))).collect()
    return reviews.select(*REVIEW_COLUMNS)
