"""Prepare a text corpus for training: a fixed sequence of stages over the documents table.

Each stage is a function of ``(spark, docs, data_dir)``.  It works on all rows that
the stage before it kept; results are written as Parquet and read again in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colscope.llm import stages
from colscope.session import run_folder
from colscope.sources.tables import read_table

STAGES = [
    ("toxicity", stages.without_toxic_documents),
    ("line dedup", stages.without_repeated_lines),
    ("near-dedup", stages.without_near_duplicates),
    ("decontamination", stages.without_benchmark_passages),
    ("mixing", stages.mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last stage's rows."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
