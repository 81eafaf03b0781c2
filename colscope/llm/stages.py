"""Stages of the corpus pipeline: ``(spark, docs, data_dir)`` to the documents that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.llm import decontamination, line_dedup, mixing, simhash, toxicity
from colscope.session import work_dir
from colscope.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more."""
    model = toxicity.train_on(docs, read_table(spark, data_dir, "labels"))
    name = "toxicity" + "_" * max(map(len, docs.columns))  # longer than any column, so none is replaced
    return toxicity.with_scores(docs, model, name).where(F.col(name) < 0.7).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line from the texts."""
    work_dir(spark)
    return line_dedup.remove_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    work_dir(spark)
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    work_dir(spark)
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its position in the mix of sources."""
    work_dir(spark)
    return mixing.mix_sources(docs)
