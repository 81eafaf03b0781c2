"""Corpus jobs by name: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.llm import (
    decontamination, filter_audit, language_model, licenses, line_dedup, mixing, neighbours, passage_dedup, personal_data, simhash,
    toxicity, warc,
)
from colscope.session import run_folder, work_dir
from colscope.sources.tables import read_table


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its position in a mix of the sources at tempered weights."""
    work_dir(spark)
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items."""
    work_dir(spark)
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near-duplicates that it belongs to."""
    work_dir(spark)
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence phrases and notices found in its text."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return found.withColumns(joined)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder, read them back, and return a row per record."""
    pages = read_table(spark, data_dir, "pages")
    folder = run_folder(spark, "warc")
    warc.write_archives(pages, f"{folder}/archives").write.parquet(f"{folder}/written")
    chunks = warc.read_chunks(spark.read.parquet(f"{folder}/written"), pages.schema["page_id"].dataType.simpleString())
    return chunks.where("last").select(
        "page_id",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the other documents are held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train_on(docs, labels.where(~held_out))
    return toxicity.with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model learned from four fifths of them; the others are held out."""
    work_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = language_model.LanguageModel(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    work_dir(spark)
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line."""
    work_dir(spark)
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place of every passage that stands in several places of the documents."""
    work_dir(spark)
    return passage_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove of the documents in every order, per language."""
    counts = filter_audit.failure_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit_filters(counts)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, personal data found by patterns, counted by kind, and all places of personal data."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.personal_data(docs, personal_data.learn(docs))
    patterns = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str):
        return F.size(F.filter(patterns, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(personal_data.span_list(patterns), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )
