"""Jobs by name: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet folder per table (``{data_dir}/{name}.parquet``).
Jobs that add to a catalog or a history keep it in ``colscope.session.kept_folder``.
Jobs that write results put them below the session's shared work folder
(``colscope.session.work_dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.operators import analysis, approx, catalog, enrich, metadata, profile, records, replies, sampling, search
from colscope.session import kept_folder, run_folder, run_stamp, work_dir
from colscope.sources.documents import parse_documents
from colscope.sources.tables import read_table, read_tables


def _sources(spark: SparkSession, data_dir: str):
    work_dir(spark)
    return read_tables(spark, data_dir)


def schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each source table in file order, with type and nullability as read."""
    return profile.schema_columns(_sources(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row, null, non-null and distinct counts per source column, with their ratios."""
    return profile.column_stats(_sources(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent non-null values of every source column, as text."""
    return profile.top_values(_sources(spark, data_dir), 50)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent values of every source column with their share of all rows."""
    return profile.value_distribution(_sources(spark, data_dir), 20)


def top_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many top values each column lists and the sum of their rounded shares."""
    return profile.top_value_coverage(_sources(spark, data_dir))


def sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share, distinct count and cardinality per column, counting empty text as null."""
    return profile.sample_stats(_sources(spark, data_dir))


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, date and code detection, mean length and value type per column."""
    return profile.value_patterns(_sources(spark, data_dir))


def example_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short sorted list of each column's distinct values."""
    return profile.example_values(_sources(spark, data_dir))


def infer_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells of each text column read as null, integer, float or text."""
    return profile.infer_value_types(_sources(spark, data_dir))


def quality_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each column good, fair or poor from its null percentage."""
    return profile.quality_grade(_sources(spark, data_dir))


def column_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each column identifier, categorical, status_or_type or unknown."""
    return profile.column_role(_sources(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice per column from its nulls, role and top-value coverage."""
    return profile.recommendations(_sources(spark, data_dir))


def domain_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business area of every declared and source column from keywords in its name."""
    return profile.domain_context(_sources(spark, data_dir), read_table(spark, data_dir, "catalog_columns"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column and write the profile table partitioned by table."""
    from colscope.plans.profiling import write_profile

    return write_profile(spark, _sources(spark, data_dir), run_folder(spark, "profile_columns"))


def value_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short business meaning for each top value of every column."""
    return enrich.value_meanings(_sources(spark, data_dir))


def searchable_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms for each top value: its text, synonyms, variants or tokens."""
    return enrich.value_terms(_sources(spark, data_dir))


def query_ready_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 search terms per column from its most frequent values."""
    return enrich.query_ready_terms(_sources(spark, data_dir))


def business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable business names for every column name of the sources and the catalog."""
    return enrich.business_names(_sources(spark, data_dir), read_table(spark, data_dir, "catalog_columns"))



def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, data_dir, "metadata_docs"))


def _parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed documents for jobs that use them several times."""
    work_dir(spark)
    return _parsed(spark, data_dir).checkpoint()


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of listed tables: first creation, last change, listings, type and comment."""
    return catalog.catalog_tables(read_table(spark, data_dir, "table_catalog"))


def latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently changed table of each database."""
    return catalog.latest_table(read_table(spark, data_dir, "table_catalog"))


def draft_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draft record per listed table with its ordered declared columns."""
    return catalog.draft_metadata(read_table(spark, data_dir, "table_catalog"), read_table(spark, data_dir, "catalog_columns"))


def verify_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the stored catalogs hold each listed table's dataset and column records."""
    return catalog.verify_ingestion(
        read_table(spark, data_dir, "table_catalog"),
        read_table(spark, data_dir, "dataset_records"),
        read_table(spark, data_dir, "column_records"),
    )


def read_metadata_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every document; rejected ones are also written to a reject table."""
    from colscope.plans.catalog_load import read_and_quarantine

    return read_and_quarantine(_parsed(spark, data_dir), f"{run_folder(spark, 'metadata_rejects')}/rejects")


def validate_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight structural checks per metadata document."""
    return metadata.validate_structure(_parsed(spark, data_dir))


def ingest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset records of accepted documents, appended to the dataset catalog."""
    from colscope.plans.catalog_load import append_datasets

    return append_datasets(metadata.ingest_datasets(_parsed(spark, data_dir)), f"{kept_folder(spark, 'catalog')}/datasets")


def ingest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column records of accepted documents with their status; stored ones are appended."""
    from colscope.plans.catalog_load import append_columns

    base = kept_folder(spark, "catalog")
    return append_columns(metadata.ingest_columns(_parsed(spark, data_dir)), f"{base}/columns", f"{base}/column_failures")


def load_metadata_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every document into the catalogs; one outcome row per document."""
    from colscope.plans.catalog_load import load_catalog

    return load_catalog(read_table(spark, data_dir, "metadata_docs"), kept_folder(spark, "catalog"))


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a catalog load with an overall status."""
    return metadata.ingestion_summary(metadata.load_outcomes(_parsed_once(spark, data_dir)))


def ground_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether documented sample values occur in the source tables' data."""
    return metadata.ground_sample_values(_parsed_once(spark, data_dir), _sources(spark, data_dir), SOURCE_QUALIFIED)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undocumented, vanished and retyped columns of documented tables."""
    return metadata.schema_drift(_parsed_once(spark, data_dir), read_table(spark, data_dir, "catalog_columns"))


def undocumented_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tables with no accepted document and no stored dataset record."""
    return metadata.undocumented_tables(
        read_table(spark, data_dir, "table_catalog"), _parsed_once(spark, data_dir), read_table(spark, data_dir, "dataset_records")
    )


def stale_documentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented tables changed after their latest accepted document."""
    return metadata.stale_documentation(read_table(spark, data_dir, "table_catalog"), _parsed(spark, data_dir))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def extract_yaml(spark: SparkSession, data_dir: str) -> DataFrame:
    """The YAML document inside each recorded synthesis reply."""
    return replies.extract_yaml(_replies(spark, data_dir))


def extract_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON review inside each recorded review reply, with fallback statuses."""
    return replies.extract_json(_replies(spark, data_dir))


def refine_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business names from recorded naming replies, falling back to the rule-based name."""
    return replies.refine_names(_replies(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: synthesis outcome, review status and score, and readiness to load."""
    return replies.run_summary(_replies(spark, data_dir))


def write_metadata_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each synthesized document as a file of this run; returns one row per reply."""
    from colscope.plans.exports import export_synthesis

    return export_synthesis(_replies(spark, data_dir), run_folder(spark, "metadata"), run_stamp())


def write_validation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON report per review reply; document names are those of the same run."""
    import datetime as dt

    from colscope.plans.exports import export_reports

    run = run_stamp()
    return export_reports(_replies(spark, data_dir), run_folder(spark, "reports"), run, dt.datetime.now(dt.timezone.utc).isoformat())


def draft_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one draft document per listed table; returns the draft rows."""
    from colscope.plans.exports import export_drafts

    return export_drafts(
        read_table(spark, data_dir, "table_catalog"),
        read_table(spark, data_dir, "catalog_columns"),
        run_folder(spark, "drafts"),
        run_stamp(),
    )


def _search_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "column_records"),
        read_table(spark, data_dir, "dataset_records"),
    )


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest stored column records for every search request."""
    req, cols, _ = _search_inputs(spark, data_dir)
    return search.similar_columns(req, cols)


def similar_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest stored dataset records for every search request."""
    req, _, ds = _search_inputs(spark, data_dir)
    return search.similar_datasets(req, ds)


def pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit counts and status for every search request."""
    req, cols, ds = _search_inputs(spark, data_dir)
    return search.pattern_search(req, cols, ds)


def pattern_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct business names and semantic types among each request's column hits."""
    req, cols, _ = _search_inputs(spark, data_dir)
    return search.pattern_insights(req, search.similar_columns(req, cols))


def consistency_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naming and description guidance per request from its hits."""
    req, cols, ds = _search_inputs(spark, data_dir)
    return search.consistency_guidance(req, *search.hits_asked_for(req, cols, ds))


def catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored catalog holds data and usable vectors."""
    _, cols, ds = _search_inputs(spark, data_dir)
    return search.catalog_status(ds, cols)


def embed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every record and request; vectors are written beside the catalog records."""
    from colscope.plans.catalog_search import write_embeddings

    req, cols, ds = _search_inputs(spark, data_dir)
    return write_embeddings(search.embed_metadata(ds, cols, req), run_folder(spark, "embeddings"))


def catalog_search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer search requests by their text instead of their stored vectors."""
    req, cols, ds = _search_inputs(spark, data_dir)
    return search.search_by_text(req, cols, ds)


def review_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review final documents offline and write one JSON report per document."""
    from colscope.plans.review import review_and_report

    return review_and_report(_parsed(spark, data_dir), run_folder(spark, "reviews"))


def primary_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source columns whose values are never null and never repeated."""
    return analysis.primary_key_candidates(_sources(spark, data_dir))


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of moves whose values all occur in a unique column of branches."""
    return analysis.foreign_key_candidates(_sources(spark, data_dir), "moves", "branches")


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric measure columns of moves."""
    return analysis.column_correlations(read_table(spark, data_dir, "moves"))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly row counts and shares per timestamp column of moves."""
    return analysis.seasonality_profile(read_table(spark, data_dir, "moves"))


def geographic_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean price, mean crew size and branches per origin state."""
    return analysis.geographic_variation(read_table(spark, data_dir, "moves"))


def duplicate_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records stored more than once, with the copy to keep."""
    return records.duplicate_catalog_records(read_table(spark, data_dir, "dataset_records"), read_table(spark, data_dir, "column_records"))


def upsert_column_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored records into current catalogs (columns by table and name, datasets by table)."""
    from colscope.plans.catalog_load import merge_current

    return merge_current(
        read_table(spark, data_dir, "column_records"), read_table(spark, data_dir, "dataset_records"), kept_folder(spark, "current")
    )


def business_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names documented with more than one business name."""
    return records.business_name_conflicts(read_table(spark, data_dir, "column_records"))


def analytics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which analysis areas each cataloged table's columns support."""
    return records.analytics_coverage(read_table(spark, data_dir, "column_records"))


def discovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source table's columns grouped into business areas with profile figures."""
    return enrich.discovery_report(_sources(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small random sample of moves with the first five rows marked as preview."""
    return sampling.sample_rows(read_table(spark, data_dir, "moves"))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source column described from a sample, with whole-table top values and terms."""
    from colscope.plans.describe import describe_tables

    work_dir(spark)
    return describe_tables(_sources(spark, data_dir))


def approx_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column counts with sketched distinct counts, for very large tables."""
    return approx.approx_column_stats(_sources(spark, data_dir))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent values per column from a mergeable sketch, for very large tables."""
    return approx.approx_top_values(_sources(spark, data_dir))


def column_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored column records grouped by transitively near-identical vectors."""
    work_dir(spark)
    return search.column_similarity_groups(read_table(spark, data_dir, "column_records"))


def approx_similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate column search probing the nearest pivot cells of each request."""
    req, cols, _ = _search_inputs(spark, data_dir)
    return search.approx_similar_columns(req, cols)


def semantic_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed records, keep the model, and write predictions for declared columns."""
    from colscope.plans.classification import train_and_predict

    return train_and_predict(
        read_table(spark, data_dir, "column_records"), read_table(spark, data_dir, "catalog_columns"), run_folder(spark, "semantic_types")
    )


def stream_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents into the catalogs; returns the outcome rows."""
    from colscope.streaming.catalog_stream import stream_catalog_load as run

    base = kept_folder(spark, "catalog")
    return run(spark, f"{data_dir}/metadata_docs.parquet", base, f"{base}/stream_checkpoint")


def stream_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer search requests as a stream against the stored catalogs."""
    from colscope.streaming.search_stream import stream_pattern_search as run

    base = kept_folder(spark, "stream_search")
    return run(
        spark,
        f"{data_dir}/search_requests.parquet",
        read_table(spark, data_dir, "column_records"),
        read_table(spark, data_dir, "dataset_records"),
        f"{base}/out",
        f"{base}/checkpoint",
    )


def stream_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep column counts of moves current as a stream; returns the final statistics."""
    from colscope.streaming.stats_stream import stream_column_stats as run

    checkpoint = f"{run_folder(spark, 'stream_stats')}/checkpoint"
    return run(spark, f"{data_dir}/moves.parquet", "moves", f"{checkpoint}/counts", checkpoint)


# Qualified catalog names of the source tables.
SOURCE_QUALIFIED = {"moves": "ops.moves", "branches": "ops.branches"}


def synthesize_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based business metadata for each source table and its columns."""
    from colscope.plans.generate import synthesize

    docs = synthesize(
        _sources(spark, data_dir), SOURCE_QUALIFIED, read_table(spark, data_dir, "table_catalog"),
        read_table(spark, data_dir, "column_records"),
    )
    return docs.select(
        "table_name",
        F.col("qualified").alias("qualified_name"),
        "dataset.description",
        F.col("dataset.answerableQuestions").alias("answerable_questions"),
        F.col("dataset.llmHints").alias("llm_hints"),
        F.col("dataset.dataOwner").alias("data_owner"),
        F.col("dataset.sourceSystem").alias("source_system"),
        "columns",
        "yaml_text",
    )


def generate_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft, profile, search, synthesize, review and write metadata for the source tables."""
    from colscope.plans.generate import generate_metadata as run

    return run(
        _sources(spark, data_dir), SOURCE_QUALIFIED, read_table(spark, data_dir, "table_catalog"),
        read_table(spark, data_dir, "column_records"), run_folder(spark, "generated"), run_stamp(),
    )


def find_column_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented columns whose names and types the undocumented ones should follow."""
    return search.column_precedents(read_table(spark, data_dir, "catalog_columns"), read_table(spark, data_dir, "column_records"))


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored column catalog up to date with the metadata documents."""
    from colscope.plans.refresh import refresh_catalog as run

    return run(_parsed(spark, data_dir), read_table(spark, data_dir, "column_records"), kept_folder(spark, "refreshed"))


def column_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completeness and cardinality of every column of moves, kept in a history table."""
    from colscope.plans.profile_history import keep_runs, monthly_profile, read_history

    history = f"{kept_folder(spark, 'profile_history')}/runs"
    keep_runs(monthly_profile(read_table(spark, data_dir, "moves"), "moves", "loaded_at"), history)
    return read_history(spark.read.parquet(history))


# The sales tables, documented by name.
SALES_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")


def document_chosen_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document the sales tables from their data and return their records in the column catalog."""
    from colscope.plans.document_tables import document_tables

    base = run_folder(spark, "chosen_tables")
    names = [f"ops.{name}" for name in SALES_TABLES]
    records, statuses = document_tables(
        spark, names, lambda name: read_table(spark, data_dir, name.removeprefix("ops.")), kept_folder(spark, "catalog"), f"{base}/documents", run_stamp()
    )
    statuses.write.parquet(f"{base}/statuses")
    return records.select(
        "parent_table", "column_name", "athena_data_type", "description", "business_name", "semantic_type",
        "sql_usage_pattern", "sample_values", "foreign_key_info", "is_primary_key",
    )


def table_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that link the source and sales tables; each table's document records its foreign keys."""
    from colscope.plans.generate import document_links

    work_dir(spark)
    tables = read_tables(spark, data_dir, (*SOURCE_QUALIFIED, *SALES_TABLES))
    return document_links(tables, {name: f"ops.{name}" for name in tables}, run_folder(spark, "linked_documents"), run_stamp())


def name_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A business name for every declared column, from recorded replies where they are usable."""
    return replies.name_columns(read_table(spark, data_dir, "catalog_columns"), _replies(spark, data_dir))


def recent_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the moves that arrived in the 28 days up to each day, from figures kept per day."""
    from colscope.plans.daily_profile import keep_days, recent_profile

    return recent_profile(keep_days(read_table(spark, data_dir, "moves"), "loaded_at", kept_folder(spark, "daily_figures")))


def tables_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables to query for every search request, with matching and available columns."""
    req, cols, ds = _search_inputs(spark, data_dir)
    return search.tables_for_requests(search.similar_columns(req, cols), search.similar_datasets(req, ds), cols)


def business_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per business term of the current column records."""
    stored = read_table(spark, data_dir, "column_records")
    return records.business_glossary(records.upsert_column_records(stored))


def repair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every metadata document so that it loads in full; repaired ones are written as new files."""
    from colscope.plans.document_upkeep import repair_documents as run

    work_dir(spark)
    return run(read_table(spark, data_dir, "metadata_docs"), run_folder(spark, "repaired_documents"))


def update_table_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the documents of all tables in line with their declared columns."""
    from colscope.plans.document_upkeep import update_documents

    docs, columns = read_table(spark, data_dir, "metadata_docs"), read_table(spark, data_dir, "catalog_columns")
    return update_documents(docs, _parsed_once(spark, data_dir), columns, run_folder(spark, "updated_documents"), run_stamp())
