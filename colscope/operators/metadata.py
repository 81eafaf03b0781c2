"""Metadata documents: acceptance, structural checks, catalog records and load outcomes.

Input is the parsed document table of ``sources.documents.parse_documents``.
Catalog records get a content-derived ``object_id`` (SHA-256 of the record's
fields as JSON), so "equal in all fields" is a grouping key, a second load is
an anti-join, and reruns never store a record twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.operators.profile import Tables, cells

# Defaults for missing or null fields of dataset and column records.
DATASET_DEFAULTS = {
    "table_name": "",
    "athena_table_name": "",
    "description": "",
    "answerable_questions": "[]",
    "llm_hints": "{}",
    "data_owner": "Engineering Team",
    "source_system": "AWS Glue Catalog",
}
COLUMN_DEFAULTS = {
    "column_name": "",
    "athena_data_type": "string",
    "parent_table": "",
    "description": "",
    "business_name": "",
    "semantic_type": "general",
    "sql_usage_pattern": "",
    "foreign_key_info": "{}",
    "data_classification": "Internal",
}

DATASET_SOURCE = {
    "table_name": "tableName",
    "athena_table_name": "athenaTableName",
    "description": "description",
    "answerable_questions": "answerableQuestions",
    "llm_hints": "llmHints",
    "data_owner": "dataOwner",
    "source_system": "sourceSystem",
}
COLUMN_SOURCE = {
    "column_name": "columnName",
    "athena_data_type": "athenaDataType",
    "parent_table": "parentAthenaTableName",
    "description": "description",
    "business_name": "businessName",
    "semantic_type": "semanticType",
    "sql_usage_pattern": "sqlUsagePattern",
    "foreign_key_info": "foreignKeyInfo",
    "data_classification": "dataClassification",
}

DATASET_RECORD_FIELDS = list(DATASET_DEFAULTS)
COLUMN_RECORD_FIELDS = [
    "column_name",
    "athena_data_type",
    "parent_table",
    "description",
    "business_name",
    "semantic_type",
    "sql_usage_pattern",
    "sample_values",
    "foreign_key_info",
    "is_primary_key",
    "data_classification",
]


def _is_text(field: Column) -> Column:
    return field["kind"] == "str"


def _is_structured(field: Column) -> Column:
    return field["kind"].isin("list", "map")


def _present(field: Column) -> Column:
    return ~field["kind"].isin("missing", "null")


def _non_empty(field: Column) -> Column:
    return field["text"].isNotNull() & (field["text"] != "")


def _json_text(field: Column, kind: str) -> Column:
    return _is_text(field) & (field["json"] == kind)


def record_id(fields: list[str]) -> Column:
    """Content-derived id: SHA-256 of the record's fields as JSON."""
    return F.sha2(F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}), 256)


def read_metadata_docs(parsed: DataFrame) -> DataFrame:
    """One row per document: accepted or the first reason it is rejected, and key fields."""
    ok = F.col("error").isNull()
    ds = F.col("dataset")
    return parsed.select(
        "doc_id",
        ok.alias("accepted"),
        "error",
        F.when(ok, ds["tableName"]["text"]).alias("table_name"),
        F.when(ok, ds["athenaTableName"]["text"]).alias("athena_table_name"),
        F.when(ok, F.coalesce(F.size("entries"), F.lit(0))).cast("int").alias("column_count"),
        F.when(ok, _is_text(ds["answerableQuestions"]) & (ds["answerableQuestions"]["json"] != "invalid")).alias(
            "questions_json"
        ),
        F.when(ok, _is_text(ds["llmHints"]) & (ds["llmHints"]["json"] != "invalid")).alias("hints_json"),
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Rejected documents with their error, for the reject table."""
    return parsed.where(F.col("error").isNotNull()).select("doc_id", "error", "written_at")


def _entries_forall(pred) -> Column:
    return F.coalesce(F.forall("entries", pred), F.lit(True))


def validate_structure(parsed: DataFrame) -> DataFrame:
    """Eight structural verdicts per document and how many passed."""
    ds = F.col("dataset")
    valid = F.col("yaml_valid")
    ds_ok = valid & F.col("has_dataset") & F.coalesce(ds["is_mapping"], F.lit(False))
    cols_ok = valid & F.col("columns_is_list")
    required = (
        ds_ok
        & cols_ok
        & _non_empty(ds["tableName"])
        & _non_empty(ds["athenaTableName"])
        & _non_empty(ds["description"])
        & _entries_forall(lambda e: e["is_mapping"] & _non_empty(e["columnName"]) & _non_empty(e["athenaDataType"]))
    )
    fk = cols_ok & _entries_forall(lambda e: ~_present(e["foreignKeyInfo"]) | _json_text(e["foreignKeyInfo"], "object"))
    samples = cols_ok & _entries_forall(lambda e: ~_present(e["sampleValues"]) | (e["sampleValues"]["kind"] == "list"))
    checks = {
        "yaml_valid": valid,
        "has_dataset": valid & F.col("has_dataset"),
        "has_columns": valid & F.col("has_columns"),
        "required_fields": required,
        "questions_json": ds_ok & _json_text(ds["answerableQuestions"], "array"),
        "hints_json": ds_ok & _json_text(ds["llmHints"], "object"),
        "foreign_keys_json": fk,
        "samples_are_lists": samples,
    }
    cols = [F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()]
    out = parsed.select("doc_id", *cols)
    return out.withColumn("passed", sum(F.col(n).cast("int") for n in checks).cast("int"))


def review_documents(parsed: DataFrame) -> DataFrame:
    """Offline review of final documents: four structural checks, a score and a verdict."""
    ds = F.col("dataset")
    valid = F.col("yaml_valid")
    ds_map = F.coalesce(ds["is_mapping"], F.lit(False))
    required = (
        valid
        & ds_map
        & _non_empty(ds["tableName"])
        & _non_empty(ds["description"])
        & F.col("columns_is_list")
        & (F.coalesce(F.size("entries"), F.lit(0)) > 0)
        & _entries_forall(lambda e: e["is_mapping"] & _non_empty(e["columnName"]))
    )
    json_ok = (
        valid
        & ds_map
        & _json_text(ds["answerableQuestions"], "array")
        & _json_text(ds["llmHints"], "object")
        & _entries_forall(lambda e: ~_present(e["foreignKeyInfo"]) | _json_text(e["foreignKeyInfo"], "object"))
    )
    samples = valid & _entries_forall(lambda e: ~_present(e["sampleValues"]) | (e["sampleValues"]["kind"] == "list"))
    checks = {"yaml_valid": valid, "required_present": required, "json_valid": json_ok, "samples_listed": samples}
    out = parsed.where(F.col("doc_id").contains("_enhanced_")).select(
        "doc_id", "written_at", F.col("dataset.athenaTableName.text").alias("athena_table_name"),
        *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()]
    )
    passed = sum(F.col(n).cast("int") for n in checks)
    approved = passed == len(checks)
    return out.select(
        "doc_id",
        *checks,
        (F.lit(10.0) * passed / F.lit(float(len(checks)))).alias("score"),
        F.when(approved, "APPROVED").otherwise("REJECTED").alias("validation_status"),
        F.when(approved, "ingest").otherwise("revise").alias("next_action"),
        approved.alias("ready"),
        "athena_table_name",
        "written_at",
    )


def text_or_default(field: Column, default: str) -> Column:
    return F.when(_present(field), field["text"]).otherwise(F.lit(default))


def dataset_candidates(parsed: DataFrame) -> DataFrame:
    """The dataset record of every accepted document, with defaults and JSON warnings."""
    ds = F.col("dataset")
    fields = {
        name: text_or_default(ds[DATASET_SOURCE[name]], default) for name, default in DATASET_DEFAULTS.items()
    }
    failed = _is_structured(ds["answerableQuestions"]) | _is_structured(ds["llmHints"])
    rows = parsed.where(F.col("error").isNull()).select(
        "doc_id", "written_at", *[c.alias(n) for n, c in fields.items()], failed.alias("failed"),
        F.when(_present(ds["answerableQuestions"]), ds["answerableQuestions"]["json"]).otherwise("array").alias("q_json"),
        F.when(_present(ds["llmHints"]), ds["llmHints"]["json"]).otherwise("object").alias("h_json"),
    )
    return rows.select(
        "doc_id",
        "written_at",
        *DATASET_RECORD_FIELDS,
        "failed",
        (F.col("q_json").isNull() | (F.col("q_json") == "invalid")).alias("questions_warning"),
        (F.col("h_json").isNull() | (F.col("h_json") == "invalid")).alias("hints_warning"),
        record_id(DATASET_RECORD_FIELDS).alias("object_id"),
    )


def _first_seen(rows: DataFrame, order: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Mark the first row of each ``object_id`` by ``order`` as ``first``.

    The first key per id is a grouped ``min`` (partial aggregation absorbs a
    hot record stored many times), joined back on the id.  ``stored`` lists
    records already in the catalog with the document that stored them
    (``object_id, doc_id``); a record stored by another document is never
    first again, one stored by the same document (a replayed load) still is.
    """
    firsts = rows.groupBy("object_id").agg(F.min(F.struct(*order)).alias("first_key"))
    out = rows.join(firsts, "object_id").withColumn("first", F.struct(*order) == F.col("first_key")).drop("first_key")
    if stored is None:
        return out
    prior = stored.select("object_id", F.col("doc_id").alias("_creator")).dropDuplicates(["object_id"])
    own = F.col("_creator").isNull() | (F.col("_creator") == F.col("doc_id"))
    return out.join(prior, "object_id", "left").withColumn("first", F.col("first") & own).drop("_creator")


def ingest_datasets(parsed: DataFrame) -> DataFrame:
    """Distinct dataset records of accepted documents, with their first document."""
    cand = dataset_candidates(parsed).where(~F.col("failed"))
    first = cand.groupBy("object_id").agg(F.min(F.struct("written_at", "doc_id")).alias("first"))
    return (
        cand.dropDuplicates(["object_id"])
        .join(first, "object_id")
        .select(
            *DATASET_RECORD_FIELDS,
            "questions_warning",
            "hints_warning",
            F.col("first.doc_id").alias("first_doc_id"),
            "object_id",
        )
    )


def column_candidates(parsed: DataFrame) -> DataFrame:
    """One row per Column entry of accepted documents, with defaults, repairs and status."""
    entries = parsed.where(F.col("error").isNull() & F.col("columns_is_list")).select(
        "doc_id", "written_at", F.explode("entries").alias("e")
    )
    e = F.col("e")
    fk = e["foreignKeyInfo"]
    fk_text = F.when(~_present(fk), F.lit("{}")).when(
        _is_text(fk) & (fk["json"] == "invalid"), F.lit("{}")
    ).otherwise(fk["text"])
    samples = e["sampleValues"]
    sample_values = F.coalesce(samples["items"], F.array().cast("array<string>"))
    pk = e["isPrimaryKey"]
    is_pk = F.when(_present(pk), F.lower(pk["text"]).isin("true", "yes", "on")).otherwise(F.lit(False))
    fields = {
        name: (fk_text if name == "foreign_key_info" else text_or_default(e[COLUMN_SOURCE[name]], default))
        for name, default in COLUMN_DEFAULTS.items()
    }
    failed = ~e["is_mapping"] | _is_structured(fk)
    rows = entries.select(
        "doc_id",
        "written_at",
        e["position"].alias("position"),
        F.when(e["is_mapping"], e["columnName"]["text"]).alias("raw_column_name"),
        *[c.alias(n) for n, c in fields.items()],
        sample_values.alias("sample_values"),
        is_pk.alias("is_primary_key"),
        failed.alias("failed"),
    )
    return rows.withColumn("object_id", F.when(~F.col("failed"), record_id(COLUMN_RECORD_FIELDS)))


def ingest_columns(parsed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every Column entry with its record and status: stored, duplicate or failed."""
    cand = column_candidates(parsed)
    good = _first_seen(cand.where(~F.col("failed")), ["written_at", "doc_id", "position"], stored)
    bad = cand.where(F.col("failed")).withColumn("first", F.lit(False))
    rows = good.unionByName(bad)
    status = F.when(F.col("failed"), "failed").when(F.col("first"), "stored").otherwise("duplicate")

    def keep(c: str) -> Column:
        return F.when(~F.col("failed"), F.col(c))

    return rows.select(
        "doc_id",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("failed"), F.col("raw_column_name")).otherwise(F.col("column_name")).alias("column_name"),
        *[keep(c).alias(c) for c in COLUMN_RECORD_FIELDS if c != "column_name"],
        status.alias("status"),
        "object_id",
        "written_at",
    ).select(
        "doc_id", "position", "column_name", "athena_data_type", "parent_table", "description", "business_name",
        "semantic_type", "sql_usage_pattern", "sample_values", "foreign_key_info", "is_primary_key",
        "data_classification", "status", "object_id", "written_at",
    )


def load_outcomes(
    parsed: DataFrame, stored_datasets: DataFrame | None = None, columns: DataFrame | None = None
) -> DataFrame:
    """Outcome of loading every document: what it created, what failed, and its status.

    ``stored_datasets`` is the catalog as it was before this load (``object_id,
    doc_id``); records it already holds count as neither created nor failed.  ``columns`` is the
    result of ``ingest_columns`` if it is there already.
    """
    ds = _first_seen(dataset_candidates(parsed).where(~F.col("failed")), ["written_at", "doc_id"], stored_datasets)
    ds_flags = ds.select("doc_id", F.col("first").alias("dataset_created"))
    ds_failed = dataset_candidates(parsed).where(F.col("failed")).select("doc_id", F.lit(True).alias("dataset_failed"))
    cols = (
        (columns if columns is not None else ingest_columns(parsed))
        .groupBy("doc_id")
        .agg(
            F.count(F.when(F.col("status") == "stored", 1)).alias("columns_created"),
            F.count(F.when(F.col("status") == "failed", 1)).alias("columns_failed"),
        )
    )
    out = (
        parsed.select("doc_id", "error")
        .join(ds_flags, "doc_id", "left")
        .join(ds_failed, "doc_id", "left")
        .join(cols, "doc_id", "left")
    )
    rejected = F.col("error").isNotNull()
    created_ds = F.coalesce(F.col("dataset_created"), F.lit(False))
    c_created = F.coalesce(F.col("columns_created"), F.lit(0)).cast("int")
    c_failed = F.coalesce(F.col("columns_failed"), F.lit(0)).cast("int")
    total = created_ds.cast("int") + c_created
    any_failed = F.coalesce(F.col("dataset_failed"), F.lit(False)) | (c_failed > 0)
    status = (
        F.when(rejected, "rejected")
        .when((total == 0) & any_failed, "failed")
        .when(any_failed, "partial_success")
        .otherwise("success")
    )
    return out.select(
        "doc_id",
        status.alias("status"),
        (created_ds & ~rejected).alias("dataset_created"),
        F.when(rejected, 0).otherwise(c_created).cast("int").alias("columns_created"),
        F.when(rejected, 0).otherwise(c_failed).cast("int").alias("columns_failed"),
        F.when(rejected, 0).otherwise(total).cast("int").alias("total_created"),
    )


def ingestion_summary(outcomes: DataFrame) -> DataFrame:
    """One row totalling a load, with an overall status derived from the counts."""
    s = F.col("status")
    agg = outcomes.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(s == "rejected", 1)).alias("rejected"),
        F.count(F.when(s == "success", 1)).alias("succeeded"),
        F.count(F.when(s == "partial_success", 1)).alias("partial"),
        F.count(F.when(s == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("dataset_created"), 1)).alias("datasets_created"),
        F.coalesce(F.sum("columns_created"), F.lit(0)).cast("long").alias("columns_created"),
        F.coalesce(F.sum("columns_failed"), F.lit(0)).cast("long").alias("columns_failed"),
        F.coalesce(F.sum("total_created"), F.lit(0)).cast("long").alias("total_created"),
    )
    status = (
        F.when((F.col("columns_failed") == 0) & (F.col("failed") == 0), "success")
        .when((F.col("total_created") == 0) & ((F.col("failed") > 0) | (F.col("columns_failed") > 0)), "failed")
        .otherwise("partial_success")
    )
    return agg.select(*[F.col(c).cast("long") for c in agg.columns], status.alias("status"))


def accepted_documents(parsed: DataFrame) -> DataFrame:
    """Accepted documents with the qualified table name they document."""
    return parsed.where(F.col("error").isNull()).select(
        "doc_id", "written_at", F.col("dataset.athenaTableName.text").alias("athena_table_name"), "entries"
    )


def latest_accepted(parsed: DataFrame) -> DataFrame:
    """The latest accepted document per qualified table name (by written_at, then doc_id)."""
    acc = accepted_documents(parsed).where(F.col("athena_table_name").isNotNull())
    pick = acc.groupBy("athena_table_name").agg(F.max(F.struct("written_at", "doc_id")).alias("k"))
    return acc.join(pick, "athena_table_name").where(
        (F.col("written_at") == F.col("k.written_at")) & (F.col("doc_id") == F.col("k.doc_id"))
    ).drop("k")


#: Documented samples up to this many bytes are sent to every task that scans the tables.
BROADCAST_BYTES = 64 << 20


def ground_sample_values(parsed: DataFrame, tables: Tables, qualified: dict[str, str]) -> DataFrame:
    """Check documented sample values against every value of the documented column.

    ``qualified`` maps the names of ``tables`` to those in documents.  Only documented columns are
    read, and a cell is dropped where it is read unless some document lists its value, so what is
    shuffled grows with the samples, not with the tables.
    """
    spark = parsed.sparkSession
    names = spark.createDataFrame([(full, name) for name, full in qualified.items()], "parent_table string, table_name string")
    known = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    key = ["table_name", "column_name", "sample_value"]
    entries = accepted_documents(parsed).select("doc_id", F.explode("entries").alias("e"))
    samples = (
        entries.where(F.col("e.is_mapping") & (F.col("e.sampleValues.kind") == "list"))
        .select(
            "doc_id",
            F.col("e.parentAthenaTableName.text").alias("parent_table"),
            F.col("e.columnName.text").alias("column_name"),
            F.explode("e.sampleValues.items").alias("sample_value"),
        )
        .join(F.broadcast(names), "parent_table")
        .join(F.broadcast(known), ["table_name", "column_name"], "left_semi")
        .dropDuplicates(["doc_id", "column_name", "sample_value"])
        .checkpoint()
    )
    wanted = samples.select(key).distinct()
    columns = {(r["table_name"], r["column_name"]) for r in samples.select("table_name", "column_name").distinct().collect()}
    read = {t: df.select(*[f"`{c}`" for c in df.columns if (t, c) in columns]) for t, df in tables.items()}
    read = {t: df for t, df in read.items() if df.columns}
    if not read:
        return samples.select("doc_id", "parent_table", "column_name", "sample_value", F.lit(False).alias("grounded"))
    size = wanted.agg(F.sum(F.octet_length("sample_value") + 64)).first()[0]
    found = cells(read).withColumnRenamed("value", "sample_value")
    found = found.join(F.broadcast(wanted) if size <= BROADCAST_BYTES else wanted, key, "left_semi").distinct()
    return samples.join(found.withColumn("hit", F.lit(True)), key, "left").select(
        "doc_id", "parent_table", "column_name", "sample_value", F.coalesce(F.col("hit"), F.lit(False)).alias("grounded")
    )


def schema_drift(parsed: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Undocumented, vanished and retyped columns of each documented table's latest document."""
    declared = catalog_columns.select(
        "database", "table_name", "column_name", "data_type",
        F.concat_ws(".", "database", "table_name").alias("athena_table_name"),
    )
    tables = declared.select("database", "table_name", "athena_table_name").distinct()
    latest = latest_accepted(parsed).join(tables, "athena_table_name")
    documented = latest.select(
        "database", "table_name", "doc_id", F.explode("entries").alias("e")
    ).where(F.col("e.is_mapping") & F.col("e.columnName.text").isNotNull()).select(
        "database", "table_name", "doc_id",
        F.col("e.columnName.text").alias("column_name"),
        F.when(F.col("e.athenaDataType.kind").isin("missing", "null"), F.lit(None)).otherwise(
            F.col("e.athenaDataType.text")
        ).alias("documented_type"),
    )
    doc_cols = documented.groupBy("database", "table_name", "column_name").agg(
        F.min("documented_type").alias("documented_type"),
        F.collect_set(F.lower(F.trim("documented_type"))).alias("doc_types"),
        F.first("doc_id").alias("doc_id"),
    )
    decl_cols = declared.join(latest.select("database", "table_name", "doc_id"), ["database", "table_name"]).groupBy(
        "database", "table_name", "column_name"
    ).agg(
        F.min("data_type").alias("declared_type"),
        F.collect_set(F.lower(F.trim("data_type"))).alias("decl_types"),
        F.first("doc_id").alias("decl_doc_id"),
    )
    both = decl_cols.join(doc_cols, ["database", "table_name", "column_name"], "full")
    drift = (
        F.when(F.col("doc_types").isNull(), "undocumented")
        .when(F.col("decl_types").isNull(), "not_in_schema")
        .when(F.size(F.array_intersect("doc_types", "decl_types")) == 0, "type_mismatch")
    )
    return both.select(
        "database", "table_name", "column_name", drift.alias("drift"),
        F.coalesce("doc_id", "decl_doc_id").alias("doc_id"), "declared_type", "documented_type",
    ).where(F.col("drift").isNotNull())


def undocumented_tables(table_catalog: DataFrame, parsed: DataFrame, dataset_records: DataFrame) -> DataFrame:
    """Listed tables with no accepted document and no stored dataset record."""
    tables = table_catalog.select("database", "table_name").distinct().withColumn(
        "qualified", F.concat_ws(".", "database", "table_name")
    )
    documented = accepted_documents(parsed).select(F.col("athena_table_name").alias("qualified"))
    stored = dataset_records.select(F.col("athena_table_name").alias("qualified"))
    missing = tables.join(documented.unionByName(stored).distinct(), "qualified", "left_anti")
    # Documents are filed as metadata/{database}/{table}/{file}; the folder names the table.
    folders = parsed.select(
        F.regexp_extract("doc_id", r"^metadata/(.*)/[^/]*$", 1).alias("folder"),
        F.col("doc_id").contains("_draft_").alias("is_draft"),
        F.col("error").isNotNull().alias("is_rejected"),
    ).where(F.col("folder") != "").groupBy("folder").agg(
        F.max("is_draft").alias("has_draft"), F.max("is_rejected").alias("has_rejected")
    )
    return missing.withColumn("folder", F.concat_ws("/", "database", "table_name")).join(folders, "folder", "left").select(
        "database", "table_name",
        F.coalesce(F.col("has_draft"), F.lit(False)).alias("has_draft"),
        F.coalesce(F.col("has_rejected"), F.lit(False)).alias("has_rejected"),
    )


def stale_documentation(table_catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """Documented tables changed after their latest accepted document was written."""
    listings = table_catalog.groupBy("database", "table_name").agg(
        F.max(F.coalesce("update_time", "create_time")).alias("last_change")
    ).withColumn("athena_table_name", F.concat_ws(".", "database", "table_name"))
    docs = accepted_documents(parsed).groupBy("athena_table_name").agg(F.max("written_at").alias("last_documented"))
    lag_us = F.unix_micros("last_change") - F.unix_micros("last_documented")
    day = F.lit(86_400_000_000)
    lag_days = F.when(lag_us >= 0, F.call_function("div", lag_us, day)).otherwise(
        -F.call_function("div", -lag_us, day)
    )
    return listings.join(docs, "athena_table_name").select(
        "database", "table_name", "last_change", "last_documented",
        (F.col("last_change") > F.col("last_documented")).alias("stale"),
        lag_days.cast("long").alias("lag_days"),
    )
