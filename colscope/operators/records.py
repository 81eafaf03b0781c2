"""Stored catalog records: copies, current versions, naming conflicts and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions.extract import strip_ws
from colscope.functions.text import ratio_half_up

SEMANTIC_FLAGS = {
    "operational": "operational_metric",
    "financial": "financial_amount",
    "geographic": "geographic_identifier",
    "customer": "customer_attribute",
    "service": "service_classification",
}


def _content_key(df: DataFrame, skip: set[str]) -> F.Column:
    fields = [c for c in df.columns if c not in skip]
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"}), 256)


def duplicate_records(records: DataFrame, kind: str, table_col: str) -> DataFrame:
    """Groups of records equal in every field but id, vector and load time, with the one to keep."""
    keyed = records.withColumn("_key", _content_key(records, {"object_id", "embedding", "ingested_at"}))
    groups = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("ingested_at", "object_id")).alias("keep"),
        F.collect_list("object_id").alias("ids"),
        F.first(table_col).alias("table"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.lit(kind).alias("kind"),
        F.col("keep.object_id").alias("keep_object_id"),
        F.array_sort(F.array_remove("ids", F.col("keep.object_id"))).alias("duplicate_object_ids"),
        F.col("copies").cast("int"),
        "table",
    )


def duplicate_catalog_records(dataset_records: DataFrame, column_records: DataFrame) -> DataFrame:
    return duplicate_records(dataset_records, "dataset", "athena_table_name").unionByName(
        duplicate_records(column_records, "column", "parent_table")
    )


def latest_versions(records: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the record with the greatest ingested_at (ties to the greater id).

    Records that were merged before bring the ``versions`` and ``first_ingested_at`` they
    stand for; other records count as one version.
    """
    if "versions" not in records.columns:
        records = records.withColumns({"versions": F.lit(1), "first_ingested_at": F.col("ingested_at")})
    pick = F.max(F.struct("ingested_at", "object_id", *[F.col(f).alias(f) for f in fields if f not in ("ingested_at", "object_id")]))
    agg = records.groupBy(*keys).agg(
        pick.alias("cur"), F.sum("versions").alias("versions"), F.min("first_ingested_at").alias("first_ingested_at")
    )
    return agg.select(*keys, *[F.col(f"cur.{f}").alias(f) for f in fields], F.col("versions").cast("long"), "first_ingested_at")


def upsert_column_records(column_records: DataFrame) -> DataFrame:
    """Current column record per (parent_table, column_name)."""
    return latest_versions(
        column_records,
        ["parent_table", "column_name"],
        ["object_id", "business_name", "semantic_type", "description", "ingested_at"],
    )


def business_glossary(current: DataFrame) -> DataFrame:
    """One entry per business term of the ``current`` column records (see ``upsert_column_records``).

    Spellings that differ in case and white space only are one term, shown as most records spell it.
    ``agreement`` is the share of its records that have its ``semantic_type``, and ``description`` is the latest one that isn't blank.
    """
    spelling = strip_ws(F.regexp_replace("business_name", r"(?U)\s+", " "))
    named = current.withColumns({"term": spelling, "key": F.lower(spelling)}).where(F.col("key") != "")

    def most_frequent(name: str) -> DataFrame:
        counted = named.groupBy("key", name).agg(F.count("*").alias("n"))
        best = counted.groupBy("key").agg(F.min(F.struct(-F.col("n"), name)).alias("best"))
        return best.select("key", F.col(f"best.{name}").alias(name), (-F.col("best.col1")).alias(f"{name}_records"))

    latest = F.max(F.when(strip_ws(F.col("description")) != "", F.struct("ingested_at", "object_id", "description")))
    entries = named.groupBy("key").agg(
        latest["description"].alias("description"),
        F.array_sort(F.collect_set("column_name")).alias("columns"),
        F.array_sort(F.collect_set("parent_table")).alias("tables"),
        F.count("*").alias("records"),
    )
    return entries.join(most_frequent("term"), "key").join(most_frequent("semantic_type"), "key").select(
        "key", "term", "semantic_type", ratio_half_up(F.col("semantic_type_records"), F.col("records"), 4).alias("agreement"),
        "description", "columns", "tables", "records",
    )


def business_name_conflicts(column_records: DataFrame) -> DataFrame:
    """Column names documented with more than one business name."""
    keyed = column_records.withColumn("column_key", F.lower(strip_ws(F.col("column_name"))))
    agg = keyed.groupBy("column_key").agg(
        F.array_sort(F.collect_set("business_name")).alias("business_names"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("parent_table").alias("tables"),
    )
    return agg.where(F.size("business_names") >= 2).select(
        "column_key", "business_names", F.col("records").cast("long"), F.col("tables").cast("long")
    )


def analytics_coverage(column_records: DataFrame) -> DataFrame:
    """Which analysis areas each cataloged table's stored columns support."""
    flags = [F.max(F.col("semantic_type") == t).alias(name) for name, t in SEMANTIC_FLAGS.items()]
    agg = column_records.groupBy("parent_table").agg(*flags, F.count(F.lit(1)).alias("columns"))
    areas = sum(F.col(n).cast("int") for n in SEMANTIC_FLAGS)
    return agg.select(
        "parent_table",
        *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in SEMANTIC_FLAGS],
        F.col("columns").cast("long"),
        areas.cast("int").alias("areas"),
    )


# DuckDB SQL stating the record jobs over the same tables, used to test them.
ANALYTICS_COVERAGE_SQL = """
SELECT parent_table,
       bool_or(semantic_type = 'operational_metric') AS operational,
       bool_or(semantic_type = 'financial_amount') AS financial,
       bool_or(semantic_type = 'geographic_identifier') AS geographic,
       bool_or(semantic_type = 'customer_attribute') AS customer,
       bool_or(semantic_type = 'service_classification') AS service,
       count(*) AS columns,
       CAST(bool_or(semantic_type = 'operational_metric') AS INTEGER) + CAST(bool_or(semantic_type = 'financial_amount') AS INTEGER)
         + CAST(bool_or(semantic_type = 'geographic_identifier') AS INTEGER) + CAST(bool_or(semantic_type = 'customer_attribute') AS INTEGER)
         + CAST(bool_or(semantic_type = 'service_classification') AS INTEGER) AS areas
FROM column_records
GROUP BY parent_table
"""

BUSINESS_NAME_CONFLICTS_SQL = """
SELECT lower(regexp_replace(column_name, '^\\s+|\\s+$', '', 'g')) AS column_key,
       list_sort(list(DISTINCT business_name)) AS business_names,
       count(*) AS records,
       count(DISTINCT parent_table) AS tables
FROM column_records
GROUP BY 1
HAVING count(DISTINCT business_name) >= 2
"""

UPSERT_COLUMN_RECORDS_SQL = """
SELECT parent_table, column_name,
       arg_max(object_id, (ingested_at, object_id)) AS object_id,
       arg_max(business_name, (ingested_at, object_id)) AS business_name,
       arg_max(semantic_type, (ingested_at, object_id)) AS semantic_type,
       arg_max(description, (ingested_at, object_id)) AS description,
       max(ingested_at) AS ingested_at,
       count(*) AS versions,
       min(ingested_at) AS first_ingested_at
FROM column_records
GROUP BY parent_table, column_name
"""

DUPLICATE_CATALOG_RECORDS_SQL = """
WITH d AS (
  SELECT 'dataset' AS kind, count(*) AS copies, arg_min(object_id, (ingested_at, object_id)) AS keep_object_id,
         list(object_id) AS ids, min(athena_table_name) AS "table"
  FROM dataset_records
  GROUP BY table_name, athena_table_name, description, answerable_questions, llm_hints, data_owner, source_system
  HAVING count(*) >= 2
), c AS (
  SELECT 'column' AS kind, count(*) AS copies, arg_min(object_id, (ingested_at, object_id)) AS keep_object_id,
         list(object_id) AS ids, min(parent_table) AS "table"
  FROM column_records
  GROUP BY column_name, athena_data_type, parent_table, description, business_name, semantic_type, sql_usage_pattern,
           sample_values, foreign_key_info, is_primary_key, data_classification
  HAVING count(*) >= 2
)
SELECT kind, keep_object_id, list_sort(list_filter(ids, lambda x: x <> keep_object_id)) AS duplicate_object_ids,
       CAST(copies AS INTEGER) AS copies, "table"
FROM (SELECT * FROM d UNION ALL SELECT * FROM c)
"""
