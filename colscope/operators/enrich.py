"""Enrich profiled values: meanings, search terms, query terms and business names.

Every operator works on the ranked ``top_values`` of ``operators.profile`` (a
bounded number of rows per column), so enrichment never touches source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions.meanings import clean_terms, kind_of, query_phrases, searchable_terms, value_meaning
from colscope.functions.naming import business_name
from colscope.operators.profile import KEY, Tables, _spark, schema_columns, top_values


def column_kinds(tables: Tables) -> DataFrame:
    """``(table_name, column_name, kind)``: how each column's values are labelled."""
    rows = [(name, f.name, kind_of(f.dataType)) for name, df in tables.items() for f in df.schema.fields]
    return _spark(tables).createDataFrame(rows, "table_name string, column_name string, kind string")


def enriched_values(tables: Tables, k: int = 50, tops: DataFrame | None = None) -> DataFrame:
    """Top values with their meaning and search terms."""
    tops = tops if tops is not None else top_values(tables, k)
    kinds = F.broadcast(column_kinds(tables))
    return tops.join(kinds, KEY).select(
        *KEY,
        "rank",
        "value",
        "frequency",
        value_meaning(F.col("table_name"), F.col("column_name"), F.col("value"), F.col("kind")).alias("meaning"),
        searchable_terms(F.col("column_name"), F.col("value")).alias("terms"),
    )


def value_meanings(tables: Tables, k: int = 50) -> DataFrame:
    """Meaning of each top value of every column."""
    return enriched_values(tables, k).select(*KEY, "value", "meaning")


def value_terms(tables: Tables, k: int = 50) -> DataFrame:
    """Search terms of each top value of every column."""
    return enriched_values(tables, k).select(*KEY, "value", "terms")


def query_ready_terms(tables: Tables, top: int = 10, limit: int = 20, enriched: DataFrame | None = None) -> DataFrame:
    """Up to ``limit`` search terms per column from its ``top`` most frequent values."""
    enriched = enriched if enriched is not None else enriched_values(tables)
    per_column = (
        enriched.where(F.col("rank") <= top)
        .groupBy(*KEY)
        .agg(F.flatten(F.collect_list(F.concat(F.col("terms"), F.array(F.col("meaning"))))).alias("raw"))
    )
    cols = F.broadcast(schema_columns(tables).select(*KEY, "ordinal_position"))
    out = cols.join(per_column, KEY, "left")
    raw = F.concat(F.coalesce(F.col("raw"), F.array().cast("array<string>")), query_phrases(F.col("column_name")))
    return out.select(*KEY, clean_terms(raw, limit).alias("terms"))


def business_names(tables: Tables, catalog_columns: DataFrame | None = None) -> DataFrame:
    """Readable business name of every distinct column name of the sources and the catalog."""
    names = schema_columns(tables).select("column_name")
    if catalog_columns is not None:
        names = catalog_columns.select("column_name").unionByName(names)
    return names.distinct().select("column_name", business_name(F.col("column_name")).alias("business_name"))


# Business areas of discovery, in the order the name rules are tried.
AREA_OF_CONTEXT = {
    "crew_operations": "operational_metric",
    "financial_metrics": "financial_amount",
    "geographic_operations": "geographic_identifier",
    "workflow_tracking": "workflow_status",
}
SERVICE_WORDS = ["tier", "service", "type", "priority"]
CUSTOMER_WORDS = ["cust", "segment"]


def area_expr(column_name: F.Column) -> F.Column:
    """Business area of a column by name rules (the six semantic types, else general)."""
    from functools import reduce

    from colscope.operators.profile import domain_expr

    ctx = domain_expr(column_name)
    lowered = F.lower(column_name)

    def any_of(words: list[str]) -> F.Column:
        return reduce(lambda a, b: a | b, [lowered.contains(w) for w in words])

    out = F.when(F.lit(False), F.lit(None))
    for context, area in AREA_OF_CONTEXT.items():
        out = out.when(ctx == context, F.lit(area))
    return out.when(any_of(SERVICE_WORDS), "service_classification").when(any_of(CUSTOMER_WORDS), "customer_attribute").otherwise(
        "general"
    )


def discovery_report(tables: Tables, stats: DataFrame | None = None) -> DataFrame:
    """Columns of each table grouped into business areas, with profile figures."""
    from colscope.operators.profile import column_stats, role_expr

    stats = stats if stats is not None else column_stats(tables)
    cols = F.broadcast(schema_columns(tables).select(*KEY, "ordinal_position"))
    rows = stats.join(cols, KEY).select(
        *KEY,
        "ordinal_position",
        "null_percentage",
        area_expr(F.col("column_name")).alias("area"),
        role_expr(F.col("non_null_count"), F.col("cardinality_ratio"), F.col("distinct_count")).alias("role"),
    )
    agg = rows.groupBy("table_name", "area").agg(
        F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("cols"),
        F.round(F.avg("null_percentage"), 2).alias("mean_null_percentage"),
        F.count(F.when(F.col("role") == "identifier", 1)).alias("identifiers"),
    )
    names = F.transform("cols", lambda c: c["column_name"])
    return agg.select(
        "table_name",
        "area",
        names.alias("columns"),
        F.size(names).cast("int").alias("column_count"),
        "mean_null_percentage",
        F.col("identifiers").cast("int"),
    )
