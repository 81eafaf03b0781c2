"""Describe every column of the source tables from a sample plus whole-table enrichment.

Sample figures (null share, distinct count, value type, examples) come from a
capped row sample; top values, meanings and search terms come from the whole
table's value counts, so the description never depends on a sample for the
values it documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.operators.enrich import enriched_values, query_ready_terms
from colscope.operators.profile import KEY, Tables, example_values, sample_stats, schema_columns, value_counts, value_patterns
from colscope.operators.sampling import sample_rows


def describe_tables(tables: Tables, fraction: float = 0.05, cap: int = 100, seed: int = 42, k: int = 50) -> DataFrame:
    samples = {name: sample_rows(df, fraction, cap, seed).drop("is_preview") for name, df in tables.items()}
    samples = {name: df.checkpoint() for name, df in samples.items()}
    s_counts = value_counts(samples)
    s_stats = sample_stats(samples, s_counts)
    s_patterns = value_patterns(samples, s_counts)
    s_examples = example_values(samples, s_counts)
    enriched = enriched_values(tables, k)
    tops = enriched.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("rank", "value", "frequency", "meaning", "terms"))).alias("ranked")
    )
    terms = query_ready_terms(tables, enriched=enriched)
    out = (
        F.broadcast(schema_columns(tables))
        .join(s_stats, KEY, "left")
        .join(s_patterns, KEY, "left")
        .join(s_examples.select(*KEY, F.col("examples")), KEY, "left")
        .join(tops, KEY, "left")
        .join(terms, KEY, "left")
    )
    has = F.coalesce(F.col("total_rows"), F.lit(0)) > 0
    top_type = "array<struct<value:string,frequency:bigint,meaning:string,terms:array<string>>>"
    top_values = F.coalesce(
        F.transform(
            "ranked",
            lambda s: F.struct(
                s["value"].alias("value"), s["frequency"].alias("frequency"), s["meaning"].alias("meaning"), s["terms"].alias("terms")
            ),
        ),
        F.array().cast(top_type),
    )
    return out.select(
        *KEY,
        F.col("ordinal_position").cast("int").alias("ordinal"),
        "data_type",
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("int").alias("sample_rows"),
        F.when(has, F.col("null_percentage")).alias("null_percentage"),
        F.when(has, F.col("distinct_values")).cast("long").alias("distinct_count"),
        F.when(has, F.col("value_type")).alias("value_type"),
        F.when(has, F.col("examples")).alias("example_values"),
        top_values.alias("top_values"),
        F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("query_terms"),
        F.when(has, "success").otherwise("schema_only").alias("status"),
    )
