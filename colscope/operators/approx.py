"""Approximate profiles for very large tables, built on mergeable sketches.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and frequent
values use the frequent-items sketch behind SQL ``approx_top_k``.  Both are
aggregate functions with map-side partial states, so no value is shuffled:
each task ships one small sketch per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.text import ratio_half_up
from colscope.operators.profile import KEY, Tables, _with_schema, cells, schema_columns

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch; its error is about 3.5 / this of the rows.
TRACKED_ITEMS = 16384


def approx_column_stats(tables: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row and null counts with sketched distinct counts, per column."""
    agg = cells(tables).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"),
        F.approx_count_distinct("value", rsd).alias("distinct_estimate"),
    )
    out = _with_schema(schema_columns(tables), agg)
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    nulls = F.coalesce(F.col("null_count"), F.lit(0)).cast("long")
    non_null = rows - nulls
    distinct = F.least(F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("long"), non_null)
    return out.select(
        *KEY,
        rows.alias("row_count"),
        nulls.alias("null_count"),
        non_null.alias("non_null_count"),
        distinct.alias("distinct_count"),
        ratio_half_up(nulls, rows, 2, scale=100).alias("null_percentage"),
        ratio_half_up(non_null, rows, 4).alias("non_null_ratio"),
        ratio_half_up(distinct, non_null, 4).alias("cardinality_ratio"),
    )


def approx_top_values(tables: Tables, min_share: float = 0.0075, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Frequent values per column with sketched counts, kept from ``min_share`` of the rows.

    With the sketch error far below 0.25% of the rows, a share threshold of
    0.75% keeps every value held by at least 1% of rows and drops every value
    held by under 0.5%.  All values above the share are listed; there can't be more than its inverse.
    """
    c = cells(tables)
    k = int(1 / min_share) + 1
    sketch = F.expr(f"approx_top_k(value, {k}, {tracked}) FILTER (WHERE value IS NOT NULL)")
    agg = c.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), sketch.alias("items"))
    items = agg.select(*KEY, "rows", F.explode("items").alias("it")).select(
        *KEY, "rows", F.col("it.item").alias("value"), F.col("it.count").alias("est_frequency")
    )
    kept = items.where(F.col("value").isNotNull() & (F.col("est_frequency") >= F.col("rows") * F.lit(min_share)))
    w = Window.partitionBy(*KEY).orderBy(F.col("est_frequency").desc(), F.col("value").asc())
    return kept.select(*KEY, F.row_number().over(w).cast("int").alias("rank"), "value", F.col("est_frequency").cast("long"))
