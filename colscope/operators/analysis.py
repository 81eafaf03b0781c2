"""Table analyses: key candidates, correlations, seasonality and geographic variation.

Key candidates reuse the value counts of ``operators.profile``; the other
analyses are single-pass aggregates over the source table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.extract import strip_ws
from colscope.functions.text import ratio_half_up, timestamp_text
from colscope.operators.profile import KEY, Tables, _spark, column_stats, value_counts

_NESTED = (T.ArrayType, T.StructType, T.MapType)
_MEASURES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def primary_key_candidates(tables: Tables, counts: DataFrame | None = None) -> DataFrame:
    """Columns whose values are never null and never repeated."""
    counts = counts if counts is not None else value_counts(tables)
    flat = [(n, f.name) for n, df in tables.items() for f in df.schema.fields if not isinstance(f.dataType, _NESTED)]
    wanted = F.broadcast(_spark(tables).createDataFrame(flat, "table_name string, column_name string"))
    stats = column_stats(tables, counts).join(wanted, KEY, "left_semi")
    repeated = (
        counts.where(F.col("value").isNotNull() & (F.col("frequency") > 1))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("repeated_values"))
    )
    return stats.join(repeated, KEY, "left").select(
        *KEY,
        "row_count",
        "null_count",
        "distinct_count",
        F.coalesce(F.col("repeated_values"), F.lit(0)).cast("long").alias("repeated_values"),
        ((F.col("row_count") > 0) & (F.col("null_count") == 0) & (F.col("distinct_count") == F.col("row_count"))).alias(
            "candidate"
        ),
    )


def foreign_key_candidates(tables: Tables, child: str, parent: str, counts: DataFrame | None = None) -> DataFrame:
    """Columns of ``child`` whose values all occur in a unique column of ``parent`` of the same type."""
    counts = counts if counts is not None else value_counts(tables)
    spark = _spark(tables)
    pk = primary_key_candidates({parent: tables[parent]}).where("candidate").select(F.col("column_name").alias("parent_column"))
    types_c = [(f.name, f.dataType.simpleString()) for f in tables[child].schema.fields if not isinstance(f.dataType, _NESTED)]
    types_p = [(f.name, f.dataType.simpleString()) for f in tables[parent].schema.fields if not isinstance(f.dataType, _NESTED)]
    pairs = [(c, p) for c, tc in types_c for p, tp in types_p if tc == tp]
    pair_df = spark.createDataFrame(pairs, "child_column string, parent_column string").join(pk, "parent_column", "left_semi")
    child_vals = counts.where(F.col("table_name") == child).select(
        F.col("column_name").alias("child_column"), "value", "frequency"
    )
    parent_vals = counts.where((F.col("table_name") == parent) & F.col("value").isNotNull()).select(
        F.col("column_name").alias("parent_column"), "value", F.lit(True).alias("found")
    )
    joined = (
        child_vals.join(F.broadcast(pair_df), "child_column")
        .join(parent_vals, ["parent_column", "value"], "left")
    )
    agg = joined.groupBy("child_column", "parent_column").agg(
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("child_distinct"),
        F.count(F.when(F.col("value").isNotNull() & F.col("found"), 1)).alias("matched"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("frequency"))), F.lit(0)).alias("child_null_rows"),
    )
    out = pair_df.join(agg, ["child_column", "parent_column"], "left")
    cd = F.coalesce(F.col("child_distinct"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("matched"), F.lit(0)).cast("long")
    return out.select(
        "child_column",
        "parent_column",
        cd.alias("child_distinct"),
        m.alias("matched"),
        ratio_half_up(m, cd, 4).alias("inclusion"),
        F.coalesce(F.col("child_null_rows"), F.lit(0)).cast("long").alias("child_null_rows"),
        ((m == cd) & (cd > 0)).alias("candidate"),
    )


def measure_columns(df: DataFrame) -> list[str]:
    """Integer and double columns whose names do not end in ``_id``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _MEASURES) and not f.name.endswith("_id")]


def column_correlations(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every pair of measure columns, in one pass over the table."""
    columns = sorted(columns or measure_columns(df))
    aggs, pairs = [], []
    for i, (a, b) in enumerate(combinations(columns, 2)):
        x, y = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        xs, ys = F.when(ok, x), F.when(ok, y)
        aggs += [
            F.count(F.when(ok, 1)).alias(f"n{i}"),
            F.corr(xs, ys).alias(f"r{i}"),
            F.var_pop(xs).alias(f"vx{i}"),
            F.var_pop(ys).alias(f"vy{i}"),
        ]
        pairs.append((i, a, b))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.col(f"n{i}").cast("long").alias("n"),
            F.when(
                (F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0), F.col(f"r{i}")
            ).alias("correlation"),
        )
        for i, a, b in pairs
    ]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def seasonality_profile(df: DataFrame) -> DataFrame:
    """Monthly row counts and shares per timestamp column (UTC months)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    months = df.select(*[F.substring(timestamp_text(F.col(c)), 1, 7).alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "month"
    )
    counts = months.where(F.col("month").isNotNull()).groupBy("column_name", "month").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("total"))
    return counts.join(totals, "column_name").select(
        "column_name", "month", F.col("rows").cast("long"), ratio_half_up(F.col("rows"), F.col("total"), 4).alias("share")
    )


def geographic_variation(df: DataFrame, state: str = "origin_state") -> DataFrame:
    """Per origin state: volume, mean price, mean crew size and distinct branches."""
    s = F.upper(strip_ws(F.col(state)))
    price = F.col("total_price")
    return (
        df.select(F.when(s != "", s).alias("state"), "total_price", "crew_size", "branch_id")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.when(~F.isnan(price), price)).alias("mean_total_price"),
            F.avg("crew_size").alias("mean_crew_size"),
            F.countDistinct("branch_id").alias("branches"),
        )
        .select("state", F.col("rows").cast("long"), "mean_total_price", "mean_crew_size", F.col("branches").cast("long"))
    )


# DuckDB SQL stating the analyses of moves, used to test them.
GEOGRAPHIC_VARIATION_SQL = """
SELECT nullif(upper(regexp_replace(origin_state, '^\\s+|\\s+$', '', 'g')), '') AS state,
       count(*) AS rows,
       avg(total_price) FILTER (WHERE NOT isnan(total_price)) AS mean_total_price,
       avg(crew_size) AS mean_crew_size,
       count(DISTINCT branch_id) AS branches
FROM moves
GROUP BY 1
"""

SEASONALITY_PROFILE_SQL = """
WITH cells AS (
  SELECT 'booked_at' AS column_name, strftime(timezone('UTC', booked_at), '%Y-%m') AS month FROM moves WHERE booked_at IS NOT NULL
  UNION ALL SELECT 'updated_at', strftime(timezone('UTC', updated_at), '%Y-%m') FROM moves WHERE updated_at IS NOT NULL
  UNION ALL SELECT 'loaded_at', strftime(timezone('UTC', loaded_at), '%Y-%m') FROM moves WHERE loaded_at IS NOT NULL
), counts AS (
  SELECT column_name, month, count(*) AS rows FROM cells GROUP BY 1, 2
)
SELECT column_name, month, rows,
       ((rows * 20000 + sum(rows) OVER (PARTITION BY column_name)) // (2 * sum(rows) OVER (PARTITION BY column_name))) / 10000.0 AS share
FROM counts
"""

COLUMN_CORRELATIONS_SQL = """
WITH pairs AS (
  SELECT 'crew_cost' AS a, 'crew_size' AS b, crew_cost::DOUBLE AS x, crew_size::DOUBLE AS y FROM moves
  UNION ALL SELECT 'crew_cost', 'crew_totalHrs', crew_cost, crew_totalHrs FROM moves
  UNION ALL SELECT 'crew_cost', 'total_price', crew_cost, total_price FROM moves
  UNION ALL SELECT 'crew_size', 'crew_totalHrs', crew_size, crew_totalHrs FROM moves
  UNION ALL SELECT 'crew_size', 'total_price', crew_size, total_price FROM moves
  UNION ALL SELECT 'crew_totalHrs', 'total_price', crew_totalHrs, total_price FROM moves
), ok AS (
  SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
)
SELECT p.a AS column_a, p.b AS column_b, count(o.x) AS n,
       CASE WHEN count(o.x) >= 2 AND var_pop(o.x) > 0 AND var_pop(o.y) > 0 THEN corr(o.x, o.y) END AS correlation
FROM (SELECT DISTINCT a, b FROM pairs) p LEFT JOIN ok o ON o.a = p.a AND o.b = p.b
GROUP BY p.a, p.b
"""
