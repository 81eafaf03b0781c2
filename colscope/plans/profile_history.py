"""Keep the profile figures of a table for every month, and show how they drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.text import ratio_half_up, text_columns, timestamp_text
from colscope.sources.tables import read_if_exists


def monthly_profile(df: DataFrame, table_name: str, arrived: str) -> DataFrame:
    """Row, null and distinct counts per column at the end of every month (UTC) of ``arrived``.

    A month covers all rows up to its end.  A value counts from the month in which it first
    arrives, so the table is shuffled once however many months there are.
    """
    month = F.substring(timestamp_text(F.col(arrived)), 1, 7).alias("run_month")
    names = [f"`{c}`" for c in df.columns]
    rows = df.where(F.col(arrived).isNotNull())
    first_seen = rows.select(month, *text_columns(df)).unpivot(["run_month"], names, "column_name", "value")
    first_seen = first_seen.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.min("run_month").alias("run_month"))
    new_values = first_seen.groupBy("column_name", "run_month").agg(F.count("*").alias("new_values"))
    filled = rows.groupBy(month).agg(F.count("*").alias("#rows"), *[F.count(name).alias(c) for name, c in zip(names, df.columns)])
    filled = filled.unpivot(["run_month", "#rows"], names, "column_name", "filled").withColumnRenamed("#rows", "new_rows")

    span = rows.agg(F.min(arrived).alias("first"), F.max(arrived).alias("last"))
    start = lambda end: F.to_date(F.concat(F.substring(timestamp_text(F.col(end)), 1, 7), F.lit("-01")))
    months = span.select(F.explode(F.sequence(start("first"), start("last"), F.expr("interval 1 month"))).alias("day"))
    grid = months.select(
        F.substring(F.col("day").cast("string"), 1, 7).alias("run_month"),
        F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"),
    )
    so_far = Window.partitionBy("column_name").orderBy("run_month")
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far)
    key = ["column_name", "run_month"]
    counts = grid.join(filled, key, "left").join(new_values, key, "left").select(
        *key, total("new_rows").alias("row_count"), total("filled").alias("filled"), total("new_values").alias("distinct_count")
    )
    nulls = F.col("row_count") - F.col("filled")
    return counts.select(
        F.lit(table_name).alias("table_name"),
        *key,
        "row_count",
        nulls.alias("null_count"),
        "distinct_count",
        ratio_half_up(nulls, F.col("row_count"), 2, scale=100).alias("null_percentage"),
        ratio_half_up(F.col("distinct_count"), F.col("filled"), 4).alias("cardinality_ratio"),
    )


def _valid(history: DataFrame) -> DataFrame:
    """The latest figures of every run."""
    run = ["table_name", "run_month"]
    latest = history.groupBy(run).agg(F.max("recorded_at").alias("recorded_at"))
    return history.join(latest, [*run, "recorded_at"])


def keep_runs(figures: DataFrame, history: str) -> None:
    """Add the figures of one or more runs to the table at ``history``; they replace earlier ones of the same runs.

    Runs whose figures haven't changed since are not stored again.
    """
    known = read_if_exists(figures.sparkSession, history)
    if known is not None:
        figures = figures.checkpoint()
        changed = figures.exceptAll(_valid(known).select(figures.columns)).select("table_name", "run_month").distinct()
        figures = figures.join(changed, ["table_name", "run_month"], "left_semi").select(figures.columns)
    figures.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(history)


def read_history(history: DataFrame) -> DataFrame:
    """The valid figures of every run, with their change since the run before."""
    before = Window.partitionBy("table_name", "column_name").orderBy("run_month")
    change = lambda c, places: F.round(F.col(c) - F.lag(c).over(before), places)
    return _valid(history).select(
        "table_name", "column_name", "run_month", "row_count", "null_count", "distinct_count", "null_percentage", "cardinality_ratio",
        change("null_percentage", 2).alias("null_percentage_change"),
        change("cardinality_ratio", 4).alias("cardinality_change"),
    )
