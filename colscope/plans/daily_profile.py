"""Profile what arrived in any recent period from figures kept per day.

Every day's rows are read once.  What is kept of them, counts and a sketch of the distinct
values per column, can be added up over any days, so a growing table isn't read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.text import ratio_half_up, text_columns
from colscope.sources.tables import read_if_exists

#: Log2 of the sketch size: distinct counts are off by 1.2% on average.
SKETCH_SIZE = 13
_DAY_US = 86_400_000_000


def _day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / _DAY_US).cast("int"))


def daily_figures(df: DataFrame, arrived: str) -> DataFrame:
    """``(day, column_name, row_count, null_count, sketch)`` per UTC day of ``arrived`` and column of ``df``.

    Values are told apart by their text.  Rows without a time of arrival belong to no day.
    """
    rows = df.where(F.col(f"`{arrived}`").isNotNull())
    texts = rows.select(_day(F.col(f"`{arrived}`")).alias("#day"), *text_columns(df))
    figures = []
    for i, name in enumerate(df.columns):
        value = F.col(f"`{name}`")
        # Hashed first: the sketch leaves out empty texts.
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_SIZE)
        figures += [F.count(value).alias(f"filled{i}"), sketch.alias(f"sketch{i}")]
    wide = texts.groupBy("#day").agg(F.count(F.lit(1)).alias("#rows"), *figures)
    columns = [
        F.struct(
            F.lit(name).alias("column_name"), F.col("#rows").alias("row_count"),
            (F.col("#rows") - F.col(f"filled{i}")).alias("null_count"), F.col(f"sketch{i}").alias("sketch"),
        )
        for i, name in enumerate(df.columns)
    ]
    return wide.select(F.col("#day").alias("day"), F.inline(F.array(*columns)))


def _outside(time: Column, days: list[dt.date]) -> Column:
    """Whether a timestamp lies on none of ``days``, as ranges that a file scan can skip by."""
    keep = F.lit(True)
    numbers = sorted({(day - dt.date(1970, 1, 1)).days for day in days})
    start = None
    for i, number in enumerate(numbers):
        start = number if start is None else start
        if i + 1 == len(numbers) or numbers[i + 1] != number + 1:
            first, end = (F.timestamp_micros(F.lit(n * _DAY_US)) for n in (start, number + 1))
            keep, start = keep & ((time < first) | (time >= end)), None
    return keep


def keep_days(df: DataFrame, arrived: str, store: str) -> DataFrame:
    """Add the figures of all days that the table at ``store`` lacks, and return the whole table.

    Only rows of those days are read.  A day is final once it is kept, so run this after its last row has arrived.
    """
    known = read_if_exists(df.sparkSession, store)
    days = [] if known is None else [r["day"] for r in known.select("day").distinct().collect()]
    daily_figures(df.where(_outside(F.col(f"`{arrived}`"), days)), arrived).write.mode("append").parquet(store)
    return df.sparkSession.read.parquet(store)


def recent_profile(figures: DataFrame, days: int = 28) -> DataFrame:
    """The profile of each column over the ``days`` days up to every day from the first to the last kept one.

    Counts are exact and ``distinct_count`` is estimated.  Days without arrivals have a row too.
    """
    span = figures.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    grid = figures.select("column_name").distinct().join(F.broadcast(calendar))
    # A window holds one sketch per day of one column, however many rows arrived.
    period = Window.partitionBy("column_name").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    total = grid.join(figures, ["day", "column_name"], "left").select(
        "day",
        "column_name",
        *[F.coalesce(F.sum(c).over(period), F.lit(0)).alias(c) for c in ("row_count", "null_count")],
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period)).alias("estimate"),
    )
    return total.select(
        "day", "column_name", "row_count", "null_count",
        ratio_half_up(F.col("null_count"), F.col("row_count"), 2, scale=100).alias("null_percentage"),
        F.least(F.coalesce("estimate", F.lit(0)), F.col("row_count") - F.col("null_count")).alias("distinct_count"),
    )
