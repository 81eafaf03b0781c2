"""Column profiling of many source tables in one pass.

All profiles start from ``value_counts``: every column of every table rendered
as text (``functions.text.value_text``), unpivoted to ``(table_name,
column_name, value)`` and counted.  The count is a hash aggregate with a map-side
partial step, so a hot value (a third of the rows holding one ``branch_id`` or a
null ``notes``) collapses to one row per map task before the shuffle.  Per-column
figures are small aggregates of ``value_counts``; per-column top-k uses
``row_number`` filters, which Spark plans as a partial ``WindowGroupLimit``
before the exchange, so no task ever holds a whole column.

Tables are passed as a ``{name: DataFrame}`` mapping; the schema dimension comes
from the DataFrames' schemas and is one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.text import cell_type, ratio_half_up, text_columns

Tables = Mapping[str, DataFrame]

KEY = ["table_name", "column_name"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _spark(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def schema_columns(tables: Tables) -> DataFrame:
    """One row per top-level column of each table, as read from its files."""
    rows = []
    for name, df in tables.items():
        for pos, f in enumerate(df.schema.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString().lower(), "YES" if f.nullable else "NO", None, None, False))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("ordinal_position", T.IntegerType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("is_nullable", T.StringType(), False),
            T.StructField("column_default", T.StringType(), True),
            T.StructField("column_comment", T.StringType(), True),
            T.StructField("is_partition_key", T.BooleanType(), False),
        ]
    )
    return _spark(tables).createDataFrame(rows, schema)


def cells(tables: Tables) -> DataFrame:
    """``(table_name, column_name, value)`` for every cell of every table, value as text."""
    parts = []
    for name, df in tables.items():
        names = [f"`{c}`" for c in df.columns]
        wide = df.select(*text_columns(df))
        long = wide.unpivot([], names, "column_name", "value")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "value"))
    return _union(parts)


def value_counts(tables: Tables) -> DataFrame:
    """Frequency of every text value (null included) of every column."""
    return cells(tables).groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("frequency"))


#: Longer values are counted by their first characters and a digest.
HEAD_CHARS = 64
#: Ranked long values up to this number are looked up in one pass that shuffles only them.
BROADCAST_VALUES = 100_000


def _shortened(value: Column) -> Column:
    """A text that is equal for equal values only, and at most twice ``HEAD_CHARS`` long."""
    digest = F.sha2(value, 256)
    return F.when(F.char_length(value) > HEAD_CHARS, F.concat(F.left(value, F.lit(HEAD_CHARS)), F.lit("\0"), digest)).otherwise(value)


def short_value_counts(tables: Tables) -> DataFrame:
    """Like ``value_counts``, but with long values shortened, so that long texts are never shuffled."""
    short = cells(tables).withColumn("value", _shortened(F.col("value")))
    return short.groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("frequency"))


def most_frequent_values(tables: Tables, k: int, counts: DataFrame | None = None) -> DataFrame:
    """``ranked_values`` of whole tables; the text of long values is fetched only for those that rank.

    Values are ranked by frequency and their first characters.  Long ones that tie in both all stay
    until their texts decide.
    """
    counts = counts if counts is not None else short_value_counts(tables)
    value = F.col("value")
    first = Window.partitionBy(*KEY).orderBy(value.isNull(), F.col("frequency").desc(), F.left(value, F.lit(HEAD_CHARS)))
    found = counts.withColumn("rank", F.rank().over(first)).where((F.col("rank") <= k) & value.isNotNull()).drop("rank").checkpoint()
    key = [*KEY, "short"]
    wanted = found.where(F.char_length(value) > HEAD_CHARS).select(*KEY, value.alias("short"))
    columns = wanted.groupBy(*KEY).count().collect()
    if columns:
        named = {(r["table_name"], r["column_name"]) for r in columns}
        read = {t: df.select(*[f"`{c}`" for c in df.columns if (t, c) in named]) for t, df in tables.items()}
        long = cells({t: df for t, df in read.items() if df.columns}).where(F.char_length(value) > HEAD_CHARS)
        if sum(r["count"] for r in columns) <= BROADCAST_VALUES:
            wanted = F.broadcast(wanted)
        texts = long.withColumn("short", _shortened(value)).join(wanted, key, "left_semi").groupBy(*key).agg(F.min("value").alias("text"))
        found = found.withColumnRenamed("value", "short").join(texts, key, "left").select(*KEY, F.coalesce("text", "short").alias("value"), "frequency")
    return ranked_values(found, k)


def _with_schema(schema: DataFrame, stats: DataFrame) -> DataFrame:
    """Keep one row per declared column even when its table has no rows."""
    return F.broadcast(schema.select(*KEY, "ordinal_position")).join(stats, KEY, "left")


def column_stats(tables: Tables, counts: DataFrame | None = None) -> DataFrame:
    """Exact row, null, non-null and distinct counts per column with their ratios."""
    counts = counts if counts is not None else short_value_counts(tables)
    agg = counts.groupBy(*KEY).agg(
        F.sum("frequency").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("frequency")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    out = _with_schema(schema_columns(tables), agg)
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    nulls = F.coalesce(F.col("null_count"), F.lit(0)).cast("long")
    non_null = rows - nulls
    return out.select(
        *KEY,
        rows.alias("row_count"),
        nulls.alias("null_count"),
        non_null.alias("non_null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        ratio_half_up(nulls, rows, 2, scale=100).alias("null_percentage"),
        ratio_half_up(non_null, rows, 4).alias("non_null_ratio"),
        ratio_half_up(F.coalesce(F.col("distinct_count"), F.lit(0)), non_null, 4).alias("cardinality_ratio"),
    )


def ranked_values(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values per column, ties by value, with ``rank``."""
    # The null group sorts last instead of being filtered out first, so the
    # aggregate below the window stays identical to the one the statistics use
    # and Spark reuses its shuffle rather than scanning the table again.
    w = Window.partitionBy(*KEY).orderBy(F.col("value").isNull(), F.col("frequency").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where((F.col("rank") <= k) & F.col("value").isNotNull())
    )


def top_values(tables: Tables, k: int = 50, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of every column over the whole table."""
    ranked = ranked_values(counts, k) if counts is not None else most_frequent_values(tables, k)
    return ranked.select(*KEY, "rank", "value", F.col("frequency").cast("long"))


def value_distribution(
    tables: Tables, k: int = 20, counts: DataFrame | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Top ``k`` values of every column with their share of all rows (nulls in the base)."""
    short = short_value_counts(tables) if counts is None else None
    stats = stats if stats is not None else column_stats(tables, short if counts is None else counts)
    top = most_frequent_values(tables, k, short) if counts is None else ranked_values(counts, k)
    totals = stats.select(*KEY, "row_count")
    return top.join(totals, KEY).select(
        *KEY,
        "rank",
        "value",
        F.col("frequency").cast("long"),
        ratio_half_up(F.col("frequency"), F.col("row_count"), 2, scale=100).alias("percentage"),
    )


def top_value_coverage(tables: Tables, distribution: DataFrame | None = None) -> DataFrame:
    """Number of listed top values per column and the sum of their rounded percentages."""
    distribution = distribution if distribution is not None else value_distribution(tables)
    agg = distribution.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("value_count"),
        F.round(F.sum("percentage"), 2).alias("coverage"),
    )
    return _with_schema(schema_columns(tables), agg).select(
        *KEY,
        F.coalesce(F.col("value_count"), F.lit(0)).cast("int").alias("value_count"),
        F.coalesce(F.col("coverage"), F.lit(0.0)).alias("coverage"),
    )


def _present(value: Column) -> Column:
    """A sampled cell counts as a value when it is neither null nor ''."""
    return value.isNotNull() & (value != "")


def sample_stats(tables: Tables, counts: DataFrame | None = None) -> DataFrame:
    """Null share, distinct count and cardinality with '' counted as null."""
    counts = counts if counts is not None else value_counts(tables)
    present = _present(F.col("value"))
    agg = counts.groupBy(*KEY).agg(
        F.sum("frequency").alias("total_rows"),
        F.sum(F.when(present, F.col("frequency")).otherwise(0)).alias("non_null_rows"),
        F.count(F.when(present, F.lit(1))).alias("distinct_values"),
    )
    out = _with_schema(schema_columns(tables), agg)
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("long")
    nn = F.coalesce(F.col("non_null_rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long")
    empty = nn == 0
    return out.select(
        *KEY,
        total.alias("total_rows"),
        nn.alias("non_null_rows"),
        F.when(empty, F.lit(100.0)).otherwise(ratio_half_up(total - nn, total, 2, scale=100)).alias("null_percentage"),
        distinct.alias("distinct_values"),
        F.when(empty, F.lit(None).cast("double")).otherwise(ratio_half_up(distinct, nn, 4)).alias("cardinality_ratio"),
        F.when(empty, F.lit("All values are null or empty")).alias("analysis"),
    )


DATE_ISO = r"^\d{4}-\d{2}-\d{2}"
DATE_US = r"^\d{2}/\d{2}/\d{4}"


def value_patterns(tables: Tables, counts: DataFrame | None = None) -> DataFrame:
    """Numeric, date and code detection, mean length and value type per column.

    Works on value counts, so every figure is frequency weighted and the same
    code serves a sample or a whole table.
    """
    counts = counts if counts is not None else value_counts(tables)
    v = F.col("value")
    f = F.col("frequency")
    present = _present(v)
    kind = cell_type(v)
    agg = counts.groupBy(*KEY).agg(
        F.sum(F.when(present, f).otherwise(0)).alias("n"),
        F.sum(F.when(present & kind.isin("integer", "float"), f).otherwise(0)).alias("numeric"),
        F.sum(F.when(present & v.rlike(DATE_ISO), f).otherwise(0)).alias("iso_dates"),
        F.sum(F.when(present & v.rlike(DATE_US), f).otherwise(0)).alias("us_dates"),
        F.sum(F.when(present, f * F.char_length(v)).otherwise(0)).alias("chars"),
        F.count(F.when(present, F.lit(1))).alias("distinct"),
    )
    out = _with_schema(schema_columns(tables), agg)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    chars = F.coalesce(F.col("chars"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct"), F.lit(0)).cast("long")
    has_numeric = F.col("numeric") * 10 > n * 8
    has_dates = (F.col("iso_dates") * 10 > n * 7) | (F.col("us_dates") * 10 > n * 7)
    has_codes = (chars >= n * 2) & (chars <= n * 10) & (distinct * 10 < n * 3)
    value_type = (
        F.when(has_numeric, "numeric")
        .when(has_dates, "temporal")
        .when(has_codes, "categorical_code")
        .when(distinct <= 10, "categorical")
        .otherwise("text")
    )
    some = n > 0
    return out.select(
        *KEY,
        (some & has_numeric).alias("has_numeric"),
        (some & has_dates).alias("has_dates"),
        F.when(some, ratio_half_up(chars, n, 1)).otherwise(F.lit(0.0)).alias("typical_length"),
        (some & has_codes).alias("has_codes"),
        F.when(some, value_type).otherwise(F.lit("mixed")).alias("value_type"),
    )


def example_values(tables: Tables, counts: DataFrame | None = None, full: int = 20, short: int = 10) -> DataFrame:
    """All distinct values of a column when there are at most ``full``, else the first ``short``."""
    counts = counts if counts is not None else value_counts(tables)
    present = counts.where(_present(F.col("value")))
    w = Window.partitionBy(*KEY).orderBy(F.col("value").asc())
    firsts = present.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= full + 1)
    lists = firsts.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vals"),
    )
    distinct = present.groupBy(*KEY).agg(F.count(F.lit(1)).alias("distinct_values"))
    out = _with_schema(schema_columns(tables), distinct.join(lists, KEY, "left"))
    d = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long")
    vals = F.coalesce(F.transform("vals", lambda s: s["value"]), F.array().cast("array<string>"))
    return out.select(
        *KEY,
        d.alias("distinct_values"),
        F.when(d <= full, vals).otherwise(F.slice(vals, 1, short)).alias("examples"),
    )


def infer_value_types(tables: Tables) -> DataFrame:
    """Type census of text columns: cells that read as null, integer, float or string."""
    texts = {}
    for name, df in tables.items():
        columns = [f"`{f.name}`" for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if columns:
            texts[name] = df.select(*columns)
    if not texts:
        return _spark(tables).createDataFrame([], "table_name string, column_name string, cell_type string, cells long")
    return cells(texts).groupBy(*KEY, cell_type(F.col("value")).alias("cell_type")).agg(F.count(F.lit(1)).alias("cells"))


def quality_expr(non_null: Column, null_pct: Column) -> Column:
    return (
        F.when(non_null.isNull() | (non_null == 0), F.lit("analysis_failed"))
        .when(null_pct > 50, "poor")
        .when(null_pct > 20, "fair")
        .otherwise("good")
    )


def role_expr(non_null: Column, card: Column, distinct: Column) -> Column:
    return (
        F.when(non_null.isNull() | (non_null == 0), F.lit(None).cast("string"))
        .when(card > 0.95, "identifier")
        .when((card < 0.1) & (distinct <= 20), "categorical")
        .when(distinct <= 10, "status_or_type")
        .otherwise("unknown")
    )


def usefulness_expr(role: Column) -> Column:
    return F.when(role == "unknown", "medium").when(role.isNotNull(), "high")


def non_null_counts(tables: Tables) -> DataFrame:
    """``(table_name, column_name, row_count, non_null_count)``, counted in one pass that shuffles no values."""
    parts = []
    for name, df in tables.items():
        column = lambda c: F.struct(F.lit(c).alias("column_name"), F.count(df[f"`{c}`"]).alias("non_null_count"))
        found = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[column(c) for c in df.columns]).alias("columns"))
        parts.append(found.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")))
    return _union(parts)


def quality_grade(tables: Tables) -> DataFrame:
    """Grade every column good, fair or poor from its null percentage."""
    nulls = ratio_half_up(F.col("row_count") - F.col("non_null_count"), F.col("row_count"), 2, scale=100)
    graded = non_null_counts(tables).withColumn("null_percentage", nulls)
    return graded.select(
        *KEY, "null_percentage", quality_expr(F.col("non_null_count"), F.col("null_percentage")).alias("quality")
    )


def column_role(tables: Tables, stats: DataFrame | None = None) -> DataFrame:
    """Label every column identifier, categorical, status_or_type or unknown."""
    stats = stats if stats is not None else column_stats(tables)
    role = role_expr(F.col("non_null_count"), F.col("cardinality_ratio"), F.col("distinct_count"))
    return stats.select(*KEY, "cardinality_ratio", "distinct_count", role.alias("role")).withColumn(
        "usefulness", usefulness_expr(F.col("role"))
    )


ADVICE_POOR = "High null percentage - investigate data completeness"
ADVICE_FAIR = "Moderate null percentage - consider data validation"
ADVICE_IDENTIFIER = "High cardinality suggests unique identifier - useful for joins"
ADVICE_CATEGORICAL = "Low cardinality suggests categorical data - good for grouping and filtering"
ADVICE_STATUS = "Limited distinct values suggest status or type field"
ADVICE_COVERAGE = "Top values represent most data - good for analysis"


def advice_expr(quality: Column, role: Column, coverage: Column) -> Column:
    return F.array_compact(
        F.array(
            F.when(quality == "poor", F.lit(ADVICE_POOR)).when(quality == "fair", F.lit(ADVICE_FAIR)),
            F.when(role == "identifier", F.lit(ADVICE_IDENTIFIER))
            .when(role == "categorical", F.lit(ADVICE_CATEGORICAL))
            .when(role == "status_or_type", F.lit(ADVICE_STATUS)),
            F.when((quality != "analysis_failed") & (coverage > 80), F.lit(ADVICE_COVERAGE)),
        )
    )


def recommendations(tables: Tables, counts: DataFrame | None = None) -> DataFrame:
    """Advice per column triggered by its nulls, role and top-value coverage."""
    counts = counts if counts is not None else value_counts(tables)
    stats = column_stats(tables, counts)
    cov = top_value_coverage(tables, value_distribution(tables, counts=counts, stats=stats))
    q = quality_expr(F.col("non_null_count"), F.col("null_percentage"))
    r = role_expr(F.col("non_null_count"), F.col("cardinality_ratio"), F.col("distinct_count"))
    return stats.join(cov, KEY).select(*KEY, advice_expr(q, r, F.col("coverage")).alias("advice"))


# Business areas by keyword in the lower-cased column name, tested in this order;
# a keyword matches anywhere in the name.
DOMAIN_RULES = [
    ("crew_operations", ["crew", "team", "worker"]),
    ("financial_metrics", ["rate", "cost", "price", "revenue"]),
    ("geographic_operations", ["location", "branch", "city", "state"]),
    ("workflow_tracking", ["status", "stage", "step"]),
]


def domain_expr(column_name: Column) -> Column:
    lowered = F.lower(column_name)
    out = None
    for area, words in DOMAIN_RULES:
        cond = reduce(lambda a, b: a | b, [lowered.contains(w) for w in words])
        out = F.when(cond, F.lit(area)) if out is None else out.when(cond, F.lit(area))
    return out.otherwise(F.lit(None).cast("string"))


def domain_context(tables: Tables, catalog_columns: DataFrame | None = None, source_database: str = "source") -> DataFrame:
    """Business area of each declared and each source column from keywords in its name."""
    src = schema_columns(tables).select(F.lit(source_database).alias("database"), *KEY)
    names = src
    if catalog_columns is not None:
        names = catalog_columns.select("database", *KEY).unionByName(src)
    return names.distinct().withColumn("domain_context", domain_expr(F.col("column_name")))


def profile(tables: Tables, k: int = 20) -> DataFrame:
    """One profile row per column: counts, top-``k`` distribution, quality, role and area.

    All figures come from one ``value_counts``; Spark reuses its shuffle for the
    statistics and the ranking, so each table is scanned once.
    """
    counts = value_counts(tables)
    stats = column_stats(tables, counts)
    dist = value_distribution(tables, k, counts=counts, stats=stats)
    tops = dist.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("rank", "value", "frequency", "percentage"))).alias("ranked"),
        F.count(F.lit(1)).alias("value_count"),
        F.round(F.sum("percentage"), 2).alias("coverage"),
    )
    out = stats.join(tops, KEY, "left")
    failed = F.col("non_null_count") == 0
    q = quality_expr(F.col("non_null_count"), F.col("null_percentage"))
    r = role_expr(F.col("non_null_count"), F.col("cardinality_ratio"), F.col("distinct_count"))
    top_struct = "array<struct<value:string,count:bigint,percentage:double>>"
    return out.select(
        *KEY,
        "row_count",
        "non_null_count",
        "null_count",
        "distinct_count",
        "null_percentage",
        "non_null_ratio",
        "cardinality_ratio",
        F.coalesce(
            F.transform(
                "ranked",
                lambda s: F.struct(
                    s["value"].alias("value"), s["frequency"].alias("count"), s["percentage"].alias("percentage")
                ),
            ),
            F.array().cast(top_struct),
        ).alias("top_values"),
        F.coalesce(F.col("value_count"), F.lit(0)).cast("int").alias("value_count"),
        F.coalesce(F.col("coverage"), F.lit(0.0)).alias("coverage"),
        q.alias("quality"),
        r.alias("role"),
        usefulness_expr(r).alias("usefulness"),
        F.when(failed, F.lit(None).cast("string")).otherwise(domain_expr(F.col("column_name"))).alias("domain_context"),
        F.when(failed, F.lit("analysis_failed")).otherwise(F.lit("success")).alias("status"),
    )


def column_stats_sql() -> str:
    """DuckDB SQL stating ``column_stats`` for the moves and branches tables, used to test it."""
    import os

    with open(os.path.join(os.path.dirname(__file__), "column_stats.sql"), encoding="utf-8") as f:
        return f.read()
