"""Profiling operators against brute-force Python over small hand-made tables."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import types as T

from colscope.operators import profile as P

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("cust", T.StructType([T.StructField("seg", T.StringType()), T.StructField("rep", T.BooleanType())])),
    ]
)

UTC = dt.timezone.utc
ROWS = [
    (1, "open", 10.5, True, dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC), ["a"], ("x", True)),
    (2, "open ", float("nan"), False, dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC), [], (None, None)),
    (3, "", float("nan"), None, None, None, None),
    (3, "", float("nan"), None, None, None, None),  # a repeated row
    (4, None, 1.0e7, True, dt.datetime(2025, 6, 30, 23, 59, 59, 123456, tzinfo=UTC), ["a", None], ("x", True)),
    (5, "Open", 0.0001, True, dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC), ["a"], ("y", False)),
    (6, "open", None, None, None, ["b", "a"], ("x", None)),
]

TEXT = {
    "id": ["1", "2", "3", "3", "4", "5", "6"],
    "status": ["open", "open ", "", "", None, "Open", "open"],
    "price": ["10.5", "NaN", "NaN", "NaN", "10000000.0", "0.0001", None],
    "flag": ["true", "false", None, None, "true", "true", None],
    "at": ["2024-01-01 12:00:00.000000", "2024-01-01 12:00:00.000000", None, None, "2025-06-30 23:59:59.123456", "2024-01-01 12:00:00.000000", None],
    "tags": ['["a"]', "[]", None, None, '["a",null]', '["a"]', '["b","a"]'],
    "cust": ['{"seg":"x","rep":true}', '{"seg":null,"rep":null}', None, None, '{"seg":"x","rep":true}', '{"seg":"y","rep":false}', '{"seg":"x","rep":null}'],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {"t": spark.createDataFrame(ROWS, SCHEMA)}


def half_up(num, den, places, scale=1):
    if den == 0:
        return None
    f = scale * 10**places
    return ((num * f * 2 + den) // (2 * den)) / 10**places


def test_value_text(tables):
    got = {r["column_name"]: r for r in P.cells(tables).collect()}
    by_col = {}
    for r in P.cells(tables).collect():
        by_col.setdefault(r["column_name"], []).append(r["value"])
    for name, expected in TEXT.items():
        assert sorted(by_col[name], key=str) == sorted(expected, key=str), name
    assert got


def test_column_stats(tables):
    rows = {r["column_name"]: r for r in P.column_stats(tables).collect()}
    for name, values in TEXT.items():
        r = rows[name]
        n = len(values)
        nulls = sum(v is None for v in values)
        distinct = len({v for v in values if v is not None})
        assert (r["row_count"], r["null_count"], r["non_null_count"], r["distinct_count"]) == (n, nulls, n - nulls, distinct)
        assert r["null_percentage"] == half_up(nulls, n, 2, 100)
        assert r["cardinality_ratio"] == half_up(distinct, n - nulls, 4)
        assert r["distinct_count"] <= r["non_null_count"] <= r["row_count"]


def test_top_values_and_distribution(tables):
    top = P.top_values(tables, 2).collect()
    dist = {(r["column_name"], r["rank"]): r for r in P.value_distribution(tables, 3).collect()}
    for name, values in TEXT.items():
        counts = Counter(v for v in values if v is not None)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        got = sorted((r["rank"], r["value"], r["frequency"]) for r in top if r["column_name"] == name)
        assert got == [(i + 1, v, c) for i, (v, c) in enumerate(ranked[:2])]
        for i, (v, c) in enumerate(ranked[:3]):
            assert dist[(name, i + 1)]["percentage"] == half_up(c, len(values), 2, 100)


def test_sample_stats_and_patterns(tables):
    s = {r["column_name"]: r for r in P.sample_stats(tables).collect()}
    assert s["status"]["non_null_rows"] == 4 and s["status"]["distinct_values"] == 3
    p = {r["column_name"]: r for r in P.value_patterns(tables).collect()}
    assert p["id"]["value_type"] == "numeric" and p["at"]["value_type"] == "temporal"
    assert p["price"]["has_numeric"]
    assert p["status"]["typical_length"] == half_up(4 + 5 + 4 + 4, 4, 1)


def test_infer_value_types(tables):
    got = {(r["column_name"], r["cell_type"]): r["cells"] for r in P.infer_value_types(tables).collect()}
    assert got == {("status", "null"): 3, ("status", "string"): 4}


def test_cell_types(spark):
    from pyspark.sql import functions as F

    from colscope.functions.text import cell_type

    samples = {
        "02134": "integer", "000980": "integer", " 980 ": "float", "-25.00": "float", "1.2e3": "float",
        "1_000": "float", "nan": "float", "-Infinity": "float", ".5": "float", "5.": "float",
        "$1,234.50": "string", "n/a": "string", "02134-1234": "string", "1__0": "string", "": "null",
    }
    df = spark.createDataFrame([(k,) for k in samples], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", cell_type(F.col("v")).alias("t")).collect()}
    for k, want in samples.items():
        assert got[k] == want, k


def test_empty_table_keeps_columns(spark):
    empty = {"e": spark.createDataFrame([], "a string, b int")}
    rows = P.column_stats(empty).collect()
    assert sorted((r["column_name"], r["row_count"]) for r in rows) == [("a", 0), ("b", 0)]
    prof = {r["column_name"]: r for r in P.profile(empty).collect()}
    assert prof["a"]["status"] == "analysis_failed" and prof["a"]["quality"] == "analysis_failed"


def test_profile_scans_each_table_once(spark, mid_dir):
    from colscope.sources.tables import read_tables

    df = P.profile(read_tables(spark, mid_dir))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") >= 1
    assert "ArrowEvalPython" not in final and "BatchEvalPython" not in final
