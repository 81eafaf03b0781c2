"""Value rendering, exact rounding, business names, meanings and search terms."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.meanings import clean_terms, query_phrases, searchable_terms, value_meaning
from colscope.functions.naming import business_name
from colscope.functions.text import double_text, ratio_half_up


def test_double_text_plain_decimal(spark):
    values = [1545.84, 12.0, 1.0e7, 1.2345e7, 0.0001, -0.00025, 123456789012.5, -0.0, float("nan"), 1e-7]
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.DoubleType())]))
    got = [r["t"] for r in df.select(double_text(F.col("v")).alias("t")).collect()]
    assert got == ["1545.84", "12.0", "10000000.0", "12345000.0", "0.0001", "-0.00025", "123456789012.5", "0.0", "NaN", "0.0000001"]


def test_ratio_half_up_ties(spark):
    df = spark.createDataFrame([(1, 8), (2675, 1000000), (1, 3), (0, 5), (3, 0)], "n long, d long")
    got = [r["r"] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [0.13, 0.0, 0.33, 0.0, None]
    pct = [r["r"] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, scale=100).alias("r")).collect()]
    assert pct[0] == 12.5 and pct[2] == 33.33


def test_business_names(spark):
    cases = {
        "cust_addr_zip": "Customer Address ZIP Code",
        "custID": "Customer ID",
        "HTTPStatusCd": "Http Status Code",
        "ZIP5": "Zi",
        "crew_totalHrs": "Crew Totalhrs",
        "a__b": "A  B",
        "123": "123",
        "move_id": "Move ID",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r["name"]: r["b"] for r in df.select("name", business_name(F.col("name")).alias("b")).collect()}
    assert got == cases


def test_value_meanings_branch_rules(spark):
    rows = [
        ("branches", "state", "TX", "text"),
        ("branches", "state", "tx", "text"),
        ("branches", "city", "AUSTIN", "text"),
        ("branches", "city", "Elmwood", "text"),
        ("branches", "is_active", "false", "boolean"),
        ("branches", "handles_leads", "true", "boolean"),
        ("branches", "time_zone", "-6", "number"),
        ("branches", "time_zone", "3", "number"),
        ("branches", "time_zone", "-10", "number"),
        ("branches", "branch_id", "1001", "number"),
        ("moves", "state", "TX", "text"),
        ("moves", "is_commercial", "false", "boolean"),
        ("moves", "crew_size", "4", "number"),
        ("moves", "notes", "a very long note indeed", "text"),
    ]
    df = spark.createDataFrame(rows, "t string, c string, v string, k string")
    got = [r["m"] for r in df.select(value_meaning(F.col("t"), F.col("c"), F.col("v"), F.col("k")).alias("m")).collect()]
    assert got == [
        "Texas Operations", "tx Territory", "Austin Hub", "Elmwood Location", "Inactive Branch", "Handles Leads",
        "Central Time", "GMT+3", "GMT-10", "Branch #1001", "TX Value", "False Value", "Number 4", "a very long not Value",
    ]


def test_search_terms_and_query_terms(spark):
    rows = [("origin_state", "CO"), ("origin_city", "Denver"), ("branch_name", "Ash  Hollow Hub"), ("state", "ZZ")]
    df = spark.createDataFrame(rows, "c string, v string")
    got = [r["t"] for r in df.select(searchable_terms(F.col("c"), F.col("v")).alias("t")).collect()]
    assert got[0] == ["CO", "co", "colorado", "denver", "rocky mountain"]
    assert got[1] == ["Denver", "Denver branch", "Denver office", "denver"]
    assert got[2] == ["Ash  Hollow Hub", "ash", "hollow", "hub"]
    assert got[3] == ["ZZ"]
    terms = spark.createDataFrame([(["  A ", "b", "Bb", "bb", "x y"],)], "t array<string>")
    assert terms.select(clean_terms(F.col("t")).alias("c")).first()["c"] == ["bb", "x y"]
    ph = spark.createDataFrame([("is_active",), ("city_state",), ("x",)], "c string")
    assert [r["p"] for r in ph.select(query_phrases(F.col("c")).alias("p")).collect()] == [
        ["operational status", "branch status", "active inactive"],
        ["state location", "geographic region", "territory"],
        [],
    ]
