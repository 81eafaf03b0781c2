"""Threshold and keyword rules on both sides of every boundary."""

from pyspark.sql import functions as F

from colscope.operators.enrich import area_expr
from colscope.operators.profile import advice_expr, domain_expr, quality_expr, role_expr


def test_quality_thresholds(spark):
    rows = [(10, 20.0), (10, 20.01), (10, 50.0), (10, 50.01), (0, 100.0)]
    df = spark.createDataFrame(rows, "nn long, pct double")
    got = [r["q"] for r in df.select(quality_expr(F.col("nn"), F.col("pct")).alias("q")).collect()]
    assert got == ["good", "fair", "fair", "poor", "analysis_failed"]


def test_role_thresholds(spark):
    rows = [(100, 0.95, 95), (100, 0.9501, 96), (100, 0.0999, 20), (100, 0.1, 10), (100, 0.5, 11), (100, 0.0999, 21), (0, None, 0)]
    df = spark.createDataFrame(rows, "nn long, card double, d long")
    got = [r["r"] for r in df.select(role_expr(F.col("nn"), F.col("card"), F.col("d")).alias("r")).collect()]
    assert got == ["unknown", "identifier", "categorical", "status_or_type", "unknown", "unknown", None]


def test_advice_order(spark):
    df = spark.createDataFrame([("poor", "identifier", 80.01), ("good", "unknown", 80.0), ("analysis_failed", None, 0.0)], "q string, r string, c double")
    got = [r["a"] for r in df.select(advice_expr(F.col("q"), F.col("r"), F.col("c")).alias("a")).collect()]
    assert got[0] == [
        "High null percentage - investigate data completeness",
        "High cardinality suggests unique identifier - useful for joins",
        "Top values represent most data - good for analysis",
    ]
    assert got[1] == [] and got[2] == []


def test_domain_and_area_keywords(spark):
    names = ["crew_cost", "capacity", "corporate_id", "Move_Status", "service_tier", "custID", "segment_x", "notes", "branch_type"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: (r["d"], r["a"]) for r in df.select("n", domain_expr(F.col("n")).alias("d"), area_expr(F.col("n")).alias("a")).collect()}
    assert got["crew_cost"] == ("crew_operations", "operational_metric")
    assert got["capacity"] == ("geographic_operations", "geographic_identifier")
    assert got["corporate_id"] == ("financial_metrics", "financial_amount")
    assert got["Move_Status"] == ("workflow_tracking", "workflow_status")
    assert got["service_tier"] == (None, "service_classification")
    assert got["custID"] == (None, "customer_attribute")
    assert got["segment_x"] == (None, "customer_attribute")
    assert got["notes"] == (None, "general")
    assert got["branch_type"] == ("geographic_operations", "geographic_identifier")
