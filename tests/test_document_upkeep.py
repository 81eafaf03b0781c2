"""Repairing documents, following changed tables, the glossary and table suggestions."""

import datetime as dt
import json

import yaml

from colscope.operators.records import business_glossary, upsert_column_records
from colscope.operators.search import tables_for_requests

HEAD = "DatasetMetadata: {tableName: t, answerableQuestions: '[]', llmHints: '{}'}\n"


def test_glossary_merges_spellings(spark):
    rows = [
        ("t", "a", "Crew  Size", "x", "old", 1), ("t", "a", " crew size", "x", "", 2), ("t", "b", "Crew Size", "y", "first", 1), ("u", "a", "Crew Size ", "y", " ", 9),
        ("u", "z", " ", "y", "no name", 1),
    ]
    stored = spark.createDataFrame(
        [(str(i), *r[:5], dt.datetime(2024, 1, r[5])) for i, r in enumerate(rows)],
        "object_id string, parent_table string, column_name string, business_name string, semantic_type string, description string, ingested_at timestamp",
    )
    assert [tuple(r) for r in business_glossary(upsert_column_records(stored)).collect()] == [("crew size", "Crew Size", "y", 0.6667, "first", ["a", "b"], ["t", "u"], 3)]


def test_tables_are_ranked_by_their_best_hit(spark):
    columns = spark.createDataFrame(
        [(1, 2, "b", "db.t", 0.8), (1, 1, "a", "db.t", 0.9), (1, 3, "b", "db.t", 0.8), (1, 4, "c", "db.s", 0.7)], "query_id long, rank int, column_name string, parent_table string, similarity double"
    )
    datasets = spark.createDataFrame([(1, 2, "db.s", "late", 0.6), (1, 1, "db.s", None, 0.9), (2, 1, "db.x", "only", 0.5)], "query_id long, rank int, athena_table_name string, description string, similarity double")
    records = spark.createDataFrame([("db.t", "z"), ("db.t", "a"), ("db.t", "z"), ("db.s", "c")], "parent_table string, column_name string")
    assert sorted(tuple(r) for r in tables_for_requests(columns, datasets, records).collect()) == [
        (1, 1, "db.s", 0.9, ["c"], ["c"], None), (1, 2, "db.t", 0.9, ["a", "b"], ["a", "z"], None), (2, 1, "db.x", 0.5, [], [], "only"),
    ]
