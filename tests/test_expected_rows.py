"""Small hand-made tables and the rows that jobs must give for them."""

import datetime as dt
import hashlib
import json

import pytest

from colscope.operators import approx, enrich, metadata, profile, records, replies, search
from colscope.plans.exports import export_reports, export_synthesis
from colscope.sources.documents import parse_documents


def at(day):
    return dt.datetime(2024, 1, day)


def rows(df):
    return sorted((tuple(list(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def crews(spark):
    data = [(1, "a", 1.0, "x"), (2, "b", None, ""), (3, "a", 2.5, None), (4, None, 2.5, "x")]
    return {"crews": spark.createDataFrame(data, "id long, service_tier string, crew_cost double, note string")}


def test_schema_columns(spark):
    table = spark.createDataFrame([], "A long not null, b struct<x: string, y: array<int>>, c decimal(5,2)")
    assert rows(profile.schema_columns({"t": table})) == [
        ("t", "A", 1, "bigint", "NO", None, None, False),
        ("t", "b", 2, "struct<x:string,y:array<int>>", "YES", None, None, False),
        ("t", "c", 3, "decimal(5,2)", "YES", None, None, False),
    ]


def test_top_value_coverage_and_examples(crews):
    assert rows(profile.top_value_coverage(crews)) == [
        ("crews", "crew_cost", 2, 75.0), ("crews", "id", 4, 100.0), ("crews", "note", 2, 75.0), ("crews", "service_tier", 2, 75.0),
    ]
    assert rows(profile.example_values(crews)) == [
        ("crews", "crew_cost", 2, ["1.0", "2.5"]), ("crews", "id", 4, ["1", "2", "3", "4"]),
        ("crews", "note", 1, ["x"]), ("crews", "service_tier", 2, ["a", "b"]),
    ]


def test_long_columns_show_their_first_ten_examples(spark):
    table = spark.createDataFrame([(f"v{i:02}",) for i in range(21)], "v string")
    assert rows(profile.example_values({"t": table})) == [("t", "v", 21, [f"v{i:02}" for i in range(10)])]


def test_discovery_report(crews):
    assert rows(enrich.discovery_report(crews)) == [
        ("crews", "general", ["id", "note"], 2, 12.5, 1),
        ("crews", "operational_metric", ["crew_cost"], 1, 25.0, 0),
        ("crews", "service_classification", ["service_tier"], 1, 25.0, 0),
    ]


def test_all_frequent_values_are_listed(spark):
    table = spark.createDataFrame([(f"v{i % 60:02}" if i < 1200 else f"rare{i}",) for i in range(1210)], "v string")
    assert [r["value"] for r in approx.approx_top_values({"t": table}).orderBy("rank").collect()] == [f"v{i:02}" for i in range(60)]


def test_catalog_status_and_coverage(spark):
    good, zero = [0.0] * 63 + [1.0], [0.0] * 64
    columns = spark.createDataFrame(
        [("a", "financial_amount", good), ("a", "financial_amount", zero), ("a", "workflow_status", None), ("b", "customer_attribute", [1.0] * 32), ("b", "geographic_identifier", good)],
        "parent_table string, semantic_type string, embedding array<float>",
    )
    assert rows(search.catalog_status(columns.limit(0), columns)) == [("Column", 5, 2, True, False), ("DatasetMetadata", 0, 0, False, False)]
    assert {r["cold_start"] for r in search.catalog_status(columns.limit(0), columns.limit(0)).collect()} == {True}
    assert rows(records.analytics_coverage(columns)) == [
        ("a", False, True, False, False, False, 3, 1), ("b", False, False, True, True, False, 2, 2),
    ]


def test_insights_and_guidance(spark):
    good = [1.0] * 64
    requests = spark.createDataFrame(
        [(1, None, good), (2, "dataset_context", good), (3, "column_similarity", good), (4, None, None)], "query_id long, search_type string, embedding array<float>"
    )
    hits = spark.createDataFrame(
        [(1, 2, "Crew Size", "general", "two words"), (1, 1, "Customer ID", "general", ""), (1, 3, "Crew Size", "", None), (2, 1, "crew size", "x", "a b c")],
        "query_id long, rank int, business_name string, semantic_type string, description string",
    )
    datasets = spark.createDataFrame([(1, 1, "one two  three four five"), (2, 1, "")], "query_id long, rank int, description string")
    assert rows(search.pattern_insights(requests, hits)) == [
        (1, ["Customer ID", "Crew Size"], ["general"], "title_case_with_spaces", []), (2, ["crew size"], ["x"], None, []), (3, [], [], None, []),
    ]
    assert rows(search.consistency_guidance(requests, hits, datasets)) == [
        (1, 4, [
            "Use similar business naming patterns: Customer ID, Crew Size, Crew Size",
            "Consider these semantic types for similar data: general",
            "Maintain description style consistent with existing metadata (avg 3 words)",
            "Strong existing patterns found - prioritize consistency with established metadata",
        ]),
        (2, 1, ["Limited existing patterns - balance consistency with optimal metadata for this specific data"]),
        (3, 0, ["No existing patterns found - establish new metadata standards for this data type"]),
    ]


def test_embedded_texts(spark):
    datasets = spark.createDataFrame([("d", "Crew É2", None)], "object_id string, description string, answerable_questions string")
    columns = spark.createDataFrame([("c", "", None, "--")], "object_id string, description string, business_name string, semantic_type string")
    requests = spark.createDataFrame([(7, "crew CREW_é2")], "query_id long, search_context string")
    found = {(r["kind"], r["id"]): r for r in search.embed_metadata(datasets, columns, requests).collect()}
    bucket = lambda token: int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 256
    expected = [0.0] * 256
    expected[bucket("crew")], expected[bucket("é2")] = 2 / 5**0.5, 1 / 5**0.5
    assert found["request", "7"]["tokens"] == 3 and found["request", "7"]["embedding"] == pytest.approx(expected, abs=1e-6)
    assert found["dataset", "d"]["tokens"] == 2 and sum(x > 0 for x in found["dataset", "d"]["embedding"]) == 2
    assert found["column", "c"]["tokens"] == 0 and found["column", "c"]["embedding"] == [0.0] * 256


# Made-up replies of a model.
YAML = "DatasetMetadata:\n  tableName: é"
REPLIES = [
    (1, "ops.t", "synthesis", None, f"```yaml\n{YAML}\n```", at(1)),
    (2, "ops.t", "synthesis", None, "nothing", at(2)),
    (3, "ops.t", "review", None, 'ok {"validation_status": "APPROVED", "overall_score": 8, "next_action": "ingest"}', at(1)),
    (4, "u", "review", None, "fine", at(1)),
    (5, "u", "review", None, "{broken", at(1)),
    (6, "u", "review", None, '{"overall_score": "high"', at(3)),
    (7, "u", "naming", "c", "x", at(1)),
    (8, "u", "synthesis", None, YAML, at(1)),
]


def reply_table(spark):
    return spark.createDataFrame(REPLIES, "reply_id long, table_name string, stage string, subject string, reply string, received_at timestamp")


def test_run_summary(spark):
    found = {r["table_name"]: r for r in replies.run_summary(reply_table(spark)).collect()}
    assert tuple(found["ops.t"]) == ("ops.t", False, "APPROVED", 8.0, True, 0)
    assert (found["u"]["synthesis_ok"], found["u"]["ready"], found["u"]["overall_score"], found["u"]["naming_replies"]) == (True, False, None, 1)


def test_exported_documents_and_reports(spark, tmp_path):
    out = rows(export_synthesis(reply_table(spark), str(tmp_path / "docs"), "20240101_000000"))
    assert out == [(1, "ops", "t", YAML, True), (2, "ops", "t", "", False), (8, out[2][1], "u", YAML, True)]
    written = sorted(p for p in (tmp_path / "docs").rglob("*.yaml"))
    assert len(written) == 2 and all(p.read_bytes() == YAML.encode() for p in written)
    document = next(p for p in written if p.parent.name == "t")
    assert document.parent.parent.name == "ops" and document.name.startswith("t_enhanced_20240101_000000")

    reports = {r["reply_id"]: r for r in export_reports(reply_table(spark), str(tmp_path / "reports"), "20240101_000000", "now").collect()}
    assert tuple(reports[3]) == (3, "ops.t", "APPROVED", 8.0, "ingest", document.name)
    assert reports[4]["validation_status"] == "COMPLETED" and len(reports) == 4
    files = [json.loads(p.read_text()) for p in (tmp_path / "reports" / "ops").rglob("*.json")]
    assert [(f["table_name"], f["timestamp"], f["yaml_file"], f["validation"]["next_action"]) for f in files] == [("ops.t", "now", document.name, "ingest")]


def documents(spark, *texts):
    return parse_documents(spark.createDataFrame([(f"d{i}", t, at(i + 1)) for i, t in enumerate(texts)], "doc_id string, content string, written_at timestamp"))


def test_dataset_records(spark):
    head = "DatasetMetadata:\n  tableName: t\n"
    parsed = documents(
        spark, head + "Column: []", head + "  dataOwner:\nColumn: []", head + "  answerableQuestions: 5\nColumn: []",
        head + "  llmHints: plain\nColumn: []", head + "  llmHints: [1]\nColumn: []", "a: 1",
    )
    found = [tuple(r)[:10] for r in metadata.ingest_datasets(parsed).orderBy("first_doc_id").collect()]
    owner = ("Engineering Team", "AWS Glue Catalog")
    assert found == [
        ("t", "", "", "[]", "{}", *owner, False, False, "d0"),
        ("t", "", "", "5", "{}", *owner, False, False, "d2"),
        ("t", "", "", "[]", "plain", *owner, False, True, "d3"),
    ]


def test_sample_values_are_looked_up_in_the_whole_column(spark, crews):
    entry = "DatasetMetadata: {}\nColumn:\n  - {parentAthenaTableName: %s, columnName: %s, sampleValues: %s}\n"
    parsed = documents(
        spark, entry % ("ops.crews", "crew_cost", "[2.5, '1.0', 1, 2.5]"), entry % ("ops.crews", "note", "['', 'x ', null]"),
        entry % ("ops.crews", "gone", "[1]"), entry % ("crews", "id", "[1]"), entry % ("ops.crews", "id", "4"),
    ).checkpoint()
    expected = [
        ("d0", "ops.crews", "crew_cost", "1", False), ("d0", "ops.crews", "crew_cost", "1.0", True), ("d0", "ops.crews", "crew_cost", "2.5", True),
        ("d1", "ops.crews", "note", "", True), ("d1", "ops.crews", "note", "null", False), ("d1", "ops.crews", "note", "x ", False),
    ]
    assert rows(metadata.ground_sample_values(parsed, crews, {"crews": "ops.crews"})) == expected
    assert metadata.ground_sample_values(parsed.limit(0), crews, {"crews": "ops.crews"}).count() == 0
