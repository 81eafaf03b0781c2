"""Catalog listings, document parsing, checks and catalog loading on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from colscope.operators import metadata
from colscope.sources.documents import parse_documents

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T2 = dt.datetime(2026, 1, 1, tzinfo=UTC)

LISTING = "database string, table_name string, comment string, create_time timestamp, update_time timestamp, table_type string"


DOCS = {
    "metadata/ops/moves/moves_enhanced_1.yaml": """
DatasetMetadata:
  tableName: moves
  athenaTableName: ops.moves
  description: Moves
  answerableQuestions: '["q1"]'
  llmHints: '{"grain": "move"}'
Column:
  - columnName: move_id
    athenaDataType: bigint
    sampleValues: ["1", "2"]
    foreignKeyInfo: 'not json'
  - columnName: status
    foreignKeyInfo: {references: x}
  - just text
""",
    "metadata/ops/moves/moves_draft_1.yaml": "datasetMetadata:\n  tableName: moves\ncolumns: []\n",
    "metadata/ops/x/x_enhanced_1.yaml": "   \n",
    "metadata/ops/y/y_enhanced_1.yaml": "a: [unclosed\n",
    "metadata/ops/z/z_enhanced_1.yaml": "- just\n- a list\n",
    "metadata/ops/w/w_enhanced_1.yaml": "DatasetMetadata:\n  tableName: w\n",
    "metadata/ops/moves/moves_enhanced_2.yaml": """
DatasetMetadata:
  tableName: moves
  athenaTableName: ops.moves
  description: Moves
  answerableQuestions: '["q1"]'
  llmHints: '{"grain": "move"}'
Column:
  - columnName: move_id
    athenaDataType: bigint
    sampleValues: ["1", "2"]
    foreignKeyInfo: 'not json'
""",
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(k, v, T0 + dt.timedelta(days=i)) for i, (k, v) in enumerate(DOCS.items())]
    rows.append(rows[0])  # the same file delivered twice
    docs = spark.createDataFrame(rows, "doc_id string, content string, written_at timestamp")
    return parse_documents(docs).cache()


def test_read_metadata_docs(parsed):
    got = {r["doc_id"]: r for r in metadata.read_metadata_docs(parsed).collect()}
    assert len(got) == len(DOCS)
    errors = {k.split("/")[-1]: v["error"] for k, v in got.items()}
    assert errors == {
        "moves_enhanced_1.yaml": None,
        "moves_draft_1.yaml": "missing_dataset",
        "x_enhanced_1.yaml": "empty",
        "y_enhanced_1.yaml": "invalid_yaml",
        "z_enhanced_1.yaml": "not_mapping",
        "w_enhanced_1.yaml": "missing_columns",
        "moves_enhanced_2.yaml": None,
    }
    first = got["metadata/ops/moves/moves_enhanced_1.yaml"]
    assert first["column_count"] == 3 and first["questions_json"] and first["hints_json"]


def test_validate_and_review(parsed):
    v = {r["doc_id"].split("/")[-1]: r for r in metadata.validate_structure(parsed).collect()}
    one = v["moves_enhanced_1.yaml"]
    assert one["yaml_valid"] and one["has_dataset"] and one["has_columns"]
    assert not one["required_fields"] and not one["foreign_keys_json"]
    assert one["passed"] == sum(int(one[c]) for c in one.asDict() if c not in ("doc_id", "passed"))
    assert v["y_enhanced_1.yaml"]["passed"] == 0
    r = {x["doc_id"].split("/")[-1]: x for x in metadata.review_documents(parsed).collect()}
    assert "moves_draft_1.yaml" not in r
    assert r["moves_enhanced_1.yaml"]["validation_status"] == "REJECTED"
    assert r["moves_enhanced_1.yaml"]["score"] == 10.0 * sum(
        r["moves_enhanced_1.yaml"][c] for c in ("yaml_valid", "required_present", "json_valid", "samples_listed")
    ) / 4


def test_ingest_columns_statuses(parsed):
    rows = {(r["doc_id"].split("/")[-1], r["position"]): r for r in metadata.ingest_columns(parsed).collect()}
    assert rows[("moves_enhanced_1.yaml", 0)]["status"] == "stored"
    assert rows[("moves_enhanced_1.yaml", 0)]["foreign_key_info"] == "{}"
    assert rows[("moves_enhanced_1.yaml", 1)]["status"] == "failed"
    assert rows[("moves_enhanced_1.yaml", 1)]["column_name"] == "status"
    assert rows[("moves_enhanced_1.yaml", 2)]["status"] == "failed"
    assert rows[("moves_enhanced_2.yaml", 0)]["status"] == "duplicate"


def test_few_parsed_documents_are_held_at_a_time():
    import pandas as pd

    from colscope.sources import documents

    docs = pd.DataFrame({"doc_id": [str(k) for k in range(1050)], "content": "DatasetMetadata: {}\nColumn: []", "written_at": None})
    parts = list(documents._parse_batches(iter([docs])))
    assert max(map(len, parts)) <= 100 and pd.concat(parts)["doc_id"].tolist() == docs["doc_id"].tolist()
