"""Parse metadata documents (YAML text) into one fixed record schema.

Parsing YAML is the one step Spark's built-ins cannot express, so it runs as a
``mapInPandas`` pass over the documents; everything after it (defaults, checks,
joins, deduplication) is ordinary DataFrame work on the parsed struct.

Each scalar field is reported as ``struct<kind, text, json>``:

* ``kind``: ``missing`` (no such key), ``null``, ``str``, ``scalar`` (number,
  boolean, date), ``list`` or ``map``;
* ``text``: the string, or the YAML text of another scalar, or compact JSON of
  a list or mapping;
* ``json``: for strings, the JSON type the text parses to (``array``,
  ``object``, ``string``, ``number``, ``boolean``, ``null``) or ``invalid``.
"""

from __future__ import annotations

import datetime as _dt
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATASET_FIELDS = [
    "tableName",
    "athenaTableName",
    "description",
    "answerableQuestions",
    "llmHints",
    "dataOwner",
    "sourceSystem",
]

COLUMN_FIELDS = [
    "columnName",
    "athenaDataType",
    "parentAthenaTableName",
    "description",
    "businessName",
    "semanticType",
    "sqlUsagePattern",
    "foreignKeyInfo",
    "isPrimaryKey",
    "dataClassification",
]

FIELD = "struct<kind:string,text:string,json:string>"
SAMPLES = "struct<kind:string,items:array<string>>"
ENTRY = (
    "struct<position:int,is_mapping:boolean,"
    + ",".join(f"{name}:{FIELD}" for name in COLUMN_FIELDS)
    + f",sampleValues:{SAMPLES}>"
)
DATASET = "struct<is_mapping:boolean," + ",".join(f"{name}:{FIELD}" for name in DATASET_FIELDS) + ">"

PARSED_SCHEMA = (
    "doc_id string, written_at timestamp, error string, yaml_valid boolean, has_dataset boolean, "
    f"has_columns boolean, columns_is_list boolean, dataset {DATASET}, entries array<{ENTRY}>"
)

# Parsed documents take many times the memory of their text, so few are held together.
_PARSED_AT_ONCE = 100

# Reasons a document is rejected, in the order they are tested.
ERRORS = ["empty", "invalid_yaml", "not_mapping", "missing_dataset", "missing_columns"]


def scalar_text(value) -> str:
    """YAML text of a non-string scalar: true/false, numbers, ISO dates."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        if value != value:
            return ".nan"
        if value in (float("inf"), float("-inf")):
            return ".inf" if value > 0 else "-.inf"
        return repr(value)
    if isinstance(value, (_dt.datetime, _dt.date)):
        return value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return str(value)


def _json_kind(text: str) -> str:
    try:
        parsed = json.loads(text)
    except (ValueError, RecursionError):
        return "invalid"
    if isinstance(parsed, list):
        return "array"
    if isinstance(parsed, dict):
        return "object"
    if isinstance(parsed, str):
        return "string"
    if isinstance(parsed, bool):
        return "boolean"
    if parsed is None:
        return "null"
    return "number"


def json_of(value) -> str:
    return json.dumps(value, default=scalar_text, ensure_ascii=False, separators=(",", ":"), sort_keys=False)


def field_of(mapping: dict, key: str) -> dict:
    """Describe ``mapping[key]`` as kind, text and JSON type."""
    if key not in mapping:
        return {"kind": "missing", "text": None, "json": None}
    value = mapping[key]
    if value is None:
        return {"kind": "null", "text": None, "json": None}
    if isinstance(value, str):
        return {"kind": "str", "text": value, "json": _json_kind(value)}
    if isinstance(value, list):
        return {"kind": "list", "text": json_of(value), "json": None}
    if isinstance(value, dict):
        return {"kind": "map", "text": json_of(value), "json": None}
    text = scalar_text(value)
    return {"kind": "scalar", "text": text, "json": _json_kind(text)}


def _item_text(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, str):
        return value
    if isinstance(value, (list, dict)):
        return json_of(value)
    return scalar_text(value)


def samples_of(mapping: dict) -> dict:
    if "sampleValues" not in mapping:
        return {"kind": "missing", "items": None}
    value = mapping["sampleValues"]
    if value is None:
        return {"kind": "null", "items": None}
    if isinstance(value, list):
        return {"kind": "list", "items": [_item_text(v) for v in value]}
    if isinstance(value, dict):
        return {"kind": "map", "items": None}
    return {"kind": "str" if isinstance(value, str) else "scalar", "items": [_item_text(value)]}


def load_yaml(text: str):
    import yaml

    try:
        loader = yaml.CSafeLoader
    except AttributeError:
        loader = yaml.SafeLoader
    return yaml.load(text, Loader=loader)


def parse_document(doc_id: str, content: str | None, written_at=None) -> dict:
    """Parse one document into the fields of ``PARSED_SCHEMA``."""
    out = {
        "doc_id": doc_id,
        "written_at": written_at,
        "error": None,
        "yaml_valid": False,
        "has_dataset": False,
        "has_columns": False,
        "columns_is_list": False,
        "dataset": None,
        "entries": None,
    }
    if content is None or content.strip() == "":
        out["error"] = "empty"
        return out
    try:
        doc = load_yaml(content)
    except Exception:
        out["error"] = "invalid_yaml"
        return out
    if not isinstance(doc, dict):
        out["error"] = "not_mapping"
        return out
    out["yaml_valid"] = True
    out["has_dataset"] = "DatasetMetadata" in doc
    out["has_columns"] = "Column" in doc
    if not out["has_dataset"]:
        out["error"] = "missing_dataset"
    elif not out["has_columns"]:
        out["error"] = "missing_columns"
    ds = doc.get("DatasetMetadata")
    ds_map = ds if isinstance(ds, dict) else {}
    out["dataset"] = {"is_mapping": isinstance(ds, dict), **{k: field_of(ds_map, k) for k in DATASET_FIELDS}}
    cols = doc.get("Column")
    if isinstance(cols, list):
        out["columns_is_list"] = True
        entries = []
        for pos, entry in enumerate(cols):
            is_map = isinstance(entry, dict)
            m = entry if is_map else {}
            rec = {"position": pos, "is_mapping": is_map}
            rec.update({k: field_of(m, k) for k in COLUMN_FIELDS})
            rec["sampleValues"] = samples_of(m) if is_map else {"kind": "missing", "items": None}
            entries.append(rec)
        out["entries"] = entries
    return out


def _parse_batches(batches):
    for pdf in batches:
        for at in range(0, len(pdf), _PARSED_AT_ONCE):
            part = pdf.iloc[at : at + _PARSED_AT_ONCE]
            rows = [
                parse_document(d, c, w)
                for d, c, w in zip(part["doc_id"], part["content"], part["written_at"])
            ]
            yield pd.DataFrame(rows, columns=[f.split(" ")[0] for f in _TOP_FIELDS])


_TOP_FIELDS = [
    "doc_id string",
    "written_at timestamp",
    "error string",
    "yaml_valid boolean",
    "has_dataset boolean",
    "has_columns boolean",
    "columns_is_list boolean",
    "dataset",
    "entries",
]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``; a file delivered twice is the same document."""
    return docs.dropDuplicates(["doc_id"])


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse every distinct document into ``PARSED_SCHEMA`` rows.

    Documents are deduplicated by ``doc_id`` first (a map-side partial
    aggregate), then parsed in Arrow batches on the executors.
    """
    return distinct_documents(docs).select("doc_id", "content", "written_at").mapInPandas(_parse_batches, PARSED_SCHEMA)
