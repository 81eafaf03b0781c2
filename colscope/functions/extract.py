"""Pull YAML and JSON out of recorded model replies.

YAML is located with string positions (``instr``/``substring``), all on the
JVM.  JSON validity must match a strict parser exactly (no trailing text,
``NaN`` allowed, duplicate keys allowed, numbers distinct from booleans), so
JSON fields are read by small Arrow-batched pandas UDFs around ``json.loads``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

FENCE_OPEN = "```yaml"
FENCE_CLOSE = "```"
MARKER = "DatasetMetadata:"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def yaml_method(reply: Column) -> Column:
    start = F.instr(reply, FENCE_OPEN)
    rest = F.substring(reply, start + len(FENCE_OPEN), 1 << 30)
    closed = (start > 0) & (F.instr(rest, FENCE_CLOSE) > 0)
    return F.when(closed, "fence").when(F.instr(reply, MARKER) > 0, "marker").otherwise("none")


def yaml_text(reply: Column) -> Column:
    """The YAML document of a reply: closed ```yaml fence, else from the marker, else ''."""
    start = F.instr(reply, FENCE_OPEN)
    rest = F.substring(reply, start + len(FENCE_OPEN), 1 << 30)
    close = F.instr(rest, FENCE_CLOSE)
    fenced = F.substring(rest, F.lit(1), close - 1)
    marked = F.substring(reply, F.instr(reply, MARKER), 1 << 30)
    method = yaml_method(reply)
    return strip_ws(F.when(method == "fence", fenced).when(method == "marker", marked).otherwise(F.lit("")))


def brace_span(reply: Column) -> Column:
    """Text from the first '{' to the last '}', null when there is no such span."""
    first = F.instr(reply, "{")
    last = F.char_length(reply) - F.instr(F.reverse(reply), "}") + 1
    has = (first > 0) & (F.instr(F.reverse(reply), "}") > 0) & (last > first)
    return F.when(has, F.substring(reply, first, last - first + 1))


def _loads(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _string(v):
    return v if isinstance(v, str) else None


REVIEW_FIELDS = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("overall_score", T.DoubleType()),
        T.StructField("next_action", T.StringType()),
        T.StructField("issue_count", T.IntegerType()),
    ]
)


@pandas_udf(REVIEW_FIELDS)
def review_fields(texts: pd.Series) -> pd.DataFrame:
    """Parse review JSON: validity and the status, score, action and issue count fields."""
    rows = []
    for t in texts:
        ok, obj = _loads(t)
        o = obj if isinstance(obj, dict) else {}
        issues = o.get("issues")
        rows.append(
            {
                "valid": ok,
                "validation_status": _string(o.get("validation_status")),
                "overall_score": _number(o.get("overall_score")),
                "next_action": _string(o.get("next_action")),
                "issue_count": len(issues) if isinstance(issues, list) else None,
            }
        )
    out = pd.DataFrame(rows, columns=["valid", "validation_status", "overall_score", "next_action", "issue_count"])
    out["issue_count"] = out["issue_count"].astype("Int32")
    out["overall_score"] = out["overall_score"].astype("float64")
    return out


NAMING_FIELDS = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("business_name", T.StringType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("alternatives", T.ArrayType(T.StringType())),
    ]
)


@pandas_udf(NAMING_FIELDS)
def naming_fields(texts: pd.Series) -> pd.DataFrame:
    """Parse naming JSON: the business name, confidence and alternatives fields."""
    rows = []
    for t in texts:
        ok, obj = _loads(t)
        is_obj = isinstance(obj, dict)
        o = obj if is_obj else {}
        name = o.get("business_name")
        alts = o.get("alternatives")
        rows.append(
            {
                "valid": ok,
                "is_object": is_obj,
                "business_name": name if isinstance(name, str) and name != "" else None,
                "confidence": _string(o.get("confidence")),
                "alternatives": alts if isinstance(alts, list) and all(isinstance(a, str) for a in alts) else None,
            }
        )
    return pd.DataFrame(rows, columns=["valid", "is_object", "business_name", "confidence", "alternatives"])


@pandas_udf(T.StringType())
def json_array_of_strings(texts: pd.Series) -> pd.Series:
    """Re-serialise text that is a JSON array of strings; null for anything else."""
    out = []
    for t in texts:
        ok, obj = _loads(t)
        good = ok and isinstance(obj, list) and all(isinstance(x, str) for x in obj)
        out.append(json.dumps(obj) if good else None)
    return pd.Series(out, dtype="object")


def decode_questions(text: Column) -> Column:
    """Questions text as ``array<string>``; empty when it is not a JSON array of strings."""
    return F.coalesce(F.from_json(json_array_of_strings(text), "array<string>"), F.array().cast("array<string>"))
