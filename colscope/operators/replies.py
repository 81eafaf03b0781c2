"""Recorded model replies: documents, reviews and names pulled out of free text.

Replies are written to a table before they are parsed, so a task retry or a
repeated action re-reads a reply instead of calling the model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions.extract import brace_span, naming_fields, review_fields, strip_ws, yaml_method, yaml_text
from colscope.functions.naming import business_name
from colscope.session import run_folder
from colscope.sources.model_calls import ask_once


def _stage(replies: DataFrame, stage: str) -> DataFrame:
    return replies.where(F.col("stage") == stage)


def extract_yaml(replies: DataFrame) -> DataFrame:
    """The YAML document of every synthesis reply, with how it was found."""
    r = F.col("reply")
    return _stage(replies, "synthesis").select("reply_id", "table_name", yaml_method(r).alias("method"), yaml_text(r).alias("yaml_text"))


def review_json(replies: DataFrame) -> DataFrame:
    """Review replies with the parsed JSON fields of the whole reply or its braced span."""
    reviews = _stage(replies, "review")
    whole = review_fields(strip_ws(F.col("reply")))
    span = brace_span(F.col("reply"))
    parsed = reviews.select("reply_id", "table_name", "received_at", whole.alias("w"), span.alias("span"))
    parsed = parsed.withColumn("s", F.when(~F.col("w.valid") & F.col("span").isNotNull(), review_fields(F.col("span"))))
    method = (
        F.when(F.col("w.valid"), "whole")
        .when(F.col("span").isNull(), "none")
        .when(F.col("s.valid"), "span")
        .otherwise("error")
    )
    src = F.when(F.col("w.valid"), F.col("w")).otherwise(F.col("s"))
    status = F.when(method == "error", "ERROR").when(method == "none", "COMPLETED").otherwise(src["validation_status"])
    keep = method.isin("whole", "span")
    return parsed.select(
        "reply_id",
        "table_name",
        "received_at",
        method.alias("method"),
        status.alias("validation_status"),
        F.when(keep, src["overall_score"]).alias("overall_score"),
        F.when(keep, src["next_action"]).alias("next_action"),
        F.when(keep, src["issue_count"]).cast("int").alias("issue_count"),
    )


def extract_json(replies: DataFrame) -> DataFrame:
    """The JSON review object of every review reply, with fallback statuses."""
    return review_json(replies).drop("received_at")


def refine_names(replies: DataFrame) -> DataFrame:
    """Business names from naming replies, falling back to the rule-based name."""
    naming = _stage(replies, "naming").select(
        "reply_id", "table_name", F.col("subject").alias("column_name"), brace_span(F.col("reply")).alias("span")
    )
    parsed = naming.withColumn("p", F.when(F.col("span").isNotNull(), naming_fields(F.col("span"))))
    rule = business_name(F.col("column_name"))
    obj = F.col("span").isNotNull() & F.col("p.valid") & F.col("p.is_object")
    model_name = F.when(obj, F.col("p.business_name"))
    confidence = (
        F.when(F.col("span").isNull(), "low")
        .when(obj, F.coalesce(F.col("p.confidence"), F.lit("medium")))
        .otherwise("medium")
    )
    alternatives = F.when(obj, F.coalesce(F.col("p.alternatives"), F.array().cast("array<string>"))).otherwise(
        F.array().cast("array<string>")
    )
    return parsed.select(
        "reply_id",
        "table_name",
        "column_name",
        rule.alias("rule_name"),
        F.coalesce(model_name, rule).alias("business_name"),
        confidence.alias("confidence"),
        alternatives.alias("alternatives"),
        model_name.isNotNull().alias("used_model"),
    )


def _latest(replies: DataFrame, stage: str) -> DataFrame:
    """The latest reply of ``stage`` per table (by received_at, then reply_id)."""
    return (
        _stage(replies, stage)
        .groupBy("table_name")
        .agg(F.max(F.struct("received_at", "reply_id")).alias("k"))
        .select("table_name", F.col("k.reply_id").alias("reply_id"))
    )


def run_summary(replies: DataFrame) -> DataFrame:
    """Per table: did synthesis give a document, what did review say, is it ready."""
    tables = replies.select("table_name").distinct()
    synth = _latest(replies, "synthesis").join(extract_yaml(replies).select("reply_id", "yaml_text"), "reply_id")
    review = _latest(replies, "review").join(review_json(replies).select("reply_id", "validation_status", "overall_score"), "reply_id")
    naming = _stage(replies, "naming").groupBy("table_name").agg(F.count(F.lit(1)).alias("naming_replies"))
    return (
        tables.join(synth.drop("reply_id"), "table_name", "left")
        .join(review.drop("reply_id"), "table_name", "left")
        .join(naming, "table_name", "left")
        .select(
            "table_name",
            F.coalesce(F.col("yaml_text") != "", F.lit(False)).alias("synthesis_ok"),
            F.col("validation_status").alias("review_status"),
            "overall_score",
            F.coalesce(F.col("validation_status") == "APPROVED", F.lit(False)).alias("ready"),
            F.coalesce(F.col("naming_replies"), F.lit(0)).cast("long").alias("naming_replies"),
        )
    )


def split_table(table_name: str = "table_name"):
    """``(database, table)`` of a qualified name split at its first '.'."""
    t = F.col(table_name)
    has = F.instr(t, ".") > 0
    return (
        F.when(has, F.substring_index(t, ".", 1)).alias("database"),
        F.when(has, F.substring(t, F.instr(t, ".") + 1, 1 << 30)).otherwise(t).alias("table"),
    )


def synthesis_documents(replies: DataFrame, run: str) -> DataFrame:
    """Each synthesis reply's document with its file name for a run stamped ``run``."""
    docs = _stage(replies, "synthesis").select(
        "reply_id", "table_name", "received_at", *split_table(), yaml_text(F.col("reply")).alias("yaml_text")
    )
    written = F.col("yaml_text") != ""
    name = F.concat(F.col("table"), F.lit(f"_enhanced_{run}_"), F.col("reply_id").cast("string"), F.lit(".yaml"))
    return docs.select(
        "reply_id", "table_name", "received_at", "database", "table", "yaml_text", written.alias("written"),
        F.when(written, name).alias("document_name"),
    )


def validation_reports(replies: DataFrame, run: str) -> DataFrame:
    """Each review reply's parsed review with the table's enhanced document of the same run."""
    docs = synthesis_documents(replies, run).where("written")
    latest_doc = docs.groupBy("table_name").agg(F.max(F.struct("received_at", "reply_id", "document_name")).alias("d"))
    return review_json(replies).join(latest_doc, "table_name", "left").select(
        "reply_id",
        "table_name",
        "validation_status",
        "overall_score",
        "next_action",
        F.col("d.document_name").alias("document_name"),
        "issue_count",
        "method",
    )


# DuckDB SQL stating extract_yaml over the same table, used to test it.
EXTRACT_YAML_SQL = """
WITH s AS (
  SELECT reply_id, table_name, reply,
         strpos(reply, '```yaml') AS p,
         strpos(reply, 'DatasetMetadata:') AS m
  FROM model_replies WHERE stage = 'synthesis'
), f AS (
  SELECT *, CASE WHEN p > 0 THEN strpos(substr(reply, p + 7), '```') ELSE 0 END AS c FROM s
)
SELECT reply_id, table_name,
       CASE WHEN p > 0 AND c > 0 THEN 'fence' WHEN m > 0 THEN 'marker' ELSE 'none' END AS method,
       regexp_replace(
         CASE WHEN p > 0 AND c > 0 THEN substr(reply, p + 7, c - 1) WHEN m > 0 THEN substr(reply, m) ELSE '' END,
         '^\\s+|\\s+$', '', 'g') AS yaml_text
FROM f
"""


NAMING_PROMPT = (
    "Suggest a business name for the database column '{column}' of table '{table}'. "
    "The rule-based name is '{rule}'. Reply with JSON: "
    '{{"business_name": ..., "confidence": "high|medium|low", "alternatives": [...]}}'
)


def _answered(rows: DataFrame, model, reply_dir: str | None) -> DataFrame:
    """``rows`` with the model's ``reply`` to each ``prompt``, each asked once; a call that fails gives an empty reply."""
    rows = rows.checkpoint()
    replies = ask_once(rows, model, reply_dir or run_folder(rows.sparkSession, "model_replies"))
    return rows.join(replies, "prompt").withColumn("reply", F.coalesce("reply", F.lit("")))


def _received(received_at) -> F.Column:
    return F.lit(received_at).cast("timestamp") if received_at is not None else F.current_timestamp()


def ask_for_names(columns: DataFrame, model, received_at=None, reply_dir: str | None = None) -> DataFrame:
    """Ask a caller-supplied model to name columns; returns naming replies for ``refine_names``.

    ``columns`` has ``table_name`` and ``column_name``; each distinct pair is
    asked once, also over several runs with the same folder ``reply_dir`` of kept replies.
    """
    pairs = columns.select("table_name", "column_name").distinct()
    prompt = F.format_string(
        NAMING_PROMPT.replace("{column}", "%s").replace("{table}", "%s").replace("{rule}", "%s").replace("{{", "{").replace("}}", "}"),
        F.col("column_name"),
        F.col("table_name"),
        business_name(F.col("column_name")),
    )
    return _answered(pairs.withColumn("prompt", prompt), model, reply_dir).select(
        F.xxhash64("table_name", "column_name").alias("reply_id"),
        "table_name",
        F.lit("naming").alias("stage"),
        F.col("column_name").alias("subject"),
        "reply",
        _received(received_at).alias("received_at"),
    )


REVIEW_PROMPT = (
    "Review this table metadata document for structure, JSON fields and sample values. Reply with JSON: "
    '{"validation_status": "APPROVED|REJECTED", "overall_score": 0-10, "next_action": ..., "issues": [...]}\n'
)


def ask_for_reviews(documents: DataFrame, model, received_at=None, reply_dir: str | None = None) -> DataFrame:
    """Ask a caller-supplied model to review documents; returns review replies for ``extract_json``.

    ``documents`` has ``doc_id``, ``table_name`` and ``content``; each
    distinct content is asked once, also over several runs with the same folder ``reply_dir`` of kept replies.
    """
    docs = documents.dropDuplicates(["doc_id"]).withColumn("prompt", F.concat(F.lit(REVIEW_PROMPT), F.coalesce("content", F.lit(""))))
    return _answered(docs, model, reply_dir).select(
        F.xxhash64("doc_id").alias("reply_id"),
        "table_name",
        F.lit("review").alias("stage"),
        F.col("doc_id").alias("subject"),
        "reply",
        _received(received_at).alias("received_at"),
    )


COLUMN_PROMPT = (
    "Suggest a business name for the database column '%s'. The rule-based name is '%s'. "
    'Reply with JSON: {"business_name": ..., "confidence": "high|medium|low", "alternatives": [...]}'
)


def name_columns(columns: DataFrame, replies: DataFrame, model=None, reply_dir: str | None = None) -> DataFrame:
    """A business name for every distinct ``(database, table_name, column_name)`` of ``columns``.

    Equal column names get equal names, whatever their table.  The latest usable one of the recorded
    naming ``replies`` about a name counts (``source`` is recorded).  Names without one are
    put to ``model`` if there is one, each once and with its reply kept in the folder ``reply_dir``
    (model).  Where that gives no usable reply either, the name follows from the rules (rule).
    """
    usable = refine_names(replies).where("used_model").select("reply_id", "business_name")
    latest = F.max(F.struct("received_at", "reply_id", "business_name"))["business_name"]
    known = replies.select("reply_id", "received_at", F.col("subject").alias("column_name")).join(usable, "reply_id").groupBy("column_name").agg(
        latest.alias("business_name"), F.lit("recorded").alias("source")
    )
    asked = columns.select("column_name").distinct()
    if model is not None:
        waiting = asked.join(known, "column_name", "left_anti")
        waiting = waiting.withColumn("prompt", F.format_string(COLUMN_PROMPT, "column_name", business_name(F.col("column_name"))))
        answers = waiting.join(ask_once(waiting, model, reply_dir), "prompt").select(
            F.lit(0).alias("reply_id"), F.lit(None).cast("string").alias("table_name"), F.lit("naming").alias("stage"),
            F.col("column_name").alias("subject"), "reply",
        )
        known = known.unionByName(refine_names(answers).where("used_model").select("column_name", "business_name", F.lit("model").alias("source")))
    named = asked.join(known, "column_name", "left").select(
        "column_name",
        F.coalesce("business_name", business_name(F.col("column_name"))).alias("business_name"),
        F.coalesce("source", F.lit("rule")).alias("source"),
    )
    key = ["database", "table_name", "column_name"]
    return columns.select(key).distinct().join(named, "column_name").select(*key, "business_name", "source")
