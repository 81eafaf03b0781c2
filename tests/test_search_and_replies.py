"""Vector search against brute force, and reply extraction on hand-made replies."""

import math
import random

from pyspark.sql import functions as F

from colscope.operators import replies, search


def _unit(rng, dims=64):
    v = [rng.gauss(0, 1) for _ in range(dims)]
    n = math.sqrt(sum(x * x for x in v))
    return [x / n for x in v]


def _mix(a, b, w):
    v = [w * x + (1 - w) * y for x, y in zip(a, b)]
    n = math.sqrt(sum(x * x for x in v))
    return [x / n for x in v]


def test_similar_columns_matches_brute_force(spark):
    rng = random.Random(3)
    centres = [_unit(rng) for _ in range(5)]
    records = []
    for i in range(120):
        vec = _mix(centres[i % 5], _unit(rng), 0.8)
        records.append((f"r{i:03d}", f"col{i}", "ops.t", f"Name {i % 7}", "general", "d", vec))
    records.append(("r900", "dup", "ops.t", "Dup", "general", "d", records[0][6]))  # a stored copy
    records.append(("r901", "zero", "ops.t", "Zero", "general", "d", [0.0] * 64))  # unusable vector
    records.append(("r902", "short", "ops.t", "Short", "general", "d", [1.0] * 32))  # unusable vector
    cols = spark.createDataFrame(
        records,
        "object_id string, column_name string, parent_table string, business_name string, semantic_type string, "
        "description string, embedding array<float>",
    )
    reqs = [(i, _mix(centres[i % 5], _unit(rng), 0.7)) for i in range(20)] + [(99, None)]
    req = spark.createDataFrame(reqs, "query_id long, embedding array<float>")
    got = {(r["query_id"], r["rank"]): (r["object_id"], r["similarity"]) for r in search.similar_columns(req, cols).collect()}

    def f32(v):
        import struct

        return [struct.unpack("f", struct.pack("f", x))[0] for x in v]

    usable = [(r[0], f32(r[6])) for r in records if len(r[6]) == 64 and any(r[6])]
    expected = {}
    for qid, qv in reqs:
        if qv is None:
            continue
        q = f32(qv)
        qn = math.sqrt(sum(x * x for x in q))
        scored = []
        for oid, v in usable:
            s = sum(a * b for a, b in zip(q, v)) / (qn * math.sqrt(sum(x * x for x in v)))
            if s > 0.6:
                scored.append((-s, oid, s))
        for rank, (_, oid, s) in enumerate(sorted(scored)[:8], start=1):
            expected[(qid, rank)] = (oid, round(s, 3))
    assert got == expected


def test_pattern_search_status_and_counts(spark):
    cols = spark.createDataFrame(
        [("a", "c", "t", "B", "general", "d", [1.0] + [0.0] * 63)],
        "object_id string, column_name string, parent_table string, business_name string, semantic_type string, "
        "description string, embedding array<float>",
    )
    ds = spark.createDataFrame(
        [("d", "t", "ops.t", "desc", "not json", [1.0] + [0.0] * 63)],
        "object_id string, table_name string, athena_table_name string, description string, answerable_questions string, "
        "embedding array<float>",
    )
    req = spark.createDataFrame(
        [(1, "column_similarity", [1.0] + [0.0] * 63), (2, "DATASET_CONTEXT", [1.0] + [0.0] * 63), (3, None, None)],
        "query_id long, search_type string, embedding array<float>",
    )
    got = {r["query_id"]: r for r in search.pattern_search(req, cols, ds).collect()}
    assert (got[1]["column_hits"], got[1]["dataset_hits"], got[1]["status"]) == (1, 0, "patterns_found")
    assert (got[2]["column_hits"], got[2]["dataset_hits"]) == (1, 1)
    assert got[3]["status"] == "search_error" and got[3]["pattern_count"] == 0
    hits = search.similar_datasets(req, ds).collect()
    assert all(h["questions"] == [] for h in hits)


# Replies below are made up for the test.
REPLIES = [
    (1, "ops.t", "synthesis", None, "Here:\n```yaml\nDatasetMetadata:\n  tableName: t\n```\nthanks"),
    (2, "ops.t", "synthesis", None, "```yaml\nDatasetMetadata:\n  tableName: t\n"),
    (3, "ops.t", "synthesis", None, "nothing useful"),
    (4, "ops.t", "review", None, ' {"validation_status": "APPROVED", "overall_score": 9, "issues": []} '),
    (5, "ops.t", "review", None, 'Result: {"validation_status": "REJECTED", "overall_score": "high"} done'),
    (6, "ops.t", "review", None, "{\"a\": 1} and {\"b\": 2}"),
    (7, "ops.t", "review", None, "looks fine"),
    (8, "ops.t", "naming", "custID", '{"business_name": "Customer Identifier", "confidence": "high", "alternatives": ["Cust"]}'),
    (9, "ops.t", "naming", "custID", "no json here"),
    (10, "ops.t", "naming", "custID", "{broken"),
    (11, "ops.t", "naming", "custID", "{broken}"),
]


def _replies(spark):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4]) for r in REPLIES], "reply_id long, table_name string, stage string, subject string, reply string"
    ).withColumn("received_at", F.current_timestamp())


def test_extract_yaml_and_json(spark):
    df = _replies(spark)
    y = {r["reply_id"]: (r["method"], r["yaml_text"]) for r in replies.extract_yaml(df).collect()}
    assert y[1] == ("fence", "DatasetMetadata:\n  tableName: t")
    assert y[2][0] == "marker" and y[3] == ("none", "")
    j = {r["reply_id"]: r for r in replies.extract_json(df).collect()}
    assert (j[4]["method"], j[4]["validation_status"], j[4]["overall_score"], j[4]["issue_count"]) == ("whole", "APPROVED", 9.0, 0)
    assert (j[5]["method"], j[5]["overall_score"]) == ("span", None)
    assert (j[6]["method"], j[6]["validation_status"]) == ("error", "ERROR")
    assert (j[7]["method"], j[7]["validation_status"]) == ("none", "COMPLETED")


def test_refine_names(spark):
    got = {r["reply_id"]: r for r in replies.refine_names(_replies(spark)).collect()}
    assert got[8]["business_name"] == "Customer Identifier" and got[8]["used_model"] and got[8]["alternatives"] == ["Cust"]
    assert (got[9]["business_name"], got[9]["confidence"]) == ("Customer ID", "low")
    assert (got[10]["business_name"], got[10]["confidence"]) == ("Customer ID", "low")
    assert (got[11]["business_name"], got[11]["confidence"], got[11]["used_model"]) == ("Customer ID", "medium", False)


def _clustered(spark, rng, n=300):
    centres = [_unit(rng) for _ in range(6)]
    rows = []
    for i in range(n):
        vec = _mix(centres[i % 6], _unit(rng), 0.85 if i % 3 else 0.97)
        rows.append((f"r{i:04d}", f"c{i}", "ops.t", f"N{i % 4}", "general", vec))
    return spark.createDataFrame(
        rows, "object_id string, column_name string, parent_table string, business_name string, semantic_type string, embedding array<float>"
    ), centres


def test_approx_search_recall_and_correctness(spark):
    rng = random.Random(11)
    cols, centres = _clustered(spark, rng)
    cols = cols.withColumn("description", F.lit("d"))
    req = spark.createDataFrame([(i, _mix(centres[i % 6], _unit(rng), 0.8)) for i in range(40)], "query_id long, embedding array<float>")
    exact = {(r["query_id"], r["object_id"]): r["similarity"] for r in search.similar_columns(req, cols).collect()}
    approx = search.approx_similar_columns(req, cols).collect()
    assert all(exact.get((r["query_id"], r["object_id"])) == r["similarity"] or r["similarity"] > 0.6 for r in approx)
    found = sum((r["query_id"], r["object_id"]) in exact for r in approx)
    assert found / len(exact) >= 0.9
    ranks = {}
    for r in approx:
        ranks.setdefault(r["query_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 8 for v in ranks.values())
    assert set(search.approx_similar_columns(req, cols, slice_records=10).collect()) == set(approx)


def test_similarity_groups_are_components(spark):
    rng = random.Random(5)
    cols, _ = _clustered(spark, rng, 90)
    got = {r["object_id"]: r["group_id"] for r in search.column_similarity_groups(cols).collect()}
    vecs = {r["object_id"]: r["embedding"] for r in cols.collect()}
    ids = sorted(vecs)

    def cos(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a_i, a in enumerate(ids):
        for b in ids[a_i + 1:]:
            if cos(vecs[a], vecs[b]) >= 0.85:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expected = {i: min(g) for g in groups.values() if len(g) >= 2 for i in g}
    assert got == expected


def test_naming_with_stub_models(spark):
    cols = spark.createDataFrame([("ops.t", "custID"), ("ops.t", "crew_size"), ("ops.t", "custID")], "table_name string, column_name string")

    def good(prompts):
        # A made-up model for the test: answers with well-formed JSON inside prose.
        return prompts.map(lambda p: 'Sure: {"business_name": "Named", "confidence": "high", "alternatives": ["A"]}')

    def malformed(prompts):
        return prompts.map(lambda p: "{not json}")

    def failing(prompts):
        raise RuntimeError("model unavailable")

    for model, name, confidence in ((good, "Named", "high"), (malformed, None, "medium"), (failing, None, "low")):
        asked = replies.ask_for_names(cols, model)
        assert asked.count() == 2
        got = {r["column_name"]: r for r in replies.refine_names(asked).collect()}
        assert got["custID"]["business_name"] == (name or "Customer ID")
        assert got["custID"]["confidence"] == confidence
        assert got["crew_size"]["used_model"] == (name is not None)


def test_review_with_stub_models(spark):
    docs = spark.createDataFrame([("d1", "ops.t", "DatasetMetadata: {}"), ("d2", "ops.u", "x")], "doc_id string, table_name string, content string")

    def approving(prompts):
        # A made-up model for the test.
        return prompts.map(lambda p: 'Review: {"validation_status": "APPROVED", "overall_score": 9.5, "next_action": "ingest"}')

    def broken(prompts):
        return prompts.map(lambda p: "{oops")

    def failing(prompts):
        raise RuntimeError("model unavailable")

    for model, status in ((approving, "APPROVED"), (broken, "COMPLETED"), (failing, "COMPLETED")):
        got = replies.extract_json(replies.ask_for_reviews(docs, model)).collect()
        assert len(got) == 2 and {r["validation_status"] for r in got} == {status}


def test_only_the_kinds_asked_for_are_searched(spark):
    vec = [1.0] * 64
    reqs = spark.createDataFrame(
        [(1, "column_similarity", vec), (2, "dataset_context", vec), (3, None, vec)], "query_id long, search_type string, embedding array<float>"
    )
    cols = spark.createDataFrame(
        [("c", "n", "t", "b", "s", "d", vec)],
        "object_id string, column_name string, parent_table string, business_name string, semantic_type string, description string, embedding array<float>",
    )
    sets = spark.createDataFrame(
        [("d", "t", "a.t", "d", "[]", vec)],
        "object_id string, table_name string, athena_table_name string, description string, answerable_questions string, embedding array<float>",
    )
    columns, datasets = search.hits_asked_for(reqs, cols, sets)
    assert sorted(r["query_id"] for r in columns.collect()) == [1, 3]
    assert sorted(r["query_id"] for r in datasets.collect()) == [2, 3]
    found = {r["query_id"]: (r["column_hits"], r["dataset_hits"]) for r in search.pattern_search(reqs, cols, sets).collect()}
    assert found == {1: (1, 0), 2: (0, 1), 3: (1, 1)}
