"""Lasting catalogs: refreshing, precedents, monthly profiles and documenting chosen tables."""

import datetime as dt

from colscope.operators.metadata import COLUMN_RECORD_FIELDS
from colscope.operators.profile import column_stats
from colscope.operators.search import column_precedents
from colscope.plans.document_tables import choose_tables, document_tables
from colscope.plans.profile_history import keep_runs, monthly_profile, read_history
from colscope.session import run_folder


def day(number, month=1):
    return dt.datetime(2024, month, number, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """Column records given as (object_id, table, column, business name, area, time)."""
    kinds = {"sample_values": "array<string>", "is_primary_key": "boolean"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in COLUMN_RECORD_FIELDS)
    full = []
    for object_id, table, column, name, area, at in rows:
        given = {"column_name": column, "parent_table": table, "business_name": name, "semantic_type": area}
        given |= {"sample_values": [], "is_primary_key": False}
        full.append((object_id, *[given.get(c, "") for c in COLUMN_RECORD_FIELDS], at))
    return spark.createDataFrame(full, f"object_id string, {schema}, ingested_at timestamp")


def document(table, column, name):
    return (
        f"DatasetMetadata: {{tableName: t, athenaTableName: {table}, description: d}}\n"
        f"Column:\n- {{columnName: {column}, parentAthenaTableName: {table}, businessName: {name}}}\n"
    )


def test_precedents_of_undocumented_columns(spark):
    known = records(
        spark,
        [(str(n), f"a.t{n}", "crew_size", name, "operational_metric", day(1)) for n, name in enumerate(["Crew Size", "Crew Size", "Size Crew"])],
    )
    declared = [("a", "t0", "crew_size"), ("a", "new", "crew_size"), ("b", "new", "crew_size"), ("b", "new", "crew_size"), ("a", "new", "qqq")]
    found = column_precedents(spark.createDataFrame(declared, "database string, table_name string, column_name string"), known)
    rows = {(r.database, r.table_name, r.column_name): r for r in found.collect()}
    assert len(rows) == found.count() == 3
    for database in "ab":
        hit = rows[database, "new", "crew_size"]
        assert (hit.search_text, hit.object_ids, hit.precedent) == ("Crew Size operational_metric", ["0", "1", "2"], "strong")
        assert hit.similar_names == ["Crew Size", "Size Crew"] and hit.semantic_types == ["operational_metric"]
    assert (rows["a", "new", "qqq"].object_ids, rows["a", "new", "qqq"].precedent) == ([], "none")


def test_monthly_profile_counts_all_rows_so_far(spark):
    rows = [(1, "a", day(1)), (2, "a", day(31)), (None, "b", day(2, 3)), (2, None, day(3, 3))]
    table = spark.createDataFrame(rows, "n int, s string, loaded timestamp")
    history = run_folder(spark, "history")
    for _ in range(2):
        keep_runs(monthly_profile(table, "t", "loaded"), history)
    kept = read_history(spark.read.parquet(history)).collect()
    assert len(kept) == 9
    found = {(r.column_name, r.run_month): tuple(r)[3:] for r in kept}
    assert found["n", "2024-01"] == (2, 0, 2, 0.0, 1.0, None, None)
    assert found["n", "2024-02"] == (2, 0, 2, 0.0, 1.0, 0.0, 0.0)
    assert found["n", "2024-03"] == (4, 1, 2, 25.0, 0.6667, 25.0, -0.3333)
    for s in column_stats({"t": table}).collect():
        assert found[s.column_name, "2024-03"][:5] == (s.row_count, s.null_count, s.distinct_count, s.null_percentage, s.cardinality_ratio)


def test_document_tables_reports_a_failing_one_and_adds_nothing_twice(spark):
    tables = {"a.people": spark.createDataFrame([(1, "x"), (2, "x")], "person_id int, state string").withColumn("at", _local_time())}
    catalog, out = run_folder(spark, "catalog"), run_folder(spark, "documents")
    read = lambda name: tables[name] if name in tables else spark.read.parquet(f"{out}/{name}")
    for run in ("first", "second"):
        found, statuses = document_tables(spark, ["a.people", "a.missing"], read, catalog, out, run)
        rows = {r.column_name: r for r in found.collect()}
        assert {r.qualified_name: r.status for r in statuses.collect()} == {"a.people": "documented", "a.missing": "failed"}
        assert spark.read.parquet(f"{catalog}/columns").count() == len(rows) == 3
    assert rows["person_id"].is_primary_key and rows["person_id"].sample_values == ["1", "2"] and not rows["state"].is_primary_key
    assert (rows["at"].athena_data_type, rows["at"].sample_values) == ("timestamp", ["2024-05-01 10:00:00.000000"])
    assert spark.read.text(f"{out}/a/people/first.yaml").count() > 5


def _local_time():
    from pyspark.sql import functions as F

    return F.expr("timestamp_ntz'2024-05-01 10:00:00'")


def test_choose_tables(spark):
    listed = [("a", "t1", day(1), None), ("a", "t2", day(2), None), ("b", "t3", day(1), day(9)), ("b", "t3", day(1), None)]
    catalog = spark.createDataFrame(listed, "database string, table_name string, create_time timestamp, update_time timestamp")
    assert choose_tables(catalog, "a") == ["a.t1", "a.t2"] and choose_tables(catalog) == ["b.t3"] and choose_tables(catalog.limit(0)) == []
