"""Lake listings, folders of metadata files and profiles from daily figures."""

import datetime as dt
import os

from pyspark.sql import functions as F

from colscope.plans.daily_profile import daily_figures, keep_days, recent_profile
from colscope.sources.document_folder import documented_tables, index_folder, read_texts, rejected_files
from colscope.sources.lake import lake_tables, list_files
from colscope.sources.tables import read_table


def test_lake_tables_from_files_with_set_times(spark, tmp_path):
    def add(path, second):
        file = tmp_path / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("not read")
        os.utime(file, (second, second))

    add("orders/month=1/a", 1000)
    add("orders/month=1/b", 3000)
    add("orders/month=2/c", 2000)
    add("orders/month=3/_SUCCESS", 9000)
    add("orders/month=3/.hidden", 9000)
    add("orders/_temporary/x/y", 9000)
    add("bills/month=1/a b", 3000)
    add("loose/file", 500)
    add("deep/a/b/c/d", 700)
    (tmp_path / "deep/a/b/c/d").write_text("")
    os.utime(tmp_path / "deep/a/b/c/d", (700, 700))
    add("top_file", 9999)
    (tmp_path / "empty").mkdir()
    at = lambda s: dt.datetime.fromtimestamp(s)
    rows = {tuple(r) for r in lake_tables(list_files(spark, str(tmp_path))).collect()}
    assert rows == {
        ("orders", 2, at(1000), at(3000), False),
        ("bills", 1, at(3000), at(3000), True),
        ("deep", 1, at(700), at(700), False),
        ("loose", 0, at(500), at(500), False),
    }


def document(table, *columns):
    entries = "".join(f"  - {c}\n" for c in columns)
    return f"DatasetMetadata:\n  athenaTableName: {table}\nColumn:\n{entries or '  []'}"


def test_index_follows_a_folder_of_documents(spark, tmp_path):
    folder, index_dir = tmp_path / "docs", str(tmp_path / "index")

    def write(name, content):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content if isinstance(content, bytes) else content.encode())

    def indexed():
        index = index_folder(spark, str(folder), index_dir)
        tables = {r[0]: tuple(r)[1:] for r in documented_tables(index).collect()}
        return tables, {r["doc_id"]: r["error"] for r in rejected_files(index).collect()}

    first = document("db.t", "columnName: é", "columnName: 5", "text", "columnName: é", "columnName:")
    write("t/t_1.yaml", first)
    write("t/t_0.yml", document("db.t", "columnName: old"))
    write("u/u_1.yaml", document("null"))
    write("bad/empty.yaml", "")
    write("bad/broken.yaml", "a: [")  # deliberately broken
    write("bad/bytes.yaml", b"\xff\xfe")
    write("notes.txt", "no document")
    tables, rejected = indexed()
    old = len(document("db.t", "columnName: old"))
    assert tables == {"db.t": (2, len(first.encode()) + old, "t/t_1.yaml", ["é", "5"]), None: (1, len(document("null")), "u/u_1.yaml", [])}
    assert rejected == {"bad/empty.yaml": "empty", "bad/broken.yaml": "invalid_yaml", "bad/bytes.yaml": "not_utf8"}
    stored = spark.read.parquet(index_dir).count()
    assert indexed() == (tables, rejected) and spark.read.parquet(index_dir).count() == stored

    write("t/t_2.yaml", document("db.t", "columnName: new"))
    write("bad/broken.yaml", document("db.v", "columnName: mended"))
    (folder / "u/u_1.yaml").unlink()
    tables, rejected = indexed()
    assert tables["db.t"][2:] == ("t/t_2.yaml", ["new"]) and tables["db.v"][3] == ["mended"] and None not in tables
    assert set(rejected) == {"bad/empty.yaml", "bad/bytes.yaml"} and spark.read.parquet(index_dir).count() == stored + 2


def test_a_file_that_cannot_be_read_is_reported(spark, tmp_path):
    (tmp_path / "a").write_text("fine")
    rows = read_texts(spark.createDataFrame([(str(tmp_path / "a"),), (str(tmp_path / "gone"),)], "path string")).collect()
    assert rows[0][1:] == ("fine", None) and rows[1]["content"] is None and rows[1]["failure"].startswith("unreadable")


def test_recent_profile_equals_counting_the_period(spark, small_dir, tmp_path):
    moves = read_table(spark, small_dir, "moves").select("move_status", "branch_id", "loaded_at", "custID")
    figures = daily_figures(moves, "loaded_at").checkpoint()
    got = {(r["day"], r["column_name"]): tuple(r)[2:] for r in recent_profile(figures).collect()}
    rows = [(r["day"], r) for r in moves.withColumn("day", F.to_date("loaded_at")).collect()]
    days = [min(d for d, _ in rows) + dt.timedelta(n) for n in range((max(d for d, _ in rows) - min(d for d, _ in rows)).days + 1)]
    assert len(got) == 4 * len(days)
    for day in days:
        period = [r for d, r in rows if day - dt.timedelta(27) <= d <= day]
        for name in moves.columns:
            cells = [r[name] for r in period]
            nulls, distinct = cells.count(None), len({c for c in cells if c is not None})
            row_count, null_count, percentage, estimate = got[day, name]
            assert (row_count, null_count) == (len(cells), nulls)
            assert percentage is None if not cells else abs(percentage - 100 * nulls / len(cells)) <= 0.0051
            assert abs(estimate - distinct) <= 0.05 * distinct and estimate <= len(cells) - nulls


def test_days_are_kept_once_in_any_order(spark, tmp_path):
    stamp = lambda day, hour: dt.datetime(2024, 3, day, hour)
    rows = [(stamp(1, 0), "a"), (stamp(1, 23), ""), (stamp(3, 5), "a"), (stamp(3, 6), None), (stamp(4, 1), "c"), (None, "d")]
    rows = spark.createDataFrame(rows, "at timestamp, v string")
    store = str(tmp_path / "days")
    keep_days(rows.where("day(at) = 3"), "at", store)
    # Changed rows of a kept day aren't read again.
    keep_days(rows.withColumn("v", F.when(F.expr("day(at) = 3"), "changed").otherwise(F.col("v"))), "at", store)
    figures = keep_days(rows, "at", store)
    assert figures.count() == 6
    once = recent_profile(daily_figures(rows, "at"), 2)
    assert sorted(map(tuple, recent_profile(figures, 2).collect())) == sorted(map(tuple, once.collect()))
    found = [tuple(r)[2:] for r in once.where("column_name = 'v'").orderBy("day").collect()]
    assert found == [(2, 0, 0.0, 2), (2, 0, 0.0, 2), (2, 1, 50.0, 1), (3, 1, 33.33, 2)]
    assert recent_profile(daily_figures(rows.limit(0), "at")).count() == 0
