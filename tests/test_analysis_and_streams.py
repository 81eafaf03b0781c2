"""Key candidates, analyses, sketches, sampling and streams on hand-made rows."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from colscope.operators import analysis, approx, profile, sampling

UTC = dt.timezone.utc


def _tables(spark):
    child = spark.createDataFrame(
        [(1, 10, 5.0), (2, 10, float("nan")), (3, 11, float("nan")), (3, None, 2.0), (4, 99, None)],
        "move_id long, branch_id long, price double",
    )
    parent = spark.createDataFrame([(10, "a"), (11, "b"), (12, "c")], "branch_id long, name string")
    return {"moves": child, "branches": parent}


def test_key_candidates(spark):
    t = _tables(spark)
    pk = {(r["table_name"], r["column_name"]): r for r in analysis.primary_key_candidates(t).collect()}
    assert pk[("branches", "branch_id")]["candidate"]
    assert not pk[("moves", "move_id")]["candidate"] and pk[("moves", "move_id")]["repeated_values"] == 1
    assert pk[("moves", "price")]["repeated_values"] == 1  # NaN twice is one repeated value
    fk = {(r["child_column"], r["parent_column"]): r for r in analysis.foreign_key_candidates(t, "moves", "branches").collect()}
    row = fk[("branch_id", "branch_id")]
    assert (row["child_distinct"], row["matched"], row["child_null_rows"], row["candidate"]) == (3, 2, 1, False)
    assert row["inclusion"] == 0.6667


def test_correlation_matches_formula(spark):
    rows = [(float(i), float(i * i % 7), None if i % 5 == 0 else float(i) * 2) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r for r in analysis.column_correlations(df, ["a", "b", "c"]).collect()}

    def pearson(xs, ys):
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        sx = math.sqrt(sum((x - mx) ** 2 for x in xs))
        sy = math.sqrt(sum((y - my) ** 2 for y in ys))
        return sxy / (sx * sy)

    pairs = [(r[0], r[1]) for r in rows]
    assert got[("a", "b")]["n"] == 39 and abs(got[("a", "b")]["correlation"] - pearson(*zip(*pairs))) < 1e-9
    ac = [(r[0], r[2]) for r in rows if r[2] is not None]
    assert got[("a", "c")]["n"] == len(ac) and abs(got[("a", "c")]["correlation"] - 1.0) < 1e-9


def test_sketches_within_bounds(spark):
    values = [f"v{i % 400}" for i in range(20000)] + ["hot"] * 5000 + [None] * 100
    df = spark.createDataFrame([(v,) for v in values], "x string")
    stats = approx.approx_column_stats({"t": df}).first()
    assert stats["row_count"] == 25100 and stats["null_count"] == 100
    assert abs(stats["distinct_count"] - 401) <= 0.05 * 401
    top = approx.approx_top_values({"t": df}).collect()
    counts = Counter(v for v in values if v is not None)
    assert [r["value"] for r in top] == ["hot"]
    assert abs(top[0]["est_frequency"] - counts["hot"]) <= 0.001 * len(values)


def test_sample_rows(spark):
    df = spark.range(5000).withColumn("v", F.col("id") % 3)
    s1 = sampling.sample_rows(df, seed=7)
    rows = s1.collect()
    assert len(rows) == 100 and sum(r["is_preview"] for r in rows) == 5
    assert sorted(r["id"] for r in rows) == sorted(r["id"] for r in sampling.sample_rows(df, seed=7).collect())
    small = sampling.sample_rows(spark.range(30))
    assert small.count() == 30


def test_stream_takes_many_small_files_in_one_batch(spark, tmp_path):
    from colscope.sources.tables import read_stream

    src, sizes = str(tmp_path / "src"), []
    spark.range(60).repartition(6).write.parquet(src)
    query = (
        read_stream(spark, src).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sizes == [60]
