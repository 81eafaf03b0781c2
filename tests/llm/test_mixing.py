from collections import Counter

import pytest
from pyspark.sql import functions as F

from colscope.llm import mixing


def test_every_prefix_keeps_each_source_within_a_block_of_its_weight(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 5, "a").when(F.col("id") % 10 < 8, "b").otherwise("c").alias("source")
    )
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    mixed = mixing.mix_sources(docs, weights, block_rows=10).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(3000))
    seen = Counter()
    for n, row in enumerate(mixed, 1):
        seen[row.source] += 1
        if n % 10 == 0:
            assert all(abs(seen[s] - w * n) < 10 for s, w in weights.items())


def test_odd_rows_stay_and_clashing_names_are_replaced(spark):
    rows = [(1, "a", None), (1, "a", None), (None, None, "x"), (None, "b", ""), (4, "c", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns(
        {c: F.lit("own") for c in ("mix_position", "rank", "lane", "slots", "cell")}
    )
    for weights in (None, {"a": 1.0}):
        mixed = mixing.mix_sources(docs, weights)
        assert sorted(mixed.columns) == sorted(docs.columns)
        found = mixed.collect()
        assert Counter((r.doc_id, r.source, r.text) for r in found) == Counter(rows)
        assert len({r.mix_position for r in found}) == len(rows) and {r["rank"] for r in found} == {"own"}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": 0.0})


def deviation(mixed, weights):
    """The largest distance, in rows, of any source from its share, until the first source runs out."""
    total, left = sum(weights.values()), Counter(r.source for r in mixed)
    seen, worst = Counter(), 0
    for n, row in enumerate(sorted(mixed, key=lambda r: r.mix_position), 1):
        seen[row.source] += 1
        near = weights if n % 97 == 0 else [row.source]
        worst = max(worst, *(abs(seen[s] - weights[s] / total * n) for s in near))
        if seen[row.source] == left[row.source]:
            return n, worst


def test_weights_that_fit_no_period_hold_over_many_frames(spark):
    weights = {"big": 1 / 3, **{f"s{k}": 2 / 57 for k in range(19)}}
    name = F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), (F.col("id") % 19).cast("string")))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), name.alias("source"))
    mixed = mixing.mix_sources(docs, weights, block_rows=4).collect()
    assert len({r.mix_position for r in mixed}) == len({r.doc_id for r in mixed}) == 60_000
    n, worst = deviation(mixed, weights)
    assert n > 50_000 and worst < 4


def test_very_many_sources_keep_their_own_weights(spark):
    docs = spark.range(15_000).select(F.col("id").alias("doc_id"), (F.col("id") % 1500).cast("string").alias("source"))
    mixed = mixing.mix_sources(docs, {str(k): 1.0 for k in range(1500)}, block_rows=2).collect()
    n, worst = deviation(mixed, {str(k): 1.0 for k in range(1500)})
    assert len(mixed) == 15_000 and n > 10_000 and worst < 2
