import random

import pytest
from pyspark.errors import AnalysisException

from colscope.functions.graph import connected_components
from colscope.operators.sampling import sample_rows
from colscope.operators.search import approx_similar_columns
from colscope.sources.tables import read_if_exists, read_table


def test_long_chains_and_odd_edges_form_whole_components(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(500, 501), (501, 502), (500, 500), (None, 3), (900, 900), (501, 500)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.component for r in found.collect()} == {n: 0 for n in nodes} | {500: 500, 501: 500, 502: 500}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_a_capped_sample_spans_the_table_and_repeats(spark):
    table = spark.range(0, 50_000, 1, 6)
    first = [r.id for r in sample_rows(table).collect()]
    assert len(first) == 100 and min(first) < 5_000 and max(first) > 45_000
    assert first == [r.id for r in sample_rows(table).collect()]
    assert sample_rows(table, seed=1).where("is_preview").count() == 5


def test_search_of_an_empty_catalog_finds_nothing(spark, small_dir):
    records = read_table(spark, small_dir, "column_records").limit(0)
    assert approx_similar_columns(read_table(spark, small_dir, "search_requests"), records).count() == 0


def test_only_a_missing_table_counts_as_not_written(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "part-0.parquet").write_text("made up for the test: not Parquet")
    with pytest.raises(Exception) as error:
        read_if_exists(spark, str(tmp_path))
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
